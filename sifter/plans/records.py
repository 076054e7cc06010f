"""Jobs that keep and publish contact records: feeds, validation, merges, history.

Tables these jobs write live under a caller-given folder on the shared
filesystem; the forms that take only (spark, store folder) use a fresh
folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.phones import WHITESPACE_CLASS, phone_rows
from sifter.operators.components import connected_components
from sifter.operators.extract import CONTACT_FIELDS, extract_fields
from sifter.operators.periods import value_runs
from sifter.operators.ranking import top_k_per_group
from sifter.plans.crawl import Crawl
from sifter.plans.pages import is_ad_key
from sifter.session import cut_lineage, scratch_path
from sifter.sources import feeds
from sifter.sources.captures import is_success, one_of_each, with_url_key
from sifter.sources.parsed import first_captures, parsed_pages_of
from sifter.sources.tables import Store
from sifter.sources.versions import versions

# -- feed exports -------------------------------------------------------------


def export_contacts(spark: SparkSession, base: str, fmt: str, path: str | None = None) -> DataFrame:
    """Write the crawl's contact records in ``fmt`` and return them read back."""
    contacts = Crawl.from_store(spark, base).contacts
    path = path or scratch_path(spark, f"export-{fmt}")
    writers = {
        "json": (feeds.write_json_array, feeds.read_json_array),
        "jsonlines": (feeds.write_json_lines, feeds.read_json_lines),
        "csv": (feeds.write_csv, feeds.read_csv),
        "xml": (feeds.write_xml, feeds.read_xml),
    }
    write, read = writers[fmt]
    write(contacts, path)
    return read(spark, path)


def export_contacts_json(spark: SparkSession, base: str) -> DataFrame:
    return export_contacts(spark, base, "json")


def export_contacts_jsonlines(spark: SparkSession, base: str) -> DataFrame:
    return export_contacts(spark, base, "jsonlines")


def export_contacts_csv(spark: SparkSession, base: str) -> DataFrame:
    return export_contacts(spark, base, "csv")


def export_contacts_xml(spark: SparkSession, base: str) -> DataFrame:
    return export_contacts(spark, base, "xml")


# -- validation ----------------------------------------------------------------

def check_captures(captures: DataFrame) -> DataFrame:
    """Distinct capture rows with ``reason`` (first failing rule) and ``valid``."""
    rows = with_url_key(one_of_each(captures), "url", "__key")
    reason = (
        F.when(F.col("__key").isNull(), "bad_url")
        .when(F.col("status").isNull(), "no_status")
        .when(~F.col("status").between(200, 299), "not_ok")
        .when(F.col("html").isNull() | (F.col("html") == ""), "empty_body")
    )
    return rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("__key")


def validate_captures_to(captures: DataFrame, folder: str) -> DataFrame:
    """Write each page_id once: good rows to ``folder``/valid=true, others to ``folder``/valid=false.

    Both are tables of captures with a column reason, NULL for good rows, and come
    from one evaluation and one write. Returns page_id, url, valid and reason.
    """
    checked = check_captures(captures)
    checked.write.partitionBy("valid").parquet(folder)
    return captures.sparkSession.read.schema(checked.schema).parquet(folder).select("page_id", "url", "valid", "reason")


def validate_captures(spark: SparkSession, base: str) -> DataFrame:
    """Check every capture; tables of good and quarantined rows; one row per page_id."""
    return validate_captures_to(Store(spark, base).captures, scratch_path(spark, "validated"))


# -- sampling --------------------------------------------------------------------

def sample_per_stratum(df: DataFrame, stratum: str, key_cols, k: int = 100, seed: int = 42) -> DataFrame:
    """Exactly min(k, n) rows per stratum, each k-subset equally likely.

    Every row gets a pseudo-random rank from a hash of the seed and its key;
    the k smallest per stratum are kept with a salted two-step top-k, so a
    huge stratum is never sorted in one task. Same seed, same sample.
    """
    r = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    ranked = top_k_per_group(
        df.withColumn("__r", r).withColumn("__s", F.col(stratum)),
        ["__s"],
        [F.col("__r").asc(), *[F.col(c).asc() for c in key_cols]],
        k,
        salt_on=list(key_cols),
        rank_col="__rank",
    )
    return ranked.drop("__r", "__s", "__rank")


def sample_contacts_per_category(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Up to 100 crawl contacts per category label (NULL is its own stratum)."""
    contacts = Crawl.from_store(spark, base).contacts
    return sample_per_stratum(contacts, "category", ["site_id", "url_key"], 100, seed).select(
        "site_id", "url_key", "link", "name", "category", "number"
    )


# -- comparing and merging crawls -------------------------------------------------

def compare_crawls(a: DataFrame, b: DataFrame) -> DataFrame:
    """Added, removed and changed contact records between crawl A and crawl B."""
    cols = ["link", "name", "category", "number"]
    x = a.select("site_id", "url_key", *[F.col(c).alias("a_" + c) for c in cols], F.lit(True).alias("in_a"))
    y = b.select("site_id", "url_key", *[F.col(c).alias("b_" + c) for c in cols], F.lit(True).alias("in_b"))
    j = x.join(y, ["site_id", "url_key"], "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col("a_" + c).eqNullSafe(F.col("b_" + c))
    change = (
        F.when(F.col("in_a").isNull(), "added")
        .when(F.col("in_b").isNull(), "removed")
        .when(differs, "changed")
    )
    return j.select(
        "site_id",
        "url_key",
        change.alias("change"),
        F.col("a_number").alias("old_number"),
        F.col("b_number").alias("new_number"),
    ).where(F.col("change").isNotNull())


def contact_changes_between_crawls(
    spark: SparkSession, base: str, t1: int | None = None, t2: int | None = None
) -> DataFrame:
    """Crawl A over captures ingested by t1, crawl B by t2, and their differences.

    Times are microseconds since 1970. Without parameters, t1 is the median
    ingestion time and t2 the latest. Both crawls choose from the same parsed pages.
    """
    store, pages = Store(spark, base), parsed_pages_of(spark, base)
    ingested = F.unix_micros("ingested_at")
    if t1 is None or t2 is None:
        row = store.captures.agg(F.percentile_approx(ingested, 0.5).alias("t1"), F.max(ingested).alias("t2")).first()
        t1 = row["t1"] if t1 is None else t1
        t2 = row["t2"] if t2 is None else t2
    pages.add(store.captures)
    contacts = []
    for bound in (t1, t2):
        upto = F.col("ingested_at") <= F.timestamp_micros(F.lit(bound))
        parsed = cut_lineage(first_captures(pages.pages().where(upto)), "parsed")
        captures = store.captures.where(upto)
        contacts.append(
            Crawl(spark, captures, store.start_urls, store.sites, store.robots_files, parsed=parsed).contacts
        )
    return compare_crawls(*contacts)


def current_contacts(captures: DataFrame, pages: DataFrame, keys: DataFrame) -> DataFrame:
    """For each (site_id, url_key): fields of its latest 2xx capture, and removal.

    ``pages`` are the parsed pages of ``captures``, of which only narrow columns are read.
    """
    fields = ["fetched_at", "page_id", "link", "name", "category", "number"]
    latest = pages.join(keys.select("url_key").distinct(), "url_key", "left_semi")
    latest = latest.groupBy("url_key").agg(F.max(F.struct(*fields)).alias("c")).select("url_key", "c.*")
    gone = with_url_key(captures.where(F.col("status") == 404).select("url", F.col("fetched_at").alias("t404")))
    gone = gone.groupBy("url_key").agg(F.max("t404").alias("t404"))
    out = keys.select("site_id", "url_key").join(latest, "url_key").join(gone, "url_key", "left")
    return out.select(
        "site_id", "url_key", "link", "name", "category", "number", "fetched_at",
        F.coalesce(F.col("t404") > F.col("fetched_at"), F.lit(False)).alias("removed"),
    )


def current_contacts_of(c: Crawl) -> DataFrame:
    """The crawl's ads as their latest captures show them."""
    keys = c.contacts.select("site_id", "url_key")
    return current_contacts(c.captures, c.pages.pages(), keys)


def merge_contacts(updates: DataFrame, table: str, keys=("site_id", "url_key")) -> DataFrame:
    """Merge rows into a versioned table keyed by ``keys``; return the current table.

    New keys are inserted and changed rows replace old ones; keys absent from
    the updates stay. A merge that changes nothing writes no new version, so
    rerunning on the same input leaves the table as it was. A version becomes
    visible only when Spark's commit writes its _SUCCESS marker.
    """
    spark = updates.sparkSession
    finished, nxt = versions(spark, table)
    schema = updates.schema
    if finished:
        old = spark.read.schema(schema).parquet(f"{table}/version={finished[-1]}")
        merged = old.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)
        changed = merged.exceptAll(old).limit(1).count() + old.exceptAll(merged).limit(1).count()
        if changed == 0:
            return old
    else:
        merged = updates
    merged.write.parquet(f"{table}/version={nxt}")
    return spark.read.schema(schema).parquet(f"{table}/version={nxt}")


def upsert_contacts_to(spark: SparkSession, base: str, table: str) -> DataFrame:
    current = current_contacts_of(Crawl.from_store(spark, base))
    return merge_contacts(cut_lineage(current, "current-contacts"), table)


def upsert_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Merge each crawled ad's latest capture into a stored contacts table."""
    return upsert_contacts_to(spark, base, scratch_path(spark, "contacts-table"))


# -- history -------------------------------------------------------------------------

def contact_history_of(captures: DataFrame, only_keys: DataFrame | None = None) -> DataFrame:
    """Periods of unchanged (name, category, number) per ad key, over its 2xx captures.

    ``only_keys`` (a url_key column) restricts the work to those keys before
    any page is parsed.
    """
    rows = with_url_key(
        captures.where(is_success()).select("page_id", "url", "fetched_at", "html")
    ).where(F.col("url_key").isNotNull() & is_ad_key(F.col("url_key")))
    if only_keys is not None:
        rows = rows.join(only_keys.select("url_key").distinct(), "url_key", "left_semi")
    fields = extract_fields(rows, CONTACT_FIELDS, keep=("url_key", "page_id", "fetched_at"), base_col=None)
    # Copies go after the parse, so that no page crosses the network.
    fields = cut_lineage(fields.dropDuplicates(["page_id"]), "parsed-captures")
    runs = value_runs(fields, "url_key", ["fetched_at", "page_id"], ["name", "category", "number"])
    return runs.select(
        "url_key",
        F.col("fetched_at").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        "name",
        "category",
        "number",
        F.col("rows").alias("captures"),
    )


def extend_contact_history(captures: DataFrame, table: str) -> DataFrame:
    """Create or extend the history table at ``table``; return its current version.

    Each run first fixes the latest ingested_at it takes in, and records it with
    the version; a version without that mark is one whose run was stopped. A later run takes
    the captures ingested after that mark, recomputes the history of only
    the ad keys they touch (from all of those keys' captures, so late rows
    land in the right period), and writes a new version that replaces those
    keys' periods. A run with nothing new writes nothing.
    """
    spark = captures.sparkSession
    finished, nxt = versions(spark, table, "mark/")
    # Microseconds since 1970, which no time zone can shift.
    mark = captures.agg(F.max(F.unix_micros("ingested_at")).alias("mark")).first()["mark"]
    captures = captures.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(mark)))
    if not finished:
        hist = contact_history_of(captures)
    else:
        old = spark.read.parquet(f"{table}/version={finished[-1]}/history")
        old_mark = spark.read.parquet(f"{table}/version={finished[-1]}/mark").first()["mark"]
        new = captures.where(F.col("ingested_at") > F.timestamp_micros(F.lit(old_mark)))
        touched = with_url_key(new.where(is_success()).select("url")).select("url_key").distinct()
        touched = cut_lineage(touched, "touched-keys")
        if touched.isEmpty():
            return old
        redo = contact_history_of(captures, only_keys=touched)
        hist = old.join(touched, "url_key", "left_anti").unionByName(redo)
    hist.write.parquet(f"{table}/version={nxt}/history")
    spark.createDataFrame([(mark,)], "mark long").write.parquet(f"{table}/version={nxt}/mark")
    return spark.read.parquet(f"{table}/version={nxt}/history")


def contact_history(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """History of each ad page's contact fields, kept as a table later runs extend."""
    table = table or scratch_path(spark, "contact-history")
    return extend_contact_history(Store(spark, base).captures, table)


# -- advertisers -------------------------------------------------------------------------

def advertiser_entities_of(contacts: DataFrame) -> DataFrame:
    """Connected components of contacts linked by a shared usable phone."""
    rows = phone_rows(contacts.select("site_id", "url_key", "number"), "number")
    usable = F.col("phone").isNotNull() & (F.col("phone") != "") & ~F.col("phone").rlike(
        "^" + WHITESPACE_CLASS + "+$"
    )
    node = F.to_json(F.struct("site_id", "url_key"))
    linked = connected_components(
        rows.where(usable).select(node.alias("contact"), F.concat(F.lit("phone "), "phone").alias("phone"))
    )
    nodes = contacts.select("site_id", "url_key", node.alias("node"))
    grouped = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    entities = grouped.groupBy("component").agg(
        F.min("url_key").alias("entity"), F.count(F.lit(1)).alias("size")
    )
    return grouped.join(entities, "component").select("site_id", "url_key", "entity", "size")


def advertiser_entities(spark: SparkSession, base: str) -> DataFrame:
    """Crawl contacts grouped into advertisers by shared phones, transitively."""
    return advertiser_entities_of(Crawl.from_store(spark, base).contacts)
