"""What ad pages show: all their phones, their prices, and the markup that a scraper depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.phones import WHITESPACE_CLASS, split_number, usable_phone
from sifter.functions.urls import with_url_columns
from sifter.operators.extract import CONTACT_FIELDS, NUMBER, OUTLINE, SHOWN_PHONES, SHOWN_TEXT, extract_fields
from sifter.plans.crawl import Crawl
from sifter.plans.pages import is_ad_key, utc_day
from sifter.sources.captures import is_success, parse_chosen
from sifter.sources.tables import Store


def recovered_phones(captures: DataFrame) -> DataFrame:
    """Every usable phone of each ad page's chosen capture, and whether its number field gives it.

    Phones are looked for in the pieces of the number field, and in all text of the
    phone field and the description, cut at whatever can't stand inside a phone.
    """
    fields = (NUMBER, SHOWN_PHONES, SHOWN_TEXT)
    pages = parse_chosen(captures, fields, keep=("url_key",), key_filter=is_ad_key(F.col("url_key")))
    shown = F.explode(F.concat("shown_phones", "shown_text")).alias("text")
    inside = f"[^0-9+()\\-{WHITESPACE_CLASS[1:-1]}]+"
    texts = pages.select("url_key", F.explode(split_number("number")).alias("text"), F.lit(True).alias("scraped")).union(
        pages.select("url_key", shown).select("url_key", F.explode(F.split("text", inside)), F.lit(False))
    )
    phones = texts.select("url_key", usable_phone("text").alias("phone"), "scraped").where("phone IS NOT NULL")
    return phones.groupBy("url_key", "phone").agg(F.max("scraped").alias("scraped"))


def recover_phones(spark: SparkSession, base: str) -> DataFrame:
    """Phones that ad pages show, with those that the scraper's number field misses."""
    return recovered_phones(Store(spark, base).captures)


def templates(captures: DataFrame) -> DataFrame:
    """The page templates of each host's ad pages, and where the contact selectors find something.

    A template is the set of a page's elements as selectors see them: tag, class,
    itemprop and style. Texts, other attributes and the order don't change it. A
    template without names or numbers tells that a site has changed its markup.
    """
    rows = captures.where(is_success() & (F.col("html") != "")).select("page_id", "url", "fetched_at", "html")
    rows = with_url_columns(rows, "url", {"key": "url_key", "host": "host"}).where(is_ad_key(F.col("url_key")))
    parsed = extract_fields(
        rows, (OUTLINE, *CONTACT_FIELDS), keep=("page_id", "host", "fetched_at"), base_col=None, first_per=("page_id", "page_id")
    )
    pages = parsed.select(
        "page_id", "host", "fetched_at", F.array_join(F.array_sort(F.array_distinct("outline")), "\n").alias("template"),
        *(F.col(c).isNotNull().cast("long").alias(f"with_{c}") for c in ("name", "category", "number")),
    )
    # Copies go after the parse, so that no page crosses the network.
    return pages.dropDuplicates(["page_id"]).groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("pages"),
        *(F.sum(f"with_{c}").alias(f"with_{c}") for c in ("name", "category", "number")),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min("page_id").alias("example"),
    )


def page_templates(spark: SparkSession, base: str) -> DataFrame:
    """Which templates the ad pages of each host have, and since when."""
    return templates(Store(spark, base).captures)


def price_guide_of(ads: DataFrame) -> DataFrame:
    """Median price per category and month over ads (category, price, fetched_at).

    Prices are amounts in AZN; other texts, such as "by agreement", are no price.
    """
    text = F.regexp_replace("price", WHITESPACE_CLASS, "")
    amount = F.regexp_extract(text, r"(?i)^([0-9]+(?:\.[0-9]+)?)AZN$", 1)
    month = F.trunc(utc_day(F.col("fetched_at")), "month")
    priced = ads.select("category", month.alias("month"), F.when(amount != "", amount.cast("double")).alias("amount"))
    return priced.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("ads"), F.count("amount").alias("priced"), F.median("amount").alias("median_price")
    )


def price_guide(spark: SparkSession, base: str) -> DataFrame:
    """What the crawl's ads ask, per category and month of their capture."""
    c = Crawl.from_store(spark, base)
    return price_guide_of(c.parsed.join(c.contacts.select("url_key").distinct(), "url_key", "left_semi"))
