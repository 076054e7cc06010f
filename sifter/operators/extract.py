"""Extract declared fields from captured HTML: one parse per page.

``extract_fields`` runs one ``mapInArrow`` stage over the pages. Each task
parses a page once with the tree builder in :mod:`sifter.functions.html` and
evaluates every declared field on that tree, so asking for five fields costs
one parse, not five. The stage is narrow (no shuffle); Catalyst cannot push
filters through it, so callers filter and semi-join first.

Presets reproduce the ad site's selectors:

* ``AD_LINKS``  every ``a`` with class token ``title_synopsis_adv`` and an
  href, raw, in document order;
* ``NEXT_LINK`` the first ``a`` having a direct child ``span`` of class
  exactly ``pageoff`` and a direct child ``span`` whose direct text is
  exactly ``»``; an empty first href means no next link;
* ``NAME``      ``span[itemprop=name]`` under a ``td`` of class ``name_adder``;
* ``CATEGORY``  ``span[style="color: #777"]`` under any ``name_adder`` element;
* ``NUMBER``    the first ``span[itemprop=telephone]`` with direct text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.functions.html import Field, Match, base_href, evaluate, parse_html, release, tag_index
from sifter.functions.urls import resolve_url
from sifter.session import ship_package

AD_LINKS = Field(
    "ad_hrefs",
    Match(tag="a", class_token="title_synopsis_adv", has_attrs=("href",)),
    output="attr:href",
    many=True,
    resolve=True,
)
NEXT_LINK = Field(
    "next_href",
    Match(
        tag="a",
        has_attrs=("href",),
        children=(
            Match(tag="span", attrs=(("class", "pageoff"),)),
            Match(tag="span", direct_text="»"),
        ),
    ),
    output="attr:href",
    resolve=True,
    stop_on_empty=True,
)
NAME = Field(
    "name",
    Match(
        tag="span",
        attrs=(("itemprop", "name"),),
        ancestor=Match(tag="td", class_token="name_adder"),
    ),
)
CATEGORY = Field(
    "category",
    Match(
        tag="span",
        attrs=(("style", "color: #777"),),
        ancestor=Match(class_token="name_adder"),
    ),
)
NUMBER = Field("number", Match(tag="span", attrs=(("itemprop", "telephone"),)))
TITLE = Field("title", Match(tag="title"), output="all_text")
AD_TEXT = Field("ad_text", Match(tag="div", class_token="text"), output="all_text", many=True)

PRICE = Field("price", Match(tag="td", class_token="price"))
# All text that an ad shows where phones stand: its phone field and its description.
SHOWN_PHONES = Field("shown_phones", Match(tag="span", attrs=(("itemprop", "telephone"),)), output="all_text:,", many=True)
SHOWN_TEXT = Field("shown_text", Match(tag="div", class_token="text"), output="all_text:,", many=True)
# What a page's markup looks like to selectors.
OUTLINE = Field("outline", Match(), output="tag|class|itemprop|style", many=True)

CONTACT_FIELDS = (NAME, CATEGORY, NUMBER)
LISTING_FIELDS = (AD_LINKS, NEXT_LINK)


def _field_types(fields: Sequence[Field]) -> list[T.StructField]:
    out = []
    for f in fields:
        t = T.ArrayType(T.StringType()) if f.many else T.StringType()
        out.append(T.StructField(f.name, t))
        if f.resolve:
            out.append(T.StructField(f.name + "_target", t))
    return out


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.ArrayType):
        return pa.list_(pa.string())
    return pa.string()


PAGES_AT_ONCE = 64


def _first_row_numbers(batch: pa.RecordBatch, key_col: str, order_col: str) -> pa.Array | None:
    """Numbers of the rows with the smallest ``order_col`` per ``key_col``; None if that is every row."""
    keys = batch.column(key_col).to_pylist()
    orders = batch.column(order_col).to_pylist()
    best: dict = {}
    for i, (k, o) in enumerate(zip(keys, orders)):
        j = best.get(k)
        if j is None or o < orders[j]:
            best[k] = i
    if len(best) == len(keys):
        return None
    return pa.array(sorted(best.values()), pa.int64())


def _extractor(
    fields: tuple,
    keep: tuple,
    html_col: str,
    base_col: str | None,
    out_schema: T.StructType,
    first_per: tuple | None = None,
):
    arrow_fields = []
    for sf in out_schema.fields:
        arrow_fields.append((sf.name, sf.dataType))

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        htmls = batch.column(html_col).to_pylist()
        bases = batch.column(base_col).to_pylist() if base_col else [None] * len(htmls)
        cols: dict[str, list] = {}
        for f in fields:
            cols[f.name] = []
            if f.resolve:
                cols[f.name + "_target"] = []
        for text, link in zip(htmls, bases):
            elements = parse_html(text or "")
            index = tag_index(elements)
            page_base = None
            if any(f.resolve for f in fields):
                bh = base_href(elements)
                page_base = resolve_url(link, bh) if bh is not None else link
            for f in fields:
                value = evaluate(elements, f, index)
                cols[f.name].append(value)
                if f.resolve:
                    if f.many:
                        cols[f.name + "_target"].append([resolve_url(page_base, v) for v in value])
                    else:
                        cols[f.name + "_target"].append(resolve_url(page_base, value))
            release(elements)
        arrays = []
        names = []
        for name, dt in arrow_fields:
            names.append(name)
            if name in keep:
                arrays.append(batch.column(name))
            else:
                arrays.append(pa.array(cols[name], type=_arrow_type(dt)))
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            chosen = _first_row_numbers(batch, *first_per) if first_per else None
            n = batch.num_rows if chosen is None else len(chosen)
            # Few pages at a time are Python objects, however many a batch holds.
            for start in range(0, n, PAGES_AT_ONCE):
                if chosen is None:
                    yield parse(batch.slice(start, PAGES_AT_ONCE))
                else:
                    yield parse(batch.take(chosen.slice(start, PAGES_AT_ONCE)))

    return run


# Session setting: repartition pages this widely before they are parsed. Unset, or where
# they are stored in as many files, pages are parsed where they are read; it helps where a
# store is one file of one row group.
PARSE_PARTITIONS = "sifter.parse.partitions"


def extract_fields(
    pages: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str] = ("url_key",),
    html_col: str = "html",
    base_col: str | None = "link",
    first_per: tuple[str, str] | None = None,
) -> DataFrame:
    """One column per declared field, computed from one parse per page.

    ``keep`` columns pass through unchanged. Fields with ``resolve`` also get
    ``<name>_target``: the value resolved (RFC 3986) against the page's base,
    which is its first ``<base href>`` resolved against ``base_col``, else
    ``base_col`` itself; unresolvable or non-http(s) results are NULL.

    ``first_per=(key, order)`` parses, within each Arrow batch, only the row
    with the smallest ``order`` per ``key`` (a map-side partial choice; the
    caller still chooses across batches).
    """
    ship_package(pages.sparkSession)
    keep = tuple(keep)
    fields = tuple(fields)
    extra = list(first_per) if first_per else []
    need = list(dict.fromkeys(list(keep) + [html_col] + ([base_col] if base_col else []) + extra))
    src = pages.select(*need)
    partitions = pages.sparkSession.conf.get(PARSE_PARTITIONS, None)
    if partitions and not src.isStreaming and len(src.inputFiles()) < int(partitions):
        # Dealt by value: dealing rows in turn would first sort each task's pages in memory.
        src = src.repartition(int(partitions), *keep)
    in_schema = {f.name: f for f in src.schema.fields}
    out_schema = T.StructType(
        [T.StructField(k, in_schema[k].dataType, True) for k in keep] + _field_types(fields)
    )
    fn = _extractor(fields, keep, html_col, base_col, out_schema, tuple(first_per) if first_per else None)
    return src.mapInArrow(fn, out_schema)


def explode_values(df: DataFrame, column: str, pos_col: str = "pos", value_col: str = "href") -> DataFrame:
    """One row per element of an array field (and its ``_target``), with position."""
    target = column + "_target"
    others = [c for c in df.columns if c not in (column, target)]
    has_target = target in df.columns
    zipped = (
        F.arrays_zip(F.col(column).alias("v"), F.col(target).alias("t"))
        if has_target
        else F.arrays_zip(F.col(column).alias("v"))
    )
    out = df.select(*others, F.posexplode(zipped).alias(pos_col, "_z"))
    cols = [*others, F.col(pos_col).cast("int").alias(pos_col), F.col("_z.v").alias(value_col)]
    if has_target:
        cols.append(F.col("_z.t").alias("target"))
    return out.select(*cols)
