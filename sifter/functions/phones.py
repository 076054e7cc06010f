"""Phone splitting: the cleaning step's ``str.split(r',\\s*')`` in Spark.

The cut is a comma plus the run of whitespace right after it, where
whitespace is what Python's ``\\s`` matches on text: U+0009 to U+000D,
U+001C to U+001F, space, U+0085 and the Unicode separators (Zs, Zl, Zp, so
U+00A0 and U+2000 to U+200A too). Java's ``\\s`` is ASCII only, hence the
explicit class. U+200B is not whitespace. Nothing else is trimmed and empty
pieces stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comma and the whitespace run after it (Python's Unicode \s, spelled out).
PHONE_SEP = r",[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]*"
# Whitespace as in PHONE_SEP, for "blank" tests.
WHITESPACE_CLASS = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
# Nine digits, not starting with 0, alone or after a trunk or country prefix.
_USABLE_DIGITS = "^(?:0|994|00994)?([1-9][0-9]{8})$"


def split_number(c) -> Column:
    """Array of phone pieces; NULL stays NULL, '' gives ['']."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, PHONE_SEP, -1)


def piece_count(c) -> Column:
    """Number of pieces ``split_number`` gives, 0 for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(split_number(c))).cast("int")


def split_phones(df: DataFrame, src: str = "number", dst: str = "phones") -> DataFrame:
    return df.withColumn(dst, split_number(src))


def explode_phones(
    df: DataFrame, src: str = "phones", dst: str = "phone", pos: str = "phone_pos"
) -> DataFrame:
    """One row per piece with its 0-based position; a NULL list gives one NULL row.

    ``posexplode_outer`` keeps the rows whose number is missing, which plain
    ``explode`` would drop. No shuffle.
    """
    others = [c for c in df.columns if c != src]
    out = df.select(*others, F.posexplode_outer(src).alias("__pos", "__phone"))
    return out.select(
        *others,
        F.coalesce(F.col("__pos"), F.lit(0)).cast("int").alias(pos),
        F.col("__phone").alias(dst),
    )


def phone_rows(df: DataFrame, src: str = "number") -> DataFrame:
    """Split ``src`` and give each piece its own row (phone_pos, phone)."""
    return explode_phones(df.withColumn("__phones", split_number(src)), "__phones")


def is_blank(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike("^" + WHITESPACE_CLASS + "+$")


def usable_phone(c) -> Column:
    """The phone that a text gives, as +994 and nine digits, however it is written; else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(F.regexp_replace(c, "[^0-9]", ""), _USABLE_DIGITS, 1)
    return F.when(digits != "", F.concat(F.lit("+994"), digits))
