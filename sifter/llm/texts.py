"""Words of texts and the Arrow plumbing that the text operators share.

Texts are handled as UTF-8 bytes. ASCII lower-casing and splitting at ASCII
white space are then single calls of ``bytes``, and offsets are byte offsets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sifter.session import remove_now, scratch_path, ship_package, write_scratch

# A-Z become a-z; ASCII characters other than letters and digits become spaces.
ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
    for b in range(256)
)
_SPACE = re.compile(rb"[ \t-\r]")


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return (text or b"").translate(ALNUM).split()


def word_blocks(text: bytes | None, overlap: int = 0, block: int = 1 << 22) -> Iterator[list[bytes]]:
    """Lower-cased words between ASCII white space, in lists of bounded size.

    Each list after the first begins with the last ``overlap`` words of the one
    before, so windows of ``overlap + 1`` words are all seen, each once. A text
    without words gives no list.
    """
    text, start, words, seen = text or b"", 0, [], 0
    while start < len(text):
        cut = _SPACE.search(text, start + block)
        end = cut.start() if cut else len(text)
        words += text[start:end].lower().split()
        if len(words) > overlap or (not cut and len(words) > seen):
            yield words
            words = words[len(words) - overlap :] if overlap < len(words) else words
            seen = len(words)
        start = end if cut else len(text)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The store folder's ``documents`` table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that stores a DataFrame as ``cut_lineage`` does; its tables go when the block ends."""
    paths: list[str] = []

    def store(df: DataFrame, name: str) -> DataFrame:
        paths.append(scratch_path(spark, name))
        return write_scratch(df, paths[-1])

    try:
        yield store
    finally:
        for path in paths:
            remove_now(spark, path)


def map_texts(
    docs: DataFrame,
    columns: dict[str, str],
    rows: Callable[[Iterator[list[list]]], Iterator[dict[str, list]]],
    schema: str,
    carry: bool = False,
    at_once: int | None = None,
    arrays: bool = False,
) -> DataFrame:
    """Run ``rows`` over the tasks' Arrow batches and return its columns.

    ``columns`` maps the names of the columns to read to SQL types they are cast
    to; only these leave the JVM. ``rows`` gets an iterator of batches, each a
    list of columns (Python lists), and yields dicts of output columns (lists or arrays). With
    ``carry`` it yields one row for each it gets, and the result begins with the
    whole input row as a struct named ``row``, so that no column name can clash.
    ``at_once`` bounds the rows that are Python objects at a time, however many a batch holds.
    With ``arrays`` the columns, numbers without NULLs, come as numpy arrays instead of lists.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(
        *([F.struct("*").alias("row")] if carry else []),
        *(F.col(f"`{c}`").cast(t).alias(c) for c, t in columns.items()),
    )
    added = StructType.fromDDL(schema)
    types = [(f.name, _arrow_type(f.dataType.simpleString())) for f in added]
    result = StructType([*source.schema.fields[: int(carry)], *added.fields])

    def run(batches):
        held = []

        def read():
            for batch in batches:
                for start in range(0, batch.num_rows, at_once) if at_once else (0,):
                    part = batch.slice(start, at_once)
                    held[:] = part.columns[: int(carry)]
                    yield [c.to_numpy() if arrays else c.to_pylist() for c in part.columns[int(carry) :]]

        for out in rows(read()):
            made = [c if isinstance(c := out[name], pa.Array) else pa.array(c, kind) for name, kind in types]
            yield pa.RecordBatch.from_arrays([*held, *made], names=[*["row"] * carry, *(n for n, _ in types)])

    return source.mapInArrow(run, result)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
        "binary": pa.binary(), "boolean": pa.bool_(),
    }[name]
