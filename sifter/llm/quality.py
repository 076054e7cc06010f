"""Line-first quality rules, in built-in Spark expressions only.

Each line is judged by itself: lines that are navigation, boilerplate or badly
punctuated go, and a document that loses too much of its text this way is
rejected, as is one that is too short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.texts import documents

WHITE = "[ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"
# Marks that end or part sentences: Latin and Greek; Arabic and Urdu; Devanagari; CJK; Ethiopic; Armenian; Burmese; Khmer.
SENTENCE_MARKS = "[.!?,;:…·" "؟،؛۔" "।॥" "。！？、，；：" "።፣፤፥፧" "։՝՞՜" "၊။" "។៕" "]"
# Writing that parts sentences with spaces or by other means.
UNMARKED_LETTERS = "[\\p{IsThai}\\p{IsLao}\\p{IsTibetan}\\p{IsMongolian}]"
# A word with two or more marks in a row that prose doesn't put there.
CLUTTERED_WORD = "[^ ](?:[#*$%&|<>=_~]{2,}|!{2,})(?= |$)"
# Four or more short items, parted by menu signs.
MENU = "^[^|»›•·>]{0,60}+(?:[|»›•·>][^|»›•·>]{1,60}+){3,}+$"
BOILERPLATE = (
    "(?i)\\b(?:accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    "|skip to (?:main )?content|click here|sign up for our|subscribe to our|back to top|lorem ipsum"
    "|add to cart|share this (?:page|article|post))\\b"
)
WINDOW = 3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE + "+"), "")


def failed_line(line: Column, least_words: int = 12) -> Column:
    """Whether a line that has words is navigation, boilerplate or badly punctuated.

    Boilerplate phrases only fail short lines, as prose may quote them. Of
    punctuation, a line fails if marks clutter a third of its words, or if it
    has ``least_words`` words and no sentence mark at all, unless its writing uses none.
    """
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    clutter = F.length(line) - F.length(F.regexp_replace(line, CLUTTERED_WORD, ""))
    return (
        line.rlike(MENU)
        | ((F.length(line) < 200) & line.rlike(BOILERPLATE))
        | ((spaces >= least_words - 1) & ~line.rlike(f"{SENTENCE_MARKS}|{UNMARKED_LETTERS}"))
        | (line.rlike(CLUTTERED_WORD) & (clutter >= spaces + 1))
    )


def _repeat_words(words: Column, windows: Column) -> Column:
    """Words inside windows that occur at least twice, by sorting the windows' hashes."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(
        placed,
        F.slice(placed, 2, F.greatest(F.size(windows), F.lit(1))),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(pairs)))
    return F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc.n + F.least(F.lit(WINDOW), i - acc.last)).alias("n")),
        lambda acc: acc.n,
    )


def quality_rules(
    docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeat: float = 0.5, max_lost: float = 0.5
) -> DataFrame:
    """Judge every row of ``docs`` and clean its text line by line.

    Returns one row per input row: ``row`` (the input row as a struct, so that no
    column name can clash), the counts n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words, ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeat`` of them in repeated three-word windows),
    ``clean_text`` (the lines that pass) and ``kept`` (not base_failed, and at most
    ``max_lost`` of the characters lost with failed lines). A NULL or empty text
    has no words and is not kept; its clean_text is empty.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "row",
        "text",
        _words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"),
    )
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    measured = split.withColumns(
        {"windows": windows, "passed": F.filter("lines", lambda x: ~failed_line(x))}
    )
    lost = F.length(F.array_join("lines", "")) - F.length(F.array_join("passed", ""))
    counted = measured.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0).cast("long"))
        .otherwise(_repeat_words(F.col("words"), F.col("windows")))
        .alias("n_repeat_words"),
        (lost <= max_lost * F.length(F.array_join("lines", ""))).alias("enough"),
        F.array_join("passed", "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = (~failed & F.col("enough")).alias("kept")
    # A generator keeps later filters above it; pushed below, they would compute all of this again.
    return counted.select("row", F.inline(F.array(F.struct(*counts, failed.alias("base_failed"), kept, "clean_text"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts, and whether the quality rules keep it."""
    judged = quality_rules(documents(spark, folder))
    return judged.select("row.doc_id", *(c for c in judged.columns if c not in ("row", "clean_text")))
