r"""Conversations rendered for training, with a loss mask over the assistant's tokens.

Every turn becomes ``<|turn|>role<|text|>text<|end|>``. The three marks are tokens
of their own, so no token reaches over a text's ends. A conversation is rendered
whole and encoded once with offsets; the offsets of the assistant's texts then
find their tokens by binary search.

Control strings inside roles and texts, our own and those of other chat formats,
get a backslash after their first character, and one more if there are some
already: ``[INST]`` becomes ``[\INST]`` and ``[\INST]`` becomes ``[\\INST]``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sifter.llm.texts import map_texts
from sifter.session import cut_lineage

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
# Control strings of common chat formats and tokenizers. Each begins with a character that none has inside.
CONTROLS = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"
_PLAIN = re.compile(rf"([<\[])(\\*){_REST}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_REST}")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str | None, str | None]], learn: str) -> tuple[str, list[int]]:
    """The turns (role, text) as one string, and where the texts of the role ``learn`` start and end in it."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
        if role == learn:
            spans += [size + len(head), size + len(head) + len(body)]
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The roles and texts that ``render`` was given (NULL as '')."""
    for turn in formatted.split(TURN)[1:]:
        role, text = turn.removesuffix(END).split(TEXT)
        yield unescape(role), unescape(text)


def chat_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer with the template's marks as further tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([*MARKS])
    return tokenizer


def masked_tokens(tokenizer: Tokenizer, formatted: str, spans: list[int]) -> tuple[list[int], np.ndarray]:
    """Token ids of the string, and which of them start inside the spans."""
    found = tokenizer.encode(formatted, add_special_tokens=False)
    bounds = np.searchsorted([start for start, _ in found.offsets], spans)
    changes = np.zeros(len(found.ids) + 1, np.int8)
    np.add.at(changes, bounds[::2], 1)
    np.add.at(changes, bounds[1::2], -1)
    return found.ids, np.cumsum(changes[:-1], dtype=np.int8)


def learned_text(tokenizer: Tokenizer, ids: np.ndarray, mask: np.ndarray) -> str:
    """All text under the mask, as it was before escaping."""
    edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2).tolist()
    return "".join(unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in edges)


def format_conversations(
    turns: DataFrame, tokenizer_path: str, learn: str = "assistant", most_turns: int = 1000, most_bytes: int = 1 << 22
) -> DataFrame:
    """Render and encode conversations given as rows (conv_id, turn, role, text).

    Returns conv_id, part, whole, n_turns, formatted (the string), ids (binary,
    little-endian 32-bit) and mask (binary, a byte 1 for each token of a text whose
    role is ``learn``). Rows are taken by turn, ties by role and text, NULL first.

    A conversation is one row, with ``whole`` true. One of more than ``most_turns``
    rows or ``most_bytes`` of text would not fit a task: its turns are spread by their
    order, and it has several rows, ordered by ``part``, whose strings and tokens
    follow each other without a gap. NULL roles and texts count as empty, repeated
    rows stay, rows with a NULL conv_id are one conversation; an empty table gives
    none; other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = turns.sparkSession.sparkContext.broadcast(file.read())
    columns = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    turns = turns.select(*(F.col(c).cast(t).alias(c) for c, t in columns.items()))
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns"), F.sum(F.octet_length("text")).alias("bytes"))
    long = cut_lineage(sizes.where((F.col("turns") > most_turns) | (F.col("bytes") > most_bytes)), "long-conversations")
    known = long.select(F.col("conv_id").alias("__id"), F.lit(True).alias("__long"))
    turns = turns.join(known, turns.conv_id.eqNullSafe(F.col("__id")), "left").select(
        *columns, F.col("__long").isNotNull().alias("split")
    )
    order = [F.when(F.col("split"), c) for c in (F.col("turn"), F.col("role"), F.substring("text", 1, 50))]
    placed = turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", "turn", "role", "text")

    def conversations(batches):
        """Runs of rows to render together: (conv_id, split, turns)."""
        rows = (row for batch in batches for row in zip(*batch, strict=True))
        for (conv_id, split), group in groupby(rows, key=lambda row: (row[0], row[4])):
            held, size = [], 0
            for _, _, role, text, _ in group:
                held.append((role, text))
                size += len(text or "")
                if split and (len(held) >= most_turns or 4 * size >= most_bytes):
                    yield conv_id, split, held
                    held, size = [], 0
            if held:
                yield conv_id, split, held

    def rows(batches):
        tokenizer = chat_tokenizer(shared.value)
        names = ("conv_id", "part", "whole", "n_turns", "formatted", "ids", "mask")
        out, size = {n: [] for n in names}, 0
        # Ranges are numbered in order, and so are the parts within one.
        part = TaskContext.get().partitionId() << 32
        for conv_id, split, held in conversations(batches):
            formatted, spans = render(held, learn)
            ids, mask = masked_tokens(tokenizer, formatted, spans)
            row = (conv_id, part, not split, len(held), formatted, np.array(ids, "<i4").tobytes(), mask.tobytes())
            for name, value in zip(names, row, strict=True):
                out[name].append(value)
            part, size = part + 1, size + len(formatted)
            if size > most_bytes:
                yield out
                out, size = {n: [] for n in names}, 0
        yield out

    schema = "conv_id long, part long, whole boolean, n_turns long, formatted string, ids binary, mask binary"
    return map_texts(placed, {**columns, "split": "boolean"}, rows, schema)


def summarise_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What a reader gets back from ``format_conversations``' strings, tokens and masks.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, each with a
    line feed after it), loss_chars and loss_sha256 (of all text under the mask) and
    formatted_chars. Texts of split conversations are brought together in order and
    hashed as they pass, never held whole.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = formatted.sparkSession.sparkContext.broadcast(file.read())
    contents = ("turns", "loss")

    def read(batches):
        tokenizer = chat_tokenizer(shared.value)
        for strings, ids, masks, whole in batches:
            out = {"formatted_chars": [*map(len, strings)], "loss_chars": [], "turns": [], "loss": []}
            for string, tokens, mask, all_here in zip(strings, ids, masks, whole, strict=True):
                turns = "".join(f"{role}\n{text}\n" for role, text in read_turns(string)).encode()
                loss = learned_text(tokenizer, np.frombuffer(tokens, "<i4"), np.frombuffer(mask, np.int8))
                out["loss_chars"].append(len(loss))
                for name, value in zip(contents, (turns, loss.encode()), strict=True):
                    out[name].append(hashlib.sha256(value).digest() if all_here else value)
            yield out

    columns = {"formatted": "string", "ids": "binary", "mask": "binary", "whole": "boolean"}
    texts = map_texts(formatted, columns, read, "formatted_chars long, loss_chars long, turns binary, loss binary", carry=True)
    texts = texts.select("row.conv_id", "row.part", "row.whole", "row.n_turns", "formatted_chars", "loss_chars", *contents)
    placed = texts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    counts = ("n_turns", "formatted_chars", "loss_chars")

    def join(batches):
        rows = (row for batch in batches for row in zip(*batch, strict=True))
        for conv_id, parts in groupby(rows, key=lambda row: row[0]):
            sums, hashes = np.zeros(len(counts), np.int64), [hashlib.sha256(), hashlib.sha256()]
            for _, whole, turns, loss, *sizes in parts:
                sums += sizes
                if whole:
                    digests = [turns, loss]
                else:
                    for made, value in zip(hashes, (turns, loss), strict=True):
                        made.update(value)
                    digests = [made.digest() for made in hashes]
            out = {n: [int(v)] for n, v in zip(counts, sums, strict=True)}
            yield out | {"conv_id": [conv_id], "turns_sha256": [digests[0].hex()], "loss_sha256": [digests[1].hex()]}

    types = {"conv_id": "bigint", "whole": "boolean", "turns": "binary", "loss": "binary", **dict.fromkeys(counts, "bigint")}
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_texts(placed, types, join, schema)
