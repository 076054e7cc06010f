"""Token counts, ids and packing against the tokenizer library on whole texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sifter.llm.packing import difference, pack_documents, share_out
from sifter.llm.tokens import count_tokens

# Made-up texts with odd white space, writing systems and special strings.
TEXTS = [
    "Plain words, and more  words.\n\n Indented \t text ", "", None, " ", "a", "  two", "end<|endoftext|> mid <|endoftext|>",
    "naïve Straße 漢字 русский 🙂🙂 it's we'll I'D", "x" * 5000, "word " * 9000, "tab\tnew\r\nline no-break wide", "1234 56.7%",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "again"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts(docs, path):
    whole = Tokenizer.from_file(path)
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect())
    texts = [(-1, "no id"), (0, TEXTS[0]), *enumerate(TEXTS)]
    assert got == sorted((i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in texts)
    assert count_tokens(docs.where("doc_id > 99"), path).count() == 0


def test_other_tokenizers_take_whole_texts(docs, path):
    other = os.path.join(os.path.dirname(path), "word_bpe_49k.json")
    whole = Tokenizer.from_file(other)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, other).collect() if r.doc_id is not None}
    assert got == {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_packing_is_an_exact_round_trip(docs, path):
    whole = Tokenizer.from_file(path)
    found, windows = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.where("n_tokens = 'clash'"), path, capacity=256).collect():
        assert zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for _, part, _ in sorted(found[i]) for x in part] == ids and found[i][0][2] == len(ids)
    for placed in windows.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 256


def test_differencing_balances_and_windows_rise():
    windows = difference([9, 8, 7, 6, 5, 4, 3, 2, 1], 3)
    assert sorted(i for w in windows for i in w) == list(range(9))
    assert all(14 <= sum(9 - i for i in w) <= 16 for w in windows)
    assert sorted(map(len, share_out([6, 6, 6], 10))) == [1, 1, 1]
    assert share_out([], 10) == []
