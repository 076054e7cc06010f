"""Token alignment against a plain search over all pairs of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sifter.llm.alignment import align_tokens, piece_bytes, summarise_alignments
from sifter.llm.tokens import _byte_of

# Made-up texts: writing systems, white space, special strings, and a mark that one side spells as a space.
TEXTS = [
    "Plain words, naïve Straße and 漢字 русский 🙂", "", None, " ", "a", "  two\n\nlines\t", "</s><|endoftext|><0x0A> [INST]",
    "spelt▁differently", "x" * 3000, "word " * 3000, "Plain words, naïve Straße and 漢字 русский 🙂", "1234 56.7%\r\n",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def expected(paths):
    """(ids_a, ids_b, overlaps, pairs that end together) of each text, by comparing all ranges near each other."""
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    byte_of, spelled = _byte_of(), piece_bytes(b)
    out = []
    for text in TEXTS:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [spelled[i] for i in ids_b]
        if b"".join(parts_a) != b"".join(parts_b):
            ids_a, ids_b, parts_a, parts_b = [], [], [], []
        ranges = []
        for parts in (parts_a, parts_b):
            ends = np.cumsum([len(p) for p in parts]).tolist()
            ranges.append([(e - len(p), e) for e, p in zip(ends, parts, strict=True)])
        pairs = [(i, j) for i, (s, e) in enumerate(ranges[0]) for j, (u, v) in enumerate(ranges[1]) if s < v and u < e]
        out.append((ids_a, ids_b, pairs, [(i, j) for i, j in pairs if ranges[0][i][1] == ranges[1][j][1]]))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids_a string")


def test_overlaps_and_groups(docs, paths, expected):
    aligned = align_tokens(docs, *paths, with_overlaps=True)
    got = {r.doc_id: [np.frombuffer(v, "<i4").tolist() for v in r[1:]] for r in aligned.collect()}
    assert len(got) == len(TEXTS) + 1 and len(got[None][0]) == 2
    for i, (ids_a, ids_b, pairs, together) in enumerate(expected):
        a, b, last_a, last_b, over_a, over_b = got[i]
        assert (a, b) == (ids_a, ids_b)
        assert [*zip(over_a, over_b, strict=True)] == pairs
        assert [*zip(last_a, last_b, strict=True)] == together
    assert expected[7][0] == [] and expected[6][0]


def test_summary(docs, paths, expected):
    counts = Counter((a[i], b[j]) for a, b, _, links in expected for i, j in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    got = {r.doc_id: r for r in summarise_alignments(docs.where("doc_id is not null"), *paths).collect()}
    for i, (a, b, _, links) in enumerate(expected):
        groups, s, t = [], 0, 0
        for u, v in links:
            groups.append(",".join(map(str, a[s : u + 1])) + "|" + ",".join(map(str, b[t : v + 1])))
            s, t = u + 1, v + 1
        found = [counts[a[u], b[v]] for u, v in links]
        assert got[i].asDict() == {
            "doc_id": i, "n_a": len(a), "n_b": len(b), "n_groups": len(links), "n_links": len(links),
            "n_best": sum(counts[a[u], b[v]] == best[b[v]] for u, v in links), "count_sum": sum(found),
            "groups_sha256": hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        }


def test_no_documents(docs, paths):
    assert summarise_alignments(docs.where("doc_id > 99"), *paths).collect() == []
