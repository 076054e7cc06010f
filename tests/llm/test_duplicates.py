"""Near copies, repeated strings and copied passages against brute force."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from sifter.llm import paragraphs, repeats, simhash, texts

# Made-up prose: random words, with copies planted below.
RND = random.Random(7)
WORDS = ["".join(RND.choice("abcdeéß") for _ in range(RND.randrange(1, 9))) for _ in range(400)]


def prose(n):
    return " ".join(RND.choice(WORDS) for _ in range(n))


PASSAGE = prose(60)
ORIGINAL = prose(300)
TEXTS = [
    ORIGINAL, ORIGINAL, ORIGINAL.replace(" a", " b", 1), prose(80) + " " + PASSAGE + " " + prose(50), prose(200),
    prose(30) + "\n" + PASSAGE, "ab" * 400, "x" + "ab" * 90, "", None, " ", None, "two words", prose(40),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i + 1, t, "clash") for i, t in enumerate(TEXTS)] + [(5, TEXTS[4], "again"), (None, ORIGINAL, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)


def slow_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_word_blocks_show_each_window_once(monkeypatch):
    words = prose(200).encode().split()
    for block in (1, 7, 50, 10_000):
        seen = [tuple(b[i : i + 3]) for b in texts.word_blocks(b" ".join(words), 2, block) for i in range(len(b) - 2)]
        assert seen == list(zip(words, words[1:], words[2:], strict=False))
    assert [*texts.word_blocks(b" one two ", 2, 1)] == [[b"one", b"two"]] and not [*texts.word_blocks(b" \n", 2)]


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_near_fingerprints_have_the_components_of_all_near_pairs(spark, max_bits):
    prints = [RND.getrandbits(64) for _ in range(8)]
    prints += [p ^ (1 << RND.randrange(64)) ^ (1 << RND.randrange(64)) ^ (RND.random() < 0.5) for p in prints for _ in range(4)]
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits)

    def groups(pairs):
        own = {p: {p} for p in signed}
        for a, b in pairs:
            if own[a] is not own[b]:
                own[a] |= own[b]
                own.update(dict.fromkeys(own[a], own[a]))
        return {frozenset(g) for g in own.values()}

    near = [(a, b) for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    assert groups((r[0], r[1]) for r in links.collect()) == groups(near)


def test_simhash_groups(docs):
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect()]
    assert len(got) == len(TEXTS) + 2 and (None, slow_fingerprint(ORIGINAL), 1) in got
    component = {i: c for i, _, c in got}
    assert all(p == slow_fingerprint(TEXTS[i - 1]) for i, p, _ in got if i)
    assert component[2] == 1 and {component[i] for i in (9, 10, 11, 12)} == {9} and component[5] == 5
    assert simhash.simhash_groups(docs.where("doc_id > 99")).count() == 0


@pytest.mark.parametrize("length,most_together", [(50, 50_000), (21, 50_000), (50, 1)])
def test_removed_bytes_equal_brute_force(docs, monkeypatch, length, most_together):
    first, expected = {}, {}
    for i, text in enumerate(TEXTS, 1):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first.setdefault(data[at : at + length], i) < i:
                covered[at : at + length] = b"\1" * length
        expected[i] = {at for at, c in enumerate(covered) if c}
    found = {i: set() for i in expected}
    for r in repeats.find_repeats(docs, length, most_together=most_together).collect():
        found[r.doc_id].update(range(r.begin, r.end))
    assert found == expected
    if (length, most_together) == (50, 50_000):
        cut = {r.row.doc_id: r for r in repeats.without_repeats(docs).collect()}
        assert all(cut[i].n_removed == len(gone) for i, gone in expected.items())
        assert cut[None].kept.decode() == ORIGINAL and cut[10].kept == b""
        assert repeats.remove_repeats(docs).columns == docs.columns


def test_copies_are_not_brought_together(spark, monkeypatch):
    cut = []
    fragments = repeats._fragments
    monkeypatch.setattr(repeats, "_fragments", lambda texts, places: cut.append(places.count()) or fragments(texts, places))
    rows = [(i, f"{prose(20)} {PASSAGE} {prose(20)}") for i in range(40)]
    found = repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(1, 40))
    # Only the passage's edges differ between documents; its inside is a copy in all but the first.
    assert sum(cut) < 40 * len(PASSAGE) / 16 / 2


def test_shards_merge_like_one_text(monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 300)
    fragments = list({prose(15).encode()[: RND.randrange(60, 90)] for _ in range(60)}) + [PASSAGE.encode()[k : k + 70] for k in range(9)]
    docs = [RND.randrange(100) for _ in fragments]
    least = {}
    for f, d in zip(fragments, docs, strict=True):
        for i in range(len(f) - 49):
            least[f[i : i + 50]] = min(d, least.get(f[i : i + 50], d))
    for f, found in zip(fragments, repeats.first_holders(fragments, docs, 50), strict=True):
        assert found.tolist() == [least[f[i : i + 50]] for i in range(len(f) - 49)]


def test_copied_passages(docs):
    found = {(r.doc_id, r.first_doc) for r in paragraphs.copied_passages(docs).collect()}
    assert {(2, 1), (3, 1), (6, 4)} <= found
    assert {i for i, _ in found} <= {2, 3, 6}
    assert paragraphs.copied_passages(docs.where("doc_id > 99")).count() == 0


def test_overlapping_passages_of_one_document_are_no_copies(spark):
    same = " ".join(WORDS[:3] * 40)
    rows = [(1, same), (2, prose(300)), (3, prose(120) + " " + PASSAGE), (4, PASSAGE.replace(" a", " b", 1))]
    found = paragraphs.copied_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc) for r in found} == {(4, 3)}


def test_copied_paragraphs_equal_brute_force(spark):
    base = [prose(n) for n in (1, 3, 5, 9, 12, 20, 30, 45, 60, 60, 90)]
    # Made-up copies: some words of each paragraph are replaced, and copies are copied again.
    lines = list(base)
    for _ in range(90):
        words = RND.choice(lines).split(" ")
        for _ in range(RND.randrange(3)):
            words[RND.randrange(len(words))] = "new" + RND.choice(WORDS)
        lines.append(" ".join(words))
    RND.shuffle(lines)
    rows = [(i, f" {prose(25)}\r\n\n{line.upper() if i % 2 else line} \n{prose(4)}") for i, line in enumerate(lines)]

    def shingles(line):
        words = line.encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    found = [(i, m.start(), m.end(), shingles(m[0])) for i, t in rows for m in re.finditer(r"\S(.*\S)?", t)]
    group = list(range(len(found)))
    for a, (*_, x) in enumerate(found):
        for b, (*_, y) in enumerate(found[:a]):
            if group[a] != group[b] and 5 * len(x & y) >= 4 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min(found[k][0] for k, h in enumerate(group) if h == g) for g in set(group)}
    text = dict(rows)
    expected = {
        (i, len(text[i][:begin].encode()), len(text[i][:end].encode()), first[g])
        for (i, begin, end, _), g in zip(found, group, strict=True)
        if first[g] < i
    }
    docs = spark.createDataFrame([*rows, rows[0], (None, rows[1][1]), (999, None)], "doc_id long, text string")
    assert {tuple(r) for r in paragraphs.copied_paragraphs(docs).collect()} == expected
    assert paragraphs.copied_paragraphs(docs.where("doc_id > 99999")).count() == 0


def test_lines_of_one_template_are_not_paired(spark):
    # Made-up shingles: all sets share the first 30 and have 30 of their own; the last two are nearly the same.
    rows = [(i, [*range(30), *range(1000 * i + 100, 1000 * i + 130)]) for i in range(2000)]
    rows.append((2000, rows[-1][1][:-1]))
    sets = spark.createDataFrame(rows, "key long, shingles array<long>")
    members = paragraphs._with_hubs(paragraphs._rare_shingles(sets)).collect()
    assert {r.key for r in members} == {1999, 2000} and len(members) <= 24


def test_lines_in_blocks_have_the_same_shingles(monkeypatch):
    texts = ["\n".join(prose(n) for n in (3, 40, 7)).encode(), None, b" ", prose(90).encode()]

    def rows():
        made = [*paragraphs._paragraph_rows(False)(iter([([1, 2, 3, 4], texts)]))]
        return [r for m in made for r in zip(*m.values(), strict=True)]

    whole = rows()
    monkeypatch.setattr(paragraphs, "LINES_BLOCK", 30)
    monkeypatch.setattr(paragraphs, "TEXT_BLOCK", 50)
    assert rows() == whole and len(whole) == 4
