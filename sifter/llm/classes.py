"""Scoring documents with a Brown class-based bigram model.

Every training word has a class of its own, learned from its neighbours:

1. The most frequent words, and the endings of all others, are the types that exchange
   clustering assigns to classes: a type moves to the class that raises the likelihood of
   the corpus's type pairs most, until none moves.
2. Each other word then takes the class that makes the classes before and after all its
   places most likely.

A word's probability is that of its class after the class before, times that of the word
in its class. Only words not met in training have the class of their ending.

Texts are split into words once and stored as numbers. A bounded table of frequent words is
broadcast; all other words stay in a table, which the documents' rare words are joined with.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.language import fold
from sifter.llm.texts import documents, map_texts, word_blocks
from sifter.session import cut_lineage

END = b""  # no word is empty, so this stands for the end of a text
SMOOTHING = 0.1
OTHER_ENDING = ""
TEXTS_AT_ONCE = 1000
PLACES_HELD = 1 << 21


def count_words(docs: DataFrame, text_col: str = "text", most_held: int = 300_000) -> DataFrame:
    """(word, n) over all texts, each text's end counted as END; summed up in tasks first."""

    def rows(batches):
        held: Counter = Counter()
        for (texts,) in batches:
            for text in texts:
                held[END] += 1
                for words in word_blocks(text):
                    held.update(words)
                if len(held) > most_held:
                    yield {"word": list(held), "n": list(held.values())}
                    held.clear()
        yield {"word": list(held), "n": list(held.values())}

    counted = map_texts(docs, {text_col: "binary"}, rows, "word binary, n long", at_once=TEXTS_AT_ONCE)
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The words above a count that at most ``most`` words reach, most frequent first."""
    level = F.floor(F.log2("n") * 16)
    sizes = sorted((r[0], r[1]) for r in counts.groupBy(level).count().collect())
    least, total = None, 0
    while sizes and total + sizes[-1][1] <= most:
        least, n = sizes.pop()
        total += n
    if least is None:
        return []
    return sorted(((bytes(r.word), r.n) for r in counts.where(level >= least).collect()), key=lambda x: (-x[1], x[0]))


def exchange_classes(pairs: np.ndarray, n_classes: int, most_passes: int = 20) -> np.ndarray:
    """A class for each type, from the counts of types (rows) followed by types (columns)."""

    def f(x):
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(np.float64)
    n_types = len(pairs)
    own = np.arange(n_types) % n_classes
    member = np.eye(n_classes)[own]
    joint = member.T @ pairs @ member
    every = np.arange(n_classes)
    for _ in range(most_passes):
        moved = 0
        for t in np.argsort(-pairs.sum(1), kind="stable"):
            old, own[t] = own[t], -1
            others = own >= 0
            after = np.bincount(own[others], pairs[t][others], n_classes)
            before = np.bincount(own[others], pairs[:, t][others], n_classes)
            itself = pairs[t, t]
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= itself
            gain = (f(joint + after) - f(joint)).sum(1) + (f(joint.T + before) - f(joint.T)).sum(1)
            same = joint[every, every]
            gain += f(same + after + before + itself) + f(same) - f(same + after) - f(same + before)
            for total, more in ((joint.sum(1), after.sum() + itself), (joint.sum(0), before.sum() + itself)):
                gain -= f(total + more) - f(total)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            moved += new != old
            own[t] = new
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += itself
        if not moved:
            break
    return own


@dataclass
class WordTypes:
    """The types that are clustered first: frequent words, END being the first, and endings."""

    n_single: int  # so many of the most frequent words are a type each
    of_place: np.ndarray  # the type of each frequent word, by its place in the order
    endings: dict[str, int]  # types of the words that have none of their own

    def of_words(self, words: list[bytes]) -> list[int]:
        other = self.endings[OTHER_ENDING]
        return [self.endings.get(w.decode()[-2:], other) for w in words]

    def of_tokens(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(tokens < 0, ~tokens, self.of_place[np.maximum(tokens, 0)])


def word_types(counts: DataFrame, frequent: list[bytes], n_words: int = 700, n_endings: int = 300) -> WordTypes:
    """Give the most frequent words a type each, and the frequent endings of all other words."""
    single = frequent[:n_words]
    own = counts.sparkSession.createDataFrame([(w,) for w in single], "word binary")
    ends = F.right(F.col("word").cast("string"), F.lit(2)).alias("ending")
    grouped = counts.join(own, "word", "left_anti").groupBy(ends).agg(F.sum("n").alias("n"))
    top = grouped.orderBy(F.desc("n"), "ending").limit(n_endings).collect()
    endings = {r.ending: len(single) + i for i, r in enumerate(top)} | {OTHER_ENDING: len(single) + len(top)}
    types = WordTypes(len(single), np.arange(len(frequent)), endings)
    types.of_place[len(single) :] = types.of_words(frequent[len(single) :])
    return types


def _encode(shared):
    """Texts as numbers, closed by END, and their rare words in order.

    A frequent word's number is its place; that of a rare word is negative, ``~`` its type.
    """

    def rows(batches):
        (place, types), key = shared.value, TaskContext.get().partitionId() << 36
        for ids, texts, learned, wanted in batches:
            tokens, rare = [], []
            for text in texts:
                parts, others = [], []
                for words in word_blocks(text):
                    places = np.fromiter(map(place.get, words, repeat(-1)), np.int32, len(words))
                    new = np.flatnonzero(places < 0)
                    others += (found := [words[i] for i in new.tolist()])
                    places[new] = np.invert(np.array(types.of_words(found), np.int32))
                    parts.append(places.tobytes())
                tokens.append(b"".join([*parts, np.int32(0).tobytes()]))
                rare.append(others)
            keys = np.arange(key, key + len(ids))
            key += len(ids)
            yield {"key": keys, "doc_id": ids, "learned": learned, "wanted": wanted, "tokens": tokens, "rare": rare}

    return rows


def _typed_texts(batches, types: WordTypes):
    """Numbers, types and rare words of each batch's texts, one text after the other."""
    for tokens, rare in batches:
        places = np.frombuffer(b"".join(tokens), np.int32)
        yield places, types.of_tokens(places), [w for words in rare for w in words]


def _count_pairs(texts: DataFrame, columns: dict[str, str], numbers, n: int) -> np.ndarray:
    """How often each of ``n`` numbers follows each other one in the texts; all texts end with the same."""

    def rows(batches):
        total = np.zeros(n * n, np.int64)
        for found in numbers(batches):
            total += np.bincount(np.roll(found, 1).astype(np.int64) * n + found, minlength=n * n)
        pairs = np.flatnonzero(total)
        yield {"pair": pairs, "n": total[pairs]}

    found = map_texts(texts, columns, rows, "pair long, n long", at_once=TEXTS_AT_ONCE)
    found = found.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(n * n)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"]
    return pairs.reshape(n, n)


def log_transitions(joint: np.ndarray) -> np.ndarray:
    """log10 P(class | class before), smoothed with the classes' shares."""
    share = (joint.sum(0) + 1) / (joint.sum() + len(joint))
    return np.log10((joint + share) / (joint.sum(1, keepdims=True) + 1))


def _byte_strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _neighbours(shared, n_classes: int):
    """For words without a type of their own: the class before each of their places, and the one after."""

    def together(held):
        codes = np.sort(np.concatenate(held))
        ends = np.flatnonzero(np.diff(codes >> 16, append=-1)) + 1
        around = np.stack([codes >> 8 & 255, (codes & 255) + n_classes], 1).astype(np.uint8)
        return {"place": codes[ends - 1] >> 16, "word": [END] * len(ends), "around": _byte_strings(around, 2 * ends)}

    def rows(batches):
        types, owner = shared.value
        held, size = [np.zeros(0, np.int64)], 0
        for places, own, words in _typed_texts(batches, types):
            classes = owner[own]
            # The first text follows an END, as the others do.
            codes = places.astype(np.int64) << 16 | np.roll(classes, 1) << 8 | np.roll(classes, -1)
            rare = codes[places < 0]
            around = np.stack([rare >> 8 & 255, (rare & 255) + n_classes], 1).astype(np.uint8)
            ends = 2 * np.arange(1, len(rare) + 1)
            yield {"place": np.full(len(rare), -1), "word": words, "around": _byte_strings(around, ends)}
            held.append(codes[places >= types.n_single])
            size += len(held[-1])
            if size > PLACES_HELD:
                yield together(held)
                held, size = held[:1], 0
        yield together(held)

    return rows


def _best_classes(gains: np.ndarray):
    """Each word's count and best class, from rows sorted by word."""
    width = len(gains)

    def best(places, words, counts):
        return {"place": places, "word": words, "n": counts.sum(1) // 2, "class": (counts @ gains).argmax(1)}

    def rows(batches):
        last = None  # word whose rows may go on in the next batch
        for places, words, around in batches:
            if not places:
                continue
            place, word = np.array(places), np.array(words, object)
            new = np.concatenate([[True], (place[1:] != place[:-1]) | (word[1:] != word[:-1])])
            cells = np.repeat((np.cumsum(new) - 1) * width, [len(a) for a in around])
            counts = np.bincount(cells + np.frombuffer(b"".join(around), np.uint8), minlength=new.sum() * width)
            counts, place, word = counts.reshape(-1, width), place[new], word[new]
            if last and (last[0][0], last[1][0]) == (place[0], word[0]):
                counts[0] += last[2][0]
            elif last:
                yield best(*last)
            yield best(place[:-1], word[:-1], counts[:-1])
            last = place[-1:], word[-1:], counts[-1:]
        if last:
            yield best(*last)

    return rows


def word_classes(texts: DataFrame, types: WordTypes, n_classes: int = 64) -> tuple[np.ndarray, DataFrame]:
    """Classes of the types, and (place, word, n, class) of every word that is no type by itself.

    ``texts`` are encoded; frequent words have their place and no word, others the place -1.
    There are at most 128 classes.
    """
    n_types = len(types.endings) + types.n_single
    columns = {"tokens": "binary", "rare": "array<binary>"}
    shared = texts.sparkSession.sparkContext.broadcast(types)
    pairs = _count_pairs(texts, columns, lambda batches: (own for _, own, _ in _typed_texts(batches, shared.value)), n_types)
    owner = exchange_classes(pairs, min(n_classes, n_types))
    member = np.eye(int(owner.max()) + 1)[owner]
    joint = member.T @ pairs @ member
    after = log_transitions(joint)
    gains = np.concatenate([after - np.log10(joint.sum(0) + 1), after.T])
    shared = texts.sparkSession.sparkContext.broadcast((types, owner))
    schema = "place long, word binary, around binary"
    around = map_texts(texts, columns, _neighbours(shared, len(joint)), schema, at_once=TEXTS_AT_ONCE)
    around = around.repartition("place", "word").sortWithinPartitions("place", "word")
    columns = {"place": "bigint", "word": "binary", "around": "binary"}
    found = map_texts(around, columns, _best_classes(gains), "place long, word binary, n long, class long")
    return owner, cut_lineage(found, "word-classes")


def _class_sequences(shared):
    """Every text as the classes of its words, with the sum of their smoothed log10 counts."""

    def rows(batches):
        owner, count, class_of_place = shared.value
        log_count, met = np.log10(count + SMOOTHING), count > 0
        for ids, learned, wanted, tokens, slots, times, classes in batches:
            out: dict[str, list] = {c: [] for c in ("n_tokens", "n_known", "counts", "classes")}
            for text, at, n, found in zip(tokens, slots, times, classes, strict=True):
                places = np.frombuffer(text, np.int32)
                own, frequent = class_of_place[np.maximum(places, 0)], places[places >= 0]
                rare = np.flatnonzero(places < 0)
                own[rare] = owner[~places[rare]]
                total = log_count[frequent].sum() + (len(rare) - len(at or [])) * np.log10(SMOOTHING)
                known = met[frequent].sum() + len(at or [])
                if at:
                    own[rare[at]] = found
                    total += np.log10(np.array(n) + SMOOTHING).sum()
                for column, value in zip(out, (len(places), int(known), float(total), own.tobytes()), strict=True):
                    out[column].append(value)
            yield {"doc_id": ids, "learned": learned, "wanted": wanted, **out}

    return rows


def _class_numbers(batches):
    for (classes,) in batches:
        yield np.frombuffer(b"".join(classes), np.uint8)


def _score_rows(after: np.ndarray, log_total: np.ndarray):
    def rows(batches):
        for ids, n_tokens, n_known, counts, classes in batches:
            if not ids:
                continue
            own, sizes = np.frombuffer(b"".join(classes), np.uint8), np.array(n_tokens)
            steps = after[np.roll(own, 1), own] - log_total[own]
            score = np.add.reduceat(steps, np.cumsum(sizes) - sizes) + counts
            yield {"doc_id": ids, "n_tokens": sizes, "n_known": n_known, "counts": counts, "score": score}

    return rows


def score_documents(
    docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text", most_frequent: int = 100_000
) -> DataFrame:
    """Score every row's whole text with a class model learned from ``training``.

    ``training`` is a table of texts, or the condition that rows of ``docs`` meet which are
    to be learned from; the latter splits each text into words only once. ``most_frequent``
    bounds the table of words that is broadcast, not the words that have a class.

    Tokens are ASCII-lower-cased words between ASCII white space, then one end. Returns
    one row per input row: doc_id, n_tokens, n_known (tokens met in training),
    train_tokens, base_score (log10 probability under smoothed word counts), score (log10
    probability under the class model) and perplexity (of the score, per token). NULL and
    empty texts are an end alone. Repeated rows and NULL ids stay; other columns are not
    read. Without training rows all words are equally unknown.
    """
    spark = docs.sparkSession
    text, own_id = F.col(f"`{text_col}`").cast("binary").alias("text"), F.col(f"`{id_col}`").cast("long").alias("doc_id")
    if isinstance(training, Column):
        texts = docs.select(own_id, text, F.coalesce(training, F.lit(False)).alias("learned"), F.lit(True).alias("wanted"))
    else:
        texts = docs.select(own_id, text, F.lit(False).alias("learned"), F.lit(True).alias("wanted")).union(
            training.select(F.lit(None).cast("long"), text, F.lit(True), F.lit(False))
        )
    counts = cut_lineage(count_words(texts.where("learned")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = [(END, ends), *((w, n) for w, n in frequent_words(counts, most_frequent) if w != END)]
    types = word_types(counts, [w for w, _ in frequent])
    columns = {"doc_id": "bigint", "text": "binary", "learned": "boolean", "wanted": "boolean"}
    shared = spark.sparkContext.broadcast(({w: i for i, (w, _) in enumerate(frequent)}, types))
    schema = "key long, doc_id long, learned boolean, wanted boolean, tokens binary, rare array<binary>"
    encoded = cut_lineage(map_texts(texts, columns, _encode(shared), schema, at_once=TEXTS_AT_ONCE), "encoded-texts")
    owner, classed = word_classes(encoded.where("learned"), types)

    class_of_place = owner[types.of_place].astype(np.uint8)
    for r in classed.where("place >= 0").select("place", "class").collect():
        class_of_place[r[0]] = r[1]
    n_classes = int(owner.max()) + 1
    total = np.full(n_classes, SMOOTHING)  # words not met in training count as one in each class
    for i in range(types.n_single):
        total[owner[i]] += frequent[i][1] + SMOOTHING
    for r in classed.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        total[r[0]] += r[1] + SMOOTHING * r[2]

    shared = spark.sparkContext.broadcast((owner, np.array([n for _, n in frequent]), class_of_place))
    rare = encoded.select("key", F.posexplode("rare").alias("at", "word"))
    met = rare.join(classed.where("place < 0").select("word", "n", "class"), "word")
    met = met.groupBy("key").agg(F.collect_list(F.struct("at", "n", "class")).alias("m"))
    joined = encoded.join(met, "key", "left").select(
        "doc_id", "learned", "wanted", "tokens", *(F.col(f"m.{c}").alias(c) for c in ("at", "n", "class"))
    )
    columns = {"doc_id": "bigint", "learned": "boolean", "wanted": "boolean", "tokens": "binary"}
    columns |= dict.fromkeys(("at", "n", "class"), "array<bigint>")
    schema = "doc_id long, learned boolean, wanted boolean, n_tokens long, n_known long, counts double, classes binary"
    classes = cut_lineage(map_texts(joined, columns, _class_sequences(shared), schema, at_once=TEXTS_AT_ONCE), "class-sequences")
    after = log_transitions(_count_pairs(classes.where("learned"), {"classes": "binary"}, _class_numbers, n_classes))

    columns = {"doc_id": "bigint", "n_tokens": "bigint", "n_known": "bigint", "counts": "double", "classes": "binary"}
    schema = "doc_id long, n_tokens long, n_known long, counts double, score double"
    scored = map_texts(classes.where("wanted"), columns, _score_rows(after, np.log10(total)), schema, at_once=TEXTS_AT_ONCE)
    base_total = float(np.log10(size[0] + SMOOTHING * (size[1] + 1)))
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(size[0]).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * base_total).alias("base_score"),
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from the documents outside fold 0 of 10."""
    scored = score_documents(documents(spark, folder), fold("doc_id", 10) != 0)
    return scored.withColumn("held_out", fold("doc_id", 10) == 0)
