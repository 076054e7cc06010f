"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model over runs of four letters.
Letters are hashed to one byte, so a run is a 32-bit number, and each order's
runs are one sorted array with a column of log probabilities for every language.
A text gets the language whose model gives it the lowest cross-entropy per
letter; the confidence in that choice, and the confidence below which a choice
is rejected, are calibrated on documents the models haven't seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.texts import documents, map_texts

ORDER = 4
DISCOUNT = 0.75
UNDETERMINED = "und"
BLOCK = 1 << 20


@cache
def _letter_codes() -> np.ndarray:
    """A byte for each code point: 0 if it is no letter, a-z from 1 to 26, others hashed above."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low * 40503 % 229
    return codes


def letter_runs(text: str | None) -> np.ndarray:
    """The text's letters, each with the ORDER - 1 codes before it, packed in 32 bits.

    What stands between words counts as one code 0, which also begins and ends the text.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    codes = np.concatenate([np.zeros(ORDER, np.uint8), _letter_codes()[points], np.zeros(1, np.uint8)])
    again = (codes[ORDER:] == 0) & (codes[ORDER - 1 : -1] == 0)
    codes = np.concatenate([codes[:ORDER], codes[ORDER:][~again]]).astype(np.uint32)
    runs = np.zeros(len(codes) - ORDER, np.uint32)
    for k in range(ORDER):
        runs |= codes[k + 1 : len(codes) - ORDER + k + 1] << np.uint32(8 * (ORDER - 1 - k))
    return runs


def _log_shares(runs: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
    """Interpolated log probability of each run's last letter, with each context and its weight."""
    contexts, at = np.unique(runs >> np.uint32(8), return_inverse=True)
    total = np.bincount(at, counts, len(contexts))
    kinds = np.bincount(at, counts > 0, len(contexts))
    weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    share = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[at], 1) + weight[at] * lower
    return np.log(share), contexts, np.log(weight)


@dataclass
class LanguageModels:
    """Models of all languages over shared sorted arrays of runs, by order."""

    languages: list[str]
    runs: dict[int, np.ndarray]
    shares: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    weights: dict[int, np.ndarray]
    sharpness: float = 10.0
    least_score: float = 0.0

    @classmethod
    def fit(cls, languages: list[str], runs: np.ndarray, language: np.ndarray, counts: np.ndarray) -> LanguageModels:
        """From counts of the longest runs; shorter ones count the distinct letters before them."""
        models = cls(languages, {}, {}, {}, {})
        known, at = np.unique(runs, return_inverse=True)
        table = np.zeros((len(known), len(languages)))
        np.add.at(table, (at, language), counts)
        levels = {ORDER: (known, table)}
        for order in range(ORDER - 1, 0, -1):
            shorter, at = np.unique(known & np.uint32((1 << 8 * order) - 1), return_inverse=True)
            below = np.zeros((len(shorter), len(languages)))
            np.add.at(below, at, table > 0)
            known, table = shorter, below
            levels[order] = known, table
        for order in range(1, ORDER + 1):
            known, table = levels[order]
            if order == 1:
                lower = np.full(table.shape, 1 / 256)
            else:
                lower = np.exp(models.log_shares(known & np.uint32((1 << 8 * (order - 1)) - 1), order - 1))
            made = [_log_shares(known, table[:, k], lower[:, k]) for k in range(len(languages))]
            models.runs[order] = known
            models.shares[order] = np.stack([m[0] for m in made], 1)
            models.contexts[order] = made[0][1]
            models.weights[order] = np.stack([m[2] for m in made], 1)
        return models

    def log_shares(self, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each run's last letter after the others, for each language."""
        if not order:
            return np.full((len(runs), len(self.languages)), -np.log(256))
        at = np.minimum(np.searchsorted(self.runs[order], runs), len(self.runs[order]) - 1)
        out = self.shares[order][at]
        new = np.flatnonzero(self.runs[order][at] != runs)
        if len(new):
            rest = runs[new]
            context = rest >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            met = self.contexts[order][at] == context
            out[new] = self.log_shares(rest & np.uint32((1 << 8 * (order - 1)) - 1), order - 1)
            out[new[met]] += self.weights[order][at[met]]
        return out

    def cross_entropy(self, text: str | None) -> np.ndarray | None:
        """Nats per letter of the whole text in each language; None if it has no letter."""
        runs = letter_runs(text)
        if not runs.any():
            return None
        blocks = (self.log_shares(runs[i : i + BLOCK]).sum(0) for i in range(0, len(runs), BLOCK))
        return -sum(blocks) / len(runs)

    def confidence(self, entropy: np.ndarray) -> float:
        """How sure the language of the lowest cross-entropy is, from 0 to 1."""
        return float(1 / np.exp(-self.sharpness * (entropy - entropy.min())).sum())

    def calibrate(self, entropies: np.ndarray, language: np.ndarray, precision: float) -> None:
        """Fit the confidence to how often the best language is right, and the score to reject below."""
        gaps = entropies - entropies.min(1, keepdims=True)
        own = gaps[np.arange(len(gaps)), language]

        def loss(sharpness: float) -> float:
            return float(np.mean(sharpness * own + np.log(np.exp(-sharpness * gaps).sum(1))))

        self.sharpness = min((2.0**k for k in range(-2, 9)), key=loss)
        scores = np.array([self.confidence(e) for e in entropies])
        down = np.argsort(-scores)
        right = np.cumsum((own == 0)[down]) / np.arange(1, len(down) + 1)
        accepted = np.flatnonzero(right >= precision)
        self.least_score = float(scores[down][accepted[-1]]) if len(accepted) else 1.0


def _sample(labelled: DataFrame, id_col: str, lang_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each language at most, chosen by a hash of their ids."""
    sizes = labelled.groupBy(lang_col).count().collect()
    if not sizes:
        return labelled
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r[0], min(1.0, most / r[1]))))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    return labelled.where(draw < share[F.col(lang_col)])


def train_language_models(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    most_per_language: int = 3000,
    precision: float = 0.99,
) -> LanguageModels | None:
    """Fit and calibrate models on labelled rows; rows without text or language are left out.

    A classifier needs no more than a sample: about ``most_per_language`` whole texts of
    each language at most, one in five of them for calibration. ``precision`` is the
    share of right choices wanted among those not rejected. None if there is no row.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = _sample(usable.select(id_col, text_col, lang_col), id_col, lang_col, most_per_language)
    held_back = F.pmod(F.xxhash64(F.col(id_col), F.lit("calibration")), F.lit(5)) == 0

    def count(batches):
        for texts, langs in batches:
            out: dict[str, list] = {"lang": [], "run": [], "n": []}
            for lang in set(langs):
                runs = [letter_runs(t) for t, own in zip(texts, langs, strict=True) if own == lang]
                found, n = np.unique(np.concatenate(runs), return_counts=True)
                out["lang"] += [lang] * len(found)
                out["run"] += found.tolist()
                out["n"] += n.tolist()
            yield out

    columns = {text_col: "string", lang_col: "string"}
    counts = map_texts(chosen.where(~held_back), columns, count, "lang string, run long, n long")
    found = counts.groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    place = found["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy()
    models = LanguageModels.fit(languages, found["run"].to_numpy().astype(np.uint32), place, found["n"].to_numpy())
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def measure(batches):
        for texts, langs in batches:
            found = [(shared.value.cross_entropy(t), lang) for t, lang in zip(texts, langs, strict=True)]
            kept = [(e.tolist(), lang) for e, lang in found if e is not None and lang in shared.value.languages]
            yield {"entropies": [e for e, _ in kept], "lang": [lang for _, lang in kept]}

    seen = map_texts(chosen.where(held_back), columns, measure, "entropies array<double>, lang string").collect()
    if seen:
        own = np.array([languages.index(r.lang) for r in seen])
        models.calibrate(np.array([r.entropies for r in seen]), own, precision)
    return models


def identify_languages(
    docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every row's whole text.

    Returns one row per input row: doc_id, lang_pred (the likeliest language, ``und``
    for a text that is NULL or has no letter, or without models), score (the calibrated
    confidence, 0 for ``und``) and rejected (whether the score is below the calibrated
    limit). Repeated rows and NULL ids stay; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def rows(batches):
        models = shared.value
        for ids, texts in batches:
            out: dict[str, list] = {"doc_id": ids, "lang_pred": [], "score": [], "rejected": []}
            for text in texts:
                entropy = models.cross_entropy(text) if models else None
                score = 0.0 if entropy is None else models.confidence(entropy)
                out["lang_pred"].append(UNDETERMINED if entropy is None else models.languages[int(entropy.argmin())])
                out["score"].append(score)
                out["rejected"].append(entropy is None or score < models.least_score)
            yield out

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_texts(docs, {id_col: "bigint", text_col: "string"}, rows, schema)


def fold(id_col: str, n: int) -> Column:
    """A row's fold from 0 to n - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from the documents outside fold 2 of 4."""
    docs = documents(spark, folder)
    models = train_language_models(docs.where(fold("doc_id", 4) != 2))
    found = identify_languages(docs, models)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
