"""Quality rules, benchmark passages, licences, languages, scores and the pipeline on small rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from sifter.llm import classes, decontaminate, language, licences, quality

# Made-up prose without repeated windows.
GOOD = "\n".join(" ".join(f"{w}{k}" for w in ("some", "words", "make", "a", "line", "here")) + f", end{k}." for k in range(9))


def frame(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[0], "no id"), (0, texts[0], "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, row string")


def test_quality(spark):
    menu = "\n".join(["Home | News | Sport | Help | About | More"] * 2 + [f"a{i}!! b{i}!! c{i}!! d{i}!! e{i}!!" for i in range(9)])
    texts = [GOOD, GOOD + "\nHome | News | Sport | Help", menu, "", None, "same words here " * 60, " \n\t", "é# ü$\né# ü$"]
    got = {r.row.doc_id: r for r in quality.quality_rules(frame(spark, texts)).collect()}
    assert [got[i].kept for i in range(len(texts))] == [True, True, False, False, False, False, False, False]
    assert got[1].clean_text == GOOD and got[None].kept and got[0].row.row in ("clash", "again")
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert (got[7].n_symbols, got[7].n_dup_lines) == (4, 1)
    assert quality.quality_rules(frame(spark, texts)).where("kept AND row.doc_id > 99").count() == 0


def test_good_lines_of_many_scripts_are_kept(spark):
    # Made-up words of each script's letters, with the mark that ends its sentences.
    scripts = {
        "latin": ("a", "."), "cyrillic": ("а", "."), "greek": ("α", "·"), "urdu": ("ا", "۔"), "arabic": ("ب", "،"), "hindi": ("क", "।"),
        "amharic": ("ሀ", "።"), "armenian": ("ա", "։"), "burmese": ("က", "။"), "khmer": ("ក", "។"), "thai": ("ก", ""), "lao": ("ກ", ""),
        "unmarked": ("a", ""),
    }
    rows = []
    for name, (letter, mark) in scripts.items():
        words = ["".join(chr(ord(letter) + int(d)) for d in f"{i:03}") for i in range(104)]
        rows.append((name, "\n".join(" ".join(words[i : i + 13]) + mark for i in range(0, 104, 13))))
    judged = quality.quality_rules(spark.createDataFrame(rows, "name string, text string")).where("kept")
    assert {r.row.name for r in judged.collect()} == set(scripts) - {"unmarked"}


@pytest.mark.parametrize("block_bytes", [4_000_000, 40])
def test_benchmark_passages(spark, block_bytes):
    ten = "one two three four five six seven eight nine ten"
    items = [(1, ten + " Eleven"), (2, "Short item!"), (3, None), (4, ten + " eleven"), (None, "nameless thing")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"Début {ten.upper()}, eleven fin. short-item", "one two three", None, "", "a nameless thing b"]
    hits = decontaminate.benchmark_hits(frame(spark, texts), bench, block_bytes=block_bytes)
    got = {r.row.doc_id: (r.n_words, r.n_hit, r["items"], r.clean_text) for r in hits.collect()}
    assert got[0] == got[None] == (15, 13, ["1", "2", "4"], "Début  fin. ")
    assert got[1] == (3, 0, [], None) and got[2] == got[3] == (0, 0, [], None) and got[4] == (4, 2, [], "a  b")


def test_licence_expressions():
    assert licences.postfix("(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0 */") == [
        "mit", "apache-2.0", "or", "gpl-2.0-only", "classpath-exception-2.0", "with", "and"]
    assert licences.evaluate(["mit", "gpl-2.0", "or"]) == ({"mit", "gpl-2.0"}, 0.9)
    assert licences.evaluate(["mit", "gpl-2.0", "and"])[1] == 0.5
    assert licences.postfix("AND mit") == licences.postfix("") == [] and licences.postfix("mit) x") == ["mit"]


@pytest.mark.parametrize("text,labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee", "isc"),
    ("Licensed under the Apache License, Version 2.0", "apache"),
    ("Creative Commons Attribution 4.0 International", "cc-by"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "cc-by-nc-sa"),
    ("distributed under the GNU GPL v3", "gpl"),
    ("the terms of the Mozilla Public License, v. 2.0", "mpl"),
    ("This is free and unencumbered software released into the public domain.", "public-domain,unlicense"),
    ("Eclipse Public License - v 2.0", "epl"),
    ("We removed the public domain photo", ""),
    ("é; SPDX-License-Identifier: MIT OR Apache-2.0\r\nspdx license identifier", "apache-2.0,mit"),
])
def test_notices_of_common_licences(text, labels):
    assert licences.scan_text(licences.notice_automaton(), text.encode())["labels"] == labels


def test_licences(spark):
    texts = ["All rights reserved. CC-BY cc by! General Public License", "// SPDX-License-Identifier: MIT OR GPL-2.0", None, "", "cc byte"]
    got = {r.doc_id: r for r in licences.licence_notices(frame(spark, texts)).collect()}
    first = got[0]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels, first.score) == (4, 0, 7, "cc-by,gpl,reserved", 0.0)
    assert (got[1].labels, got[1].n_base, got[1].score) == ("gpl-2.0,mit", 0, 0.9)
    assert all((got[i].n_base, got[i].first_word, got[i].labels) == (0, None, "") for i in (2, 3, 4))


def test_languages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = language.fold("doc_id", 4) == 2
    models = language.train_language_models(docs.where(~held))
    found = language.identify_languages(docs.where(held), models).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)
    odd = language.identify_languages(frame(spark, [None, "", "12 !?", "漢字"]), models).collect()
    assert {r.doc_id: r.lang_pred == "und" for r in odd} == {None: True, 0: True, 1: True, 2: True, 3: False}
    assert language.train_language_models(docs.where("doc_id < 0")) is None


def test_scores(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("doc_id < 300")
    training = docs.where(language.fold("doc_id", 10) != 0)
    own = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, ws in own.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    better = 0
    for r in classes.score_documents(docs, training).collect():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_known == sum(counts[w] > 0 for w in own[r.doc_id])
        better += r.score > r.base_score
    assert better > 0.9 * len(own)
    odd = classes.score_documents(frame(spark, [None, "", "new words"]), docs.where("doc_id < 0")).collect()
    assert sorted(r.n_tokens for r in odd) == [1, 1, 1, 1, 3] and all(r.score <= 0 and r.n_known == 0 for r in odd)


def test_each_training_word_has_the_class_of_its_neighbours(spark):
    # Made-up words of two kinds that take turns; all end alike, and most are not among the most frequent.
    draw = random.Random(1)
    kinds = [[f"{k}{i}xx" for i in range(1500)] for k in "nv"]
    weights = [1 / (i + 50) for i in range(1500)]
    texts = [" ".join(w for pair in zip(*(draw.choices(k, weights, k=40) for k in kinds)) for w in pair) for _ in range(1500)]
    nouns, verbs = (k[900:1300] for k in kinds)
    turns = " ".join(w for pair in zip(nouns, verbs) for w in pair)
    blocks = " ".join([*nouns, *verbs])
    for most_frequent in (100_000, 1000):
        got = classes.score_documents(frame(spark, [turns, blocks]), frame(spark, texts), most_frequent=most_frequent).collect()
        score = {r.doc_id: r.score for r in got if r.n_tokens > 1}
        # Words that take turns are about twice as likely as under one common class, the others much less.
        assert score[0] > score[1] + 400


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id % 5 = 0 OR text IS NULL")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        docs = spark.createDataFrame(out.toArrow())
        assert 0 < docs.count() <= rows
        rows = docs.count()


def test_different_texts_with_one_id_are_different_documents(spark):
    # Made-up texts: "copy" stands under id 1 and 2, and other texts share id 2.
    copy, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in ("copy", "other", "third"))
    rows = [(1, copy), (2, copy), (2, other), (2, third), (2, third), (None, third), (None, third), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(1, copy), (2, other), (2, third), (None, third), (None, third), (3, None)]
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(expected, docs.schema).collect()))
