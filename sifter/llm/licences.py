"""Licence notices in documents: phrases, identifier tags and what they allow.

One Aho-Corasick automaton finds all notice phrases and identifier tags in the document's
words in a single pass. The tags (``SPDX-License-Identifier:``) are followed by an
expression of licence names joined by AND, OR and WITH, which a shunting-yard
parser puts in postfix order and evaluates to how freely the text may be reused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from sifter.llm.texts import alnum_words, documents, map_texts

# Phrases that always count, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further phrases and their labels: names of licences, and sentences that only they hold.
NOTICE_PHRASES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "bsd license": "bsd",
    "bsd licence": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "zlib license": "zlib",
    "this software is provided as is without any express or implied warranty": "zlib",
    "boost software license": "bsl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "mozilla public license": "mpl",
    "gnu gpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "gnu lgpl": "lgpl",
    "gnu agpl": "agpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons zero": "cc0",
    "cc0": "cc0",
    "is in the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "the unlicense": "unlicense",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
IDENTIFIER_TAG = "spdx license identifier"
# How freely a text may be reused under a licence, by the beginning of its name.
FREEDOM = {
    "reserved": 0.0, "proprietary": 0.0, "cc-by-nc-nd": 0.2, "cc-by-nd": 0.3, "cc-by-nc": 0.3, "agpl": 0.5, "gpl": 0.5,
    "cc-by-sa": 0.6, "lgpl": 0.7, "mpl": 0.7, "epl": 0.7, "apache": 0.9, "bsd": 0.9, "mit": 0.9, "isc": 0.9,
    "eupl": 0.6, "zlib": 0.9, "bsl": 0.9, "cc-by": 0.9, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
}
UNKNOWN_FREEDOM = 0.4
EXCEPTION_BONUS = 0.1
BINDING = {"or": 1, "and": 2, "with": 3}

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_REST_OF_TAG = re.compile(rb":[ \t]*([^\r\n]*)")
_TERM = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")


def freedom(label: str) -> float:
    """A licence's freedom from the longest known beginning of its name."""
    known = [k for k in FREEDOM if label == k or label.startswith((k + "-", k + "+"))]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_FREEDOM


def postfix(expression: str) -> list[str]:
    """The longest well-formed licence expression at the start of the text, in postfix order.

    Gives [] if there is none. A tag's line may go on with other text, such as the
    end of a comment, which is left out.
    """
    best: list[str] = []
    out: list[str] = []
    waiting: list[str] = []
    open_brackets, needs_name = 0, True
    for term in _TERM.findall(expression.lower()):
        if term == "(" and needs_name:
            waiting.append(term)
            open_brackets += 1
        elif term == ")" and not needs_name and open_brackets:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
            open_brackets -= 1
        elif term in BINDING and not needs_name:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[term]:
                out.append(waiting.pop())
            waiting.append(term)
            needs_name = True
        elif term not in BINDING and term not in ("(", ")") and needs_name:
            out.append(term)
            needs_name = False
        else:
            break
        if not needs_name and not open_brackets:
            best = out + waiting[::-1]
    return best


def evaluate(terms: list[str]) -> tuple[set[str], float]:
    """Names in a postfix expression and its freedom.

    Of licences joined by OR the freest may be chosen; of those joined by AND the
    strictest binds; an exception after WITH loosens its licence a little.
    """
    names: set[str] = set()
    stack: list[float] = []
    for i, term in enumerate(terms):
        if term not in BINDING:
            stack.append(freedom(term))
            if terms[i + 1 : i + 2] != ["with"]:
                names.add(term)
            continue
        right, left = stack.pop(), stack.pop()
        stack.append({"or": max(left, right), "and": min(left, right), "with": min(1.0, left + EXCEPTION_BONUS)}[term])
    return names, stack[0]


def notice_automaton():
    """An automaton over words that are each followed by a space, and begin with one."""
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICE_PHRASES, **BASE_PHRASES, IDENTIFIER_TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def phrase_places(automaton, words: list[bytes]) -> Iterator[tuple[int, str, str]]:
    """(first word, phrase, label) of every place where a phrase's words follow each other."""
    text = f" {b' '.join(words).decode(errors='replace')} "
    seen = n = 0
    for end, (phrase, label) in automaton.iter(text):
        n += text.count(" ", seen, end)
        seen = end
        yield n - phrase.count(" ") - 1, phrase, label


def tag_expressions(text: bytes, tags: set[int]) -> Iterator[str]:
    """What follows the identifier tags that begin at the given words, up to the end of their lines."""
    last_words = {first + IDENTIFIER_TAG.count(" ") for first in tags}
    for i, word in enumerate(_WORD.finditer(text) if tags else ()):
        rest = _REST_OF_TAG.match(text, word.end()) if i in last_words else None
        if rest:
            yield rest[1].decode(errors="replace")


def scan_text(automaton, text: bytes | None) -> dict:
    """Licence findings of one text."""
    words = alnum_words(text)
    base: set[str] = set()
    labels: set[str] = set()
    places: list[int] = []
    scores: list[float] = []
    longest: dict[int, str] = {}
    tags: set[int] = set()
    for first, phrase, label in phrase_places(automaton, words):
        if phrase == IDENTIFIER_TAG:
            tags.add(first)
            continue
        longest[first] = label  # of the phrases that begin at a word, the longest ends last
        if phrase in BASE_PHRASES:
            base.add(label)
            places.append(first)
    labels |= base | set(longest.values())
    scores += map(freedom, longest.values())
    for expression in tag_expressions(text or b"", tags):
        terms = postfix(expression)
        if terms:
            names, free = evaluate(terms)
            labels |= names
            scores.append(free)
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": min(scores, default=0.0),
    }


def _scan_rows(batches):
    automaton = notice_automaton()
    for ids, texts in batches:
        found = [scan_text(automaton, t) for t in texts]
        yield {"doc_id": ids, **{c: [f[c] for f in found] for c in scan_text(automaton, None)}}


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in every row's whole text.

    Returns one row per input row: doc_id, n_words, n_base (places of the base
    phrases), first_word and last_word (the smallest and largest word number at which
    one starts, else NULL), base_labels and labels (distinct, sorted, comma-joined) and
    score: the freedom to reuse the text, from 0 (no notice, or all rights reserved)
    to 1, of its strictest notice. NULL and empty texts have no words. Repeated rows
    and NULL ids stay; other columns are not read.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double"
    )
    return map_texts(docs, {id_col: "bigint", text_col: "binary"}, _scan_rows, schema)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence notices."""
    return licence_notices(documents(spark, folder))
