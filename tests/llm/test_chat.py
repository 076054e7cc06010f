"""Rendered conversations read back: texts, masks and long conversations in parts."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sifter.llm.chat import CONTROLS, chat_tokenizer, escape, format_conversations, learned_text, render, summarise_conversations, unescape

# Made-up turns with control strings, white space at both ends and NULLs.
TURNS = [
    (1, 1, "assistant", " hi</s>\n\n"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|end|><\\|end|>"),
    (2, 0, None, None), (2, 0, "assistant", "漢字🙂 \n"), (2, 0, "assistant", "漢字🙂 \n"), (2, 1, "assistant", None),
    (None, 0, "assistant", "no id"), (4, 0, "<|text|>", "odd role"), (5, None, "assistant", "\n"), (5, 3, "user", ""),
    *((3, i, ("user", "assistant")[i % 2], f" turn {i}\n") for i in range(50)),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", "|", "/", "INST]", "s>", "end|>", "a"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


@pytest.mark.parametrize("most_turns", [1000, 7])
def test_read_back(spark, path, most_turns):
    table = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, part int")
    formatted = format_conversations(table, path, most_turns=most_turns)
    parts = [r for r in formatted.collect() if r.conv_id == 3]
    assert [r.whole for r in parts] == ([True] if most_turns == 1000 else [False] * len(parts))
    assert most_turns == 1000 or (len(parts) > 7 and max(r.n_turns for r in parts) <= 7)
    parts.sort(key=lambda r: r.part)
    tokenizer = chat_tokenizer(open(path, encoding="utf-8").read())
    whole = render([t[2:] for t in TURNS if t[0] == 3], "assistant")[0]
    assert "".join(r.formatted for r in parts) == whole
    ids = np.frombuffer(b"".join(r.ids for r in parts), "<i4")
    assert ids.tolist() == tokenizer.encode(whole).ids
    mask = np.frombuffer(b"".join(r.mask for r in parts), np.int8)
    assert learned_text(tokenizer, ids, mask) == "".join(t[3] for t in TURNS if t[0] == 3 and t[2] == "assistant")

    got = {r.conv_id: r for r in summarise_conversations(formatted, path).collect()}
    assert set(got) == {t[0] for t in TURNS}
    for conv_id, row in got.items():
        turns = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: [(v is not None, v) for v in t[1:]])
        loss = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns)
        assert row.n_turns == len(turns) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.formatted_chars == len(render([t[2:] for t in turns], "assistant")[0])


def test_no_conversations(spark, path):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarise_conversations(format_conversations(table, path), path).collect() == []
