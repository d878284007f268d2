"""Token counts against the tokenizers library, on texts made up here."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from placestat.llm import token_counts
from placestat.llm.bpe import read_vocabulary
from placestat.llm.token_counts import FRESH, NEXT, TokenCounter, count_tokens, kinds_of, word_spans

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = ["'s", "'re", "'l", "'ll", "'rx", "!!'s", "''", " ", "\n", "<|endoftext|>", "<|endof", "é", "é", "ΑΣ", "İ", "中文",
          "한글", "12", "½", "😀", "the", "ing", "LOVE", "don't", " ", "\x00", "_-_"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def counter():
    with open(PATH, encoding="utf-8") as f:
        return TokenCounter(f.read())


def mixed_texts(n, seed=4):
    draw = random.Random(seed)
    return ["".join(draw.choice(PIECES) if draw.random() < 0.5 else draw.choice("etaoinshrdlucm ") for _ in range(draw.randint(0, 60)))
            for _ in range(n)]


def test_counts_equal_the_library(counter, library):
    texts = mixed_texts(3000)
    assert counter(texts).tolist() == library(texts)


def test_small_pieces_and_few_states_change_nothing(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "PIECE", 40)
    monkeypatch.setattr(token_counts, "STATES", 50)
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 10)
    texts = mixed_texts(200, seed=5)
    assert counter(texts).tolist() == library(texts)


def test_state_maps_give_the_words_of_one_long_run():
    text = "".join(mixed_texts(100)) + " "
    kinds = kinds_of(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    starts, ends = word_spans(kinds)
    state, after = FRESH, []
    for kind in kinds:
        state = NEXT[kind, state]
        after.append(state)
    assert all(after[e] == FRESH or e in starts for e in ends.tolist() if text[e].isspace())
    assert "".join(text[a:b] for a, b in zip(starts, ends, strict=True)) == "".join(text.split())


def test_long_and_odd_rows(spark, library):
    texts = [None, "", " \n", "word " * 300_000, "x" * 30_000, "word " * 3, "word " * 3]
    rows = [(i if i != 4 else None, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")  # the last clashes with a result
    got = [tuple(r) for r in count_tokens(docs, read_vocabulary(spark, PATH)).collect()]
    want = [(i, len(t or ""), n) for (i, t, _), n in zip(rows, library([t or "" for t in texts]), strict=True)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert count_tokens(docs.limit(0), read_vocabulary(spark, PATH)).count() == 0
