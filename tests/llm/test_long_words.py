"""Encoding whole texts equals the tokenizers library, also for very long words; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm import long_words
from orderlens.llm.token_ids import read_vocabulary, vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(vocabulary_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


def texts():
    draw = random.Random(3)
    letters = "abcdefghinorst" * 6 + "zéß中क́"
    long = ["".join(draw.choices(letters, k=k)) for k in (65, 129, 700, 5000)] + ["a" * 1000, "ha" * 900, "!" * 700, "the" * 500]
    odd = [None, "", " ", "\n\t", "One two", "don't  stop now", "x<|endoftext|>y " + long[2], "<|startoftext|>", "12345 \U0001f600\U0001f600"]
    return odd + long + [f"start {a} middle {b}'s end" for a, b in zip(long, reversed(long))] + [long[2]] * 3


def frame(spark, rows):
    """Documents with extra columns whose names the operator uses itself, and a repeated row."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(rows)] + [(0, rows[-1], 1, "x")] * 2 + [(None, rows[-2], 2, "y")], "doc_id long, text string, place int, ids string")


@pytest.mark.parametrize("long_run", [300, 1 << 16])
def test_ids_and_text_equal_the_library(spark, vocabulary, library, long_run):
    documents = frame(spark, texts())
    encoded = long_words.encode_texts(documents, vocabulary, long_run).withColumn("back", long_words.decoded_text(F.col("token_ids"), vocabulary))
    found = sorted(((r.doc_id is None, r.doc_id or 0, r.token_ids, r.back) for r in encoded.collect()))
    wanted = []
    for r in documents.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        wanted.append((r.doc_id is None, r.doc_id or 0, ids, library.decode(ids, skip_special_tokens=False)))
    assert found == sorted(wanted)


def test_any_cut_of_a_word_joins_to_the_same_ids(vocabulary):
    encoder = long_words.TreeEncoder(vocabulary)
    draw = random.Random(9)
    for _ in range(300):
        word = "".join(draw.choices("aeinrst" + draw.choice(["", "hou", "xyz'"]), k=draw.randrange(2, 60)))
        cut = draw.randrange(1, len(word))
        for closes in (True, False):
            whole = encoder.word(word, closes)
            assert encoder.joined(encoder.word(word[:cut], False), encoder.word(word[cut:], closes), closes) == whole


def test_no_documents(spark, vocabulary):
    assert long_words.encode_texts(frame(spark, ["x", "y"]).limit(0), vocabulary).collect() == []
