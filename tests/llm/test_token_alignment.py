"""Token alignment against a plain loop over bytes; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import token_alignment as ta


@pytest.fixture(scope="module")
def tokenizers():
    return ta.read_tokenizers()


def texts():
    draw = random.Random(4)
    words = ["hello", "world", "naïve", "x\r\ny", "1234", "don't", "<|endoftext|>", "<s>", "中文字", "\U0001f600", "a b", "\t", "supercalifragilistic", "aaaa aaaaaaaaaaaa"]
    made = [draw.choice([" ", "  ", "\n", " \n ", "\r\n", "    ", "\t "]).join(draw.choices(words, k=k)) for k in (1, 2, 5, 20, 60, 200)]
    return [None, "", " ", "  ", "\n", "a", " a", "a ", "a\r b", "a\r  b", "a▁b", "▁", "x\x00y", "end  \n", "hello world", "hello world", *made]


def plain_tokens(tokenizers, text):
    """(id, bytes) of both tokenizers' tokens by the libraries themselves, or None if they do not spell the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from orderlens.llm.token_ids import byte_characters

    a, b = Tokenizer.from_str(tokenizers.vocabulary), SentencePieceProcessor(model_proto=tokenizers.model)
    a.encode_special_tokens = True
    codes = {c: v for v, c in byte_characters().items()}
    pieces = ta.piece_bytes(b)
    for t in text:
        if not t:
            yield None
            continue
        own = a.encode(" " + t, add_special_tokens=False).ids
        first = [(i, bytes(codes[c] for c in a.id_to_token(i))) for i in own]
        second = [(i, pieces[i]) for i in b.encode(t)]
        whole = (" " + t).encode()
        yield (first, second) if b"".join(x for _, x in first) == whole == b"".join(x for _, x in second) else None


def ends(tokens):
    return np.cumsum([len(x) for _, x in tokens]).tolist()


def wanted_rows(tokenizers, rows):
    found = list(plain_tokens(tokenizers, rows))
    counts = Counter()
    links = []
    for both in found:
        own = []  # pairs of ids that end together
        if both:
            a, b = (dict(zip(ends(t), (i for i, _ in t))) for t in both)
            own = [(a[e], b[e]) for e in sorted(a.keys() & b.keys())]
            counts.update(own)
        links.append(own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, (both, own) in enumerate(zip(found, links)):
        if not both:
            yield (i, 0, 0, 0, 0, 0, 0, "")
            continue
        common = set(ends(both[0])) & set(ends(both[1]))
        sides = []
        for tokens in both:
            parts = [[]]
            for (token, _), end in zip(tokens, ends(tokens)):
                parts[-1].append(str(token))
                if end in common:
                    parts.append([])
            sides.append(parts[:-1])
        groups = [f"{','.join(a)}|{','.join(b)}" for a, b in zip(*sides)]
        yield (i, len(both[0]), len(both[1]), len(common), len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), ";".join(groups))


def encoded(spark, tokenizers, rows):
    """Extra columns have names that the operator uses itself."""
    return ta.encode_twice(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id long, text string, a_ids string, count int"), tokenizers)


def test_alignment_equals_plain_loops(spark, tokenizers):
    rows = texts()
    found = ta.align_tokens(encoded(spark, tokenizers, rows), tokenizers).collect()
    assert sorted(map(tuple, found)) == list(wanted_rows(tokenizers, rows))


@pytest.mark.parametrize("by_group", [False, True])
def test_links_equal_all_pairs(spark, tokenizers, by_group):
    rows = texts()
    found = {tuple(r) for r in ta.token_links(encoded(spark, tokenizers, rows), tokenizers, by_group).collect()}
    wanted = set()
    for i, both in enumerate(plain_tokens(tokenizers, rows)):
        if both:
            a, b = ([0, *ends(t)] for t in both)
            common = sorted(set(a) & set(b))
            a_group, b_group = (np.searchsorted(common, t).tolist() for t in (a, b))
            for x in range(len(a) - 1):
                for y in range(len(b) - 1):
                    shared = min(a[x + 1], b[y + 1]) - max(a[x], b[y])
                    if by_group:
                        shared = int(a_group[x + 1] == b_group[y + 1])
                    if shared > 0:
                        wanted.add((i, x, y, shared))
    assert found == wanted


def test_row_products_equal_dense_ones():
    draw = np.random.default_rng(2)
    for _ in range(50):
        n, k, m = draw.integers(1, 9, 3)
        a, b = draw.random((n, k)) < 0.4, draw.random((k, m)) < 0.4
        sparse = [ta.Incidence(np.append(0, np.cumsum(x.sum(1))), np.nonzero(x)[1]) for x in (a, b)]
        row, column, value = ta.row_products(*sparse, m)
        dense = np.zeros((n, m), int)
        dense[row, column] = value
        assert (dense == a.astype(int) @ b.astype(int)).all() and (value > 0).all()


def test_no_documents(spark, tokenizers):
    assert ta.align_tokens(encoded(spark, tokenizers, ["x"]).limit(0), tokenizers).collect() == []
    assert [tuple(r)[1:] for r in ta.align_tokens(encoded(spark, tokenizers, [None]), tokenizers).collect()] == [(0, 0, 0, 0, 0, 0, "")]
