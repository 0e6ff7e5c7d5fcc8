"""Aligns the tokens that two tokenizers make of the same text.

Which bytes a token covers is a sparse incidence matrix, kept as row starts and
column numbers.  The product of one tokenizer's token-by-byte matrix with the
other's byte-by-token matrix, built row by row, links tokens that overlap and
counts the bytes they share.  Where tokens of both end at the same byte, the
text falls into groups; the product of the token-by-group matrices links tokens
that are in one group.

The ids of every text are stored once.  How often two tokens of the vocabularies
are linked in the whole corpus is then counted and looked up per text.  The
shorter of two tokens that end together is the end of the longer one, so there
are no more such pairs than bytes in the vocabularies' entries, however large
the corpus is.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.token_ids import _WHITE, ChunkEncoder, Remembered, read_vocabulary, vocabulary_path

REMEMBERED = 250_000
SLICE_BYTES = 1 << 18

TOKENS = "doc_id long, a_ids binary, b_ids binary"
ID = np.dtype("<u2")


class LossyText(ValueError):
    """A text that its tokens do not spell out."""


class PieceEncoder:
    """Ids of whole texts by a sentence-piece model, whose pieces hold a space only at their start.

    A text is cut before spaces and line feeds that follow other characters, as
    no piece reaches across them, and each distinct chunk is encoded once.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.bytes = piece_bytes(self.model)
        self.known = Remembered(self._chunk)
        other = _WHITE.replace(" ", "").replace("\\t-\\r", "\\t\\x0b-\\r")
        self.chunks = re.compile(f"[{_WHITE}]*(?:[^{_WHITE}]++(?:[{other}][{_WHITE}]*+)?+)++|[{_WHITE}]+").findall

    def _chunk(self, chunk: str) -> bytes:
        # The model puts a space before what it encodes.
        ids = self.model.encode(chunk[1:]) if chunk[0] == " " and len(chunk) > 1 else self.model.encode("\n" if chunk == " " else chunk)
        if chunk == " ":
            ids = ids[:1]
        elif chunk[0] != " ":
            ids = ids[1:]
        if b"".join(self.bytes[i] for i in ids) != chunk.encode():
            raise LossyText
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text that starts with a space; LossyText if they do not spell it out."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.chunks(text)))


def piece_bytes(model) -> list[bytes]:
    """The bytes that each piece of a sentence-piece model stands for."""
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]


class Incidence(NamedTuple):
    """A sparse matrix of ones: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def row_products(a: Incidence, b: Incidence, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The non-zero entries of a x b as (row, column, value), by row; b has ``width`` columns.

    Row i of the product is the sum of those rows of b that row i of a names.
    """
    rows, own, sizes = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), b.starts[:-1][a.columns], np.diff(b.starts)
    if (sizes != 1).any():
        sizes = sizes[a.columns]
        rows = np.repeat(rows, sizes)
        own = np.arange(len(rows)) + np.repeat(own - np.cumsum(sizes) + sizes, sizes)
    entries = rows * width + b.columns[own]
    if (entries[1:] < entries[:-1]).any():
        entries.sort(kind="stable")
    first = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])) if len(entries) else np.zeros(0, np.int64)
    row, column = np.divmod(entries[first], width) if width else (first, first)
    return row, column, np.diff(np.append(first, len(entries)))


class Alignment:
    """Tokens of one or more texts, laid end to end, with the ends of both tokenizers' tokens in bytes."""

    def __init__(self, a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        self.a_ends, self.b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        size = int(self.a_ends[-1]) if len(a_sizes) else 0
        over_bytes = Incidence(np.append(0, self.a_ends), np.arange(size))
        by_byte = Incidence(np.arange(size + 1), np.repeat(np.arange(len(b_sizes)), b_sizes))
        #: Pairs of overlapping tokens, and the bytes they share.
        self.a, self.b, self.shared = row_products(over_bytes, by_byte, len(b_sizes))
        together = self.a_ends[self.a] == self.b_ends[self.b]
        #: The last tokens of each group, which end together, and the group of each token.
        self.a_last, self.b_last = self.a[together], self.b[together]
        self.a_group, self.b_group = (np.repeat(np.arange(len(last)), np.diff(last, prepend=-1)) for last in (self.a_last, self.b_last))

    def group_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of tokens that are in one group."""
        in_group = Incidence(np.arange(len(self.a_group) + 1), self.a_group)
        tokens = Incidence(np.append(0, self.b_last + 1), np.arange(len(self.b_group)))
        return row_products(in_group, tokens, len(self.b_group))


def _slices(batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Iterator[tuple]:
    """(first row, row bounds in a, in b, a ids, b ids, alignment) for about SLICE_BYTES of text at a time."""
    flat, bounds = [], []
    for column in (batch.column(1).to_pylist(), batch.column(2).to_pylist()):
        flat.append(np.frombuffer(b"".join(column), ID).astype(np.int64))
        bounds.append(np.cumsum([0, *map(len, column)]) // ID.itemsize)
    size = np.append(0, np.cumsum(a_sizes[flat[0]]))[bounds[0]]
    row = 0
    while row < batch.num_rows:
        end = min(max(int(np.searchsorted(size, size[row] + SLICE_BYTES, side="right")) - 1, row + 1), batch.num_rows)
        own = [f[b[row] : b[end]] for f, b in zip(flat, bounds)]
        yield row, *(b[row : end + 1] - b[row] for b in bounds), *own, Alignment(a_sizes[own[0]], b_sizes[own[1]])
        row = end


class Tokenizers(NamedTuple):
    """The contents of a byte-level vocabulary file (A) and of a sentence-piece model (B)."""

    vocabulary: str
    model: bytes

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes per id of A and of B."""
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        known = Tokenizer.from_str(self.vocabulary).get_vocab()
        a = np.zeros(max(known.values()) + 1, np.int64)
        for piece, i in known.items():
            a[i] = len(piece)  # one character for each byte
        return a, np.array([len(b) for b in piece_bytes(SentencePieceProcessor(model_proto=self.model))])


class PairEncoder:
    """Encodes texts by both tokenizers, each with a space put before it."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.a, self.b = ChunkEncoder(tokenizers.vocabulary, keeps_space=True), PieceEncoder(tokenizers.model)
        self.a.tokenizer.encode_special_tokens = True
        self.a.special = []
        # Words after a space are looked up fastest where the text starts with a word: this one, whose ids are dropped.
        self.stub = len(self.a.encode(["x"])[0])

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        if not text:
            return b"", b""
        if len(self.a.spaced) > REMEMBERED:
            self.a.spaced.clear()
        try:
            b = self.b.encode(" " + text)
        except LossyText:
            return b"", b""
        return self.a.encode(["x " + text])[0][self.stub :], b


def encode_twice(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """doc_id, a_ids and b_ids of each text of ``documents`` (doc_id, text), with a space put before the text.

    Special tokens spelled out in a text are plain text.  Null and empty texts,
    and those that B's pieces do not spell out, have no ids.  Ids are packed as
    little-endian 16-bit numbers, so vocabularies have at most 65,536 entries.
    """
    if max(map(len, tokenizers.sizes())) > 1 << 16:
        raise ValueError("a vocabulary has more than 65,536 entries")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(tokenizers)  # ends with the task, as do the words it remembers
        for batch in tables.in_slices(batches):
            both = zip(*(encoder.encode(t.as_py()) for t in batch.column(1)))
            packed = [pa.array([np.frombuffer(ids, np.uint32).astype(ID).tobytes() for ids in own], pa.binary()) for own in both]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed], ["doc_id", "a_ids", "b_ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, TOKENS)


def token_links(encoded: DataFrame, tokenizers: Tokenizers, by_group: bool = False) -> DataFrame:
    """Every pair of linked tokens: doc_id, a_place, b_place (from 0) and shared.

    Links are overlaps and ``shared`` their bytes; with ``by_group``, pairs in
    the same group (``shared`` is 1), which are many where a group is large.
    """
    a_sizes, b_sizes = tokenizers.sizes()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.in_slices(batches):
            for first, a_bounds, b_bounds, _, _, aligned in _slices(batch, a_sizes, b_sizes):
                a, b, shared = aligned.group_links() if by_group else (aligned.a, aligned.b, aligned.shared)
                row = np.searchsorted(a_bounds, a, side="right") - 1
                columns = [batch.column(0).take(pa.array(row + first)), *(pa.array(c.astype(np.int32)) for c in (a - a_bounds[row], b - b_bounds[row], shared))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a_place", "b_place", "shared"])

    return encoded.mapInArrow(link, "doc_id long, a_place int, b_place int, shared int")


def pair_counts(encoded: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """a_id, b_id and count: how often two tokens end together in all texts."""
    a_sizes, b_sizes = tokenizers.sizes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in tables.in_slices(batches):
            for *_, a_ids, b_ids, aligned in _slices(batch, a_sizes, b_sizes):
                own, held = np.unique(a_ids[aligned.a_last] * len(b_sizes) + b_ids[aligned.b_last], return_counts=True)
                place = np.searchsorted(pairs, own)
                new = np.append(pairs, -1)[place] != own
                counts[place[~new]] += held[~new]
                pairs, counts = np.insert(pairs, place[new], own[new]), np.insert(counts, place[new], held[new])
        a, b = np.divmod(pairs, len(b_sizes))
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(counts)], ["a_id", "b_id", "count"])

    return encoded.mapInArrow(count, "a_id int, b_id int, count long").groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_tokens(encoded: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How both tokenizers' tokens of each text go together, from the ids that ``encode_twice`` gives.

    ``groups`` holds the ids of each group, A's before B's: ``a1,a2|b1;a3|b2,b3``.
    Links are pairs of tokens that end together, n_best those whose two ids are
    linked more often in all texts than, or as often as, any other with that id
    of B; count_sum adds up how often.  Texts without ids have zeros and ''.
    """
    a_sizes, b_sizes = tokenizers.sizes()
    table = pair_counts(encoded, tokenizers).toArrow().sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    a, b, counts = (table.column(i).to_numpy() for i in range(3))
    pairs = a.astype(np.int64) * len(b_sizes) + b
    most = np.zeros(len(b_sizes), np.int64)
    np.maximum.at(most, b, counts)
    best = counts == most[b]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = [f"{i}{mark}" for n, marks in ((len(a_sizes), ",|"), (len(b_sizes), ",;")) for mark in marks for i in range(n)]
        for batch in tables.in_slices(batches):
            for first, a_bounds, b_bounds, a_ids, b_ids, aligned in _slices(batch, a_sizes, b_sizes):
                rows = len(a_bounds) - 1
                last_a, last_b = aligned.a_last, aligned.b_last
                place = np.searchsorted(pairs, a_ids[last_a] * len(b_sizes) + b_ids[last_b])
                ends = np.searchsorted(last_a, a_bounds)
                sums = [np.diff(np.append(0, np.cumsum(c))[ends]) for c in (best[place], counts[place])]
                # What to write for each token, and where: A's tokens follow B's of earlier groups, B's also A's of their own.
                a_text, b_text = a_ids.copy(), b_ids + 2 * len(a_sizes)
                a_text[last_a] += len(a_sizes)
                b_text[last_b] += len(b_sizes)
                entries = np.empty(len(a_ids) + len(b_ids), np.int64)
                entries[np.arange(len(a_ids)) + np.append(0, last_b + 1)[aligned.a_group]] = a_text
                entries[np.arange(len(b_ids)) + last_a[aligned.b_group] + 1] = b_text
                texts, entries = [], entries.tolist()
                for begin, end in zip((a_bounds + b_bounds)[:-1].tolist(), (a_bounds + b_bounds)[1:].tolist()):
                    texts.append("".join(map(written.__getitem__, entries[begin:end]))[:-1])
                columns = [np.diff(a_bounds), np.diff(b_bounds), np.diff(ends), np.diff(ends), *sums]
                columns = [batch.column(0).slice(first, rows), *(pa.array(c.astype(np.int64)) for c in columns), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in ALIGNED.split(", ")])

    return encoded.mapInArrow(align, ALIGNED)


def read_tokenizers(folder: str | None = None) -> Tokenizers:
    with open(vocabulary_path("piece_bpe_32k.model", folder), "rb") as file:
        return Tokenizers(read_vocabulary(vocabulary_path("byte_bpe_50k.json", folder)), file.read())


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and links of every document, and a checksum of its groups ('' without tokens)."""
    tokenizers = read_tokenizers(tokenizer_dir)
    encoded = tables.keep(encode_twice(tables.documents(spark, data_dir), tokenizers), "token-pairs")
    found = align_tokens(encoded, tokenizers)
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
