"""Score texts by a word-pair language model with deleted interpolation.

The chance of a word after another mixes two estimates: how often the pair
followed the first word (maximum likelihood), and how often the word occurs at
all.  How much the pair counts depends on how often the first word was seen:
each bucket of context frequencies has its own weight, learned by expectation
maximisation on occurrences that are held out (deleted) from the counts.

Every word and every pair of the training texts is counted.  Texts are encoded
once, in stored blocks.  A block sends each distinct key that it holds, with its
own count, to the part of the key space that the key falls into; the part adds
up the counts of all blocks and answers each one.  So a word or pair that is in
every text moves once per block, and no task holds more than a part or a block.
Keys and counts travel as compressed arrays, not as a row each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.word_arrays import combine, word_slices

END = 0x5E0C
BUCKETS = 40
BINS = 601
BIN_WIDTH = 0.1
BLOCK_TOKENS = 1_000_000
PART_TOKENS = 1_000_000

_U = np.uint64
# Pairs are told apart by the upper 48 bits of their hash: two of a billion pairs share a count by chance in 1 of 280,000 cases.
_PAIR_BITS = _U(0xFFFFFFFFFFFF0000)


@dataclass
class PairModel:
    """Tokens and distinct words of the training texts, and the pair estimate's weight in each bucket."""

    tokens: int
    distinct: int
    weight: np.ndarray

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed share of words with these counts."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


def pack(values: np.ndarray) -> bytes:
    """64-bit integers, compressed byte by byte, all lowest bytes first."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unpack(data: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data.as_py()), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as the steps between them."""
    return pack(np.diff(keys, prepend=_U(0)))


def unpack_keys(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpack(data, _U), dtype=_U)


Block = tuple[list, np.ndarray, np.ndarray, np.ndarray]


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """(ids, whether each text trains, tokens per text, word keys) of (id, trains, text) batches, about BLOCK_TOKENS at a time.

    A text's tokens are its words and its end.
    """
    ids, trains, lengths, tokens, size = [], [], [], [], 0
    for batch in batches:
        names, learned = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for row, offsets, hashes in word_slices(batch.column(2)):
            texts = slice(row, row + len(offsets) - 1)
            ids += names[texts]
            trains.append(learned[texts])
            lengths.append(np.diff(offsets) + 1)
            tokens.append(np.insert(hashes, offsets[1:], _U(END)))
            size += len(tokens[-1])
            if size >= BLOCK_TOKENS:
                yield ids, np.concatenate(trains), np.concatenate(lengths), np.concatenate(tokens)
                ids, trains, lengths, tokens, size = [], [], [], [], 0
    if ids:
        yield ids, np.concatenate(trains), np.concatenate(lengths), np.concatenate(tokens)


def distinct_pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted pairs of each token with the one before it, and each token's place among them.

    Before a text's first word is an end.
    """
    return np.unique(combine(np.append(_U(END), tokens), 2) & _PAIR_BITS, return_inverse=True)


def part_bits(tokens: float) -> int:
    """Leading bits of a key that tell its part, for parts of about PART_TOKENS."""
    return max(0, math.ceil(math.log2(max(tokens, 1) / PART_TOKENS)))


def deal(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Each part that sorted keys fall into, with their place."""
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=_U) << _U(64 - bits)) if bits else np.zeros(0, np.int64)
    edges = np.concatenate(([0], edges, [len(keys)])).tolist()
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if b > a:
            yield part, slice(a, b)


def _rows(names: str, rows: list[tuple], *kinds: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names.split())


BLOCKS = "block long, size long, ids array<long>, trains binary, lengths binary, words binary, order binary"


def encode_blocks(texts: DataFrame) -> DataFrame:
    """Stored token blocks of ``texts`` (doc_id, trains, text): the distinct words, and each token's place among them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4)
        for number, (ids, trains, lengths, tokens) in enumerate(token_blocks(batches)):
            words, order = np.unique(tokens, return_inverse=True)
            block = TaskContext.get().partitionId() << 32 | number
            row = (block, len(tokens), ids, pack(trains), pack(lengths), pack_keys(words), pack(order))
            yield _rows("block size ids trains lengths words order", [row], *kinds)

    columns = texts.select(F.col("doc_id").cast("long"), F.coalesce("trains", F.lit(False)), F.col("text").cast("string"))
    return tables.keep(columns.mapInArrow(encode, BLOCKS), "token-blocks")


def count_keys(blocks: DataFrame) -> DataFrame:
    """For each block and part, how often the training texts hold each key that the block has there.

    Words are in the even parts, pairs in the odd ones.  ``tokens`` and
    ``distinct`` add up to the tokens and distinct words of the training texts.
    """
    bits = part_bits(blocks.agg(F.sum("size")).first()[0] or 0)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, trains, lengths, words, order in zip(*batch.columns):
                words, order = unpack_keys(words), unpack(order)
                learned = np.repeat(unpack(trains), unpack(lengths))
                for odd, (keys, place) in enumerate(((words, order), distinct_pairs(words[order]))):
                    n = np.bincount(place, learned, len(keys)).astype(np.int64)
                    rows = [(block.as_py(), 2 * part + odd, pack_keys(keys[at]), pack(n[at])) for part, at in deal(keys, bits)]
                    yield _rows("block part keys n", rows, pa.int64(), pa.int32(), pa.binary(), pa.binary())

    def add(group: pa.Table) -> pa.Table:
        asked = [unpack_keys(k) for k in group["keys"]]
        ends = np.cumsum([len(a) for a in asked])
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(place, np.concatenate([unpack(n) for n in group["n"]]), len(keys)).astype(np.int64)
        words = group["part"][0].as_py() % 2 == 0
        sums = [(int(counts.sum()), int(np.count_nonzero(counts))) if words else (0, 0)] + [(0, 0)] * (len(asked) - 1)
        found = [pack(n) for n in np.split(counts[place], ends[:-1])]
        rows = list(zip(group["block"].to_pylist(), group["part"].to_pylist(), found, *zip(*sums)))
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())
        return pa.Table.from_batches([_rows("block part n tokens distinct", rows, *kinds)])

    asked = blocks.select("block", "trains", "lengths", "words", "order").mapInArrow(ask, "block long, part int, keys binary, n binary")
    counted = asked.groupBy("part").applyInArrow(add, "block long, part int, n binary, tokens long, distinct long")
    return tables.keep(counted, "word-and-pair-counts")


Use = Callable[[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]


def with_counts(blocks: DataFrame, counts: DataFrame, use: Use, schema: str) -> DataFrame:
    """What ``use`` makes of each block.

    It gets the block's ids, whether each text trains, tokens per text, and for
    each token the counts of the word, of the one before it and of the pair.
    """

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, order = unpack_keys(block["words"][0]), unpack(block["order"][0])
        found = ([], [])
        for part, n in sorted(zip(answers["part"].to_pylist(), answers["n"]), key=lambda a: a[0]):
            found[part % 2].append(unpack(n))
        word = np.concatenate(found[0])[order]
        pair = np.concatenate(found[1])[distinct_pairs(words[order])[1]]
        # A text's first word follows an end, and so does the block's.
        texts = (block["ids"][0].as_py(), unpack(block["trains"][0]), unpack(block["lengths"][0]))
        return pa.Table.from_batches([use(*texts, word, np.roll(word, 1), pair)])

    answers = counts.select("block", "part", "n")
    return blocks.drop("size").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def frequency_bucket(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts, 1)).astype(np.int64).clip(0, BUCKETS - 1)


def mixture_weights(histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weight of the pair estimate in each bucket, by expectation maximisation.

    ``histogram`` counts held-out tokens by bucket and binned logarithm of the lift.
    """
    lift = np.exp((np.arange(BINS) - BINS // 2) * BIN_WIDTH)
    weight = np.full(len(histogram), 0.5)
    total = np.maximum(histogram.sum(1), 1)
    for _ in range(rounds):
        share = weight[:, None] * lift / (weight[:, None] * lift + 1 - weight[:, None])
        weight = np.clip((histogram * share).sum(1) / total, 1e-6, 1 - 1e-6)
    return np.where(histogram.sum(1) > 0, weight, 0.0)


def learn_weights(blocks: DataFrame, counts: DataFrame) -> PairModel:
    """The model of counted blocks; its weights come from every occurrence in the training texts."""
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "distinct")]).first()
    model = PairModel(total.tokens, total.distinct, np.zeros(BUCKETS))

    def binned(ids: list, trains: np.ndarray, lengths: np.ndarray, word: np.ndarray, context: np.ndarray, pair: np.ndarray) -> pa.RecordBatch:
        left = (np.repeat(trains, lengths) > 0) & (context > 1)
        # Each occurrence is weighed by the counts without it.
        word, context, pair = word[left] - 1, context[left] - 1, pair[left] - 1
        lift = pair / context / model.chance(word)
        place = np.rint(np.log(np.maximum(lift, 1e-30)) / BIN_WIDTH).astype(np.int64) + BINS // 2
        histogram = np.bincount(frequency_bucket(context) * BINS + place.clip(0, BINS - 1))
        seen = np.flatnonzero(histogram)
        return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(histogram[seen])], ["key", "n"])

    histogram = np.zeros(BUCKETS * BINS)
    for row in with_counts(blocks, counts, binned, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect():
        histogram[row.key] = row.n
    model.weight = mixture_weights(histogram.reshape(BUCKETS, BINS))
    return model


SCORED = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score(texts: DataFrame) -> tuple[PairModel, DataFrame]:
    """log10 probability of each of ``texts`` (doc_id, text, trains), by its words alone and by the model.

    The model learns from the texts whose ``trains`` is true.  Returns it, and
    per text doc_id, n_tokens (words and the end), n_known (tokens seen in
    training), train_tokens, base_score (each token's own smoothed share) and
    score (the pair model).  A null or empty text is its end token.  Repeated
    rows are texts of their own: each is counted and scored.
    """
    blocks = encode_blocks(texts)
    counts = count_keys(blocks)
    model = learn_weights(blocks, counts)

    def scored(ids: list, trains: np.ndarray, lengths: np.ndarray, word: np.ndarray, context: np.ndarray, pair: np.ndarray) -> pa.RecordBatch:
        starts = np.cumsum(lengths) - lengths
        chance = model.chance(word)
        weight = np.where(context > 0, model.weight[frequency_bucket(context)], 0.0)
        mixed = (1 - weight) * chance + weight * pair / np.maximum(context, 1)
        sums = [np.add.reduceat(v, starts) for v in ((word > 0).astype(np.int64), np.log10(chance), np.log10(mixed))]
        columns = [pa.array(ids, pa.int64()), lengths, sums[0], np.full(len(ids), model.tokens, np.int64), *sums[1:]]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [f.split()[0] for f in SCORED.split(", ")])

    return model, with_counts(blocks, counts, scored, SCORED)


def fold(doc_id: str = "doc_id") -> F.Column:
    """Which fifth of the documents one belongs to, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of the four fifths that are not held out."""
    corpus = tables.documents(spark, data_dir)
    return score(corpus.withColumn("trains", fold() != 1))[1].withColumn("held_out", fold() == 1)
