"""Pack documents into training sequences of a fixed length, best fit first.

Documents longer than a sequence are cut into full pieces after a shorter first
one; nothing else is cut.  Pieces are placed longest first, each into the
fullest sequence that still has room (best-fit decreasing).

Only lengths matter to that choice, and a length has at most ``capacity``
values.  So the plan is made from a histogram: sequences with equal room form
runs, a segment tree over the remaining capacities finds the tightest run in
logarithmic time, and a whole run takes its pieces in one step.  The plan is
the one that placing every piece by itself would give, has a size bounded by
the capacity alone, and tells the n-th piece of each length its place.  The
pieces never leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.token_ids import END_OF_DOCUMENT, ChunkEncoder, read_vocabulary, vocabulary_path

CAPACITY = 1024
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, task int, turn long"
PLAN_SCHEMA = "length long, first_rank long, pieces long, first_sequence long, offset long"


class OpenRoom:
    """Runs of open sequences by remaining capacity, under a segment tree of which capacities have any."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def _mark(self, room: int) -> None:
        node, held = room + self.leaves, bool(self.runs[room])
        self.any[node] = held
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        return node - self.leaves


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``histogram`` (pieces by length).

    Rows (length, first rank, pieces, first sequence, offset): the pieces of a
    length from that rank on go to consecutive sequences, each at the offset.
    """
    room, plan, opened = OpenRoom(capacity), [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            tight = room.tightest(length)
            if tight is None:
                tight, each = capacity, capacity // length
                first, count = opened, -(-left // each)
                opened += count
            else:
                first, count = room.take(tight)
                each = tight // length
            full = min(count, left // each)
            for layer in range(each if full else 0):
                plan.append((length, rank, full, first, capacity - tight + layer * length))
                rank += full
            left -= full * each
            room.put(tight - each * length, first, full)
            first, count = first + full, count - full
            if count and left:
                for layer in range(left):
                    plan.append((length, rank, 1, first, capacity - tight + layer * length))
                    rank += 1
                room.put(tight - left * length, first, 1)
                first, count, left = first + 1, count - 1, 0
            room.put(tight, first, count)
    return plan


def tokenized_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document with its end id, cut to the capacity; ``turn`` counts a task's pieces of one length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, turns = ChunkEncoder.of_worker(vocabulary, True), TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part, rows = batch.slice(begin, 500), []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    start, total, piece = 0, len(ids) // 4, 0
                    while start < total:
                        length = (total - start) % capacity or capacity
                        rows.append((doc_id, piece, start, length, ids[4 * start : 4 * (start + length)], task, turns[length]))
                        turns[length] += 1
                        start, piece = start + length, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                names = ["doc_id", "piece", "start", "length", "ids", "task", "turn"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES_SCHEMA)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into as few sequences of ``capacity`` tokens as best fit finds.

    ``vocabulary`` is the text of a byte-level tokenizer file.  Returns a row
    per piece: doc_id, piece (from 0), start (the document's ids before it),
    length, ids (little-endian unsigned 32-bit), sequence_id and offset (the
    piece's place; a sequence has no gaps from 0 on).

    Every document ends with the end id, so a null or empty text is one piece of
    one token.  Repeated rows are packed each.  An empty table gives no pieces.
    """
    spark = documents.sparkSession
    pieces = tables.keep(tokenized_pieces(documents, vocabulary, capacity), "pieces")
    counts = tables.keep(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_n")), "piece-lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity), PLAN_SCHEMA)
    before = counts.selectExpr("length", "task", "sum(_n) OVER (PARTITION BY length ORDER BY task) - _n AS _before")
    ranked = pieces.join(tables.small(tables.keep(before, "piece-ranks")), ["length", "task"]).withColumn("_rank", F.col("turn") + F.col("_before"))
    placed = ranked.join(F.broadcast(plan), "length").where("_rank >= first_rank AND _rank < first_rank + pieces")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids", (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of the corpus is packed, with a checksum of its ids instead of the ids."""
    vocabulary = read_vocabulary(vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    packed = pack_documents(tables.documents(spark, data_dir), vocabulary)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
