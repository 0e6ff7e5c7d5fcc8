"""Token ids of a corpus as compressed binary files with quick access to single documents.

Short documents compress badly on their own and cannot be read alone when they
are compressed together.  So every document is one zstandard frame, and all
frames share a dictionary trained on serialized id arrays.

A store is a folder with two tables.  ``dictionary`` holds the dictionary and
its SHA-256.  ``pages`` holds up to PAGE_DOCUMENTS documents a row, in ascending
doc_id order: ``payload`` (the frames one after the other), ``ends`` (where each
frame ends), ``doc_ids``, ``tokens`` (ids per document), ``part`` and ``before``
(the file part and its ids before the page) and ``dictionary_sha256``.  Ids are
little-endian unsigned 32-bit integers.  Spark writes both tables, so they can
lie in any store that it reaches and an attempt that fails leaves nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.token_ids import END_OF_DOCUMENT, ChunkEncoder, read_vocabulary, vocabulary_path
from orderlens.session import scratch_path

PAGE_DOCUMENTS = 500
PAGE_BYTES = 4_000_000
TRAINING_DOCUMENTS = 1_000
TRAINING_CHARS = 4_000
DICTIONARY_BYTES = 1 << 16
PAGES_SCHEMA = (
    "first_id long, last_id long, part int, before long, total long, doc_ids array<long>, tokens array<long>, "
    "ends array<long>, payload binary, dictionary_sha256 string"
)


def train_dictionary(documents: DataFrame, vocabulary: str) -> bytes:
    """A dictionary for id arrays, from the starts of at most TRAINING_DOCUMENTS texts; empty if they are too few to train on."""
    import zstandard

    sample = documents.where("text != ''").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = [r[0] for r in sample.select(F.substring("text", 1, TRAINING_CHARS)).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ChunkEncoder(vocabulary, False).encode(texts)).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(documents: DataFrame, vocabulary: str, path: str) -> None:
    """Write the ids of every text of ``documents`` (doc_id, text) to a new store at ``path``.

    Every document ends with the end id, so a null or empty text has one id.
    Rows without a doc_id come first; rows that repeat one stay side by side.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dictionary = train_dictionary(documents, vocabulary)
    digest = hashlib.sha256(dictionary).hexdigest()
    documents.sparkSession.createDataFrame([(digest, dictionary)], "sha256 string, content binary").write.parquet(f"{path}/dictionary")

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder, part, before = ChunkEncoder.of_worker(vocabulary, False), TaskContext.get().partitionId(), 0
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        doc_ids, tokens, ends, payload = [], [], [], bytearray()

        def page() -> pa.RecordBatch:
            row = (doc_ids[0], doc_ids[-1], part, before, sum(tokens), doc_ids, tokens, ends, bytes(payload), digest)
            longs = pa.list_(pa.int64())
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), longs, longs, longs, pa.binary(), pa.string())
            names = [f.split()[0] for f in PAGES_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode([text.as_py()])[0] + end
                payload += compress(ids)
                doc_ids.append(doc_id.as_py())
                tokens.append(len(ids) // 4)
                ends.append(len(payload))
                if len(doc_ids) == PAGE_DOCUMENTS or len(payload) > PAGE_BYTES:
                    yield page()
                    before += sum(tokens)
                    doc_ids, tokens, ends, payload = [], [], [], bytearray()
        if doc_ids:
            yield page()

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pages, PAGES_SCHEMA).write.parquet(f"{path}/pages")


def _decoded(pages: DataFrame, dictionary: bytes) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, tokens, ends, payload = (batch.column(i)[row].as_py() for i in range(5))
                starts, frames, begin = [], [], 0
                for count, end in zip(tokens, ends):
                    starts.append(start)
                    frames.append(decompress(payload[begin:end]))
                    start, begin = start + count, end
                columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.int64()), pa.array(frames, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return pages.select("start", "doc_ids", "tokens", "ends", "payload").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of the documents in a store.

    With ``doc_id`` only the pages that can hold it are read.
    """
    known = spark.read.parquet(f"{path}/dictionary").first()
    pages = spark.read.schema(PAGES_SCHEMA).parquet(f"{path}/pages")
    parts = pages.groupBy("part").agg(F.sum("total").alias("_own")).selectExpr("part", "sum(_own) OVER (ORDER BY part) - _own AS _offset")
    if doc_id is not None:
        pages = pages.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    placed = pages.where(F.col("dictionary_sha256") == known.sha256).join(parts, "part").withColumn("start", F.col("_offset") + F.col("before"))
    found = _decoded(placed, bytes(known.content))
    return found if doc_id is None else found.where(F.col("doc_id") == doc_id)


def stored_token_digests(spark: SparkSession, data_dir: str, store_dir: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place and checksum."""
    store_dir = store_dir or scratch_path(spark, "token-files")
    write_token_files(tables.documents(spark, data_dir), read_vocabulary(vocabulary_path("word_bpe_49k.json", tokenizer_dir)), store_dir)
    return read_token_files(spark, store_dir).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
