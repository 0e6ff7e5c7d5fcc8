"""Turn a raw document table into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the rows that the next one
works on; ``run`` writes every stage's result to the cluster's shared
checkpoint folder and reads it back, so a lost executor repeats one stage at
most.  All stages but the last return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import tables
from orderlens.llm.decontamination import without_benchmark
from orderlens.llm.ngram_jaccard import without_near_duplicates
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality_ranking import accepted_documents, labelled_documents, learn_quality
from orderlens.llm.token_ids import read_vocabulary, vocabulary_path
from orderlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the labelled ones among them."""
    return accepted_documents(docs, learn_quality(labelled_documents(docs, read_table(spark, data_dir, "labels"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, read_vocabulary(vocabulary_path("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table in ``data_dir``."""
    docs = tables.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
