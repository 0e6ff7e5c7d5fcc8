"""Training documents that hold passages of a benchmark, found by spaced-seed hashing.

A seed hashes six of eight consecutive words and ignores the other two, so a
changed word does not break it.  With the two fixed masks below, any 13 aligned
words of which at most two differ hold at least one unbroken seed.  Seeds of
the benchmark are joined with those of the documents; each hit fixes an
alignment of an item with a document, which is then verified word by word.

Short items have seeds of their own.  Of eight or nine words one may differ,
which leaves a run of four unbroken.  Fewer words ("yes", "the answer is no") are
common in clean text, so such an item is found only where it is the whole document.

Everything is DataFrame expressions.  Every position of every document is
hashed inside the scan's own stage; only hits leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.sources.tables import read_table

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN = 8
WINDOW = 13
AGREEING = 11
SHORT = 9
SHORT_RUN = 4


def words(text: Column) -> Column:
    """Lower-cased words between ASCII white space; a null or blank text is one empty word."""
    blank = " \t\n\x0b\f\r"
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(blank)), "[ \\t-\\r]+")


def seeds(texts: DataFrame, key: str) -> DataFrame:
    """(key, place, seed): the seeds at every position of each text; a text of one to seven words has one seed as a whole."""
    long = f"size(words) >= {SPAN}"
    places = f"IF({long}, sequence(0, size(words) - {SPAN}), IF(words = array(''), array(), array(0)))"
    placed = texts.select(key, words(F.col("text")).alias("words")).select(key, "words", F.explode(F.expr(places)).alias("place"))
    hashes = [f"xxhash64({number}, " + ", ".join(f"get(words, place + {i})" for i in mask) + ")" for number, mask in enumerate(MASKS)]
    return placed.select(key, "place", F.explode(F.expr(f"IF({long}, array({', '.join(hashes)}), array(xxhash64('whole', words)))")).alias("seed"))


def run_seeds(texts: DataFrame, key: str) -> DataFrame:
    """(key, place, seed): the seeds of every run of SHORT_RUN words of each text."""
    placed = texts.select(key, words(F.col("text")).alias("words")).select(key, "words", F.posexplode("words").alias("place", "_word"))
    run = ", ".join(f"get(words, place + {i})" for i in range(SHORT_RUN))
    return placed.where(f"place + {SHORT_RUN} <= size(words)").selectExpr(key, "place", f"xxhash64('run', {run}) AS seed")


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  A pair counts when 13 aligned words in a row agree in
    at least 11 (of a shorter item all its words, in the same proportion).
    Returns doc_id, item_id, item_words and matched_words, the most words that
    agree in one alignment of the pair; one row per pair.

    Letter case and the kind of white space do not matter.  Null or empty texts
    match nothing.  Items under eight words match only documents that say nothing else.
    Items with equal texts are reported each.  Rows with a null id are ignored.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL").distinct()
    short = items.where(F.size(words(F.col("text"))).between(SPAN, SHORT))
    item_seeds, document_seeds = seeds(items, "item_id"), seeds(documents, "doc_id")
    if not short.isEmpty():
        item_seeds = item_seeds.unionByName(run_seeds(short, "item_id"))
        document_seeds = document_seeds.unionByName(run_seeds(documents, "doc_id"))
    item_seeds = tables.keep(item_seeds.withColumnRenamed("place", "item_place").distinct(), "benchmark-seeds")
    hits = (
        document_seeds
        .join(tables.small(item_seeds), "seed")
        .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )
    hits = tables.keep(hits, "benchmark-hits")
    found = tables.keep(hits.select("doc_id").distinct(), "benchmark-hit-documents")
    texts = documents.join(tables.small(found), "doc_id").select("doc_id", words(F.col("text")).alias("words"))
    item_words = items.select("item_id", words(F.col("text")).alias("item"))
    met = hits.join(texts, "doc_id").join(item_words, "item_id").where(f"size(item) >= {SPAN} OR item = words")
    aligned = met.select(
        "doc_id",
        "item_id",
        F.size("item").alias("item_words"),
        F.expr("transform(item, (w, i) -> i + shift >= 0 AND i + shift < size(words) AND w = get(words, i + shift))").alias("same"),
    )
    span = f"least(item_words, {WINDOW})"
    return (
        aligned.where(
            f"exists(sequence(1, item_words - {span} + 1), s -> {WINDOW} * size(filter(slice(same, s, {span}), x -> x)) >= {AGREEING} * {span})"
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max("item_words").alias("item_words"), F.max(F.expr("size(filter(same, x -> x))")).alias("matched_words"))
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Documents without an id are told apart by their text.
    """
    by_text = F.concat(F.lit("text "), F.sha2(F.coalesce("text", F.lit("")), 256))
    keyed = documents.withColumn("_key", F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), by_text))
    overlaps = benchmark_overlaps(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    leaked = tables.keep(overlaps.select(F.col("doc_id").alias("_key")).distinct(), "leaked-documents")
    return keyed.join(tables.small(leaked), "_key", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark passage, with the item."""
    return benchmark_overlaps(tables.documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
