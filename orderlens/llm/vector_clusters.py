"""Groups vectors around centroids, exactly, with distances looked up by subvector.

Components are whole numbers in small steps, so a pair of neighbouring
dimensions takes few distinct values.  Each page of vectors is stored once as a
dictionary of the distinct pairs per block of dimensions and a code per vector
and block, without loss.  A round then works out the distance of every distinct
pair to every centroid once and adds them up by code.  All sums are whole
numbers, so results do not depend on how the vectors are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.sources.tables import read_table

DIMENSIONS = 64
STEPS = 64
BLOCK = 2
LARGEST = 1 << 27  # squared distances of 64 such components still fit 64 bits

PAGES = "vec_ids array<long>, sizes array<int>, subvectors array<int>, codes array<int>"
MEMBERS = "vec_id long, cluster int, distance long"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, steps: int = STEPS) -> DataFrame:
    """vec_id and ``whole``: each component x as floor(steps * x), x in double precision.

    Left out are vectors that are null, have another number of components, or
    hold a null or non-finite one.  Values beyond LARGEST count as LARGEST.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = rows.where(F.size("embedding") == dimensions).where("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    return sound.select("vec_id", F.expr(f"transform(embedding, x -> CAST(floor(greatest(least(x * {steps}, {LARGEST}D), -{LARGEST}D)) AS INT))").alias("whole"))


def first_centroids(whole: DataFrame, count: int, salt: str) -> np.ndarray:
    """The ``count`` vectors that come first by the hash of ``salt`` and their id: a reproducible draw."""
    drawn = whole.select(F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256).alias("_hash"), "whole")
    rows = drawn.orderBy(F.asc_nulls_last("_hash"), "whole").limit(count).collect()
    return np.array([r.whole for r in rows], np.int64)


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
        sizes, subvectors, codes = [], [], []
        for begin in range(0, values.shape[1], BLOCK):
            distinct, code = np.unique(values[:, begin : begin + BLOCK], axis=0, return_inverse=True)
            sizes.append(len(distinct))
            subvectors.append(distinct.ravel())
            codes.append(code.ravel())
        columns = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))]
        columns += [pa.array([np.asarray(x, np.int32)], pa.list_(pa.int32())) for x in (sizes, np.concatenate(subvectors), np.concatenate(codes))]
        yield pa.RecordBatch.from_arrays(columns, ["vec_ids", "sizes", "subvectors", "codes"])


def _blocks(page: dict, dimensions: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(dimensions, distinct subvectors, code of each vector) per block of a page."""
    codes = page["codes"].reshape(len(page["sizes"]), -1)
    begin = 0
    for block, size in enumerate(page["sizes"].tolist()):
        own = slice(block * BLOCK, min((block + 1) * BLOCK, dimensions))
        width = own.stop - own.start
        yield own, page["subvectors"][begin : begin + size * width].reshape(size, width).astype(np.int64), codes[block]
        begin += size * width


def nearest(page: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equally near ones) and squared distance of each vector of a page."""
    total = 0
    for own, distinct, code in _blocks(page, centroids.shape[1]):
        total = total + ((distinct[:, None, :] - centroids[None, :, own]) ** 2).sum(axis=2)[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cluster)), cluster]


def _read(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, dict]]:
    for row in range(batch.num_rows):
        yield batch.column(0)[row].values, {name: batch.column(i)[row].values.to_numpy() for i, name in ((1, "sizes"), (2, "subvectors"), (3, "codes"))}


def _summed(pages: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per centroid: the sum of its vectors by dimension, then their number and summed distance."""
    count, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, dimensions + 2), np.int64)
        for batch in batches:
            for _, page in _read(batch):
                cluster, distance = nearest(page, centroids)
                for own, distinct, code in _blocks(page, dimensions):
                    held = np.bincount(cluster * len(distinct) + code, minlength=count * len(distinct))
                    totals[:, own] += held.reshape(count, -1) @ distinct
                totals[:, dimensions] += np.bincount(cluster, minlength=count)
                np.add.at(totals[:, dimensions + 1], cluster, distance)
        places = np.arange(totals.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel())], ["place", "total"])

    found = np.zeros(count * (dimensions + 2), np.int64)
    for place, total in pages.mapInArrow(add, "place int, total long").groupBy("place").agg(F.sum("total")).collect():
        found[place] = total
    return found.reshape(count, -1)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, salt: str = "1:", dimensions: int = DIMENSIONS) -> DataFrame:
    """Nearest of ``clusters`` centroids for each of ``vectors`` (vec_id, embedding), after ``rounds`` of averaging.

    Every round assigns each vector to its nearest centroid by squared Euclidean
    distance (ties: the smaller number) and moves each centroid that has vectors
    to the floor of their mean; others stay.  Vectors that ``whole_vectors``
    leaves out give no row; repeated rows are vectors of their own.  With fewer
    vectors than ``clusters`` there are as many centroids as vectors.

    Returns vec_id, cluster, distance, cluster_inertia and inertia (distances
    summed over the cluster and over all), and centroid, the final one's
    components.  Only centroids and their sums reach the driver.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions)
    centroids = first_centroids(whole, clusters, salt)
    outcome = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        return spark.createDataFrame([], f"{MEMBERS}, {outcome.split(', ', 1)[1]}")
    pages = tables.keep(whole.mapInArrow(_pages, PAGES), "vector-pages")
    for _ in range(rounds):
        totals = _summed(pages, centroids)
        own = totals[:, dimensions] > 0
        centroids[own] = totals[own, :dimensions] // totals[own, dimensions : dimensions + 1]
    inertia = _summed(pages, centroids)[:, dimensions + 1].tolist()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_ids, page in _read(batch):
                cluster, distance = nearest(page, centroids)
                yield pa.RecordBatch.from_arrays([vec_ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    known = spark.createDataFrame([(i, own, sum(inertia), centroids[i].tolist()) for i, own in enumerate(inertia)], outcome)
    return pages.mapInArrow(members, MEMBERS).join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding of the corpus with its cluster and a checksum of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
