"""Links between nearly parallel vectors of one label, by a subspace pigeonhole join.

Unit vectors with a cosine of at least c are at most ``2 - 2c`` apart in squared
distance.  After a fixed rotation, which spreads the distance evenly, they are
cut into blocks of eight dimensions.  In at least one block a linked pair stays
within its share of the squared distance, so joining every block by range finds
all links.

The range join cuts a block's first dimensions into cells; a vector near the
edge of a cell is also sent to the next one.  There are as many cut dimensions
as the largest label needs.  A cell that still holds many vectors is compared in
parts of bounded size, a pair of parts at a time.  Every linked pair is counted
in one place only: the first block that finds it, in the cell where each
dimension is home to one of the two.  So no pair of vectors ever becomes a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.word_arrays import mix
from orderlens.operators.graph import connected_components
from orderlens.sources.tables import read_table

COSINE = 0.98
BLOCK = 8
CELL_VECTORS = 1_000
SLACK = 1e-9
PLACED = "label long, vec_id long, block int, cell long, moved int"


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def block_budget(size: int, cosine: float) -> tuple[int, float]:
    """Number of blocks, and the squared distance within which one of them holds a linked pair."""
    blocks = -(-size // BLOCK)
    return blocks, (2 - 2 * cosine) / blocks + SLACK


def cut_dimensions(largest: int) -> int:
    """How many dimensions of a block to cut for a label of ``largest`` vectors."""
    return min(BLOCK, max(0, math.ceil(math.log(max(largest, 1) / CELL_VECTORS, 3))))


def place_vectors(vectors: np.ndarray, cut: int, cosine: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(block, rows, cells, moved) of every cell that a vector is sent to; bits of ``moved`` tell where it is a guest.

    A cell is named by a hash of the vectors' size and all its coordinates.
    """
    size = vectors.shape[1]
    blocks, budget = block_budget(size, cosine)
    radius = math.sqrt(budget)
    width = max(4 * radius, 0.7 / math.sqrt(size))
    turned = units(vectors) @ rotation(size)
    for block in range(blocks):
        part = turned[:, block * BLOCK : min(block * BLOCK + max(cut, 0), (block + 1) * BLOCK, size)]
        rows, cells, moved = np.arange(len(part)), mix(np.full(len(part), size, np.uint64)), np.zeros(len(part), np.int32)
        for d in range(part.shape[1]):
            scaled = part[rows, d] / width
            home = np.floor(scaled).astype(np.int64)
            near = scaled - home >= 1 - radius / width
            rows = np.append(rows, rows[near])
            cells = mix(np.append(cells, cells[near]) + np.append(home, home[near] + 1).view(np.uint64))
            moved = np.append(moved, moved[near] | 1 << d)
        yield block, rows, cells.view(np.int64), moved


def links_between(a: np.ndarray, b: np.ndarray, moved_a: np.ndarray, moved_b: np.ndarray, block: int, cosine: float) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` link and are counted here."""
    unit_a, unit_b = units(a), units(b)
    linked = (unit_a @ unit_b.T >= cosine) & ((moved_a[:, None] & moved_b[None, :]) == 0)
    if linked.any():
        _, budget = block_budget(a.shape[1], cosine)
        turned_a, turned_b = unit_a @ rotation(a.shape[1]), unit_b @ rotation(a.shape[1])
        i, j = np.nonzero(linked)
        for begin in range(0, len(i), 100_000):
            own, other = i[begin : begin + 100_000], j[begin : begin + 100_000]
            gap = (turned_a[own] - turned_b[other]) ** 2
            sums = np.add.reduceat(gap, np.arange(0, a.shape[1], BLOCK), axis=1)
            linked[own, other] = np.argmax(sums <= budget, axis=1) == block
    return linked


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links counted per vector, and a spanning forest of them, for two parts of a cell or within one."""
    first = (group["part"] == group["low"]).to_numpy()
    within = bool(first.all())
    left, right = np.flatnonzero(first), np.flatnonzero(first if within else ~first)
    nodes, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
    none = pd.DataFrame({"vec_id": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "root": np.zeros(0, np.int64)})
    if not len(left) or not len(right):
        return none
    vectors, moved = np.array(group["embedding"].tolist(), np.float64), group["moved"].to_numpy()
    linked = links_between(vectors[left], vectors[right], moved[left], moved[right], int(group["block"].iloc[0]), float(group["cosine"].iloc[0]))
    if within:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(group), np.int64)
    links[left] += linked @ copies[right]
    if not within:
        links[right] += copies[left] @ linked
    label = np.arange(len(group))
    while True:
        before = label.copy()
        label[left] = np.minimum(label[left], np.where(linked, label[right][None, :], len(group)).min(axis=1))
        label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], len(group)).min(axis=0))
        if (before == label).all():
            break
    use = links > 0
    return pd.DataFrame({"vec_id": nodes[use], "links": links[use], "root": nodes[label[use]]}) if use.any() else none


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and groups of ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels are equal and not null and their cosine in
    double precision is at least ``cosine``.  Null or zero vectors, those with
    null or non-finite parts, and vectors of different lengths link with nothing.
    Returns vec_id, n_links (vectors linked directly), component_id (least
    vec_id reachable by links, itself included) and kept (whether it is that
    one), one row per vector.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("long"))
    sound = "label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    usable = vectors.where(sound)
    classes = tables.keep(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    largest = classes.groupBy("label", F.size("embedding").alias("size")).count().agg(F.max("count")).first()[0] or 0
    cut = cut_dimensions(largest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            lists = batch.column(2)
            sizes = lists.value_lengths().to_numpy()
            flat, starts = lists.flatten().to_numpy(), np.append(0, np.cumsum(sizes))
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for block, rows, cells, moved in place_vectors(flat[starts[own][:, None] + np.arange(size)], cut, cosine):
                    columns = (labels[own[rows]], ids[own[rows]], np.full(len(rows), block, np.int32), cells, moved)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in PLACED.split(", ")])

    placed = tables.keep(classes.select("label", "vec_id", "embedding").mapInArrow(place, PLACED), "vector-cells")
    cells = placed.groupBy("label", "block", "cell").agg(F.ceil(F.count(F.lit(1)) / CELL_VECTORS).cast("int").alias("parts"), F.count(F.lit(1)).alias("_n"))
    parted = placed.join(cells.where("_n > 1").drop("_n"), ["label", "block", "cell"]).withColumn("part", F.expr("CAST(pmod(xxhash64(vec_id), parts) AS INT)"))
    paired = parted.withColumn("_other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        "label", "block", "cell", "vec_id", "moved", "part", F.least("part", "_other").alias("low"), F.greatest("part", "_other").alias("high")
    )
    compared = (
        paired.join(classes.select("vec_id", "embedding", "copies"), "vec_id")
        .withColumn("cosine", F.lit(cosine))
        .groupBy("label", "block", "cell", "low", "high")
        .applyInPandas(_compare, "vec_id long, links long, root long")
    )
    found = tables.keep(compared, "vector-links")
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    linked = (
        classes.join(counted, "vec_id", "left")
        .join(groups, classes.vec_id == groups.node, "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .where("n_links > 0")
    )
    resolved = usable.join(linked, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(resolved, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding of the corpus with its links and group."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
