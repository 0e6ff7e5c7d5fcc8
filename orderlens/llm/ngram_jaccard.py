"""Documents whose word-shingle sets are nearly equal, found with PartEnum signatures.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  No link is lost and no pair below the bound links:
signatures only propose candidates, which are compared exactly.

**Signatures.**  Sets whose sizes lie in one band [l, r] and that link differ in
at most ``k = 2r / 9`` shingles.  The shingle domain is cut into ``m > k``
partitions, so linked sets agree in at least ``m - k`` of them.  One signature
is the hash of a set's shingles in one partition.  A set near the end of its
band also signs in the next band.  Sets of fewer than nine shingles link only
with sets that hold one shingle more or less, so they enumerate the subsets
that lack one shingle instead.

**Frequent passages.**  A passage that many documents share makes signatures
that many documents share.  Linked sets share at least ``m - k`` signatures, so
each set can leave out its ``m - k - 1`` most frequent ones (in one order for
all sets) and every linked pair still meets in one that both keep.  This drops
boilerplate matches without dropping a link.

**Large groups.**  Equal sets are one class with one representative.  Sets that
share a kept signature are joined as stars to the least one, never as pairs.
The resulting clusters are compared exactly in blocks of bounded size, one pair
of blocks per group, and each block pair reports a spanning forest of its
links.  No task holds a whole cluster and no join emits its pairs.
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
from orderlens.llm.word_arrays import mix, shingle_sets
from orderlens.operators.graph import connected_components

BAND_GROWTH = 1.5
SPARE = 1.25
SMALL_SET = 9
FREQUENT = 10_000
BLOCK_SETS = 512
BLOCK_CHARS = 2_000_000

_U = np.uint64


def _bands() -> tuple[np.ndarray, list[int], list[int]]:
    """Least size, allowed difference k and partitions m of each size band."""
    least, differ, parts = [], [], []
    low = SMALL_SET
    while low < 1 << 40:
        high = math.floor(low * BAND_GROWTH)
        k = 2 * high // 9
        least.append(low)
        differ.append(k)
        parts.append(math.ceil(SPARE * (k + 1)) + 1)
        low = high + 1
    return np.array(least), differ, parts


_LEAST, _DIFFER, _PARTS = _bands()


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for equal sets."""
    return int(mix(np.array([mix(shingles).sum(dtype=_U)], _U) + _U(len(shingles))).view(np.int64)[0])


def signatures(shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(signatures, how many of them linked sets share at least) for each band that a set signs in."""
    n = len(shingles)
    total = np.zeros(n + 1, _U)
    np.cumsum(shingles, out=total[1:])
    found = []
    if n < SMALL_SET:
        found.append((mix(np.append(total[-1] - shingles, total[-1])), 1))
    band = int(np.searchsorted(_LEAST, n, side="right")) - 1
    for b in (band, band + 1):
        if b < 0 or b > band and 5 * n < 4 * int(_LEAST[b]):
            continue
        m = _PARTS[b]
        edges = np.searchsorted(shingles, (np.arange(1, m, dtype=_U) * _U((1 << 64) // m)))
        edges = np.concatenate(([0], edges, [n]))
        sums = total[edges[1:]] - total[edges[:-1]]
        found.append((mix(sums + mix(np.arange(m, dtype=_U) + _U(b << 32))), m - _DIFFER[b]))
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys = [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            keys.append(set_key(shingles))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "set_key"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature rows of each distinct set of a task: signature, set, band's share, band."""
    seen: set[int] = set()
    for batch in batches:
        parts: list[tuple[np.ndarray, int, int, int]] = []
        rows = 0
        for shingles in shingle_sets(batch.column(0)):
            if not len(shingles) or (key := set_key(shingles)) in seen:
                continue
            seen.add(key)
            for turn, (signs, shared) in enumerate(signatures(shingles)):
                parts.append((signs, key, shared, turn))
                rows += len(signs)
            if rows > 200_000:
                yield _signature_batch(parts)
                parts, rows = [], 0
        if parts:
            yield _signature_batch(parts)


def _signature_batch(parts: list[tuple[np.ndarray, int, int, int]]) -> pa.RecordBatch:
    counts = [len(p[0]) for p in parts]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)),
            pa.array(np.repeat(np.array([p[1] for p in parts], np.int64), counts)),
            pa.array(np.repeat(np.array([2 * p[2] + (p[3] & 1) for p in parts], np.int32), counts)),
        ],
        ["signature", "set_key", "band_share"],
    )


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and set, those whose signature two or more sets have, with their number.

    Numbers stop at FREQUENT, so no more rows than that are held back.
    """
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
    flooded = None

    def sized(columns: list[np.ndarray], *flooded: int | None) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, columns[0][1:] != columns[0][:-1])) if len(columns[0]) else np.zeros(0, np.int64)
        counts = np.diff(np.append(starts, len(columns[0])))
        sizes = np.minimum(np.repeat(counts, counts), FREQUENT)
        for signature in flooded:
            if signature is not None:
                sizes[columns[0] == signature] = FREQUENT
        use = sizes > 1
        return pa.RecordBatch.from_arrays([pa.array(c[use]) for c in columns] + [pa.array(sizes[use].astype(np.int32))], ["signature", "set_key", "band_share", "sets"])

    for batch in batches:
        columns = [np.concatenate((h, batch.column(i).to_numpy(zero_copy_only=False))) for i, h in enumerate(held)]
        again = np.append(False, (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1]))
        columns = [c[~again] for c in columns]
        if not len(columns[0]):
            continue
        tail, ending = int(np.searchsorted(columns[0], columns[0][-1])), flooded
        if len(columns[0]) - tail >= FREQUENT or columns[0][-1] == flooded:
            flooded, tail = int(columns[0][-1]), len(columns[0]) - 1
        held = [c[tail:] for c in columns]
        yield sized([c[:tail] for c in columns], ending, flooded)
    yield sized(held, flooded)


def block_links(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Whether each set of ``left`` links with each of ``right`` (None: with each of ``left``)."""
    other = left if right is None else right
    result = np.zeros((len(left), len(other)), bool)
    sizes = np.array([len(s) for s in other])
    owner = np.repeat(np.arange(len(other), dtype=np.int32), sizes)
    values = np.concatenate(other)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    for i, shingles in enumerate(left):
        start = np.searchsorted(values, shingles, side="left")
        count = np.searchsorted(values, shingles, side="right") - start
        hit = count > 0
        start, count = start[hit], count[hit]
        at = np.repeat(start - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(int(count.sum()))
        common = np.bincount(owner[at], minlength=len(other))
        result[i] = 100 * common >= 80 * (len(shingles) + sizes - common)
    return result


def _compare_blocks(group: pd.DataFrame) -> pd.DataFrame:
    """Spanning forest of the exact links between two blocks of a cluster, or within one."""
    sets = list(shingle_sets(pa.array(group["text"], pa.string())))
    nodes = group["set_key"].to_numpy()
    first = (group["block"] == group["low"]).to_numpy()
    within = bool(first.all())
    left = np.flatnonzero(first)
    right = left if within else np.flatnonzero(~first)
    none = pd.DataFrame({"src": np.zeros(0, np.int64), "dst": np.zeros(0, np.int64)})
    if not len(left) or not len(right):
        return none
    links = block_links([sets[i] for i in left], None if within else [sets[i] for i in right])
    label = np.arange(len(sets))
    while True:
        before = label.copy()
        far = np.where(links, label[right][None, :], len(sets)).min(axis=1)
        label[left] = np.minimum(label[left], far)
        far = np.where(links, label[left][:, None], len(sets)).min(axis=0)
        label[right] = np.minimum(label[right], far)
        if (before == label).all():
            break
    tied = label != np.arange(len(sets))
    return pd.DataFrame({"src": nodes[tied], "dst": nodes[label[tied]]}) if tied.any() else none


def candidate_clusters(documents: DataFrame) -> DataFrame:
    """(node, component): sets that may link, by the signatures that they share.

    Linked sets are always in one component; sets of one component need not link.
    """
    signed = documents.select("text").mapInArrow(_sign, "signature long, set_key long, band_share int")
    shared = tables.keep(
        signed.repartition("signature").sortWithinPartitions("signature", "set_key").mapInArrow(_shared, "signature long, set_key long, band_share int, sets int"),
        "signatures",
    )
    ranked = shared.selectExpr(
        "signature", "set_key", "band_share", "row_number() OVER (PARTITION BY set_key, band_share ORDER BY sets DESC, signature) AS place"
    ).filter("place >= band_share div 2")
    hubs = ranked.groupBy("signature").agg(F.min("set_key").alias("dst"))
    stars = ranked.join(hubs, "signature").filter("set_key != dst").select(F.col("set_key").alias("src"), "dst").distinct()
    return connected_components(stars)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Link documents with nearly equal shingle sets and name their groups.

    ``documents`` has doc_id (distinct integers) and text; other columns are
    ignored.  Returns doc_id, n_shingles (size of the document's set) and
    component_id (the least doc_id reachable by links, itself included), one
    row per document.

    A null or empty text, or one of white space only, has no shingles and links
    with nothing.  A text of one to four words has its whole sequence as its
    one shingle.  Equal texts always link.  An empty table gives an empty one.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = tables.keep(documents.mapInArrow(_describe, "doc_id long, n_shingles long, set_key long"), "shingle-sets")
    classes = described.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    classes = tables.keep(classes, "set-classes")

    clusters = candidate_clusters(documents).withColumnsRenamed({"node": "set_key", "component": "cluster"})
    members = tables.keep(clusters.join(classes, "set_key").select("set_key", "cluster", F.col("first_id").alias("doc_id")), "cluster-members")
    texts = tables.keep(documents.join(tables.small(members), "doc_id"), "cluster-texts")
    sizes = texts.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias("blocks")
    )
    placed = texts.join(sizes, "cluster").withColumn("block", F.expr("CAST(pmod(xxhash64(set_key), blocks) AS INT)"))
    paired = placed.select(
        "cluster", "set_key", "text", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("_other")
    ).select("cluster", "set_key", "text", "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
    # Dealt by all three keys; the join above has dealt the rows by cluster alone.
    links = paired.repartition("cluster", "low", "high").groupBy("cluster", "low", "high").applyInPandas(_compare_blocks, "src long, dst long")

    first = classes.select("set_key", "first_id")
    named = (
        links.join(first.withColumnsRenamed({"set_key": "src", "first_id": "_a"}), "src")
        .join(first.withColumnsRenamed({"set_key": "dst", "first_id": "_b"}), "dst")
        .select(F.col("_a").alias("src"), F.col("_b").alias("dst"))
    )
    groups = connected_components(named)
    resolved = (
        classes.join(groups, classes.first_id == groups.node, "left")
        .select("set_key", F.coalesce("component", "first_id").alias("component_id"), "first_id", "copies")
        .filter("copies > 1 OR component_id != first_id")
        .select("set_key", "component_id")
    )
    return described.join(resolved, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the least doc_id, with all its columns.

    Rows that repeat a doc_id count as one document, of which one row stays.
    Rows without a doc_id stay.
    """
    grouped = tables.keep(near_duplicates(documents), "near-duplicates")
    extra = tables.keep(grouped.where("doc_id != component_id").select("doc_id").distinct(), "extra-documents")
    repeated = tables.keep(grouped.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-documents")
    first = documents.join(tables.small(extra), "doc_id", "left_anti")
    if repeated.isEmpty():
        return first.select(documents.columns)
    repeated = tables.small(repeated)
    once = first.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus with its near-duplicate group."""
    return near_duplicates(tables.documents(spark, data_dir))
