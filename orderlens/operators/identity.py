"""Customer identities that are probably the same person.

Names are lower-cased with runs of any white space collapsed to one space.
Two customer keys are linked when their names are equal or one edit apart
(Levenshtein distance 1, in code points) and both are at least 8 code points
long; clusters are the connected components of the links.

Candidate pairs never come from comparing every name with every other.  A
name one edit from another shares a *deletion neighbour* with it:

* same length, one substitution at position i: both give the same string
  when position i is deleted, so (variant, i, length) groups names that are
  pairwise at most one substitution apart;
* one insertion: deleting that character from the longer name gives the
  shorter name itself.

Each group is linked as a star to its least key (members of a group are all
mutually within one edit, so a star connects the same component), which keeps
the link count linear in the total name length even when thousands of names
share a variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.graph import connected_components

MIN_LENGTH = 8


def normalise_name(name) -> F.Column:
    """Lower case, every run of white space (any kind) made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _star_links(groups: DataFrame, group_cols: list[str]) -> DataFrame:
    """Link every member of each group to the group's least key."""
    least = groups.groupBy(*group_cols).agg(F.min("customer_key").alias("_root"), F.count(F.lit(1)).alias("_size"))
    return (
        groups.join(least.filter(F.col("_size") > 1), group_cols)
        .filter(F.col("customer_key") != F.col("_root"))
        .select(F.col("customer_key").alias("src"), F.col("_root").alias("dst"))
    )


def name_links(names: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between keys whose names are equal or one edit apart."""
    named = names.select("customer_key", normalise_name(F.col("customer_name")).alias("norm")).withColumn(
        "len", F.length("norm")
    ).filter(F.col("len") >= MIN_LENGTH)
    equal = _star_links(named, ["norm"])
    deletions = named.select(
        "customer_key",
        "norm",
        "len",
        F.explode(F.sequence(F.lit(1), F.col("len"))).alias("pos"),
    ).withColumn(
        "variant",
        F.concat(F.expr("substring(norm, 1, pos - 1)"), F.expr("substring(norm, pos + 1)")),
    )
    substitutions = _star_links(deletions.select("customer_key", "variant", "pos", "len"), ["variant", "pos", "len"])
    representatives = named.groupBy("norm").agg(F.min("customer_key").alias("_rep"))
    insertions = (
        deletions.filter(F.col("len") > MIN_LENGTH)
        .select("customer_key", "variant")
        .distinct()
        .join(representatives, F.col("variant") == F.col("norm"))
        .select(F.col("customer_key").alias("src"), F.col("_rep").alias("dst"))
    )
    links = equal.unionByName(substitutions).unionByName(insertions).filter(F.col("src") != F.col("dst"))
    both_ways = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both_ways.distinct()


def customer_name_clusters(features: DataFrame) -> DataFrame:
    """Keys in clusters of two or more probable-same-person names, with cluster id and size."""
    components = connected_components(name_links(features.select("customer_key", "customer_name"))).withColumnsRenamed(
        {"node": "customer_key", "component": "cluster_id"}
    )
    sizes = components.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "cluster_id").filter(F.col("cluster_size") >= 2).select(
        "customer_key", "cluster_id", "cluster_size"
    )
