"""Accept or reject web pages by their URL: given rules first, then learned path templates.

The paths of a host form a tree.  Segments with a digit are variable from the
start.  Level by level from the host down, the branches of a node whose share
of bad pages does not differ from their siblings' more than chance explains are
merged into one wildcard branch, so a template is as general as its statistics
allow.  A template is rejected when its smoothed share of bad labelled pages
reaches one half.

Everything is DataFrame expressions.  The tree is built from counts per
distinct path, so a host with a third of all pages is added up before it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAME_WITHIN = 2.0
PRIOR_PAGES = 10.0
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """Lower-cased host after the first ``://``; empty without one."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    A rule is a host and the start of a path, and fits the host's subdomains too.
    """

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    longest_last = sorted(rules, key=lambda r: (len(r[0]), r[0]))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(lambda other, r: F.when(fits(r[0]), F.struct(F.lit(r[0]).alias("rule"), F.lit(r[1]).alias("verdict"))).otherwise(other), longest_last, found)


def path_templates(paths: DataFrame) -> DataFrame:
    """Merge the branches of each host's path tree, down to its deepest level.

    ``paths`` has host, shape (segments), labelled and bad (counts of pages).
    Returns host, shape, template (segments), labelled and bad.  A path that is
    alone below a node has no siblings to differ from, so all its further
    segments become wildcards at once.
    """
    settled, level = [], 0
    merged = paths.withColumn("template", F.col("shape")).withColumn("_settled", F.size("shape") == 0)
    while True:
        merged = tables.keep(merged, "path-tree")
        settled.append(merged.where("_settled").drop("_settled"))
        merged = merged.where("NOT _settled").drop("_settled")
        if merged.isEmpty():
            return reduce(DataFrame.unionByName, settled).select("host", "shape", "template", "labelled", "bad")
        level += 1
        merged = merged.withColumn("_up", F.slice("template", 1, level - 1)).withColumn("_own", F.get("template", F.lit(level - 1)))
        branches = merged.groupBy("host", "_up", "_own").agg(F.sum("labelled").alias("_n"), F.sum("bad").alias("_bad"), F.count(F.lit(1)).alias("_paths"))
        nodes = branches.groupBy("host", "_up").agg(F.sum("_n").alias("_all"), F.sum("_bad").alias("_all_bad"), (F.sum("_paths") == 1).alias("_alone"))
        share = "((_all_bad + 0.5) / (_all + 1))"
        unlike = f"abs(_bad - _n * {share}) > {SAME_WITHIN} * sqrt(_n * {share} * (1 - {share})) + 0.5"
        marked = branches.join(nodes, ["host", "_up"]).withColumn("_apart", F.expr(unlike)).where("_apart OR _alone")
        marked = marked.select("host", "_up", "_own", "_apart", "_alone")
        rest = f"IF(_alone, array_repeat('*', size(template) - {level}), slice(template, {level + 1}, size(template)))"
        merged = (
            merged.join(marked, ["host", "_up", "_own"], "left")
            .withColumn("template", F.expr(f"concat(_up, array(IF(_apart, _own, '*')), {rest})"))
            .withColumn("_settled", F.coalesce("_alone", F.lit(False)) | (F.size("template") == level))
            .drop("_up", "_own", "_apart", "_alone")
        )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Verdict for every page of ``pages`` (page_id, url).

    ``labelled`` has page_id and bad (boolean) for some pages.  ``rules`` are a
    few (host and path start, allow or block) pairs; the longest that fits
    decides, and the page's template where none does.  Returns page_id, host,
    path, rule (null without one), verdict and template.

    A null url, or one without ``://``, has an empty host and path, and such
    pages share one template.  Labels repeated for a page count once, as bad if
    any is.  Templates without labelled pages allow.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    parsed = parsed.withColumn("shape", F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)))
    labels = labelled.where("bad IS NOT NULL").groupBy("page_id").agg(F.max("bad").alias("bad"))
    counts = parsed.join(labels, "page_id", "left").groupBy("host", "shape").agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    templates = tables.keep(path_templates(counts), "path-templates")
    prior = templates.agg((F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).alias("share")).first().share or 0.0
    smoothed = (F.sum("bad") + PRIOR_PAGES * prior) / (F.sum("labelled") + PRIOR_PAGES)
    rejected = templates.groupBy("host", "template").agg(((smoothed >= 0.5) & (F.sum("labelled") > 0)).alias("rejected"))
    judged = tables.keep(templates.select("host", "shape", "template").join(rejected, ["host", "template"]), "judged-templates")
    decided = parsed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).join(tables.small(judged), ["host", "shape"])
    return decided.select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        F.concat("host", F.lit("/"), F.array_join("template", "/")).alias("template"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL, learning from the labels of the documents that the pages show.

    A page's URL ends in its document's number.  A page is bad if its document
    is of low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    bad = read_table(spark, data_dir, "labels").select("doc_id", F.expr("quality = 0 OR toxic = 1").alias("bad"))
    number = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    shown = pages.select("page_id", number.try_cast("long").alias("doc_id"))
    return judge_urls(pages, shown.join(bad, "doc_id").select("page_id", "bad"))
