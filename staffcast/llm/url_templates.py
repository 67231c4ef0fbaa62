"""Judge urls by rules, and where none fits by the path templates of their host.

Each host's paths form a tree. Segments that vary (numbers, ids, rare names)
become wildcards; a branch whose share of blocked urls can't be told from its
parent's is merged with it. A url's template is judged by that share, smoothed
down the tree from the host's root. A branch that no rule has judged isn't held
against its blocked siblings. All steps are SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.streams import stored
from staffcast.sources.tables import read_table

# (verdict, host and path prefix); a rule also covers the host's subdomains.
RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
    ("allow", "com/fr/"), ("block", "com/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; null gives ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; null gives ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that covers a url, as a struct of length, rule and verdict; null if none does."""
    listed = F.array(*(
        F.struct(F.lit(len(r)).alias("length"), F.lit(r).alias("rule"), F.lit(v).alias("verdict"),
                 F.lit("." + r.partition("/")[0]).alias("host"), F.lit("/" + r.partition("/")[2]).alias("path"))
        for v, r in rules))
    fits = F.filter(listed, lambda r: F.concat(F.lit("."), host).endswith(r["host"]) & path.startswith(r["path"]))
    return F.array_max(fits)


def wildcard(segment: Column) -> Column:
    """What stands for a varying path segment in a template, by its kind."""
    return F.when(segment.rlike(r"^[0-9]+$"), "{number}").when(segment.rlike(r"^[0-9]+\.\w+$"), "{number}.*") \
        .when(segment.rlike("[0-9]"), "{id}").when(segment == "", "").otherwise("{name}")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
               common_share: float = 0.05, weight: float = 4.0, distinct: float = 2.0, limit: float = 0.5) -> DataFrame:
    """Give every url a verdict, ``allow`` or ``block``.

    The longest fitting rule decides. Other urls follow the urls that rules
    have judged: a segment seen in at least ``common_share`` of a host's urls at
    its depth stays in the templates, others become wildcards. A branch counts
    on its own if its share of blocked urls lies at least ``distinct`` standard
    errors from its parent's; each share is smoothed by ``weight`` urls of the
    parent's. From ``limit`` on the template is blocked. A branch without
    judged urls takes its parent's share without those blocked branches that
    lie as far from the rest of the parent's urls.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict``, ``template`` and ``purity``, the smoothed share. Null urls and
    urls without ``://`` have an empty host and path. Repeated rows are kept;
    other columns are ignored.
    """
    if rules:
        rule = fitting_rule(F.col("host"), F.col("path"), rules)
    else:
        rule = F.lit(None).cast("struct<rule:string,verdict:string>")
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = stored(urls.withColumn("fit", rule).select("page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("ruled")), "urls")

    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    seen = urls.select("host", F.posexplode(segments).alias("depth", "segment")).groupBy("host", "depth", "segment").agg(F.count("*").alias("n"))
    totals = seen.groupBy("host", "depth").agg(F.sum("n").alias("total"))
    common = seen.where(~F.col("segment").rlike("^[0-9]")).join(totals, ["host", "depth"]).where(
        (F.col("n") >= common_share * F.col("total")) & (F.col("n") > 1))
    # At most 1 / common_share segments pass at each depth.
    common = common.groupBy("host").agg(F.collect_set(F.concat_ws("/", F.col("depth").cast("string"), "segment")).alias("common"))

    deep = urls.join(common, "host", "left").withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
    shaped = F.transform(segments, lambda s, i: F.when(
        F.array_contains("common", F.concat_ws("/", i.cast("string"), s)), s).otherwise(wildcard(s)))
    placed = stored(deep.select("page_id", "host", "path", "rule", "ruled", F.array_join(shaped, "/").alias("template")), "templates")

    leaves = placed.groupBy("host", "template").agg(
        F.count("ruled").alias("n"), F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked"))
    # A node's key is a running hash of its segments, so deep paths stay short.
    keys = F.aggregate(
        F.split("template", "/"), F.array(F.xxhash64("host")),
        lambda done, s: F.concat(done, F.array(F.xxhash64(F.element_at(done, -1), s))))
    nodes = leaves.withColumn("keys", keys).select("host", "template", "n", "blocked", "keys", F.posexplode("keys").alias("depth", "node"))
    counts = nodes.groupBy("node").agg(
        F.sum("n").alias("n"), F.sum("blocked").alias("blocked"), F.min(F.get("keys", F.col("depth") - 1)).alias("above"))
    # At most 1 / common_share segments and the wildcards branch off a node.
    branches = counts.where((F.col("blocked") > 0) & (F.col("blocked") >= limit * F.col("n"))).groupBy(F.col("above").alias("node")).agg(
        F.collect_list(F.struct("n", "blocked")).alias("bad"))
    counts = counts.join(branches, "node", "left").withColumn("bad", F.coalesce("bad", F.array().cast("array<struct<n:bigint,blocked:bigint>>")))
    chain = nodes.select("host", "template", "depth", "node").join(counts, "node").groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.struct("depth", "n", "blocked", "bad"))).alias("chain"))
    overall = leaves.agg(((F.sum("blocked") + 0.5) / (F.sum("n") + 1)).alias("overall"))

    def differs(n: Column, blocked: Column, share: Column) -> Column:
        return (n > 0) & (F.abs(blocked - n * share) >= distinct * F.sqrt(n * share * (1 - share)))

    def smoothed(n: Column, blocked: Column, share: Column) -> Column:
        return (blocked + weight * share) / (n + weight)

    def share(n: Column, blocked: Column, parent: Column) -> Column:
        return F.when(differs(n, blocked, parent), smoothed(n, blocked, parent)).otherwise(parent)

    def down(parent: Column, node: Column) -> Column:
        n, blocked, unjudged = node["n"], node["blocked"], parent["unjudged"]
        apart = F.filter(node["bad"], lambda x: differs(
            x["n"], x["blocked"], smoothed(n - x["n"], blocked - x["blocked"], unjudged)))
        left = F.aggregate(apart, F.struct(n.alias("n"), blocked.alias("blocked")), lambda rest, x: F.struct(
            (rest["n"] - x["n"]).alias("n"), (rest["blocked"] - x["blocked"]).alias("blocked")))
        return F.struct(F.when(n > 0, share(n, blocked, parent["share"])).otherwise(unjudged).alias("share"),
                        share(left["n"], left["blocked"], unjudged).alias("unjudged"))

    start = F.coalesce(F.lit(overall.first()["overall"]), F.lit(0.5)).cast("double")
    judged = chain.select("host", "template", F.aggregate(
        "chain", F.struct(start.alias("share"), start.alias("unjudged")), down, lambda last: last["share"]).alias("purity"))
    verdict = F.coalesce("ruled", F.when(F.col("purity") >= limit, "block").otherwise("allow"))
    return placed.join(judged, ["host", "template"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_table(spark, folder, "pages"))
