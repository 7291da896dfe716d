"""URL filter: explicit rules first, then a tree of path templates learnt from labelled pages.

Each host has a tree of path segments. Segments that vary (numbers, or names that hardly repeat)
become wildcards, and sibling branches whose labelled pages are bad about equally often are
merged. What remains are templates such as ``/shop/*``. A template is rejected if its labelled
pages are bad often enough after smoothing, so a few labels never condemn one. A template without
labels is judged by the nearest branch above it that has some, and allowed if there is none.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.llm.tables import read_table
from hoverfleet.session import materialize

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits its host with all subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: Levels of the tree; what lies deeper is one wildcard.
DEPTH = 4
#: Names count as variable from so many different ones, if they are over half as many as the pages.
MANY_NAMES = 20
#: Branches merge unless their shares of bad pages lie more standard errors apart than this.
APART = 1.96
#: Share of bad pages, with one page of either kind added, from which a template is rejected.
IMPURE = 0.9

ANY, MERGED = "*", "~"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), ASCII_UPPER, ASCII_LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The path's first segments, with ``*`` for those that hold a digit and for all beyond the tree."""
    parts = F.split(F.regexp_replace(path, "[^/]*[0-9][^/]*", ANY), "/", DEPTH + 2)
    parts = F.slice(parts, 2, DEPTH + 1)
    return F.transform(parts, lambda s, k: F.when(k < DEPTH, s).otherwise(F.lit(ANY)))


def grow_templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` (host, shape, pages, bad, good) with the ``template`` that each shape falls under."""
    spark = shapes.sparkSession
    grown = materialize(spark, shapes.withColumn("template", F.array().cast("array<string>")), "url-tree")
    for level in range(DEPTH + 1):
        here = F.get("shape", F.lit(level))
        at = grown.withColumn("name", here)
        branches = at.where("name IS NOT NULL").groupBy("host", "template", "name").agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad"), F.sum("good").alias("good")
        )
        trunks = branches.groupBy("host", "template").agg(
            F.count("*").alias("names"), F.sum("pages").alias("all"), F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good")
        )
        own, rest = F.col("bad") + F.col("good"), F.col("all_bad") + F.col("all_good") - F.col("bad") - F.col("good")
        share = F.col("all_bad") / (F.col("all_bad") + F.col("all_good"))
        gap = F.abs(F.col("bad") / own - (F.col("all_bad") - F.col("bad")) / rest)
        alike = gap <= APART * F.sqrt(share * (1 - share) * (1 / own + 1 / rest))
        variable = (F.col("names") >= MANY_NAMES) & (2 * F.col("names") > F.col("all"))
        named = branches.join(trunks, ["host", "template"]).select(
            "host", "template", "name",
            F.when(variable | (F.col("name") == ANY), ANY).when((own > 0) & (rest > 0) & alike, MERGED).otherwise(F.col("name")).alias("step"),
        )
        stepped = at.join(named, ["host", "template", "name"], "left").withColumn(
            "template", F.when(F.col("step").isNull(), F.col("template")).otherwise(F.concat("template", F.array("step")))
        )
        grown = materialize(spark, stepped.select(*grown.columns), "url-tree")
    return grown


def impure_templates(grown: DataFrame) -> DataFrame:
    """Templates (host, template) to reject, by the labels of the deepest branch on their path that has any."""
    templates = grown.groupBy("host", "template").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    above = templates.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("template")))).withColumn("branch", F.slice("template", F.lit(1), F.col("depth")))
    labelled = above.groupBy("host", "branch").agg(F.sum("bad").alias("b"), F.sum("good").alias("g")).where("b + g > 0")
    nearest = above.select("host", "template", "depth", "branch").join(labelled, ["host", "branch"]).groupBy("host", "template").agg(
        F.max_by(F.struct("b", "g"), "depth").alias("n"))
    return nearest.where((F.col("n.b") + 1) / (F.col("n.b") + F.col("n.g") + 2) >= IMPURE).select("host", "template")


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: Sequence[Rule] = RULES, bad: Column | None = None) -> DataFrame:
    """Host, path, rule and verdict of every page: ``key``, host, path, rule, verdict.

    The longest rule that fits decides. All other pages are judged by their template. Pages are
    labelled by ``bad`` (a Boolean column of ``pages``; null: no label), or else by the rules'
    verdicts. A null url, or one without ``://``, has an empty host and path; such urls form one
    host without templates of their own. Repeated rows are judged alike; an empty table gives an
    empty result.
    """
    host, path = host_and_path(F.col("url"))
    label = F.lit(None).cast("boolean") if bad is None else bad
    read = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), label.alias("bad"))
    read = read.select("key", host.alias("host"), path.alias("path"), "bad")
    found = read.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumns({
        "shape": path_shape(F.col("path")), "bad": F.coalesce("bad", F.col("found.verdict") == "block"),
    })
    shapes = found.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    )
    grown = grow_templates(shapes)
    rejected = grown.join(impure_templates(grown), ["host", "template"], "left_semi").select("host", "shape", F.lit("block").alias("judged"))
    return found.join(rejected, ["host", "shape"], "left").select(
        F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "judged", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
