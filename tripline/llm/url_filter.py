"""Judge URLs by rules, and by a tree of path templates where no rule fits.

Path segments that occur on few pages of all hosts become wildcards, and a host's sibling
branches that the labelled pages don't tell apart are merged.  A template is rejected by
its smoothed share of blocked pages.  Labels are the pages that a rule judges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.rows import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the start of a path; it fits subdomains too."""

    site: str
    block: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.site.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


RULES = (
    Rule("org/", False), Rule("example.org/es/", True), Rule("example.org/en/1", True),
    Rule("com/fr/", False), Rule("com/de/", True),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null and where there is no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*+)([^?#]*+)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def apply_rules(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of the longest fitting rule: ``length``, ``rule``, ``block``; null if none fits."""
    fitting = [
        F.when(r.fits(host, path), F.struct(F.lit(len(r.site)).alias("length"), F.lit(r.site).alias("rule"), F.lit(r.block).alias("block")))
        for r in rules
    ]
    return reduce(lambda a, b: F.greatest(a, b), fitting, F.lit(None).cast("struct<length:int,rule:string,block:boolean>"))


def _with_level(rows: DataFrame, level: int, least: int) -> DataFrame:
    """``rows`` with the segment at ``level`` added to their templates."""
    part = F.get("parts", F.lit(level))
    rows = rows.withColumn("part", F.when(part.rlike("[0-9]"), "*").otherwise(part))
    segments = rows.where("part <> '*'").groupBy("host", "template", "part").agg(F.sum("pages").alias("support"))
    rare = segments.groupBy("template", "part").agg(F.sum("support").alias("pages")).where(F.col("pages") < least)
    weak = segments.join(rare, ["template", "part"], "left_semi").select("host", "template", "part", F.lit(True).alias("weak"))
    return (
        rows.join(weak, ["host", "template", "part"], "left")
        .withColumn("parent", F.when(F.col("part").isNull(), F.col("parent")).otherwise(F.col("template")))
        .withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), F.when(F.col("weak"), "*").otherwise(F.col("part"))), F.lit(""))))
        .drop("weak", "part")
    )


def with_templates(urls: DataFrame, levels: int, least: int) -> DataFrame:
    """Add ``parent`` and ``template``: the path with its variable segments as ``*``.

    ``urls`` has ``host``, ``path`` and counts.  Level by level, a segment becomes
    a wildcard if it holds a digit, or if all hosts together have under ``least`` pages
    with it in that place.  So no segment changes for what stands beside it.  Below ``levels``, a branch
    is followed for as long as it has both blocked and allowed pages; what
    follows then becomes one ``**``.
    """
    rows = urls.withColumn("parts", F.split(F.regexp_replace("path", "^/", ""), "/")).withColumn("template", F.lit("")).withColumn("parent", F.lit(""))
    for level in range(levels):
        rows = _with_level(rows, level, least)
    done = []
    while True:
        rows = saved(rows)
        deeper = F.size("parts") > levels
        mixed = (
            rows.where(deeper).groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
            .where("b > 0 and b < n").select("host", "template", F.lit(True).alias("mixed"))
        )
        more = not mixed.isEmpty()
        if more:
            rows = saved(rows.join(mixed, ["host", "template"], "left").withColumn("mixed", deeper & F.col("mixed").isNotNull()))
        ended = rows.where(~F.col("mixed")).drop("mixed") if more else rows
        done.append(
            ended.withColumn("parent", F.when(deeper, F.col("template")).otherwise(F.col("parent")))
            .withColumn("template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("parts")
        )
        if not more:
            return reduce(DataFrame.unionByName, done)
        rows = _with_level(rows.where("mixed").drop("mixed"), levels, least)
        levels += 1


def judge_templates(pages: DataFrame, weight: float = 5.0, z: float = 1.96) -> DataFrame:
    """Per ``host`` and ``template`` of ``pages``: ``share``, the smoothed share of blocked pages.

    Siblings whose shares of blocked pages don't differ by ``z`` standard errors
    are merged.  A branch's share leans, with the weight of ``weight`` pages, to
    that of the same template on all hosts, and that one to the overall share.
    """
    nodes = pages.groupBy("host", "parent", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    siblings = Window.partitionBy("host", "parent").orderBy("raw", "template")
    before_n, before_raw = F.lag("n").over(siblings), F.lag("raw").over(siblings)
    pooled = (F.col("b") + F.lag("b").over(siblings)) / (F.col("n") + before_n)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / before_n))
    branches = (
        nodes.where("n > 0").withColumn("raw", F.col("b") / F.col("n"))
        .withColumn("apart", F.coalesce((F.col("raw") - before_raw > z * error).cast("int"), F.lit(0)))
        .withColumn("branch", F.sum("apart").over(siblings))
    )
    together = Window.partitionBy("host", "parent", "branch")
    merged = branches.select("host", "template", F.sum("n").over(together).alias("n"), F.sum("b").over(together).alias("b"))
    overall = nodes.agg(((F.sum("b") + 1) / (F.sum("n") + 2)).alias("overall"))
    everywhere = nodes.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    return (
        nodes.select("host", "template").join(merged, ["host", "template"], "left").join(everywhere, "template")
        .withColumn("overall", F.coalesce(F.lit(overall.first()[0]), F.lit(0.5)))
        .withColumn("prior", (F.col("all_b") + weight * F.col("overall")) / (F.col("all_n") + weight))
        .select("host", "template", ((F.coalesce("b", F.lit(0)) + weight * F.col("prior")) / (F.coalesce("n", F.lit(0)) + weight)).alias("share"))
    )


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, levels: int = 3, least: int = 5, reject: float = 0.5) -> DataFrame:
    """Per page its ``host``, ``path``, fitting ``rule`` and ``verdict``, with the ``template`` and its ``share``.

    The longest fitting rule decides; without one, a page is blocked if its
    template's smoothed share of blocked pages is over ``reject``.  Null and
    malformed URLs have an empty host and path and are judged like any other;
    repeated rows each give a row.  Pages are counted per path before any
    template is built, so a host of any size is spread over many tasks.  From
    ``least`` pages on, a segment's own pages weigh as much as what its share
    leans to, so it keeps its name.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", apply_rules(F.col("host"), F.col("path"), rules))
    paths = parted.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("found").alias("labelled"), F.sum(F.coalesce(F.col("found.block").cast("int"), F.lit(0))).alias("blocked")
    )
    templates = saved(with_templates(paths, levels, least))
    shares = judge_templates(templates)
    judged = templates.select("host", "path", "template").join(shares, ["host", "template"])
    blocked = F.coalesce("found.block", F.col("share") > reject)
    return parted.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "found.rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "template", "share"
    )
