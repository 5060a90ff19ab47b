"""Allow and block rules for URLs, as a sort-merge range join.

A rule names a host and a path prefix and fits the host, its subdomains and every path that
starts with the prefix. Keys are canonical: host labels in reverse, then the path. Under such keys
a rule covers one interval, and intervals of rules are nested or disjoint. Each distinct URL is
looked up under its host and every parent domain. Keys and rules are sorted together and swept
once: the rule opened last carries the stack of the rules around it, and the innermost of them
that still covers the key is the match. All of it runs on Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_END = "\u0001"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(_END), path)


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules ``(verdict, "host/path")`` as a DataFrame ``(verdict, rule)``."""
    return spark.createDataFrame(rules, "verdict string, rule string")


def _stacks(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: each rule with the rules around it, innermost first."""
    host = F.substring_index("rule", "/", 1)
    path = F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)")
    keyed = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict")).select(
        _key(F.split(F.lower(host), r"\."), path).alias("key"), "rule", "verdict"
    )
    prefixes = keyed.select("key", F.explode(F.expr("transform(sequence(1, length(key)), i -> substr(key, 1, i))")).alias("outer"))
    around = keyed.select(F.col("key").alias("outer"), F.struct(F.length("key").alias("size"), "key", "rule", "verdict").alias("r"))
    return prefixes.join(around, "outer").groupBy("key").agg(F.sort_array(F.collect_list("r"), asc=False).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; of two equally long ones, the one with the longer host; a rule
    listed with both verdicts blocks. Without a fitting rule, ``rule`` is null and the verdict is
    ``default``. A null URL or one without ``://`` has an empty host and path and fits no rule.
    Input columns that carry one of the four result names are replaced.

    Distinct URLs are spread over the shuffle partitions by hash and each partition gets the
    rules once, so that a host with a large share of all pages is swept in many tasks.
    """
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*columns, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = parsed.where("host <> ''").select("host", "path").distinct()
    sweeps = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labels = F.split("host", r"\.")
    lookups = (
        urls.withColumn("labels", labels)
        .withColumn("level", F.explode(F.expr("sequence(1, size(labels))")))
        .select(
            F.pmod(F.xxhash64("host", "path"), F.lit(sweeps)).alias("sweep"),
            _key(F.expr("slice(labels, level, size(labels))"), F.col("path")).alias("key"),
            F.lit(1).alias("turn"), "host", "path",
        )
    )
    stacks = _stacks(rules)
    opened = stacks.select(
        F.explode(F.expr(f"sequence(0L, {sweeps - 1}L)")).alias("sweep"), "key", F.lit(0).alias("turn"), "stack"
    )
    sweep = Window.partitionBy("sweep").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        lookups.unionByName(opened, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("turn = 1")
        .withColumn("match", F.expr("get(filter(stack, r -> startswith(key, r.key)), 0)"))
        .where("match is not null")
        .groupBy("host", "path")
        .agg(F.max(F.expr(f"struct(length(match.rule) as size, instr(match.key, '{_END}') as host_size, match.rule, match.verdict)")).alias("match"))
    )
    judged = parsed.join(matched, ["host", "path"], "left")
    return judged.select(
        *columns, "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.lit(default)).alias("verdict"),
    )
