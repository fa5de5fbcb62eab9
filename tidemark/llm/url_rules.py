"""Allow and block rules for URLs, found through an index of their rarest token.

A rule is a host and the start of a path, such as ``example.net/en/``; it fits
the host, all of its subdomains, and every path that starts like its own. ``*``
stands for any characters. Each rule is listed under the one of its tokens that
the fewest URLs have. A URL looks up its own tokens there, and only the rules it
finds are tried as regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as ``(rule, verdict)`` pairs as a table."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    rows = F.array(*rows) if rows else F.array().cast("array<struct<rule:string,verdict:string>>")
    return spark.range(1).select(F.inline(rows))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_tokens(rule: Column) -> Column:
    """Tokens that every URL has which the rule fits. The last piece of a path may go on in the URL, so it is none."""
    whole = F.when(rule.contains("/"), F.regexp_replace(rule, r"[^./]*$", "")).otherwise(rule)
    tokens = F.filter(F.split(whole, "[./]"), lambda t: (t != "") & ~t.contains("*"))
    return F.when(F.size(tokens) > 0, F.array_distinct(tokens)).otherwise(F.array(F.lit("")))


def _pattern(rule: Column) -> Column:
    literal = F.concat(F.lit(r"\Q"), F.replace(rule, F.lit("*"), F.lit(r"\E.*\Q")), F.lit(r"\E"))
    return F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), literal, F.when(rule.contains("/"), "").otherwise("(?=/|$)"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``rule`` and ``verdict``. The longest rule that
    fits decides; of equally long ones, the verdict that sorts last, then the rule
    that does. Where none fits, ``rule`` is null and ``verdict`` is ``default``. Null
    URLs and those without ``://`` have an empty host and path, which fit no rule
    with a host. Rows and other columns stay as they are; own columns with the
    names of the four new ones are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    url = F.col(url_column)
    kept = [c for c in pages.columns if c not in added]
    rows = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    urls = rows.select("host", "path").distinct()
    # The empty token stands for rules without any, which all URLs have to try.
    tokens = F.array_distinct(F.concat(F.split(F.concat("host", "path"), "[./]"), F.array(F.lit(""))))
    tokens = urls.select("host", "path", F.explode(tokens).alias("token"))

    rules = rules.where(F.col("rule").isNotNull()).distinct()
    listed = rules.select("rule", "verdict", F.explode(_rule_tokens(F.col("rule"))).alias("token"))
    known = listed.select("token").distinct()
    counts = tokens.join(known, "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")
    index = listed.join(counts, "token", "left").groupBy("rule", "verdict").agg(rarest)
    index = index.withColumn("pattern", _pattern(F.col("rule")))

    fits = tokens.join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
    best = F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("best")
    judged = fits.groupBy("host", "path").agg(best)
    return rows.join(judged, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
