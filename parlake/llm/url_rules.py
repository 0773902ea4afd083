"""URL verdicts from rules on hosts and path prefixes.

A rule names a host and the start of a path, such as ``example.com/private/``. It fits the
host, all its subdomains, and every path that begins with the rule's path. Of the rules
that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex digits of the SHA-256 digest that the join compares first (32 bits).
SHORT_HASH = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in
    lower case. The path runs from there to the next ``?`` or ``#``.
    """
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Each distinct URL is expanded into
    the pairs of a host suffix and a path prefix whose sizes occur among the rules. The
    pairs meet the rules on a short hash, and of the rules that share it, the full digest confirms one.

    A URL that no rule fits, also a null or empty one, has a null ``rule`` and the
    ``default`` verdict. Of equal rules with different verdicts, ``block`` wins. Repeated
    rows stay; columns of ``pages`` with a result's name are replaced by it.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"), F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
        "verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"))
    # The sizes that rules have: at most the labels of a host times the lengths of a path.
    sizes = F.array([F.struct(F.lit(r.labels).alias("labels"), F.lit(r.length).alias("length"))
                     for r in sorted(rules.select("labels", "length").distinct().collect())]
                    or [F.struct(F.lit(0).alias("labels"), F.lit(0).alias("length"))])
    host, path = split_url(F.col(url))
    others = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    judged = pages.select(F.struct(*others).alias("page"), host.alias("host"), path.alias("path"))
    expressions = (
        judged.select("host", "path").distinct()
        .withColumn("size", F.explode(sizes))
        .where((F.size(F.split("host", r"\.")) >= F.col("size.labels")) & (F.length("path") >= F.col("size.length")))
        .select("host", "path", F.sha2(F.concat_ws(
            "\n", F.expr("substring_index(host, '.', -size.labels)"), F.expr("substring(path, 1, size.length)")),
            256).alias("digest")))
    short = F.substring("digest", 1, SHORT_HASH).alias("short")
    block = F.col("verdict") == "block"
    confirmed = rules.groupBy("digest").agg(F.max(F.struct(F.length("rule").alias("length"), block.alias("block"), "rule", "verdict")).alias("rule"))
    sharing = confirmed.groupBy(short).agg(F.collect_list(F.struct("digest", "rule")).alias("sharing"))
    fits = (expressions.withColumn("short", short).join(sharing, "short")
            .withColumn("fit", F.explode(F.filter("sharing", lambda r: r["digest"] == F.col("digest"))))
            .groupBy("host", "path").agg(F.max("fit.rule").alias("best")))
    return judged.join(fits, ["host", "path"], "left").select(
        "page.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
