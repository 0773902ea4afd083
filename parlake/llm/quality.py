"""Document quality rules with host-level verdicts.

Every rule is a DataFrame expression. Some failures reject a document by themselves. Others
are weak signs that decide only where the document's host is bad: failures are summed by
host, and each host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the spread between hosts, so that small hosts are not judged on a few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlake.llm.common import broadcast_if_small, cut

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# A host is bad when more than this share of its documents is expected to fail a rule.
BAD_HOST_RATE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    left = text
    for c in characters:
        left = F.replace(left, F.lit(c), F.lit(""))
    return F.length(text) - F.length(left)


def measure(rows: DataFrame, text: str) -> DataFrame:
    """Add the measures of ``MEASURES`` to each row, all as long.

    Each step is its own projection, so that arrays are worked out once per row and not once
    for every element that looks at them.
    """
    words = rows.withColumn("_words", F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != ""))
    lines = words.withColumn("_lines", F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0))
    counted = lines.select(
        *rows.columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count_of(F.coalesce(text, F.lit("")), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - WINDOW + 1),
            lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))).alias("_windows"))
    # Sorted windows put equal ones side by side; only texts that repeat one are sorted.
    ordered = counted.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    twice = ordered.withColumn("_at", F.sort_array(F.transform(F.filter(
        "_sorted", lambda w, j: (w["h"] == F.get("_sorted", j - 1)["h"]) | (w["h"] == F.get("_sorted", j + 1)["h"])),
        lambda w: w["i"]))).drop("_sorted")
    # A window covers its words up to the start of the next repeated one.
    return twice.withColumn("n_repeat_words", F.coalesce(F.aggregate(
        F.transform("_at", lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", j + 1) - i, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0))).drop("_at")


def base_failure() -> Column:
    """Too short, or more than 30 percent of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def weak_failure() -> Column:
    """Signs of a poor page that do not reject a document of a good host.

    More than a symbol for ten words, mean word length outside 3 to 12, or more than 10
    percent of the words in repeated windows.
    """
    return ((10 * F.col("n_symbols") > F.col("n_words")) | (F.col("word_chars") < 3 * F.col("n_words"))
            | (F.col("word_chars") > 12 * F.col("n_words")) | (10 * F.col("n_repeat_words") > F.col("n_words")))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host`` and its shrunk failure ``rate``, from rows with ``host`` and ``failed``."""
    hosts = cut(judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")))
    whole = hosts.agg(F.sum("bad") / F.sum("n"), F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    mean, n_hosts, n, squares = whole[0] or 0.0, whole[1], float(whole[2] or 0), float(whole[3] or 0)
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.lit(mean), F.lit(2)))).first()[0] or 0.0
    # Moments of the beta-binomial distribution, with hosts weighted by their documents.
    between = (spread - (n_hosts - 1) * mean * (1 - mean)) / (n - squares / n) if n > 0 and n * n > squares else 0.0
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    return hosts.select("host", ((F.col("bad") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))).alias("rate"))


def judge_quality(docs: DataFrame, host: str = "source", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of every row with its measures, ``base_failed``, ``host_rate`` and ``kept``.

    A document is kept unless a base rule fails, or a weak sign meets a bad host. A null
    text has no words and fails; null hosts count as one host. Repeated rows each count.
    Carried columns come back in the struct ``row``, so their names can't clash.
    """
    rows = docs.select(F.struct(*carry).alias("row"), F.col(host).cast("string").alias("host"), F.col("text").alias("_text"))
    judged = cut(measure(rows, "_text").drop("_text").withColumn("base_failed", base_failure())
                 .withColumn("weak", weak_failure()).withColumn("failed", F.col("base_failed") | F.col("weak")))
    rates = broadcast_if_small(cut(host_rates(judged).withColumnRenamed("host", "_host")))
    return judged.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left").select(
        "row", *MEASURES, "base_failed", F.col("rate").alias("host_rate"),
        (~F.col("base_failed") & ~(F.col("weak") & (F.col("rate") > BAD_HOST_RATE))).alias("kept"))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all columns unchanged."""
    return judge_quality(docs, host, carry=tuple(docs.columns)).where("kept").select("row.*")
