"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlake.llm.common import broadcast_if_small, cut


def uniform(*keys: Column, seed: int = 0) -> Column:
    """A number between 0 and 1, both excluded, fixed by the keys and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + F.lit(0.5)) / F.lit(float(2**52))


def poisson_table(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ..., up to twelve deviations past the mean.

    Probabilities are multiplied as logarithms, so large means don't underflow.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("table"))

    def step(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.ln(mean) - F.ln(k.cast("double"))
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.array_append(acc["table"], total).alias("table"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["table"])
                  ).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, epochs: float) -> DataFrame:
    """Each source with the mean number of copies that brings it to its target weight.

    Sizes are bytes of text. Without ``weights``, a source's target is its share of the
    corpus to the power ``temperature``. The expected size of the mix is ``epochs`` times
    the corpus. A source missing from ``weights`` has weight 0.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length("text")).cast("double").alias("size"))
    if weights is None:
        target = F.when(F.col("size") > 0, F.pow("size", F.lit(temperature)))
    else:
        target = F.lit(None).cast("double")
        for source, weight in weights.items():
            target = F.when(F.col("source") == source, F.lit(float(weight))).otherwise(target)
    sizes = cut(sizes.withColumn("target", F.coalesce(target, F.lit(0.0))))
    total = sizes.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("target")))).first()
    scale = epochs * (total[0] or 0.0) / (total[1] or 1.0)
    # A source without any text takes no part in the weights; its rows stay once on average.
    return sizes.select("source", F.when(F.col("size") > 0, F.col("target") * scale / F.col("size"))
                        .otherwise(F.lit(float(epochs))).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each repeated by its own Poisson count, in random order.

    A document's count inverts the Poisson distribution with its source's repetition rate
    at a number hashed from ``doc_id`` and ``text``. It doesn't depend on partitions or
    other documents, so a lost task gives the same rows again. Rows equal in both columns
    get equal counts. A null source counts as a source of its own, null and empty texts as
    size 0. All columns are returned unchanged.
    """
    rates = repetition_rates(docs, weights, temperature, epochs).select(
        F.col("source").alias("_source"), poisson_table(F.col("rate")).alias("_table"))
    rates = broadcast_if_small(cut(rates), limit=20_000)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("source").alias("_key"),
                       uniform(F.col("doc_id"), F.col("text"), seed=seed).alias("_u"))
    counted = rows.join(rates, F.col("_key").eqNullSafe(F.col("_source"))).select(
        "_row", "_u", F.size(F.filter("_table", lambda c: c < F.col("_u"))).alias("_count"))
    copies = counted.where("_count > 0").select(
        "_row", "_u", F.explode(F.expr("sequence(1, _count)")).alias("_copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col("_u"), F.col("_copy"))
    return (copies.withColumn("_place", place).repartition("_place")
            .sortWithinPartitions("_place").select("_row.*"))
