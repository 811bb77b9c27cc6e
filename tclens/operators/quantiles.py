"""Group quantiles: exact by ranks of distinct values, approximate by mergeable sketches.

Exact quantiles need order statistics. Equal values are counted first, which
combines within each task, so neither a large group nor a common value loads
one task. The distinct values of a group are then dealt into equal ranges of
its span. Running sums over the ranges, and over the values within one range,
give every value the ranks it holds, from which the quantiles are read.

Approximate quantiles use KLL sketches: partial sketches per (group, salt)
merge into one per group, so no task holds more than a sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges into which a group's span of values is dealt.
VALUE_RANGES = 4096

# Salt buckets for the first level of sketch merging.
SKETCH_SALT = 64


def _label(p: float) -> str:
    return f"q_{p:g}".replace(".", "_")


def ranked_values(df: DataFrame, group: str, value: str) -> DataFrame:
    """(g, v, n, start, total): each distinct non-null value of a group, how often it occurs, and its first rank from 0."""
    counts = (
        df.select(F.col(group).alias("g"), F.col(value).alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("g", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spans = counts.groupBy("g").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("n").alias("total"))
    width = F.col("high") - F.col("low")
    part = F.when(width > 0, F.floor((F.col("v") - F.col("low")) / width * VALUE_RANGES)).otherwise(0)
    dealt = counts.join(spans, "g").select("g", "v", "n", "total", part.alias("part"))
    parts = dealt.groupBy("g", "part").agg(F.sum("n").alias("in_part"))
    offset = F.coalesce(F.sum("in_part").over(Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("g", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        dealt.withColumn("within", within)
        .join(parts.select("g", "part", offset.alias("offset")), ["g", "part"])
        .select("g", "v", "n", (F.col("offset") + F.col("within")).alias("start"), "total")
    )


def quantiles_of_ranked(ranked: DataFrame, probs: list[float]) -> DataFrame:
    """(g, n, q_...) from ranked values: linear interpolation at position p (n - 1)."""

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("start") + F.col("n")), F.col("v")))

    ends = []
    for i, p in enumerate(probs):
        low = F.floor(F.lit(p) * (F.col("total") - 1))
        ends += [value_at(low).alias(f"a{i}"), value_at(F.least(low + 1, F.col("total") - 1)).alias(f"b{i}")]
    found = ranked.groupBy("g").agg(F.max("total").alias("total"), *ends)
    quantiles = []
    for i, p in enumerate(probs):
        position = F.lit(p) * (F.col("total") - 1)
        quantiles.append((F.col(f"a{i}") + (position - F.floor(position)) * (F.col(f"b{i}") - F.col(f"a{i}"))).alias(_label(p)))
    return found.select("g", F.col("total").alias("n"), *quantiles)


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Per group: n and linearly interpolated quantiles (position p (n - 1)), one column per p."""
    q = quantiles_of_ranked(ranked_values(df, group, value), probs)
    return q.withColumnRenamed("g", group)


def kll_accuracy(rank_error: float) -> int:
    """KLL sketch size k for a normalized rank error (about 1.65 / k^0.83 for DataSketches)."""
    return int(min(65535, max(8, math.ceil((1.65 / rank_error) ** (1 / 0.83)))))


def approx_quantiles(
    df: DataFrame, group: str | None, value: str, probs: list[float], rank_error: float = 0.002
) -> DataFrame:
    """Per group (or overall): exact n and approximate quantiles that are values of the data.

    Two-level merge: sketches per (group, salt) first, then per group.
    """
    k = kll_accuracy(rank_error)
    keys = [group] if group else []
    # The salt is the input partition, which is stable when work is redone and
    # spreads a hot group over as many first-level merges as it has partitions.
    salted = df.select(*keys, F.col(value).cast("double").alias("_v"), (F.spark_partition_id() % SKETCH_SALT).alias("_salt"))
    partial = salted.groupBy(*keys, "_salt").agg(
        F.kll_sketch_agg_double("_v", F.lit(k)).alias("_sk"), F.count("_v").alias("_n")
    )
    merged = partial.groupBy(*keys).agg(F.kll_merge_agg_double("_sk").alias("_sk"), F.sum("_n").alias("n"))
    return merged.select(
        *keys,
        "n",
        *[F.kll_sketch_get_quantile_double("_sk", F.lit(p)).alias(_label(p)) for p in probs],
    )


def quantile_column(p: float) -> Column:
    return F.col(_label(p))
