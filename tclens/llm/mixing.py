"""Mixing text sources to target weights by a temperature.

A source's weight is its share of the tokens raised to an exponent and
normalised: 1 keeps the natural mix, 0 makes all sources equal. The exponent is
found by bisection, so that the mix reaches a target entropy or repeats no
source more often than a limit. The weights are then realised exactly: every
source is read in a fresh random order per pass, and its token stream is cut
into equal parts, one for each training block. Every block so holds each source
at its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tclens.llm.tables import stored, table

# Exponents tried per pass over the source totals: four halvings of the interval at once.
_GRID = 15


def _tokens(text: Column) -> Column:
    """Words of a text; an empty one counts as one token, so that it has a place in the stream."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1)).cast("long")


def find_exponent(totals: DataFrame, max_repetition: float, target_entropy: float | None, budget: float | None) -> dict:
    """The exponent for ``totals`` (tokens: one row per source), with its normaliser and budget.

    With ``target_entropy`` (nats) it is the largest exponent that reaches it,
    otherwise the smallest that reads no source more than ``max_repetition``
    times. Without a ``budget`` the mix reads every source at least once.
    """
    bounds = totals.agg(F.min("tokens"), F.max("tokens")).first()
    if bounds[0] is None:
        return {"exponent": 1.0, "sum": 1.0, "budget": 0.0, "largest": 1}
    smallest, largest = bounds
    log = F.log(F.col("tokens") / F.lit(float(largest)))

    def sums(exponents: list[float]) -> list[dict]:
        columns = []
        for x in exponents:
            columns += [F.sum(F.exp(log * x)), F.sum(F.exp(log * x) * log)]
        row = totals.agg(*[c.alias(f"c{i}") for i, c in enumerate(columns)]).first()
        found = []
        for i, x in enumerate(exponents):
            z, slope = row[2 * i], row[2 * i + 1]
            tokens = budget or largest * z
            repetition = tokens * math.exp((x - 1) * math.log(smallest / largest)) / (z * largest)
            found.append({"exponent": x, "sum": z, "budget": tokens, "largest": largest, "entropy": math.log(z) - x * slope / z, "repetition": repetition})
        return found

    low, high = 0.0, 1.0
    flattest, natural = sums([low, high])
    if target_entropy is None:
        fits = lambda at: at["repetition"] <= max_repetition
        if fits(flattest):
            return flattest
    else:
        fits = lambda at: at["entropy"] < target_entropy
        if not fits(natural):
            return natural
    best = natural if target_entropy is None else flattest
    while high - low > 1e-7:
        step = (high - low) / (_GRID + 1)
        tried = sums([low + step * (i + 1) for i in range(_GRID)])
        above = next((i for i, at in enumerate(tried) if fits(at)), _GRID)
        if target_entropy is None and above < _GRID:
            best = tried[above]
        if target_entropy is not None and above:
            best = tried[above - 1]
        low, high = low + step * above, low + step * (above + 1)
    return best


def mix_sources(
    documents: DataFrame,
    max_repetition: float = 2.0,
    target_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """The training stream of ``documents`` (doc_id, source, text): one row per reading of a document.

    Columns: doc_id, source, tokens, pass (0 for the first reading), block, and
    place, a random order within the block. Rows that repeat a doc_id are one
    document, with the first of their sources and the most tokens. A null
    source is a source of its own. A source's stream ends with the document
    that reaches its share of the budget.
    """
    rows = documents.groupBy("doc_id").agg(F.min("source").alias("source"), F.max(_tokens(F.col("text"))).alias("tokens"))
    rows = stored(rows.withColumn("group", F.xxhash64("source", F.col("source").isNull())), "mix-documents")
    totals = stored(rows.groupBy("group").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    mix = find_exponent(totals, max_repetition, target_entropy, budget)

    share = F.exp(F.log(F.col("tokens") / F.lit(float(mix["largest"]))) * mix["exponent"]) / mix["sum"]
    blocks = max(1, math.ceil(mix["budget"] / block_tokens))
    sources = totals.select(
        "group",
        F.col("tokens").alias("total"),
        F.round(share * mix["budget"]).cast("long").alias("quota"),
        F.ceil(F.col("tokens") / block_tokens).alias("cells"),
    )
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("total")).cast("int") - 1))
    draws = (
        rows.join(sources, "group")
        .where("quota > 0")
        .select("*", passes.alias("pass"))
        .withColumn("order", F.xxhash64("doc_id", "pass", F.lit(seed)))
        .withColumn("cell", F.pmod("order", "cells"))
    )
    # Tokens before each document: those of the cells before its own, and those before it in its cell.
    cells = draws.groupBy("group", "pass", "cell").agg(F.sum("tokens").alias("in_cell"))
    so_far = Window.partitionBy("group", "pass").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("group", "pass", "cell", F.coalesce(F.sum("in_cell").over(so_far), F.lit(0)).alias("offset"))
    within = Window.partitionBy("group", "pass", "cell").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("pass") * F.col("total") + F.col("offset") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    return (
        draws.join(cells, ["group", "pass", "cell"])
        .withColumn("at", at)
        .where("at < quota")
        .select(
            "doc_id",
            "source",
            "tokens",
            "pass",
            F.floor(F.col("at") * blocks / F.col("quota")).alias("block"),
            F.xxhash64("doc_id", "pass", F.lit(seed + 1)).alias("place"),
        )
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training stream over all documents: every source read once or more, none more than twice."""
    return mix_sources(table(spark, data_dir, "documents"))


def draw_mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix reads them, none left out."""
    draws = mix_sources(docs).groupBy("doc_id").agg(F.count("*").cast("int").alias("_readings"))
    drawn = docs.join(draws, docs["doc_id"].eqNullSafe(draws["doc_id"])).drop(draws["doc_id"])
    return drawn.withColumn("_reading", F.explode(F.sequence(F.lit(1), F.col("_readings")))).select(*docs.columns)
