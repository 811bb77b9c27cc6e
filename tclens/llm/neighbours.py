"""Approximate nearest neighbours by cosine over a neighbour graph built with NN-descent.

Vectors are dealt into shards of bounded size. Each starts with random
neighbours; then, round after round, joins bring together all neighbours of a
node, compare them, and keep the best found for each: a neighbour's neighbour
is likely a neighbour. Queries walk each shard's graph greedily from a few
entries, always on from the best nodes met so far, and the shards' answers are
merged. Equal vectors are one node, so a vector with very many copies costs no
more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tclens.llm.tables import stored, table

SHARD_SIZE = 4096
_QUERY_BLOCK = 2048


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) without those that are null, zero, or hold a null or non-finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where("vec_id is not null").where(finite).where(F.exists("embedding", lambda x: x != 0))
    return kept.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def shard_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """Distinct vectors as nodes: shard, slot (0, 1, ... in the shard), size of the shard, ids, embedding.

    ``ids`` are the ``copies`` smallest ids of the vector, all that a search for
    fewer neighbours can return. Vectors of different length are in different shards.
    """
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = vectors.distinct().withColumn("rank", rank).where(F.col("rank") <= copies)
    nodes = stored(nodes.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "ann-vectors")
    shards = max(1, -(-nodes.count() // SHARD_SIZE))
    shard = F.concat_ws("-", F.size("embedding"), F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)))
    nodes = nodes.withColumn("shard", shard)
    own = Window.partitionBy("shard")
    slot = F.row_number().over(own.orderBy(F.col("ids")[0])) - 1
    return stored(nodes.select("shard", slot.alias("slot"), F.count("*").over(own).cast("int").alias("size"), "ids", "embedding"), "ann-nodes")


def _introduce(best: int):
    """For each node's gathered neighbours, the ``best`` others nearest to each of them."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, members = batch.column("shard"), batch.column("members")
            ends = members.offsets.to_numpy()
            slots = members.values.field("member").to_numpy()
            lists = members.values.field("unit")
            flat, at = lists.values.to_numpy(), lists.offsets.to_numpy()
            rows, a, b, near = [], [], [], []
            for i, (lo, hi) in enumerate(zip(ends[:-1], ends[1:])):
                if hi - lo < 2:
                    continue
                block = flat[at[lo] : at[hi]].reshape(hi - lo, -1)
                cosine = block @ block.T
                np.fill_diagonal(cosine, -2)
                k = min(best, hi - lo - 1)
                top = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                rows.append(np.full(top.size, i))
                a.append(np.repeat(slots[lo:hi], k))
                b.append(slots[lo:hi][top].ravel())
                near.append(np.take_along_axis(cosine, top, axis=1).ravel())
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [shards.take(pa.array(np.concatenate(rows))), *[pa.array(np.concatenate(x)) for x in (a, b, near)]],
                    ["shard", "slot", "other", "near"],
                )

    return found


def neighbour_graph(nodes: DataFrame, neighbours: int = 16, rounds: int = 4, best: int = 6) -> DataFrame:
    """(shard, slot, others): for each node the slots of about its nearest ``neighbours`` in the shard."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    unit = F.transform("embedding", lambda x: (x / F.col("length")).cast("float"))
    units = nodes.withColumn("length", length).select("shard", F.col("slot").alias("member"), unit.alias("unit"))
    units = stored(units, "ann-units")
    draws = F.explode(F.sequence(F.lit(1), F.lit(neighbours)))
    edges = nodes.select("shard", "slot", "size", draws.alias("draw")).select(
        "shard", "slot", F.pmod(F.xxhash64("shard", "slot", "draw"), F.col("size")).cast("int").alias("other"), F.lit(-2.0).cast("float").alias("near")
    )
    edges = stored(edges.where("slot <> other").distinct(), "ann-graph")
    order = Window.partitionBy("shard", "slot").orderBy(F.desc("near"), "other")
    for _ in range(rounds):
        links = edges.select("shard", "slot", F.col("other").alias("member")).unionByName(
            edges.select("shard", F.col("other").alias("slot"), F.col("slot").alias("member"))
        )
        gathered = links.distinct().join(units, ["shard", "member"]).groupBy("shard", "slot")
        gathered = gathered.agg(F.collect_list(F.struct("member", "unit")).alias("members"))
        met = gathered.mapInArrow(_introduce(best), "shard string, slot int, other int, near float")
        merged = edges.unionByName(met).groupBy("shard", "slot", "other").agg(F.max("near").alias("near"))
        edges = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).drop("rank")
        edges = stored(edges, "ann-graph")
    return edges.groupBy("shard", "slot").agg(F.collect_list("other").alias("others"))


def walk(query: np.ndarray, units: np.ndarray, graph: np.ndarray, beam: int, entries: np.ndarray) -> np.ndarray:
    """Slots of the best nodes a greedy walk meets: it goes on from every node among the ``beam`` best."""
    seen = np.zeros(len(units) + 1, dtype=bool)
    seen[-1] = True  # the place that fills short neighbour lists
    seen[entries] = True
    best, cosine, fresh = entries, units[entries] @ query, entries
    while len(fresh):
        reached = graph[fresh].ravel()
        reached = np.unique(reached[~seen[reached]])
        seen[reached] = True
        slots, near = np.concatenate([best, reached]), np.concatenate([cosine, units[reached] @ query])
        is_new = np.arange(len(slots)) >= len(best)
        if len(slots) > beam:
            top = np.argpartition(-near, beam - 1)[:beam]
            slots, near, is_new = slots[top], near[top], is_new[top]
        best, cosine, fresh = slots, near, slots[is_new]
    return best[np.argsort(-cosine)]


def _search(k: int, beam: int):
    def found(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(index) and len(queries):
            index = index.sort_values("slot")
            vectors = np.stack(index["embedding"].to_numpy())
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            units = (vectors / lengths[:, None]).astype(np.float32)
            graph = np.full((len(index), 2 * max(1, max(map(len, index["others"])))), len(index))
            filled = np.zeros(len(index), dtype=int)
            for slot, others in enumerate(index["others"]):  # links count both ways while there is room
                for a, b in [(slot, o) for o in others] + [(o, slot) for o in others]:
                    if filled[a] < graph.shape[1]:
                        graph[a, filled[a]] = b
                        filled[a] += 1
            ids = index["ids"].to_list()
            entries = np.unique(np.linspace(0, len(index) - 1, 32).astype(int))
            for query_id, query in zip(queries["query_id"], queries["query"]):
                length = np.sqrt((query * query).sum())
                best = walk((query / length).astype(np.float32), units, graph, beam, entries)[: 2 * k + 8]
                exact = (vectors[best] * query).sum(axis=1) / (lengths[best] * length)
                pairs = sorted((-s, int(v)) for s, node in zip(exact, best) for v in ids[node] if v != query_id)
                for score, vec_id in pairs[:k]:
                    out["query_id"].append(query_id)
                    out["vec_id"].append(vec_id)
                    out["score"].append(-score)
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, beam: int = 256) -> DataFrame:
    """For each of ``queries`` the ``k`` nearest of ``vectors`` found, both (vec_id, embedding).

    Columns: query_id, rank (from 1), vec_id, score (the cosine in double
    precision). A query's own id is no answer; ties go to the smaller id.
    Unusable vectors take no part. Every query is searched in every shard, in
    blocks of queries.
    """
    nodes = shard_vectors(usable(vectors), k + 1)
    index = stored(nodes.join(neighbour_graph(nodes), ["shard", "slot"], "left").withColumn("others", F.coalesce("others", F.array().cast("array<int>"))), "ann-index")
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")).dropDuplicates(["query_id"])
    blocks = max(1, -(-asked.count() // _QUERY_BLOCK))
    shards = index.select("shard", F.size("embedding").alias("length")).distinct()
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    asked = stored(asked.join(shards, F.size("query") == F.col("length")).select("shard", "block", "query_id", "query"), "ann-queries")
    index = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "slot", "ids", "embedding", "others")
    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(_search(k, beam), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
