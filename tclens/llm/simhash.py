"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are split into blocks. Two that differ in at most ``bits`` bits
agree on all but ``bits`` blocks, so every close pair shares at least one
choice of the remaining blocks; joining on those choices finds all pairs.

A large family of near copies shares its blocks, and comparing all of its
members would take quadratic work. So links are found in two steps. First each
block value links its members to one pivot. Where all members of a block value
then belong to one component, nothing is left to find. Only the others are
compared, and only across components. No link between two components is lost.

All tables joined here grow with the corpus, and one of a few MB on disk holds
millions of rows once its blocks are unfolded. So every join is a merge join;
going by file sizes, Spark would broadcast such tables through its driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.llm.components import connected_components
from tclens.llm.tables import stored, table
from tclens.llm.words import giving_back, utf8

SEED = 42
_RUN = 1 << 15  # shingles whose bits are counted at once


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text: bit i is set if it is set in over half the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(first), _RUN):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(first[at : at + _RUN], last[at : at + _RUN])]
        ones += np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The 64-bit SimHash of a text's word shingles as a long; 0 for null and for texts without words."""

    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = utf8(texts)
            view, at = memoryview(data), offsets.tolist()
            found = [simhash(bytes(view[a:b]), shingle) for a, b in zip(at[:-1], at[1:])]
            yield pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return giving_back(values(batches))

    return hashed(text)


def _block_masks(bits: int, blocks: int) -> list[int]:
    """Masks of every choice of ``blocks - bits`` blocks, as signed 64-bit values."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges[:-1], edges[1:])]
    masks = [sum(choice) for choice in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(nodes: DataFrame, bits: int = 4, blocks: int = 7) -> DataFrame:
    """``nodes`` (node, fingerprint; each fingerprint once) to (node, component).

    Nodes link where their fingerprints differ in at most ``bits`` bits;
    nodes without a link are not in the result. More ``blocks`` make longer
    keys: fewer chance meetings, more rows to join. The result is the same.
    """
    masks = F.array(*[F.lit(m) for m in _block_masks(bits, blocks)])

    def keyed(frame: DataFrame) -> DataFrame:
        return frame.select("*", F.posexplode(masks).alias("block", "mask")).withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        ).drop("mask")

    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= bits
    rows = keyed(nodes)
    pivots = (
        rows.groupBy("block", "key")
        .agg(F.min(F.struct("fingerprint", "node")).alias("pivot"), F.count("*").alias("members"))
        .where("members > 1")
        .select("block", "key", F.col("pivot.fingerprint").alias("other"), F.col("pivot.node").alias("b"))
    )
    stars = rows.join(pivots.hint("merge"), ["block", "key"]).where(close).select(F.col("node").alias("a"), "b")
    groups = stored(connected_components(stars), "near-groups")

    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    placed = nodes.join(groups.join(sizes.hint("merge"), "component").hint("merge"), "node", "left").select(
        "node",
        "fingerprint",
        F.coalesce("component", "node").alias("component"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )
    rows = keyed(stored(placed, "near-nodes"))
    mixed = (
        rows.groupBy("block", "key")
        .agg(F.max(F.struct("size", "component")).alias("main"), F.min("component").alias("lo"), F.max("component").alias("hi"))
        .where("lo <> hi")
        .select("block", "key", F.col("main.component").alias("main"))
    )
    rows = stored(rows.join(mixed.hint("merge"), ["block", "key"]).drop("size"), "near-mixed")
    outside = rows.where("component <> main").select(
        "block", "key", F.col("fingerprint").alias("other"), F.col("component").alias("b")
    )
    across = (
        rows.join(outside.hint("merge"), ["block", "key"])
        .where(close & (F.col("component") != F.col("b")))
        .select(F.col("component").alias("a"), "b")
        .distinct()
    )
    joined = connected_components(across).withColumnRenamed("component", "whole")
    merged = placed.join(joined.hint("merge"), placed["component"] == joined["node"], "left").select(
        placed["node"], F.coalesce("whole", placed["component"]).alias("component")
    )
    return merged


def near_duplicates(documents: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, fingerprint, component_id.

    component_id is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``bits`` bits. Texts without words
    share fingerprint 0 and link like any other. A null doc_id never names a
    component; a group that has only null ids has component_id null.
    """
    prints = stored(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node"))
    nodes = stored(nodes, "simhash-nodes")
    groups = near_links(nodes.where("node is not null"), bits)
    component = nodes.join(groups.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(component.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate group: that with the smallest id, rows without an id last, then by a hash of the text.

    Groups are found over rows, so missing or reused ids neither join groups nor lose one.
    """
    text_hash = F.xxhash64("text")
    prints = docs.select("doc_id", text_hash.alias("text_hash"), fingerprint(F.col("text")).alias("fingerprint"))
    prints = stored(prints.distinct(), "simhash-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    # A fingerprint is its own node here: ids may be missing or name several texts.
    nodes = stored(prints.groupBy("fingerprint").agg(first), "simhash-nodes")
    groups = near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"))
    kept = (
        nodes.join(groups.hint("merge"), nodes["fingerprint"] == groups["node"], "left")
        .groupBy(F.coalesce("component", "fingerprint").alias("component"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_hash").alias("_kept_hash"))
    )
    found = docs.withColumn("_text_hash", text_hash)
    same = found["doc_id"].eqNullSafe(F.col("_kept_id")) & (found["_text_hash"] == F.col("_kept_hash"))
    return found.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
