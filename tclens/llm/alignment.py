"""Alignment of two tokenizers' tokens over the same texts, and how often their tokens meet in the corpus.

Both tokenizers cut a text's bytes. Where both cut, a group ends, so a group is
the shortest run of bytes that is whole tokens for either; its tokens are
linked to each other. Texts are grouped by their full content first. Every
distinct text is tokenized and aligned once, its links count for all of its
copies, and the results are joined back to the documents.

The corpus-wide number of documents per pair of tokens is looked up in two
ways: a table of the most frequent pairs, of a fixed size, goes to the workers;
pairs outside it are joined. Both give the same numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tclens.llm.byte_tokens import TOKENIZER_FILE, byte_tokenizer, tokenizer_file
from tclens.llm.tables import stored, table
from tclens.llm.words import slices, utf8

PIECE_FILE = "piece_bpe_32k.model"
# Pairs of tokens that every worker holds, the most frequent ones (20 bytes each).
_PAIRS_IN_MEMORY = 500_000
# Groups with more links than this are counted by distinct tokens instead of link by link.
_MANY_LINKS = 1024


class PieceTokenizer:
    """``pieces[i]`` holds the bytes of token ``i``, the sign for a space as a space."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        ids = range(self._processor.get_piece_size())
        self.pieces = [
            bytes([int(piece[1:-1], 16)]) if self._processor.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self._processor.id_to_piece(i)) for i in ids)
        ]

    def encode(self, text: str) -> list[int]:
        """Token ids of the text with a space before it, which the model adds."""
        return self._processor.encode(text)


@lru_cache(maxsize=1)
def _piece_tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def _digits(size: int) -> np.ndarray:
    """Every id in decimal digits, as bytes followed by zeros, with room for a sign after the digits."""
    return np.array([str(i).encode() for i in range(size)], dtype=f"S{len(str(size)) + 1}").view(np.uint8).reshape(size, -1)


class Aligner:
    """Aligns the tokens of several texts at once, as NumPy arrays over all of them."""

    def __init__(self, left, right):
        self.left, self.right = left, right
        self.sizes = [np.array([len(p) for p in t.pieces]) for t in (left, right)]
        self.digits = _digits(max(len(left.pieces), len(right.pieces)))
        self.lengths = np.count_nonzero(self.digits, axis=1)

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both token sequences, if the tokens of each hold the text's bytes with a space before them."""
        if not text:
            return None
        spaced = " " + text
        left, right = self.left.encode(spaced, symbols=False), self.right.encode(text)
        data = spaced.encode()
        if b"".join(map(self.right.pieces.__getitem__, right)) != data or b"".join(map(self.left.pieces.__getitem__, left.tolist())) != data:
            return None
        return left.astype(np.int64), np.array(right, dtype=np.int64)

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Per text: n_a, n_b, n_groups, n_links, groups as text, and its links with how often each occurs."""
        tokens = [self._tokens(t) for t in texts]
        has = np.array([t is not None for t in tokens])
        found = [t for t in tokens if t is not None]
        none = np.zeros(0, dtype=np.int64)
        a, b = (np.concatenate([t[side] for t in found] or [none]) for side in (0, 1))
        counts = np.array([[len(t[0]), len(t[1])] for t in found], dtype=np.int64).reshape(-1, 2)

        # Both sides hold the same bytes, so ends in the joined texts can be compared, and texts end groups.
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        total = int(ends_a[-1]) if len(a) else 0
        both = np.zeros(total + 1, dtype=bool)
        both[ends_a] = True
        of_b = np.zeros(total + 1, dtype=bool)
        of_b[ends_b] = True
        both &= of_b
        before = np.cumsum(both)
        group_a, group_b = (before[e] - both[e] for e in (ends_a, ends_b))
        n_groups = int(before[-1])
        in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
        owner_a = np.repeat(np.arange(len(found)), counts[:, 0])
        owner = np.zeros(n_groups, dtype=np.int64)
        owner[group_a] = owner_a

        links = in_a * in_b
        per_text = [counts[:, 0], counts[:, 1], np.bincount(owner, minlength=len(found)), np.bincount(owner, links, len(found))]
        columns = {}
        for name, values in zip(("n_a", "n_b", "n_groups", "n_links"), per_text):
            whole = np.zeros(len(texts), dtype=np.int64)
            whole[has] = values
            columns[name] = pa.array(whole)
        columns["groups"] = self._written(has, a, b, group_a, group_b, in_a, in_b, counts)
        columns["links"] = self._links(has, a, b, group_a, in_a, in_b, owner)
        return columns

    def _written(self, has, a, b, group_a, group_b, in_a, in_b, counts) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group's tokens, both sides in order."""
        order = np.concatenate([a, b])
        ends_a, ends_b = np.cumsum(in_a), np.cumsum(in_b)
        at_a = np.arange(len(a)) + (ends_b - in_b)[group_a]
        at_b = np.arange(len(b)) + ends_a[group_b]
        order[at_a], order[at_b] = a, b
        signs = np.full(len(order), ord(","), dtype=np.uint8)
        signs[at_a[ends_a - 1]] = ord("|")
        signs[at_b[ends_b - 1]] = ord(";")
        written = self.digits[order]
        lengths = self.lengths[order]
        written[np.arange(len(order)), lengths] = signs
        # The last sign of every text is dropped.
        last = np.cumsum(counts.sum(axis=1)) - 1
        written[last, lengths[last]] = 0
        text_ends = np.cumsum(lengths + 1)[last] - np.arange(1, len(last) + 1)
        offsets = np.zeros(len(has) + 1, dtype=np.int64)
        offsets[1:][has] = np.diff(text_ends, prepend=0)
        data = written[written != 0].tobytes()
        return pa.LargeStringArray.from_buffers(len(has), pa.py_buffer(np.cumsum(offsets)), pa.py_buffer(data)).cast(pa.string())

    def _links(self, has, a, b, group_a, in_a, in_b, owner) -> pa.Array:
        """Each text's distinct pairs of linked tokens with their number of occurrences."""
        width = len(self.right.pieces)
        span = len(self.left.pieces) * width
        start_a, start_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        many = in_a * in_b > _MANY_LINKS
        # Link by link: every left token is repeated for each right token of its group.
        times = np.where(many, 0, in_b)[group_a]
        left = np.repeat(np.arange(len(a)), times)
        nth = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
        group = group_a[left]
        keys, n = np.unique(owner[group] * span + a[left] * width + b[start_b[group] + nth], return_counts=True)
        parts = [(keys, n)]
        for g in np.flatnonzero(many):
            own_a, n_a = np.unique(a[start_a[g] : start_a[g] + in_a[g]], return_counts=True)
            own_b, n_b = np.unique(b[start_b[g] : start_b[g] + in_b[g]], return_counts=True)
            parts.append(((owner[g] * span + own_a[:, None] * width + own_b).ravel(), np.outer(n_a, n_b).ravel()))
        if len(parts) > 1:
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            n = np.bincount(at, np.concatenate([m for _, m in parts])).astype(np.int64)
        text, pair = keys // span, keys % span
        sizes = np.zeros(len(has) + 1, dtype=np.int64)
        sizes[1:][has] = np.bincount(text, minlength=int(has.sum()))
        entries = pa.StructArray.from_arrays([pa.array((pair // width).astype(np.int32)), pa.array((pair % width).astype(np.int32)), pa.array(n)], ["a", "b", "n"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), entries)


_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:long>>"


def aligned_texts(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every distinct text of ``docs`` aligned once: text_key (its SHA-256), copies, the numbers of tokens, groups and links, both token sequences as groups, and the links.

    Null and empty texts are left out. A text whose tokens do not hold its exact
    bytes, such as one with the sign that stands for a space, has no tokens.
    """
    definition = tokenizer_file(spark, TOKENIZER_FILE, tokenizer_dir)
    model = tokenizer_file(spark, PIECE_FILE, tokenizer_dir)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_tokenizer(definition.value), _piece_tokenizer(model.value))
        for batch in batches:
            for rows in slices(utf8(batch.column(2))[1]):
                part = batch.slice(rows.start, len(rows))
                found = aligner.align(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *found.values()], ["text_key", "copies", *found])

    distinct = docs.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    return distinct.select(F.sha2("text", 256).alias("text_key"), "copies", "text").mapInArrow(align, f"text_key string, copies long, {_MEASURES}")


def token_pairs(texts: DataFrame) -> DataFrame:
    """(a, b, count, best) from aligned texts: how many documents link the two tokens, and whether no other b has more with this a."""
    counted = texts.select("copies", F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.sum("copies").alias("count"))
    return counted.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def link_sums(spark: SparkSession, texts: DataFrame, in_memory: int = _PAIRS_IN_MEMORY) -> DataFrame:
    """(text_key, n_best, count_sum) of every aligned text: its links whose pair is the best of its a, and the counts of all its links."""
    pairs = stored(token_pairs(texts), "alignment-pairs")
    frequent = stored(pairs.orderBy(F.desc("count"), "a", "b").limit(in_memory), "alignment-frequent")
    rare = pairs.join(frequent, ["a", "b"], "left_anti")
    rows = frequent.select((F.col("a").cast("long") * 2**32 + F.col("b")).alias("pair"), "count", "best").orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast([c.to_numpy() for c in rows.columns])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            links = batch.column(1)
            a, b, n = (c.to_numpy() for c in links.flatten().flatten())
            text = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
            pair = (a.astype(np.int64) << 32) + b
            at = np.searchsorted(pairs, pair)
            at[at == len(pairs)] = 0
            settled = pairs[at] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
            at, m = at[settled], n[settled]
            # Weighted sums stay whole numbers below 2^53.
            sums = [np.bincount(text[settled], w, len(links)).astype(np.int64) for w in (m * best[at], m * counts[at])] if len(at) else [np.zeros(len(links), np.int64)] * 2
            ends = np.concatenate(([0], np.cumsum(np.bincount(text[~settled], minlength=len(links))))).astype(np.int32)
            left = pa.StructArray.from_arrays([pa.array(c[~settled]) for c in (a, b, n)], ["a", "b", "n"])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends), left)], ["text_key", "n_best", "count_sum", "left"])

    looked_up = texts.select("text_key", "links").mapInArrow(
        look_up, "text_key string, n_best long, count_sum long, left array<struct<a:int,b:int,n:long>>"
    )
    looked_up = stored(looked_up, "alignment-sums")
    joined = looked_up.select("text_key", F.inline("left")).join(rare, ["a", "b"])
    joined = joined.select("text_key", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("n") * F.col("count")).alias("count_sum"))
    sums = looked_up.drop("left").unionByName(joined)
    return sums.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_measures(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, in_memory: int = _PAIRS_IN_MEMORY) -> DataFrame:
    """One row per row of ``docs``: doc_id and the measures of its text, zeros and an empty digest where it has no tokens."""
    aligned = aligned_texts(spark, docs, tokenizer_dir)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    texts = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment-texts")
    measures = texts.drop("links", "copies").join(link_sums(spark, texts, in_memory), "text_key")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    keyed = docs.select("doc_id", F.sha2("text", 256).alias("text_key"))
    return keyed.join(measures, "text_key", "left").select(
        "doc_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens meet in every document."""
    return alignment_measures(spark, table(spark, data_dir, "documents"))
