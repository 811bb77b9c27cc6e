"""Long passages that occur more than once, found on a compacted graph of word windows.

Every window of ``size`` words is an edge of a De Bruijn graph. There are as
many as words, but consecutive windows mostly share their smallest inner
n-gram, the anchor, and so form a path that is named by its anchor and its
content. Only paths whose anchor occurs again can repeat. If equal paths meet,
all but the first are repeats as a whole. Where different paths share an anchor
the graph branches, and the first copies of those paths are compared window by
window. Places in the documents (id, word) decide which occurrence came first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.llm.tables import stored, table
from tclens.llm.words import grams, mixed, signed, utf8, word_hashes

_ANCHOR = 6  # words of the n-grams among which a window's anchor is the smallest


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of every ``width`` consecutive values, the leftmost of equal ones."""

    def better(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[right] < values[left], right, left)

    at, reach = np.arange(len(values)), 1
    while 2 * reach <= width:
        at = better(at[:-reach], at[reach:])
        reach *= 2
    rest = width - reach
    return better(at[: len(at) - rest], at[rest:]) if rest else at


def _paths(words, size: int) -> dict[str, np.ndarray]:
    """Paths of one slice of texts: text, first window, number of windows, anchor and content hash."""
    if len(words.hashes) < size:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "anchor", "path")}
    owner = words.owner()
    at = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])
    inner = grams(words.hashes, _ANCHOR)
    anchor = _smallest(inner, size - _ANCHOR + 1)[at]
    # One anchor place covers fewer windows than a window has words, so the end windows hold all words
    # of the path; the leftmost place keeps equal windows of a periodic text in different paths.
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    edge = grams(words.hashes, size)[at]
    windows = last - first + 1
    text = owner[at[first]] if len(at) else np.zeros(0, np.int64)
    return {
        "text": text,
        "start": at[first] - words.first[text],
        "windows": windows,
        "anchor": inner[anchor[first]],
        "path": mixed(edge[first] * np.uint64(3) + edge[last] * np.uint64(5) + windows.astype(np.uint64)),
    }


def window_paths(documents: DataFrame, size: int) -> DataFrame:
    """(anchor, path, doc_id, start, windows) of every path of the texts of ``documents`` (doc_id, text)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_hashes(batch.column(1)):
                p = _paths(words, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(signed(p["anchor"])),
                        pa.array(signed(p["path"])),
                        pa.array(ids[words.rows.start + p["text"]], pa.int64()),
                        pa.array(p["start"].astype(np.int32)),
                        pa.array(p["windows"].astype(np.int32)),
                    ],
                    ["anchor", "path", "doc_id", "start", "windows"],
                )

    return documents.select("doc_id", "text").mapInArrow(found, "anchor long, path long, doc_id long, start int, windows int")


def _edges(documents: DataFrame, size: int) -> DataFrame:
    """(edge, doc_id, start) of the windows of ``documents`` (doc_id, text, starts, windows) that are named there."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            starts, windows = batch.column("starts"), batch.column("windows")
            for words in word_hashes(batch.column("text")):
                edge = grams(words.hashes, size)
                places, owners = [], []
                for row in words.rows:
                    first, n = starts[row].values.to_numpy(), windows[row].values.to_numpy()
                    place = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                    places.append(place)
                    owners.append(np.full(len(place), row - words.rows.start))
                place, owner = np.concatenate(places), np.concatenate(owners)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(signed(edge[words.first[owner] + place])),
                        pa.array(ids[words.rows.start + owner], pa.int64()),
                        pa.array(place.astype(np.int32)),
                    ],
                    ["edge", "doc_id", "start"],
                )

    return documents.mapInArrow(found, "edge long, doc_id long, start int")


def _later(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that repeat their keys split into those after the first place, and the first places."""
    place = F.struct("doc_id", "start")
    first = rows.groupBy(*keys).agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    again = rows.join(first.where("copies > 1"), keys).where(place > F.col("first"))
    return again, first


def repeated_spans(documents: DataFrame, size: int = 20) -> DataFrame:
    """(doc_id, start, windows): runs of windows whose words also start at an earlier place.

    Earlier means a smaller doc_id, or the same document and an earlier word.
    Rows without a doc_id have no place and take no part; rows that repeat a
    doc_id and text are one document.
    """
    paths = window_paths(documents.where("doc_id is not null"), size)
    shared = paths.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")
    paths = stored(paths.join(shared, "anchor"), "repeat-paths")
    again, first = _later(paths, ["anchor", "path", "windows"])
    again = stored(again.select("doc_id", "start", "windows"), "repeat-again")
    first = stored(first.select("anchor", "windows", "first.*"), "repeat-first")
    branching = first.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1").select("anchor")
    open_paths = first.join(branching, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("open")
    )
    texts = documents.where("doc_id is not null").select("doc_id", "text").join(open_paths, "doc_id")
    edges = stored(_edges(texts.select("doc_id", "text", F.col("open.start").alias("starts"), F.col("open.windows").alias("windows")), size), "repeat-edges")
    single, _ = _later(edges, ["edge"])
    return again.unionByName(single.select("doc_id", "start", F.lit(1).alias("windows")))


def without_repeats(text: Column, starts: Column, windows: Column, size: int) -> Column:
    """The text's words outside the given windows: n_words, n_removed and the kept words joined by a space."""

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:binary>")
    def kept(texts: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        total, removed, left = [], [], []
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            words = data[a:b].tobytes().split()
            total.append(len(words))
            if starts[i].is_valid:
                first, n = starts[i].values.to_numpy(), windows[i].values.to_numpy()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, np.minimum(first, len(words)), 1)
                np.add.at(change, np.minimum(first + n + size - 1, len(words)), -1)
                stay = np.cumsum(change[:-1]) == 0
                words = [w for w, s in zip(words, stay.tolist()) if s]
            removed.append(total[-1] - len(words))
            left.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary())],
            ["n_words", "n_removed", "kept"],
        )

    return kept(text, starts, windows)


def remove_repeats(documents: DataFrame, size: int = 20) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_words, n_removed and kept, the remaining text."""
    spans = repeated_spans(documents, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    rows = documents.select("doc_id", "text").join(stored(spans, "repeat-spans"), "doc_id", "left")
    found = without_repeats(F.col("text"), F.col("spans.start"), F.col("spans.windows"), size)
    return rows.select("doc_id", found.alias("t")).select("doc_id", "t.n_words", "t.n_removed", F.col("t.kept").cast("string").alias("kept"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of its words, of those removed as repeats of 20 or more words, and a digest of the rest."""
    rows = remove_repeats(table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
