"""Language identification by the nearest centroid of character n-gram vectors.

A text becomes a TF-IDF vector over hashed three-byte n-grams of its letters.
Every language has several centroids, found by clustering the vectors of its
labelled texts, so that registers within one language do not blur into one
mean. A text gets the language of the centroid with the largest cosine, and is
rejected when even that one is further away than any labelled text was.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.llm.tables import fold, table
from tclens.llm.words import giving_back, slices, utf8

UNDETERMINED = "und"

_BUCKETS = 4096
_SLICE_BYTES = 256 << 10
_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


@dataclass
class LanguageModel:
    """Centroids (rows of unit length), the language of each, n-gram weights and the rejection bound."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least_similarity: float


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed three-byte n-grams, one row per text, a few dozen texts at a time.

    The arrays made on the way take some fifty times the bytes of the texts, so few texts are taken at once.
    """
    for rows in slices(utf8(texts)[1], _SLICE_BYTES, most_rows=64):
        data, offsets = utf8(pc.utf8_lower(texts.slice(rows.start, len(rows))))
        part = _LETTERS[data[offsets[0] : offsets[-1]]]
        owner = np.repeat(np.arange(len(rows)), np.diff(offsets))
        single = np.ones(len(part), dtype=bool)
        single[1:] = (part[1:] != 0x20) | (part[:-1] != 0x20)
        part, owner = part[single].astype(np.uint32), owner[single]
        code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        bucket = (code * np.uint32(2654435761)) >> np.uint32(20)
        within = owner[:-2] == owner[2:]
        cells = owner[:-2][within] * _BUCKETS + bucket[within]
        yield np.bincount(cells, minlength=len(rows) * _BUCKETS).reshape(len(rows), _BUCKETS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors by cosine, started from mutually distant rows."""
    centroids = _unit(rows.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(passes):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit(np.vstack([rows[nearest == j].sum(axis=0) for j in np.unique(nearest)]))
    return centroids


def fit_languages(labelled: DataFrame, sample_per_language: int = 400, centroids: int = 4) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang).

    The centroids come from a bounded sample: about ``sample_per_language``
    texts of every language, chosen by a hash of the document id.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    sample = (
        rows.select("doc_id", "text", "lang")
        .join(F.broadcast(sizes), "lang")  # a row per language, as the model has
        .where(draw < sample_per_language / F.col("texts"))
        .select("lang", "text")
        .toArrow()
        .combine_chunks()
    )
    if sample.num_rows == 0:
        return LanguageModel([], np.zeros((0, _BUCKETS), np.float32), np.ones(_BUCKETS, np.float32), 0.0)
    order = pc.sort_indices(sample, [("lang", "ascending"), ("text", "ascending")])
    sample = sample.take(order).combine_chunks()
    counts = np.vstack([c.astype(np.float32) for c in ngram_counts(_one_array(sample["text"]))])
    weights = (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))).astype(np.float32)
    vectors = _unit(np.log1p(counts) * weights)
    names = np.array(sample["lang"].to_pylist())
    languages, parts = [], []
    for name in sorted(set(names)):
        found = _clusters(vectors[names == name], centroids)
        languages += [name] * len(found)
        parts.append(found)
    matrix = np.vstack(parts).astype(np.float32)
    nearest = (vectors @ matrix.T).max(axis=1)
    return LanguageModel(languages, matrix, weights, float(nearest.min()) / 2)


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    column = column.combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language``, ``similarity`` (0 to 1) and ``rejected`` per text.

    A text that is null or has no letter is undetermined, with similarity 0,
    and rejected. So is every text when there was nothing to learn from.
    """

    def nearest_of(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        names, best = [], []
        for counts in ngram_counts(texts):
            vectors = _unit(np.log1p(counts.astype(np.float32)) * model.weights)
            cosines = vectors @ model.centroids.T
            names.append(cosines.argmax(axis=1))
            best.append(cosines.max(axis=1))
        known = lettered.to_numpy(zero_copy_only=False).astype(bool)
        similarity = np.where(known, np.clip(np.concatenate(best or [[]]), 0, 1), 0).astype(np.float64)
        chosen = np.concatenate(names or [np.zeros(0, int)])
        labels = np.where(known, np.array(model.languages, dtype=object)[chosen], UNDETERMINED)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(similarity), pa.array(~known | (similarity < model.least_similarity))],
            ["language", "similarity", "rejected"],
        )

    @F.arrow_udf("struct<language:string,similarity:double,rejected:boolean>")
    def nearest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return giving_back(nearest_of(*columns) for columns in batches)

    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("similarity"), F.lit(True).alias("rejected")
        )
    return nearest(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones.

    Columns: doc_id, held_out (the document was not learned from), lang_pred
    (``und`` without letters), score (cosine to the nearest centroid), rejected.
    """
    documents = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.similarity").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised, with ``lang`` set to it; rejected ones go."""
    model = fit_languages(docs)
    found = docs.withColumn("_found_language", language_of(F.col("text"), model))
    kept = found.where(~F.col("_found_language.rejected"))
    return kept.withColumn("lang", F.col("_found_language.language")).select(*docs.columns)
