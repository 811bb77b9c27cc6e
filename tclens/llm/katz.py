"""A word bigram language model with Katz backoff, counted and applied as Spark tables.

Bigram counts are discounted by Good-Turing; the mass so freed in each context
is given to the words not seen there, in proportion to their unigram
probability, by a weight that makes every context sum to exactly one. Words
never seen in training share one outcome, whose probability is the mass freed
from the unigram counts. Every pair seen in training has its own probability.

The model is a table of words and a table of pairs. A text's score is the sum
over its tokens of either the pair's own probability or the context's backoff
weight times the word's; both parts are look-ups by hashed keys, so neither table
has to fit anywhere. Pairs are far more than words or texts, so they travel in
lists: one row holds all pairs that a slice of texts has for one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.llm.tables import fold, stored, table
from tclens.llm.words import Words, signed, word_hashes

START, END = np.uint64(11), np.uint64(12)
# Pairs are counted and looked up in so many parts (a power of two), one after the other, which divides the disk they take.
_PAIR_PARTS = 2
_TOKENS_PER_TASK = 1 << 20  # as many tokens' pairs are counted or looked up by one task
_FREQUENT = 1 << 20  # words that are more than one in so many tokens are known to every worker; there can be no more of them than this
_MOST_DISCOUNTED = 5  # counts above this are taken as they are


def _with_end(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all tokens, texts' ends included: the text they are in, the token before and the token itself."""
    sizes = np.diff(words.first) + 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    last = np.cumsum(sizes) - 1
    token = np.full(len(owner), END, dtype=np.uint64)
    inner = np.ones(len(owner), dtype=bool)
    inner[last] = False
    token[inner] = words.hashes
    before = np.concatenate(([START], token[:-1]))
    before[last - sizes + 1] = START
    return owner, before, token


def _pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """One hash for two tokens in order; ``_pair_of`` gives the same in Spark."""
    return before ^ (token << np.uint64(21) | token >> np.uint64(43))


def _pair_of(before: str, word: str) -> Column:
    return F.col(before).bitwiseXOR(F.shiftleft(word, 21).bitwiseOR(F.shiftrightunsigned(word, 43)))


def _in_part(pair: np.ndarray, part: int) -> np.ndarray:
    return np.flatnonzero(pair & np.uint64(_PAIR_PARTS - 1) == part)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate((np.ones(min(len(ordered), 1), dtype=bool), ordered[1:] != ordered[:-1])))


def _lists(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """``values`` cut into lists at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), values)


def _tasks(tokens: int) -> int:
    return tokens // _PAIR_PARTS // _TOKENS_PER_TASK + 1


def _task_of(pair: np.ndarray, tasks: int) -> np.ndarray:
    """The task for each pair, by its upper bits: pairs in order have their tasks in order."""
    return ((pair >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int32)


def _counted(documents: DataFrame, schema: str, rows_of) -> DataFrame:
    """``rows_of`` (doc ids, owner, before, token) gives the columns of ``schema`` for each slice of texts."""
    names = [part.split()[0] for part in schema.split(", ")]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_hashes(batch.column(1), lower=True):
                ids = batch.column(0).slice(words.rows.start, len(words.rows))
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in rows_of(ids, *_with_end(words))], names)

    return documents.select("doc_id", "text").mapInArrow(found, schema)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, count) over all tokens of the texts."""

    def rows(ids, owner, before, token):
        word, n = np.unique(token, return_counts=True)
        return signed(word), n

    return _counted(documents, "word long, n long", rows).groupBy("word").agg(F.sum("n").alias("count"))


def pair_counts(documents: DataFrame, part: int, tasks: int = 1) -> DataFrame:
    """(before, word, count) over the tokens of the texts and the tokens before them, for one part of the pairs."""

    def rows(ids, owner, before, token):
        pair = _pair(before, token)
        own = _in_part(pair, part)
        order = own[np.argsort(pair[own])]
        starts = _runs(pair[order])
        at, n = order[starts], np.diff(starts, append=len(order))
        task = _task_of(pair[at], tasks)
        starts = _runs(task)
        return task[starts], *(_lists(starts, column) for column in (signed(before[at]), signed(token[at]), n))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [[column.flatten().to_numpy() for column in batch.columns[1:]] for batch in batches if len(batch)]
        if lists:
            before, word, n = map(np.concatenate, zip(*lists, strict=True))
            pair = _pair(before.view(np.uint64), word.view(np.uint64))
            order = np.argsort(pair)
            starts = _runs(pair[order])
            at = order[starts]
            yield pa.RecordBatch.from_arrays([pa.array(before[at]), pa.array(word[at]), pa.array(np.add.reduceat(n[order], starts))], ["before", "word", "count"])

    found = _counted(documents, "task int, before array<long>, word array<long>, n array<long>", rows)
    return found.repartitionById(tasks, "task").mapInArrow(added, "before long, word long, count long")


def discounts(of_count: dict[int, int]) -> list[float]:
    """Katz's factor for counts 1 to 5, from how many items have each count from 1 to 6.

    Where those numbers are too few or uneven for Good-Turing to give a factor
    between 0 and 1, the factor is count / (count + 1).
    """
    k = _MOST_DISCOUNTED
    n = [of_count.get(r, 0) for r in range(k + 2)]
    tail = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    found = []
    for r in range(1, k + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        found.append(factor if 0 < factor < 1 else r / (r + 1))
    return found


def _discounted(count: Column, factors: list[float]) -> Column:
    return count * F.coalesce(F.element_at(F.array(*map(F.lit, factors)), F.when(count <= len(factors), count.cast("int"))), F.lit(1.0))


@dataclass
class KatzModel:
    """``words`` (word, count, log_p, log_backoff), ``pairs`` (before, word, part, gain), and the figures they share.

    ``part`` is a constant of each stored part, so a look-up in one part reads no other.
    ``gain`` is how much a seen pair's log probability exceeds that by backoff.
    """

    words: DataFrame
    pairs: DataFrame
    tokens: int
    distinct: int
    log_unseen: float
    log_start: float


def fit_katz(documents: DataFrame) -> KatzModel:
    """Count the texts of ``documents`` (doc_id, text) and normalise the model. Logarithms are to base 10."""
    words = stored(word_counts(documents), "lm-words")
    tally = [F.count_if(F.col("count") == r).alias(f"n{r}") for r in range(1, _MOST_DISCOUNTED + 2)]
    row = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct"), *tally).first()
    tokens, factors = row.tokens, discounts({r: row[f"n{r}"] for r in range(1, _MOST_DISCOUNTED + 2)})
    kept = words.agg(F.sum(_discounted(F.col("count"), factors))).first()[0] or 0.0
    unseen = max(1 - kept / max(tokens, 1), 1 / (tokens + row.distinct + 1))
    # Without any word seen a few times nothing was freed; then all give way a little to the unseen one.
    scale = (1 - unseen) * tokens / kept if kept else 1.0
    p = _discounted(F.col("count"), factors) * scale / max(tokens, 1)
    words = words.select("word", "count", p.alias("p"))

    known = words.select("word", "p")
    parts = []
    for part in range(_PAIR_PARTS):
        # In the order of words, two of the four columns take next to no space.
        counted = pair_counts(documents, part, _tasks(tokens)).join(known.hint("merge"), "word").sortWithinPartitions("word")
        parts.append(stored(counted, "lm-pairs").withColumn("part", F.lit(part)))
    pairs = reduce(DataFrame.unionByName, parts)
    texts = F.coalesce(F.sum(F.when(F.col("before") == int(START), F.col("count"))), F.lit(0)).alias("texts")
    of_count = pairs.agg(*tally, texts).first()
    own = _discounted(F.col("count"), discounts({r: of_count[f"n{r}"] for r in range(1, _MOST_DISCOUNTED + 2)}))
    contexts = words.select(F.col("word").alias("before"), F.col("count").alias("times")).unionByName(
        documents.sparkSession.range(1).select(F.lit(int(START)).alias("before"), F.lit(of_count["texts"]).alias("times"))
    )
    # A context whose pairs are all frequent frees nothing by itself; its pairs then give way a little.
    freed = F.greatest(1 - F.col("own") / F.col("times"), 1 / (F.col("times") + 1))
    backoff = pairs.groupBy("before").agg(F.sum(own).alias("own"), F.sum("p").alias("p")).join(contexts, "before")
    backoff = stored(
        backoff.select(
            "before",
            F.log10(freed / F.greatest(1 - F.col("p"), F.lit(1e-12))).alias("log_backoff"),
            F.log10((1 - freed) / F.col("own")).alias("log_scale"),
        ),
        "lm-backoff",
    )
    shift = backoff.select("before", (F.col("log_scale") - F.col("log_backoff")).alias("shift"))
    gains = pairs.select("before", "word", "part", F.log10(own / F.col("p")).alias("gain")).join(shift.hint("shuffle_hash"), "before")
    start = backoff.where(F.col("before") == int(START)).first()
    words = words.join(backoff, words["word"] == backoff["before"], "left").select(
        "word", "count", F.log10("p").alias("log_p"), F.coalesce("log_backoff", F.lit(0.0)).alias("log_backoff")
    )
    return KatzModel(
        stored(words, "lm-model-words"),
        gains.select("before", "word", "part", (F.col("gain") + F.col("shift")).alias("gain")),
        tokens,
        row.distinct,
        math.log10(unseen),
        start.log_backoff if start else 0.0,
    )


def _word_sums(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Per doc_id: n_tokens, n_known, base_score, and by_word, the part of the score that does not depend on pairs.

    Frequent words are settled where the texts are read; only the others are joined.
    """
    total = float(model.tokens + model.distinct + 1)
    words = model.words.select(
        "word",
        "count",
        F.log10((F.col("count") + 1) / total).alias("word_base"),
        (F.col("log_p") + F.when(F.col("word") == int(END), 0.0).otherwise(F.col("log_backoff"))).alias("word_own"),
    )
    frequent = words.where(F.col("count") > model.tokens / _FREQUENT).drop("count").orderBy("word").toArrow()
    held = documents.sparkSession.sparkContext.broadcast([column.to_numpy() for column in frequent.columns])

    def rows(ids, owner, before, token):
        known, base, own = held.value
        token, texts = signed(token), len(ids)
        at = np.searchsorted(known, token)
        at[at == len(known)] = 0
        settled = known[at] == token if len(known) else np.zeros(len(token), dtype=bool)
        of, at = owner[settled], at[settled]
        rest = np.flatnonzero(~settled)
        none = np.zeros(len(rest))
        # First a row for each text with the sums over its frequent words, then one for each other word.
        return (
            ids.take(pa.array(np.concatenate((np.arange(texts), owner[rest])))),
            pa.array(np.concatenate((np.zeros(texts, dtype=np.int64), token[rest])), mask=np.arange(texts + len(rest)) < texts),
            np.concatenate((np.bincount(of, minlength=texts), np.ones(len(rest), dtype=np.int64))),
            *(np.concatenate((np.bincount(of, values[at], texts), none)) for values in (base, own)),
        )

    found = stored(_counted(documents, "doc_id long, word long, n long, base double, own double", rows), "lm-text-words")
    settled = found.where("word is null").select("doc_id", "n", F.col("n").alias("known"), "base", "own")
    joined = found.where("word is not null").select("doc_id", "word", "n").join(words.hint("shuffle_hash"), "word", "left")
    others = joined.select(
        "doc_id",
        "n",
        F.when(F.col("count").isNull(), 0).otherwise(F.col("n")).alias("known"),
        F.coalesce("word_base", F.lit(-math.log10(total))).alias("base"),
        F.coalesce("word_own", F.lit(model.log_unseen)).alias("own"),
    )
    sums = {"n_tokens": "n", "n_known": "known", "base_score": "base", "by_word": "own"}
    return settled.unionByName(others).groupBy("doc_id").agg(*(F.sum(column).alias(name) for name, column in sums.items()))


def _pair_sums(documents: DataFrame, pairs: DataFrame, part: int, tasks: int) -> DataFrame:
    """(doc_id, gain): what the known pairs of one part add to the texts' scores.

    Each task gets its share of ``pairs`` (pair, gain) first and then lets the texts' pairs pass by.
    What it finds goes back in lists too, and is added up where all lists of a slice of texts meet.
    """

    def model_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= _TOKENS_PER_TASK:
                yield in_lists(waiting)
                waiting = []
        if waiting:
            yield in_lists(waiting)

    def in_lists(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        pair, gain = (column.to_numpy() for column in pa.Table.from_batches(waiting).columns)
        task = _task_of(pair.view(np.uint64), tasks)
        order = np.argsort(task)
        starts = _runs(task[order])
        return pa.RecordBatch.from_arrays([pa.array(task[order[starts]]), _lists(starts, pair[order]), _lists(starts, gain[order])], ["task", "pairs", "gains"])

    def text_lists(ids, owner, before, token):
        pair = _pair(before, token)
        own = _in_part(pair, part)
        # Ordered by task, then by text: a run is what one text asks one task.
        key = _task_of(pair[own], tasks).astype(np.int64) * len(ids) + owner[own]
        order = np.argsort(key)
        starts = _runs(key[order])
        task, text = np.divmod(key[order[starts]], len(ids))
        rows = _runs(task)
        sizes = np.diff(starts, append=len(order))
        return (
            task[rows].astype(np.int32),
            np.full(len(rows), np.bitwise_xor.reduce(token).view(np.int64)),
            _lists(starts[rows], signed(pair[own[order]])),
            _lists(rows, ids.take(pa.array(text))),
            _lists(rows, sizes),
        )

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: list[tuple[np.ndarray, np.ndarray]] = []
        known = gains = None
        for batch in batches:
            of_model = batch.column("gains").is_valid()
            share, texts = batch.filter(of_model), batch.filter(batch.column("gains").is_null())
            if len(share):
                model.append((share.column("pairs").flatten().to_numpy(), share.column("gains").flatten().to_numpy()))
            if not len(texts) or not model:
                continue
            if known is None:
                known, gains = map(np.concatenate, zip(*model, strict=True))
                order = np.argsort(known)
                known, gains = known[order], gains[order]
            pair, sizes = (texts.column(name).flatten().to_numpy() for name in ("pairs", "sizes"))
            at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
            gain = np.where(known[at] == pair, gains[at], 0.0)
            found = pa.array(np.add.reduceat(gain, np.cumsum(sizes) - sizes))
            ids = texts.column("ids")
            first = np.cumsum(pc.list_value_length(ids).to_numpy()) - pc.list_value_length(ids).to_numpy()
            yield pa.RecordBatch.from_arrays([texts.column("slice"), ids, _lists(first, found)], ["slice", "ids", "gains"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = pa.table({"doc_id": batch.column("ids").flatten(), "gain": batch.column("gains").flatten()})
            yield from gains.group_by("doc_id").aggregate([("gain", "sum")]).select(["doc_id", "gain_sum"]).rename_columns(["doc_id", "gain"]).to_batches()

    of_model = pairs.mapInArrow(model_lists, "task int, pairs array<long>, gains array<double>")
    of_texts = _counted(documents, "task int, slice long, pairs array<long>, ids array<long>, sizes array<long>", text_lists)
    both = of_model.unionByName(of_texts, allowMissingColumns=True).repartitionById(tasks, "task")
    found = both.sortWithinPartitions(F.col("gains").isNull()).mapInArrow(looked_up, "slice long, ids array<long>, gains array<double>")
    sums = found.repartition("slice").sortWithinPartitions("slice").mapInArrow(added, "doc_id long, gain double")
    return sums.groupBy("doc_id").agg(F.sum("gain").alias("gain"))


def score_texts(documents: DataFrame, model: KatzModel) -> DataFrame:
    """One row per doc_id of ``documents``: n_tokens, n_known, base_score and score.

    ``score`` is the model's log probability of the text, ``base_score`` that of
    add-one unigrams. A null text has only its end; rows with the same doc_id
    are scored together.
    """
    tasks = max(_tasks(model.tokens), documents.sparkSession.sparkContext.defaultParallelism)
    parts = []
    for part in range(_PAIR_PARTS):
        known = model.pairs.where(F.col("part") == part).select(_pair_of("before", "word").alias("pair"), "gain")
        parts.append(stored(_pair_sums(documents, known, part, tasks), "lm-by-pair"))
    by_word = stored(_word_sums(documents, model), "lm-by-word")
    by_pair = reduce(DataFrame.unionByName, parts).groupBy(F.col("doc_id").alias("its_id")).agg(F.sum("gain").alias("by_pair"))
    return by_word.join(by_pair, by_word["doc_id"].eqNullSafe(by_pair["its_id"]), "left").select(
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
        (F.col("by_word") + F.coalesce("by_pair", F.lit(0.0)) + model.log_start).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document, learned from six sevenths of them.

    Columns: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigrams) and score, both log10.
    """
    documents = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    model = fit_katz(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
