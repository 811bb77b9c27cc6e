"""Groups of spelling variants: words of the corpus that differ by one letter, and the form each one stands for.

Two words one edit apart share their first half or their second half. So the
vocabulary is split by shared halves. The words of a part begin in one state of
an acceptor, the one their shared half leads to; for second halves, words are
read backwards. The acceptor is minimised: states with equal continuations are
one. It is composed with a transducer that makes exactly one edit and with
itself again. As both copies read the same letters before and after the edit,
the composition is walked as one path up to a state, an edit there, and the
continuations which the two states behind it have in common.

A pair is found in one part only, and each part reports one row per word, so
neither the pairs nor the vocabulary ever meet in one place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tclens.llm.tables import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Distinct words one task counts before it passes its counts on.
_WORDS_PER_TABLE = 500_000
# Words of the vocabulary per task of the search, and states an acceptor may have before a new one is begun.
_WORDS_PER_TASK = 20_000
_MOST_STATES = 500_000


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A-Z in lower case, of enough letters and occurrences. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes changes A-Z only.
                found.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) >= _WORDS_PER_TABLE:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter[str]) -> pa.RecordBatch:
        words = [w for w in found if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """A minimised acceptor of many word lists; each list has its own initial state."""

    def __init__(self):
        self.states: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.edges: list[dict[str, int]] = []
        self._shared: dict[tuple[int, int], list[str]] = {}
        self._edits: dict[int, list[tuple[str, str]]] = {}

    def _state(self, final: bool, edges: dict[str, int]) -> int:
        key = (final, *edges.items())
        if key not in self.states:
            self.states[key] = len(self.final)
            self.final.append(final)
            self.edges.append(edges)
        return self.states[key]

    def initial_state(self, words: list[str]) -> int:
        """The state that accepts exactly ``words``, which are distinct and in code-point order."""
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        last = ""
        for word in [*words, ""]:
            shared = len(commonprefix((last, word)))
            while len(path) > shared + 1:
                state = self._state(*path.pop())
                path[-1][1][last[len(path) - 1]] = state
            path.extend((False, {}) for _ in word[shared:])
            if word or (words and not words[0]):
                path[-1] = (True, path[-1][1])
            last = word
        return self._state(*path[0])

    def _in_both(self, p: int, q: int) -> list[str]:
        """Continuations that both states accept."""
        key = (p, q) if p < q else (q, p)
        found = self._shared.get(key)
        if found is None:
            found, open_ = [], [("", p, q)]
            while open_:
                head, a, b = open_.pop()
                if self.final[a] and self.final[b]:
                    found.append(head)
                others = self.edges[b]
                open_.extend((head + letter, after, others[letter]) for letter, after in self.edges[a].items() if letter in others)
            self._shared[key] = found
        return found

    def _edited_at(self, state: int) -> list[tuple[str, str]]:
        """Pairs of continuations whose first letter is replaced, or stands in the first one only."""
        found = self._edits.get(state)
        if found is None:
            found, edges = [], list(self.edges[state].items())
            for i, (letter, after) in enumerate(edges):
                for other, behind in edges[i + 1 :]:
                    found.extend((letter + tail, other + tail) for tail in self._in_both(after, behind))
                # Of equal letters in a row the last one counts as the one inserted.
                found.extend((letter + tail, tail) for tail in self._in_both(after, state) if not tail.startswith(letter))
            self._edits[state] = found
        return found

    def one_edit_apart(self, state: int) -> Iterator[tuple[str, str]]:
        """All pairs of words accepted from ``state`` that differ by one edit; the first is never the shorter one."""
        open_ = [("", state)]
        while open_:
            head, at = open_.pop()
            for one, other in self._edited_at(at):
                yield head + one, head + other
            open_.extend((head + letter, after) for letter, after in self.edges[at].items())


def _parts(words: DataFrame) -> DataFrame:
    """Each word in the parts where its near words of the same, the next longer or the next shorter length can be.

    ``longer`` is the length of the longer word of a pair; the first half of a
    word of that length has ``longer`` div 2 letters, and a shorter word is cut
    to halves of the same length.
    """
    length = F.length("word")
    keys = []
    for longer in (length, length + 1):
        first = F.floor(longer / 2).cast("int")
        second = (longer - first).cast("int")
        word = F.col("word")
        keys.append(F.struct(longer.alias("longer"), F.lit(False).alias("backwards"), word.substr(F.lit(1), first).alias("half"), word.substr(first + 1, length).alias("rest")))
        rest = F.reverse(word.substr(F.lit(1), length - second))
        keys.append(F.struct(longer.alias("longer"), F.lit(True).alias("backwards"), word.substr(length - second + 1, second).alias("half"), rest.alias("rest")))
    return words.select(F.explode(F.array(*keys)).alias("part"), "n").select("part.*", "n")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of part and rest to one row per word and part: its number of near words and the most frequent one."""
    acceptor = Acceptor()
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple] = []
    for (longer, backwards, half), part in groupby(rows, key=lambda row: row[:3]):
        count = {row[3]: row[4] for row in part}
        if len(count) < 2:
            continue
        if len(acceptor.final) > _MOST_STATES:
            acceptor = Acceptor()
        first = longer // 2
        near: dict[str, list] = {}
        for pair in acceptor.one_edit_apart(acceptor.initial_state(list(count))):
            words = [rest[::-1] + half if backwards else half + rest for rest in pair]
            # Two shorter words meet where they are the longer ones; words with equal first halves meet there.
            if len(words[0]) < longer or backwards and words[0][:first] == words[1][:first]:
                continue
            for word, other, n in ((*words, count[pair[1]]), (words[1], words[0], count[pair[0]])):
                best = near.setdefault(word, [0, 0, ""])
                best[0] += 1
                if n > best[1] or n == best[1] and other < best[2]:
                    best[1:] = n, other
        out.extend((word, *best) for word, best in near.items())
        if len(out) > 10_000:
            yield _rows(out)
            out = []
    yield _rows(out)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for the words (word, n) that have others one edit away: how many, and the most frequent one.

    ``words`` should be a written table of distinct words of two letters or
    more: it is counted first. Of equally frequent near words the first in
    code-point order is taken.
    """
    tasks = max(1, -(-words.count() // _WORDS_PER_TASK))
    order = ["longer", "backwards", "half", "rest"]
    parts = _parts(words).repartition(tasks, *order[:3]).sortWithinPartitions(*order)
    found = parts.mapInArrow(_search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, form) to (word, root), the last form reached; each join doubles the steps taken.

    Forms get more frequent with every step, so there is no circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(step, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Every frequent word of the texts with the form it is probably a variant of.

    ``form`` is the most frequent word one inserted, deleted or replaced letter
    away, if it occurs at least ``times`` (over 1) as often; else null. ``root``
    is the end of the chain of forms, the word itself if it has none. Further
    columns: n (occurrences), n_near (words one edit away) and form_n.
    """
    words = stored(word_counts(docs, min_length, min_count), "spelling-words")
    is_form = F.col("near_n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")
    )
    found = stored(found, "spelling-forms")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
