"""Toxicity of texts by a weighted grammar of abusive clauses.

A text is read clause by clause. Five small finite-state transducers run side
by side over a clause's words: one finds insults, one threats, and three keep
whether a person is addressed, the statement is negated, or speech is reported.
Composed, they label each insult or threat with its context, and the label, not
the word alone, carries the weight. The insults' vocabulary (words and stems)
and the labels' weights are learned from labelled texts; words of the other
classes are listed here.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.llm.tables import fold, stored, table

# Words that give an insult or threat its context, in English, German, French and Spanish.
CONTEXT_WORDS = {
    "threat": "kill hurt destroy beat shoot töten umbringen schlagen tuer frapper matar golpear",
    "target": "you your he she they him her them du dich ihr euch sie tu toi vous il elle ils tú usted él ella ellos",
    "negation": "not no never isn't aren't nicht kein keine nie pas jamais non nunca jamás",
    "report": "said says wrote called quote quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}
_CLASS = {word: name for name, words in CONTEXT_WORDS.items() for word in words.split()}
_REACH = 5  # words over which a target, negation or report still counts

# How likely a matched clause is toxic before any labelled text is seen, by kind and context.
_PRIOR = {"insult": 0.8, "threat": 0.7}
_SHIFT = {"target": 0.15, "negation": -0.4, "report": -0.3}
_PRIOR_TEXTS = 4

_CLAUSE = re.compile(r"[^.!?;\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass
class ToxicityModel:
    """Insult words and stems, the toxic share per clause label, and that of texts without a match."""

    words: set[str] = field(default_factory=set)
    stems: set[str] = field(default_factory=set)
    weights: dict[str, float] = field(default_factory=dict)
    unmatched: float = 0.0


class ClauseGrammar:
    """The composed transducers over one vocabulary."""

    def __init__(self, words: set[str], stems: set[str]):
        self.words, self.stems = words, tuple(sorted(stems))
        self.finder = ahocorasick.Automaton()
        for term in (*words, *stems, *CONTEXT_WORDS["threat"].split()):
            self.finder.add_word(term, len(term))
        self.finder.make_automaton()

    def _kind(self, word: str) -> str | None:
        if word in self.words or word.startswith(self.stems):
            return "insult"
        return _CLASS.get(word)

    def labels(self, text: str) -> set[str]:
        """Labels such as ``insult`` or ``threat+target`` of the matched clauses of a whole text."""
        text = text.lower()
        hits = [end for end, _ in self.finder.iter(text)]
        found, at = set(), 0
        while at < len(hits):
            start = max(text.rfind(c, 0, hits[at]) for c in ".!?;\n") + 1
            clause = _CLAUSE.match(text, start)
            end = clause.end() if clause else hits[at] + 1
            found |= self._clause(text[start:end])
            while at < len(hits) and hits[at] < end:
                at += 1
        return found

    def _clause(self, clause: str) -> set[str]:
        kinds = [self._kind(w) for w in _WORD.findall(clause)]
        found = set()
        for i, kind in enumerate(kinds):
            if kind in _PRIOR:
                around = {*kinds[max(0, i - _REACH) : i], *kinds[i + 1 : i + 3]}
                found.add("+".join([kind, *[c for c in _SHIFT if c in around]]))
        return found


def prior(label: str) -> float:
    kind, *context = label.split("+")
    return min(0.95, max(0.05, _PRIOR[kind] + sum(_SHIFT[c] for c in context)))


def _clause_labels(text: Column, words: set[str], stems: set[str]) -> Column:
    grammar: list[ClauseGrammar] = []

    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        if not grammar:
            grammar.append(ClauseGrammar(words, stems))
        return pa.array([sorted(grammar[0].labels(t.as_py() or "")) for t in texts], pa.list_(pa.string()))

    return found(text)


def fit_toxicity(labelled: DataFrame, purity: float = 0.98) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, text, toxic), of which each text counts once.

    A word or a five-letter stem is an insult if it stands in toxic texts far
    more often than chance would put any of the tested terms there, and at
    least ``purity`` of the texts that hold it are toxic. The second condition
    leaves out the plain words of a toxic text that has many near copies.
    """
    rows = stored(labelled.where("toxic in (0, 1) and text is not null").dropDuplicates(["text"]), "toxicity-sample")
    totals = {x.toxic: x["count"] for x in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return ToxicityModel()
    share = toxic / (toxic + clean)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    terms = F.array_distinct(F.concat(words, F.transform(words, lambda w: F.concat(F.substring(w, 1, 5), F.lit("*")))))
    counts = rows.select("toxic", F.explode(terms).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    counts = stored(counts.where("toxic > 2"), "toxicity-terms")
    needed = math.log(max(counts.count(), 1)) + 5
    t, n = F.col("toxic"), F.col("texts")
    surprise = t * F.log(t / n / share) + F.when(n > t, (n - t) * F.log((n - t) / n / (1 - share))).otherwise(0.0)
    chosen = [x.term for x in counts.where((t / n >= purity) & (surprise > needed)).select("term").collect()]
    insults = {x for x in chosen if not x.endswith("*")}
    stems = {x[:-1] for x in chosen if len(x) == 6}

    seen = rows.select("toxic", _clause_labels(F.col("text"), insults, stems).alias("labels"))
    seen = seen.select("toxic", F.explode(F.when(F.size("labels") > 0, F.col("labels")).otherwise(F.array(F.lit("")))).alias("label"))
    weights = {
        x.label: (x.toxic + _PRIOR_TEXTS * (prior(x.label) if x.label else share)) / (x.texts + _PRIOR_TEXTS)
        for x in seen.groupBy("label").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).collect()
    }
    return ToxicityModel(insults, stems, weights, min(weights.pop("", share), 0.49))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic: of its matched clauses together, or of a text without any."""
    known = F.create_map(*[F.lit(x) for pair in ({"": 0.0} | model.weights).items() for x in pair])
    # Labels never seen in labelled texts keep their prior.
    unseen = F.create_map(
        *[
            F.lit(x)
            for kind in _PRIOR
            for context in ("", "+target", "+negation", "+report", "+target+negation", "+target+report", "+negation+report", "+target+negation+report")
            for x in (kind + context, prior(kind + context))
        ]
    )
    labels = _clause_labels(text, model.words, model.stems)
    clear = F.aggregate(labels, F.lit(1.0), lambda left, x: left * (1 - F.coalesce(known[x], unseen[x])))
    score = 1 - clear
    return F.when(score > 0, score).otherwise(F.lit(float(model.unmatched)))


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Texts with their ``toxic`` label, ``sample`` of them on average, chosen by a hash of the id.

    The chosen labels are a bounded table, so they are sent to the documents
    and no text is shuffled for the join.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    rows = max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample / rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labelled ones.

    Columns: doc_id, held_out (its label was not learned from), score (0 to 1),
    predicted (1 from 0.5).
    """
    documents = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(labelled_sample(documents, table(spark, data_dir, "labels").where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
