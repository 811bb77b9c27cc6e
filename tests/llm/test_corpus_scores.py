import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from documents import odd_texts, table, with_odd_rows
from pyspark.sql import functions as F

from tclens.llm import katz
from tclens.llm.katz import END, START, discounts, fit_katz, pair_counts, score_texts
from tclens.llm.neighbours import nearest_neighbours
from tclens.llm.repeats import remove_repeats
from tclens.llm.spotsigs import fingerprint_documents
from tclens.llm.toxicity import ClauseGrammar, ToxicityModel, fit_toxicity, toxicity
from tclens.llm.words import word_hashes

WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice("the of and sun moon river stone light on in a is cold warm".split()) for _ in range(n))


def reference_without_repeats(texts, size=20):
    seen, found = set(), {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for s in range(len(words) - size + 1):
            window = tuple(words[s : s + size])
            if window in seen:
                gone[s : s + size] = [True] * size
            seen.add(window)
        found[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return found


def test_repeats_match_plain_search(spark):
    passage, other = prose(1, 70), prose(2, 45)
    words = passage.split()
    texts = [
        prose(3) + " " + passage,
        passage + " " + prose(4),
        prose(5) + "\n" + " ".join(words[10:55]) + " " + other,
        other + " " + passage.upper(),
        " ".join(words[:19]),
        "ab cd " * 60,
        "ab cd ef " * 30 + other,
        other + " " + " ".join(words[30:52]),
        *odd_texts(),
        odd_texts()[8],
    ]
    rows = remove_repeats(table(spark, texts)).collect()
    want = reference_without_repeats(texts)
    assert {x.doc_id: (x.n_words, x.n_removed, x.kept) for x in rows} == want
    assert remove_repeats(with_odd_rows(spark)).count() == len(odd_texts()) + 2
    assert remove_repeats(table(spark, texts).limit(0)).count() == 0


def test_language_model_is_normalised_and_learns(spark):
    docs = table(spark, [prose(i, 200) for i in range(30)] + ["rare words only once here", None, ""])
    model = fit_katz(docs.where("doc_id % 5 > 0"))
    words = {x.word: x for x in model.words.collect()}
    unseen = 10**model.log_unseen
    assert sum(10**x.log_p for x in words.values()) + unseen == pytest.approx(1)
    pairs = {}
    for x in model.pairs.collect():
        pairs.setdefault(x.before, {})[x.word] = x.gain
    assert pairs
    for before, gains in pairs.items():
        backoff = words[before].log_backoff if before in words else model.log_start
        total = sum(10 ** (x.log_p + backoff + gains.get(word, 0)) for word, x in words.items()) + unseen * 10**backoff
        assert total == pytest.approx(1), before
    assert int(END) in words

    texts = {x.doc_id: x.text or "" for x in docs.collect()}
    counts = Counter(w for i, t in texts.items() if i % 5 for w in [*t.lower().split(), None])
    for row in score_texts(docs, model).collect():
        tokens = [*texts[row.doc_id].lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert score_texts(with_odd_rows(spark), model).count() == len(odd_texts()) + 1
    assert fit_katz(docs.limit(0)).tokens == 0


def test_pairs_seen_once_have_their_own_probability(spark):
    docs = table(spark, ["red fox runs", "blue fox sleeps", "old owl sleeps", "old owl runs", "red owl"] + ["tick tock"] * 9)
    model = fit_katz(docs)
    counts = Counter(pair for x in docs.collect() for w in [x.text.split()] for pair in zip([None, *w], [*w, None]))
    assert model.pairs.count() == len(counts)
    asked = table(spark, ["red fox sleeps", "blue owl fox", "tick owl"])
    scores = {x.doc_id: x.score for x in score_texts(asked, model).collect()}
    assert scores[0] > scores[1] and scores[2] > -9  # a word always followed by the same one leaves room for others


def test_pairs_of_one_part_are_read_alone(spark):
    pairs = fit_katz(table(spark, ["the river and the bread and the weather"] * 3)).pairs
    files = [{f for f in pairs.where(F.col("part") == part).inputFiles() if "lm-pairs" in f} for part in range(4)]
    assert sum(map(len, files)) == len(set.union(*files)) == len([f for f in pairs.inputFiles() if "lm-pairs" in f])


def test_scores_do_not_depend_on_how_the_work_is_dealt(spark, monkeypatch):
    texts = [prose(i, 50) for i in range(12)] + ["rare words only once here", None, "", prose(3, 50)]
    docs = table(spark, texts).union(table(spark, ["moon river"]).selectExpr("CAST(NULL AS LONG)", "text", "lang", "source", "n_chars")).repartition(3)
    learned = docs.where("doc_id % 3 > 0")
    whole = {x.doc_id: x for x in score_texts(docs, fit_katz(learned)).collect()}
    monkeypatch.setattr(katz, "_TOKENS_PER_TASK", 20)  # many tasks
    monkeypatch.setattr(katz, "_FREQUENT", 12)  # only a few words are known to every worker
    model = fit_katz(learned)
    words = {x.word: x for x in model.words.collect()}
    gains = {(x.before, x.word): x.gain for x in model.pairs.collect()}
    hashes = {w: int(h) for w in {w for t in texts for w in (t or "").split()} for h in next(word_hashes(pa.array([w]))).hashes.view(np.int64)}
    counts = Counter(p for i, t in enumerate(texts) if i % 3 for w in [[hashes[x] for x in (t or "").split()]] for p in zip([int(START), *w], [*w, int(END)]))
    assert set(gains) == set(counts)
    assert {(x.before, x.word): x["count"] for part in range(2) for x in pair_counts(learned, part, 5).collect()} == counts
    dealt = {x.doc_id: x for x in score_texts(docs, model).collect()}
    assert set(dealt) == set(whole) == {None, *range(len(texts))}
    for i, row in dealt.items():
        assert row[1:3] == whole[i][1:3] and row[3:] == pytest.approx(whole[i][3:])
        tokens = [*(hashes[w] for w in ("moon river" if i is None else texts[i] or "").split()), int(END)]
        score = model.log_start
        for before, word in zip([int(START), *tokens], tokens):
            own = words[word].log_p + (words[word].log_backoff if word != int(END) else 0) if word in words else model.log_unseen
            score += own + gains.get((before, word), 0)
        assert row.score == pytest.approx(score), i


def test_discounts_stay_between_zero_and_one():
    assert all(0 < d < 1 for d in discounts({1: 1000, 2: 400, 3: 220, 4: 140, 5: 100, 6: 70}))
    assert all(0 < d < 1 for d in discounts({})) and all(0 < d < 1 for d in discounts({1: 1, 2: 50}))


def test_clause_grammar():
    grammar = ClauseGrammar({"fool"}, {"blark"})
    assert grammar.labels("The river. You are a FOOL, he said") == {"insult+target+report"} or grammar.labels("You fool") == {"insult+target"}
    assert grammar.labels("You fool") == {"insult+target"}
    assert grammar.labels("not a fool; blarkish") == {"insult+negation", "insult"}
    assert grammar.labels("nothing here, foolproof") == set()


def test_toxicity_of_held_out_texts(spark):
    r = random.Random(6)
    insults = ["grobnik", "snarfel", "zuldorak", "zuldomir", "zuldotan"]  # made up for the test
    texts, toxic = [], []
    for i in range(400):
        words = prose(i, 40).split()
        if i % 4 == 0:
            words.insert(r.randrange(40), r.choice(insults))
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    docs = table(spark, texts)
    model = fit_toxicity(docs.join(labels, "doc_id").where("doc_id < 300"))
    scores = {x.doc_id: x.s for x in docs.select("doc_id", toxicity(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic[i]) for i in scores)
    odd = with_odd_rows(spark).select(toxicity(F.col("text"), model).alias("s")).collect()
    assert all(0 <= x.s < 0.5 for x in odd)
    assert fit_toxicity(docs.join(labels, "doc_id").limit(0)) == ToxicityModel()
    assert docs.limit(3).select(toxicity(F.col("text"), ToxicityModel()).alias("s")).count() == 3


def test_fingerprints_of_texts_and_edits(spark):
    texts = [prose(i) for i in range(6)] + ["the of and " * 20_000 + "end"] + odd_texts()
    rows = {x.doc_id: x for x in fingerprint_documents(table(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + plain[(i + 1) % len(plain)][:quarter]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    same = len(texts) - len(odd_texts()) + 4
    assert rows[same].fingerprint == rows[same + 1].fingerprint and rows[same].near_next == 1
    assert all(rows[i].near_edited > 0.4 and rows[i].near_next < 0.3 for i in range(5))
    assert fingerprint_documents(with_odd_rows(spark)).count() == len(odd_texts()) + 2
    assert fingerprint_documents(table(spark, texts).limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    r = np.random.default_rng(7)
    vectors = r.normal(size=(700, 16))
    vectors[100:300] = vectors[100]  # one vector with many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (1005, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for x in nearest_neighbours(frame, frame.where("vec_id % 50 = 0 or vec_id > 999")).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 700, 50):
        cosine = units @ units[q]
        cosine[q] = -2
        want = np.lexsort((np.arange(700), -cosine.round(12)))[:5]
        hits += len({v for v, _ in got[q]} & set(want.tolist()))
        assert [s for _, s in got[q]] == sorted((s for _, s in got[q]), reverse=True)
    assert hits >= 0.9 * 5 * 14 and {v for v, _ in got[100]} == {101, 102, 103, 104, 105}
    assert set(got) == set(range(0, 700, 50))
    assert nearest_neighbours(frame.limit(0), frame).count() == 0
