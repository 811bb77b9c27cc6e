import random
from collections import Counter

from documents import odd_texts, table, with_odd_rows

from tclens.llm.spelling import LETTERS, Acceptor, near_words, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def reference(counts):
    """word: (form, root, n, n_near, form_n) by comparing all pairs of words."""
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        found[word] = [form, word, n, len(near), counts[form] if form else None]
    for word, row in found.items():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {w: tuple(r) for w, r in found.items()}


def random_words(seed, n=700):
    """Words from few letters, so that many are near each other."""
    r = random.Random(seed)
    return list({"".join(r.choice("abé") for _ in range(r.randint(5, 8))) for _ in range(n)})


def test_acceptor_is_minimal_and_finds_all_pairs():
    words = sorted(random_words(1)[:200])
    acceptor = Acceptor()
    start = acceptor.initial_state(words)
    continuations = {}
    for word in words:
        for i in range(len(word) + 1):
            continuations.setdefault(word[:i], set()).add(word[i:])
    assert len(acceptor.final) == len({frozenset(c) for c in continuations.values()})
    pairs = list(acceptor.one_edit_apart(start))
    assert len(pairs) == len({frozenset(p) for p in pairs})
    assert {frozenset(p) for p in pairs} == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}
    assert list(acceptor.one_edit_apart(acceptor.initial_state(["", "a"]))) == [("a", "")]


def test_variants_match_comparing_all_pairs(spark):
    r = random.Random(2)
    words = random_words(3) + ["x" * 5000, "x" * 4999, "Straße", "strasse", "straßé"]
    bag = [w for w in words for _ in range(int(r.paretovariate(0.7)) % 200)] + words[-5:] * 3
    r.shuffle(bag)
    texts = [" ".join(bag[i::40]) for i in range(40)] + odd_texts()
    counts = Counter(w for t in texts if t for w in LETTERS.findall(t.encode().lower().decode()))
    want = reference({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
    rows = spelling_variants(table(spark, texts)).collect()
    assert len(rows) == len(want)
    assert {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in rows} == want
    assert any(row[0] and row[0] != row[1] for row in want.values())


def test_odd_and_empty_tables(spark):
    assert {x.word for x in spelling_variants(with_odd_rows(spark)).collect()} >= {"alpha", "gamma", "épsilon"}
    assert spelling_variants(table(spark, ["words"]).limit(0)).count() == 0
    assert near_words(spark.createDataFrame([("ab", 1), ("b", 5)], "word string, n long")).collect()[0].n_near == 1
