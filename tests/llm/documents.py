"""Small document tables for the tests; every text, name and credential in them is made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, texts, langs=None, sources=None):
    """Documents numbered from 0 with the given texts."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else "a", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank, one-word, repeated, unspaced and very long texts, with unusual characters."""
    r = random.Random(3)
    long = " ".join(r.choice(["alpha", "beta", "gamma", "delta", "épsilon"]) for _ in range(30_000))
    return [
        None,
        "",
        " \t\n",
        "word",
        "Same text here, twice.",
        "Same text here, twice.",
        "x" * 5_000,
        "é" * 3_000 + " ÀÉ ß İ 数据库   é don't <|endoftext|>x",
        long,
        "1234 !!! ??? --- \x1c \x0b end\r\n",
    ]


def with_odd_rows(spark):
    """Documents with odd texts, a null in every other column, a repeated row and clashing extra columns."""
    frame = table(spark, odd_texts())
    extra = spark.createDataFrame([(None, "no id", None, None, None), (4, "Same text here, twice.", "en", "a", 22)], SCHEMA)
    both = frame.unionByName(extra)
    for name in ("node", "component", "key", "count", "tokens", "group", "start", "found", "size", "pass"):
        both = both.selectExpr("*", f"'{name}' AS `{name}`")
    return both
