"""Credentials in texts, and the weaker parts that make one together with their neighbours.

Assignments of passwords and keys, cloud access identifiers and long
hexadecimal strings are reported wherever they stand. A user name, an endpoint
or a bare random-looking string proves nothing alone. Such a weak part is
reported only when its counterpart (a secret for a name or an endpoint, a name
or an endpoint for a secret) lies within the same scope of the text, which an
interval join over scope-sized bins of the parts decides.

All positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.llm.tables import stored, table

# Kinds in the order they are listed at equal starts: pattern, characters the measured group must
# have, the measured group, and the part's role in a credential. Weak kinds follow the base kinds.
BASE_KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
        "secret",
    ),
    "access": (r"AKIA[A-Z0-9]+", 20, 0, "name"),
    "hex": (r"[0-9a-f]{24,}", 24, 0, "secret"),
}
WEAK_KINDS = {
    "user": (r"""(?i)\b(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""", 1, 0, "name"),
    "endpoint": (r"""\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 1, 0, "place"),
    "random": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}",
        20,
        0,
        "secret",
    ),
}
_ROLES = {kind: spec[3] for kind, spec in (BASE_KINDS | WEAK_KINDS).items()}
_ORDER = {kind: i for i, kind in enumerate(BASE_KINDS | WEAK_KINDS)}
_SPANS = "array<struct<start:int,rank:int,kind:string,stop:int>>"


def spans_of(text: Column, kind: str) -> Column:
    """The leftmost non-overlapping matches of one kind that are long enough, in order.

    The texts between the matches and the matches themselves give each
    match's place by their lengths.
    """
    pattern, least, group, _ = (BASE_KINDS | WEAK_KINDS)[kind]
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    pieces = F.arrays_zip(between.alias("gap"), matches.alias("match"), measured.alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["0"])
        stop = start + F.coalesce(F.length(piece["1"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(_ORDER[kind]).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop")
        )
        found = F.when(F.length(piece["2"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(stop.alias("at"), found.alias("spans"))

    none = F.array().cast(_SPANS)
    pieces = F.transform(pieces, lambda p: F.struct(p["gap"].alias("0"), p["match"].alias("1"), p["value"].alias("2")))
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _key() -> Column:
    """Names a document by id and text, so rows that repeat both are one document and a null id is no obstacle."""
    return F.xxhash64("doc_id", "text")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_secrets(documents: DataFrame, scope: int = 300) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, key, base and spans, both arrays of spans.

    ``base`` holds the spans that count alone, ``spans`` also the weak parts
    whose counterpart is at most ``scope`` code points away. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    parts = documents.select(
        "doc_id",
        _key().alias("key"),
        F.array_sort(F.concat(*[spans_of(text, kind) for kind in BASE_KINDS])).alias("base"),
        F.concat(*[spans_of(text, kind) for kind in WEAK_KINDS]).alias("weak"),
    )
    parts = stored(parts, "secret-parts")

    is_secret = F.col("kind").isin([kind for kind, role in _ROLES.items() if role == "secret"])
    rows = parts.where(F.size("weak") > 0).select("key", "base", F.explode(F.concat("base", "weak")).alias("part"))
    rows = rows.select("key", "base", "part", "part.*").withColumn("secret", is_secret)
    near = rows.select(
        F.col("key").alias("its_key"),
        (~F.col("secret")).alias("needs"),
        F.col("start").alias("its_start"),
        F.col("stop").alias("its_stop"),
        F.explode(F.sequence(F.expr(f"start div {scope} - 1"), F.expr(f"stop div {scope} + 1"))).alias("its_bin"),
    )
    overlaps = F.exists("base", lambda b: (F.col("start") < b["stop"]) & (b["start"] < F.col("stop")))
    weak = rows.where(F.col("rank") >= len(BASE_KINDS)).where(~overlaps).withColumn("bin", F.expr(f"start div {scope}"))
    linked = weak.join(
        near,
        (F.col("key") == F.col("its_key"))
        & (F.col("bin") == F.col("its_bin"))
        & (F.col("secret") == F.col("needs"))
        & (F.col("start") - F.col("its_stop") <= scope)
        & (F.col("its_start") - F.col("stop") <= scope),
        "left_semi",
    )
    linked = linked.groupBy("key").agg(F.collect_set("part").alias("linked"))
    return parts.join(linked, "key", "left").select(
        "doc_id",
        "key",
        "base",
        F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials of every document.

    Columns: doc_id, the number of spans per base kind, the SHA-256 of the
    base spans' list, and ``spans``: all spans as kind:start:end, by start.
    """
    found = find_secrets(table(spark, data_dir, "documents"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every reported span of their texts replaced by ``[SECRET]``."""
    found = find_secrets(docs).where(F.size("spans") > 0)
    merged = F.aggregate(
        "spans",
        F.array().cast("array<struct<start:int,stop:int>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] < F.element_at(done, -1)["stop"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["stop"], s["stop"]).alias("stop"))),
            ),
        ).otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["stop"].alias("stop"))))),
    )
    found = found.select("key", merged.alias("_secret_spans")).dropDuplicates(["key"])
    clean = F.expr(
        """array_join(transform(sequence(0, size(_secret_spans)), i -> substring(text,
             if(i = 0, 1, _secret_spans[i - 1].stop + 1),
             if(i = size(_secret_spans), length(text), _secret_spans[i].start) - if(i = 0, 0, _secret_spans[i - 1].stop)
           )), '[SECRET]')"""
    )
    joined = docs.withColumn("_secret_key", _key()).join(found.withColumnRenamed("key", "_secret_key"), "_secret_key", "left")
    return joined.withColumn("text", F.when(F.col("_secret_spans").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
