"""Document fingerprints from spot signatures: common words and the content words that follow them.

Prose is full of common words, page furniture is not. Every common word with
the next content words makes one signature; the set of a text's signatures is
its fingerprint. Sets are compared by Jaccard similarity. Their lengths alone
bound it, so sets of too different lengths are told apart without comparing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tclens.llm.tables import stored, table

# Common words of English, German, French and Spanish that open a signature.
ANCHORS = (
    "the a an of and to in is it for on that this with as was are be by from at or "
    "der die das und ein eine ist mit zu den von im auf für "
    "le la les un une et est dans que qui pour sur du des "
    "el los las una y es por con del para"
).split()
CHAIN = 3  # content words per signature

_ANY = "|".join(sorted(set(ANCHORS), key=lambda w: (-len(w), w)))
# A run of common words is tied to the content word after it by its last word and a mark.
# The possessive repeat never steps back, so a run may be of any length.
_RUN = rf"(?<!\S)(?:({_ANY})\s+)++(?=\S)"
_SPOT = rf"(?<!\S)(?=([^\s\x01]+\x01\S+(?:\s+\S+){{0,{CHAIN - 1}}}))\S"


def signatures(text: Column) -> Column:
    """The sorted, distinct 32-bit hashes of a text's spot signatures.

    Words are letters and digits; a text without any is taken as it is. The
    start of a text opens a signature too, so only a blank text has none.
    """
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    tied = F.concat(F.lit("^\x01"), F.regexp_replace(F.when(words != "", words).otherwise(text), _RUN, "$1\x01"))
    spots = F.regexp_extract_all(tied, F.lit(_SPOT), F.lit(1))
    plain = F.transform(spots, lambda s: F.hash(F.regexp_replace(s, r"\s+(?:[^\s\x01]+\x01)?", " ")))
    return F.array_sort(F.array_distinct(plain))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text: eight hexadecimal digits per signature."""
    return F.array_join(F.transform(signature_set, lambda h: F.substring(F.lower(F.hex(h.cast("long") + F.lit(1 << 32))), -8, 8)), "")


def likeness(a: Column, b: Column, least: float = 0.1) -> Column:
    """Jaccard similarity of two signature sets; 0 where their lengths keep it below ``least``.

    Two empty sets are alike. A missing set is like none.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (
        F.when(a.isNull() | b.isNull(), 0.0)
        .when(longer == 0, 1.0)
        .when(shorter < least * longer, 0.0)
        .otherwise(common / (F.size(a) + F.size(b) - common))
    )


def next_ids(documents: DataFrame) -> DataFrame:
    """(doc_id, next_id): the following id in ascending order, and the first one for the last.

    Ids are dealt out in ranges; only the ends of the ranges are ordered together.
    """
    ids = documents.where("doc_id is not null").select("doc_id").distinct().repartitionByRange("doc_id")
    ids = stored(ids.withColumn("part", F.spark_partition_id()), "document-ids")
    parts = ids.groupBy("part").agg(F.min("doc_id").alias("first"))
    lowest = parts.agg(F.min("first").alias("lowest"))
    following = parts.select("part", F.lead("first").over(Window.orderBy("part")).alias("following"))
    within = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    ends = following.join(F.broadcast(lowest)).select("part", F.coalesce("following", "lowest").alias("after"))
    return ids.withColumn("inner", within).join(ends, "part").select("doc_id", F.coalesce("inner", "after").alias("next_id"))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text) and of an edit of each, to see what an edit changes.

    The edit replaces the last quarter of the text's code points by as many
    from the start of the next document. A null text is empty. Of rows that
    repeat a doc_id, the longest text sets how much the next one lends; rows
    without a doc_id have no next one, so their edit only drops the quarter.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("size"))
    wanted = stored(next_ids(documents).join(sizes, "doc_id"), "document-next")
    lent = (
        texts.withColumnRenamed("doc_id", "next_id")
        .join(wanted, "next_id")
        .select("doc_id", "next_id", F.expr("substring(text, 1, size div 4)").alias("head"))
        .groupBy("doc_id")
        .agg(F.min("next_id").alias("next_id"), F.min("head").alias("head"))
    )
    kept = "length(text) - length(text) div 4"
    edited = F.expr(f"concat(substring(text, 1, {kept}), substring(coalesce(head, ''), 1, length(text) div 4))")
    found = stored(
        texts.join(stored(lent, "document-heads"), "doc_id", "left")
        .withColumn("edited", edited)
        .select(
            "doc_id",
            "next_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            signatures(F.col("text")).alias("own"),
            signatures(F.col("edited")).alias("changed"),
        ),
        "fingerprints",
    )
    following = found.where("doc_id is not null").select(F.col("doc_id").alias("next_id"), F.col("own").alias("next_own"))
    following = following.dropDuplicates(["next_id"])
    return found.join(following, "next_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document beside those of its edit and of the next document."""
    return fingerprint_documents(table(spark, data_dir, "documents"))
