"""A training corpus from raw documents: known languages, no near copies, no secrets, mixed sources, token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tclens.llm.bpe import encode_documents
from tclens.llm.language import keep_known_languages
from tclens.llm.mixing import draw_mixed_documents
from tclens.llm.secrets import redact_secrets
from tclens.llm.simhash import keep_one_per_group
from tclens.llm.tables import stored, table

STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("secrets", redact_secrets),
    ("mixing", draw_mixed_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each reading what the one before it wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
