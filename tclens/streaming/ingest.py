"""Streaming ingest of upload lines: current sample versions, quarantine and counts.

The stream reads upload lines as they arrive, in any order and however late.
Each micro-batch appends to plain Parquet tables:

* ``headers``: the header line of every delivery;
* ``waiting``: lines that came before the header of their delivery. The batch
  that brings the header checks them too;
* ``versions``: valid lines, typed;
* ``checked``: the key and outcome of every checked line, with the text of
  invalid ones.

The results are read from these tables: the current version of a sample is the
maximum of its versions in a total order (sent_at, received_at, file_name,
line_no), so each batch updates its samples whatever the order of arrival, and
lines are counted by their keys. Copies change neither, so a batch that a
restart replays from Spark's checkpoint loses and doubles nothing.

Headers and waiting lines are kept by arrival date, and a batch reads only the
dates of its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tclens.session import new_output_dir
from tclens.sources.uploads import DELIVERY, KEY_COLUMNS, parse_lines, valid_records

UPLOAD_SCHEMA = "file_name string, line_no int, sent_at timestamp, received_at timestamp, line string"
VERSION_ORDER = ["sent_at", "received_at", "file_name", "line_no"]
VERSION_SCHEMA = f"kind string, sample_id bigint, critical_temp double, {UPLOAD_SCHEMA}"
CHECKED_SCHEMA = "file_name string, line_no int, received_at timestamp, kind string, status string, reason string, line string"


def _append(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def _append_by_date(lines: DataFrame, path: str) -> None:
    lines.withColumn("date", F.to_date("received_at")).write.mode("append").partitionBy("date").parquet(path)


def _read_by_date(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    table = spark.read.schema(f"{UPLOAD_SCHEMA}, date date").parquet(path)
    return (table if dates is None else table.where(F.col("date").isin(dates))).drop("date").distinct()


def _outcomes(parsed: DataFrame) -> DataFrame:
    """What is kept of every line that is neither a header nor skipped."""
    text = F.when(F.col("status") == "bad", F.col("line")).alias("line")
    return parsed.where(F.col("status").isin("valid", "bad")).select(*KEY_COLUMNS, "kind", "status", "reason", text)


def _process(root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select(*[c.split()[0] for c in UPLOAD_SCHEMA.split(", ")]).persist()
        new_headers = lines.where(F.col("line_no") == 1)
        _append_by_date(new_headers, f"{root}/headers")
        dates = [r.date for r in lines.select(F.to_date("received_at").alias("date")).distinct().collect()]
        headers = _read_by_date(spark, f"{root}/headers", dates)
        _append_by_date(lines.join(headers, DELIVERY, "left_anti"), f"{root}/waiting")
        freed = _read_by_date(spark, f"{root}/waiting", dates).join(new_headers, DELIVERY, "left_semi")
        ready = lines.join(headers, DELIVERY, "left_semi").unionByName(freed)
        parsed = parse_lines(headers.unionByName(ready)).persist()
        try:
            _append(_outcomes(parsed), f"{root}/checked")
            _append(valid_records(parsed).select(*[c.split()[0] for c in VERSION_SCHEMA.split(", ")]), f"{root}/versions")
        finally:
            parsed.unpersist()
            lines.unpersist()

    return run


def start_upload_stream(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest stream over parquet files of upload lines in the folder (or glob) ``source``.

    ``root`` holds the tables and the checkpoint; restarting with the same
    ``root`` resumes after the last committed batch.
    """
    root = root.rstrip("/")
    for name in ("headers", "waiting"):
        _append_by_date(spark.createDataFrame([], UPLOAD_SCHEMA), f"{root}/{name}")
    for name, schema in (("versions", VERSION_SCHEMA), ("checked", CHECKED_SCHEMA)):
        _append(spark.createDataFrame([], schema), f"{root}/{name}")
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(_process(root)).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every sample seen so far; a grouped maximum, which tasks combine without sorting."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{root.rstrip('/')}/versions")
    newest = F.max(F.struct(*VERSION_ORDER, "critical_temp", "line")).alias("v")
    return versions.groupBy("kind", "sample_id").agg(newest).select("kind", "sample_id", "v.*")


def checked_lines(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every data line once. Lines still without a header are invalid, until it arrives."""
    root = root.rstrip("/")
    checked = spark.read.schema(CHECKED_SCHEMA).parquet(f"{root}/checked")
    waiting = _read_by_date(spark, f"{root}/waiting").join(_read_by_date(spark, f"{root}/headers"), DELIVERY, "left_anti")
    return checked.unionByName(_outcomes(parse_lines(waiting))).distinct()


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid line with its reason."""
    return checked_lines(spark, root).where(F.col("status") == "bad").drop("status")


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid and invalid lines per arrival hour (UTC) and kind; a line that arrived in several batches counts once."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    return (
        checked_lines(spark, root)
        .groupBy(hour.alias("hour"), "kind")
        .agg(
            F.count(F.when(F.col("status") == "valid", 1)).alias("valid_lines"),
            F.count(F.when(F.col("status") == "bad", 1)).alias("bad_lines"),
        )
    )


def run_to_end(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Process everything available in ``source`` and stop."""
    query = start_upload_stream(spark, source, root, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _streamed(spark: SparkSession, data_dir: str) -> str:
    """The folder with the tables of a finished stream over the upload lines."""
    root = new_output_dir(spark, "upload_stream")
    # As a glob, a stream accepts a single file and a folder of part files alike.
    run_to_end(spark, f"{data_dir}/upload_lines.parque[t]", root)
    return root


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the upload lines and return the current version of every sample."""
    return current_versions(spark, _streamed(spark, data_dir)).select("kind", "sample_id", "file_name", "line_no", "sent_at", "critical_temp")


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the upload lines and return valid and invalid counts per arrival hour and kind."""
    return hourly_counts(spark, _streamed(spark, data_dir))
