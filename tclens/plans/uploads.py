"""Upload jobs: quarantine, per-delivery summaries, schema inference,
delivery lateness and sample versions, all over the raw upload lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tclens.functions.columns import is_finite, sql_name, sql_string
from tclens.session import new_output_dir
from tclens.sources import tables
from tclens.sources.uploads import (
    DELIVERY,
    file_kind,
    is_decimal_literal,
    is_integer,
    is_missing,
    parse_lines,
    read_upload_lines,
    split_fields,
    trim_line,
    valid_records,
)

LATE_AFTER_HOURS = 24.0


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw upload lines with both times as session-zone timestamps."""
    return read_upload_lines(tables.read_table(spark, data_dir, "upload_lines"))


def lag_seconds(received: str = "received_at", sent: str = "sent_at"):
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(sent))) / F.lit(1e6)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid data lines with the reason they failed."""
    return parsed.filter(F.col("status") == "bad").select(
        "file_name", "line_no", "received_at", "kind", "reason", "line"
    )


def write_quarantine(parsed: DataFrame, path: str) -> None:
    """Write the quarantine table, partitioned by file kind."""
    quarantine(parsed).write.mode("overwrite").partitionBy("kind").parquet(path)


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded data line that fails parsing or validation, written to a quarantine table."""
    path = new_output_dir(spark, "quarantine")
    write_quarantine(parse_lines(upload_lines(spark, data_dir)), path)
    schema = "file_name string, line_no int, received_at timestamp, kind string, reason string, line string"
    return spark.read.schema(schema).parquet(path).select("file_name", "line_no", "received_at", "kind", "reason", "line")


def file_summary(parsed: DataFrame) -> DataFrame:
    """Per delivery: kind, export time, data/valid/bad line counts and delivery lag.

    Grouping by delivery combines partial counts map-side, so one very large
    file does not load a single task.
    """
    data = (F.col("line_no") > 1) & (F.col("status") != "skipped")
    return (
        parsed.groupBy(*DELIVERY)
        .agg(
            F.max("sent_at").alias("sent_at"),
            F.count(F.when(data, 1)).alias("data_lines"),
            F.count(F.when(F.col("status") == "valid", 1)).alias("valid_lines"),
            F.count(F.when(F.col("status") == "bad", 1)).alias("bad_lines"),
        )
        .select(
            "file_name",
            "received_at",
            file_kind(F.col("file_name")).alias("kind"),
            "sent_at",
            F.col("data_lines").cast("long"),
            F.col("valid_lines").cast("long"),
            F.col("bad_lines").cast("long"),
            lag_seconds().alias("lag_seconds"),
        )
    )


def upload_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received file: kind, valid and rejected line counts and delivery lag."""
    return file_summary(parse_lines(upload_lines(spark, data_dir)))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Per file and header position: the column type a CSV reader with inference would choose.

    A re-sent file is read once (its copies carry the same lines). Lines are
    exploded to (file, position, value) and counted per column, so the work
    spreads over the cluster however large one file is.
    """
    once = lines.select("file_name", "line_no", "line").distinct()
    headers = once.filter(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("line")).alias("header"), trim_line(F.col("line")).alias("header_text")
    )
    body = (
        once.filter(F.col("line_no") > 1)
        .join(headers, "file_name")
        .withColumn("fields", split_fields(F.col("line")))
        .filter(
            (trim_line(F.col("line")) != "")
            & (trim_line(F.col("line")) != F.col("header_text"))
            & (F.size("fields") == F.size("header"))
        )
    )
    cells = body.select("file_name", F.posexplode("fields").alias("position", "value"))
    v = F.col("value")
    missing = is_missing(v)
    counts = cells.groupBy("file_name", "position").agg(
        F.count(F.when(missing, 1)).alias("n_missing"),
        F.count(F.when(~missing & ~is_integer(v), 1)).alias("not_integer"),
        F.count(F.when(~missing & ~is_decimal_literal(v), 1)).alias("not_decimal"),
    )
    names = headers.select("file_name", F.posexplode("header").alias("position", "column_name"))
    joined = names.join(counts, ["file_name", "position"], "left")
    # Without a data line there are no counts, and nothing speaks for numbers.
    inferred = (
        F.when(F.col("n_missing").isNull(), F.lit("string"))
        .when((F.col("n_missing") == 0) & (F.col("not_integer") == 0), F.lit("bigint"))
        .when(F.col("not_decimal") == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return joined.select(
        "file_name",
        F.col("position").cast("int"),
        "column_name",
        inferred.alias("inferred_type"),
        F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
    )


def infer_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded file's column types, inferred from its header and values."""
    return infer_schema(upload_lines(spark, data_dir))


def late_deliveries(lines: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per lab: deliveries, those more than ``late_after_hours`` after export, and the largest lag."""
    deliveries = lines.groupBy(*DELIVERY).agg(F.max("sent_at").alias("sent_at"))
    lag_h = lag_seconds() / F.lit(3600.0)
    return (
        deliveries.withColumn("lab", F.substring_index("file_name", "/", 1))
        .groupBy("lab")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count(F.when(lag_h > late_after_hours, 1)).alias("n_late"),
            F.max(lag_h).alias("max_lag_hours"),
        )
        .select("lab", F.col("n_files").cast("long"), F.col("n_late").cast("long"), "max_lag_hours")
    )


def late_uploads_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab: files delivered and those that arrived more than a day after export."""
    return late_deliveries(upload_lines(spark, data_dir))


def sample_versions(parsed: DataFrame) -> DataFrame:
    """Per kind and sample: versions (distinct files), their export span and temperature range."""
    valid = valid_records(parsed)
    return valid.groupBy("kind", "sample_id").agg(
        F.count_distinct("file_name").alias("n_versions"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.min("critical_temp").alias("min_temp"),
        F.max("critical_temp").alias("max_temp"),
    ).select(
        "kind",
        "sample_id",
        F.col("n_versions").cast("long"),
        "first_sent_at",
        "last_sent_at",
        "min_temp",
        "max_temp",
    )


def upload_sample_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each uploaded sample: how many versions arrived, when, and their temperature spread."""
    return sample_versions(parse_lines(upload_lines(spark, data_dir)))


VERSION_ORDER = ["sent_at", "received_at", "file_name", "line_no"]


def current_rows(
    parsed: DataFrame, kind: str, table: DataFrame, origin: tuple[str, ...] = ("file_name", "sent_at")
) -> DataFrame:
    """The current version of every uploaded sample of one kind, typed as a row of ``table`` with its ``origin``.

    The current version has the latest sent_at (then received_at, file name
    and line). Fields map to the table's columns by header name; a column
    the upload lacks is null. Picking the maximum of a struct is a grouped
    aggregate with partial results per task, so a sample sent many times
    costs no sort. Whole numbers are read as bigint, since a valid line may
    hold any 64-bit integer.
    """
    valid = valid_records(parsed).filter(F.col("kind") == kind)
    newest = valid.groupBy("sample_id").agg(
        F.max(F.struct(*VERSION_ORDER, "fields", "header")).alias("v")
    )
    picked = newest.select("sample_id", "v.*")
    # Look every column up in the header once per row, then read each field by
    # position: small per-column expressions keep the generated code compact.
    names = [n for n, _ in table.dtypes if n != "sample_id"]
    located = picked.withColumn(
        "_idx", F.expr(f"transform(array({', '.join(sql_string(n) for n in names)}), c -> array_position(header, c))")
    )
    whole = {"tinyint": "bigint", "smallint": "bigint", "int": "bigint"}
    typed = [
        "sample_id"
        if name == "sample_id"
        else f"CAST(NULLIF(get(fields, CAST(element_at(_idx, {names.index(name) + 1}) AS INT) - 1), '') AS {whole.get(dtype, dtype)}) AS {sql_name(name)}"
        for name, dtype in table.dtypes
    ]
    return located.selectExpr(*typed, *origin)


def upload_current_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every uploaded descriptor sample, as a typed descriptor row with its source file."""
    table = tables.read_table(spark, data_dir, "descriptors")
    return current_rows(parse_lines(upload_lines(spark, data_dir)), "descriptors", table)


def upload_current_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every uploaded composition sample, as a typed composition row with its source file."""
    table = tables.read_table(spark, data_dir, "compositions")
    return current_rows(parse_lines(upload_lines(spark, data_dir)), "compositions", table)


def merge_current(table: DataFrame, current: DataFrame, key: str = "sample_id") -> DataFrame:
    """The table with uploaded current versions applied: an upload replaces every table row of its
    sample, samples only in the table stay, new samples are added. ``source`` says where a row came from.

    The table side is de-duplicated and anti-joined with the uploaded keys;
    adaptive execution broadcasts the upload side when it is small and
    otherwise shuffles both sides on the key.
    """
    kept = table.distinct().join(current.select(key), key, "left_anti").withColumn("source", F.lit("table"))
    fresh = current.select(*table.columns).withColumn("source", F.lit("upload"))
    return kept.unionByName(fresh)


def merged_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The descriptor table with the current uploaded descriptor versions merged in by sample id."""
    table = tables.read_table(spark, data_dir, "descriptors")
    current = current_rows(parse_lines(upload_lines(spark, data_dir)), "descriptors", table)
    return merge_current(table, current)


def merged_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The composition table with the current uploaded composition versions merged in by sample id."""
    table = tables.read_table(spark, data_dir, "compositions")
    current = current_rows(parse_lines(upload_lines(spark, data_dir)), "compositions", table)
    return merge_current(table, current)


def lab_bias(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per lab, how far its remeasurements lie from the ``stored`` temperatures (kind, sample_id, table_temp).

    Of a file received several times only the latest delivery counts.
    """
    valid = valid_records(parsed).where(F.col("critical_temp").isNotNull())
    latest = parsed.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    pairs = valid.join(latest, DELIVERY, "left_semi").join(stored, ["kind", "sample_id"])
    difference = F.col("critical_temp") - F.col("table_temp")
    return pairs.groupBy(F.substring_index("file_name", "/", 1).alias("lab")).agg(
        F.count("*").alias("n_measurements"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.avg(difference).alias("mean_difference"),
        F.when(F.count("*") > 1, F.stddev_samp(difference)).alias("std_difference"),
    )


def lab_temperature_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploading lab, how far its remeasurements lie above or below the temperatures in the study's tables."""
    stored = [
        tables.read_table(spark, data_dir, kind)
        .where(is_finite(F.col("critical_temp")))
        .select(F.lit(kind).alias("kind"), "sample_id", F.col("critical_temp").alias("table_temp"))
        for kind in ("descriptors", "compositions")
    ]
    return lab_bias(parse_lines(upload_lines(spark, data_dir)), stored[0].unionByName(stored[1]).distinct())


# Reference SQL (DuckDB, tables as views under their names).

LATE_UPLOADS_BY_LAB_SQL = """
WITH d AS (
    SELECT file_name, received_at, max(sent_at) AS sent_at
    FROM upload_lines GROUP BY file_name, received_at
)
SELECT split_part(file_name, '/', 1) AS lab,
       count(*) AS n_files,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 86400000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(sent_at)) / 3600000000.0) AS max_lag_hours
FROM d GROUP BY 1
"""
