"""Raw CSV uploads stored one line per row, parsed with Spark SQL expressions.

Each delivery of a file is identified by (file_name, received_at); its line
1 is the header. A data line is split at commas outside double quotes, each
field is trimmed of spaces, tabs and carriage returns and loses surrounding
quotes, and fields map to columns by header name. The checks use built-in
higher-order functions, so parsing runs inside Spark's generated code paths
without Python.

Line status:

* ``header``: line 1 of the delivery.
* ``skipped``: blank after trimming, or equal to the header.
* ``valid``: as many fields as the header, an integer ``sample_id`` (and
  ``number_of_elements``), and every other numeric field empty (null) or a
  finite decimal literal; ``material`` may hold any text.
* ``bad``: anything else, with reason ``field_count``, ``bad_id`` or
  ``bad_value`` (checked in that order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["file_name", "line_no", "received_at"]
DELIVERY = ["file_name", "received_at"]
ID_FIELD = "sample_id"
COUNT_FIELD = "number_of_elements"
TEXT_FIELD = "material"
TARGET_FIELD = "critical_temp"

# A field starts at the line start or right after a comma (a zero-width
# look-behind, so an empty field never swallows the next separator) and runs
# over characters other than commas and quotes, quoted sections, or an
# unclosed quote up to the end of the line. The possessive repeats never
# step back, so a field may be as long as a line.
FIELD_PATTERN = r'(?<=^|,)((?:[^,"]++|"[^"]*+"|"[^"]*+\z)*+)'
# Anchored with \z: Java's $ would also match before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Values a CSV reader treats as missing.
MISSING_MARKERS = ["", "NaN", "nan", "NA", "N/A", "n/a", "null", "NULL"]


def read_upload_lines(df: DataFrame) -> DataFrame:
    """Upload lines with ``sent_at`` and ``received_at`` as timestamps (files may store them zone-less)."""
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ("sent_at", "received_at")})


def file_kind(file_name: Column) -> Column:
    """``descriptors`` or ``compositions`` from the file name suffix, else null."""
    return (
        F.when(file_name.endswith("_descriptors.csv"), F.lit("descriptors"))
        .when(file_name.endswith("_compositions.csv"), F.lit("compositions"))
    )


def trim_line(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(c, r"^[ \t\r]+|[ \t\r]+\z", "")


def clean_field(f: Column) -> Column:
    """Trim spaces, tabs and carriage returns, then drop one pair of surrounding quotes."""
    t = trim_line(f)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def split_fields(line: Column) -> Column:
    """The cleaned fields of a CSV line, splitting only at commas outside double quotes."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    # When an unclosed quote runs to the end of a line ending in a comma, the
    # search restarts at the end, sees that comma and yields one empty match
    # too many; it is the case where fields plus separators outgrow the line.
    covered = F.aggregate(raw, F.lit(0), lambda acc, f: acc + F.length(f)) + F.size(raw) - 1
    fields = F.when(covered > F.length(line), F.slice(raw, F.lit(1), F.size(raw) - 1)).otherwise(raw)
    return F.transform(fields, clean_field)


def is_integer(f: Column) -> Column:
    return f.rlike(INTEGER_PATTERN) & f.try_cast("bigint").isNotNull()


def is_decimal(f: Column) -> Column:
    """A plain or exponent decimal literal whose value is finite (``1e999`` is not)."""
    d = f.try_cast("double")
    return f.rlike(DECIMAL_PATTERN) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def is_decimal_literal(f: Column) -> Column:
    """Written as a decimal number, whatever its size."""
    return f.rlike(DECIMAL_PATTERN)


def is_missing(f: Column) -> Column:
    return f.isin(*MISSING_MARKERS)


def _field(fields: Column, header: Column, name: str) -> Column:
    """The field under header ``name`` (null when the header lacks it)."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.element_at(fields, pos.cast("int")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line of every delivery and split its fields.

    Adds ``kind``, ``status``, ``reason``, ``fields`` and ``header``. Exact
    repeated rows count once. The header of each delivery is joined back to
    its lines on (file_name, received_at): one header row per delivery is
    far smaller than the lines, and adaptive execution broadcasts it or, for
    a very large delivery, splits the skewed side.
    """
    # Rows equal in the key columns are exact copies; a full-row distinct
    # removes them with a hash aggregate (keeping the first string of each
    # copy set would force a sort-based aggregate).
    rows = lines.select("file_name", "line_no", "sent_at", "received_at", "line").distinct()
    rows = rows.withColumn("kind", file_kind(F.col("file_name")))
    headers = rows.filter(F.col("line_no") == 1).select(
        *DELIVERY,
        split_fields(F.col("line")).alias("header"),
        trim_line(F.col("line")).alias("header_text"),
    )
    joined = rows.join(headers, DELIVERY, "left")
    fields = split_fields(F.col("line"))
    text = trim_line(F.col("line"))
    header = F.col("header")
    sample_id = _field(F.col("fields"), header, ID_FIELD)
    per_field_ok = F.zip_with(
        header,
        F.col("fields"),
        lambda h, f: F.when(h == TEXT_FIELD, F.lit(True))
        .when(h == ID_FIELD, F.lit(True))
        .when(h == COUNT_FIELD, is_integer(f))
        .otherwise((f == "") | is_decimal(f)),
    )
    parsed = joined.withColumn("fields", fields)
    status_reason = (
        F.when(F.col("line_no") == 1, F.struct(F.lit("header").alias("s"), F.lit(None).cast("string").alias("r")))
        .when((text == "") | (text == F.col("header_text")), F.struct(F.lit("skipped").alias("s"), F.lit(None).cast("string").alias("r")))
        .when(header.isNull() | (F.size("fields") != F.size(header)), F.struct(F.lit("bad").alias("s"), F.lit("field_count").alias("r")))
        .when(sample_id.isNull() | ~is_integer(sample_id), F.struct(F.lit("bad").alias("s"), F.lit("bad_id").alias("r")))
        .when(~F.forall(per_field_ok, lambda ok: ok), F.struct(F.lit("bad").alias("s"), F.lit("bad_value").alias("r")))
        .otherwise(F.struct(F.lit("valid").alias("s"), F.lit(None).cast("string").alias("r")))
    )
    return parsed.withColumn("_sr", status_reason).select(
        "file_name",
        "line_no",
        "sent_at",
        "received_at",
        "line",
        "kind",
        F.col("_sr.s").alias("status"),
        F.col("_sr.r").alias("reason"),
        "fields",
        "header",
    )


def field_value(name: str, cast: str = "double") -> Column:
    """A typed field of a parsed line by header name; empty text is null."""
    raw = _field(F.col("fields"), F.col("header"), name)
    return F.when(raw != "", raw).cast(cast) if cast != "string" else F.when(raw != "", raw)


def valid_records(parsed: DataFrame) -> DataFrame:
    """Valid data lines with their sample id and temperature typed."""
    return parsed.filter(F.col("status") == "valid").select(
        "kind",
        field_value(ID_FIELD, "bigint").alias("sample_id"),
        "file_name",
        "line_no",
        "sent_at",
        "received_at",
        field_value(TARGET_FIELD, "double").alias("critical_temp"),
        "line",
        "fields",
        "header",
    )
