"""Reading delimited text tables.

Spark's CSV reader infers column types in one extra pass over the files;
passing ``schema`` skips that pass, which matters for large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tclens.functions.columns import col
from tclens.session import new_output_dir


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A CSV table with a header line; types inferred unless ``schema`` is given. Empty fields are null."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def numbered_lines(spark: SparkSession, path: str, key: str = "line", schema: StructType | str | None = None) -> DataFrame:
    """A CSV table with the position of each data line, from 0, in the column ``key``: a row key for files without one.

    ``path`` is a file, or a folder whose files are read in the order of their
    names. Spark reads a file in blocks, and only the order within a block is
    known while reading. So the typed rows are written once with their block and
    place in it, and each block begins where the lines of the blocks before it
    end. The positions do not depend on how the files were split. What is
    broadcast has one row per block.
    """
    table = read_csv(spark, path, schema)
    block = ["_file", "_block"]
    marked = table.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
    )
    folder = new_output_dir(spark, "csv-lines")
    marked.write.parquet(folder)
    rows = spark.read.schema(marked.schema).parquet(folder)
    blocks = rows.groupBy(*block).agg(F.count("*").alias("n"), F.min("_place").alias("first"))
    before = F.sum("n").over(Window.orderBy(*block)) - F.col("n")
    starts = blocks.select(*block, (before - F.col("first")).alias("_shift"))
    return rows.join(F.broadcast(starts), block).select((F.col("_place") + F.col("_shift")).alias(key), *map(col, table.columns))
