"""Model-sized results (coefficients, loadings, matrices) as DataFrames.

These rows are computed on the driver from p x p statistics. They are handed
to Spark as one Arrow table, which the JVM decodes directly; a list of Python
rows would go through a Python worker instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def local_frame(spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType) -> DataFrame:
    """A DataFrame of small local ``rows`` with the given schema (DDL string or StructType)."""
    struct = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = struct.names
    table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=to_arrow_schema(struct))
    return spark.createDataFrame(table)
