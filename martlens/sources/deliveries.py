"""Deliveries that come as text files: every record is read, and broken ones are set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Quotes inside quoted text are doubled; such text may hold commas and line breaks.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_delivery(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read comma-separated files with a header; one row per record, with ``reason`` and ``line`` for broken ones.

    A record with too few or too many values is broken (``wrong_length``), and so is one with a value
    that is not of its column's type (``wrong_value``).  It has only NULLs, its reason, and its line
    as it stands in the file.  Empty values are NULL, white space is kept.

    ``schema`` types the columns by name, in whatever order the header has them.  A header
    without one of them is an error; columns that the schema lacks are read and left out.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    line = StructField("_line", StringType())
    typed = StructType([schema[name] if name in schema.names else StructField(name, StringType()) for name in header] + [line])
    rows = spark.read.options(**CSV_OPTIONS, columnNameOfCorruptRecord="_line").schema(typed).csv(path)
    # Read as plain text, a record is broken only if its length is wrong.
    text = ", ".join(f"`{name}` string" for name in [*header, "_line"])
    as_text = F.from_csv("_line", text, {**{k: str(v) for k, v in CSV_OPTIONS.items() if k != "header"}, "columnNameOfCorruptRecord": "_line"})
    reason = F.when(F.col("_line").isNotNull(), F.when(as_text["_line"].isNotNull(), "wrong_length").otherwise("wrong_value"))
    return rows.select(*[F.when(F.col("_line").isNull(), F.col(name)).alias(name) for name in schema.names],
                       reason.alias("reason"), F.col("_line").alias("line"))
