"""Scans of the star-schema tables.

A table named ``t`` in a folder is ``t.parquet`` (file or folder of parts) or,
failing that, ``t.csv`` with a header row.  Parquet is the format to use at
scale: column pruning and filter push-down reach the file scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martlens.session import exists
from martlens.sources.managed import ManagedTable

#: Start of a tables folder that names a database of managed tables first.
CATALOG = "catalog:"


def table_path(tables_dir: str, name: str, ext: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{ext}"


def read_table(spark: SparkSession, tables_dir: str, name: str, *, schema: StructType | None = None,
               encoding: str = "UTF-8") -> DataFrame:
    """Scan table ``name`` of ``tables_dir``.

    CSV files are read with the given schema (no inference) and encoding;
    dimension exports in ISO-8859-1 are read with ``encoding="ISO-8859-1"``.

    ``catalog:<database>|<folder>`` reads the managed table of that database, if there
    is one of this name, and otherwise the folder's.
    """
    if tables_dir.startswith(CATALOG):
        database, _, tables_dir = tables_dir.removeprefix(CATALOG).partition("|")
        managed = ManagedTable(spark, database, name)
        if managed.exists():
            return managed.read()
    parquet = table_path(tables_dir, name)
    if exists(spark, parquet):
        return spark.read.parquet(parquet)
    csv = table_path(tables_dir, name, "csv")
    if exists(spark, csv):
        reader = spark.read.option("header", True).option("encoding", encoding).option("mode", "PERMISSIVE")
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(csv)
    raise FileNotFoundError(f"no table {name!r} in {tables_dir}")


def read_optional(spark: SparkSession, tables_dir: str, name: str, schema: StructType | str) -> DataFrame:
    """Scan a table that may be absent: a missing table is an empty frame of ``schema``."""
    try:
        return read_table(spark, tables_dir, name)
    except FileNotFoundError:
        return spark.createDataFrame([], schema)


def stored(df: DataFrame, path: str, *parts: str) -> DataFrame:
    """Write a frame to a new folder, with a folder for each value of ``parts`` if given, and read it back.

    This cuts its lineage, and Spark then knows its size, so a join broadcasts it only if it is small.
    """
    df.write.parquet(path, partitionBy=list(parts) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
