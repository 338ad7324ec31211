"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dsum(c: str) -> Column:
    """Double sum, NULLs skipped, 0.0 when all NULL or empty."""
    return F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0))


def dense_grid(cells: DataFrame, row_key: str, col_key: str, value: str, fill=0.0) -> DataFrame:
    """Complete ``cells`` (one row per row_key × col_key present) to the full grid.

    Every row key gets every column key that occurs anywhere, ``fill`` in the
    holes, also where all its own column keys are null.  Each row key's cells become one map; the set of column keys is
    gathered over the row keys, so the row keys must be a small, bounded set
    (a top-k list or a fixed dimension) and no cross join is needed.
    """
    per_row = cells.groupBy(row_key).agg(
        F.map_from_entries(F.collect_list(F.when(F.col(col_key).isNotNull(), F.struct(F.col(col_key), F.col(value)))))
        .alias("_cells"))
    everyone = Window.partitionBy(F.lit(0))
    all_keys = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys("_cells")).over(everyone))))
    return (per_row
            .select(row_key, "_cells", all_keys.alias("_keys"))
            .select(row_key, "_cells", F.explode("_keys").alias(col_key))
            .select(row_key, col_key,
                    F.coalesce(F.col("_cells")[F.col(col_key)], F.lit(fill)).alias(value)))


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side, without a join."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    cols = []
    for frame in frames:
        cols += frame.columns
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def wide(long: DataFrame, row_key: str, col_key: str, value: str, values: list | None = None,
         fill=0.0) -> DataFrame:
    """Pivot a long grid to one column per ``col_key`` value, ``fill`` in holes.

    Pass ``values`` when they are known, to save the job that finds them.
    """
    grouped = long.groupBy(row_key)
    pivoted = grouped.pivot(col_key, values) if values is not None else grouped.pivot(col_key)
    out = pivoted.agg(F.first(value))
    cols = [c for c in out.columns if c != row_key]
    return out.fillna(fill, subset=cols).orderBy(row_key).select(row_key, *sorted(cols))
