"""Table maintenance: profile, validate, de-duplicate by key, upsert and purge.

Keep-last by key is an aggregation (the maximum in a total order of the
rows), not a window: Spark combines map-side, so a key holding a large share
of the rows — all NULL keys form one group — never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.dates import in_range, sale_time
from martlens.sources.registry import TableEntry


def preview(df: DataFrame, entry: TableEntry | None, table: str = "") -> tuple[DataFrame, DataFrame]:
    """Profile an incoming file against its registered table.

    Returns ``(profile, sample)``: per file column its NULL count, the file's
    row count and whether the registry lists it; and five rows of the file.
    An unknown table or missing registry columns raise ``ValueError``.
    """
    if entry is None:
        raise ValueError(f"table {table!r} is not registered")
    missing = [c for c in entry.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"file lacks registry columns: {', '.join(missing)}")
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    declared = set(entry.column_names)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                 F.lit(c in declared).alias("in_registry"), F.lit(i).alias("pos"))
        for i, c in enumerate(df.columns)]))
    profile = (counts.select(F.col("_rows").alias("row_count"), stack.alias("c"))
               .select("c.column_name", F.col("c.null_count").cast("long").alias("null_count"),
                       F.col("row_count").cast("long"), "c.in_registry"))
    return profile, df.limit(5)


def validate_sales(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add the first ``reason`` that a sale line fails for, NULL if it passes.

    Reasons in order: null_key, bad_date, null_product, unknown_product, null_amount.
    """
    known = (products.select(F.col("ProductKey").alias("_pk"), F.lit(True).alias("_known"))
                               .where(F.col("_pk").isNotNull()).distinct())
    checked = rows.join(known, rows["ProductKey"] == known["_pk"], "left")
    reason = (F.when(F.col("SalesKey").isNull(), "null_key")
              .when(sale_time("DateKey").isNull(), "bad_date")
              .when(F.col("ProductKey").isNull(), "null_product")
              .when(F.col("_known").isNull(), "unknown_product")
              .when(F.col("SalesAmount").isNull(), "null_amount"))
    return checked.select(*rows.columns, reason.alias("reason"))


def passed(checked: DataFrame) -> DataFrame:
    """The lines without a reason to fail, unchanged."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def quarantine(checked: DataFrame) -> DataFrame:
    """SalesKey, raw DateKey, UpdateDate and reason of the lines that failed."""
    return checked.where(F.col("reason").isNotNull()).select(
        F.col("SalesKey").cast("long"), F.col("DateKey").cast("string"), "UpdateDate", "reason")


def keep_latest(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key (NULL keys as one value): the row greatest in ``order``.

    Ties in ``order`` fall to the row content, so the result is deterministic
    and identical rows collapse.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    latest = F.max(F.struct(*order, row.alias("_row")))
    return df.groupBy(*keys).agg(latest["_row"].alias("_row")).select("_row.*")


def upsert(old: DataFrame, new: DataFrame, keys: list[str], order_col: str = "UpdateDate",
           old_is_unique: bool = False) -> DataFrame:
    """Merge ``new`` into ``old`` so each key keeps its newest row.

    Columns match by name (missing ones are NULL).  The newest ``order_col``
    wins; on equal stamps a row of ``new`` beats a row of ``old``.  Keys of
    ``old`` only keep their old row.

    When ``old`` is already one row per key (a table this library wrote),
    only the old rows whose key occurs in ``new`` are shuffled; the untouched
    rest passes through an anti join with the (small) set of incoming keys.
    """
    old_t = old.withColumn("_src", F.lit(0))
    new_t = new.withColumn("_src", F.lit(1))
    both_cols = old_t.unionByName(new_t, allowMissingColumns=True).columns
    order = [F.col(order_col), F.col("_src")]
    if not old_is_unique:
        merged = keep_latest(old_t.unionByName(new_t, allowMissingColumns=True), keys, order)
        return merged.drop("_src")
    incoming = new.select(*keys).distinct()
    cond = [old_t[k].eqNullSafe(incoming[k]) for k in keys]
    touched = old_t.join(incoming, cond, "left_semi")
    untouched = old_t.join(incoming, cond, "left_anti")
    merged = keep_latest(touched.unionByName(new_t, allowMissingColumns=True), keys, order)
    return untouched.unionByName(merged, allowMissingColumns=True).select(*both_cols).drop("_src")


def upsert_bucketed(old: DataFrame, new: DataFrame, key: str, order_col: str = "UpdateDate") -> DataFrame:
    """Merge ``new`` into ``old`` as :func:`upsert` does, where ``old`` is bucketed by ``key`` and has each key once.

    Only ``new`` is shuffled, to the buckets of ``old``.  NULL keys, at most one row of
    ``old``, are compared by themselves: a join never matches them.
    """
    extra = [c for c in new.columns if c not in old.columns]
    columns = [*old.columns, *extra]
    table = old.select("*", *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in extra])
    batch = keep_latest(new.where(F.col(key).isNotNull()), [key], [order_col])
    t, b = table.where(F.col(key).isNotNull()).alias("t"), batch.alias("b")
    newer = F.col(f"b.{key}").isNotNull() & (F.col(f"t.{key}").isNull() | (F.col(f"b.{order_col}") >= F.col(f"t.{order_col}")))
    value = lambda c: F.when(newer, F.col(f"b.{c}") if c in new.columns else F.lit(None)).otherwise(F.col(f"t.{c}"))
    merged = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full").select(*[value(c).alias(c) for c in columns])
    unkeyed = upsert(table.where(F.col(key).isNull()), new.where(F.col(key).isNull()), [key], order_col)
    return merged.unionByName(unkeyed)


def purge_dates(df: DataFrame, start=None, end=None, allow_all: bool = False,
                date_col: str = "DateKey") -> DataFrame:
    """Rows to keep after deleting those whose sale time lies in ``[start, end]``.

    Bounds are at 00:00; rows without a readable time always stay.  With no
    bound every row would go: refused unless ``allow_all``.
    """
    t = F.col(date_col) if dict(df.dtypes).get(date_col) == "timestamp" else sale_time(date_col)
    cond = in_range(t, start, end)
    if cond is None:
        if not allow_all:
            raise ValueError("a purge without bounds deletes every row; pass allow_all=True to do that")
        return df.where(F.lit(False))
    return df.where(~F.coalesce(cond, F.lit(False)))


def purge_category(df: DataFrame, value=None, col: str = "BrandName") -> DataFrame:
    """Rows to keep after deleting those whose ``col`` is exactly ``value``; NULLs stay."""
    if value is None or col not in df.columns:
        return df
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def distinct_values(df: DataFrame, col: str = "BrandName") -> DataFrame:
    """Distinct non-null values of a column, ascending; none when the column is absent."""
    if col not in df.columns:
        return df.sparkSession.createDataFrame([], f"`{col}` string")
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
