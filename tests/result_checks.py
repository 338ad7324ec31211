"""Test tables and comparison of results with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd

TABLES = ["fact_store_sales", "store_sales_batch", "fact_online_sales", "dim_product", "dim_product_subcategory",
          "dim_promotion", "dim_customer", "dim_geography", "dim_store", "dim_date", "customer_segments"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_equal(got: list[tuple], want: list[tuple], cols=None, rel=1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"{cols}\n got  {g}\n want {w}"


def assert_matches_sql(df, con, sql: str, rel=1e-6):
    cols, want = rows_of_duck(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_rows_equal(rows_of_spark(df), want, cols, rel)


def assert_matches_sql_keyed(df, con, sql: str, key: list[str], rel=1e-6):
    """Compare a large result inside DuckDB: join on ``key``, floats within a relative tolerance."""
    cols, types = df.columns, dict(df.dtypes)
    out = tempfile.mkdtemp(prefix="martlens-cmp-")
    df.write.mode("overwrite").parquet(out)
    want_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert cols == want_cols, f"columns {cols} != {want_cols}"
    on = " AND ".join(f"g.{k} IS NOT DISTINCT FROM w.{k}" for k in key)
    diffs = []
    for c in cols:
        if types[c] in ("double", "float"):
            diffs.append(f"(NOT (g.{c} IS NULL AND w.{c} IS NULL) AND (g.{c} IS NULL OR w.{c} IS NULL OR "
                         f"abs(g.{c} - w.{c}) > {rel} * greatest(1, abs(w.{c}))))")
        else:
            diffs.append(f"(g.{c} IS DISTINCT FROM w.{c})")
    q = f"""
    WITH g AS (SELECT * FROM read_parquet('{out}/*.parquet')), w AS ({sql})
    SELECT (SELECT count(*) FROM g), (SELECT count(*) FROM w),
           (SELECT count(*) FROM (SELECT {', '.join(key)} FROM g GROUP BY ALL HAVING count(*) > 1)),
           (SELECT count(*) FROM g FULL OUTER JOIN w ON {on} WHERE {' OR '.join(diffs)})"""
    n_got, n_want, dup, bad = con.execute(q).fetchone()
    assert (n_got, dup, bad) == (n_want, 0, 0), f"rows {n_got} vs {n_want}, duplicate keys {dup}, differing {bad}"
