"""Column functions, registry, CSV reading and small helpers, on rows built here."""

from __future__ import annotations

import pytest

import datetime as dt

from pyspark.sql import functions as F

from martlens.functions import category_name, money_text, short_money, whole_dollar_text, year_range
from martlens.functions.dates import in_range, quarter_label, sale_time, strict_day, to_bound
from martlens.operators.common import dense_grid, wide
from martlens.operators.features import feature_columns, feature_names
from martlens.sources.registry import default_registry, load_registry, save_registry, template, visible
from martlens.sources.tables import read_optional, read_table


def test_sale_time_forms(spark):
    rows = [("2008-02-28",), (" 2008-02-28 ",), ("2008-02-28 13:00:00",), ("2/28/2008",), ("2008-02-30",),
            ("0000-00-00",), ("N/A",), ("",), (None,)]
    got = spark.createDataFrame(rows, "s string").select(sale_time("s").alias("t"), strict_day("s").alias("d")).collect()
    day, one = dt.datetime(2008, 2, 28), dt.datetime(2008, 2, 28, 13)
    assert [r.t for r in got] == [day, day, one, day, None, None, None, None, None]
    assert [r.d for r in got] == [day, None, None, None, None, None, None, None, None]


def test_ranges_and_labels(spark):
    assert year_range("all") == (None, None) and year_range(2008) == ("2008-01-01", "2008-12-31")
    assert to_bound("") is None and to_bound("2008-12-31") == dt.datetime(2008, 12, 31)
    assert in_range(F.col("t"), None, "") is None
    df = spark.createDataFrame([(dt.datetime(2008, 12, 31, 13),), (dt.datetime(2008, 7, 1),)], "t timestamp")
    assert df.where(in_range(F.col("t"), "2008-01-01", "2008-12-31")).count() == 1
    assert [r.q for r in df.select(quarter_label(F.col("t")).alias("q")).collect()] == ["2008Q4", "2008Q3"]


def test_money_and_categories(spark):
    df = spark.createDataFrame([(250500.0, 1), (1500000.0, 9), (999.4, None)], "x double, k long")
    got = df.select(money_text(F.col("x")).alias("m"), whole_dollar_text(F.col("x")).alias("w"),
                    short_money(F.col("x")).alias("s"), short_money(F.col("x"), False, "K").alias("s2"),
                    category_name(F.col("k")).alias("c")).collect()
    assert [r.m for r in got] == ["$250,500.00", "$1,500,000.00", "$999.40"]
    assert [r.w for r in got] == ["$250,500", "$1,500,000", "$999"]
    assert [r.s for r in got] == ["$250.5k", "$1.5M", "$0.9994k"]
    assert [r.s2 for r in got] == ["250.5K", "1.5M", "0.9994K"]
    assert [r.c for r in got] == ["Audio Devices", "Category 9", None]


def test_registry_round_trip(spark, tmp_path):
    reg = default_registry()
    assert reg["FactSales"].deletion_strategy == "DATE_RANGE" and reg["DimProduct"].category_column == "BrandName"
    reg["DimProduct"].columns[3]["is_hidden"] = True
    path = str(tmp_path / "registry.json")
    save_registry(reg, path)
    again = load_registry(path)
    assert again["DimProduct"].columns[3]["is_hidden"] is True
    empty = template(spark, again["FactSales"])
    assert empty.count() == 0 and empty.columns == again["FactSales"].column_names
    assert dict(empty.dtypes)["DateKey"] == "timestamp"
    shown = visible(template(spark, again["DimProduct"]), again["DimProduct"])
    assert "ProductDescription" not in shown.columns


def test_csv_latin1_and_optional(spark, tmp_path):
    # Made-up dimension export in ISO-8859-1 with accented names.
    (tmp_path / "dim_brand.csv").write_bytes("BrandKey,BrandName\n1,Société\n2,Ñandú\n".encode("iso-8859-1"))
    got = read_table(spark, str(tmp_path), "dim_brand", schema="BrandKey long, BrandName string",
                     encoding="ISO-8859-1").collect()
    assert [r.BrandName for r in got] == ["Société", "Ñandú"]
    assert read_optional(spark, str(tmp_path), "absent", "a long").count() == 0


def test_grids(spark):
    cells = spark.createDataFrame([("a", "q1", 1.0), ("b", "q2", 2.0)], "r string, c string, v double")
    dense = sorted(tuple(r) for r in dense_grid(cells, "r", "c", "v").collect())
    assert dense == [("a", "q1", 1.0), ("a", "q2", 0.0), ("b", "q1", 0.0), ("b", "q2", 2.0)]
    w = wide(cells, "r", "c", "v").collect()
    assert [tuple(r) for r in w] == [("a", 1.0, 0.0), ("b", 0.0, 2.0)]


def test_feature_columns(spark):
    df = spark.createDataFrame([(1, "x", 2.0, 3, dt.date(2008, 1, 1))],
                               "ProductKey long, ProductName string, UnitPrice_lag_7 double, month int, DateKey date")
    assert feature_columns(df) == ["UnitPrice_lag_7", "month"]
    assert len(feature_names()) == 21


def test_sale_days_with_white_space_and_strict_days(spark):
    from martlens.functions.dates import required_day, sale_time

    rows = spark.createDataFrame([("\t2008-01-02\n",), (" 1/3/2008 ",)], "DateKey string")
    assert [str(r[0])[:10] for r in rows.select(sale_time()).collect()] == ["2008-01-02", "2008-01-03"]
    good = spark.createDataFrame([("2008-01-02",), (None,)], "DateKey string")
    assert good.select(required_day()).collect()[1][0] is None
    with pytest.raises(Exception, match="not a day"):
        rows.select(required_day()).collect()


def test_failing_storage_is_not_an_absent_table(spark):
    from martlens.session import exists

    with pytest.raises(Exception):
        exists(spark, "unknownscheme://store/table.parquet")
