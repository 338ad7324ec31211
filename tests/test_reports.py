"""Reports against their expected-result SQL on the small tables and on the odd tables."""

from __future__ import annotations

import pytest

from result_checks import assert_matches_sql, tables_dir
from martlens.plans import reports as P

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_combine_sales(spark, duck_factory, folder):
    d = tables_dir(folder)
    assert_matches_sql(P.combine_sales_job(spark, d), duck_factory(d), P.COMBINED_SALES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_sale_dates(spark, duck_factory, folder):
    d = tables_dir(folder)
    assert_matches_sql(P.parse_sale_dates_job(spark, d), duck_factory(d), P.SALE_DATE_READINGS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("start,end", [("2008-01-01", "2008-12-31"), (None, None), ("2009-06-01", None)])
def test_summary_stats(spark, duck_factory, folder, start, end):
    d = tables_dir(folder)
    assert_matches_sql(P.summary_stats_job(spark, d, start, end), duck_factory(d), P.summary_stats_sql(start, end))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("start,end", [("2007-01-01", "2009-12-31"), (None, "2008-06-30")])
def test_sales_by_location(spark, duck_factory, folder, start, end):
    d = tables_dir(folder)
    con = duck_factory(d)
    assert_matches_sql(P.sales_by_location_job(spark, d, start, end), con, P.sales_by_location_sql(start, end))
    assert_matches_sql(P.sales_by_location_dense_job(spark, d, start, end), con,
                       P.sales_by_location_dense_sql(start, end))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_by_location_year(spark, duck_factory, folder):
    d = tables_dir(folder)
    assert_matches_sql(P.sales_by_location_year_job(spark, d, 2008), duck_factory(d), P.sales_by_location_year_sql(2008))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("start,end", [("2008-01-01", "2008-12-31"), (None, None)])
def test_segments(spark, duck_factory, folder, start, end):
    d = tables_dir(folder)
    con = duck_factory(d)
    assert_matches_sql(P.customer_segments_job(spark, d, start, end), con, P.customer_segments_sql(start, end))
    assert_matches_sql(P.segment_share_job(spark, d, start, end), con, P.segment_share_sql(start, end))


@pytest.mark.parametrize("folder", FOLDERS)
def test_trending_products(spark, duck_factory, folder):
    d = tables_dir(folder)
    assert_matches_sql(P.trending_products_job(spark, d), duck_factory(d), P.trending_products_sql())


@pytest.mark.parametrize("folder", FOLDERS)
def test_promotion_impact(spark, duck_factory, folder):
    d = tables_dir(folder)
    assert_matches_sql(P.promotion_impact_job(spark, d), duck_factory(d), P.promotion_impact_sql())


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_kpis_and_leaderboard(spark, duck_factory, folder):
    d = tables_dir(folder)
    con = duck_factory(d)
    assert_matches_sql(P.monthly_sales_kpis_job(spark, d), con, P.MONTHLY_SALES_KPIS_SQL)
    assert_matches_sql(P.store_leaderboard_job(spark, d), con, P.store_leaderboard_sql())


def test_missing_segments_table_gives_na(spark, tmp_path):
    # A folder with the fact tables only: the segments table is absent.
    src = tables_dir("sf0.001")
    for name in ("fact_store_sales", "fact_online_sales"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    row = P.summary_stats_job(spark, str(tmp_path)).collect()[0]
    assert row.top_segment == "N/A"


def test_wide_forms(spark):
    from martlens.operators import reports as R
    from martlens.operators.sales import combine_sales
    d = tables_dir("sf0.001")
    read = lambda t: spark.read.parquet(f"{d}/{t}.parquet")
    long = P.sales_by_location_dense_job(spark, d).collect()
    w = R.sales_by_location_wide(read("fact_online_sales"), read("dim_customer"), read("dim_geography"),
                                 "2007-01-01", "2009-12-31")
    assert w.count() == len({r.country for r in long})
    assert sorted(w.columns[1:]) == w.columns[1:] and len(w.columns) - 1 == len({r.quarter for r in long})
    combined = combine_sales(read("fact_store_sales"), read("fact_online_sales"))
    pw = R.promotion_impact_wide(combined, read("dim_promotion"), read("dim_product"),
                                 read("dim_product_subcategory"), "2009-01-01", "2009-12-31")
    assert pw.count() == P.promotion_impact_job(spark, d).select("promotion").distinct().count()


@pytest.mark.parametrize("year", [2008, "all"])
def test_year_dashboard(spark, year):
    d = tables_dir("sf0.001")
    index = {r.report: r for r in P.year_dashboard_job(spark, d, year).collect()}
    assert set(index) == {"summary", "location", "segments", "segment_share", "trending", "promotion"}
    for r in index.values():
        assert spark.table(r.table).count() == r.rows
    assert index["summary"].rows == 1
    if year == 2008:
        quarters = {q.quarter for q in spark.table(index["location"].table).collect()}
        assert quarters and all(q.startswith("2008") for q in quarters)


def test_top_country_without_sale_times_keeps_its_zeros(spark):
    from martlens.operators.reports import sales_by_location, sales_by_location_year

    online = spark.createDataFrame([(1, "2008-02-01", 5.0), (2, "N/A", 50.0), (3, "2008-12-31 13:00:00", 5.0)],
                                   "CustomerKey long, DateKey string, SalesAmount double")
    customers = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "CustomerKey long, GeographyKey long")
    places = spark.createDataFrame([(1, "Chile"), (2, "Peru"), (3, "Cuba")], "GeographyKey long, RegionCountryName string")
    year = sales_by_location_year(online, customers, places, 2008, k=2)
    # Chile and Cuba tie for second place; the first name in the alphabet wins.
    assert sorted(map(tuple, year.collect())) == [("Chile", "2008Q1", 5.0), ("Peru", "2008Q1", 0.0)]
    long = sales_by_location(online, customers, places, "2008-01-01", "2008-12-31")
    assert sorted(map(tuple, long.collect())) == [("Chile", "2008Q1", 5.0)]  # 13:00 on the last day is past the range


def test_equal_segments_rank_by_name(spark):
    from martlens.operators.reports import customer_segments, segment_share, summary_stats

    segments = spark.createDataFrame([(1, "Loyal"), (2, "Casual"), (3, "Loyal"), (4, "Casual"), (5, "New"), (6, None)],
                                     "CustomerKey long, Segment string")
    online = spark.createDataFrame([(1, "2008-12-31", 5.0), (2, "2008-01-01", 7.0), (2, "2008-01-02", 1.0),
                                    (3, "2008-12-31 13:00:00", 9.0), (None, "2008-03-01", 2.0)],
                                   "CustomerKey long, DateKey string, SalesAmount double")
    every = customer_segments(segments, online)
    assert sorted(map(tuple, every.collect())) == [("Casual", 2, 1), ("Loyal", 2, 2), ("New", 1, 3)]
    active = customer_segments(segments, online, "2008-01-01", "2008-12-31")
    assert sorted(map(tuple, active.collect())) == [("Casual", 1, 1), ("Loyal", 1, 2)]
    assert sorted(map(tuple, segment_share(every).collect())) == [("Casual", 2, 40.0, 40), ("Loyal", 2, 40.0, 40), ("New", 1, 20.0, 20)]
    row = summary_stats(online.selectExpr("*", "'online' AS channel"), segments, "2008-01-01", "2008-12-31").first()
    assert (row.total_revenue, row.total_customers, row.top_segment) == (15.0, 2, "Casual")


def test_promotions_of_an_unnamed_category(spark):
    from martlens.functions.text import category_name
    from martlens.operators.reports import promotion_impact
    from pyspark.sql import functions as F

    sales = spark.createDataFrame([(1, 1, 5.0, "2009-01-01"), (2, 2, 7.0, "2009-01-01"), (2, 3, 9.0, "2009-01-01")],
                                  "PromotionKey long, ProductKey long, SalesAmount double, DateKey string")
    promotions = spark.createDataFrame([(1, "Spring"), (2, "Autumn")], "PromotionKey long, PromotionName string")
    products = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "ProductKey long, ProductSubcategoryKey long")
    kinds = spark.createDataFrame([(10, 1), (20, 9)], "ProductSubcategoryKey long, ProductCategoryKey long")
    got = {(r.promotion, r.category_key): r.revenue for r in promotion_impact(sales, promotions, products, kinds).collect()}
    assert got == {("Spring", 1): 5.0, ("Spring", 9): 0.0, ("Autumn", 1): 0.0, ("Autumn", 9): 7.0}
    assert spark.range(1).select(category_name(F.lit(9))).first()[0] == "Category 9"


def test_months_count_both_channels(spark):
    from martlens.operators.reports import monthly_sales_kpis

    store = spark.createDataFrame([(1, 10.0, 4.0, "2008-01-05"), (1, 10.0, 4.0, "2008-01-05"), (2, None, 1.0, "2008-03-01")],
                                  "SalesKey long, SalesAmount double, TotalCost double, DateKey string")
    online = spark.createDataFrame([("a", 20.0, 2.0, "2008-01-31"), ("b", 80.0, 40.0, "2008-02-01"), ("c", 1.0, 1.0, "N/A")],
                                   "SalesOrderNumber string, SalesAmount double, TotalCost double, DateKey string")
    got = [(r.month.month, r.total_sales, r.total_cost, r.transactions, r.avg_order_value, r.sales_mom)
           for r in monthly_sales_kpis(store, online).orderBy("month").collect()]
    assert got == [(1, 40.0, 10.0, 2, 20.0, None), (2, 80.0, 40.0, 1, 80.0, 1.0), (3, 0.0, 1.0, 1, 0.0, -1.0)]
