"""Cleansing, key and report rules on small rows written for each case.

Expected values are literal, so a misreading shared by the Spark code and the
expected-result SQL would still be caught here.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.functions import capitalize_first, decode, month_diff, parse_yyyymmdd, standardize
from strata.operators.cleanse import (
    conform_keys,
    derive_validity,
    latest_per_key,
    null_future_dates,
    reconcile_amounts,
    split_composite_key,
)
from strata.operators.keys import resolve_by_priority
from strata.plans import explore, reports
from strata.plans.silver import COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER
from strata.plans.star import Star

AS_OF = date(2025, 7, 1)


def test_amount_repair_uses_raw_values_then_truncates(spark):
    cases = [
        # (sales, quantity, price) -> (sales out, price out)
        ((20.0, 2, 10.0), (20, 10)),
        ((None, 2, 10.0), (20, 10)),
        ((35.0, 2, -10.0), (20, 10)),
        ((20.0, 2, 0.0), (0, 0)),
        ((29.0, 3, None), (29, 9)),
        ((-20.0, 2, None), (20, -10)),
        ((20.0, 0, None), (20, None)),
        ((-20.0, None, 10.0), (20, 10)),
        ((None, 2, None), (None, None)),
        ((None, 2, 10.75), (21, 10)),
        ((20.0, -2, 10.0), (-20, 10)),
    ]
    df = spark.createDataFrame([(i, *c[0]) for i, c in enumerate(cases)], "i int, s double, q int, p double")
    out = {r.i: (r.s, r.p) for r in reconcile_amounts(df, "s", "q", "p").collect()}
    assert [out[i] for i in range(len(cases))] == [c[1] for c in cases]


def test_newest_row_per_key_and_null_dates_lose(spark):
    df = spark.createDataFrame(
        [(1, date(2020, 1, 1), "a"), (1, date(2021, 1, 1), "b"), (1, None, "c"), (2, None, "d"), (2, None, "c")],
        "id int, d date, v string",
    )
    out = latest_per_key(df, ["id"], [F.col("d").desc_nulls_last(), F.col("v").asc_nulls_first()])
    assert sorted((r.id, r.v) for r in out.collect()) == [(1, "b"), (2, "c")]


def test_capitalize_first_character_only(spark):
    df = spark.createDataFrame([(" mARY aNN ",), (" ",), (None,), ("élan",)], "v string")
    assert [r[0] for r in df.select(capitalize_first("v")).collect()] == ["Mary ann", "n/a", "n/a", "Élan"]


def test_gender_codes_differ_between_systems(spark):
    df = spark.createDataFrame([("f ",), ("Female",), (" m",), ("U",), (None,)], "g string")
    crm = [r[0] for r in df.select(decode("g", CRM_GENDER)).collect()]
    erp = [r[0] for r in df.select(decode("g", ERP_GENDER)).collect()]
    assert crm == ["Female", "n/a", "Male", "n/a", "n/a"]
    assert erp == ["Female", "Female", "Male", "n/a", "n/a"]


def test_country_aliases_keep_other_values_trimmed(spark):
    df = spark.createDataFrame([(" us ",), (" france ",), (" ",), (None,), ("DE",), ("Côte d'Ivoire",)], "c string")
    assert [r[0] for r in df.select(standardize("c", COUNTRY_ALIASES)).collect()] == [
        "United States", "france", "n/a", "n/a", "Germany", "Côte d'Ivoire"]


def test_split_and_conform_keys(spark):
    df = spark.createDataFrame([("AB-CD-EF-1234", "NASAW00012345", "AW-00012345", "AB_CD")], "k string, d string, l string, c string")
    df = split_composite_key(df, "k", {"cat": (1, 5), "k": (7, None)})
    df = conform_keys(df, "d", keep_last=10)
    df = conform_keys(df, "l", replace=("-", ""))
    df = conform_keys(df, "c", replace=("_", "-"))
    r = df.first()
    assert (r.cat, r.k, r.d, r.l, r.c) == ("AB-CD", "EF-1234", "AW00012345", "AW00012345", "AB-CD")


def test_validity_end_is_day_before_next_start(spark):
    df = spark.createDataFrame(
        [(1, "K", date(2019, 3, 1)), (2, "K", date(2020, 3, 1)), (3, "J", date(2020, 1, 1))], "id int, k string, s date")
    out = {r.id: r.e for r in derive_validity(df, ["k"], "s", "e", ties=["id"]).collect()}
    assert out == {1: date(2020, 2, 29), 2: None, 3: None}


def test_integer_dates(spark):
    df = spark.createDataFrame([(20101229,), (0,), (2010123,), (20100230,), (20101340,), (None,)], "v int")
    assert [r[0] for r in df.select(parse_yyyymmdd("v")).collect()] == [date(2010, 12, 29), None, None, None, None, None]


def test_future_dates_become_null(spark):
    df = spark.createDataFrame([(AS_OF,), (date(2025, 7, 2),), (date(1900, 1, 1),)], "d date")
    assert [r[0] for r in null_future_dates(df, ["d"], AS_OF).collect()] == [AS_OF, None, date(1900, 1, 1)]


def test_source_priority(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(resolve_by_priority([F.col("a"), F.col("b")])).collect()] == ["Male", "Female", "n/a"]


def test_month_boundaries(spark):
    df = spark.createDataFrame([(date(2024, 1, 31), date(2024, 2, 1)), (date(2024, 1, 1), date(2024, 1, 31))], "a date, b date")
    assert [r[0] for r in df.select(month_diff("a", "b")).collect()] == [1, 0]


def _star(spark, products=None, fact=None, customers=None):
    empty_c = "customer_key bigint, customer_id bigint, customer_number string, first_name string, last_name string, " \
              "country string, marital_status string, gender string, birthdate date, create_date date"
    empty_p = "product_key bigint, product_id bigint, product_number string, product_name string, category_id string, " \
              "category string, subcategory string, maintenance string, cost int, product_line string, start_date date"
    empty_f = "order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date, " \
              "due_date date, sales_amount int, quantity int, price int"
    return Star(spark.createDataFrame(customers or [], empty_c), spark.createDataFrame(products or [], empty_p),
                spark.createDataFrame(fact or [], empty_f))


def _product(key, name, cost, category="C"):
    return (key, key, f"N{key}", name, "C-C", category, "S", "No", cost, "Road", date(2020, 7, 1))


def _line(order, product_key, customer_key, day, sales, qty=1):
    return (order, product_key, customer_key, day, day, day, sales, qty, sales)


def test_truncated_average_cost(spark):
    star = _star(spark, products=[_product(1, "a", 1), _product(2, "b", 2)])
    assert [tuple(r) for r in explore.avg_cost_by_category(star).collect()] == [("C", 1)]


def test_ranks_share_ties_and_may_exceed_n(spark):
    totals = [9, 8, 7, 6, 5, 5, 4]
    products = [_product(i + 1, f"p{i}", 10) for i in range(len(totals))]
    fact = [_line(f"SO{i}", i + 1, None, date(2024, 1, 1), t) for i, t in enumerate(totals)]
    out = explore.ranked_products(_star(spark, products, fact))
    assert [(r.total_sales, r.ranking_products) for r in out.collect()] == [(9, 1), (8, 2), (7, 3), (6, 4), (5, 5), (5, 5)]


def test_null_total_ranks_last(spark):
    products = [_product(1, "a", 10), _product(2, "b", 10)]
    fact = [_line("SO1", 1, None, date(2024, 1, 1), 3), _line("SO2", 2, None, date(2024, 1, 1), None)]
    out = explore.ranked_products(_star(spark, products, fact))
    assert sorted((r.product_name, r.total_sales, r.ranking_products) for r in out.collect()) == [("a", 3, 1), ("b", None, 2)]


def test_age_band_and_segments(spark):
    df = spark.createDataFrame(
        [(date(1982, 12, 31), 11, 9999), (None, 12, 5000), (date(2010, 1, 1), 12, 5001), (date(1960, 1, 1), 12, None)],
        "b date, life int, sales bigint")
    age, band = reports.age_groups(F.col("b"), date(2002, 1, 1))
    rows = df.select(age, band, reports.spending_segment(F.col("life"), F.col("sales"))).collect()
    assert [tuple(r) for r in rows] == [(20, "20-29", "New"), (None, "n/a", "Regular"), (-8, "Under 20", "VIP"), (42, "40-49", "VIP")]


def test_performance_tiers(spark):
    df = spark.createDataFrame([(19999,), (20000,), (49999,), (50000,), (None,)], "s bigint")
    assert [r[0] for r in df.select(reports.performance_tier(F.col("s"))).collect()] == ["Low", "Mid", "Mid", "High", "High"]


def test_product_report_mean_of_line_ratios(spark):
    products = [_product(1, "a", 5)]
    fact = [
        _line("SO1", 1, 1, date(2024, 1, 31), 10, 1),
        _line("SO2", 1, 1, date(2024, 2, 1), 60, 3),
        _line("SO3", 1, 2, date(2024, 2, 1), 5, 0),
    ]
    r = reports.report_products(_star(spark, products, fact), AS_OF).first()
    assert (r.avg_sale_per_unit, r.month_lifespan, r.total_orders, r.total_customers) == (15.0, 1, 3, 2)
    assert (r.avg_monthly_revenue, r.product_performance, r.month_recency) == (75.0, "Low", 17)


def test_customer_report_orphan_row(spark):
    # A made-up customer for the test.
    customers = [(1, 11000, "AW00011000", "Ana", "Lee", "France", "Single", "Female", date(1990, 5, 5), date(2020, 1, 1))]
    fact = [
        _line("SO1", 1, 1, date(2024, 1, 15), 100),
        _line("SO2", 1, None, date(2024, 1, 15), 7),
        _line("SO3", 1, None, None, 9),
    ]
    out = {r.customer_key: r for r in reports.report_customers(_star(spark, fact=fact, customers=customers), AS_OF).collect()}
    assert set(out) == {1, None}
    assert (out[None].customer_name, out[None].age, out[None].total_sales, out[None].avg_monthly_spend) == (" ", None, 7, 7.0)
    assert (out[1].customer_name, out[1].age, out[1].age_group, out[1].segment_spending) == ("Ana Lee", 35, "30-39", "New")


@pytest.mark.parametrize("span,expected", [("rows", [5, 3]), ("max", [3])])
def test_sequence_gaps(spark, span, expected):
    from strata.operators.profile import sequence_gaps
    df = spark.createDataFrame([(1,), (2,), (2,), (4,), (None,)], "id bigint")
    assert [r[0] for r in sequence_gaps(df, "id", span).collect()] == expected


def test_validity_dates_when_one_key_spans_many_partitions(spark):
    from pyspark.sql import Window
    # One key holds a third of the versions; start dates repeat, so ties decide.
    df = spark.range(0, 3000, numPartitions=7).select(
        F.col("id").alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.date_add(F.lit(date(2000, 1, 1)), (F.col("id") % 400).cast("int"))).alias("s"),
        F.lit(None).cast("date").alias("e"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = derive_validity(df.repartition(5), ["k"], "s", "e", ties=["id"])
        w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first())
        want = df.withColumn("e", F.when(F.col("s").isNotNull(), F.date_sub(F.lead("s").over(w), 1)))
        assert got.columns == df.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_preview_all_rows_with_total(spark):
    from strata.operators.profile import preview_with_total
    df = spark.createDataFrame([(3,), (1,), (None,), (2,)], "v int")
    rows = preview_with_total(df, None, [F.col("v").asc_nulls_first()]).collect()
    assert [tuple(r) for r in rows] == [(None, 4), (1, 4), (2, 4), (3, 4)]
    assert [tuple(r) for r in preview_with_total(df, 2, [F.col("v").desc()]).collect()] == [(3, 4), (2, 4)]
