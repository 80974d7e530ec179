"""Hand-made rows for the semantic corner cases of the models.

All rows here are made up for the tests; ids are short codes, not real ids.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from bazaar.functions.columns import rounded_ratio, whole_days_between
from bazaar.plans import facts, intermediate, mart, staging
from bazaar.sources.raw import raw_schema


def raw(spark, table, rows):
    return spark.createDataFrame(rows, raw_schema(table))


def order(oid, status="delivered", bought="2017-05-15 10:00:00", delivered=None,
          estimate="2017-05-30 00:00:00", day="2017-05-15", cust=None):
    return (oid, cust or f"c-{oid}", status, bought, None, None, delivered, estimate, day)


def test_current_row_latest_landing_wins_and_repeats_count_once(spark):
    rows = [order("o1", "shipped", day="2017-05-15"), order("o1", "shipped", day="2017-05-15"),
            order("o1", "delivered", delivered="2017-05-20 10:00:00", day="2017-05-21")]
    out = staging.stage_orders(raw(spark, "raw_orders", rows)).collect()
    assert len(out) == 1 and out[0]["order_status"] == "delivered"


def test_blank_times_are_null_and_bad_text_fails(spark):
    ok = staging.stage_orders(raw(spark, "raw_orders", [order("o1", bought="")])).collect()
    assert ok[0]["order_purchase_timestamp"] is None
    date_only = staging.stage_orders(raw(spark, "raw_orders", [order("o2", bought="2017-05-15")]))
    assert date_only.collect()[0]["order_purchase_timestamp"] == dt.datetime(2017, 5, 15)
    with pytest.raises(PySparkException):
        staging.stage_orders(raw(spark, "raw_orders", [order("o3", bought="15/05/2017")])).collect()


@pytest.mark.parametrize("field,value", [("price", ""), ("order_item_id", "1.0"),
                                         ("price", "1.234"), ("price", "123456789.00")])
def test_strict_item_casts_fail(spark, field, value):
    row = {"order_id": "o1", "order_item_id": "1", "product_id": "p1", "seller_id": "s1",
           "shipping_limit_date": None, "price": "10.00", "freight_value": "1.00",
           "ingestion_date": "2017-05-15"}
    row[field] = value
    df = spark.createDataFrame([tuple(row.values())], raw_schema("raw_order_items"))
    with pytest.raises(PySparkException):
        staging.stage_order_items(df).collect()


def test_money_text_is_read_exactly(spark):
    df = raw(spark, "raw_order_items", [("o1", "1", "p", "s", None, "29.9", "120", "2017-05-15")])
    r = staging.stage_order_items(df).collect()[0]
    assert r["price"] == Decimal("29.90") and r["freight_value"] == Decimal("120.00")


def test_item_total_is_sum_of_sums(spark):
    items = raw(spark, "raw_order_items", [("o1", "1", "p1", "s1", None, "10.00", None, "d"),
                                           ("o1", "2", "p2", "s1", None, "5.00", "1.00", "d")])
    r = intermediate.summarise_items(staging.stage_order_items(items)).collect()[0]
    assert r["total_order_value"] == Decimal("16.00")
    assert (r["distinct_product_count"], r["distinct_seller_count"]) == (2, 1)


def test_main_payment_type_ties_and_nulls(spark):
    pays = raw(spark, "raw_order_payments", [
        ("o1", "2", "boleto", "1", "50.00", "d"), ("o1", "1", "voucher", "1", "50.00", "d"),
        ("o2", "1", "boleto", "1", None, "d"), ("o2", "2", "voucher", "1", None, "d")])
    out = {r["order_id"]: r["primary_payment_type"] for r in
           intermediate.summarise_payments(staging.stage_order_payments(pays)).collect()}
    assert out == {"o1": "voucher", "o2": None}


def test_newest_review_ties_to_smallest_id_and_undated_last(spark):
    revs = raw(spark, "raw_order_reviews", [
        ("r2", "o1", "4", None, None, "2017-06-01 00:00:00", None, "d"),
        ("r1", "o1", "5", None, None, "2017-06-01 00:00:00", None, "d"),
        ("r0", "o1", "1", None, None, None, None, "d")])
    r = intermediate.newest_reviews(staging.stage_order_reviews(revs)).collect()[0]
    assert r["review_id"] == "r1"


def fact_of(spark, orders, items=()):
    o = staging.stage_orders(raw(spark, "raw_orders", orders))
    i = staging.stage_order_items(raw(spark, "raw_order_items", list(items)))
    p = staging.stage_order_payments(raw(spark, "raw_order_payments", []))
    r = staging.stage_order_reviews(raw(spark, "raw_order_reviews", []))
    c = staging.stage_customers(raw(spark, "raw_customers", []))
    return facts.build_order_fact(o, intermediate.summarise_items(i),
                                  intermediate.summarise_payments(p),
                                  intermediate.newest_reviews(r), c)


def test_gmv_late_flag_and_days(spark):
    orders = [
        order("o1", status=None),
        order("o2", delivered="2017-05-30 00:00:00"),                    # at the estimate
        order("o3", delivered="2017-05-31 00:00:00", estimate=None),     # no estimate
        order("o4", bought="2017-05-15 23:00:00", delivered="2017-05-16 01:00:00"),
        order("o5", status="Canceled"),                                  # other spelling is live
        order("o6", delivered="2017-05-30 00:00:01"),
    ]
    items = [(o, "1", "p", "s", None, "10.00", "1.00", "d") for o in ("o1", "o2", "o5")]
    f = {r["order_id"]: r for r in fact_of(spark, orders, items).collect()}
    assert f["o1"]["gmv"] == 0 and f["o5"]["gmv"] == Decimal("11.00")
    assert f["o2"]["is_late_delivery"] is False and f["o3"]["is_late_delivery"] is False
    assert f["o6"]["is_late_delivery"] is True and f["o1"]["is_late_delivery"] is None
    assert f["o4"]["delivery_days"] == 0 and f["o4"]["item_count"] == 0


def test_whole_days_truncate_toward_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 5, 16, 1), dt.datetime(2017, 5, 15, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_days_between("a", "b")).first()[0] == -1


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(29, 20000), (1, 3), (0, 0), (-1, 8)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [Decimal("0.0015"), Decimal("0.3333"), None, Decimal("-0.1250")]
    big = spark.createDataFrame([(Decimal("1234499.60"), Decimal("10000000.00"))],
                                "n decimal(31,2), d decimal(31,2)")
    assert big.select(rounded_ratio("n", "d", input_scale=2)).first()[0] == Decimal("0.1234")


def test_growth_skips_missing_months_and_zero_previous(spark):
    rows = [("2017-01", Decimal("100.00"), 1, 0, 0), ("2017-03", Decimal("0.00"), 1, 0, 0),
            ("2017-04", Decimal("50.00"), 1, 0, 0)]
    roll = spark.createDataFrame(rows, "year_month string, gmv decimal(31,2), order_count long, "
                                       "canceled_orders long, late_orders long")
    g = {r["year_month"]: r for r in mart.with_growth(roll).collect()}
    assert g["2017-03"]["gmv_prev_month"] == Decimal("100.00")
    assert g["2017-03"]["gmv_mom_growth"] == Decimal("-1.0000")
    assert g["2017-04"]["gmv_mom_growth"] is None


def test_calendar_weekday_is_iso(spark):
    orders = [order("o1", bought="2017-05-14 10:00:00"), order("o2", bought="2017-05-16 10:00:00")]
    d = facts.build_dim_dates(staging.stage_orders(raw(spark, "raw_orders", orders)))
    rows = {r["date_day"]: r for r in d.collect()}
    assert len(rows) == 3 and rows[dt.date(2017, 5, 14)]["day_of_week"] == 7
    assert rows[dt.date(2017, 5, 14)]["date_key"] == 20170514


def test_no_orders_give_empty_calendar_and_report(spark):
    empty = staging.stage_orders(raw(spark, "raw_orders", []))
    assert facts.build_dim_dates(empty).count() == 0
    assert mart.monthly_report(fact_of(spark, [])).count() == 0
