"""Reports for finance, operations and customer care: restated months, backlog, late causes, complaints."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bazaar.functions.columns import is_live, late_delivery_flag, strict_money, strict_timestamp, year_month
from bazaar.operators.dedup import current_rows
from bazaar.plans.facts import build_dim_dates
from bazaar.plans.lake import Lake
from bazaar.sources.raw import INGESTION_DATE

# A word: a letter, then letters and combining marks.
WORD = r"\p{L}[\p{L}\p{M}]*"


# restated months ------------------------------------------------------------------

def _versions(raw: DataFrame, keys: list[str]) -> DataFrame:
    """The current row of every key at each month end for which a new one was landed."""
    dated = raw.withColumn("report_date", F.last_day(F.col(INGESTION_DATE).cast("date")))
    return current_rows(dated, [*keys, "report_date"])


def restated_months(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """GMV and orders of every purchase month as known at each month end, with the change since the last.

    Nothing is rebuilt per report date.  Each landed version of an order or item is
    booked once, as what it adds to and takes from the months it touches; a
    month's report is the running total of its bookings.
    """
    items = _versions(raw_items, ["order_id", "order_item_id"]).select(
        "order_id", "order_item_id", "report_date", strict_money("price").alias("price"),
        strict_money("freight_value").alias("freight"))
    line = Window.partitionBy("order_id", "order_item_id").orderBy("report_date")
    parts = []
    for c in ("price", "freight"):       # a sum without any value is null, so values are counted too
        value, known = F.coalesce(F.col(c), F.lit(0).cast("decimal(10,2)")), F.col(c).isNotNull().cast("int")
        parts += [(value - F.coalesce(F.lag(value).over(line), F.lit(0).cast("decimal(10,2)"))).alias(c),
                  (known - F.coalesce(F.lag(known).over(line), F.lit(0))).alias(f"{c}_known")]
    names = ["price", "price_known", "freight", "freight_known"]
    item_changes = (items.select("order_id", "report_date", *parts).groupBy("order_id", "report_date")
                    .agg(*[F.sum(c).alias(c) for c in names]))

    orders = _versions(raw_orders, ["order_id"]).select(
        "order_id", "report_date",
        F.struct(year_month(strict_timestamp("order_purchase_timestamp")).alias("year_month"),
                 is_live("order_status").alias("live")).alias("order"))
    so_far = Window.partitionBy("order_id").orderBy("report_date")
    value = F.when(F.col("order.live") & (F.col("price_known") > 0) & (F.col("freight_known") > 0),
                   (F.col("price") + F.col("freight")).cast("decimal(21,2)")).otherwise(F.lit(0).cast("decimal(21,2)"))
    states = (orders.join(item_changes, ["order_id", "report_date"], "full")
              .select("order_id", "report_date", F.last("order", ignorenulls=True).over(so_far).alias("order"),
                      *[F.sum(c).over(so_far).alias(c) for c in names])
              .where("order is not null")
              .select("order_id", "report_date", F.struct(F.col("order.year_month"), value.alias("gmv")).alias("now"))
              .withColumn("before", F.lag("now").over(so_far)))
    booked = states.select("report_date", F.inline(F.expr("""filter(array(
        struct(now.year_month as year_month, now.gmv as gmv, 1 as orders),
        struct(before.year_month as year_month, -before.gmv as gmv, if(before is null, 0, -1) as orders)),
        b -> b.orders <> 0)""")))

    dates = (raw_orders.select(INGESTION_DATE).union(raw_items.select(INGESTION_DATE))
             .select(F.array_sort(F.collect_set(F.last_day(F.col(INGESTION_DATE).cast("date"))))).scalar())
    month = Window.partitionBy("year_month").orderBy("report_date")
    totals = (booked.groupBy("year_month", "report_date").agg(F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders"))
              .select("year_month", "report_date", F.sum("gmv").over(month).cast("decimal(31,2)").alias("gmv"),
                      F.sum("orders").over(month).alias("order_count"), F.lead("report_date").over(month).alias("until")))
    reports = (totals.withColumn("dates", dates)
               .select("year_month", "gmv", "order_count", F.posexplode("dates").alias("nth", "at"), "report_date", "until")
               .where("at >= report_date and (until is null or at < until) and order_count > 0"))
    listed = Window.partitionBy("year_month").orderBy("nth")
    change = F.when(F.lag("nth").over(listed) == F.col("nth") - 1, F.col("gmv") - F.lag("gmv").over(listed))
    return reports.select("year_month", F.col("at").alias("report_date"), "gmv", "order_count",
                          change.cast("decimal(32,2)").alias("gmv_change"))


def gmv_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's GMV changed after it was first reported, at every month end with landings."""
    lake = Lake(spark, source_dir)
    return restated_months(lake.raw("raw_orders"), lake.raw("raw_order_items"))


# backlog --------------------------------------------------------------------------

def open_orders(stg_orders: DataFrame) -> DataFrame:
    """Orders under way, and those past their promised date, at the end of every calendar day.

    An order adds one on the day it opens and takes one away on the day of its delivery; the
    running total over the calendar is the backlog.  Dead orders, and delivered ones without a
    delivery time, are left out.
    """
    day = {name: F.to_date(f"order_{name}") for name in
           ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date")}
    spans = (stg_orders.where(is_live("order_status") & F.col("order_purchase_timestamp").isNotNull())
             .where("order_status <> 'delivered' or order_delivered_customer_date is not null")
             .select(day["purchase_timestamp"].alias("opened"), day["delivered_customer_date"].alias("closed"),
                     day["estimated_delivery_date"].alias("promised"))
             .withColumn("overdue", F.expr("if(promised is null, null, greatest(opened, promised))")))
    steps = (spans.select(F.inline(F.expr("""array(
                struct(opened as date_day, if(closed <= opened, 0, 1) as open, 0 as late),
                struct(closed as date_day, if(closed <= opened, 0, -1) as open, 0 as late),
                struct(overdue as date_day, 0 as open, if(closed <= overdue, 0, 1) as late),
                struct(closed as date_day, 0 as open, if(overdue is null or closed <= overdue, 0, -1) as late))""")))
             .where("date_day is not null").groupBy("date_day").agg(F.sum("open").alias("open"), F.sum("late").alias("late")))
    so_far = Window.orderBy("date_day")              # one row per calendar day
    return (build_dim_dates(stg_orders).select("date_day").join(steps, "date_day", "left")
            .select("date_day", F.coalesce(F.sum("open").over(so_far), F.lit(0)).alias("open_orders"),
                    F.coalesce(F.sum("late").over(so_far), F.lit(0)).alias("overdue_orders")))


def open_orders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders still under way and overdue orders for every day of the calendar."""
    return open_orders(Lake(spark, source_dir).stg_orders)


# late deliveries ------------------------------------------------------------------

def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late orders per purchase month and cause, with their average delay in days.

    The seller is the cause if the carrier got the order after the earliest shipping
    limit of its items, the carrier if not; without either time the cause is unknown.
    """
    lake = Lake(spark, source_dir)
    delivered, promised = "order_delivered_customer_date", "order_estimated_delivery_date"
    limits = lake.stg_order_items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("limit"))
    late = lake.stg_orders.where(late_delivery_flag(delivered, promised)).join(limits, "order_id", "left")
    handed_over = F.col("order_delivered_carrier_date")
    cause = (F.when(handed_over > F.col("limit"), "seller").when(handed_over <= F.col("limit"), "carrier")
             .otherwise("unknown"))
    return (late.groupBy(year_month("order_purchase_timestamp").alias("year_month"), cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("late_orders"),
                 (F.avg(F.timestamp_diff("SECOND", F.col(promised), F.col(delivered))) / 86400).alias("avg_days_late")))


# complaints -----------------------------------------------------------------------

@F.pandas_udf(StringType())
def composed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Texts in Unicode's composed form, in which an accented letter is written one way only."""
    for text in texts:
        yield text.str.normalize("NFC")


def complaint_words(stg_reviews: DataFrame) -> DataFrame:
    """Per word: bad (score 1 or 2) and good (4 or 5) reviews that hold it, and its lift towards bad ones."""
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    reviews = (stg_reviews.where("review_score in (1, 2, 4, 5)")
               .select((F.col("review_score") <= 2).alias("bad"), composed(text).alias("text"))
               .select("bad", F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("words"))
               .where(F.size("words") > 0))
    share = reviews.select(F.avg(F.col("bad").cast("int"))).scalar()
    return (reviews.select("bad", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
            .withColumn("lift", F.try_divide(F.col("bad_reviews") / (F.col("bad_reviews") + F.col("good_reviews")), share)))


def review_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of all reviews with how much more common each is in bad ones."""
    return complaint_words(Lake(spark, source_dir).stg_order_reviews)
