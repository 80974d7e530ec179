"""The daily refresh of a lasting warehouse: land a day, then bring every stored table up to date.

A warehouse is one folder, and runs share nothing else:

* ``raw/<table>/ingestion_date=<d>/``: the rows landed on each day;
* ``staged/<table>``: the typed current row of every key, split by landing month;
* ``curated/<table>``: facts, dimensions, customer history and monthly report.

One run for day ``d``

1. lands the rows that arrived on ``d``, and the catalogue if there is none yet;
2. puts the day's typed rows in the place of the staged rows with the same keys;
3. advances the customer history (as of ``d`` + 1 day) and the current customer dimension;
4. builds both facts, or merges into them the orders of the last three days;
5. replaces the changed dimensions and the monthly report.

No run reads the whole raw zone again.  All data tests run.  By default a table whose
inputs failed a test is left as it was, so a bad day never reaches the report.  Each
finished day leaves a marker; a range restarts from the first unfinished
day, and a stopped or finished day can be run again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.few_keys import join_keys, rows_with_keys
from bazaar.operators.partitioned import MONTH_COL
from bazaar.operators.quality import Check, run_checks
from bazaar.operators.scd2 import current_versions, snapshot_changes, snapshot_run
from bazaar.operators.store import TableStore
from bazaar.plans import quality, staging
from bazaar.plans.customers import representatives
from bazaar.plans.incremental import ITEM_KEYS, ORDER_KEYS, TS, lookback_bound, recent_orders
from bazaar.session import configure, run_folder
from bazaar.sources import files
from bazaar.sources.landing import add_partitions, register_raw_tables, write_partitions
from bazaar.sources.raw import (CATALOGUE_DATE, CATALOGUE_TABLES, DAILY_TABLES, INGESTION_DATE, SEED_TABLE, raw_schema,
                                read_raw, read_seed)

BY_LANDING = ("landed_month", f"left({INGESTION_DATE}, 7)")
# Closed versions lie apart from open ones, by the day that closed them, and are not rewritten.
BY_VERSION = ("version_folder", "coalesce(date_format(valid_to, 'yyyy-MM-dd'), "
                                "concat('open-', date_format(valid_from, 'yyyy-MM')))")
OPEN_VERSIONS = "version_folder like 'open-%'"
BY_PURCHASE = (MONTH_COL, "date_format(order_purchase_timestamp, 'yyyy-MM')")

# Staged tables that grow every day: raw table, how it is staged, keys.
GROWING: dict[str, tuple[str, Callable, list[str]]] = {
    "stg_orders": ("raw_orders", staging.stage_orders, ["order_id"]),
    "stg_order_items": ("raw_order_items", staging.stage_order_items, ["order_id", "order_item_id"]),
    "stg_order_payments": ("raw_order_payments", staging.stage_order_payments, ["order_id", "payment_sequential"]),
    "stg_order_reviews": ("raw_order_reviews", staging.stage_order_reviews, ["review_id", "order_id"]),
    "stg_customers": ("raw_customers", staging.stage_customers, ["customer_id"]),
}
FACTS = {"fct_orders": ORDER_KEYS, "fct_order_items": ITEM_KEYS}


class Warehouse:
    """One warehouse folder and the source that new rows are landed from."""

    def __init__(self, spark: SparkSession, root: str, source_dir: str):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self.raw = os.path.join(root, "raw")
        self.staged = TableStore(spark, os.path.join(root, "staged"))
        self.curated = TableStore(spark, os.path.join(root, "curated"))
        self.markers = os.path.join(root, "_days")
        self.database = f"raw_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}"
        self.registered: set[str] = set()
        self.kept: list[DataFrame] = []
        self.history_complete = False      # whether the history is known to cover every staged customer

    def keep(self, rows: DataFrame) -> DataFrame:
        """Compute few rows once for the rest of the day's run."""
        self.kept.append(rows.persist())
        return rows

    def table(self, name: str) -> str | None:
        """Folder of a curated table's current version."""
        return self.curated.path(name)

    def read(self, name: str) -> DataFrame:
        """A staged or curated table."""
        if name.startswith("stg_"):
            return self.staged.read(name).drop(INGESTION_DATE)
        return self.curated.read(name)

    def days_done(self) -> list[str]:
        return [m.removeprefix("day=") for m in files.list_dirs(self.spark, self.markers)]

    def mark_done(self, day: str) -> None:
        files.make_dir(self.spark, os.path.join(self.markers, f"day={day}"))


def _side_by_side(tasks: Iterable[Callable]) -> list:
    """Results of independent tasks, whose small Spark jobs share the cluster."""
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=8) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


# landing and staging ------------------------------------------------------------

def land_arrivals(wh: Warehouse, day: str) -> set[str]:
    """Land the source rows that arrived on ``day`` and make them visible by name; returns the tables with rows.

    A warehouse without a catalogue also gets that, whole.
    """
    dates = dict.fromkeys(DAILY_TABLES, day)
    if wh.staged.path("stg_products") is None:
        dates |= dict.fromkeys(CATALOGUE_TABLES, CATALOGUE_DATE)

    def land(table: str) -> str | None:
        rows = read_raw(wh.spark, wh.source_dir, table).where(F.col(INGESTION_DATE) == dates[table])
        write_partitions(rows, os.path.join(wh.raw, table))
        return table if files.exists(wh.spark, landed_path(wh, table, dates[table])) else None

    landed = {t for t in _side_by_side([lambda t=t: land(t) for t in dates]) if t}
    if not landed <= wh.registered:
        register_raw_tables(wh.spark, wh.raw, wh.database)
        wh.registered |= landed
    for table in landed:
        add_partitions(wh.spark, f"{wh.database}.{table}", [dates[table]])
    return landed


def landed_path(wh: Warehouse, table: str, day: str) -> str:
    return os.path.join(wh.raw, table, f"{INGESTION_DATE}={day}")


def landed_rows(wh: Warehouse, table: str, day: str) -> DataFrame:
    """One landed day, read from its own folder without listing the others."""
    return (wh.spark.read.schema(raw_schema(table, with_ingestion_date=False)).parquet(landed_path(wh, table, day))
            .withColumn(INGESTION_DATE, F.lit(day)))


def stage_day(wh: Warehouse, landed: set[str], day: str, only_add: bool = False) -> None:
    """Let the day's rows replace the staged rows with the same keys, unless those landed later.

    With ``only_add`` they are kept beside the staged tables, which a later day brings up to date.
    """
    is_newest = all(done <= day for done in wh.days_done())

    def merge(name: str) -> None:
        raw_table, stage, keys = GROWING[name]
        rows = stage(landed_rows(wh, raw_table, day), INGESTION_DATE)
        if wh.staged.path(name) is None:
            wh.staged.replace(name, rows, BY_LANDING)
            return
        if not is_newest:
            later = wh.staged.read(name).where(F.col(INGESTION_DATE) > day).select(*keys)
            rows = rows.join(later, keys, "left_anti")
        if only_add:
            wh.staged.add(name, rows, keys)
        else:
            wh.staged.merge(name, rows, keys, costly=False)

    def empty(name: str) -> None:
        raw_table, stage, _ = GROWING[name]
        wh.staged.replace(name, stage(wh.spark.createDataFrame([], raw_schema(raw_table)), INGESTION_DATE), BY_LANDING)

    _side_by_side([lambda n=n: merge(n) for n in GROWING if GROWING[n][0] in landed]
                  + [lambda n=n: empty(n) for n in GROWING if GROWING[n][0] not in landed and wh.staged.path(n) is None]
                  + [lambda: stage_catalogue(wh, lambda t: landed_rows(wh, t, CATALOGUE_DATE))]
                  * ("raw_products" in landed or "raw_sellers" in landed))
    if not only_add:
        _side_by_side(lambda n=n: wh.staged.settle(n) for n in GROWING)


def stage_catalogue(wh: Warehouse, raw: Callable[[str], DataFrame]) -> None:
    """Stage products and sellers whole, with the category translations of the source."""
    seed = read_seed(wh.spark, wh.source_dir)
    wh.staged.replace(SEED_TABLE, seed)
    wh.staged.replace("stg_products", staging.stage_products(raw("raw_products"), seed))
    wh.staged.replace("stg_sellers", staging.stage_sellers(raw("raw_sellers")))


def build_initial(wh: Warehouse, before: str) -> None:
    """Fill an empty warehouse with everything that landed in the source before day ``before``."""
    if wh.table("mart_monthly_gmv"):
        return

    def early(table: str) -> DataFrame:
        return read_raw(wh.spark, wh.source_dir, table).where(F.col(INGESTION_DATE) < before)

    _side_by_side([lambda: stage_catalogue(wh, early),
                   *(lambda n=n: wh.staged.replace(n, GROWING[n][1](early(GROWING[n][0]), INGESTION_DATE), BY_LANDING)
                     for n in GROWING)])
    refresh_tables(wh, before, block_on_failure=False, catalogue_changed=True)


# curated tables -------------------------------------------------------------------

def window_tables(wh: Warehouse, fact: str) -> Callable[[str], DataFrame]:
    """The staged tables, cut down to the orders that an incremental run of ``fact`` merges."""
    newest = lookback_bound(wh.curated.top_rows(fact, TS)).cast("string").alias("bound")
    bound = F.lit(wh.spark.range(1).select(newest).first()["bound"]).cast("timestamp_ntz")
    once_recent = wh.keep(recent_orders(wh.staged.every_row("stg_orders"), bound).select("order_id").distinct())
    orders = wh.keep(recent_orders(wh.staged.rows_of("stg_orders", once_recent, ["order_id"]), bound).drop(INGESTION_DATE))

    def get(name: str) -> DataFrame:
        if name == "stg_orders":
            return orders
        key = "customer_id" if name == "stg_customers" else "order_id"
        return wh.staged.rows_of(name, orders, [key]).drop(INGESTION_DATE)
    return get


def changed_persons(wh: Warehouse, day: str) -> tuple[DataFrame, DataFrame]:
    """Representatives and open history versions of the persons whose buyer rows the added rows of ``day`` may change.

    These are the persons of every row, current or replaced, of the buyer ids landed on ``day``.
    """
    customers, person = wh.staged.every_row("stg_customers"), ["customer_unique_id"]
    landed = customers.where(F.col(INGESTION_DATE) == day)
    persons = wh.keep(rows_with_keys(customers, landed, ["customer_id"]).select(*person).distinct())
    buyer_ids = wh.keep(rows_with_keys(customers, persons, person).select("customer_id").distinct())
    buyers = wh.staged.rows_of("stg_customers", buyer_ids, ["customer_id"])
    versions = wh.curated.rows_of("scd_customers", persons, person)
    return representatives(join_keys(buyers, persons, person, "left_semi")), versions.where("valid_to IS NULL")


def failed_tables(checks: list[Check]) -> set[str]:
    """Tables with a failing check; the tables are tested side by side."""
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table_name, []).append(check)
    failing = _side_by_side(lambda c=c: run_checks(c).where("status = 'fail'").count() for c in by_table.values())
    return {table for table, n in zip(by_table, failing) if n}


def refresh_tables(wh: Warehouse, as_of_day: str, block_on_failure: bool, catalogue_changed: bool,
                   only_lasting: str | None = None, history_complete: bool = False) -> dict:
    """Bring the curated tables up to date with the staged ones; returns tables updated, held back and failing.

    With ``only_lasting``, the day just staged, only the facts and the history advance, whose
    state depends on every day.  Their changes are kept beside them until the next whole refresh.
    If the history was complete before that day, only the persons concerned are compared.
    """
    builders = quality.model_builders(None, None)
    updated, failed = [], set()

    def tests(names: Iterable[str], get=wh.read) -> set[str]:
        suite = quality.suite(get)
        return failed_tables([check for name in names for check in suite[name]()])

    def replace(name: str, df: DataFrame) -> None:
        path = wh.curated.write(name, df)
        if block_on_failure and name in quality.UPSTREAM:
            bad = tests([name], lambda n: wh.curated.open(path) if n == name else wh.read(n))
            if bad:
                failed.update(bad)
                return
        wh.curated.publish(path)
        updated.append(name)

    def history() -> None:
        as_of = f"{as_of_day} 00:00:00"
        if only_lasting and history_complete and wh.table("scd_customers"):
            persons, versions = changed_persons(wh, only_lasting)
            wh.curated.add("scd_customers", snapshot_changes(versions, persons, as_of), ["scd_id"])
            wh.history_complete = True
            return
        persons = representatives(wh.read("stg_customers"))
        if wh.table("scd_customers"):
            changes = snapshot_changes(wh.curated.read("scd_customers", OPEN_VERSIONS), persons, as_of)
            wh.curated.merge("scd_customers", changes, ["scd_id"], check_keys=False)
        else:
            wh.curated.replace("scd_customers", snapshot_run(None, persons, as_of), BY_VERSION)
        wh.history_complete = True

    def customers() -> None:
        history()
        replace("dim_customers", current_versions(wh.curated.read("scd_customers", OPEN_VERSIONS)))

    def merge(name: str) -> None:
        if wh.table(name):
            # Staged keys are unique, and so are the fact rows built from them.
            delta = builders[name](window_tables(wh, name))
            if only_lasting:
                wh.curated.add(name, delta, FACTS[name])
            else:
                wh.curated.merge(name, delta, FACTS[name], check_keys=False)
        else:
            wh.curated.replace(name, builders[name](wh.read), BY_PURCHASE)
        updated.append(name)

    def allowed(names: Iterable[str]) -> list[str]:
        blocked = quality.blocked_tables(failed) if block_on_failure else set()
        return [n for n in names if n not in blocked]

    if only_lasting:
        _side_by_side([history, *(lambda n=n: merge(n) for n in FACTS)])
        return {"updated": list(FACTS), "held": [], "failed_checks": []}
    staged, middle, last = quality.LAYERS
    dimensions = {"dim_customers": customers, "dim_dates": lambda: replace("dim_dates", builders["dim_dates"](wh.read))}
    for name in ("dim_products", "dim_sellers"):
        if catalogue_changed or not wh.table(name):
            dimensions[name] = lambda name=name: replace(name, builders[name](wh.read))

    def report() -> None:
        replace("mart_monthly_gmv", builders["mart_monthly_gmv"](wh.read))

    if block_on_failure:
        failed |= tests(staged)
        _side_by_side(dimensions[n] for n in allowed(dimensions))
        merged = allowed(FACTS)
        _side_by_side(lambda n=n: merge(n) for n in merged)
        failed |= tests(merged) if merged else set()
        if allowed(last):
            report()
    else:                                  # nothing waits for a test
        found = _side_by_side([lambda: [merge("fct_orders"), report()], lambda: merge("fct_order_items"),
                               *dimensions.values(), lambda: tests(staged)])
        failed |= found[-1] | tests([*middle, *last])
    due = [*dimensions, *FACTS, *last]
    return {"updated": [n for n in due if n in updated], "held": [n for n in due if n not in updated],
            "failed_checks": sorted(failed)}


def run_day(wh: Warehouse, day: str, block_on_failure: bool = True, only_lasting: bool = False,
            overdue: bool = False) -> dict:
    """One daily refresh; returns the tables landed, updated, held back and failing a test.

    With ``block_on_failure=False`` failing tests are reported but hold no table
    back.  A day on which nothing arrived changes nothing, unless earlier
    days left tables ``overdue`` (see :func:`refresh_range`).
    """
    landed = land_arrivals(wh, day)
    result = {"updated": [], "held": [], "failed_checks": []}
    if landed & set(DAILY_TABLES) or overdue:
        complete, wh.history_complete = wh.history_complete, False       # until the history covers this day too
        stage_day(wh, landed, day, only_add=only_lasting)
        next_day = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
        result = refresh_tables(wh, next_day, block_on_failure, bool(landed & set(CATALOGUE_TABLES)),
                                day if only_lasting else None, complete)
        while wh.kept:
            wh.kept.pop().unpersist()
    wh.mark_done(day)
    return {"day": day, "landed": sorted(landed), **result}


def read_mart(wh: Warehouse) -> DataFrame:
    return wh.read("mart_monthly_gmv").orderBy(F.col("year_month").asc_nulls_last())


def days_between(start: str, end: str) -> list[str]:
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(s + dt.timedelta(days=i)).isoformat() for i in range((e - s).days + 1)]


def refresh_range(wh: Warehouse, start: str, end: str, block_on_failure: bool = True) -> list[dict]:
    """Run the refresh for each day in order, skipping days already finished.

    When no test can hold a table back, the dimensions and the report, which
    every day would replace whole, are built and tested once, after the last day.
    """
    done = wh.days_done()
    later = not block_on_failure
    return [run_day(wh, day, block_on_failure, only_lasting=later and day != end, overdue=later and day == end)
            for day in days_between(start, end) if day not in done]


# jobs -------------------------------------------------------------------------

def daily_refresh(spark: SparkSession, source_dir: str, run_date: str = "2018-06-01",
                  block_on_failure: bool = False, warehouse: str | None = None) -> DataFrame:
    """The monthly report after one daily refresh of everything landed before ``run_date``.

    Failing tests are reported, not blocking.  ``warehouse`` names a lasting
    folder; by default the run gets its own.
    """
    wh = Warehouse(spark, warehouse or run_folder(spark, "daily_refresh"), source_dir)
    build_initial(wh, run_date)
    run_day(wh, run_date, block_on_failure)
    return read_mart(wh)


def daily_refresh_range(spark: SparkSession, source_dir: str, start: str = "2018-06-01",
                        end: str = "2018-06-30", block_on_failure: bool = False,
                        warehouse: str | None = None) -> DataFrame:
    """The order fact after the daily refresh for every day of a range.

    With a lasting ``warehouse`` folder, a stopped range restarts from its
    first unfinished day.
    """
    wh = Warehouse(spark, warehouse or run_folder(spark, "daily_refresh_range"), source_dir)
    build_initial(wh, start)
    refresh_range(wh, start, end, block_on_failure)
    return wh.read("fct_orders").select("order_id", "order_status", "order_purchase_timestamp",
                                        "order_delivered_customer_date", "gmv", "item_count", "is_late_delivery")


def warehouse_day_by_day(spark: SparkSession, source_dir: str, start: str = "2017-11-20", end: str = "2017-11-26",
                         warehouse: str | None = None) -> DataFrame:
    """The order fact of a warehouse built from nothing, one landed day per run.

    Every run opens the warehouse folder anew and knows only what is stored there.
    """
    root = warehouse or run_folder(spark, "warehouse_day_by_day")
    for day in days_between(start, end):
        run_day(Warehouse(spark, root, source_dir), day, block_on_failure=False)
    return Warehouse(spark, root, source_dir).read("fct_orders")
