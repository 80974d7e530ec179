"""The daily refresh against a direct computation of its intended result."""

import os

import pytest
from bazaar.plans import refresh
from bazaar.plans.refresh import Warehouse, build_initial, refresh_range, run_day, warehouse_day_by_day

DAY = "2018-06-01"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_range_rewrites_stored_tables_once(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    days = ("2018-06-01", "2018-06-02")
    ranged, daily = (Warehouse(spark, str(tmp_path / name), src) for name in ("ranged", "daily"))
    for wh in (ranged, daily):
        build_initial(wh, days[0])
    for day in days[:-1]:
        run_day(ranged, day, block_on_failure=False, only_lasting=True)
        run_day(daily, day, block_on_failure=False)
    for wh, name in ((ranged.staged, "stg_orders"), (ranged.curated, "fct_orders"), (ranged.curated, "scd_customers")):
        assert not os.path.exists(os.path.join(wh.path(name), "_replaced")), name
    assert same(ranged.read("scd_customers"), daily.read("scd_customers"))
    refresh_range(ranged, days[0], days[-1], block_on_failure=False)
    run_day(daily, days[-1], block_on_failure=False)
    for name in (*refresh.GROWING, *daily.curated.names()):
        assert same(ranged.read(name), daily.read(name)), name
