"""Plan shapes: no Python evaluation, no pairwise joins, filters and pruning reach the scan."""

from __future__ import annotations

import inspect
import re

import pytest

from tests.compare import plan_text
from tripmart.plans import catalog

WRITERS = {"silver_clean", "gold_daily", "gold_daily_by_zone", "silver_quarantine", "bronze_ingest",
           "bronze_ingest_csv", "bronze_ingest_conformed"}
HELPERS = {"silver", "lookup", "labelled_silver", "delivered_parquet_rows", "delivered_csv_rows"}
NAMES = sorted(n for n, f in inspect.getmembers(catalog, inspect.isfunction)
               if f.__module__ == catalog.__name__ and not n.startswith("_") and n not in WRITERS | HELPERS)


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, sf0001, name):
    plan = plan_text(getattr(catalog, name)(spark, sf0001))
    for bad in ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_zone_gold_broadcasts_the_lookup_and_prunes_columns(spark, sf0001):
    plan = plan_text(catalog.group_by_day_zone(spark, sf0001))
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 1 and "SortMergeJoin" not in plan
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    read_schema = next(s for s in schemas if "tpep_pickup_datetime" in s)
    assert "VendorID" not in read_schema and "airport_fee" not in read_schema and "fare_amount" in read_schema


def test_silver_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(catalog.silver(spark, sf0001))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    for f in ("IsNotNull(tpep_pickup_datetime)", "GreaterThan(trip_distance,0.0)", "GreaterThanOrEqual(fare_amount,0.0)"):
        assert f in pushed
