"""The command line runs the monthly steps end to end on files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripmart import schema as S
from tripmart.__main__ import main
from tripmart.operators.metrics import summarise
from tripmart.plans.gold import read_gold_daily, read_gold_zone
from tripmart.plans.layout import Layout
from tripmart.plans.silver import read_silver
from tripmart.sources import storage


def _deliver(spark, tmp_path, month, name, n):
    """Land one Parquet file of made-up trips for the test."""
    y, m = int(month[:4]), int(month[5:])
    rows = []
    for i in range(n):
        p = dt.datetime(y, m, 1 + i % 4, 8, i)
        rows.append((1, p, p + dt.timedelta(minutes=6), 1, 2.0, 1, "N", 1 + i % 3, 2, 1, 8.0 + i, 0.0, 0.5, 1.0,
                     0.0, 1.0, 11.0 + i, 2.5, 0.0))
    stage = tmp_path / f"stage-{name}"
    spark.createDataFrame(rows, S.RAW_SCHEMA).coalesce(1).write.parquet(str(stage))
    part = next(p for p in os.listdir(stage) if p.startswith("part-") and p.endswith(".parquet"))
    folder = tmp_path / "landing" / f"ingest_month={month}"
    folder.mkdir(parents=True, exist_ok=True)
    os.rename(stage / part, folder / name)


def test_cli_refresh_backfill_and_gold(spark, tmp_path):
    _deliver(spark, tmp_path, "2024-01", "a.parquet", 8)
    _deliver(spark, tmp_path, "2024-02", "b.parquet", 5)
    zones = tmp_path / "zones.csv"
    zones.write_text('"LocationID","Borough","Zone","service_zone"\n"1","B","One","S"\n"2","B","Two","S"\n')
    landing_root, mart = str(tmp_path / "landing"), str(tmp_path / "mart")
    common = ["--landing", landing_root, "--mart", mart, "--zones", str(zones)]
    main(["refresh", "--month", "2024-01", *common], spark)
    main(["backfill", *common], spark)
    layout = Layout(mart)
    assert storage.read_table(spark, layout.bronze, S.BRONZE_SCHEMA).count() == 13
    silver = read_silver(spark, layout)
    assert_same_rows(read_gold_daily(spark, layout).collect(), summarise(silver, [S.EVENT_DATE]).collect(), "daily")
    assert read_gold_zone(spark, layout).where(F.col("pu_zone") == "UNKNOWN").count() > 0
    main(["gold-daily", "--mart", mart, "--day", "2024-02-01"], spark)
    assert read_gold_daily(spark, layout).count() == 8
