"""Reports that compare trips over time and between zones, computed from silver.

Each function takes ``(spark, root)`` like the queries in ``catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart import schema as S
from tripmart.functions.timefns import hour_index, hour_start, micros, month_label
from tripmart.operators.dimensions import checked_broadcast
from tripmart.plans import catalog
from tripmart.sources.storage import materialise, replace_partitions, scratch_path

_HOUR = 3_600_000_000


def hourly_fleet_load(spark: SparkSession, root: str) -> DataFrame:
    """For every hour: trips started, trips under way, and taxis occupied on average.

    A trip gives one event in its first hour and one in its last. Running totals
    of the hourly event counts tell how many trips span the whole of an hour,
    so a trip of many days costs no more than a short one.
    """
    at = catalog.silver(spark, root).select(
        S.EVENT_DATE, micros(S.PICKUP).alias("up"), micros(S.DROPOFF).alias("down"))
    at = at.withColumns({"first": hour_index("up"), "last": hour_index(F.col("down") - 1)})
    alone = F.col("first") == F.col("last")
    begun = F.when(alone, F.col("down")).otherwise((F.col("first") + 1) * _HOUR) - F.col("up")
    events = at.select(F.explode(F.array(
        F.struct(F.col("first").alias("hour"), F.lit(1).alias("started"), F.lit(0).alias("ended"),
                 F.lit(1).alias("touched"), begun.alias("used")),
        F.struct(F.col("last").alias("hour"), F.lit(0).alias("started"), F.lit(1).alias("ended"),
                 F.when(alone, 0).otherwise(1).alias("touched"),
                 F.when(alone, 0).otherwise(F.col("down") - F.col("last") * _HOUR).alias("used")))).alias("e"))
    hourly = events.groupBy("e.hour").agg(*(F.sum(f"e.{c}").alias(c) for c in ("started", "ended", "touched", "used")))
    days = at.agg(F.min(S.EVENT_DATE).alias("a"), F.max(S.EVENT_DATE).alias("b")).where("a is not null")
    hours = days.select(F.explode(F.sequence("a", "b")).alias("day")).select(
        (F.datediff("day", F.lit("1970-01-01").cast("date")).cast("long") * 24).alias("midnight")).select(
        F.explode(F.sequence("midnight", F.col("midnight") + 23)).alias("hour"))
    # One row for each hour: the running totals need no more than a calendar in one task.
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    full = hours.join(hourly, "hour", "left").fillna(0)
    under_way = F.sum("started").over(so_far) - F.sum("ended").over(so_far) + F.col("ended")
    return full.withColumn("under_way", under_way).select(
        hour_start("hour").alias("hour_start"), F.col("started").alias("trips_started"),
        F.col("under_way").alias("trips_under_way"),
        (F.col("used") / _HOUR + F.col("under_way") - F.col("touched")).alias("occupied_taxis"))


def distance_outlier_impact(spark: SparkSession, root: str, limit: float = 100.0) -> DataFrame:
    """Mean distance per day with and without trips faster than ``limit`` miles an hour.

    Those trips, and trips without a usable distance, are written to a review table.
    """
    trips = catalog.silver(spark, root)
    seconds = (micros(S.DROPOFF) - micros(S.PICKUP)) / 1_000_000
    outlier = F.isnan(S.DISTANCE) | (F.col(S.DISTANCE) * 3600 > limit * seconds)
    replace_partitions(trips.where(outlier), scratch_path(spark, "distance-review"), S.EVENT_DATE)
    return trips.groupBy(S.EVENT_DATE).agg(
        F.count("*").alias("trip_count"), F.count_if(outlier).alias("outlier_count"),
        F.avg(S.DISTANCE).alias("avg_trip_distance"),
        F.avg(F.when(~outlier, F.col(S.DISTANCE))).alias("avg_plausible_distance"))


def monthly_zone_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips per month between every two zones, beside the trips in the opposite direction."""
    zones = catalog.lookup(spark, root)
    labels = ["borough", "zone"]
    trips = catalog.silver(spark, root)
    for side, key in (("pu", S.PICKUP_ZONE), ("do", "DOLocationID")):
        own = checked_broadcast(zones.select(F.col(S.ZONE_KEY).alias("_id"), *(F.col(f"pu_{c}").alias(f"_{side}_{c}") for c in labels)))
        trips = trips.join(own, trips[key] == own["_id"], "left").drop("_id")
    keys = [f"{side}_{c}" for side in ("pu", "do") for c in labels]
    flows = trips.groupBy(month_label(S.EVENT_DATE).alias("event_month"),
                          *(F.coalesce(f"_{k}", F.lit("UNKNOWN")).alias(k) for k in keys)).agg(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("total_amount"),
        F.avg(S.DISTANCE).alias("avg_trip_distance"), F.avg(S.DURATION).alias("avg_trip_duration_minutes"))
    flows = materialise(flows, scratch_path(spark, "flows"))
    back = flows.select("event_month", *(F.col(k).alias({"pu": "do", "do": "pu"}[k[:2]] + k[2:]) for k in keys),
                        F.col("trip_count").alias("return_trip_count"))
    both = flows.join(back, ["event_month", *keys], "left").select(
        "event_month", *keys, "trip_count", F.coalesce("return_trip_count", F.lit(0)).alias("return_trip_count"),
        "total_amount", "avg_trip_distance", "avg_trip_duration_minutes")
    return materialise(both, scratch_path(spark, "monthly-zone-flows"))


def zone_volume_check(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's trips on every day beside its mean on the same weekday of the four weeks before."""
    counts = catalog.labelled_silver(spark, root).groupBy(S.EVENT_DATE, *S.PICKUP_LABELS).agg(F.count("*").alias("trip_count"))
    counts = materialise(counts, scratch_path(spark, "zone-days"))
    first, last = counts.agg(F.min(S.EVENT_DATE), F.max(S.EVENT_DATE)).first()
    if first is None:
        first = last = "1970-01-01"
    every = counts.select(*S.PICKUP_LABELS).distinct().withColumn(
        S.EVENT_DATE, F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    daily = every.join(counts, [S.EVENT_DATE, *S.PICKUP_LABELS], "left").fillna(0, ["trip_count"])
    days = Window.partitionBy(*S.PICKUP_LABELS).orderBy(S.EVENT_DATE)
    usual = sum(F.lag("trip_count", 7 * week).over(days) for week in (1, 2, 3, 4)) / 4
    return daily.withColumn("usual_trip_count", usual).select(
        S.EVENT_DATE, *S.PICKUP_LABELS, "trip_count", "usual_trip_count",
        (F.col("trip_count") - F.col("usual_trip_count")).alias("difference"))
