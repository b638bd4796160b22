"""Reports on where taxis are free, busy or bound to end up, computed from silver.

Trips are first counted per place and moment. Places are then worked on hour by hour, so that
a busy one is spread over many tasks, and one row per place and hour links the hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart import schema as S
from tripmart.functions.timefns import HOUR_MICROS, date_of_day, hour_index, micros, time_of_micros
from tripmart.plans import catalog
from tripmart.sources.storage import discard, materialise, scratch_path

_DAY_MICROS = 24 * HOUR_MICROS


def _moments(events: DataFrame, place: list[str]) -> DataFrame:
    """How many trips start and end per place and moment; ``events`` has a row for each start and each end."""
    counts = events.groupBy(*place, "at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    return counts.withColumn("hour", hour_index("at"))


def _starts_and_ends(trips: DataFrame, start: list[str], end: list[str], place: list[str]) -> DataFrame:
    """Two rows for each trip: its start at the columns ``start`` and its end at ``end``, both named ``place``."""
    def event(time: str, names: list[str], started: int):
        return F.struct(*(F.col(c).alias(p) for c, p in zip(names, place)), micros(time).alias("at"),
                        F.lit(started).alias("started"), F.lit(1 - started).alias("ended"))
    return trips.select(F.inline(F.array(event(S.PICKUP, start, 1), event(S.DROPOFF, end, 0))))


def pickup_waits(trips: DataFrame) -> DataFrame:
    """Per zone and hour of the day: dropoffs, and the mean minutes until the next pickup in that zone."""
    place = ["zone_id"]
    moments = _moments(_starts_and_ends(trips, [S.PICKUP_ZONE], [S.DROPOFF_ZONE], place).where("zone_id IS NOT NULL"), place)
    from_now_on = Window.partitionBy("zone_id", "hour").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    pickup = F.when(F.col("started") > 0, F.col("at"))
    met, ended = F.col("next").isNotNull(), F.col("ended")
    hours = moments.withColumn("next", F.min(pickup).over(from_now_on)).groupBy("zone_id", "hour").agg(
        F.sum(ended).alias("dropoffs"), F.min(pickup).alias("first"),
        F.sum(F.when(met, ended).otherwise(0)).alias("met"),
        F.sum(F.when(met, ended * (F.col("next") - F.col("at"))).otherwise(0)).alias("waited"),
        F.sum(F.when(met, 0).otherwise(ended * (F.col("at") - F.col("hour") * HOUR_MICROS))).alias("open_since"))

    # Dropoffs after an hour's last pickup wait for the first pickup of a later hour.
    later_hours = Window.partitionBy("zone_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("later", F.min("first").over(later_hours))
    still_open = F.when(F.col("later").isNotNull(), F.col("dropoffs") - F.col("met")).otherwise(0)
    until = F.coalesce(F.col("later") - F.col("hour") * HOUR_MICROS, F.lit(0))
    open_wait = still_open.cast("decimal(19,0)") * until.cast("decimal(18,0)") - F.when(
        F.col("later").isNotNull(), F.col("open_since")).otherwise(0)
    return (hours.groupBy("zone_id", F.pmod("hour", F.lit(24)).cast("int").alias("dropoff_hour"))
            .agg(F.sum("dropoffs").alias("dropoff_count"), F.sum(F.col("met") + still_open).alias("followed_count"),
                 F.sum(F.col("waited") + open_wait).cast("double").alias("_wait"))
            .where("dropoff_count > 0")
            .select("zone_id", "dropoff_hour", "dropoff_count", "followed_count",
                    F.try_divide("_wait", F.col("followed_count") * 60_000_000.0).alias("avg_wait_minutes")))


def next_pickup_wait(spark: SparkSession, root: str) -> DataFrame:
    """How soon after a dropoff the next trip starts in the same zone, to show where waiting pays."""
    return pickup_waits(catalog.silver(spark, root))


def peak_fleet(trips: DataFrame, place: list[str]) -> DataFrame:
    """Per day and place: the most trips under way at one moment, and the first moment with that many.

    A trip is under way from its pickup until just before its dropoff, on every day in between.
    """
    moments = _moments(_starts_and_ends(trips, place, place, place), place)
    change = F.col("started") - F.col("ended")
    so_far = Window.partitionBy(*place, "hour").orderBy("at")
    hours = moments.withColumn("level", F.sum(change).over(so_far)).groupBy(*place, "hour").agg(
        F.sum(change).alias("change"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.max(F.struct("level", (-F.col("at")).alias("early"))).alias("top"))

    in_order = Window.partitionBy(*place).orderBy("hour")
    hours = hours.withColumns({"after": F.sum("change").over(in_order), "next": F.lead("first").over(in_order)})
    highest = F.struct(F.floor(F.col("hour") / 24).alias("day"),
                       (F.col("after") - F.col("change") + F.col("top.level")).alias("level"), F.col("top.early").alias("early"))
    # Trips under way at midnight count on the new day, also on days where nothing starts or ends.
    first_day, last_day = (F.floor(c / F.lit(_DAY_MICROS)) for c in (F.col("last"), F.col("next") - 1))
    midnights = F.when((F.col("after") > 0) & (first_day < last_day), F.transform(
        F.sequence(first_day + 1, last_day),
        lambda day: F.struct(day.alias("day"), F.col("after").alias("level"), (-day * _DAY_MICROS).alias("early"))))
    levels = hours.select(*place, F.explode(F.concat(F.array(highest), F.coalesce(midnights, F.array()))).alias("l"))
    peaks = levels.groupBy(*place, F.col("l.day").alias("day")).agg(F.max(F.struct("l.level", "l.early")).alias("peak"))
    return peaks.where("peak.level > 0").select(
        date_of_day("day").alias("calendar_day"), *place, F.col("peak.level").alias("peak_taxis"),
        time_of_micros(-F.col("peak.early")).alias("peak_start"))


def peak_fleet_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """The most taxis that each pickup zone's trips kept busy at one moment of a day, to size fleets and stands."""
    return peak_fleet(catalog.labelled_silver(spark, root), list(S.PICKUP_LABELS))


def flow_rank(trips: DataFrame, jump: float = 0.15, error: float = 1e-7) -> DataFrame:
    """Each zone's share of the steps of a taxi that follows observed trips from zone to zone for ever.

    With chance ``jump``, and always where no trip starts, the taxi goes to any zone, all equally
    likely. Every round shrinks the distance to the result by ``1 - jump`` at least, so the last
    change bounds what is left of it: rounds end when the scores are within ``error`` in sum.
    They work on one row per zone and one per pair of zones, never on trips.
    """
    if not 0 < jump <= 1:
        raise ValueError(f"jump must be above 0 and at most 1, got {jump}")
    spark = trips.sparkSession
    trips = trips.select(F.col(S.PICKUP_ZONE).alias("here"), F.col(S.DROPOFF_ZONE).alias("there")).dropna()
    flows = materialise(trips.groupBy("here", "there").agg(F.count("*").alias("n")), scratch_path(spark, "flows"))
    ends = flows.select(F.inline(F.array(
        F.struct(F.col("here").alias("zone_id"), F.col("n").alias("up"), F.lit(0).cast("long").alias("down")),
        F.struct(F.col("there").alias("zone_id"), F.lit(0).cast("long").alias("up"), F.col("n").alias("down")))))
    zones = ends.groupBy("zone_id").agg(F.sum("up").alias("pickup_count"), F.sum("down").alias("dropoff_count"))
    total = flows.agg(F.sum("n")).first()[0]
    start = F.col("dropoff_count") / F.lit(float(total or 1))
    scores = materialise(zones.select("*", start.alias("score"), F.lit(None).cast("double").alias("before")),
                         scratch_path(spark, "zone-scores"))
    while True:
        n, follow, change = scores.agg(F.count("*"), F.sum(F.when(F.col("pickup_count") > 0, F.col("score"))),
                                       F.sum(F.abs(F.col("score") - F.col("before")))).first()
        if n == 0 or (change is not None and change * (1 - jump) <= error * jump):
            discard(flows)
            return scores.drop("before")
        moved = (flows.join(scores, flows["here"] == scores["zone_id"])
                 .groupBy("there").agg(F.sum(F.col("score") * F.col("n") / F.col("pickup_count")).alias("moved")))
        score = F.lit((1 - (1 - jump) * (follow or 0.0)) / n) + (1 - jump) * F.coalesce("moved", F.lit(0.0))
        following = scores.join(moved, F.col("zone_id") == F.col("there"), "left").select(
            "zone_id", "pickup_count", "dropoff_count", score.alias("score"), F.col("score").alias("before"))
        previous, scores = scores, materialise(following, scratch_path(spark, "zone-scores"))
        discard(previous)


def zone_flow_rank(spark: SparkSession, root: str, jump: float = 0.15) -> DataFrame:
    """How often taxis end up in each zone if they keep following the observed trips, to show long-run supply."""
    return flow_rank(catalog.silver(spark, root), jump)
