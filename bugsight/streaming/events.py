"""Streams over user events: sessions, silences and follow-ups, exact however late an event arrives.

Sessions and silences are both about gaps.  Time is cut into steps as long as
the gap, so a user's events within one step always belong together, and a step's
first and last event and their number say all about it.  Each batch stores its
events by day, counts the steps that they fall into anew and appends the result;
on reading, the latest count of a step is the one that holds.  So a late event
corrects what was written, a repeated one changes nothing, and a batch that runs
twice writes the same again.  Nothing is kept in streaming state, and no task
gets more of one user than a step's counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bugsight.functions.time import wall_seconds
from bugsight.session import fresh_path
from bugsight.sources import tables
from bugsight.streaming.jobs import arrived, finished, start_append, table_stream, writer

EVENTS = "events"
_STORED = "user_id long, ts timestamp_ntz, mark long, step long, day long"
_STEPS = "user_id long, step long, first timestamp_ntz, last timestamp_ntz, events long, batch long"
_PAIRS = ("user_id long, click_id long, purchase_id long, clicked_at timestamp_ntz, purchased_at timestamp_ntz, "
          "click_mark long, purchase_mark long")


def _distinct_mark(events: DataFrame):
    """A hash of the whole row: rows that are equal in every column count once."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in events.columns])


# -- sessions and silences ---------------------------------------------------------------

def start_steps(events: DataFrame, out: str, gap_hours: int, available_now: bool = True) -> StreamingQuery:
    """Keeps ``out/steps`` up to date with events(user_id, ts, ...), from which sessions and silences are read.

    Rows without user_id or ts are skipped.
    """
    spark = events.sparkSession
    step = F.floor(wall_seconds(F.col("ts")) / (gap_hours * 3_600))
    rows = events.where("ts is not null and user_id is not null").select(
        F.col("user_id").cast("long").alias("user_id"), F.col("ts").cast("timestamp_ntz").alias("ts"), _distinct_mark(events).alias("mark"),
        step.cast("long").alias("step"), F.floor(step * gap_hours / 24).cast("long").alias("day"))

    def count_anew(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().repartitionByRange("day", "user_id", "ts").write.mode("append").partitionBy("day").parquet(f"{out}/events")
        touched = batch.select("day", "step", "user_id").distinct()
        days = [row.day for row in touched.select("day").distinct().collect()]
        stored = arrived(spark, f"{out}/events", _STORED).where(F.col("day").isin(days)).distinct()
        counts = stored.join(touched, ["day", "step", "user_id"], "left_semi").groupBy("user_id", "step").agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"))
        counts.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out}/steps")

    return writer(rows, f"{out}/_checkpoint", available_now).foreachBatch(count_anew).start()


def sessions(spark: SparkSession, out: str, gap_hours: int) -> DataFrame:
    """The users' sessions so far: user_id, session_start, session_end and events.

    A session ends where no event comes for more than the gap, which must be the
    one that ``out`` was written with.
    """
    latest = F.max_by(F.struct("first", "last", "events"), "batch").alias("s")
    steps = arrived(spark, f"{out}/steps", _STEPS).groupBy("user_id", "step").agg(latest).select("user_id", "s.*")
    in_order = Window.partitionBy("user_id").orderBy("first")  # a user has few steps: their number grows with time, not with events
    silence = F.col("first") - F.lag("last").over(in_order)
    starts = F.coalesce(silence > F.make_dt_interval(hours=F.lit(gap_hours)), F.lit(True)).cast("int")
    numbered = steps.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events")).drop("session")


def silences(spark: SparkSession, out: str, hours: int) -> DataFrame:
    """An alert for each time a user stayed silent for so many hours: user_id, last_seen and alert_at.

    Now is the time of the latest event of all users.
    """
    ends = sessions(spark, out, hours).select("user_id", F.col("session_end").alias("last_seen"))
    now = arrived(spark, f"{out}/steps", _STEPS).agg(F.max("last").alias("now"))
    alerts = ends.withColumn("alert_at", F.col("last_seen") + F.make_dt_interval(hours=F.lit(hours)))
    return alerts.join(F.broadcast(now), F.col("alert_at") <= F.col("now")).drop("now")


def streaming_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "streams", "user_sessions")
    finished(start_steps(table_stream(spark, tables_dir, EVENTS), out, gap_hours=2))
    return sessions(spark, out, gap_hours=2)


def streaming_inactivity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "streams", "inactivity")
    finished(start_steps(table_stream(spark, tables_dir, EVENTS), out, gap_hours=24))
    return silences(spark, out, hours=24)


# -- follow-ups ------------------------------------------------------------------------------

def start_followups(clicks: DataFrame, purchases: DataFrame, out: str, lateness: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Joins two streams of events: each click with the same user's purchases up to an hour later, appended to ``out/pairs``.

    Both sides wait in streaming state for partners.  With ``lateness``, such as
    "2 days", they leave it after that time, and events that arrive later still may
    be missed; without it, they stay.  Rows meet by user and hour, so a busy user's
    events spread over many tasks.
    """
    def side(events: DataFrame, kind: str, id_name: str, time_name: str, mark: str) -> DataFrame:
        hour = F.floor(wall_seconds(F.col("ts")) / 3_600).cast("long")
        rows = events.withColumn("mark", _distinct_mark(events)).where((F.col("event_type") == kind) & F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        rows = rows.select(F.col("user_id").alias(f"{id_name}_user"), F.col("event_id").alias(id_name), F.col("ts").cast("timestamp_ntz").alias(time_name),
                           F.col("mark").alias(mark), hour.alias(f"{id_name}_hour"), F.col("ts").cast("timestamp").alias(f"{id_name}_time"))
        return rows.withWatermark(f"{id_name}_time", lateness) if lateness else rows

    left = side(clicks, "click", "click_id", "clicked_at", "click_mark")
    left = left.withColumn("click_id_hour", F.explode(F.array(F.col("click_id_hour"), F.col("click_id_hour") + 1)))
    right = side(purchases, "purchase", "purchase_id", "purchased_at", "purchase_mark")
    meets = F.expr("""click_id_user = purchase_id_user and click_id_hour = purchase_id_hour
                      and purchased_at >= clicked_at and purchased_at <= clicked_at + interval 1 hour""")
    if lateness:  # tells when state can go; wide enough for a change of the clock in between
        meets &= F.expr("purchase_id_time >= click_id_time - interval 2 hours and purchase_id_time <= click_id_time + interval 3 hours")
    pairs = left.join(right, meets).select(F.col("click_id_user").cast("long").alias("user_id"), "click_id", "purchase_id", "clicked_at", "purchased_at",
                                           "click_mark", "purchase_mark")
    return start_append(pairs, f"{out}/pairs", available_now)


def followups(spark: SparkSession, out: str) -> DataFrame:
    """The pairs found so far; those of repeated rows count once."""
    pairs = arrived(spark, f"{out}/pairs", _PAIRS)
    return pairs.distinct().select("user_id", "click_id", "purchase_id", "clicked_at", "purchased_at")


def streaming_purchase_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_path(spark, "streams", "followups")
    finished(start_followups(*[table_stream(spark, tables_dir, EVENTS) for _ in range(2)], out))
    return followups(spark, out)
