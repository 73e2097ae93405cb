"""User events: purchases credited to earlier clicks, and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.layout import saved
from ..sources.tables import read_table

MICROS_PER_HOUR = 3_600_000_000


def micros(time: str) -> str:
    """SQL for a time as stored in microseconds, whatever the session's time zone."""
    clock = f"hour({time}) * 3600000000L + minute({time}) * 60000000L + cast(extract(second from {time}) * 1000000 as bigint)"
    return f"(datediff({time}, date'1970-01-01') * 86400000000L + {clock})"


def within_before(later: DataFrame, earlier: DataFrame, key: str, time: str, hours: int) -> DataFrame:
    """Pairs of a ``later`` row and each ``earlier`` one of the same ``key`` whose ``time`` is
    equal or at most ``hours`` before; a later row without any has one row with nulls.

    ``earlier`` has the columns ``key``, ``time`` and one named ``match``; ``later`` gains
    ``match`` and ``matched_at``.  Time is cut into stretches as long as the interval, so partners lie
    in the same stretch or in the one before, and only those meet.
    """
    stretch = F.expr(f"floor({micros(time)} / {hours * MICROS_PER_HOUR})")
    found = earlier.select(F.col(key).alias("_key"), F.col(time).alias("matched_at"), "match", F.explode(F.array(stretch, stretch + 1)).alias("_stretch"))
    gap = F.expr(f"{micros(time)} - {micros('matched_at')}")
    same = (F.col(key) == F.col("_key")) & (stretch == F.col("_stretch")) & gap.between(0, hours * MICROS_PER_HOUR)
    return later.join(found, same, "left").drop("_key", "_stretch")


def purchase_click_attribution(spark: SparkSession, source_dir: str, hours: int = 168) -> DataFrame:
    """Credit every purchase to the clicks of the same user in the ``hours`` before it, in equal
    shares: purchase_id, user_id, purchased_at, click_id, clicked_at, credit."""
    events = read_table(spark, source_dir, "events").distinct()
    purchases = saved(events.where("event_type = 'purchase'").withColumn("purchase", F.monotonically_increasing_id()), "purchases")
    clicks = events.where("event_type = 'click'").select("user_id", "ts", F.struct("event_id").alias("match"))
    pairs = within_before(purchases, clicks, "user_id", "ts", hours)
    matches = F.greatest(F.count("match").over(Window.partitionBy("purchase")), F.lit(1))
    return pairs.select(
        F.col("event_id").alias("purchase_id"),
        "user_id",
        F.col("ts").alias("purchased_at"),
        F.col("match.event_id").alias("click_id"),
        F.col("matched_at").alias("clicked_at"),
        (F.col("value") / matches).alias("credit"),
    )


PURCHASE_CLICK_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM events),
p AS (SELECT *, row_number() OVER () AS purchase FROM e WHERE event_type = 'purchase')
SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchased_at, c.event_id AS click_id, c.ts AS clicked_at,
  p.value / greatest(count(c.ts) OVER (PARTITION BY purchase), 1) AS credit
FROM p LEFT JOIN e c ON c.event_type = 'click' AND c.user_id = p.user_id AND c.ts BETWEEN p.ts - INTERVAL 168 HOUR AND p.ts
"""


def sessions(events: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Each user's sessions, which end when no event follows within ``gap_hours``: user_id,
    session_start, session_end, events, purchases.  Events without a user or time have none.

    Events in one stretch of ``gap_hours`` always share a session, so they are added up first;
    what is put in order for a user grows with time, not with the number of events.
    """
    gap = gap_hours * MICROS_PER_HOUR
    known = events.where("user_id is not null and ts is not null")
    parts = known.groupBy("user_id", F.expr(f"floor({micros('ts')} / {gap})").alias("stretch")).agg(
        F.min("ts").alias("begin"), F.max("ts").alias("end"), F.count("*").alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases")
    )
    order = Window.partitionBy("user_id").orderBy("stretch")
    parts = parts.withColumn("before", F.lag("end").over(order))
    starts = F.when(F.expr(f"before is null or {micros('begin')} - {micros('before')} > {gap}"), 1)
    parts = parts.withColumn("session", F.count(starts).over(order))
    return parts.groupBy("user_id", "session").agg(
        F.min("begin").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
    ).drop("session")
