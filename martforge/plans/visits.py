"""Visits in the click log: what a user did without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.sequence import as_of, neighbours, number_rows
from martforge.plans.mart import written_once
from martforge.sources.tables import read_table

BREAK_MINUTES = 30
ACTIONS = {"views": "view", "clicks": "click", "purchases": "purchase"}


def click_visits(events: DataFrame, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """One row per visit with its span and its distinct events, in all and by action.

    A visit ends when the user does nothing for more than ``break_minutes``. Events without a user
    or time drop. All users lie in one order that is cut into ranges, so a very busy one is no
    single task.
    """
    seen = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "ts", "event_id", "event_type")
    moments = written_once(seen.select("user_id", "ts").distinct())
    near = neighbours(moments.withColumn("_now", F.struct("user_id", "ts")), "_now", [("user_id", True), ("ts", True)], [],
                      "_previous", "_next", bounds_from=moments)
    goes_on = ((F.col("_previous.user_id") == F.col("user_id"))
               & (F.col("ts") <= F.col("_previous.ts") + F.make_interval(mins=F.lit(break_minutes))))
    opened = written_once(near.where(~F.coalesce(goes_on, F.lit(False))).select("user_id", F.col("ts").alias("started_at")))
    visits = number_rows(opened, "visit", [("started_at", True)], ["user_id"])

    # Copies of an event in a visit are one event before the visit's events are counted.
    once = (as_of(seen, visits, "user_id", "ts", "started_at").groupBy("user_id", "visit", "started_at", "event_id")
            .agg(F.max("ts").alias("last"), *[F.coalesce(F.bool_or(F.col("event_type") == kind), F.lit(False)).alias(name)
                                              for name, kind in ACTIONS.items()]))
    return (once.groupBy("user_id", "visit", "started_at")
            .agg(F.max("last").alias("ended_at"), F.count("event_id").alias("events"), *[F.count_if(name).alias(name) for name in ACTIONS])
            .select("user_id", "visit", "started_at", "ended_at", "events", *ACTIONS))


def click_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_visits(read_table(spark, tables_dir, "events"))


CLICK_VISITS_SQL = """
with marked as (
  select *, coalesce(ts - lag(ts) over w > interval 30 minutes, true) as opens
  from events where user_id is not null and ts is not null window w as (partition by user_id order by ts)
), numbered as (
  select *, count(*) filter (opens) over (partition by user_id order by ts range unbounded preceding) as visit from marked
)
select user_id, visit, min(ts), max(ts), count(distinct event_id), count(distinct event_id) filter (event_type = 'view'),
       count(distinct event_id) filter (event_type = 'click'), count(distinct event_id) filter (event_type = 'purchase')
from numbered group by user_id, visit
"""
