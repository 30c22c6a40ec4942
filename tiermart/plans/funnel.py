"""How far users get on the way from viewing through signing up to buying.

The three steps of an attempt lie within one day of 24 hours. So each user's events are cut
by calendar day, and the signups and purchases of a day also go to the day before: every
attempt can then be judged within its own day, and a user with very many events is spread
over as many tasks as days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.sources.tables import table_path

#: The events of the same user and day that are later than the row's own time.
LATER = (
    "OVER (PARTITION BY user_id, day ORDER BY ts DESC "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
)


def funnel_attempts(events: DataFrame) -> DataFrame:
    """(user_id, steps, started_at) of every view: how far the attempt that starts there gets.

    The next signup is followed by the earliest purchase of all later signups, so
    it alone decides whether the attempt ends in a purchase in time.
    """
    day = F.col("ts").cast("date")
    days = F.when(F.col("event_type") == "view", F.array(day)).otherwise(F.array(day, F.date_sub(day, 1)))
    steps = events.where(F.col("event_type").isin("view", "signup", "purchase"))
    dated = steps.select("user_id", "event_type", "ts", F.explode(days).alias("day"))
    followed = dated.withColumn("bought", F.expr(f"min(CASE WHEN event_type = 'purchase' THEN ts END) {LATER}"))
    signup = "CASE WHEN event_type = 'signup' THEN struct(ts AS signed_up, bought) END"
    attempts = followed.withColumn("next", F.expr(f"min({signup}) {LATER}")).where("event_type = 'view'")
    ends = F.col("ts") + F.expr("INTERVAL 24 HOURS")
    reached = F.when(F.col("next.bought") <= ends, 3).when(F.col("next.signed_up") <= ends, 2).otherwise(1)
    return attempts.select("user_id", reached.alias("steps"), F.col("ts").alias("started_at"))


def user_funnel(events: DataFrame) -> DataFrame:
    """Per user the furthest step (1 view, 2 signup, 3 purchase) and the start of its first attempt.

    A user without a view has 0 steps and no start. Rows without a user, time or type are
    left out; repeated rows change nothing.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL")
    present = known.select("user_id", F.lit(0).alias("steps"), F.lit(None).cast("timestamp_ntz").alias("started_at"))
    attempts = funnel_attempts(known).union(present)
    best = attempts.groupBy("user_id").agg(F.min(F.struct((-F.col("steps")).alias("back"), "started_at")).alias("best"))
    return best.select("user_id", (-F.col("best.back")).alias("steps"), "best.started_at")


def event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far each user gets from viewing through signing up to buying within a day."""
    return user_funnel(spark.read.parquet(table_path(root, "events")))
