"""Use of the ask service by any mix of week, channel and model, from small daily summaries.

Distinct users and latency percentiles can't be added up from daily numbers. The summaries hold sketches instead,
which merge into any grouping: a user who returns on several days counts once in the total of a week.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import trim_ws, utc_day
from quarry.operators.conversations import session_key

#: Counts of distinct values have a standard error of 1.04 / sqrt(2 ** this), here 0.8%.
COUNT_PRECISION = 14
#: Values that a latency sketch keeps per level; ranks are off by about 0.3% at most. Smaller groups are exact.
LATENCY_PRECISION = 800

UNKNOWN_CHANNEL = "unknown"
GROUPINGS = ["week", "channel", "model_name"]
STORED = "day date, channel string, model_name string, requests long, users binary, sessions binary, latencies binary"


def _named(header: str) -> Column:
    return F.when(trim_ws(header) != "", trim_ws(header))


def daily_usage(logged: DataFrame) -> DataFrame:
    """One summary per day, channel and model of the logged exchanges."""
    requests = logged.select(
        utc_day("received_at").alias("day"),
        F.coalesce(_named("channel_header"), F.lit(UNKNOWN_CHANNEL)).alias("channel"),
        "model_name",
        _named("user_header").alias("user"),
        session_key(F.col("session_header"), F.col("interaction_id")).alias("session"),
        F.col("latency_ms").cast("long").alias("latency"),
    )
    return requests.groupBy("day", "channel", "model_name").agg(
        F.count("*").alias("requests"),
        F.hll_sketch_agg("user", COUNT_PRECISION).alias("users"),
        F.hll_sketch_agg("session", COUNT_PRECISION).alias("sessions"),
        F.kll_sketch_agg_bigint("latency", LATENCY_PRECISION).alias("latencies"),
    )


def changed_days(exchanges: DataFrame, since: datetime | None) -> DataFrame:
    """The exchanges of all days for which any arrived at ``since`` or later."""
    if since is None:
        return exchanges
    day = utc_day("received_at")
    days = exchanges.where(F.col("logged_at") >= F.lit(since)).select(day.alias("_day")).distinct()
    return exchanges.join(days, day == F.col("_day"), "left_semi")


def store_usage(daily: DataFrame, store: str) -> None:
    """Write daily summaries, a folder for each day; stored days that ``daily`` lacks stay as they are."""
    daily.repartition("day").write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(store)


def stored_usage(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(store)


def usage_by_grouping(daily: DataFrame) -> DataFrame:
    """Requests, distinct users and sessions and the 95th latency percentile for all subsets of ``GROUPINGS``.

    ``grouped_by`` names the columns of the subset, the others are null. The percentile is null without any latency."""
    weekly = daily.withColumn("week", F.date_trunc("week", "day").cast("date"))
    merged = weekly.cube(*GROUPINGS).agg(
        F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPINGS)).alias("grouped_by"),
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("sessions"),
        F.kll_merge_agg_bigint("latencies", LATENCY_PRECISION).alias("latencies"),
    )
    latency = F.when(F.kll_sketch_get_n_bigint("latencies") > 0, F.kll_sketch_get_quantile_bigint("latencies", F.lit(0.95)))
    return merged.where("requests > 0").select("grouped_by", *GROUPINGS, "requests", "users", "sessions", latency.cast("double").alias("p95_latency_ms"))
