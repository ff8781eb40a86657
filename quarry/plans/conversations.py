"""Storing conversations: messages, sessions and validated feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import conversations as conv
from quarry.sources import files


def store(spark: SparkSession, logged: DataFrame, feedback_posts: DataFrame, out: str) -> DataFrame:
    messages = conv.store_conversations(logged)
    files.table_overwrite(conv.message_ids(messages), f"{out}/messages")
    files.table_overwrite(conv.session_upsert(conv.session_events(logged)), f"{out}/sessions")
    fb = conv.feedback_validate(feedback_posts)
    files.table_overwrite(fb.where(F.col("valid")), f"{out}/feedback")
    return spark.read.parquet(f"{out}/messages").drop("id")


def merge_sessions(spark: SparkSession, logged: DataFrame, out: str, stored: str | None = None) -> DataFrame:
    """Merge a batch of exchanges into the session store at ``stored``, written as a new store at ``out``.

    Only the store and the batch are read. Without ``stored`` the batch starts the store."""
    batch = conv.session_states(conv.session_events(logged))
    before = spark.read.parquet(stored).drop("change") if stored else batch.limit(0)
    conv.merge_session_states(before, batch).write.parquet(out)
    return conv.sessions_of_states(spark.read.parquet(out))
