"""Structured Streaming jobs over arriving exchanges and request rows.

Each stream reads new Parquet files of a landing folder, keeps its progress in a checkpoint
folder and writes through ``foreachBatch`` into folders named by batch id, so a replayed
micro-batch overwrites exactly what it wrote before. Nothing waits for a watermark: late rows
are applied when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import conversations as conv
from quarry.operators import mart, requests
from quarry.sources import files
from quarry.sources.tables import table_exists


def _reader(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def _run(query, timeout: float | None):
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------------------------------------
# Session state


def session_state_stream(spark: SparkSession, source: str, checkpoint: str, out: str, schema: T.StructType,
                         files_per_batch: int = 1, timeout: float | None = None) -> None:
    """Keep session rows current: a streaming ``groupBy(session_id)`` whose updated rows are
    written per micro-batch. Replays change nothing since the aggregates are min, max and
    max_by; late rows still move times and headers as the batch job would."""
    stream = _reader(spark, source, schema, files_per_batch)
    parsed = requests.parse_exchanges_stream(stream).where(F.col("is_logged"))
    sessions = conv.session_upsert(conv.session_events(parsed))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    q = sessions.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    _run(q, timeout)


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The latest state of each session across all written micro-batches."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy("session_id").agg(F.max_by(F.struct("user_id", "channel", "created_at", "updated_at"), "batch_id").alias("s"))
    return latest.select("session_id", "s.user_id", "s.channel", "s.created_at", "s.updated_at")


def session_exchange_stream(spark: SparkSession, source: str, checkpoint: str, out: str, schema: T.StructType, run: str,
                            files_per_batch: int = 1, timeout: float | None = None) -> None:
    """Note which exchanges a run of the session stream processed, under the name ``run``.

    A replayed micro-batch overwrites its own folder, so a restart shows neither gaps nor repeats."""
    stream = requests.parse_exchanges_stream(_reader(spark, source, schema, files_per_batch)).where(F.col("is_logged"))

    def write(batch: DataFrame, batch_id: int) -> None:
        noted = batch.dropDuplicates(["exchange_id"]).withColumn("run", F.lit(run)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        noted.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    events = conv.session_events(stream).select("session_id", "exchange_id")
    _run(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start(), timeout)


def exchanges_per_run(spark: SparkSession, out: str, runs: list[str]) -> DataFrame:
    """Exchanges of each session by the run that first processed them, a column per run."""
    first = spark.read.parquet(out).groupBy("session_id", "exchange_id").agg(F.min_by("run", "batch_id").alias("run"))
    return first.groupBy("session_id").agg(*(F.count_if(F.col("run") == run).alias(run) for run in runs))


# ---------------------------------------------------------------------------------------------
# Request log


def request_log_stream(spark: SparkSession, source: str, checkpoint: str, out: str, schema: T.StructType,
                       files_per_batch: int = 1, timeout: float | None = None) -> None:
    """Append served exchanges to the request fact as they arrive.

    Each micro-batch drops requests already loaded by earlier batches, numbers the others by time
    and id above the last key of those batches, and overwrites only its own folder. A replayed
    batch id therefore writes the same rows with the same keys."""
    stream = _reader(spark, source, schema, files_per_batch)
    parsed = requests.parse_exchanges_stream(stream).where(F.col("is_logged"))
    rows = requests.request_rows(parsed)

    def write(batch: DataFrame, batch_id: int) -> None:
        done = spark.createDataFrame([], "request_id string, request_key long")
        if table_exists(spark, out):
            done = spark.read.parquet(out).where(F.col("batch_id") < batch_id)
        keyed = requests.surrogate_keys(done, batch.dropDuplicates(["request_id"]))
        keyed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    q = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    _run(q, timeout)


def appended_requests(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(
        "request_key", "request_id", "request_timestamp", "status", "latency_ms", "retrieved_chunk_count", "citation_flag", "model_name"
    )


# ---------------------------------------------------------------------------------------------
# Snapshot refresh


def _previous_state(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    zero = spark.createDataFrame(
        [(-1, 0, 0, 0, None, 0)],
        "batch_id long, ai_requests long, successful_requests long, citation_requests long, latency_sum decimal(38,2), latency_n long",
    )
    if not table_exists(spark, folder):
        return zero
    done = spark.read.parquet(folder).where(F.col("batch_id") < batch_id)
    return done.unionByName(zero).orderBy(F.col("batch_id").desc()).limit(1)


def snapshot_refresh_stream(spark: SparkSession, source: str, checkpoint: str, out: str, schema: T.StructType,
                            other_reports=None, files_per_batch: int = 1, timeout: float | None = None) -> None:
    """Refresh the report snapshots whenever request rows arrive.

    Each micro-batch that adds rows (1) stores its rows under its batch id, (2) adds its partial
    KPI sums to the state of the previous batch, giving exact running KPIs at the cost of the
    batch alone, and (3) writes a complete snapshot version named by its batch id (KPIs,
    request detail and the reports that ``other_reports`` makes of the session and all requests so far) and publishes it. A replayed batch id recomputes the
    same state and rewrites the same version."""
    stream = _reader(spark, source, schema, files_per_batch)
    base = out.rstrip("/")
    mirror, state = f"{base}/_requests", f"{base}/_kpi_state"

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("overwrite").parquet(_batch_folder(mirror, batch_id))
        part = spark.read.parquet(_batch_folder(mirror, batch_id)).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("status") == "success").alias("s"),
            F.count_if(F.col("citation_flag")).alias("c"),
            F.sum(F.col("latency_ms").cast("decimal(18,2)")).alias("ls"),
            F.count("latency_ms").alias("ln"),
        )
        prev = _previous_state(spark, state, batch_id)
        new = prev.crossJoin(part).select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            (F.col("ai_requests") + F.col("n")).alias("ai_requests"),
            (F.col("successful_requests") + F.col("s")).alias("successful_requests"),
            (F.col("citation_requests") + F.col("c")).alias("citation_requests"),
            (F.coalesce("latency_sum", F.lit(0)) + F.coalesce("ls", F.lit(0))).cast("decimal(38,2)").alias("latency_sum"),
            (F.col("latency_n") + F.col("ln")).alias("latency_n"),
        )
        new.write.mode("overwrite").parquet(_batch_folder(state, batch_id))
        row = spark.read.parquet(_batch_folder(state, batch_id)).select(
            "ai_requests", "successful_requests", "citation_requests",
            F.coalesce(F.try_divide(F.col("latency_sum"), F.col("latency_n")).cast("decimal(22,6)"), F.lit(0).cast("decimal(22,6)")).alias("avg_latency_ms"),
        )
        rows = spark.read.parquet(mirror).where(F.col("batch_id") <= batch_id).drop("batch_id")
        reports = {"kpis": row, "request_detail": mart.request_detail(rows)}
        if other_reports is not None:
            reports.update(other_reports(spark, rows))
        files.publish_snapshots(spark, out, reports, version=f"{batch_id:012d}")

    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    _run(q, timeout)


def latest_kpis(spark: SparkSession, out: str) -> DataFrame:
    folder = files.current_snapshot(spark, out)
    raw = files.read_snapshot_strings(spark, f"{folder}/kpis", ["ai_requests", "successful_requests", "citation_requests", "avg_latency_ms"])
    return raw.select(
        F.col("ai_requests").cast("long"), F.col("successful_requests").cast("long"), F.col("citation_requests").cast("long"),
        F.col("avg_latency_ms").cast("decimal(22,6)"),
    )
