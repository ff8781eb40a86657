"""Loading the request fact and bridge from served exchanges, in one version folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import requests
from quarry.sources import files


def load_log(spark: SparkSession, exchanges: DataFrame, catalog: DataFrame, out: str, existing: DataFrame | None = None) -> DataFrame:
    """Write the request fact and its bridge together under one version folder."""
    logged = requests.logged_exchanges(exchanges).persist()
    fact = requests.load_request_log(exchanges, existing)
    bridge, rejected = requests.request_bridge(logged, catalog)
    files.table_overwrite(fact, f"{out}/request_facts")
    fact = spark.read.parquet(f"{out}/request_facts")
    keyed = bridge.join(fact.select("request_id", "request_key"), "request_id").select("request_key", "technology_key")
    files.table_overwrite(keyed, f"{out}/request_tech_links")
    files.table_overwrite(rejected, f"{out}/rejected_bridge_requests")
    return fact


def append_new_requests(spark: SparkSession, existing: DataFrame, rows: DataFrame, load_time, out: str) -> DataFrame:
    """Keys for requests not yet in the fact; the new rows are appended to a copy of it."""
    keyed = requests.surrogate_keys(existing, rows, load_time)
    files.table_overwrite(keyed, f"{out}/new_requests")
    new = spark.read.parquet(f"{out}/new_requests")
    cols = [c for c in existing.columns]
    appended = new.select(*[F.col(c) if c in new.columns else F.lit(None).cast(existing.schema[c].dataType).alias(c) for c in cols])
    files.table_overwrite(existing.unionByName(appended), f"{out}/request_facts")
    return new.select("request_id", "request_key", "request_timestamp", "loaded_at")
