"""Growing the technology catalog without touching what is already in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ids import with_dense_rank
from quarry.functions.text import prefixed_id
from quarry.sources.tables import table_exists


def add_technologies(spark: SparkSession, catalog: DataFrame, silver: DataFrame, out: str) -> DataFrame:
    """Append the curated names that the catalog under ``out`` lacks, with keys and ids above all
    existing ones.

    The first load starts the stored catalog from ``catalog``; later loads read only what is stored.
    Returns the stored catalog with ``is_new`` for the rows of this load and adds a line with
    the rows before, added and after to ``<out>/loads``."""
    table = f"{out}/tech_catalog"
    if not table_exists(spark, table):
        catalog.write.parquet(table)
    stored = spark.read.parquet(table)
    number = F.regexp_extract("technology_id", r"([0-9]+)$", 1).try_cast("long")
    top = stored.agg(F.coalesce(F.max("technology_key"), F.lit(0)).alias("key"), F.coalesce(F.max(number), F.lit(0)).alias("number"), F.count("*").alias("rows")).first()

    named = silver.where(F.col("technology_name").isNotNull()).groupBy("technology_name").agg(F.min(F.struct("category_raw", "source_id")).alias("claim"))
    new = with_dense_rank(named.join(stored, "technology_name", "left_anti"), [F.col("technology_name").asc()], "_rank")
    rows = new.select(
        (F.col("_rank") + top["key"]).alias("technology_key"),
        prefixed_id("T", F.col("_rank") + top["number"], 4).alias("technology_id"),
        "technology_name",
        F.col("claim.category_raw").alias("category_name"),
        F.col("claim.source_id").alias("source_id"),
        F.current_timestamp().alias("loaded_at"),
    )
    rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema]).write.mode("append").parquet(table)
    after = spark.read.parquet(table)
    n = after.count()
    load = spark.createDataFrame([(top["rows"], n - top["rows"], n)], "rows_before long, rows_added long, rows_after long")
    load.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/loads")
    return after.withColumn("is_new", F.col("technology_key") > top["key"])
