"""Dense, ordered identifiers without a single-task window.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no partition runs in one task. Instead the rows are
range-partitioned on the ordering, frozen with a reliable checkpoint (range bounds come from a
sample, so a recomputation could otherwise move rows between partitions), numbered inside each
partition, and shifted by the row count of all earlier partitions. Only one small row per
partition is ever combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import prefixed_id
from quarry.session import freeze

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_dense_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``, the 1-based position of each row in ``order``.

    Rows must be distinct on the ordering; ties get consecutive ranks in an unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = freeze(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return (
        ranged.join(offsets, "_pid")
        .withColumn(rank_col, (F.col("_offset") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )


def stable_ids(df: DataFrame, id_col: str, prefix: str, order: list[Column], width: int = 4) -> DataFrame:
    """Attach ``prefix`` + zero-padded rank in ``order`` as ``id_col`` (``T0001``, ``CAT0001``...)."""
    ranked = with_dense_rank(df, order, "_rank")
    return ranked.withColumn(id_col, prefixed_id(prefix, F.col("_rank"), width)).drop("_rank")
