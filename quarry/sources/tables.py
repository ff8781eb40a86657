"""Reading the platform tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "source_docs", "tech_claims", "flow_cells", "tech_catalog", "term_aliases", "layer_rules",
    "chunk_lines", "exchanges", "feedback_posts", "questions", "request_facts", "request_tech_links",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``, in any file system that Spark reads.

    Jobs that add to a table ask this first, so that a table which cannot be read fails the
    job instead of counting as empty."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


class Tables:
    """Lazy accessor: ``Tables(spark, root).tech_claims``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
