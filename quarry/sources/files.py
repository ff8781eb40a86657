"""File sinks and their readers: bronze CSV folders, curated tables, chunk JSON Lines, report
snapshots and the SQL mart.

Writers never delete anything they did not create in the same call. Versioned outputs are
written into a new version folder and published by a small pointer file written last, so a
reader sees either the previous complete version or the new complete version.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import parse_load_date, to_int, trim_ws

CSV_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Null marker of bronze CSV files: with every field quoted, an empty field cannot tell a null
# from an empty string, so nulls are written as \N.
BRONZE_NULL = "\\N"


# ---------------------------------------------------------------------------------------------
# Bronze


def bronze_landing_copy(landed: DataFrame, root: str, entity: str) -> DataFrame:
    """Copy landed extract rows into ``<root>/<entity>/year=/month=/day=`` CSV folders by the
    load date in ``landed_path``, every field quoted; only the dates present are replaced.

    Raises when the landing data is empty. Returns rows written per load date, read back from
    the written folders."""
    if landed.isEmpty():
        raise ValueError(f"no landed rows for {entity}")
    d = parse_load_date("landed_path")
    out = (
        landed.withColumn("year", F.date_format(d, "yyyy"))
        .withColumn("month", F.date_format(d, "MM"))
        .withColumn("day", F.date_format(d, "dd"))
    )
    target = f"{root.rstrip('/')}/{entity}"
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", BRONZE_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("year", "month", "day")
        .csv(target)
    )
    back = bronze_scan(landed.sparkSession, target, landed.schema)
    loaded = landed.select(d.alias("load_date")).distinct()
    back = back.join(loaded, "load_date", "left_semi")
    return back.groupBy(F.lit(entity).alias("entity"), "load_date").agg(F.count(F.lit(1)).alias("rows"))


def bronze_scan(spark: SparkSession, folder: str, schema: T.StructType, load_date=None) -> DataFrame:
    """Read a bronze entity folder with a fixed all-string schema (header row, ``"`` escapes).

    With ``load_date`` only that date's folder is read (partition pruning)."""
    fields = [T.StructField(f.name, T.StringType(), True) for f in schema.fields if f.name not in ("year", "month", "day")]
    s = T.StructType(fields + [T.StructField("year", T.StringType()), T.StructField("month", T.StringType()), T.StructField("day", T.StringType())])
    df = (
        spark.read.schema(s).option("header", True).option("escape", '"').option("nullValue", BRONZE_NULL)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    )
    if load_date is not None:
        y, m, dd = str(load_date).split("-")
        df = df.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == dd))
    df = df.withColumn("load_date", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")))
    return df.drop("year", "month", "day")


# ---------------------------------------------------------------------------------------------
# Tables and JSON Lines


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a curated table, schema included; an empty table keeps its schema."""
    df.write.format(fmt).mode("overwrite").save(path)


def jsonl_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows as JSON Lines; one file only when asked (that funnels the write into one task)."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def written_file_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of each data file of a written folder."""
    written = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").option("recursiveFileLookup", True).load(folder)
    return written.select("path", F.sha2("content", 256).alias("sha256"))


def jdbc_publish(tables: dict[str, DataFrame], url: str, properties: dict | None = None) -> None:
    """Overwrite mart tables in a SQL database."""
    for name, df in tables.items():
        df.write.jdbc(url, name, mode="overwrite", properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


# ---------------------------------------------------------------------------------------------
# Report snapshots


def _csv_writer(df: DataFrame):
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", CSV_TS_FORMAT)
        .option("timeZone", "UTC")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_snapshot_csv(df: DataFrame, path: str) -> None:
    """Ordered CSV files: header, null as an empty field, lower-case booleans, ISO-8601 UTC
    timestamps. A sorted report keeps its order over the files as their names are sorted, so that a long one needs
    no single task."""
    _csv_writer(df).csv(path)


def publish_snapshots(spark: SparkSession, root: str, reports: dict[str, DataFrame], version: str | None = None) -> str:
    """Write every report into a new version folder, then publish it by writing the pointer
    file ``<root>/_current`` last. Returns the version folder."""
    version = version or uuid.uuid4().hex[:12]
    folder = f"{root.rstrip('/')}/version={version}"
    for name, df in reports.items():
        write_snapshot_csv(df, f"{folder}/{name}")
    pointer = spark.createDataFrame([(version, json.dumps(sorted(reports)))], "version string, reports string")
    pointer.coalesce(1).write.mode("overwrite").json(f"{root.rstrip('/')}/_current")
    return folder


def current_snapshot(spark: SparkSession, root: str) -> str:
    row = spark.read.json(f"{root.rstrip('/')}/_current").first()
    return f"{root.rstrip('/')}/version={row['version']}"


def read_snapshot_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema).option("header", True).option("escape", '"').option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def typed_snapshot(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Type a snapshot read as strings: blank is null, ``true/1`` and ``false/0`` are booleans
    (any case), integers and UTC timestamps are parsed; other columns stay text."""
    cols = []
    for c in df.columns:
        v = F.when(trim_ws(c) != "", F.col(c))
        t = types.get(c, "string")
        if t == "boolean":
            low = F.lower(trim_ws(v))
            v = F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False))
        elif t in ("int", "bigint", "long", "smallint"):
            v = to_int(v).cast(t) if t == "int" else F.when(trim_ws(v).rlike(r"^[+-]?[0-9]+$"), trim_ws(v).try_cast(t))
        elif t == "timestamp":
            v = F.to_timestamp(trim_ws(v), CSV_TS_FORMAT)
        cols.append(v.alias(c))
    return df.select(*cols)
