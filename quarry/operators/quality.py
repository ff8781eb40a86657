"""Data-quality checks and run reports. Checks return rows of counts; callers decide whether to
raise. Every check of a report is computed and returned; none stops the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.markdown import flow_items
from quarry.functions.text import br_items


def key_uniqueness(table_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct key tuples (nulls equal), duplicated tuples and a pass flag."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    a = g.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_keys"),
    )
    return a.select(
        F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        "rows", "distinct_keys", "duplicate_keys", (F.col("rows") == F.col("distinct_keys")).alias("passed"),
    )


def key_uniqueness_report(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    out = None
    for name, df, keys in checks:
        r = key_uniqueness(name, df, keys)
        out = r if out is None else out.unionByName(r)
    return out


REQUIRED_COLUMNS = {
    "request_facts": ["request_key", "request_id", "request_timestamp", "status", "citation_flag", "retrieved_chunk_count"],
    "request_tech_links": ["request_key", "technology_key"],
    "tech_catalog": ["technology_key", "technology_id", "technology_name"],
}


def missing_columns(tables: dict[str, DataFrame], required: dict[str, list[str]] | None = None) -> dict[str, list[str]]:
    req = required or REQUIRED_COLUMNS
    return {t: [c for c in cols if c not in tables[t].columns] for t, cols in req.items() if t in tables}


def verify_mart(requests: DataFrame, bridge: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row counts, key duplicates and bridge orphans of the request mart, one row per check."""
    spark = requests.sparkSession
    missing = missing_columns({"request_facts": requests, "request_tech_links": bridge, "tech_catalog": catalog})
    schema_rows = [(f"{t}_columns", len(cols), not cols) for t, cols in missing.items()]

    def dup(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(F.col("_n") > 1).alias("v"))

    rk = requests.select("request_key").distinct().withColumn("_r", F.lit(True))
    tk = catalog.select("technology_key").distinct().withColumn("_t", F.lit(True))
    orphans = bridge.join(rk, "request_key", "left").join(tk, "technology_key", "left").agg(
        F.count_if(F.col("_r").isNull()).alias("req"), F.count_if(F.col("_t").isNull()).alias("tech")
    )
    counts = [
        ("request_facts_rows", requests.agg(F.count(F.lit(1)).alias("v")), "rows"),
        ("tech_catalog_rows", catalog.agg(F.count(F.lit(1)).alias("v")), "rows"),
        ("request_tech_links_rows", bridge.agg(F.count(F.lit(1)).alias("v")), "rows"),
        ("request_key_duplicates", dup(requests, ["request_key"]), "zero"),
        ("technology_key_duplicates", dup(catalog, ["technology_key"]), "zero"),
        ("bridge_pair_duplicates", dup(bridge, ["request_key", "technology_key"]), "zero"),
        ("bridge_orphan_requests", orphans.select(F.col("req").alias("v")), "zero"),
        ("bridge_orphan_technologies", orphans.select(F.col("tech").alias("v")), "zero"),
    ]
    out = None
    for name, df, rule in counts:
        passed = (F.col("v") > 0) if rule == "rows" else (F.col("v") == 0)
        r = df.select(F.lit(name).alias("check_name"), F.col("v").cast("long").alias("actual"), passed.alias("passed"))
        out = r if out is None else out.unionByName(r)
    failed_schema = [row for row in schema_rows if not row[2]]
    if failed_schema:
        out = out.unionByName(spark.createDataFrame(failed_schema, "check_name string, actual long, passed boolean"))
    return out


def table_reconcile(tables: dict[str, DataFrame], required: dict[str, list[str]] | None = None,
                    expected_rows: dict[str, int] | None = None, equal_counts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Reconcile written tables: required columns present, row counts as expected (or above 0
    when no count is given) and paired tables (such as silver and gold) of equal size.

    All counts come from one aggregate per table; every check is reported."""
    spark = next(iter(tables.values())).sparkSession
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        counts = c if counts is None else counts.unionByName(c)
    counts = counts.persist()
    expected = spark.createDataFrame(
        [(t, (expected_rows or {}).get(t)) for t in tables], "table_name string, expected long"
    )
    rows = counts.join(expected, "table_name").select(
        F.concat(F.col("table_name"), F.lit("_rows")).alias("check_name"),
        F.col("n").cast("long").alias("actual"),
        F.when(F.col("expected").isNull(), F.col("n") > 0).otherwise(F.col("n") == F.col("expected")).alias("passed"),
    )
    cols = [(f"{t}_columns", len(m), not m) for t, m in missing_columns(tables, required or {}).items()]
    out = rows
    if cols:
        out = out.unionByName(spark.createDataFrame(cols, "check_name string, actual long, passed boolean"))
    for left, right in equal_counts or []:
        a = counts.where(F.col("table_name") == left).select(F.col("n").alias("a"))
        b = counts.where(F.col("table_name") == right).select(F.col("n").alias("b"))
        out = out.unionByName(a.crossJoin(b).select(
            F.lit(f"{left}_equals_{right}").alias("check_name"), (F.col("a") - F.col("b")).cast("long").alias("actual"),
            (F.col("a") == F.col("b")).alias("passed"),
        ))
    return out


def run_manifest(parsed_docs: DataFrame) -> DataFrame:
    """Per document: content hash (byte-order mark included), status and extract counts."""
    rows = F.col("rows")
    claims = F.aggregate(rows, F.lit(0).cast("long"), lambda acc, r: acc + F.size(br_items(r["cells"][1])) + F.size(br_items(r["cells"][3])))
    frags = F.aggregate(rows, F.lit(0).cast("long"), lambda acc, r: acc + F.size(flow_items(r["cells"][2])))
    accepted = F.col("status") == "accepted"
    return parsed_docs.select(
        "doc_id",
        "source_id",
        F.sha2(F.encode("body", "UTF-8"), 256).alias("source_sha256"),
        "status",
        "reason",
        F.when(accepted, F.size(rows)).otherwise(0).cast("long").alias("table_rows"),
        F.when(accepted, claims).otherwise(0).cast("long").alias("claims"),
        F.when(accepted, frags).otherwise(0).cast("long").alias("fragments"),
    )


def partition_profile(df: DataFrame, n: int, key: str) -> DataFrame:
    """Rows per partition after hash repartitioning on ``key``: a quick skew probe."""
    r = df.repartition(n, key).select(F.spark_partition_id().alias("partition"))
    return r.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the mart checks.


def _uniqueness_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return (
        f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, coalesce(sum(n), 0) AS rows, "
        f"count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_keys, coalesce(sum(n), 0) = count(*) AS passed "
        f"FROM (SELECT {k}, count(*) AS n FROM {table} GROUP BY {k})"
    )


KEY_UNIQUENESS_CHECK_SQL = "\nUNION ALL\n".join([
    _uniqueness_sql("request_facts", ["request_key"]),
    _uniqueness_sql("request_facts", ["request_id"]),
    _uniqueness_sql("tech_catalog", ["technology_key"]),
    _uniqueness_sql("tech_catalog", ["technology_id"]),
    _uniqueness_sql("tech_catalog", ["technology_name"]),
    _uniqueness_sql("request_tech_links", ["request_key", "technology_key"]),
])

VERIFY_MART_TABLES_SQL = r"""
SELECT 'request_facts_rows' AS check_name, count(*) AS actual, count(*) > 0 AS passed FROM request_facts
UNION ALL SELECT 'tech_catalog_rows', count(*), count(*) > 0 FROM tech_catalog
UNION ALL SELECT 'request_tech_links_rows', count(*), count(*) > 0 FROM request_tech_links
UNION ALL SELECT 'request_key_duplicates', count(*), count(*) = 0 FROM (SELECT request_key FROM request_facts GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'technology_key_duplicates', count(*), count(*) = 0 FROM (SELECT technology_key FROM tech_catalog GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'bridge_pair_duplicates', count(*), count(*) = 0 FROM (SELECT request_key, technology_key FROM request_tech_links GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'bridge_orphan_requests', count(*), count(*) = 0 FROM request_tech_links WHERE request_key NOT IN (SELECT request_key FROM request_facts)
UNION ALL SELECT 'bridge_orphan_technologies', count(*), count(*) = 0 FROM request_tech_links WHERE technology_key NOT IN (SELECT technology_key FROM tech_catalog)
"""
