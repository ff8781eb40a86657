"""Curation: bronze claims to silver and gold tables and retrieval chunks.

Per-key reductions use ``groupBy().agg`` so Spark combines partial results before the shuffle;
heavily repeated names then cost one partial row per task instead of one row per claim. Rule
tables (aliases, layer rules) and the catalog are joined by plain equi-joins and left to
adaptive execution, which broadcasts them while they stay under its size threshold and falls
back to a shuffled join when they do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.ids import stable_ids
from quarry.functions.text import (
    empty_str_array,
    name_key,
    parse_load_date,
    to_int,
    trim_spaces,
    trim_ws,
)

DEFAULT_SOURCE = "unknown_source"
SINGLE_ARROW_RE = r"\s*(?:→|->)\s*"

STATUS_ALIAS = "alias_resolved"
STATUS_RAW = "normalized_raw"


# ---------------------------------------------------------------------------------------------
# Claims and silver technology


def clean_claims(claims: DataFrame, default_source: str = DEFAULT_SOURCE, dedupe: bool = True) -> DataFrame:
    """Trim, upper-case evidence, default a null source, drop empty names and keep one claim
    per (name key, category, evidence, source): the earliest by row number, direct evidence,
    item number and raw name. ``dedupe=False`` keeps every cleaned claim."""
    c = claims.select(
        trim_spaces("technology_raw").alias("technology_raw"),
        trim_spaces("category_raw").alias("category_raw"),
        F.upper(trim_spaces("evidence_type")).alias("evidence_type"),
        F.coalesce(F.col("source_id"), F.lit(default_source)).alias("source_id"),
        to_int("source_row_number").alias("source_row_number"),
        to_int("item_number").alias("item_number"),
    ).where(F.coalesce(F.col("technology_raw"), F.lit("")) != "")
    c = c.withColumn("name_key", name_key("technology_raw"))
    if not dedupe:
        return c.select("name_key", "category_raw", "evidence_type", "source_id", "technology_raw", "source_row_number", "item_number")
    order = F.struct(
        F.col("source_row_number").isNull().alias("a"),
        F.col("source_row_number").alias("b"),
        (F.col("evidence_type") != "DIRECT").alias("c"),
        F.col("item_number").isNull().alias("d"),
        F.col("item_number").alias("e"),
        F.col("technology_raw").alias("f"),
    )
    keys = ["name_key", "category_raw", "evidence_type", "source_id"]
    best = c.groupBy(*keys).agg(
        F.min_by(F.struct("technology_raw", "source_row_number", "item_number"), order).alias("w")
    )
    return best.select(
        *keys,
        F.col("w.technology_raw").alias("technology_raw"),
        F.col("w.source_row_number").cast("int").alias("source_row_number"),
        F.col("w.item_number").cast("int").alias("item_number"),
    )


def config_aliases(aliases: DataFrame) -> DataFrame:
    """Configured alias rows (origin ``config`` with a target)."""
    return aliases.where((F.col("origin") == "config") & F.col("canonical_name").isNotNull()).select(
        "alias", "canonical_name"
    )


def alias_resolve(clean: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve cleaned claims through configured aliases by name key.

    A hit takes each distinct canonical name of the key (``alias_resolved``); a miss keeps the
    trimmed raw name (``normalized_raw``). One row per (name, category, evidence, source);
    when both statuses occur, ``alias_resolved`` wins."""
    keyed = config_aliases(aliases).select(name_key("alias").alias("name_key"), "canonical_name").distinct()
    j = clean.join(keyed, "name_key", "left")
    j = j.select(
        F.coalesce("canonical_name", "technology_raw").alias("technology_name"),
        "category_raw",
        "evidence_type",
        "source_id",
        F.when(F.col("canonical_name").isNotNull(), F.lit(STATUS_ALIAS)).otherwise(F.lit(STATUS_RAW)).alias("resolution_status"),
    )
    return j.groupBy("technology_name", "category_raw", "evidence_type", "source_id").agg(
        F.min("resolution_status").alias("resolution_status")
    )


def technology_ids(silver: DataFrame, name_col: str = "technology_name") -> DataFrame:
    """``T`` + rank of each distinct name in code-point order."""
    names = silver.select(name_col).distinct()
    return stable_ids(names, "technology_id", "T", [F.col(name_col).asc()])


def curate_silver(claims: DataFrame, aliases: DataFrame, default_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Silver technology table: cleaned, alias-resolved claims with stable technology ids."""
    resolved = alias_resolve(clean_claims(claims, default_source), aliases)
    ids = technology_ids(resolved)
    return resolved.join(ids, "technology_name").select(
        "technology_id", "technology_name", "category_raw", "evidence_type", "source_id", "resolution_status"
    )


def write_for_load_date(curated: DataFrame, path: str, load_date) -> str:
    """Write one load date's curated rows to ``path/load_date=...`` and return that folder.

    Only that date's folder is replaced, also by an empty result, so reruns are idempotent."""
    folder = f"{path.rstrip('/')}/load_date={load_date}"
    curated.write.mode("overwrite").parquet(folder)
    return folder


def technology_dimension(silver: DataFrame) -> DataFrame:
    """One row per technology name with its id, a non-null category and source when any."""
    return silver.groupBy("technology_id", "technology_name").agg(
        F.min("category_raw").alias("category_name"), F.min("source_id").alias("source_id")
    ).select("technology_id", "technology_name", "category_name", "source_id")


def category_dimension(claims: DataFrame) -> DataFrame:
    """Distinct (trimmed non-empty category, source) with ``CAT`` ids by name, then source."""
    cats = (
        claims.select(trim_spaces("category_raw").alias("category_name"), "source_id")
        .where(F.col("category_name") != "")
        .distinct()
    )
    ided = stable_ids(cats, "category_id", "CAT", [F.col("category_name").asc(), F.col("source_id").asc_nulls_first()])
    return ided.select("category_id", "category_name", "source_id")


def category_claim_summary(silver: DataFrame) -> DataFrame:
    """Per category: distinct technologies and claims, by technology count, then category."""
    return (
        silver.groupBy("category_raw")
        .agg(F.countDistinct("technology_id").alias("technology_count"), F.count(F.lit(1)).alias("claim_count"))
        .orderBy(F.col("technology_count").desc(), F.col("category_raw").asc())
    )


def category_summary(categories: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct catalog technologies per dimension category; empty categories show 0.

    The catalog is counted per category before the join, so the join never multiplies rows."""
    counts = catalog.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(
        F.countDistinct("technology_id").alias("technology_count")
    )
    return categories.join(counts, "category_name", "left").select(
        "category_id", "category_name", F.coalesce("technology_count", F.lit(0)).cast("long").alias("technology_count")
    )


# ---------------------------------------------------------------------------------------------
# Layers, explorer and chunks


def technology_layers(catalog: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact-name layer rule per catalog technology, and the layer dimension.

    One row per (technology, distinct rule); a technology without a rule gives one row with
    null layer. ``resolved_rule`` when the code is non-null, else ``unresolved``."""
    r = rules.select(F.col("canonical_name").alias("technology_name"), "layer_code", "layer_name").distinct()
    m = catalog.select("technology_id", "technology_name").join(r, "technology_name", "left")
    m = m.select(
        "technology_id",
        "technology_name",
        "layer_code",
        "layer_name",
        F.when(F.col("layer_code").isNotNull(), "resolved_rule").otherwise("unresolved").alias("resolution_status"),
    )
    dim = rules.where(F.col("layer_code").isNotNull() & F.col("layer_name").isNotNull()).select("layer_code", "layer_name").distinct()
    return m, dim


def technology_explorer(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per catalog technology with its reported layer (lowest order, nulls last, then
    name) or ``Unmapped``. Rules are reduced to one per name before joining the catalog."""
    r = rules.where(F.col("layer_name").isNotNull()).select(
        F.col("canonical_name").alias("technology_name"),
        "layer_name",
        to_int("layer_code").alias("layer_order"),
    )
    best = r.groupBy("technology_name").agg(
        F.min(F.struct(F.col("layer_order").isNull().alias("n"), "layer_order", "layer_name")).alias("b")
    )
    e = catalog.join(best, "technology_name", "left")
    return e.select(
        "technology_key",
        "technology_id",
        "technology_name",
        "category_name",
        F.coalesce(F.col("b.layer_name"), F.lit("Unmapped")).alias("architecture_layer"),
        F.col("b.layer_order").cast("int").alias("layer_order"),
        "source_id",
    )


def evidence_slice(explorer: DataFrame, claims: DataFrame, sources: DataFrame | None = None, evidence_types: list[str] | None = None) -> DataFrame:
    """Explorer rows that claims from the given sources and of the given evidence types back, with
    the number of these claims and of their sources.

    Source and evidence must hold for one and the same claim. ``sources`` has a ``source_id``; without it, or
    without ``evidence_types``, all count."""
    if sources is not None:
        claims = claims.join(sources.select("source_id").distinct(), "source_id", "left_semi")
    if evidence_types:
        claims = claims.where(F.col("evidence_type").isin(evidence_types))
    backed = claims.groupBy("technology_name").agg(F.count("*").alias("claims"), F.countDistinct("source_id").alias("sources"))
    return explorer.join(backed, "technology_name").select(
        "technology_key", "technology_id", "technology_name", "category_name", "architecture_layer", "claims", "sources",
    )


def catalog_slice(explorer: DataFrame, categories: list[str] | None, layers: list[str] | None) -> DataFrame:
    """Rows whose category and layer are in the given lists; an empty list does not filter."""
    out = explorer
    if categories:
        out = out.where(F.col("category_name").isin(list(categories)))
    if layers:
        out = out.where(F.col("architecture_layer").isin(list(layers)))
    return out.select("technology_key", "technology_id", "technology_name", "category_name", "architecture_layer")


def technology_chunks(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """One retrieval chunk per catalog technology, ``CH`` ids in technology-id order."""
    r = rules.where(F.col("layer_code").isNotNull()).select(
        F.col("canonical_name").alias("technology_name"), "layer_code", "layer_name"
    )
    best = r.groupBy("technology_name").agg(F.min(F.struct("layer_code", "layer_name")).alias("b"))
    c = catalog.join(best, "technology_name", "left").select(
        "technology_id", "technology_name", "category_name", "source_id", F.col("b.layer_name").alias("layer")
    )
    num = F.regexp_extract("technology_id", r"([0-9]+)", 1).try_cast("long")
    c = stable_ids(c.withColumn("_num", num), "chunk_id", "CH", [F.col("_num").asc_nulls_last(), F.col("technology_id").asc()])
    content = F.concat_ws(
        " | ",
        F.concat(F.lit("Technology: "), F.col("technology_name")),
        F.concat(F.lit("Category: "), F.coalesce("category_name", F.lit("Unresolved"))),
        F.concat(F.lit("Architecture: "), F.coalesce("layer", F.lit("Unresolved"))),
    )
    return c.select(
        "chunk_id",
        content.alias("content"),
        F.array("technology_name").alias("technology"),
        F.array("technology_id").alias("technology_ids"),
        F.when(F.col("category_name").isNull(), empty_str_array()).otherwise(F.array("category_name")).alias("category"),
        F.when(F.col("layer").isNull(), empty_str_array()).otherwise(F.array("layer")).alias("architecture_layer"),
        empty_str_array().alias("company"),
        F.lit("DIRECT").alias("evidence_type"),
        "source_id",
    )


# ---------------------------------------------------------------------------------------------
# Single-arrow relations and quarantine


def flow_fragments(flow_cells: DataFrame) -> DataFrame:
    """Distinct flow rows with a trimmed, non-empty fragment."""
    return (
        flow_cells.distinct()
        .withColumn("flow_fragment_raw", trim_spaces("flow_fragment_raw"))
        .where(F.col("flow_fragment_raw") != "")
    )


def single_arrow_parts(fragment: Column) -> Column:
    return F.split(fragment, SINGLE_ARROW_RE, -1)


def single_arrow_relations(flow_cells: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fragments with exactly one plain arrow, ends resolved by alias then exact name."""
    f = flow_fragments(flow_cells).withColumn("_parts", single_arrow_parts(F.col("flow_fragment_raw")))
    f = f.where(F.size("_parts") == 2).select(
        "source_id",
        "source_row_number",
        "flow_fragment_raw",
        F.trim(F.col("_parts")[0]).alias("_src"),
        F.trim(F.col("_parts")[1]).alias("_dst"),
    )
    keyed = config_aliases(aliases).select(name_key("alias").alias("_k"), "canonical_name").distinct()
    names = catalog.select("technology_name", "technology_id")

    def resolve(df: DataFrame, end: str, prefix: str) -> DataFrame:
        a = keyed.withColumnRenamed("_k", f"_{prefix}k").withColumnRenamed("canonical_name", f"_{prefix}c")
        df = df.withColumn(f"_{prefix}k", name_key(end)).join(a, f"_{prefix}k", "left")
        df = df.withColumn(f"{prefix}_technology_name", F.coalesce(f"_{prefix}c", end))
        n = names.withColumnRenamed("technology_name", f"{prefix}_technology_name").withColumnRenamed(
            "technology_id", f"{prefix}_technology_id"
        )
        return df.join(n, f"{prefix}_technology_name", "left")

    r = resolve(resolve(f, "_src", "source"), "_dst", "target")
    return r.select(
        "source_id",
        "source_row_number",
        "flow_fragment_raw",
        "source_technology_name",
        "target_technology_name",
        "source_technology_id",
        "target_technology_id",
        F.lit("flows_to").alias("relation_type"),
        F.lit("DIRECT").alias("evidence_type"),
        F.when(F.col("source_technology_id").isNotNull() & F.col("target_technology_id").isNotNull(), "resolved")
        .otherwise("unresolved_technology")
        .alias("resolution_status"),
    )


def single_arrow_fact(relations: DataFrame) -> DataFrame:
    """The relation fact of the single-arrow rule: distinct resolved edges."""
    return (
        relations.where(F.col("resolution_status") == "resolved")
        .select("source_technology_id", "target_technology_id", "relation_type", "evidence_type", "source_id")
        .distinct()
    )


def quarantined_fragments(flow_cells: DataFrame) -> DataFrame:
    """Fragments the single-arrow rule cannot read, kept as ``ambiguous_flow_fragment``."""
    f = flow_fragments(flow_cells).withColumn("parts", F.size(single_arrow_parts(F.col("flow_fragment_raw"))).cast("int"))
    return f.where(F.col("parts") != 2).select(
        "source_id",
        "source_row_number",
        "source_line_number",
        "flow_fragment_raw",
        trim_spaces("category_raw").alias("category_raw"),
        "parts",
        F.lit("ambiguous_flow_fragment").alias("resolution_status"),
    )


COMPANY_DIM_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType(), False),
    T.StructField("company_name", T.StringType(), False),
    T.StructField("industry", T.StringType(), True),
    T.StructField("source_id", T.StringType(), True),
])
COMPANY_FACT_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType(), False),
    T.StructField("technology_id", T.StringType(), False),
    T.StructField("use_case", T.StringType(), True),
    T.StructField("business_effect", T.StringType(), True),
    T.StructField("evidence_type", T.StringType(), True),
    T.StructField("source_id", T.StringType(), True),
])


def empty_company_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The company dimension and fact: typed and empty, since no source names a company."""
    return spark.createDataFrame([], COMPANY_DIM_SCHEMA), spark.createDataFrame([], COMPANY_FACT_SCHEMA)


def quarantined_usecases(row_extracts: DataFrame) -> DataFrame:
    """Every use-case row with its provenance, kept unresolved: no source field names the company."""
    return row_extracts.select(
        "doc_id", "source_id", "source_row_number", "source_line_number", "source_row_sha256", "category_raw",
        "direct_cell_raw", "flow_cell_raw", "indirect_cell_raw", F.lit("no_dedicated_company_field").alias("resolution_status"),
    )


# ---------------------------------------------------------------------------------------------
# Bronze typing


def bronze_claims_typed(claims: DataFrame) -> DataFrame:
    """Bronze technology rows with typed numbers and the load date of their folder."""
    return claims.select(
        "extract_record_id",
        "source_id",
        to_int("source_row_number").alias("source_row_number"),
        to_int("source_line_number").alias("source_line_number"),
        "source_row_sha256",
        "source_cell",
        to_int("item_number").alias("item_number"),
        "evidence_type",
        "category_raw",
        "technology_raw",
        "resolution_status",
        parse_load_date("landed_path").alias("load_date"),
    )


def technology_name_keys(claims: DataFrame) -> DataFrame:
    """Matching key of every distinct trimmed raw technology name."""
    names = claims.select(trim_ws("technology_raw").alias("technology_raw")).where(F.col("technology_raw") != "").distinct()
    return names.select("technology_raw", name_key("technology_raw").alias("name_key"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the curation queries over the platform tables. ``[ws]`` stands
# for Unicode white space; the helpers below expand it before use.

_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]"

CLEAN_CLAIMS_SQL = r"""
WITH c AS (
  SELECT trim(technology_raw) AS technology_raw, trim(category_raw) AS category_raw,
         upper(trim(evidence_type)) AS evidence_type, coalesce(source_id, 'unknown_source') AS source_id,
         CASE WHEN regexp_full_match(trim(source_row_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(source_row_number) AS INTEGER) END AS source_row_number,
         CASE WHEN regexp_full_match(trim(item_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(item_number) AS INTEGER) END AS item_number
  FROM tech_claims WHERE coalesce(trim(technology_raw), '') <> ''
), k AS (
  SELECT *, trim(regexp_replace(lower(technology_raw), '[^0-9a-zA-Z가-힣+#.]+', ' ', 'g')) AS name_key FROM c
)
SELECT name_key, category_raw, evidence_type, source_id, technology_raw, source_row_number, item_number FROM (
  SELECT *, row_number() OVER (PARTITION BY name_key, category_raw, evidence_type, source_id
    ORDER BY source_row_number NULLS LAST, (evidence_type <> 'DIRECT'), item_number NULLS LAST, technology_raw) AS rn
  FROM k) WHERE rn = 1
"""

CURATE_TECHNOLOGY_SILVER_SQL = r"""
WITH clean AS (""" + CLEAN_CLAIMS_SQL + r"""),
a AS (SELECT DISTINCT trim(regexp_replace(lower(alias), '[^0-9a-zA-Z가-힣+#.]+', ' ', 'g')) AS name_key, canonical_name
      FROM term_aliases WHERE origin = 'config' AND canonical_name IS NOT NULL),
r AS (SELECT coalesce(a.canonical_name, c.technology_raw) AS technology_name, c.category_raw, c.evidence_type, c.source_id,
             CASE WHEN a.canonical_name IS NOT NULL THEN 'alias_resolved' ELSE 'normalized_raw' END AS resolution_status
      FROM clean c LEFT JOIN a USING (name_key)),
g AS (SELECT technology_name, category_raw, evidence_type, source_id, min(resolution_status) AS resolution_status FROM r GROUP BY ALL),
ids AS (SELECT technology_name, printf('T%04d', row_number() OVER (ORDER BY technology_name)) AS technology_id
        FROM (SELECT DISTINCT technology_name FROM g))
SELECT ids.technology_id, g.technology_name, g.category_raw, g.evidence_type, g.source_id, g.resolution_status
FROM g JOIN ids USING (technology_name)
"""

CATEGORY_CLAIM_SUMMARY_SQL = r"""
SELECT category_raw, count(DISTINCT technology_id) AS technology_count, count(*) AS claim_count
FROM (""" + CURATE_TECHNOLOGY_SILVER_SQL + r""") GROUP BY category_raw ORDER BY technology_count DESC, category_raw
"""

CATEGORY_DIMENSION_SQL = r"""
SELECT printf('CAT%04d', row_number() OVER (ORDER BY category_name, source_id NULLS FIRST)) AS category_id, category_name, source_id
FROM (SELECT DISTINCT trim(category_raw) AS category_name, source_id FROM tech_claims WHERE trim(category_raw) <> '')
"""

CATEGORY_SUMMARY_SQL = r"""
WITH cats AS (""" + CATEGORY_DIMENSION_SQL + r"""),
n AS (SELECT category_name, count(DISTINCT technology_id) AS c FROM tech_catalog WHERE category_name IS NOT NULL GROUP BY 1)
SELECT cats.category_id, cats.category_name, coalesce(n.c, 0) AS technology_count FROM cats LEFT JOIN n USING (category_name)
"""

TECHNOLOGY_LAYERS_SQL = r"""
SELECT c.technology_id, c.technology_name, r.layer_code, r.layer_name,
       CASE WHEN r.layer_code IS NOT NULL THEN 'resolved_rule' ELSE 'unresolved' END AS resolution_status
FROM tech_catalog c LEFT JOIN (SELECT DISTINCT canonical_name, layer_code, layer_name FROM layer_rules) r
  ON c.technology_name = r.canonical_name
"""

TECHNOLOGY_EXPLORER_SQL = r"""
WITH m AS (
  SELECT canonical_name, layer_name,
         CASE WHEN regexp_full_match(trim(layer_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(layer_code) AS INTEGER) END AS layer_order
  FROM layer_rules WHERE layer_name IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY canonical_name ORDER BY layer_order NULLS LAST, layer_name) AS rn FROM m)
SELECT c.technology_key, c.technology_id, c.technology_name, c.category_name,
       coalesce(b.layer_name, 'Unmapped') AS architecture_layer, b.layer_order, c.source_id
FROM tech_catalog c LEFT JOIN b ON b.canonical_name = c.technology_name AND b.rn = 1
"""

CATALOG_SLICE_SQL = r"""
SELECT technology_key, technology_id, technology_name, category_name, architecture_layer
FROM (""" + TECHNOLOGY_EXPLORER_SQL + r""")
WHERE category_name IN ('데이터 통합 (Integration)', 'AI 서비스') AND architecture_layer IN ('Storage', 'AI', 'Unmapped')
"""

TECHNOLOGY_CHUNKS_SQL = r"""
WITH b AS (
  SELECT canonical_name, layer_name, row_number() OVER (PARTITION BY canonical_name ORDER BY layer_code, layer_name) AS rn
  FROM layer_rules WHERE layer_code IS NOT NULL),
c AS (
  SELECT t.*, b.layer_name AS layer,
         row_number() OVER (ORDER BY TRY_CAST(regexp_extract(t.technology_id, '([0-9]+)', 1) AS BIGINT) NULLS LAST, t.technology_id) AS pos
  FROM tech_catalog t LEFT JOIN b ON b.canonical_name = t.technology_name AND b.rn = 1)
SELECT printf('CH%04d', pos) AS chunk_id,
       'Technology: ' || technology_name || ' | Category: ' || coalesce(category_name, 'Unresolved') || ' | Architecture: ' || coalesce(layer, 'Unresolved') AS content,
       [technology_name] AS technology, [technology_id] AS technology_ids,
       CASE WHEN category_name IS NULL THEN []::VARCHAR[] ELSE [category_name] END AS category,
       CASE WHEN layer IS NULL THEN []::VARCHAR[] ELSE [layer] END AS architecture_layer,
       []::VARCHAR[] AS company, 'DIRECT' AS evidence_type, source_id
FROM c
"""

QUARANTINED_FLOW_FRAGMENTS_SQL = r"""
SELECT source_id, source_row_number, source_line_number, frag AS flow_fragment_raw, trim(category_raw) AS category_raw,
       CAST(len(regexp_split_to_array(frag, '\s*(?:→|->)\s*')) AS INTEGER) AS parts,
       'ambiguous_flow_fragment' AS resolution_status
FROM (SELECT *, trim(flow_fragment_raw) AS frag FROM (SELECT DISTINCT * FROM flow_cells))
WHERE frag <> '' AND len(regexp_split_to_array(frag, '\s*(?:→|->)\s*')) <> 2
"""

SINGLE_ARROW_RELATIONS_SQL = r"""
WITH f AS (
  SELECT source_id, source_row_number, t.flow_fragment_raw, regexp_split_to_array(t.flow_fragment_raw, '\s*(?:→|->)\s*') AS parts
  FROM (SELECT DISTINCT * FROM flow_cells) c CROSS JOIN LATERAL (SELECT trim(c.flow_fragment_raw) AS flow_fragment_raw) t
  WHERE t.flow_fragment_raw <> ''),
e AS (SELECT source_id, source_row_number, flow_fragment_raw, trim(parts[1]) AS src, trim(parts[2]) AS dst FROM f WHERE len(parts) = 2),
a AS (SELECT DISTINCT trim(regexp_replace(lower(alias), '[^0-9a-zA-Z가-힣+#.]+', ' ', 'g')) AS k, canonical_name
      FROM term_aliases WHERE origin = 'config' AND canonical_name IS NOT NULL),
s AS (SELECT e.*, coalesce(a.canonical_name, e.src) AS source_technology_name FROM e
      LEFT JOIN a ON a.k = trim(regexp_replace(lower(e.src), '[^0-9a-zA-Z가-힣+#.]+', ' ', 'g'))),
d AS (SELECT s.*, coalesce(a.canonical_name, s.dst) AS target_technology_name FROM s
      LEFT JOIN a ON a.k = trim(regexp_replace(lower(s.dst), '[^0-9a-zA-Z가-힣+#.]+', ' ', 'g')))
SELECT d.source_id, d.source_row_number, d.flow_fragment_raw, d.source_technology_name, d.target_technology_name,
       cs.technology_id AS source_technology_id, ct.technology_id AS target_technology_id,
       'flows_to' AS relation_type, 'DIRECT' AS evidence_type,
       CASE WHEN cs.technology_id IS NOT NULL AND ct.technology_id IS NOT NULL THEN 'resolved' ELSE 'unresolved_technology' END AS resolution_status
FROM d LEFT JOIN tech_catalog cs ON cs.technology_name = d.source_technology_name
       LEFT JOIN tech_catalog ct ON ct.technology_name = d.target_technology_name
"""

BRONZE_CLAIMS_TYPED_SQL = r"""
SELECT extract_record_id, source_id,
  CASE WHEN regexp_full_match(trim(source_row_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(source_row_number) AS INTEGER) END AS source_row_number,
  CASE WHEN regexp_full_match(trim(source_line_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(source_line_number) AS INTEGER) END AS source_line_number,
  source_row_sha256, source_cell,
  CASE WHEN regexp_full_match(trim(item_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(item_number) AS INTEGER) END AS item_number,
  evidence_type, category_raw, technology_raw, resolution_status,
  CAST(try_strptime(nullif(regexp_extract(landed_path, '^[^/]*/[^/]*/([0-9]{4}/[0-9]{2}/[0-9]{2})(/|$)', 1), ''), '%Y/%m/%d') AS DATE) AS load_date
FROM tech_claims
"""

TECHNOLOGY_NAME_KEYS_SQL = r"""
SELECT DISTINCT technology_raw, trim(regexp_replace(lower(technology_raw), '[^0-9a-zA-Z가-힣+#.]+', ' ', 'g')) AS name_key
FROM (SELECT regexp_replace(technology_raw, '^[ws]+|[ws]+$', '', 'g') AS technology_raw FROM tech_claims)
WHERE technology_raw <> ''
""".replace("[ws]", _WS)

TECHNOLOGY_DIMENSION_SQL = r"""
SELECT technology_id, technology_name, min(category_raw) AS category_name, min(source_id) AS source_id
FROM (""" + CURATE_TECHNOLOGY_SILVER_SQL + r""") GROUP BY technology_id, technology_name
"""
