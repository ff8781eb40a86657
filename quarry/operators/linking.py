"""Linking free-text flows into a directed graph of catalog technologies.

``flow_stages -> stage_mentions -> flow_edges -> validate_edges -> insert_missing_edges``, with
alias discovery feeding the matching dictionary. Dictionary matching is an equi-join on short
grams (``quarry.functions.matching``) followed by a greedy fold per distinct stage text, so
identical stage texts are matched once and no text is compared with every term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.matching import first_per_key, greedy_accept, occurrences, sort_by_pos
from quarry.functions.text import (
    ARROW_RE,
    ARROWS,
    BR_RE,
    UWS,
    key_tokens,
    raw_key,
    semantic_key,
    squish,
    trim_ws,
)

EDGE_COLUMNS = ["source_technology_id", "target_technology_id", "relation_type", "evidence_type", "source_id"]

# Trailing Korean words stripped from mined tokens ("supplied to", "storage/integration",
# "analysis structure", "analysis", "operation", "link", "integration", "use", "based",
# "processing").
MINED_SUFFIX_RE = f"(에{UWS}*공급|저장.?통합|분석{UWS}*구조|분석|운영|연동|통합|활용|기반|처리)$"

# Separators that cut flow text into alias tokens: the arrows, then / · + , |.
MINING_SEPARATORS = ARROWS + ["/", "·", "+", ",", "|"]

# Line separators as Python's str.splitlines() knows them.
LINE_BREAKS_RE = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"

# Symbols profiled in flow text: the arrows, then / + , · |.
PROFILE_PATTERNS = ARROWS + ["/", "+", ",", "·", "|"]

# Separators that cut flow text into report tokens: the arrows, then / + , · >.
TOKEN_SEPARATORS = ARROWS + ["/", "+", ",", "·", ">"]


def _alternation(symbols: list[str]) -> str:
    import re

    return "(?:" + "|".join(re.escape(s) for s in symbols) + ")"


# ---------------------------------------------------------------------------------------------
# Keys and aliases


def catalog_semantic_keys(catalog: DataFrame) -> DataFrame:
    rk = raw_key("technology_name")
    return catalog.select("technology_id", "technology_name", rk.alias("raw_key")).withColumn(
        "semantic_key", semantic_key(F.col("raw_key"))
    )


def valid_alias_seeds(aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Configured aliases whose target is a catalog name and differs from the alias."""
    c = aliases.where((F.col("origin") == "config") & F.col("canonical_name").isNotNull()).select(
        trim_ws("alias").alias("alias"), trim_ws("canonical_name").alias("canonical_name")
    )
    c = c.where((F.col("alias") != "") & (F.col("alias") != F.col("canonical_name")))
    names = catalog.select(F.col("technology_name").alias("canonical_name")).distinct()
    return c.join(names, "canonical_name", "left_semi").select("alias", "canonical_name").distinct()


def fuzzy_alias_matches(aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Best catalog name per hinted alias by key scores (100 raw key, 95 semantic key, 80
    semantic containment), ranked by score, token-count gap and name length; ties abstain.

    Scores come from equi-joins on keys and gram joins for containment, never from comparing
    every alias with every name."""
    hints = aliases.where(F.col("origin") == "hint").select(trim_ws("alias").alias("alias"), "hints")
    items_hint = hints.select("alias", F.explode_outer("hints").alias("text")).where(F.col("text").isNotNull())
    items_hint = items_hint.withColumn("kind", F.lit("hint"))
    items_alias = hints.select("alias", F.col("alias").alias("text"), F.lit("alias").alias("kind")).distinct()
    items = items_alias.unionByName(items_hint).withColumn("rk", raw_key("text")).withColumn(
        "sk", semantic_key(F.col("rk"))
    )
    items = items.distinct()

    cat = catalog_semantic_keys(catalog).select(
        F.col("technology_name").alias("name"), F.col("raw_key").alias("c_raw"), F.col("semantic_key").alias("c_sem")
    ).distinct()

    s100 = items.where(F.col("rk") != "").join(cat, F.col("rk") == F.col("c_raw")).select("alias", "name", F.lit(100).alias("score"))
    s95 = items.where(F.col("sk") != "").join(cat, F.col("sk") == F.col("c_sem")).select("alias", "name", F.lit(95).alias("score"))
    long_hints = items.where((F.col("kind") == "hint") & (F.length("sk") >= 4)).select("alias", "sk").distinct()
    named = cat.where(F.col("c_sem") != "")
    in_name = occurrences(named, "c_sem", long_hints, "sk", min_len=4).select("alias", "name")
    in_hint = occurrences(long_hints, "sk", named, "c_sem", min_len=1).select("alias", "name")
    s80 = in_name.unionByName(in_hint).distinct().withColumn("score", F.lit(80))
    scored = s100.unionByName(s95).unionByName(s80).groupBy("alias", "name").agg(F.max("score").alias("score"))

    # Fewest semantic tokens of any non-empty hint, else of the alias itself.
    hint_tokens = items.where((F.col("kind") == "hint") & (F.col("text") != "")).groupBy("alias").agg(
        F.min(F.size(key_tokens(F.col("sk")))).alias("hint_tokens")
    )
    alias_tokens = items_alias.select("alias", F.size(key_tokens(semantic_key(raw_key("alias")))).alias("alias_tokens"))
    tokens = alias_tokens.join(hint_tokens, "alias", "left").select(
        "alias", F.coalesce("hint_tokens", "alias_tokens").alias("min_tokens")
    )
    name_tokens = cat.select("name", F.size(key_tokens(F.col("c_sem"))).alias("name_tokens"), F.length("name").alias("name_len"))
    ranked = scored.join(tokens, "alias").join(name_tokens, "name").withColumn(
        "rank_key",
        F.struct(
            F.col("score").alias("score"),
            (-F.abs(F.col("name_tokens") - F.col("min_tokens"))).alias("gap"),
            (-F.col("name_len")).alias("len"),
        ),
    )
    best = ranked.groupBy("alias").agg(F.max("rank_key").alias("best"))
    top = ranked.join(best, "alias").where(F.col("rank_key") == F.col("best"))
    chosen = top.groupBy("alias").agg(
        F.countDistinct("name").alias("names"), F.min("name").alias("canonical_name"), F.max("score").alias("score")
    )
    return chosen.where((F.col("names") == 1) & (F.col("alias") != F.col("canonical_name"))).select(
        "alias", "canonical_name", F.col("score").cast("int").alias("score")
    )


def mining_tokens(flow_cells: DataFrame) -> DataFrame:
    """Distinct alias candidates cut from flow text (2 to 80 characters, suffix removed)."""
    flows = flow_cells.select(trim_ws("flow_fragment_raw").alias("flow")).where(F.col("flow") != "")
    cut = F.regexp_replace("flow", _alternation(MINING_SEPARATORS), "\n")
    parts = F.split(cut, LINE_BREAKS_RE, -1)
    t = flows.select(F.explode(parts).alias("token"))
    t = t.select(trim_ws(F.regexp_replace(squish("token"), MINED_SUFFIX_RE, "")).alias("token"))
    return t.where(F.length("token").between(2, 80)).distinct()


def mined_aliases(flow_cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flow tokens whose semantic key (3+ characters) names exactly one catalog technology."""
    tokens = mining_tokens(flow_cells).withColumn("sk", semantic_key(raw_key("token"))).where(F.length("sk") >= 3)
    cat = catalog_semantic_keys(catalog).select(F.col("technology_name").alias("name"), F.col("semantic_key").alias("sk"))
    unique = cat.where(F.col("sk") != "").groupBy("sk").agg(
        F.countDistinct("name").alias("names"), F.min("name").alias("canonical_name")
    ).where(F.col("names") == 1)
    return tokens.join(unique, "sk").where(F.col("token") != F.col("canonical_name")).select(
        F.col("token").alias("alias"), "canonical_name"
    )


def discover_aliases(seeds: DataFrame, fuzzy: DataFrame, mined: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union of seeded, fuzzy and mined aliases; ``origin`` is the first source of each pair."""
    parts = [
        seeds.select("alias", "canonical_name", F.lit(0).alias("p")),
        fuzzy.select("alias", "canonical_name", F.lit(1).alias("p")),
        mined.select("alias", "canonical_name", F.lit(2).alias("p")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("alias", trim_ws("alias"))
    u = u.where((F.col("alias") != "") & (F.col("canonical_name") != "") & (F.col("alias") != F.col("canonical_name")))
    names = catalog.select(F.col("technology_name").alias("canonical_name")).distinct()
    u = u.join(names, "canonical_name", "left_semi")
    g = u.groupBy("alias", "canonical_name").agg(F.min("p").alias("p"))
    origin = F.element_at(F.array(F.lit("seed"), F.lit("fuzzy"), F.lit("mined")), F.col("p") + 1)
    return g.select("alias", "canonical_name", origin.alias("origin"))


def term_dictionary(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Lower-cased matching terms: catalog names (3+ characters) and aliases (2+) of catalog
    names, each pointing to a technology id; one term may point to several ids."""
    names = catalog.select("technology_id", "technology_name")
    from_names = names.select(
        F.lower(trim_ws("technology_name")).alias("term"), "technology_id", F.col("technology_name").alias("canonical_name")
    ).where(F.length("term") >= 3)
    a = aliases.select(trim_ws("alias").alias("alias"), "canonical_name").where(F.length("alias") >= 2)
    from_aliases = a.join(names.withColumnRenamed("technology_name", "canonical_name"), "canonical_name").select(
        F.lower("alias").alias("term"), "technology_id", "canonical_name"
    )
    d = from_names.unionByName(from_aliases).groupBy("term", "technology_id").agg(F.min("canonical_name").alias("canonical_name"))
    return d.select("term", "technology_id", "canonical_name", F.length("term").cast("int").alias("term_length"))


# ---------------------------------------------------------------------------------------------
# Stages, mentions and edges


def flow_text(c) -> Column:
    """A flow with line-break markup and line breaks as spaces, white space collapsed, trimmed."""
    no_br = F.regexp_replace(F.coalesce(c, F.lit("")), BR_RE, " ")
    return squish(F.regexp_replace(no_br, "[\r\n]", " "))


def flow_fragments(flow_cells: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Distinct (source_id, flow) fragments; the source id is trimmed and empty when null."""
    f = flow_cells.select(
        F.coalesce(trim_ws("source_id"), F.lit("")).alias("source_id"), flow_text(F.col("flow_fragment_raw")).alias("flow")
    )
    if not keep_blank:
        f = f.where(F.col("flow") != "")
    return f.distinct()


def flow_stages(flow_cells: DataFrame) -> DataFrame:
    """Ordered, non-empty stages of each fragment, split on the seven arrows."""
    f = flow_fragments(flow_cells)
    pieces = F.filter(F.transform(F.split("flow", f"{UWS}*{ARROW_RE}{UWS}*", -1), trim_ws), lambda s: s != "")
    f = f.withColumn("_p", pieces).withColumn("stage_count", F.size("_p").cast("int"))
    s = f.select("source_id", "flow", "stage_count", F.posexplode("_p").alias("_i", "stage"))
    return s.select("source_id", "flow", (F.col("_i") + 1).cast("int").alias("stage_no"), "stage", "stage_count")


def match_texts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Greedy longest-term-first matches in each distinct ``text``.

    ``terms`` has ``term, technology_id, canonical_name``. Returns ``text, mention_no,
    technology_id, canonical_name, position`` (0-based), one row per kept mention."""
    t = terms.select("term", "technology_id", "canonical_name").where(F.length("term") >= 1)
    occ = occurrences(texts.select("text").distinct(), "text", t, "term", min_len=2)
    cand = F.struct(
        (-F.col("term_len")).alias("neg_len"),
        F.col("term").alias("k1"),
        F.col("technology_id").alias("k2"),
        (F.col("pos") - 1).alias("pos"),
        F.col("term_len").alias("len"),
        F.col("canonical_name").alias("name"),
    )
    per_text = occ.groupBy("text").agg(F.sort_array(F.collect_list(cand)).alias("cands"))
    acc = per_text.select("text", greedy_accept("cands").alias("acc"))
    acc = acc.select("text", sort_by_pos("acc").alias("acc"))
    kept = acc.select("text", first_per_key("acc", "k2").alias("kept"))
    m = kept.select("text", F.posexplode("kept").alias("_i", "m"))
    return m.select(
        "text",
        (F.col("_i") + 1).cast("int").alias("mention_no"),
        F.col("m.k2").alias("technology_id"),
        F.col("m.name").alias("canonical_name"),
        F.col("m.pos").cast("int").alias("position"),
    )


def stage_mentions(stages: DataFrame, terms: DataFrame) -> DataFrame:
    """Technologies mentioned in each stage, numbered in text order."""
    s = stages.withColumn("text", F.lower("stage"))
    m = match_texts(s.select("text"), terms)
    return s.join(m, "text").select("source_id", "flow", "stage_no", "mention_no", "technology_id", "canonical_name", "position")


def flow_edges(mentions: DataFrame) -> DataFrame:
    """Every mention of stage i to every mention of stage i+1, self pairs dropped.

    A stage with text but no mention has no rows, so it breaks the chain by itself."""
    a = mentions.select("source_id", "flow", "stage_no", F.col("technology_id").alias("source_technology_id"))
    b = mentions.select(
        "source_id", "flow", (F.col("stage_no") - 1).alias("stage_no"), F.col("technology_id").alias("target_technology_id")
    )
    e = a.join(b, ["source_id", "flow", "stage_no"]).where(F.col("source_technology_id") != F.col("target_technology_id"))
    return e.select(
        "source_id", "flow", "stage_no", "source_technology_id", "target_technology_id",
        F.lit("flows_to").alias("relation_type"), F.lit("DIRECT").alias("evidence_type"),
    ).distinct()


def flow_resolution_status(flow_cells: DataFrame, stages: DataFrame, edges: DataFrame) -> DataFrame:
    """Resolution status per fragment, blank fragments included."""
    frags = flow_fragments(flow_cells, keep_blank=True)
    counts = stages.select("source_id", "flow", "stage_count").distinct()
    ec = edges.groupBy("source_id", "flow").agg(F.count(F.lit(1)).alias("edge_count"))
    f = frags.join(counts, ["source_id", "flow"], "left").join(ec, ["source_id", "flow"], "left")
    f = f.withColumn("edge_count", F.coalesce("edge_count", F.lit(0)).cast("long"))
    status = (
        F.when(F.col("flow") == "", "EMPTY_FLOW")
        .when(F.coalesce("stage_count", F.lit(0)) < 2, "NO_EXPLICIT_DIRECTION")
        .when(F.col("edge_count") == 0, "NO_ADJACENT_TECHNOLOGY_PAIR")
        .otherwise("RESOLVED")
    )
    return f.select("source_id", "flow", F.substring("flow", 1, 500).alias("flow_preview"), status.alias("status"), "edge_count")


def validate_edges(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-null, non-self, deduplicated edges whose ends are both catalog ids."""
    e = candidates.where(
        F.col("source_technology_id").isNotNull()
        & F.col("target_technology_id").isNotNull()
        & (F.col("source_technology_id") != "")
        & (F.col("target_technology_id") != "")
        & (F.col("source_technology_id") != F.col("target_technology_id"))
    ).select(*EDGE_COLUMNS).distinct()
    ids = catalog.select("technology_id").distinct()
    e = e.join(ids.withColumnRenamed("technology_id", "source_technology_id"), "source_technology_id", "left_semi")
    e = e.join(ids.withColumnRenamed("technology_id", "target_technology_id"), "target_technology_id", "left_semi")
    return e.select(*EDGE_COLUMNS)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def missing_edges(fact: DataFrame, new: DataFrame) -> DataFrame:
    """New edges absent from the fact on all five columns (nulls compared as equal)."""
    n = new.select(*EDGE_COLUMNS).distinct()
    f = fact.select(*EDGE_COLUMNS).distinct()
    return n.join(f, _null_safe_on(n, f, EDGE_COLUMNS), "left_anti")


def insert_counts(fact: DataFrame, inserted: DataFrame) -> DataFrame:
    """``rows_before, rows_inserted, rows_after`` of an idempotent insert."""
    before = fact.agg(F.count(F.lit(1)).alias("rows_before"))
    added = inserted.agg(F.count(F.lit(1)).alias("rows_inserted"))
    return before.crossJoin(added).select(
        "rows_before", "rows_inserted", (F.col("rows_before") + F.col("rows_inserted")).alias("rows_after")
    )


def edge_quality_gate(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Violation counts per check of candidate edges, in one pass over the edges."""
    ids = catalog.select("technology_id").distinct()
    e = edges.join(
        ids.select(F.col("technology_id").alias("source_technology_id"), F.lit(True).alias("_src_ok")),
        "source_technology_id", "left",
    ).join(
        ids.select(F.col("technology_id").alias("target_technology_id"), F.lit(True).alias("_dst_ok")),
        "target_technology_id", "left",
    )
    agg = e.agg(
        F.count_if(F.col("source_technology_id").isNull() | F.col("_src_ok").isNull()).alias("orphan_source"),
        F.count_if(F.col("target_technology_id").isNull() | F.col("_dst_ok").isNull()).alias("orphan_target"),
        F.count_if(F.col("source_technology_id") == F.col("target_technology_id")).alias("self_edge"),
        F.count_if(~F.coalesce(F.col("relation_type") == "flows_to", F.lit(False))).alias("bad_relation_type"),
        F.count_if(~F.coalesce(F.col("evidence_type").isin("DIRECT", "INDIRECT"), F.lit(False))).alias("bad_evidence_type"),
        F.count_if(F.col("source_id").isNull() | (trim_ws("source_id") == "")).alias("empty_source_id"),
        F.count(F.lit(1)).alias("_n"),
    ).withColumn("empty_result", F.when(F.col("_n") == 0, 1).otherwise(0).cast("long"))
    checks = ["orphan_source", "orphan_target", "self_edge", "bad_relation_type", "bad_evidence_type", "empty_source_id", "empty_result"]
    stacked = agg.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations")) for c in checks]))
    )
    return stacked.withColumn("passed", F.col("violations") == 0)


def technology_overview(catalog: DataFrame, edges: DataFrame, company_facts: DataFrame | None = None) -> DataFrame:
    """Edge and company counts per catalog technology, each side aggregated before joining."""
    out = edges.groupBy(F.col("source_technology_id").alias("technology_id")).agg(
        F.count(F.lit(1)).alias("outgoing_edges"), F.countDistinct("target_technology_id").alias("distinct_targets")
    )
    inc = edges.groupBy(F.col("target_technology_id").alias("technology_id")).agg(F.count(F.lit(1)).alias("incoming_edges"))
    c = catalog.select("technology_id", "technology_name").join(out, "technology_id", "left").join(inc, "technology_id", "left")
    if company_facts is not None:
        comp = company_facts.groupBy("technology_id").agg(F.countDistinct("company_id").alias("company_count"))
        c = c.join(comp, "technology_id", "left")
    else:
        c = c.withColumn("company_count", F.lit(None).cast("long"))
    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return c.select("technology_id", "technology_name", z("outgoing_edges"), z("incoming_edges"), z("distinct_targets"), z("company_count"))


def relation_type_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("relation_type", "evidence_type").agg(F.count(F.lit(1)).alias("edges"))


# ---------------------------------------------------------------------------------------------
# Flow text reports


def flow_pattern_profile(flow_cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fragments containing each symbol, any arrow, and at least one or two catalog names."""
    frags = flow_cells.select(squish("flow_fragment_raw").alias("flow")).where(F.col("flow") != "").distinct()
    names = catalog.select(F.lower("technology_name").alias("term"), "technology_id").where(F.length("term") >= 1)
    texts = frags.select(F.col("flow"), F.lower("flow").alias("text"))
    occ = occurrences(texts.select("text").distinct(), "text", names, "term", min_len=1)
    first = occ.groupBy("text", "term", "technology_id").agg(F.min("pos").alias("pos"), F.first("term_len").alias("term_len"))
    cand = F.struct(
        (-F.col("term_len")).alias("neg_len"),
        F.col("technology_id").alias("k1"),
        F.col("term").alias("k2"),
        F.col("pos").alias("pos"),
        F.col("term_len").alias("len"),
    )
    per_text = first.groupBy("text").agg(F.sort_array(F.collect_list(cand)).alias("cands"))
    names_found = per_text.select("text", F.size(greedy_accept("cands")).alias("names"))
    t = texts.join(names_found, "text", "left").withColumn("names", F.coalesce("names", F.lit(0)))
    counts = [F.count_if(F.instr("flow", p) > 0).alias(f"p{i}") for i, p in enumerate(PROFILE_PATTERNS)]
    any_arrow = F.count_if(F.col("flow").rlike(ARROW_RE)).alias("any_arrow")
    agg = t.agg(*counts, any_arrow, F.count_if(F.col("names") >= 1).alias("one_name"), F.count_if(F.col("names") >= 2).alias("two_names"))
    labels = [(f"p{i}", p) for i, p in enumerate(PROFILE_PATTERNS)] + [("any_arrow", "any_arrow"), ("one_name", "one_name"), ("two_names", "two_names")]
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(label).alias("pattern"), F.col(c).cast("long").alias("fragments")) for c, label in labels]))
    )


def unmatched_token_topk(flow_cells: DataFrame, catalog: DataFrame, k: int = 40, examples: int = 3) -> DataFrame:
    """The ``k`` most frequent flow tokens equal to no catalog name (ignoring case), with up
    to ``examples`` distinct flows each. Examples are chosen only for the top tokens, with a
    per-token row limit that Spark applies before the shuffle."""
    flows = flow_cells.distinct().select(squish("flow_fragment_raw").alias("flow")).where(F.col("flow") != "")
    cut = F.regexp_replace("flow", _alternation(TOKEN_SEPARATORS), "|")
    toks = flows.select("flow", F.explode(F.split(cut, r"\|", -1)).alias("token"))
    toks = toks.select("flow", squish("token").alias("token")).where(F.length("token") >= 2)
    names = catalog.select(F.lower("technology_name").alias("_l")).distinct()
    toks = toks.join(names, F.lower(toks["token"]) == names["_l"], "left_anti")
    top = toks.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")).orderBy(
        F.col("occurrences").desc(), F.col("token").asc()
    ).limit(k)
    pairs = toks.select("token", "flow").distinct().join(top.select("token"), "token", "left_semi")
    w = Window.partitionBy("token").orderBy("flow")
    ex = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= examples).groupBy("token").agg(
        F.array_sort(F.collect_list("flow")).alias("examples")
    )
    return top.join(ex, "token").select("token", F.col("occurrences").cast("long"), "examples").orderBy(
        F.col("occurrences").desc(), F.col("token").asc()
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB); ``[ws]`` is Unicode white space.

_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]"
_TRIM = "regexp_replace({c}, '^[ws]+|[ws]+$', '', 'g')"
_RAW_KEY = (
    "trim(regexp_replace(replace(lower(" + _TRIM + "), '&', ' and '), '[^0-9a-z가-힣]+', ' ', 'g'))"
)

CATALOG_SEMANTIC_KEYS_SQL = r"""
SELECT technology_id, technology_name, raw_key,
       array_to_string(list_filter(string_split(raw_key, ' '),
         lambda t: t <> '' AND t NOT IN ('microsoft', 'azure', 'service', 'services', 'database', 'analytics')), ' ') AS semantic_key
FROM (SELECT *, {rk} AS raw_key FROM tech_catalog)
""".replace("{rk}", _RAW_KEY.format(c="technology_name")).replace("[ws]", _WS)

VALID_ALIAS_SEEDS_SQL = r"""
SELECT DISTINCT a.alias, a.canonical_name FROM (
  SELECT {a} AS alias, {c} AS canonical_name FROM term_aliases WHERE origin = 'config' AND canonical_name IS NOT NULL) a
WHERE a.alias <> '' AND a.alias <> a.canonical_name AND a.canonical_name IN (SELECT technology_name FROM tech_catalog)
""".replace("{a}", _TRIM.format(c="alias")).replace("{c}", _TRIM.format(c="canonical_name")).replace("[ws]", _WS)

FLOW_STAGES_SQL = r"""
WITH f AS (
  SELECT DISTINCT coalesce({sid}, '') AS source_id,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(flow_fragment_raw, '(?i)<br\s*/?>', ' ', 'g'), '[\r\n]', ' ', 'g'),
                        '[ws]+', ' ', 'g'), '^[ws]+|[ws]+$', '', 'g') AS flow
  FROM flow_cells),
p AS (
  SELECT source_id, flow,
         list_filter(list_transform(regexp_split_to_array(flow, '[ws]*(?:→|->|⇒|➜|⟶|=>|—>)[ws]*'),
                                    lambda x: regexp_replace(x, '^[ws]+|[ws]+$', '', 'g')), lambda x: x <> '') AS parts
  FROM f WHERE flow <> '')
SELECT source_id, flow, CAST(generate_subscripts(parts, 1) AS INTEGER) AS stage_no, unnest(parts) AS stage,
       CAST(len(parts) AS INTEGER) AS stage_count
FROM p
""".replace("{sid}", _TRIM.format(c="source_id")).replace("[ws]", _WS)
