"""Question validation, the domain guard and answer grounding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.matching import occurrences
from quarry.functions.text import collapse_ws, empty_str_array, trim_ws

MAX_QUESTION_CHARS = 4000

# Words too generic to prove a question is about the knowledge domain.
GENERIC_TERMS = ["ai", "bi", "data", "portal", "backend", "analysis", "service", "services", "cloud", "api"]
MIN_TERM_CHARS = 4

REASON_TERM = "AUTHORITATIVE_TECH_TERM"
REASON_SCORE = "SEARCH_SCORE_PASS"
REASON_BELOW = "SEARCH_SCORE_BELOW_DOMAIN_THRESHOLD"
METHOD_MIDPOINT = "MIDPOINT_SEPARATED_CALIBRATION"
METHOD_CEILING = "NEGATIVE_CEILING_WITH_TECH_TERM_OVERRIDE"
BLOCKED = "BLOCKED_OUT_OF_DOMAIN"
DEFAULT_FALLBACK = "No grounded information was found."
DEFAULT_REFUSAL = "No supporting evidence was found in the knowledge base for this question."


def question_validate(questions: DataFrame) -> DataFrame:
    """Raw length 1 to 4,000, then not blank after trimming Unicode white space."""
    q = F.col("question")
    trimmed = trim_ws(q)
    reason = (
        F.when(q.isNull() | ~F.length(q).between(1, MAX_QUESTION_CHARS), F.lit("length"))
        .when(trimmed == "", F.lit("blank"))
    )
    v = questions.select("question_id", trimmed.alias("_t"), reason.alias("reason"))
    v = v.withColumn("valid", F.col("reason").isNull())
    return v.select("question_id", "valid", F.when(F.col("valid"), F.col("_t")).alias("question"), "reason")


def valid_questions(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("valid")).select("question_id", "question")


def normalize_text(c) -> F.Column:
    """Trim, lower case, and every run of Unicode white space to one space."""
    return collapse_ws(F.lower(trim_ws(c)))


def domain_terms(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    names = catalog.select(normalize_text("technology_name").alias("term"))
    conf = aliases.where(F.col("origin") == "config").select(normalize_text("alias").alias("term"))
    t = names.unionByName(conf).where(F.length("term") >= MIN_TERM_CHARS)
    return t.where(~F.col("term").isin(GENERIC_TERMS)).distinct()


def domain_term_hit(questions: DataFrame, terms: DataFrame) -> DataFrame:
    """Whether each question contains an authoritative term as a substring."""
    q = questions.select("question_id", normalize_text("question").alias("text"))
    hits = occurrences(q, "text", terms, "term", min_len=MIN_TERM_CHARS).select("question_id").distinct()
    return questions.select("question_id").join(hits.withColumn("term_hit", F.lit(True)), "question_id", "left").select(
        "question_id", F.coalesce("term_hit", F.lit(False)).alias("term_hit")
    )


def threshold_calibrate(labelled: DataFrame) -> DataFrame:
    """Keyword-score threshold from labelled scores (``in_domain``, ``max_score``).

    Midpoint of the lowest positive and highest negative when they separate, else 1.2 times the
    highest negative. An empty class or a threshold at or below 0 gives no row."""
    a = labelled.agg(
        F.min(F.when(F.col("in_domain"), F.col("max_score"))).alias("min_positive"),
        F.max(F.when(~F.col("in_domain"), F.col("max_score"))).alias("max_negative"),
        F.count_if(F.col("in_domain")).alias("positives"),
        F.count_if(~F.col("in_domain")).alias("negatives"),
    )
    a = a.withColumn("separated", F.col("min_positive") > F.col("max_negative"))
    a = a.withColumn(
        "threshold",
        F.when(F.col("separated"), (F.col("min_positive") + F.col("max_negative")) / 2).otherwise(1.2 * F.col("max_negative")),
    ).withColumn("method", F.when(F.col("separated"), F.lit(METHOD_MIDPOINT)).otherwise(F.lit(METHOD_CEILING)))
    a = a.where((F.col("positives") > 0) & (F.col("negatives") > 0) & (F.col("threshold") > 0))
    return a.select(
        F.col("threshold").cast("double"), "method", F.col("min_positive").cast("double"), F.col("max_negative").cast("double"),
        "separated", F.col("positives").cast("long"), F.col("negatives").cast("long"),
    )


def domain_assess(term_hits: DataFrame, scores: DataFrame, threshold) -> DataFrame:
    """In domain on a term hit, else on a keyword score at or above the threshold. Without a
    calibrated threshold (null) only term hits pass."""
    t = threshold if isinstance(threshold, F.Column) else F.lit(float(threshold))
    j = term_hits.join(scores, "question_id", "left").withColumn("max_score", F.coalesce("max_score", F.lit(0.0)))
    j = j.withColumn("threshold", t.cast("double"))
    j = j.withColumn("in_domain", F.col("term_hit") | F.coalesce(F.col("max_score") >= F.col("threshold"), F.lit(False)))
    reason = F.when(F.col("term_hit"), F.lit(REASON_TERM)).when(F.col("in_domain"), F.lit(REASON_SCORE)).otherwise(F.lit(REASON_BELOW))
    return j.select("question_id", "term_hit", "max_score", "threshold", F.coalesce("in_domain", F.lit(False)).alias("in_domain"), reason.alias("reason"))


def grounding_assemble(questions: DataFrame, hits: DataFrame, texts: DataFrame | None, fallback_text: str = DEFAULT_FALLBACK) -> DataFrame:
    """Answers grounded exactly when retrieval found hits; ids and citations from hits only.

    ``hits`` has ``question_id, rank, chunk_id, technology_ids``; ``texts`` has
    ``question_id, answer_text`` for questions whose model was called."""
    per_q = hits.groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "chunk_id", "technology_ids"))).alias("_h")
    )
    per_q = per_q.select(
        "question_id",
        F.transform("_h", lambda h: h["chunk_id"]).alias("_ids"),
        F.array_sort(
            F.array_distinct(F.filter(F.flatten(F.transform("_h", lambda h: h["technology_ids"])), lambda x: x.isNotNull() & (x != "")))
        ).alias("_tech"),
    )
    j = questions.select("question_id").join(per_q, "question_id", "left")
    if texts is not None:
        j = j.join(texts.select("question_id", "answer_text"), "question_id", "left")
    else:
        j = j.withColumn("answer_text", F.lit(None).cast("string"))
    grounded = F.col("_ids").isNotNull() & (F.size("_ids") > 0)
    text = trim_ws("answer_text")
    answer = F.when(grounded & F.coalesce(text != "", F.lit(False)), text).otherwise(F.lit(fallback_text))
    return j.select(
        "question_id",
        answer.alias("answer"),
        grounded.alias("grounded"),
        F.coalesce("_ids", empty_str_array()).alias("citation_chunk_ids"),
        F.coalesce("_ids", empty_str_array()).alias("retrieved_chunk_ids"),
        F.coalesce("_tech", empty_str_array()).alias("grounded_technology_ids"),
    )


def answer_guard(answers: DataFrame, assessments: DataFrame, refusal_text: str = DEFAULT_REFUSAL) -> DataFrame:
    """Out-of-domain answers lose grounding, citations and ids and get the refusal text;
    retrieved chunk ids stay."""
    j = answers.join(assessments.select("question_id", "in_domain"), "question_id")
    out = ~F.col("in_domain")
    return j.select(
        "question_id",
        F.when(out, F.lit(refusal_text)).otherwise(F.col("answer")).alias("answer"),
        F.when(out, F.lit(False)).otherwise(F.col("grounded")).alias("grounded"),
        F.when(out, empty_str_array()).otherwise(F.col("citation_chunk_ids")).alias("citation_chunk_ids"),
        "retrieved_chunk_ids",
        F.when(out, empty_str_array()).otherwise(F.col("grounded_technology_ids")).alias("grounded_technology_ids"),
        F.when(out, F.lit(BLOCKED)).alias("guard_status"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB); ``[ws]`` is Unicode white space.

_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]"

QUESTION_VALIDATE_SQL = r"""
SELECT question_id, reason IS NULL AS valid, CASE WHEN reason IS NULL THEN t END AS question, reason
FROM (
  SELECT question_id, regexp_replace(question, '^[ws]+|[ws]+$', '', 'g') AS t,
         CASE WHEN question IS NULL OR length(question) NOT BETWEEN 1 AND 4000 THEN 'length'
              WHEN regexp_replace(question, '^[ws]+|[ws]+$', '', 'g') = '' THEN 'blank' END AS reason
  FROM questions)
""".replace("[ws]", _WS)
