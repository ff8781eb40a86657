"""Answering a batch of questions: validate, assess, retrieve, generate, ground, guard, log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import empty_str_array
from quarry.operators import block_search, grounding, requests, retrieval
from quarry.session import freeze
from quarry.sources import files
from quarry.sources.tables import Tables, table_exists

TOP_K = 5


def log_answers(spark: SparkSession, answers: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Add answered questions to the request fact and technology bridge under ``out``.

    Answers already logged keep their keys and add nothing. An answer that names an unknown technology
    gets no bridge rows and is listed in ``<out>/unknown_technologies``. Question texts are not
    stored. Returns the whole fact with the technology keys of each request."""
    fact, bridge = f"{out}/request_facts", f"{out}/request_tech_links"
    asked = answers.withColumn("request_id", F.col("question_id").cast("string"))
    named = asked.select("request_id", F.explode("grounded_technology_ids").alias("technology_id"))
    keys = named.join(catalog.select("technology_id", "technology_key"), "technology_id", "left").groupBy("request_id").agg(
        F.array_sort(F.collect_set("technology_key")).alias("known"),
        F.array_sort(F.collect_set(F.when(F.col("technology_key").isNull(), F.col("technology_id")))).alias("unknown"),
    )
    rows = asked.join(keys, "request_id", "left").select(
        "request_id",
        F.current_timestamp().alias("request_timestamp"),
        F.lit("success").alias("status"),
        F.lit(None).cast("int").alias("latency_ms"),
        F.size(F.array_distinct("retrieved_chunk_ids")).alias("retrieved_chunk_count"),
        (F.size("citation_chunk_ids") > 0).alias("citation_flag"),
        F.lit(None).cast("smallint").alias("feedback_score"),
        F.lit(None).cast("string").alias("error_type"),
        F.lit(None).cast("string").alias("model_name"),
        F.when(F.size("unknown") == 0, F.col("known")).otherwise(F.array().cast("array<long>")).alias("technology_keys"),
        F.coalesce("unknown", empty_str_array()).alias("unknown"),
    )
    logged = spark.read.parquet(fact) if table_exists(spark, fact) else spark.createDataFrame([], "request_id string, request_key long")
    new = freeze(requests.surrogate_keys(logged, rows))
    new.where(F.size("unknown") > 0).select("request_id", "unknown").write.mode("append").parquet(f"{out}/unknown_technologies")
    new.select(*requests.FACT_COLUMNS, "technology_keys").write.mode("append").parquet(fact)

    # Derived from the whole fact, so a run that ended between the two writes is made good by the next.
    links = spark.read.parquet(fact).select("request_key", F.explode("technology_keys").alias("technology_key"))
    if table_exists(spark, bridge):
        links = freeze(links.join(spark.read.parquet(bridge), ["request_key", "technology_key"], "left_anti"))
    links.write.mode("append").parquet(bridge)
    return spark.read.parquet(fact)


def guard_and_reconcile(spark: SparkSession, answers: DataFrame, assessments: DataFrame, refusal_text: str, out: str, log: str) -> DataFrame:
    """Guard answers and reconcile the request log at ``log`` for the blocked ones.

    The reconciled fact and bridge go to ``out``."""
    files.table_overwrite(grounding.answer_guard(answers, assessments, refusal_text), f"{out}/guarded")
    guarded = spark.read.parquet(f"{out}/guarded")
    blocked = guarded.where(F.col("guard_status").isNotNull()).select(F.col("question_id").cast("string").alias("request_id"))
    fixed, remaining = requests.reconcile_blocked(spark.read.parquet(f"{log}/request_facts"), spark.read.parquet(f"{log}/request_tech_links"), blocked)
    files.table_overwrite(fixed.select(*requests.FACT_COLUMNS), f"{out}/request_facts")
    files.table_overwrite(remaining, f"{out}/request_tech_links")
    return guarded


def answer_batch(spark: SparkSession, root: str, out: str, generator: Callable | None = None,
                 fallback_text: str = grounding.DEFAULT_FALLBACK, refusal_text: str = grounding.DEFAULT_REFUSAL) -> DataFrame:
    """Answers for a question batch; the model runs only for in-domain questions with hits."""
    t = Tables(spark, root)
    validated = grounding.question_validate(t.questions)
    files.table_overwrite(validated.where(~F.col("valid")), f"{out}/rejected_questions")
    q = grounding.valid_questions(validated)
    index = retrieval.build_index(retrieval.chunk_records(t.chunk_lines))
    files.table_overwrite(index, f"{out}/index")
    index = spark.read.parquet(f"{out}/index")
    hits = block_search.keyword_topk(q, block_search.searchable_chunks(index), TOP_K)
    files.table_overwrite(hits, f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")
    labelled = validated.where(F.col("valid")).join(t.questions.select("question_id", "in_domain"), "question_id")
    labelled = labelled.where(F.col("in_domain").isNotNull())
    cal = grounding.threshold_calibrate(retrieval.best_scores(labelled, hits).join(labelled.select("question_id", "in_domain"), "question_id"))
    term_hits = grounding.domain_term_hit(q, grounding.domain_terms(t.tech_catalog, t.term_aliases))
    assess = grounding.domain_assess(term_hits.join(cal.select("threshold"), F.lit(True), "left"), retrieval.best_scores(q, hits), F.col("threshold"))
    in_domain = assess.where(F.col("in_domain")).select("question_id")
    prompts = retrieval.prompt_assemble(q.join(in_domain, "question_id", "left_semi"), hits, index)
    texts = retrieval.answer_generate(prompts, generator)
    files.table_overwrite(texts, f"{out}/generated")
    texts = spark.read.parquet(f"{out}/generated")
    answers = grounding.grounding_assemble(q, retrieval.hits_with_records(hits, index), texts, fallback_text)
    guarded = grounding.answer_guard(answers, assess, refusal_text)
    files.table_overwrite(guarded, f"{out}/answers")
    answered = spark.read.parquet(f"{out}/answers")
    log_answers(spark, answered, t.tech_catalog, f"{out}/log")
    return answered
