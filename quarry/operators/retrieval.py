"""Retrieval over the chunk index: keyword (BM25), vector, approximate vector and hybrid search,
prompt assembly and answer generation, all for a table of questions at once.

Keyword search joins question terms with term postings, so a question touches only the chunks
that share a term with it. Exact vector search joins the non-zero components of question and
chunk vectors on their dimension, which for the sparse default embedding touches only chunks
sharing a hashed term; ``cell_search`` holds the approximate search. Top-k per question is a ``row_number``
filter, which Spark turns into a per-partition limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.ids import with_dense_rank
from quarry.functions.text import empty_str_array, let, trim_ws

TOKEN_RE = r"[\p{L}\p{N}]+"
K1 = 1.2
B = 0.75
RRF_K = 60
DEFAULT_DIM = 256

LIST_FIELDS = ["technology", "technology_ids", "category", "architecture_layer", "company"]
CHUNK_COLUMNS = ["chunk_id", "content", *LIST_FIELDS, "evidence_type", "source_id"]


def tokens(c) -> Column:
    """Maximal runs of Unicode letters or digits of the lower-cased text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TOKEN_RE), 0)


# ---------------------------------------------------------------------------------------------
# Chunk records and the index


def _string_list(v: Column, name: str) -> Column:
    f = F.try_variant_get(v, f"$.{name}", "variant")
    t = F.schema_of_variant(f)
    items = (
        F.when(t.startswith("ARRAY"), F.try_variant_get(v, f"$.{name}", "array<string>"))
        .when(t == "STRING", F.array(F.try_variant_get(v, f"$.{name}", "string")))
        .otherwise(empty_str_array())
    )
    items = F.coalesce(items, empty_str_array())
    return F.filter(F.transform(items, trim_ws), lambda x: x.isNotNull() & (x != ""))


def chunk_records(lines: DataFrame) -> DataFrame:
    """Parse exported chunk JSON Lines; blank, malformed or id-less lines are skipped."""
    v = F.try_parse_json("raw")
    p = lines.withColumn("_v", v)
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    id_v = F.try_variant_get("_v", "$.chunk_id", "variant")
    cid = F.when(F.schema_of_variant(id_v) == "STRING", trim_ws(F.try_variant_get("_v", "$.chunk_id", "string")))
    p = p.withColumn("chunk_id", cid).where(is_obj & F.coalesce(F.col("chunk_id") != "", F.lit(False)))

    def text(name: str) -> Column:
        return trim_ws(F.try_variant_get("_v", f"$.{name}", "string")).alias(name)

    return p.select(
        "line_id", "export_path", "exported_at", "chunk_id", text("content"),
        *[_string_list(F.col("_v"), n).alias(n) for n in LIST_FIELDS],
        text("evidence_type"), text("source_id"),
    )


def searchable_text(df: DataFrame) -> Column:
    parts = F.concat(F.array("content"), F.col("technology"), F.col("category"), F.col("company"))
    return F.array_join(F.filter(parts, lambda x: x.isNotNull()), " ")


def latest_chunks(records: DataFrame) -> DataFrame:
    """The record of each chunk id from the latest export (larger line id on a tie)."""
    payload = F.struct(*[F.col(c) for c in CHUNK_COLUMNS if c != "chunk_id"])
    g = records.groupBy("chunk_id").agg(F.max_by(payload, F.struct("exported_at", "line_id")).alias("r"))
    return g.select("chunk_id", *[F.col(f"r.{c}").alias(c) for c in CHUNK_COLUMNS if c != "chunk_id"])


def build_index(records: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Index documents keyed by chunk id with their searchable text and token count.

    With ``existing``, documents of chunk ids not in ``records`` are kept (upsert by id)."""
    docs = latest_chunks(records)
    if existing is not None:
        kept = existing.select(*CHUNK_COLUMNS).join(docs.select("chunk_id"), "chunk_id", "left_anti")
        docs = kept.unionByName(docs.select(*CHUNK_COLUMNS))
    docs = docs.withColumn("searchable", searchable_text(docs))
    return docs.withColumn("terms", F.size(tokens("searchable")).cast("int"))


def term_counts(index: DataFrame) -> DataFrame:
    """How often (``f``) each chunk holds each of its terms; depends on no other chunk."""
    return index.select("chunk_id", "terms", F.explode(tokens("searchable")).alias("term")).groupBy("term", "chunk_id", "terms").agg(
        F.count(F.lit(1)).alias("f")
    )


def term_postings(index: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """BM25 weight of each (term, chunk): ``idf * f * (k1 + 1) / (f + k1 * (1 - b + b * dl / avgdl))``.

    ``counts`` are the stored ``term_counts`` of the index, if there are any."""
    tf = term_counts(index) if counts is None else counts
    stats = index.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("terms").alias("avgdl"))
    df_t = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    p = tf.join(df_t, "term").crossJoin(stats)
    idf = F.log(1 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("f") + K1 * (1 - B + B * F.col("terms") / F.col("avgdl"))
    return p.select("term", "chunk_id", (idf * F.col("f") * (K1 + 1) / norm).alias("weight"))


def top_k(hits: DataFrame, score_col: str, k: int | None, key: str = "question_id") -> DataFrame:
    """Best ``k`` rows per question, or all ranked, by score rounded to 6 decimals, then chunk id."""
    w = Window.partitionBy(key).orderBy(F.round(score_col, 6).desc(), F.col("chunk_id").asc())
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def keyword_scores(questions: DataFrame, postings: DataFrame) -> DataFrame:
    q = questions.select("question_id", F.explode(F.array_distinct(tokens("question"))).alias("term"))
    s = q.join(postings, "term").groupBy("question_id", "chunk_id").agg(F.sum("weight").alias("score"))
    return s.where(F.col("score") > 0)


def keyword_topk(questions: DataFrame, postings: DataFrame, k: int | None = 5) -> DataFrame:
    """The ``k`` best BM25 chunks per question; questions without hits have no rows."""
    hits = top_k(keyword_scores(questions, postings), "score", k)
    return hits.select("question_id", "rank", "chunk_id", F.round("score", 6).alias("score"))


def best_scores(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Best keyword score per question, 0 without hits."""
    best = hits.groupBy("question_id").agg(F.max("score").alias("max_score"))
    return questions.select("question_id").join(best, "question_id", "left").select(
        "question_id", F.coalesce("max_score", F.lit(0.0)).cast("double").alias("max_score")
    )


# ---------------------------------------------------------------------------------------------
# Embeddings and vector search


def hashed_embedding(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """Signed feature hashing of the text's tokens into ``dim`` buckets.

    Runs in the JVM and needs no model; it stands in when no embedding model is supplied.
    Buckets are sorted once, so each vector entry is a sum over one contiguous run."""
    hashed = F.transform(
        tokens(text),
        lambda t: F.struct(
            F.pmod(F.xxhash64(t), F.lit(dim)).cast("int").alias("b"),
            F.when(F.pmod(F.xxhash64(F.concat(t, F.lit("#"))), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("s"),
        ),
    )

    def build(h: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(dim - 1)),
            lambda i: F.aggregate(F.filter(h, lambda x: x["b"] == i), F.lit(0.0), lambda acc, x: acc + x["s"]),
        )

    return let(F.array_sort(hashed), build)


def unit(vec: Column) -> Column:
    """The vector scaled to length 1; null for a zero vector."""

    def scale(v: Column) -> Column:
        return let(
            F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)),
            lambda norm: F.when(norm > 0, F.transform(v, lambda x: (x / norm).cast("float"))),
        )

    return let(vec, scale)


def text_embed(df: DataFrame, text_col: str, embedder: Callable | None = None, dim: int = DEFAULT_DIM, out_col: str = "embedding") -> DataFrame:
    """Add a fixed-size unit vector for ``text_col``.

    ``embedder`` maps a list of texts to a list of vectors (for example a local model); it runs
    on executors over Arrow batches. Without one, signed feature hashing is used."""
    if embedder is None:
        return df.withColumn(out_col, unit(hashed_embedding(F.col(text_col), dim)))
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.ArrayType(T.FloatType()))
    def _embed(batches):
        for texts in batches:
            vectors = embedder([t if t is not None else "" for t in texts.tolist()])
            yield pd.Series([list(map(float, v)) for v in vectors])

    return df.withColumn(out_col, unit(_embed(F.col(text_col))))


SPARSE_BUCKETS = 1 << 20


def hashed_components(df: DataFrame, key: str, text_col: str, buckets: int = SPARSE_BUCKETS) -> DataFrame:
    """Non-zero entries ``(key, dim, v)`` of the signed feature-hashing embedding of a text, unit
    length, without materialising the vector.

    With about a million buckets two texts share a dimension essentially only when they share a
    token, so joining on the dimension touches the same pairs as a term join does."""
    t = df.select(key, F.explode(tokens(text_col)).alias("_t"))
    t = t.select(
        key,
        F.pmod(F.xxhash64("_t"), F.lit(buckets)).cast("int").alias("dim"),
        F.when(F.pmod(F.xxhash64(F.concat("_t", F.lit("#"))), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("_s"),
    )
    c = t.groupBy(key, "dim").agg(F.sum("_s").alias("v")).where(F.col("v") != 0)
    norms = c.groupBy(key).agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("_norm"))
    return c.join(norms, key).select(key, "dim", (F.col("v") / F.col("_norm")).alias("v"))


def _unrelated(questions: DataFrame, scores: DataFrame, chunks: DataFrame, k: int) -> DataFrame:
    """Score 0 for the first ``k`` chunks that share no component with a question.

    Only questions with fewer than ``k`` positive scores need them, so the scores of all others are
    left out first. Chunks are numbered, and the ones without a score are the gaps between a
    question's numbers in order. Scores can be negative and many, so they are never gathered in one row."""
    numbered = with_dense_rank(chunks, [F.col("chunk_id").asc()], "_at")
    full = scores.where(F.col("score") > 1e-12).groupBy("question_id").agg(F.count("*").alias("_good")).where(F.col("_good") >= k)
    short = questions.join(full, "question_id", "left_anti")
    seen = scores.join(short, "question_id", "left_semi").join(numbered, "chunk_id").select("question_id", "_at")
    behind_last = short.join(numbered.agg((F.count("*") + 1).alias("_at")))
    in_order = Window.partitionBy("question_id").orderBy("_at")
    edges = seen.union(behind_last).withColumn("_from", F.lag("_at", 1, 0).over(in_order) + 1).where("_from < _at")
    gaps = edges.select("question_id", F.explode(F.sequence("_from", F.least(F.col("_at") - 1, F.col("_from") + k - 1))).alias("_at"))
    first = gaps.withColumn("_nth", F.row_number().over(in_order)).where(F.col("_nth") <= k)
    return first.join(numbered, "_at").select("question_id", "chunk_id", F.lit(0.0).alias("score"))


def sparse_vector_topk(q_components: DataFrame, d_components: DataFrame, k: int | None = 5) -> DataFrame:
    """Exact nearest chunks by cosine of sparse unit vectors.

    Each question with a vector gets ``k`` chunks if there are as many. Without ``k`` every pair that
    shares a component is ranked."""
    q = q_components.withColumnRenamed("v", "qv")
    d = d_components.withColumnRenamed("v", "dv")
    s = q.join(d, "dim").groupBy("question_id", "chunk_id").agg(F.sum(F.col("qv") * F.col("dv")).alias("score"))
    if k is not None:
        s = s.unionByName(_unrelated(q_components.select("question_id").distinct(), s, d_components.select("chunk_id").distinct(), k))
    return top_k(s, "score", k).select("question_id", "rank", "chunk_id", F.round("score", 6).alias("score"))


def _components(df: DataFrame, key: str, vec: str) -> DataFrame:
    c = df.where(F.col(vec).isNotNull()).select(key, F.posexplode(vec).alias("dim", "v"))
    return c.where(F.col("v") != 0)


def vector_scores(q_vecs: DataFrame, d_vecs: DataFrame, vec: str = "embedding") -> DataFrame:
    """Cosine of unit vectors as a sparse dot product: components meet on their dimension."""
    q = _components(q_vecs, "question_id", vec).withColumnRenamed("v", "qv")
    d = _components(d_vecs, "chunk_id", vec).withColumnRenamed("v", "dv")
    return q.join(d, "dim").groupBy("question_id", "chunk_id").agg(F.sum(F.col("qv") * F.col("dv")).alias("score"))


def vector_topk(q_vecs: DataFrame, d_vecs: DataFrame, k: int = 5, vec: str = "embedding") -> DataFrame:
    """Exact nearest chunks by cosine among those that share a non-zero dimension."""
    s = vector_scores(q_vecs, d_vecs, vec)
    return top_k(s, "score", k).select("question_id", "rank", "chunk_id", F.round("score", 6).alias("score"))


def hybrid_topk(keyword_hits: DataFrame, vector_hits: DataFrame, index: DataFrame, k: int = 5) -> DataFrame:
    """Reciprocal rank fusion of two ranked hit lists, with chunk metadata."""
    kw = keyword_hits.select("question_id", "chunk_id", F.col("rank").alias("keyword_rank"))
    vc = vector_hits.select("question_id", "chunk_id", F.col("rank").alias("vector_rank"))
    both = kw.join(vc, ["question_id", "chunk_id"], "full")
    rrf = F.coalesce(1.0 / (RRF_K + F.col("keyword_rank")), F.lit(0.0)) + F.coalesce(1.0 / (RRF_K + F.col("vector_rank")), F.lit(0.0))
    fused = top_k(both.withColumn("score", rrf), "score", k)
    meta = index.select(*CHUNK_COLUMNS)
    return fused.join(meta, "chunk_id").select(
        "question_id", "rank", "chunk_id", F.round("score", 6).alias("score"), "keyword_rank", "vector_rank",
        *[c for c in CHUNK_COLUMNS if c != "chunk_id"],
    )


# ---------------------------------------------------------------------------------------------
# Prompts and answers


def _block(h: Column) -> Column:
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"[{name}="), F.coalesce(value, F.lit("")), F.lit("]"))

    return F.concat_ws(
        "\n",
        line("chunk_id", h["chunk_id"]),
        line("source_id", h["source_id"]),
        line("technology", F.array_join(h["technology"], ", ")),
        line("technology_ids", F.array_join(h["technology_ids"], ", ")),
        line("category", F.array_join(h["category"], ", ")),
        line("architecture_layer", F.array_join(h["architecture_layer"], ", ")),
        line("evidence_type", h["evidence_type"]),
        F.coalesce(h["content"], F.lit("")),
    )


def hits_with_records(hits: DataFrame, index: DataFrame) -> DataFrame:
    return hits.join(index.select(*CHUNK_COLUMNS), "chunk_id")


def prompt_assemble(questions: DataFrame, hits: DataFrame, index: DataFrame) -> DataFrame:
    """The generation prompt per question with hits: question, then blocks in rank order."""
    h = hits_with_records(hits, index)
    per_q = h.groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", *CHUNK_COLUMNS))).alias("_h")
    )
    blocks = F.transform("_h", _block)
    p = per_q.join(questions.select("question_id", "question"), "question_id")
    prompt = F.concat(
        F.lit("QUESTION:\n"), F.col("question"), F.lit("\n\nRETRIEVAL CONTEXT:\n"), F.array_join(blocks, "\n\n---\n\n")
    )
    return p.select("question_id", prompt.alias("prompt"), F.size("_h").cast("int").alias("hits"))


def extractive_answer(prompt: Column) -> Column:
    """Offline stand-in for a language model: the content line of the first retrieved block."""
    return F.regexp_extract(prompt, r"\[evidence_type=[^\]\n]*\]\n([^\n]*)", 1)


def answer_generate(prompts: DataFrame, generator: Callable | None = None) -> DataFrame:
    """Answer text per prompt. Only rows with hits reach the model; ``generator`` maps a list
    of prompts to a list of texts and runs on executors over Arrow batches."""
    with_hits = prompts.where(F.col("hits") > 0)
    if generator is None:
        return with_hits.select("question_id", extractive_answer(F.col("prompt")).alias("answer_text"))

    def run(batches):
        import pandas as pd

        for b in batches:
            texts = generator(b["prompt"].tolist())
            yield pd.DataFrame({"question_id": b["question_id"], "answer_text": list(texts)})

    return with_hits.select("question_id", "prompt").mapInPandas(run, "question_id long, answer_text string")
