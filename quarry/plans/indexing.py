"""Loading the chunk search index, searching it and counting its facets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ids import with_dense_rank
from quarry.functions.text import empty_str_array
from quarry.operators import retrieval
from quarry.sources import files

LIST_FACETS = ["technology", "technology_ids", "category", "architecture_layer", "company"]
VALUE_FACETS = ["evidence_type", "source_id"]


class EmptyIndexInput(ValueError):
    pass


def load_index(spark: SparkSession, records: DataFrame, out: str, existing: DataFrame | None = None) -> DataFrame:
    """Upsert chunk records into the index by chunk id and write its term postings.

    An empty input is an error and writes nothing."""
    if records.isEmpty():
        raise EmptyIndexInput("no chunk records to index")
    index = retrieval.build_index(records, existing)
    files.table_overwrite(index, f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    files.table_overwrite(retrieval.term_postings(docs), f"{out}/postings")
    return docs


def merge_index(spark: SparkSession, records: DataFrame, out: str, stored: str | None = None) -> DataFrame:
    """Bring the index under ``stored`` up to date with new chunk records and write it to the new folder ``out``.

    Reads only the stored index and ``records``; texts of unchanged chunks are not taken apart again. Each chunk keeps its
    record of the latest export, so that late or repeated batches do no harm, and chunks without a new record stay.
    Returns the index with ``change``: whether the chunk was created, updated in any field, or left unchanged.
    Without ``stored`` the index starts empty."""
    fields = [c for c in retrieval.CHUNK_COLUMNS if c != "chunk_id"]
    version = ["exported_at", "line_id"]
    records = records.select("chunk_id", *fields, *version)
    batch = records.groupBy("chunk_id").agg(F.max_by(F.struct(*fields, *version), F.struct(*version)).alias("new"))
    before = spark.read.parquet(f"{stored}/documents") if stored else records.limit(0).withColumn("terms", F.lit(0))
    both = before.select("chunk_id", F.struct(*fields, *version).alias("old"), "terms").join(batch, "chunk_id", "full")

    def part(record: str, names: list[str]) -> Column:
        return F.struct(*(F.col(f"{record}.{n}") for n in names))

    created = F.col("old").isNull()
    newer = created | F.coalesce(part("new", version) > part("old", version), F.lit(False)) & F.col("new").isNotNull()
    updated = newer & ~part("old", fields).eqNullSafe(part("new", fields))
    change = F.when(created, "created").when(updated, "updated").otherwise("unchanged")
    merged = both.select("chunk_id", F.when(newer, F.col("new")).otherwise(F.col("old")).alias("r"), "terms", change.alias("change"))
    merged = merged.select("chunk_id", "r.*", "terms", "change")
    merged = merged.withColumn("searchable", retrieval.searchable_text(merged))
    terms = F.when(F.col("change") == "unchanged", F.col("terms")).otherwise(F.size(retrieval.tokens("searchable")))
    files.table_overwrite(merged.withColumn("terms", terms.cast("int")), f"{out}/documents")

    index = spark.read.parquet(f"{out}/documents")
    changed = index.where("change <> 'unchanged'")
    counts = retrieval.term_counts(changed)
    if stored:
        counts = spark.read.parquet(f"{stored}/term_counts").join(changed.select("chunk_id"), "chunk_id", "left_anti").unionByName(counts)
    files.table_overwrite(counts, f"{out}/term_counts")
    files.table_overwrite(retrieval.term_postings(index, spark.read.parquet(f"{out}/term_counts")), f"{out}/postings")
    return index


def accepted(filters: dict[str, list[str]]) -> Column:
    """Whether a chunk has an accepted value in every filtered field; fields without accepted
    values do not filter."""
    unknown = set(filters) - {*LIST_FACETS, *VALUE_FACETS}
    if unknown:
        raise ValueError(f"no such fields to filter by: {sorted(unknown)}")
    passes = F.lit(True)
    for field, values in filters.items():
        if values:
            passes &= F.col(field).isin(values) if field in VALUE_FACETS else F.arrays_overlap(field, F.array(*map(F.lit, values)))
    return passes


def search_index(spark: SparkSession, index: str, questions: DataFrame, filters: dict[str, list[str]] | None = None, k: int = 5) -> DataFrame:
    """The ``k`` best keyword hits per question among the accepted chunks of a stored index, with
    their records.

    Scores are those of the whole index; the filter is applied before chunks are scored and cut."""
    documents = spark.read.parquet(f"{index}/documents")
    if documents.isEmpty():
        raise EmptyIndexInput(f"the index at {index} is empty")
    postings = spark.read.parquet(f"{index}/postings")
    if filters:
        postings = postings.join(documents.where(accepted(filters)).select("chunk_id"), "chunk_id", "left_semi")
    hits = retrieval.keyword_topk(questions, postings, k)
    return hits.join(documents, "chunk_id").select(
        "question_id", "rank", "chunk_id", "score", "content", "source_id", "technology", "technology_ids", "category",
        "architecture_layer", "evidence_type", "company",
    )


def _facet_values(chunks: DataFrame, *keep: str) -> DataFrame:
    """``facet`` and ``value`` of everything the chunks hold in the seven fields, each value once per chunk."""

    def pairs(facet: str, items: Column) -> Column:
        return F.transform(F.coalesce(items, empty_str_array()), lambda x: F.struct(F.lit(facet).alias("facet"), x.alias("value")))

    lists = [pairs(f, F.array_distinct(f)) for f in LIST_FACETS] + [pairs(f, F.array(f)) for f in VALUE_FACETS]
    return chunks.select(*keep, F.inline(F.flatten(F.array(*lists)))).where("value is not null")


def chunk_facets(index: DataFrame, layers: list[str] | None) -> DataFrame:
    """Value counts of the seven facets over chunks whose layers overlap ``layers``, in one pass."""
    chunks = index.where(accepted({"architecture_layer": layers or []}))
    return _facet_values(chunks).groupBy("facet", "value").agg(F.count(F.lit(1)).alias("chunks"))


def store_facets(index: DataFrame, out: str) -> None:
    """Store which chunks have each facet value: a bitmap for every block of 32,768 chunks that holds the value."""
    values = _facet_values(with_dense_rank(index, [F.col("chunk_id").asc()], "_place"), "_place")
    blocks = values.groupBy("facet", "value", F.bitmap_bucket_number("_place").alias("block"))
    files.table_overwrite(blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("chunks")), f"{out}/facets")


def filter_panel(spark: SparkSession, index: str, filters: dict[str, list[str]]) -> DataFrame:
    """How many chunks each facet value would leave beside the filters on all other fields.

    Reads only what ``store_facets`` wrote. A field's own filter does not narrow its values. Accepted values (``selected``)
    are there even if no chunk has them; other values only with a chunk."""
    accepted({field: [] for field in filters})  # refuses unknown fields
    bitmaps = spark.read.parquet(f"{index}/facets")
    chosen = sorted({(field, value) for field, values in filters.items() for value in values or ()})
    filtered = {field for field, _ in chosen}
    selected = spark.createDataFrame([(*c, True) for c in chosen], "facet string, value string, selected boolean")

    passing = bitmaps.join(selected, ["facet", "value"]).groupBy("facet", "block").agg(F.bitmap_or_agg("chunks").alias("passing"))
    # A chunk must pass the filters of all other fields, so a block that lacks one of them has none to count.
    fields = F.array(*map(F.lit, LIST_FACETS + VALUE_FACETS))
    others = passing.select("block", "passing", F.explode(F.array_except(fields, F.array("facet"))).alias("facet"))
    needed = len(filtered) - F.col("facet").isin(*filtered).cast("int") if filtered else F.lit(0)
    others = others.groupBy("facet", "block").agg(F.bitmap_and_agg("passing").alias("passing"), F.count("*").alias("n")).where(F.col("n") == needed)

    left = bitmaps.join(others, ["facet", "block"], "left").where(F.col("passing").isNotNull() | (needed == 0))
    both = left.select("facet", "value", "block", F.explode(F.array("chunks", F.coalesce("passing", "chunks"))).alias("chunks"))
    counts = both.groupBy("facet", "value", "block").agg(F.bitmap_count(F.bitmap_and_agg("chunks")).alias("chunks"))
    counts = counts.groupBy("facet", "value").agg(F.sum("chunks").alias("chunks")).where("chunks > 0")
    return counts.join(selected, ["facet", "value"], "full").select(
        "facet", "value", F.coalesce("chunks", F.lit(0)).cast("long").alias("chunks"), F.coalesce("selected", F.lit(False)).alias("selected"),
    )
