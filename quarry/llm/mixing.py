"""Mixing a corpus towards target shares of tokens by iterative proportional fitting.

The corpus is first summed up by every combination of source, language and topic. Raking scales the
token weights of these cells to each dimension's target shares in turn until all hold, and never
above what a cell has. Documents are then sampled with the probability that their cell's weight asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import freeze

DIMENSIONS = ("source", "lang", "topic")
#: Default targets: a value's share of tokens to this power, so large values shrink and small ones grow.
FLATTEN = 0.7
#: The sample is as large as it can be with values of at most this share of all tokens falling short of their target.
FALLING_SHORT = 0.05
SWEEPS = 12
#: Sweeps planned as one query; between them the few cells are written down.
SWEEPS_AT_ONCE = 3
#: Cells whose rates are broadcast; more are joined by a shuffle.
BROADCAST_CELLS = 50_000
#: Words that name a topic, the letters they have at least, and the share of documents that hold them at most.
TOPICS = 16
TOPIC_LETTERS = 9
TOPIC_SPREAD = 0.1
#: What tokenizers first split texts into: ideographs, words, up to three digits, or a run of marks.
TOKEN = r"[\x{2E80}-\x{FFFF}]|\p{L}++|\p{N}{1,3}+|[^\s\p{L}\p{N}]++"


def word_tokens(text: Column) -> Column:
    """How many words, ideographs, numbers and runs of marks a text has."""
    return F.regexp_count(text, F.lit(TOKEN))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{{TOPIC_LETTERS},}}+"), F.lit(0))


def topic_words(docs: DataFrame) -> list[str]:
    """The ``TOPICS`` long words in most documents, leaving out those that are in too many to tell them apart."""
    words = docs.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    spread = F.greatest(F.lit(docs.count() * TOPIC_SPREAD), F.lit(1))
    held = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") <= spread)
    return [r.word for r in held.orderBy(F.desc("n"), "word").limit(TOPICS).collect()]


def topic(text: Column, words: list[str]) -> Column:
    """The topic word that a text uses most, of equals the last by name; null if it has none."""
    if not words:
        return F.lit(None).cast("string")
    used = F.filter(_words(text), lambda w: w.isin(words))
    uses = lambda found: F.transform(F.array_distinct(found), lambda w: F.struct(F.size(F.filter(found, lambda u: u == w)).alias("uses"), w.alias("word")))
    # Bound to a variable, the words of a text are looked up once.
    return F.transform(F.array(used), lambda found: F.array_max(uses(found)))[0].word


def flattened_targets(cells: DataFrame, dimension: str, power: float = FLATTEN) -> DataFrame:
    """``value`` and ``share``: the tokens of each value to ``power``; raking scales them to a sum of 1."""
    return cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def sample_size(cells: DataFrame, name: str, shares: DataFrame) -> float:
    """The tokens of the largest sample in which values of at most ``FALLING_SHORT`` of all tokens miss their share."""
    reach = _by_value(cells, name, shares).where("share > 0 and tokens > 0").withColumn("reach", F.col("tokens") / F.col("share"))
    return reach.agg(F.percentile("reach", FALLING_SHORT, F.col("tokens")) * F.sum("share")).first()[0] or 0.0


def _by_value(cells: DataFrame, name: str, shares: DataFrame) -> DataFrame:
    held = cells.groupBy(F.col(name).alias("v")).agg(F.sum("tokens").alias("tokens"))
    return held.join(shares.groupBy("value").agg(F.max("share").alias("share")), F.col("v").eqNullSafe(F.col("value"))).select("value", "share", "tokens")


def within_reach(cells: DataFrame, name: str, shares: DataFrame, size: float) -> DataFrame:
    """``value`` and ``share`` in tokens of a sample of ``size``, no value above what it has.

    What small values lack is spread over the others by their shares."""
    values = freeze(_by_value(cells, name, shares))
    scale, wanted = 0.0, size / (values.agg(F.sum("share")).first()[0] or 1.0)
    while wanted > scale * (1 + 1e-6):
        scale = wanted
        full = F.col("share") * scale >= F.col("tokens")
        whole, rest = values.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("share")))).first()
        wanted = (size - (whole or 0)) / rest if rest else scale
    return values.select("value", F.least(F.col("share") * scale, F.col("tokens")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = SWEEPS) -> DataFrame:
    """``cells`` with ``weight``: tokens scaled so that each dimension has its targets.

    ``targets`` gives ``value`` and ``share`` for each dimension, in the unit of ``tokens``. No weight passes
    the tokens of its cell; the other cells of the value make up for it. A value without a target gets no weight."""
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name, shares in targets.items():
        shares = shares.groupBy(F.col("value").alias("v")).agg(F.max("share").alias(f"{name}_share"))
        fitted = fitted.join(shares, F.col(name).eqNullSafe(F.col("v")), "left").drop("v")
    fitted = freeze(fitted)
    weight, tokens = F.col("weight"), F.col("tokens")
    for sweep in range(sweeps):
        for name in targets:
            value, goal = Window.partitionBy(name), F.coalesce(F.col(f"{name}_share"), F.lit(0.0))
            total, full = F.sum("weight").over(value), F.sum(F.when(weight >= tokens, weight).otherwise(0.0)).over(value)
            raised = F.least(tokens, weight * (goal - full) / F.nullif(total - full, F.lit(0.0)))
            scaled = F.when(goal <= total, weight * goal / F.nullif(total, F.lit(0.0))).when(weight < tokens, raised).otherwise(weight)
            fitted = fitted.withColumn("weight", F.coalesce(scaled, F.lit(0.0)))
        if (sweep + 1) % SWEEPS_AT_ONCE == 0 or sweep + 1 == sweeps:
            fitted = freeze(fitted)
    return fitted.drop(*(f"{name}_share" for name in targets))


def mix(docs: DataFrame, tokens: Column, dimensions: dict[str, Column], targets: dict[str, DataFrame] | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``keep_probability`` and ``sampled``.

    ``tokens`` is a document's size and ``dimensions`` names its values. Without ``targets`` each
    dimension is flattened. No document is repeated: a value with fewer tokens than its target is kept whole, and the
    others share what it lacks. The draw depends on ``seed``, ``doc_id`` and the text only, so it is the same on every run.
    Nulls are values like any other; a null size counts as 0, and documents of that size in cells without tokens are dropped."""
    keys = {f"mix_{name}": value for name, value in dimensions.items()}
    named = docs.withColumns({**keys, "mix_tokens": F.coalesce(tokens, F.lit(0)).cast("long")})
    cells = freeze(named.groupBy(*keys).agg(F.sum("mix_tokens").alias("tokens")))
    wanted = {k: targets[k.removeprefix("mix_")] if targets else flattened_targets(cells, k) for k in keys}
    size = min(sample_size(cells, k, shares) for k, shares in wanted.items())
    rates = rake(cells, {k: within_reach(cells, k, shares, size) for k, shares in wanted.items()})
    rates = rates.select(*(F.col(k).alias(f"{k}_of") for k in keys), F.coalesce(F.col("weight") / F.nullif(F.col("tokens"), F.lit(0)), F.lit(0.0)).alias("keep_probability"))
    if cells.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    joined = named.drop("keep_probability", "sampled").join(rates, same)
    return joined.withColumn("sampled", draw < F.col("keep_probability")).drop(*keys, *(f"{k}_of" for k in keys), "mix_tokens")
