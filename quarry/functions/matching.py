"""Dictionary matching of terms inside texts, as equi-joins.

A "text contains term" theta join compares every text with every term. Here each term is keyed
by the gram (a few characters in a row) inside it that the fewest terms have, and by its offset.
Names made of the same words thus part where those words meet. Each text is cut into grams of the
same few lengths; an equi-join on the gram finds candidate places and a substring comparison
confirms them. A text has thousands of grams, so these carry only its hash; the text itself comes
back for the few candidates. A dictionary with a bounded number of terms goes to every task.

The greedy longest-first selection is then a fold over each text's candidate spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import freeze

#: Lengths of the grams that key terms. A term has the longest that fits into it.
GRAM_LENGTHS = [1, 2, 3, 6]
#: Characters of a text that are cut into grams at once; finding a place in a long string takes as long as reading up to it.
PIECE = 128
#: Terms that go to every task; more are shuffled with the grams.
TERMS_TO_EVERY_TASK = 100_000


def _grams(text: Column, lengths: list[int]) -> Column:
    """Structs of 1-based ``pos`` and ``gram`` for every place in a non-empty text where one of the lengths fits."""
    n = F.length(text)
    of_length = lambda size: F.transform(
        F.when(n >= size, F.sequence(F.lit(1), n - size + 1)).otherwise(F.array().cast("array<int>")),
        lambda p: F.struct(p.alias("pos"), F.substring(text, p, F.lit(size)).alias("gram")),
    )
    return F.concat(*map(of_length, lengths))


def _pieces(text: Column, longest: int) -> Column:
    """Structs of ``piece``, ``PIECE`` characters and the rest of grams that begin there, and how many are ``before`` it."""
    return F.transform(
        F.sequence(F.lit(0), F.length(text) - 1, F.lit(PIECE)),
        lambda before: F.struct(before.alias("before"), F.substring(text, before + 1, F.lit(PIECE + longest - 1)).alias("piece")),
    )


def rarest_gram(terms: DataFrame, term_col: str, lengths: list[int]) -> DataFrame:
    """``terms`` with ``gram``, the one inside the term that the fewest terms have, and its 1-based ``offset``."""
    term = F.col(term_col)
    size = F.length(term)
    own = F.when(size < lengths[0], F.array().cast("array<struct<pos:int,gram:string>>"))
    for shorter, longer in zip(lengths, [*lengths[1:], None]):
        own = own.when(size < longer, _grams(term, [shorter])) if longer else own.otherwise(_grams(term, [shorter]))
    parts = terms.select("*", F.inline(own)).withColumn("_held", F.count("*").over(Window.partitionBy("gram")))
    rarest = parts.groupBy(*terms.columns).agg(F.min(F.struct("_held", "pos", "gram")).alias("_rarest"))
    return rarest.select(*terms.columns, F.col("_rarest.gram").alias("gram"), F.col("_rarest.pos").alias("offset"))


def occurrences(texts: DataFrame, text_col: str, terms: DataFrame, term_col: str, min_len: int = 1) -> DataFrame:
    """Every occurrence of every term in every text.

    Returns the columns of both inputs plus ``pos`` (1-based start) and ``term_len``. Terms
    shorter than ``min_len`` are ignored and equal rows of ``terms`` count once. Overlapping occurrences are all reported.
    """
    shortest = max(n for n in GRAM_LENGTHS if n <= min_len)
    lengths = [n for n in GRAM_LENGTHS if n >= shortest]
    keyed = freeze(rarest_gram(terms.where(F.length(term_col) >= min_len), term_col, lengths).withColumn("term_len", F.length(term_col)))
    hashed = texts.where(F.length(text_col) > 0).withColumn("_text", F.xxhash64(text_col))
    pieces = hashed.select("_text", F.col(text_col).alias("_whole")).distinct().select("_text", F.inline(_pieces(F.col("_whole"), lengths[-1])))
    grams = pieces.select("_text", "before", F.inline(_grams(F.col("piece"), lengths))).where(F.col("pos") <= PIECE)
    # The planner takes grams to be as few as their texts and would broadcast them.
    places = grams.join(F.broadcast(keyed), "gram") if keyed.count() <= TERMS_TO_EVERY_TASK else grams.hint("merge").join(keyed, "gram")
    places = places.withColumn("pos", F.col("before") + F.col("pos") - F.col("offset") + 1).where("pos >= 1").drop("gram", "offset", "before")
    found = hashed.hint("merge").join(places, "_text").where(F.substring(F.col(text_col), F.col("pos"), F.col("term_len")) == F.col(term_col))
    return found.drop("_text")


_FOLD = """
aggregate(
  {cands},
  named_struct('acc', filter({cands}, x -> false), 'k1', CAST(NULL AS STRING), 'k2', CAST(NULL AS STRING), 'cur', 0),
  (s, c) -> named_struct(
    'acc', IF(c.pos >= IF(c.k1 <=> s.k1 AND c.k2 <=> s.k2, s.cur, 0)
              AND NOT exists(s.acc, a -> a.pos < c.pos + c.len AND c.pos < a.pos + a.len),
              concat(s.acc, array(c)), s.acc),
    'k1', c.k1,
    'k2', c.k2,
    'cur', IF(c.pos >= IF(c.k1 <=> s.k1 AND c.k2 <=> s.k2, s.cur, 0), c.pos + c.len,
              IF(c.k1 <=> s.k1 AND c.k2 <=> s.k2, s.cur, 0))
  ),
  s -> s.acc
)
"""


def greedy_accept(cands_sql: str) -> Column:
    """Fold candidate spans in priority order and keep those that overlap no accepted span.

    ``cands_sql`` names an array of structs sorted by priority with fields
    ``neg_len, k1, k2, pos, len`` first (plus any payload). For each term (same ``k1, k2``) a
    cursor moves past every occurrence it considers, accepted or not, so occurrences of one
    term are scanned left to right without overlapping each other. An earlier acceptance is
    never undone.
    """
    return F.expr(_FOLD.format(cands=cands_sql))


def sort_by_pos(arr_sql: str) -> Column:
    """Sort an array of spans by ``pos``."""
    return F.expr(f"array_sort({arr_sql}, (a, b) -> CASE WHEN a.pos < b.pos THEN -1 WHEN a.pos > b.pos THEN 1 ELSE 0 END)")


def first_per_key(sorted_col: str, key: str) -> Column:
    """Keep the first span of each ``key`` value in an array already sorted by position."""
    return F.expr(f"filter({sorted_col}, (x, i) -> NOT exists(slice({sorted_col}, 1, i), y -> y.{key} = x.{key}))")
