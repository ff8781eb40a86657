"""Column expressions for text normalisation, matching keys and splitting rules.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it runs inside the
JVM and joins whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it (Unicode White_Space plus the four
# information separators U+001C..U+001F), written for Java regular expressions.
UWS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# The seven arrow forms that join flow stages.
ARROWS = ["→", "->", "⇒", "➜", "⟶", "=>", "—>"]
ARROW_RE = "(?:" + "|".join(a.replace("-", r"\-") for a in ARROWS) + ")"

# Line-break markup inside a table cell: <br>, <br/>, <br /> in any case.
BR_RE = r"(?i)<br\s*/?>"

# Words dropped from semantic matching keys.
SEMANTIC_STOPWORDS = ["microsoft", "azure", "service", "services", "database", "analytics"]


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst may otherwise inline a large expression into every place that refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Trim U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col_(c))


def trim_ws(c) -> Column:
    """Trim all Unicode white space, no-break space and line breaks included."""
    return F.regexp_replace(col_(c), f"^{UWS}+|{UWS}+$", "")


def collapse_ws(c) -> Column:
    """Turn every run of Unicode white space into one space."""
    return F.regexp_replace(col_(c), f"{UWS}+", " ")


def squish(c) -> Column:
    """Collapse Unicode white space runs and trim."""
    return trim_ws(collapse_ws(c))


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(trim_ws(c) == "", F.lit(None).cast("string")).otherwise(c)


def name_key(c) -> Column:
    """Matching key of a technology name: lower case, every run outside 0-9 a-z A-Z,
    Hangul syllables, ``+ # .`` becomes one space, trimmed. ``C#`` and ``C++`` stay apart."""
    lowered = F.lower(F.coalesce(col_(c), F.lit("")))
    return F.trim(F.regexp_replace(lowered, r"[^0-9a-zA-Z가-힣+#.]+", " "))


def raw_key(c) -> Column:
    """Raw relation key: trim, lower, ``&`` to `` and ``, runs outside 0-9 a-z Hangul to one space."""
    lowered = F.lower(trim_ws(F.coalesce(col_(c), F.lit(""))))
    replaced = F.regexp_replace(F.replace(lowered, F.lit("&"), F.lit(" and ")), r"[^0-9a-z가-힣]+", " ")
    return F.trim(replaced)


def key_tokens(key: Column) -> Column:
    """Space-separated tokens of a key, empty array for an empty key."""
    return F.filter(F.split(key, " "), lambda t: t != "")


def semantic_key(raw: Column, stopwords: list[str] | None = None) -> Column:
    """Tokens of a raw key without the stop words, joined by one space (repeats kept)."""
    stop = F.array(*[F.lit(w) for w in (stopwords or SEMANTIC_STOPWORDS)])
    return F.array_join(F.filter(key_tokens(raw), lambda t: ~F.array_contains(stop, t)), " ")


def to_int(c) -> Column:
    """Integer value of text that is, after trimming spaces, an optional sign and digits within
    int range; null otherwise."""
    t = F.trim(col_(c).cast("string"))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def br_items(c) -> Column:
    """Items of a cell split on line-break markup, trimmed, blanks dropped, order kept."""
    parts = F.split(F.coalesce(col_(c), F.lit("")), BR_RE, -1)
    return F.filter(F.transform(parts, trim_ws), lambda x: x != "")


def arrow_split(c, arrows_re: str = ARROW_RE, ws: str = UWS) -> Column:
    """Split on an arrow pattern together with the white space around it (empty pieces kept)."""
    return F.split(col_(c), f"{ws}*{arrows_re}{ws}*", -1)


def utc_day(ts) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def prefixed_id(prefix: str, rank: Column, width: int = 4) -> Column:
    """``prefix`` plus a zero-padded rank; wider ranks keep all digits, so ids stay unique."""
    return F.format_string(f"{prefix}%0{width}d", rank)


def empty_str_array() -> Column:
    return F.array().cast("array<string>")


def string_list(c) -> Column:
    """Array of strings or an empty array when null."""
    return F.coalesce(col_(c), empty_str_array())


def parse_load_date(path) -> Column:
    """The date of a ``bronze/<entity>/yyyy/MM/dd/...`` path, null when the path has none."""
    text = F.regexp_extract(col_(path), r"^[^/]*/[^/]*/([0-9]{4}/[0-9]{2}/[0-9]{2})(?:/|$)", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy/MM/dd"))


def date_lit(d: date | str) -> Column:
    return F.lit(str(d)).cast("date")
