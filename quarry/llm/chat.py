"""Chat examples with one trainable reply each.

Every assistant turn becomes an example of its own: all turns before it are context, and only its
text is under the loss mask. Turns are marked by control strings; where a text holds such a string,
a backslash breaks it up, and reading back takes the backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
#: Strings that chat tokenizers take as control tokens; none of them survives inside a text.
CONTROLS = (BEGIN, END, "[INST]", "[/INST]")

_TAILS = "|".join(c[1:].replace("[", r"\[").replace("]", r"\]") for c in CONTROLS)


def escape(text: Column) -> Column:
    """Put one more backslash behind the first sign of every control string, broken up or not."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def escape_role(role: Column) -> Column:
    """A role on one line: backslashes are doubled and line feeds become ``\\n``."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    """The role that ``escape_role`` was given."""
    return F.array_join(F.transform(F.split(role, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def examples(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example``, ``formatted``, ``loss_start`` and ``loss_chars``, in characters from 0.

    ``conversations`` has one row per turn with ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Null texts and roles are empty, line breaks in a role are escaped, and
    turns with the same number follow each other by role and text. Turns after the last assistant
    turn, or all if there is none, make one more example that trains nothing, so no turn is lost.
    A null ``conv_id`` is a conversation like any other."""
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    marked = F.transform("turns", lambda t: F.struct(t.role.alias("role"), F.concat(F.lit(BEGIN), escape(escape_role(t.role)), F.lit("\n")).alias("head"), escape(t.text).alias("body")))
    last = F.size("turns") - 1
    picked = F.filter(F.sequence(F.lit(0), last), lambda i: (F.col("turns")[i].role == "assistant") | (i == last))
    each = turns.withColumn("turns", marked).select("conv_id", "turns", F.posexplode(picked).alias("example", "at"))
    reply = F.col("turns")[F.col("at")]
    before = F.concat(F.array_join(F.transform(F.slice("turns", 1, F.col("at")), lambda t: F.concat(t.head, t.body, F.lit(END))), ""), reply.head)
    return (
        each.select("conv_id", "example", before.alias("context"), reply.body.alias("body"), (reply.role == "assistant").alias("trains"))
        .select(
            "conv_id", "example", F.concat("context", "body", F.lit(END)).alias("formatted"),
            F.length("context").cast("long").alias("loss_start"), F.when(F.col("trains"), F.length("body")).otherwise(0).cast("long").alias("loss_chars"),
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read from the formatted text and the mask alone.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break per turn) come from the last
    example, which holds all turns; ``loss_chars`` and ``loss_sha256`` from the masked text of all
    examples in order; ``formatted_chars`` is the length of all examples."""
    masked = F.expr("substring(formatted, cast(loss_start + 1 as int), cast(loss_chars as int))")
    by_conversation = formatted.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", unescape(masked).alias("text")))), lambda e: e.text), "").alias("loss"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    parts = F.filter(F.split("whole", END), lambda p: p != "")
    role_of = lambda p: F.substring_index(p, "\n", 1)
    turns = F.transform(parts, lambda p: F.concat(unescape_role(unescape(F.substr(role_of(p), F.lit(len(BEGIN) + 1)))), unescape(F.substr(p, F.length(role_of(p)) + 1))))
    return by_conversation.select(
        "conv_id",
        F.size(parts).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t, F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
