"""Conversation store: messages, sessions and feedback derived from served exchanges.

Sessions are reduced with ``min``, ``max`` and ``max_by`` only, which Spark combines partially
before the shuffle; a shared session holding a large share of all exchanges therefore reaches
its reducer as one partial row per task. Replayed and late exchanges change nothing unless they
carry newer values, so the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import empty_str_array, trim_ws

VALID_SCORES = [-1, 0, 1]


def session_key(session_header: Column, interaction_id: Column) -> Column:
    s = trim_ws(session_header)
    return F.when(F.coalesce(s, F.lit("")) != "", s).otherwise(interaction_id)


def store_conversations(logged: DataFrame) -> DataFrame:
    """A user and an assistant message per answered exchange, sharing its interaction id."""
    base = logged.select(
        session_key(F.col("session_header"), F.col("interaction_id")).alias("session_id"),
        "interaction_id",
        "question",
        "answer",
        "grounded",
        "citation_chunk_ids",
        "grounded_technology_ids",
        F.col("received_at").alias("created_at"),
    )
    pair = F.array(
        F.struct(
            F.lit("user").alias("role"),
            F.col("question").alias("content"),
            F.lit(None).cast("boolean").alias("grounded"),
            empty_str_array().alias("citation_chunk_ids"),
            empty_str_array().alias("grounded_technology_ids"),
        ),
        F.struct(
            F.lit("assistant").alias("role"),
            F.coalesce(F.col("answer"), F.lit("")).alias("content"),
            F.col("grounded").alias("grounded"),
            F.col("citation_chunk_ids").alias("citation_chunk_ids"),
            F.col("grounded_technology_ids").alias("grounded_technology_ids"),
        ),
    )
    m = base.select("session_id", "interaction_id", "created_at", F.inline(pair))
    return m.select(
        "session_id", "interaction_id", "role", "content", "grounded", "citation_chunk_ids", "grounded_technology_ids", "created_at"
    )


def message_ids(messages: DataFrame) -> DataFrame:
    """A unique, stable id per message: interaction id and role."""
    return messages.withColumn("id", F.concat_ws(":", "interaction_id", "role"))


def _latest_nonempty(value: Column, order: Column) -> Column:
    v = trim_ws(value)
    ok = F.coalesce(v != "", F.lit(False))
    return F.max_by(F.when(ok, v), F.when(ok, order))


def session_upsert(events: DataFrame) -> DataFrame:
    """One row per session: first and last exchange time and the latest non-empty user and
    channel (``anonymous`` and ``unknown`` when none). ``events`` needs ``session_id,
    received_at, exchange_id, user_header, channel_header``."""
    order = F.struct("received_at", "exchange_id")
    s = events.groupBy("session_id").agg(
        F.min("received_at").alias("created_at"),
        F.max("received_at").alias("updated_at"),
        _latest_nonempty(F.col("user_header"), order).alias("user_id"),
        _latest_nonempty(F.col("channel_header"), order).alias("channel"),
    )
    return s.select(
        "session_id",
        F.coalesce("user_id", F.lit("anonymous")).alias("user_id"),
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        "created_at",
        "updated_at",
    )


def session_states(events: DataFrame) -> DataFrame:
    """What the store keeps per session, enough to merge later exchanges without reading these again.

    ``user`` and ``channel`` are the latest non-empty values with the exchange that set them."""

    def latest(header: str) -> Column:
        value = trim_ws(header)
        return F.max(F.when(F.coalesce(value != "", F.lit(False)), F.struct("received_at", "exchange_id", value.alias("value"))))

    return events.groupBy("session_id").agg(
        F.min("received_at").alias("created_at"), F.max("received_at").alias("updated_at"),
        latest("user_header").alias("user"), latest("channel_header").alias("channel"),
    )


def merge_session_states(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored states with those of a batch merged in, and what happened to each session.

    Merging is a minimum or maximum per column, so late and repeated exchanges do no harm."""
    both = stored.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    change = F.when(F.every("_new"), "created").when(F.some("_new"), "updated").otherwise("unchanged")
    return both.groupBy("session_id").agg(
        F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"),
        F.max("user").alias("user"), F.max("channel").alias("channel"), change.alias("change"),
    )


def sessions_of_states(states: DataFrame) -> DataFrame:
    return states.select(
        "session_id", F.coalesce("user.value", F.lit("anonymous")).alias("user_id"), F.coalesce("channel.value", F.lit("unknown")).alias("channel"),
        "created_at", "updated_at", "change",
    )


def session_events(logged: DataFrame) -> DataFrame:
    return logged.select(
        session_key(F.col("session_header"), F.col("interaction_id")).alias("session_id"),
        "received_at", "exchange_id", "user_header", "channel_header",
    )


def feedback_validate(posts: DataFrame) -> DataFrame:
    """Validated feedback posts with a reason for each rejection."""
    sid = trim_ws("session_id")
    iid = trim_ws("interaction_id")
    raw = trim_ws("score")
    is_int = raw.rlike(r"^[+-]?[0-9]+$")
    value = F.when(is_int, raw.try_cast("long"))
    score_ok = F.col("score").isNull() | F.coalesce(value.isin(VALID_SCORES), F.lit(False))
    reason = (
        F.when(F.coalesce(sid, F.lit("")) == "", F.lit("missing_session"))
        .when(F.coalesce(iid, F.lit("")) == "", F.lit("missing_interaction"))
        .when(~score_ok, F.lit("bad_score"))
    )
    user = trim_ws("user_id")
    f = posts.select(
        "post_id",
        sid.alias("session_id"),
        iid.alias("interaction_id"),
        F.when(F.col("score").isNull(), F.lit(0)).otherwise(value).cast("int").alias("_score"),
        F.coalesce(F.col("comment"), F.lit("")).alias("comment"),
        F.when(F.coalesce(user, F.lit("")) == "", F.lit("anonymous")).otherwise(user).alias("user_id"),
        F.col("posted_at").alias("created_at"),
        reason.alias("reason"),
    )
    f = f.withColumn("valid", F.col("reason").isNull())
    f = f.withColumn("score", F.when(F.col("valid"), F.col("_score")).cast("int")).drop("_score")
    return f.select("post_id", "session_id", "interaction_id", "score", "comment", "user_id", "created_at", "valid", "reason")


def session_bundle(sessions: DataFrame, messages: DataFrame, feedback_valid: DataFrame) -> DataFrame:
    """Each session with its messages and valid feedback in time order.

    The lists are built per session with sorted ``collect_list``; each session's history is one
    output row by definition, so its size is bounded by that session's history."""
    role_order = F.when(F.col("role") == "user", 0).otherwise(1)
    msg = messages.groupBy("session_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("created_at").alias("t"), role_order.alias("o"), "interaction_id", "role", "content"))
        ).alias("_m")
    )
    msg = msg.select(
        "session_id",
        F.transform("_m", lambda x: F.struct(
            x["interaction_id"].alias("interaction_id"), x["role"].alias("role"), x["content"].alias("content"), x["t"].alias("created_at")
        )).alias("messages"),
    )
    fb = feedback_valid.where(F.col("valid")).groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("created_at").alias("t"), "post_id", "interaction_id", "score", "comment"))).alias("_f")
    )
    fb = fb.select(
        "session_id",
        F.transform("_f", lambda x: F.struct(
            x["interaction_id"].alias("interaction_id"), x["score"].alias("score"), x["comment"].alias("comment"), x["t"].alias("created_at")
        )).alias("feedback"),
    )
    mtype = "array<struct<interaction_id:string,role:string,content:string,created_at:timestamp>>"
    ftype = "array<struct<interaction_id:string,score:int,comment:string,created_at:timestamp>>"
    out = sessions.join(msg, "session_id", "left").join(fb, "session_id", "left")
    return out.select(
        "session_id", "user_id", "channel", "created_at", "updated_at",
        F.coalesce("messages", F.array().cast(mtype)).alias("messages"),
        F.coalesce("feedback", F.array().cast(ftype)).alias("feedback"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB); ``[ws]`` is Unicode white space.

_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]"
_TRIM = "regexp_replace({c}, '^[ws]+|[ws]+$', '', 'g')"

FEEDBACK_VALIDATE_SQL = r"""
WITH f AS (
  SELECT post_id, {s} AS s, {i} AS i, {sc} AS sc, score AS raw_score, comment, {u} AS u, posted_at FROM feedback_posts),
g AS (SELECT *, CASE WHEN regexp_full_match(sc, '[+-]?[0-9]+') THEN TRY_CAST(sc AS BIGINT) END AS v FROM f),
h AS (SELECT *, CASE WHEN coalesce(s, '') = '' THEN 'missing_session'
                     WHEN coalesce(i, '') = '' THEN 'missing_interaction'
                     WHEN raw_score IS NOT NULL AND NOT coalesce(v IN (-1, 0, 1), false) THEN 'bad_score' END AS reason FROM g)
SELECT post_id, s AS session_id, i AS interaction_id,
       CASE WHEN reason IS NULL THEN CAST(coalesce(v, 0) AS INTEGER) END AS score,
       coalesce(comment, '') AS comment, CASE WHEN coalesce(u, '') = '' THEN 'anonymous' ELSE u END AS user_id,
       posted_at AS created_at, reason IS NULL AS valid, reason
FROM h
""".format(
    s=_TRIM.format(c="session_id"), i=_TRIM.format(c="interaction_id"), sc=_TRIM.format(c="score"), u=_TRIM.format(c="user_id")
).replace("[ws]", _WS)

LOGGED_EXCHANGES_SQL = r"""
SELECT * FROM (
  SELECT DISTINCT ON (exchange_id) *,
    CASE WHEN json_valid(request_body) AND json_type(request_body) = 'OBJECT' THEN
      CASE WHEN json_type(request_body, '$.question') IS NULL OR json_type(request_body, '$.question') = 'NULL'
                OR (json_type(request_body, '$.question') = 'VARCHAR' AND json_extract_string(request_body, '$.question') = '')
           THEN CASE WHEN json_type(request_body, '$.query') = 'VARCHAR' THEN json_extract_string(request_body, '$.query') END
           WHEN json_type(request_body, '$.question') = 'VARCHAR' THEN json_extract_string(request_body, '$.question') END
    END AS q
  FROM exchanges)
WHERE status_code BETWEEN 200 AND 299 AND path IN ('/ask', '/api/ask')
  AND coalesce(regexp_replace(q, '^[ws]+|[ws]+$', '', 'g'), '') <> ''
  AND json_valid(response_body) AND json_type(response_body) = 'OBJECT'
""".replace("[ws]", _WS)

SESSION_UPSERT_SQL = r"""
WITH e AS (
  SELECT CASE WHEN coalesce({sh}, '') <> '' THEN {sh} ELSE interaction_id END AS session_id,
         received_at, exchange_id, nullif({uh}, '') AS u, nullif({ch}, '') AS ch
  FROM (""" + LOGGED_EXCHANGES_SQL + r"""))
SELECT session_id,
       coalesce(arg_max(u, (received_at, exchange_id)) FILTER (WHERE u IS NOT NULL), 'anonymous') AS user_id,
       coalesce(arg_max(ch, (received_at, exchange_id)) FILTER (WHERE ch IS NOT NULL), 'unknown') AS channel,
       min(received_at) AS created_at, max(received_at) AS updated_at
FROM e GROUP BY session_id
"""
SESSION_UPSERT_SQL = (
    SESSION_UPSERT_SQL.replace("{sh}", _TRIM.format(c="session_header"))
    .replace("{uh}", _TRIM.format(c="user_header"))
    .replace("{ch}", _TRIM.format(c="channel_header"))
    .replace("[ws]", _WS)
)

STORE_CONVERSATIONS_SQL = r"""
WITH l AS (""" + LOGGED_EXCHANGES_SQL + r"""),
b AS (
  SELECT CASE WHEN coalesce({sh}, '') <> '' THEN {sh} ELSE interaction_id END AS session_id, interaction_id,
         {q} AS question, received_at, response_body FROM l)
SELECT session_id, interaction_id, 'user' AS role, question AS content, CAST(NULL AS BOOLEAN) AS grounded,
       []::VARCHAR[] AS citation_chunk_ids, []::VARCHAR[] AS grounded_technology_ids, received_at AS created_at FROM b
UNION ALL
SELECT session_id, interaction_id, 'assistant', coalesce(json_extract_string(response_body, '$.answer'), ''),
       CASE WHEN json_type(response_body, '$.grounded') = 'BOOLEAN' THEN json_extract(response_body, '$.grounded')::BOOLEAN END,
       CASE WHEN json_type(response_body, '$.citations') = 'ARRAY' THEN json_extract_string(response_body, '$.citations[*].chunk_id') ELSE []::VARCHAR[] END,
       CASE WHEN json_type(response_body, '$.grounded_technology_ids') = 'ARRAY' THEN json_extract_string(response_body, '$.grounded_technology_ids[*]') ELSE []::VARCHAR[] END,
       received_at FROM b
""".replace("{sh}", _TRIM.format(c="session_header")).replace("{q}", _TRIM.format(c="q")).replace("[ws]", _WS)
