"""The request fact matches DuckDB's reading of the exchanges, keys aside; keys are unique."""

from __future__ import annotations

from quarry.operators import conversations, requests
from quarry.sources.tables import read_table
from tests.oracle_compare import diff, duck_rows, spark_rows

FACT_SQL = r"""
SELECT interaction_id AS request_id, received_at AS request_timestamp, 'success' AS status, latency_ms,
       CAST(len(list_distinct(list_filter(
         CASE WHEN json_type(response_body, '$.retrieved_chunk_ids') = 'ARRAY'
              THEN json_extract_string(response_body, '$.retrieved_chunk_ids[*]') ELSE []::VARCHAR[] END,
         lambda x: x IS NOT NULL))) AS INTEGER) AS retrieved_chunk_count,
       coalesce(json_type(response_body, '$.citations') = 'ARRAY' AND json_array_length(response_body, '$.citations') > 0, false) AS citation_flag,
       model_name
FROM (""" + conversations.LOGGED_EXCHANGES_SQL + ")"


def test_request_fact_values(spark, data_dir):
    ex = read_table(spark, data_dir, "exchanges")
    fact = requests.load_request_log(ex)
    cols = ["request_id", "request_timestamp", "status", "latency_ms", "retrieved_chunk_count", "citation_flag", "model_name"]
    only_spark, only_sql = diff(spark_rows(fact, cols), duck_rows(FACT_SQL, data_dir, cols))
    assert not only_spark and not only_sql, (only_spark, only_sql)
    keys = [r["request_key"] for r in fact.select("request_key").collect()]
    assert len(keys) == len(set(keys)) and min(keys) == 1 and max(keys) == len(keys)
