"""Flow-text reports on small made-up fragments."""

from __future__ import annotations

import pytest

from quarry.operators import linking


@pytest.fixture(scope="module")
def tables(spark):
    flows = spark.createDataFrame([("s1", "Kafka → Foo / Bar"), ("s2", "Foo, Kafka + Redis, x"), ("s3", None)], "source_id string, flow_fragment_raw string")
    catalog = spark.createDataFrame([(1, "T0001", "Kafka"), (2, "T0002", "Redis")], "technology_key long, technology_id string, technology_name string")
    return flows, catalog


def test_unmatched_tokens(tables):
    got = linking.unmatched_token_topk(*tables, 40).collect()
    assert [(r["token"], r["occurrences"]) for r in got] == [("Foo", 2), ("Bar", 1)]
    assert all(1 <= len(r["examples"]) <= 3 and all(r["token"] in e for e in r["examples"]) for r in got)


def test_pattern_profile(tables):
    got = {r["pattern"]: r["fragments"] for r in linking.flow_pattern_profile(*tables).collect()}
    assert {k: v for k, v in got.items() if v} == {"→": 1, "/": 1, "+": 1, ",": 1, "any_arrow": 1, "one_name": 2, "two_names": 1}
