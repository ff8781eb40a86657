"""Alias discovery on small made-up catalogs."""

from __future__ import annotations

import pytest

from quarry.operators import linking

NAMES = ["Azure Synapse Analytics", "Power BI", "Apache Kafka", "Kafka Streams", "Redis Alpha", "Redis Gamma"]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(i, f"T{i:04d}", n) for i, n in enumerate(NAMES, 1)], "technology_key long, technology_id string, technology_name string")


def test_best_catalog_name_of_each_hinted_alias(spark, catalog):
    hints = [("PBI", ["power bi"]), ("dwh", ["Synapse"]), ("broker", ["kafka"]), ("cache", ["redis"]), ("none", ["mainframe"])]
    aliases = spark.createDataFrame([(a, None, h, "hint") for a, h in hints], "alias string, canonical_name string, hints array<string>, origin string")
    got = {r["alias"]: (r["canonical_name"], r["score"]) for r in linking.fuzzy_alias_matches(aliases, catalog).collect()}
    assert got == {
        "PBI": ("Power BI", 100),
        "dwh": ("Azure Synapse Analytics", 95),  # equal without generic words
        "broker": ("Apache Kafka", 80),  # contained in two names; the shorter one wins
    }  # "cache" fits two names equally well, "none" fits no name


def test_mined_aliases_match_one_name(spark, catalog):
    flows = spark.createDataFrame([("s", "synapse → Power BI"), ("s", "power-bi 분석 / Redis"), (None, None)], "source_id string, flow_fragment_raw string")
    got = {r["alias"]: r["canonical_name"] for r in linking.mined_aliases(flows, catalog).collect()}
    assert got == {"synapse": "Azure Synapse Analytics", "power-bi": "Power BI"}
