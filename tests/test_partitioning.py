"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

from quarry.operators import curate, linking
from quarry.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_ids_ignore_partitioning(spark, odd_dir):
    claims = read_table(spark, odd_dir, "tech_claims")
    aliases = read_table(spark, odd_dir, "term_aliases")
    one = curate.curate_silver(claims.coalesce(1), aliases)
    many = curate.curate_silver(claims.repartition(7, "technology_raw"), aliases)
    assert _rows(one) == _rows(many)


def test_stages_ignore_partitioning(spark, odd_dir):
    flows = read_table(spark, odd_dir, "flow_cells")
    assert _rows(linking.flow_stages(flows.coalesce(1))) == _rows(linking.flow_stages(flows.repartition(5)))
