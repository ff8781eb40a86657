"""Usage from merged daily sketches against exact counts of the exchanges."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from quarry.operators import requests, usage
from quarry.sources.tables import read_table


def _exact(rows):
    """Requests, users, sessions and latencies of each group of each subset of the groupings."""
    groups = defaultdict(lambda: [0, set(), set(), []])
    for r in rows:
        day = r.received_at.date()
        values = {"week": day - timedelta(days=day.weekday()), "channel": (r.channel_header or "").strip() or "unknown", "model_name": r.model_name}
        for n in range(4):
            for names in combinations(usage.GROUPINGS, n):
                g = groups[(",".join(names), *(values[c] if c in names else None for c in usage.GROUPINGS))]
                g[0] += 1
                g[1] |= {(r.user_header or "").strip()} - {""}
                g[2].add((r.session_header or "").strip() or r.interaction_id)
                g[3] += [r.latency_ms] if r.latency_ms is not None else []
    return groups


def _agrees(found, rows):
    want, got = _exact(rows), {tuple(r)[:4]: r for r in found.collect()}
    assert got.keys() == want.keys()
    for key, (n, users, sessions, latencies) in want.items():
        r = got[key]
        assert r.requests == n
        assert abs(r.users - len(users)) <= max(1, 0.05 * len(users)) and abs(r.sessions - len(sessions)) <= max(1, 0.05 * len(sessions))
        v = r.p95_latency_ms
        assert (v is None) == (not latencies)
        if latencies:
            assert sum(x <= v for x in latencies) >= 0.94 * len(latencies) and sum(x < v for x in latencies) <= 0.96 * len(latencies)


@pytest.mark.parametrize("which", ["data", "odd"])
def test_all_groupings(spark, data_dir, odd_dir, which):
    logged = requests.logged_exchanges(read_table(spark, data_dir if which == "data" else odd_dir, "exchanges"))
    _agrees(usage.usage_by_grouping(usage.daily_usage(logged)), logged.collect())


def test_late_exchanges_renew_their_days_only(spark, tmp_path):
    # Made-up exchanges: the last two arrive late, one of them for a day already stored.
    at = lambda day, hour=12: datetime(2026, 3, day, hour, tzinfo=timezone.utc)
    rows = [(i, at(1 + i % 3), at(1 + i % 3), f"i{i}", None, f" u{i % 4}", "web", 100 + i, "m") for i in range(9)]
    late = [(20, at(2), at(9), "i20", "s", "u9", " ", None, None), (21, at(8), at(9), "i21", "s", "", None, 7, "m")]
    schema = ("exchange_id long, received_at timestamp, logged_at timestamp, interaction_id string, session_header string, "
              "user_header string, channel_header string, latency_ms int, model_name string")
    first, both = spark.createDataFrame(rows, schema), spark.createDataFrame(rows + late, schema)
    store = str(tmp_path / "usage")
    usage.store_usage(usage.daily_usage(first), store)
    renewed = usage.changed_days(both, at(9, 0))
    assert {r.exchange_id for r in renewed.collect()} == {1, 4, 7, 20, 21}
    for _ in range(2):  # again changes nothing
        usage.store_usage(usage.daily_usage(renewed), store)
        _agrees(usage.usage_by_grouping(usage.stored_usage(spark, store)), both.collect())


def test_no_exchanges(spark, tmp_path, data_dir):
    none = requests.logged_exchanges(read_table(spark, data_dir, "exchanges").limit(0))
    usage.store_usage(usage.daily_usage(none), str(tmp_path / "usage"))
    assert usage.usage_by_grouping(usage.stored_usage(spark, str(tmp_path / "usage"))).collect() == []
