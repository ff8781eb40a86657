"""The filter panel against counting the chunks one by one."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.operators import retrieval
from quarry.plans import indexing
from quarry.sources.tables import read_table

FIELDS = indexing.LIST_FACETS + indexing.VALUE_FACETS


def _values(chunk, field):
    held = chunk[field] if field in indexing.LIST_FACETS else [chunk[field]]
    return {v for v in held or [] if v is not None}


def _counted(chunks, filters):
    filters = {f: set(v) for f, v in filters.items() if v}
    counts = Counter({(f, v): 0 for f, values in filters.items() for v in values})
    for c in chunks:
        for field in FIELDS:
            if all(_values(c, f) & v for f, v in filters.items() if f != field):
                counts.update((field, v) for v in _values(c, field))
    return {(f, v, n, v in filters.get(f, ())) for (f, v), n in counts.items()}


@pytest.mark.parametrize("which", ["data", "odd"])
def test_counts_beside_other_filters(spark, data_dir, odd_dir, tmp_path, which):
    index = retrieval.build_index(retrieval.chunk_records(read_table(spark, data_dir if which == "data" else odd_dir, "chunk_lines"))).persist()
    chunks = index.collect()
    indexing.store_facets(index, str(tmp_path))
    some = next(v for c in chunks for v in sorted(_values(c, "technology")))
    for filters in (
        {}, {"company": []}, {"evidence_type": ["DIRECT"]}, {"evidence_type": ["DIRECT"], "architecture_layer": ["Search", "AI", "Storage"]},
        {"technology": [some, "no such technology"], "evidence_type": ["INDIRECT", "DIRECT"], "category": []}, {"source_id": ["nowhere"]},
    ):
        assert {tuple(r) for r in indexing.filter_panel(spark, str(tmp_path), filters).collect()} == _counted(chunks, filters), filters
    with pytest.raises(ValueError, match="colour"):
        indexing.filter_panel(spark, str(tmp_path), {"colour": ["red"]})
