"""Layer mapping merge agrees with a plain-Python merge of rules and chunk metadata."""

from __future__ import annotations

import re

from quarry.operators import mart, retrieval
from quarry.sources.tables import read_table


def _int(code):
    if code is None:
        return None
    t = code.strip(" ")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31 else None


def test_layer_mapping_merge(spark, data_dir):
    catalog = read_table(spark, data_dir, "tech_catalog")
    rules = read_table(spark, data_dir, "layer_rules")
    index = retrieval.build_index(retrieval.chunk_records(read_table(spark, data_dir, "chunk_lines"))).persist()
    cat = [(r["technology_id"], r["technology_name"]) for r in catalog.collect()]
    exact = {n: i for i, n in cat}
    folded = {}
    for i, n in cat:
        folded.setdefault(n.lower(), []).append(i)

    def resolve(name):
        if name in exact:
            return exact[name]
        ids = folded.get(name.lower())
        return min(ids, key=lambda x: (len(x), x)) if ids else None

    explicit = {}
    for r in rules.collect():
        if r["layer_name"] is None:
            continue
        tid = resolve(r["canonical_name"].strip())
        if tid is None:
            continue
        key = (tid, r["layer_name"])
        codes = explicit.setdefault(key, [])
        if r["layer_code"] is not None:
            codes.append(r["layer_code"])
    want = {k: (_int(min(v)) if v else None, "explicit") for k, v in explicit.items()}
    ids = {i for i, _ in cat}
    for r in index.collect():
        if r["technology_ids"]:
            tids = [t for t in r["technology_ids"] if t in ids]
        else:
            tids = [t for t in (resolve(n) for n in r["technology"]) if t is not None]
        for t in tids:
            for layer in r["architecture_layer"]:
                want.setdefault((t, layer), (None, "chunk"))
    got = {(r["technology_id"], r["architecture_layer"]): (r["layer_order"], r["origin"])
           for r in mart.layer_mapping_merge(index, rules, catalog).collect()}
    assert got == want
