"""Harmonising side files whose headers use varying spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import to_int, trim_ws

# Header synonyms of a layer assignment file, in order of preference.
LAYER_FILE_SYNONYMS = {
    "technology_name": ["technology", "technology_name", "canonical_name"],
    "architecture_layer": ["architecture_layer", "layer_name", "layer"],
    "layer_order": ["layer_order", "order", "layer_code"],
}


def column_harmonize(df: DataFrame, synonyms: dict[str, list[str]], int_columns: tuple[str, ...] = ()) -> DataFrame:
    """Each target column is the first value, non-empty after trimming, among the input
    columns matching its synonyms without regard to case; integer targets become null when
    the value is not an integer."""
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    out = []
    for target, names in synonyms.items():
        present = [by_lower[n.lower()] for n in names if n.lower() in by_lower]
        vals = [F.when(trim_ws(F.col(f"`{c}`").cast("string")) != "", trim_ws(F.col(f"`{c}`").cast("string"))) for c in present]
        v = F.coalesce(*vals) if vals else F.lit(None).cast("string")
        if target in int_columns:
            v = to_int(v)
        out.append(v.alias(target))
    return df.select(*out)


def layer_file_harmonize(df: DataFrame) -> DataFrame:
    return column_harmonize(df, LAYER_FILE_SYNONYMS, ("layer_order",))
