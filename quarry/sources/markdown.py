"""Markdown source documents to table rows.

Each document is one row; its lines are an array handled with higher-order functions, so a
document is parsed where it is read, with no shuffle, and documents never wait on each other.

Rules for a document:

* a leading byte-order mark is dropped, lines are split on LF or CRLF and numbered from 1;
* the header is the first line holding a pipe whose cells, trimmed and stripped of ``* _`` and
  backticks, contain each header token in exactly one cell;
* cells: one outer pipe is removed per side, the rest is cut at pipes not escaped by a
  backslash (backslashes stay), and each cell is trimmed;
* alignment rows (cells like ``:-:``) are skipped anywhere; before the first data row, lines not
  starting with a pipe, wrong-width rows and all-blank rows are skipped as well;
* after the first data row a line not starting with a pipe ends the table, and a row of the
  wrong width rejects the document; so do a missing header or a table without data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import UWS, br_items, let, trim_ws

# Header tokens of the source table, in output order: category, direct technologies, flow,
# indirect technologies.
HEADER_TOKENS = ["대분류", "직접 확인되는 기술", "흐름", "간접기술"]

REASON_NO_TABLE = "no_source_table"
REASON_NO_ROWS = "no_data_rows"
REASON_WIDTH = "column_count_mismatch"

_CELL_RE = r"(?s)((?:[^|\\]|\\.)*+)\|"
_ALIGN_RE = r"^:?-+:?$"


def split_cells(line: Column) -> Column:
    """Cells of a Markdown table row (see module rules)."""
    s = trim_ws(line)
    s = F.regexp_replace(s, r"^\|", "")
    s = F.regexp_replace(s, r"\|$", "")
    return F.transform(F.regexp_extract_all(F.concat(s, F.lit(" |")), F.lit(_CELL_RE), 1), trim_ws)


def header_cell(cell: Column) -> Column:
    """A header cell without emphasis markup and with white space collapsed."""
    stripped = F.regexp_replace(cell, r"[*_`]+", "")
    return trim_ws(F.regexp_replace(stripped, f"{UWS}+", " "))


def _holds(token: str):
    return lambda h: F.instr(h, token) > 0


def _line_features(tokens: list[str]) -> Column:
    text = F.regexp_replace(F.col("body"), "^﻿", "")
    lines = F.split(text, r"\r?\n", -1)

    def feat(line: Column, i: Column) -> Column:
        return let(split_cells(line), lambda cells: let(F.transform(cells, header_cell), lambda heads: describe(line, i, cells, heads)))

    def describe(line: Column, i: Column, cells: Column, heads: Column) -> Column:
        token_cols = [F.size(F.filter(heads, _holds(t))) for t in tokens]
        idx = [F.array_position(F.transform(heads, _holds(t)), True).cast("int") for t in tokens]
        is_header = F.instr(line, "|") > 0
        for c in token_cols:
            is_header = is_header & (c == 1)
        return F.struct(
            (i + 1).alias("n"),
            line.alias("line"),
            trim_ws(line).startswith("|").alias("is_row"),
            cells.alias("cells"),
            F.size(cells).alias("width"),
            F.forall(cells, lambda c: F.regexp_replace(c, " ", "").rlike(_ALIGN_RE)).alias("is_align"),
            F.forall(cells, lambda c: c == "").alias("is_blank"),
            is_header.alias("is_header"),
            F.array(*idx).alias("token_idx"),
        )

    return F.transform(lines, feat)


def parse_documents(docs: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """One row per document with its table: ``status``, ``reason``, ``header_line`` and
    ``rows``, an array of ``struct(source_row_number, source_line_number, cells, raw_line)``
    where ``cells`` holds the token columns in token order."""
    tokens = tokens or HEADER_TOKENS
    empty_rows = F.array().cast(rows_type())
    big = F.lit(2**31 - 1)

    def with_header(f: Column) -> Column:
        return let(F.try_element_at(F.filter(f, lambda x: x["is_header"]), F.lit(1)), lambda h: with_first(f, h))

    def with_first(f: Column, h: Column) -> Column:
        width = h["width"]
        first = F.array_min(
            F.transform(
                F.filter(f, lambda x: (x["n"] > h["n"]) & x["is_row"] & ~x["is_align"] & (x["width"] == width) & ~x["is_blank"]),
                lambda x: x["n"],
            )
        )
        return let(first, lambda first_n: with_end(f, h, first_n))

    def with_end(f: Column, h: Column, first_n: Column) -> Column:
        end = F.coalesce(F.array_min(F.transform(F.filter(f, lambda x: (x["n"] > first_n) & ~x["is_row"]), lambda x: x["n"])), big)
        in_table = F.filter(f, lambda x: (x["n"] >= first_n) & (x["n"] < end) & x["is_row"] & ~x["is_align"])
        return let(in_table, lambda inn: result(h, first_n, inn))

    def result(h: Column, first_n: Column, inn: Column) -> Column:
        bad_width = F.exists(inn, lambda x: x["width"] != h["width"])
        reason = (
            F.when(h.isNull(), F.lit(REASON_NO_TABLE))
            .when(first_n.isNull(), F.lit(REASON_NO_ROWS))
            .when(bad_width, F.lit(REASON_WIDTH))
        )
        idx = h["token_idx"]
        rows = F.transform(
            F.filter(inn, lambda x: ~x["is_blank"]),
            lambda x, i: F.struct(
                (i + 1).alias("source_row_number"),
                x["n"].alias("source_line_number"),
                F.transform(idx, lambda k: F.element_at(x["cells"], k)).alias("cells"),
                x["line"].alias("raw_line"),
            ),
        )
        return F.struct(
            reason.alias("reason"),
            h["n"].alias("header_line"),
            F.when(reason.isNull(), rows).otherwise(empty_rows).alias("rows"),
        )

    parsed = docs.withColumn("_p", let(_line_features(tokens), with_header))
    out = parsed.select(
        *[c for c in docs.columns],
        F.col("_p.reason").alias("reason"),
        F.when(F.col("_p.reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        F.col("_p.header_line").alias("header_line"),
        F.col("_p.rows").alias("rows"),
    )
    return out


def rows_type() -> str:
    return "array<struct<source_row_number:int,source_line_number:int,cells:array<string>,raw_line:string>>"


def table_rows(parsed: DataFrame) -> DataFrame:
    """Data rows of accepted documents with the four cells by name."""
    r = parsed.select("doc_id", "source_id", F.explode("rows").alias("r"))
    return r.select(
        "doc_id",
        "source_id",
        F.col("r.source_row_number").cast("int").alias("source_row_number"),
        F.col("r.source_line_number").cast("int").alias("source_line_number"),
        F.col("r.cells")[0].alias("category_cell"),
        F.col("r.cells")[1].alias("direct_cell"),
        F.col("r.cells")[2].alias("flow_cell"),
        F.col("r.cells")[3].alias("indirect_cell"),
        F.col("r.raw_line").alias("raw_line"),
    )


def rejected_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "rejected").select("doc_id", "source_id", "reason")


def row_sha256(c) -> Column:
    return F.sha2(F.encode(c, "UTF-8"), 256)


def claim_items(rows: DataFrame) -> DataFrame:
    """Technology claims of table rows: direct items, then indirect items, numbered from 1."""
    cells = F.array(
        F.struct(F.lit(0).alias("cell_order"), F.lit("direct_technology").alias("source_cell"), F.lit("DIRECT").alias("evidence_type"), br_items("direct_cell").alias("items")),
        F.struct(F.lit(1).alias("cell_order"), F.lit("indirect_technology").alias("source_cell"), F.lit("INDIRECT").alias("evidence_type"), br_items("indirect_cell").alias("items")),
    )
    c = rows.select("*", F.inline(cells))
    c = c.select("*", F.posexplode("items").alias("_i", "technology_raw"))
    return c.select(
        "doc_id", "source_id", "source_row_number", "source_line_number",
        row_sha256(F.col("raw_line")).alias("source_row_sha256"),
        "source_cell", (F.col("_i") + 1).cast("int").alias("item_number"), "evidence_type",
        F.col("category_cell").alias("category_raw"), "technology_raw",
        F.lit("unresolved").alias("resolution_status"), "cell_order",
    )


def flow_items(cell: Column) -> Column:
    """Flow fragments of a cell; a non-empty cell without break-separated items is one fragment."""
    items = br_items(cell)
    return F.when((F.size(items) == 0) & (F.coalesce(cell, F.lit("")) != ""), F.array(cell)).otherwise(items)


def fragment_items(rows: DataFrame) -> DataFrame:
    f = rows.select("*", F.posexplode(flow_items(F.col("flow_cell"))).alias("_i", "flow_fragment_raw"))
    return f.select(
        "doc_id", "source_id", "source_row_number", "source_line_number",
        (F.col("_i") + 1).cast("int").alias("item_number"),
        F.col("category_cell").alias("category_raw"), "flow_fragment_raw",
        row_sha256(F.col("raw_line")).alias("source_row_sha256"),
    )
