"""The distributed table scan gives the rows that its rules ask for."""

from __future__ import annotations

import pytest

from quarry.sources import markdown
from quarry.sources.tables import read_table

# Documents made up for the test: a byte-order mark, CRLF, prose first, bold and shuffled
# headers, escaped pipes, an escaped backslash before a pipe, blank and alignment rows, a
# wrong-width row before the data, a second table, and malformed or table-less documents.
DOCS = [
    (1, "﻿intro\r\n|**흐름**|대분류|간접기술|직접 확인되는 기술|\r\n|:-|-:|:-:|---|\r\n|a → b|Cat \\| x|i1|d1<br>d2|\r\n| | | | |\r\n|f|c2|i|d\\\\|\r\nafter\r\n|x|y|z|w|\r\n"),
    (2, "no table here\njust prose"),
    (3, "|대분류|직접 확인되는 기술|흐름|간접기술|\n|---|---|---|---|\n|c|d|f|i|\n|too|few|\n"),
    (4, "|대분류|직접 확인되는 기술|흐름|간접기술|\n|only|three|cells|\n|c|d|f|i|\n"),
    (5, "|대분류|직접 확인되는 기술|흐름|간접기술|\n|---|---|---|---|\n"),
    (6, "|대분류 대분류|직접 확인되는 기술|흐름|간접기술|\n|c|d|f|i|\n|대분류|직접 확인되는 기술|흐름|간접기술|\n|c2|d2|f2|i2|\n"),
]


# Status and rows (number, line, category / direct / flow / indirect) of each document.
WANT = {
    1: ("accepted", [(1, 4, ["Cat \\| x", "d1<br>d2", "a → b", "i1"]), (2, 6, ["c2", "d\\\\", "f", "i"])]),
    2: ("rejected", []),
    3: ("rejected", []),  # a row of another width inside the table
    4: ("accepted", [(1, 3, ["c", "d", "f", "i"])]),
    5: ("rejected", []),
    6: ("accepted", [(1, 2, ["c", "d", "f", "i"]), (2, 3, ["대분류", "직접 확인되는 기술", "흐름", "간접기술"]), (3, 4, ["c2", "d2", "f2", "i2"])]),
}


def test_made_up_documents(spark):
    docs = spark.createDataFrame([(i, f"doc{i}.md", b) for i, b in DOCS], "doc_id long, source_id string, body string")
    got = {r.doc_id: (r.status, [(x.source_row_number, x.source_line_number, list(x.cells)) for x in r.rows]) for r in markdown.parse_documents(docs).collect()}
    assert got == WANT


@pytest.mark.parametrize("which", ["data", "odd"])
def test_rows_stand_in_their_document(spark, data_dir, odd_dir, which):
    docs = read_table(spark, data_dir if which == "data" else odd_dir, "source_docs")
    bodies = {r.doc_id: r.body for r in docs.collect()}
    accepted = 0
    for r in markdown.parse_documents(docs).collect():
        assert (r.status == "accepted") == bool(r.rows)
        lines = (bodies[r.doc_id] or "").removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
        assert [x.source_row_number for x in r.rows] == list(range(1, len(r.rows) + 1))
        for x in r.rows:
            assert lines[x.source_line_number - 1] == x.raw_line and all(c in x.raw_line for c in x.cells)
        accepted += r.status == "accepted"
    assert accepted
