"""Tests for line deduplication against brute-force and SQL reference implementations."""

from collections import defaultdict

from starload.llm import dedup_lines, drop_common_lines
from starload.llm.jobs import common_line_removal
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCS,
    ascii_lower,
    doc,
    documents,
    prose,
)
from tests.support import assert_matches_sql, assert_same_rows, shared_tables_dir

FOOTER = "All rights reserved by the made-up Example Company."
FOOTER_VARIANTS = [
    FOOTER,
    FOOTER.upper(),
    f" \t{FOOTER}\r",
    f"{FOOTER}\n\n{FOOTER}\n",
    FOOTER.lower(),
]
ROWS = [
    *EDGE_CASE_DOCS,
    *(doc(n, f"{prose(n, 20)}\n{line}") for n, line in enumerate(FOOTER_VARIANTS)),
    doc(-1, FOOTER),
    doc(None, f"{FOOTER}\nmine"),
    doc(0, "another text under the same id"),
    doc(-2, "\n".join([FOOTER, "short"] * 20_000)),
    # Lines just below and at the minimum length, in too few documents, and differing only by
    # non-ASCII case (É).
    *(doc(10 + n, "😀" * 39 + "\n" + "😀" * 40) for n in range(5)),
    *(doc(20 + n % 4, "r" * 50) for n in range(9)),
    *(doc(30 + n, "éÉ"[n % 2] * 45) for n in range(8)),
]


def brute_force_dedup(rows):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_ids = {
        k: max(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_edge_cases_match_brute_force(any_size):
    result = dedup_lines(documents(any_size, ROWS, clashing=True))
    assert result.columns[5:] == [*CLASHING_COLUMNS, "n_lines", "n_dropped"]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped"), brute_force_dedup(ROWS)
    )


def test_drop_common_lines_preserves_schema_and_updates_n_chars(spark):
    docs = documents(spark, ROWS, clashing=True)
    expected = [
        (*doc(doc_id, text, *row[2:4]), *CLASHING_COLUMNS)
        for row, (doc_id, text, *_) in zip(ROWS, brute_force_dedup(ROWS), strict=True)
    ]
    result = drop_common_lines(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark):
    data_dir = shared_tables_dir("sf0.01")
    result = common_line_removal(spark, data_dir).toArrow()
    assert_matches_sql(result, common_line_removal, data_dir)
