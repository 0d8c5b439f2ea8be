import random
from collections import Counter

import pytest

from tabulon.llm.line_dedup import remove_repeated_lines
from tabulon.llm.queries import line_dedup
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    documents,
    with_clashing_columns,
)
from tests.support import rows_of


def assert_matches_brute_force(result, rows, min_lines=3, min_bytes=200):
    expected = brute_force.without_repeated_lines(rows, min_lines, min_bytes)
    assert Counter(rows_of(result.select("doc_id", "text"))) == Counter(
        (row[0], expected[row]) for row in rows
    )


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(1, 200), (3, 12), (5, 1000)])
def test_removes_all_duplicate_line_runs(spark, as_if_large, min_lines, min_bytes):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "", " ", "medium", "ééééé", "a rather long line"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(120)]
    result = remove_repeated_lines(documents(spark, rows), min_lines, min_bytes)
    assert_matches_brute_force(result, rows, min_lines, min_bytes)


def test_preserves_short_runs_and_first_occurrences(spark):
    long_line = "x" * 200
    rows = [
        (1, f"a\nb\nc\n{long_line}"),
        (2, "0\na\n\nb\nc\n9"),
        (3, "a\nb\n8"),
        (4, f"{long_line}\n7"),
        (5, "z\nz\nz\nz\nz"),
    ]
    result = remove_repeated_lines(documents(spark, rows))
    assert rows_of(result.select("doc_id", "text", "n_lines", "n_removed_lines")) == [
        (1, f"a\nb\nc\n{long_line}", 4, 0),
        (2, "0\n9", 6, 4),
        (3, "a\nb\n8", 3, 0),
        (4, "7", 2, 1),
        (5, "z", 5, 4),
    ]


def test_treats_duplicate_rows_as_one_document(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nx"), (3, "a\nb\nc\ny")] * 3 + [(4, "a\nb\nc")]
    actual = rows_of(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    )
    assert actual == sorted([(1, "a\nb\nc"), (2, "a\nb\nx"), (3, "y")] * 3 + [(4, "")])


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (8, EDGE_CASE_DOCUMENTS[-1][1] + "\nown ending")]
    result = remove_repeated_lines(with_clashing_columns(documents(spark, rows)))
    assert_matches_brute_force(result, rows)
    assert_passed_through(result)


def test_sample_corpus(spark, sample_tables, sample_documents):
    assert_matches_brute_force(line_dedup(spark, sample_tables), sample_documents)
