"""Tests for corrections, matrix product updates, report comparisons and exports.

All rows are synthetic; some are intentionally malformed.
"""

from datetime import date, datetime

import pytest

from tabulon.plans.dispatch.corrections import (
    CorrectableTotals,
    replay_corrections,
    write_report_differences,
)
from tabulon.plans.matrices.jobs import write_matrix_sum
from tabulon.plans.matrices.updates import StoredProduct, update_matrix_product
from tabulon.plans.movies.exports import (
    ExportMismatchError,
    export_catalogue,
    export_rating_matrix,
    verify_genre_counts,
)
from tabulon.sources.stored import KeyedTable
from tests.support import (
    create_df,
    read_output_lines,
    rows_of,
    write_files,
    write_parquet,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def stopped_once(monkeypatch):
    """Return a runner that interrupts a job just before the final write of Monday's delivery, then reruns it twice."""

    def run_job(job, *args):
        original_write = KeyedTable._write

        def write_or_interrupt(table, rows, label, kind):
            if label == str(MONDAY):
                raise KeyboardInterrupt
            original_write(table, rows, label, kind)

        with monkeypatch.context() as patches, pytest.raises(KeyboardInterrupt):
            patches.setattr(KeyedTable, "_write", write_or_interrupt)
            job(*args)
        job(*args)
        return rows_of(job(*args))

    return run_job


def test_corrections_are_applied_once_per_bad_line_after_interruption(
    spark, tmp_path, stopped_once
):
    lines = [
        (1, "a", "R,1/1/2015,1,10"),
        (2, "a", "broken"),
        (3, "a", "broken"),
        (4, "a", "never mended"),
    ]
    corrections = [
        (1, 2, "R,1/1/2015,9,9000", TUESDAY),
        (2, 2, "R,1/1/2015,x,1", MONDAY),
        (3, 2, "R,1/1/2015,2,20", MONDAY),
        (4, 2, "R,1/1/2015,9,9000", MONDAY),
        (5, 1, "R,1/1/2015,9,9000", MONDAY),
        (6, 3, "R,1/1/2015,2,20", TUESDAY),
    ]
    tables = {"dispatch_lines": lines, "dispatch_corrections": corrections}
    sources = [
        write_parquet(tmp_path / name, rows, name) for name, rows in tables.items()
    ]
    assert stopped_once(replay_corrections, spark, *sources, str(tmp_path / "out")) == [
        ("R", "THR", 50, 5, 2)
    ]
    state = CorrectableTotals.at(spark, str(tmp_path / "out"))
    assert rows_of(state.quarantine.read()) == [(4, "a", "never mended", "shape")]
    expected_reasons = [
        (1, "not_quarantined"),
        (2, "number"),
        (4, "second_correction"),
        (5, "not_quarantined"),
    ]
    assert (
        rows_of(state.unused.read().select("correction_id", "reason"))
        == expected_reasons
    )


def test_matrix_product_update_is_idempotent_and_writes_only_affected_cells(
    spark, tmp_path, stopped_once
):
    cells = [
        ("a", 0, 0, 2**62),
        ("a", 1, 1, 3),
        ("a", 2, 2, 5),
        ("b", 0, 0, 1),
        ("b", 1, 1, 7),
        ("b", 2, 2, 1),
    ]
    changes = [
        (1, "a", 0, 0, 1, MONDAY),
        (2, "a", 0, 0, -(2**61), MONDAY),
        (3, "b", 0, 0, 4, MONDAY),
        (4, "b", 1, 1, None, MONDAY),
        (0, "b", 1, 9, 0, TUESDAY),
    ]
    tables = {"matrix_cells": cells, "matrix_changes": changes}
    sources = [
        write_parquet(tmp_path / name, rows, name) for name, rows in tables.items()
    ]
    product = stopped_once(
        update_matrix_product, spark, *sources, str(tmp_path / "out")
    )
    assert product == [(0, 0, -(2**63), 2**62), (1, 9, 0, None), (2, 2, 5, 5)]
    _, monday_version, _ = StoredProduct.at(
        spark, str(tmp_path / "out")
    ).product.versions()
    assert rows_of(spark.read.parquet(monday_version.path).select("i", "j")) == [
        (0, 0),
        (1, 1),
    ]


def test_compares_reports_in_different_formats(spark, tmp_path):
    left = write_files(
        tmp_path / "left", {"part-0": ["(A,MON\t1,2", "B\tb,TUE\t3,4", "C,WED\t5,6"]}
    )
    right = write_files(
        tmp_path / "right", {"part-0": ["((A,MON,1,2)", "(B\tb,TUE,3,-4)", "(,,7,8)"]}
    )
    assert rows_of(
        write_report_differences(spark, left, right, str(tmp_path / "out"))
    ) == [
        ("", "", None, None, 7, 8),
        ("B\tb", "TUE", 3, 4, 3, -4),
        ("C", "WED", 5, 6, None, None),
    ]
    with pytest.raises(ValueError, match="holds the input"):
        write_report_differences(spark, left, right, right)


def test_exports_only_movies_that_round_trip(spark, tmp_path):
    movies = [
        (1, "A", "War"),
        (1, "B", "War||War"),
        (2, None, None),
        (3, "Colon:", "War"),
        (4, ":C", "a::b"),
    ]
    source = write_parquet(tmp_path / "in/movies", movies, "movies")
    out = write_files(tmp_path / "out", {"old": ["x"]})
    with pytest.raises(ValueError, match="movie 3"):
        export_catalogue(spark, source, out)
    with pytest.raises(ValueError, match="holds the input"):
        export_catalogue(spark, source, str(tmp_path / "in"))
    exported_df = export_catalogue(
        spark, source, out, quarantine_path=str(tmp_path / "bad")
    )
    assert rows_of(exported_df) == [
        (1, "1::B::War||War", 2),
        (2, "2::::", 0),
        (3, None, None),
        (4, None, None),
    ]
    assert sorted(read_output_lines(out)) == ["1::B::War||War", "2::::"]
    assert rows_of(spark.read.parquet(str(tmp_path / "bad")).drop("run")) == movies[3:]
    with pytest.raises(ExportMismatchError, match="2 times, not 1"):
        verify_genre_counts(create_df(spark, [("War",)], "genres string"), out)


def test_exported_rating_matrix_is_valid_matrix_sum_input(spark, tmp_path):
    def export(ratings):
        rows = [
            (user, movie, rating, datetime(2023, 1, day), MONDAY)
            for user, movie, rating, day in ratings
        ]
        export_rating_matrix(
            spark,
            write_parquet(tmp_path / "ratings", rows, "ratings"),
            str(tmp_path / "out"),
        )

    export([(1, 1, 1.0, 1)])
    export(
        [
            (10, 7, 5.0, 1),
            (10, 7, 1.25, 2),
            (9, 7, -0.25, 1),
            (9, -3, 0.0, 1),
            (None, 0, 3.0, 1),
        ]
    )
    write_matrix_sum(spark, str(tmp_path / "out/matrix"), str(tmp_path / "sum"))
    assert read_output_lines(tmp_path / "sum") == ["0,0\t0", "0,1\t-1", "1,1\t3"]
    assert rows_of(spark.read.parquet(str(tmp_path / "out/users"))) == [(0, 9), (1, 10)]
    assert rows_of(spark.read.parquet(str(tmp_path / "out/movies"))) == [
        (0, -3),
        (1, 7),
    ]
    with pytest.raises(Exception, match="overflow"):
        export([(1, 1, 2.0**62, 1)])
