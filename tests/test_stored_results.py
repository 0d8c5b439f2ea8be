"""Tests for failure recovery and idempotency of loads, merges and staged jobs. All rows are synthetic."""

from datetime import date, datetime
from itertools import permutations
from os import utime
from pathlib import Path

import pytest

from tabulon.plans.dispatch.jobs import add_weekday_delivery
from tabulon.plans.employees.jobs import upsert_employee_files
from tabulon.plans.employees.reports import (
    approx_salary_quantiles,
    write_salary_ranking,
)
from tabulon.plans.matrices.jobs import multiply_in_stages
from tabulon.plans.movies import loads
from tabulon.plans.movies.audiences import estimate_audiences, store_audience_sketches
from tabulon.sources.stored import (
    FULL,
    AppendOnlyTable,
    KeyedTable,
    SummedTable,
    VersionedFolder,
    read_stored_table,
)
from tabulon.sources.tables import load_table
from tests.support import (
    create_df,
    read_output_lines,
    rows_of,
    settings,
    write_files,
    write_parquet,
    write_tables,
)

KEY_COUNT_SCHEMA = "key string, n long"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "a table"), KEY_COUNT_SCHEMA, ["key"])
    assert rows_of(table.read()) == []
    table.replace(create_df(spark, [("a", 1)], KEY_COUNT_SCHEMA), "first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr(
                "'b' AS key", "if(id < 8, id, raise_error('stopped')) AS n"
            ),
            "second",
        )
    write_files(Path(table.next_path("second")), {"part-0.parquet": ["cut off"]})
    assert rows_of(table.read()) == [("a", 1)] and not table.has("second")
    table.replace(table.read().selectExpr("key", "n + 1 AS n"), "second")
    assert rows_of(table.read()) == [("a", 2)]


def test_upserts_are_compacted_and_applied_labels_are_skipped(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"], max_pending=2)
    for n, key in enumerate(["a", None, "a", "b", None]):
        table.upsert(create_df(spark, [(key, -n)], KEY_COUNT_SCHEMA), f"d{n}")
    table.upsert(create_df(spark, [("a", 99)], KEY_COUNT_SCHEMA), "d0")
    assert rows_of(table.read()) == [(None, -4), ("a", -2), ("b", -3)]
    assert rows_of(read_stored_table(spark, table.path, ["key"])) == rows_of(
        table.read()
    )
    assert table.versions()[-1].kind == FULL
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), KEY_COUNT_SCHEMA)
    for label in ("one", "two", "one"):
        table.append(create_df(spark, [("a", 1)], KEY_COUNT_SCHEMA), label)
    assert (
        rows_of(table.read())
        == rows_of(read_stored_table(spark, table.path))
        == [("a", 1), ("a", 1)]
    )
    with pytest.raises(ValueError, match="label"):
        table.append(table.read(), "../elsewhere")


@pytest.mark.parametrize("kind", ["appended", "summed", "keyed"])
def test_version_count_stays_bounded_after_many_batches(spark, tmp_path, kind):
    table_args = (spark, str(tmp_path), KEY_COUNT_SCHEMA)
    table, expected = {
        "appended": (
            AppendOnlyTable(*table_args, max_pending=4),
            [("a", n) for n in range(30)],
        ),
        "summed": (SummedTable(*table_args, ["key"], max_pending=4), [("a", 435)]),
        "keyed": (KeyedTable(*table_args, ["key"], max_pending=4), [("a", 29)]),
    }[kind]
    write_batch = table.upsert if kind == "keyed" else table.append
    for n in [*range(30), 0, 17]:
        write_batch(
            spark.range(n, n + 1, 1, 1).selectExpr("'a' AS key", "id AS n"),
            f"batch-{n}",
        )
    assert rows_of(table.read()) == expected
    assert (
        rows_of(
            read_stored_table(
                spark, table.path, getattr(table, "keys", ()), summed=kind == "summed"
            )
        )
        == expected
    )
    assert len(list(tmp_path.glob("version=*"))) <= 6


def test_cleanup_preserves_versions_from_previous_runs(spark, tmp_path):
    for run in ("first", "second"):
        table = KeyedTable(spark, str(tmp_path), KEY_COUNT_SCHEMA, ["key"])
        for n in range(3):
            table.replace(create_df(spark, [("a", n)], KEY_COUNT_SCHEMA), f"{run}{n}")
    assert [version.label for version in table.versions()] == [
        "first1",
        "first2",
        "second1",
        "second2",
    ]
    assert table.has("first0") and table.has("second0")


@pytest.mark.parametrize(
    "job", [loads.merge_movie_files, upsert_employee_files, add_weekday_delivery]
)
def test_replayed_delivery_is_not_quarantined_again(spark, tmp_path, job):
    source = write_files(tmp_path / "in", {"movies.dat": ["broken on purpose"]})
    for _ in range(2):
        job(
            spark,
            source,
            str(tmp_path / "table"),
            "monday",
            quarantine_path=str(tmp_path / "bad"),
        )
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1


def test_reloading_movies_overwrites_table(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"movies.dat": ['07::"A, B::War||War'], "votes": ["u::1::2"]}
    )
    for _ in range(2):
        loaded_df = loads.write_movie_table(spark, source, str(tmp_path / "table"))
        assert rows_of(loaded_df) == [("movies.dat", "07", '"A, B', ["War", "War"])]


def test_rating_load_appends_only_unprocessed_files_regardless_of_mtime(
    spark, tmp_path
):
    def load(files):
        source = write_files(tmp_path / "in", files)
        if "old" in files:
            utime(tmp_path / "in/old", (1e9, 1e9))
        return rows_of(
            loads.append_rating_table(
                spark, source, str(tmp_path / "table"), str(tmp_path / "bad")
            )
        )

    first_row = ("new", "u", "1", 4.5, datetime(2024, 3, 1))
    assert load(
        {"new": ["u::1::4.5::1709251200", "u::1::n/a"], "movies.dat": ["1::A::3"]}
    ) == [first_row]
    assert (
        load({"old": ["v::2::3"]})
        == load({})
        == [first_row, ("old", "v", "2", 3.0, None)]
    )
    assert sorted(path.name for path in (tmp_path / "table").glob("month=*")) == [
        "month=2024-03",
        "month=undated",
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "bad"))) == [
        ("new", "number", "u::1::n/a")
    ]


def test_movie_merge_is_idempotent(spark, tmp_path):
    def merge(delivery, files):
        source = write_files(tmp_path / delivery, files)
        return rows_of(
            loads.merge_movie_files(spark, source, str(tmp_path / "table"), delivery)
        )

    merge("monday", {"movies.dat": ["1::A::War", "2::B::War", "3::C::War"]})
    files = {
        "movies.dat": ["1::Z::War", "2::B::War", "03::D::"],
        "movies.dat.1": ["1::Y::War", "1::X::"],
    }
    expected = [
        ("03", "D", "", "inserted"),
        ("1", "X", "", "updated"),
        ("2", "B", "War", "same"),
        ("3", "C", "War", "kept"),
    ]
    assert merge("tuesday", files) == merge("tuesday", files) == expected
    assert [row[:3] for row in merge("resent", files)] == [row[:3] for row in expected]


def test_replayed_employee_upsert_preserves_previous_salary(spark, tmp_path):
    def upsert(delivery, lines):
        source = write_files(tmp_path / delivery, {"staff": lines})
        return rows_of(
            upsert_employee_files(spark, source, str(tmp_path / "table"), delivery)
        )

    upsert("monday", ["1|D1|10|a", "2|D1|20|b"])
    lines = ["1|D9|99|z", "001|D2|11|a", "3|D3|30|c"]
    expected = [
        (1, "D2", 11, "a", 10, True),
        (2, "D1", 20, "b", 20, False),
        (3, "D3", 30, "c", None, True),
    ]
    assert upsert("tuesday", lines) == upsert("tuesday", lines) == expected


def rating(value, rated_month, received_month):
    return 1, 1, value, datetime(2023, rated_month, 1), date(2023, received_month, 1)


def test_rating_upserts_are_order_independent(spark, tmp_path):
    deliveries = {
        "old": rating(5.0, 1, 9),
        "new": rating(2.0, 3, 3),
        "tied": rating(1.0, 3, 4),
    }
    for order in permutations(deliveries):
        table = loads.get_current_ratings_table(spark, str(tmp_path / "-".join(order)))
        for name in order:
            loads.upsert_ratings(
                table,
                create_df(spark, [deliveries[name][:4]], loads.RATING_SCHEMA),
                name,
            )
        assert rows_of(table.read()) == [deliveries["new"][:4]]


def test_processed_rating_deliveries_are_skipped_unless_rows_were_added(
    spark, tmp_path
):
    def ingest(name, rows):
        write_parquet(tmp_path / "ratings" / name, rows, "ratings")
        current_df = loads.upsert_rating_deliveries(
            spark, str(tmp_path / "ratings"), str(tmp_path / "table")
        )
        return current_df.first().rating, len(
            VersionedFolder(spark, str(tmp_path / "table")).versions()
        )

    assert ingest("a", [rating(1.0, 1, 1)]) == (1.0, 1)
    assert ingest("b", [rating(2.0, 7, 7)]) == ingest("c", []) == (2.0, 2)
    assert ingest("d", [rating(3.0, 7, 7)]) == (3.0, 3)


def test_multiple_dates_in_one_period_produce_multiple_deliveries(spark, tmp_path):
    write_parquet(
        tmp_path / "ratings/a",
        [rating(float(month), month, month) for month in range(1, 7)],
        "ratings",
    )
    assert (
        loads.upsert_rating_deliveries(
            spark, str(tmp_path / "ratings"), str(tmp_path / "table")
        )
        .first()
        .rating
        == 6
    )
    assert len(VersionedFolder(spark, str(tmp_path / "table")).versions()) == 2


def test_weekday_delivery_is_applied_once_after_interrupted_write(spark, tmp_path):
    reports = VersionedFolder(spark, str(tmp_path / "reports"))

    def add_delivery(delivery, lines):
        source = write_files(tmp_path / delivery, {"dispatch.csv": lines})
        return rows_of(add_weekday_delivery(spark, source, reports.path, delivery))

    initial_totals = add_delivery("first", ["A,1/1/2015,1,10", "B,1/1/2015,2,20"])
    assert initial_totals == [("A", "THR", 10, 1, 10, 1), ("B", "THR", 20, 2, 20, 2)]
    write_files(Path(reports.next_path("second")), {"part-00000": ["A,THR\t15,"]})
    for _ in range(2):
        assert add_delivery("second", ["A,1/8/2015,3,5"]) == [
            ("A", "THR", 15, 4, 5, 3),
            ("B", "THR", 20, 2, 0, 0),
        ]
    report_lines = [
        read_output_lines(version.path.removeprefix("file:"))
        for version in reports.versions()
    ]
    assert report_lines == [
        ["A,THR\t10,1", "B,THR\t20,2"],
        ["A,THR\t15,4", "B,THR\t20,2"],
    ]


def test_first_stage_is_reused_only_when_complete(spark, tmp_path):
    def square(value, run_id):
        matrix_df = create_df(spark, [(0, 0, value)], "i long, j long, v long")
        return multiply_in_stages(matrix_df, matrix_df, str(tmp_path), run_id).first().v

    stage = VersionedFolder(spark, str(tmp_path / "nightly"))
    write_files(Path(stage.next_path("products")), {"part-00000": ["0,0\t1000"]})
    assert square(3, "nightly") == 9
    assert read_output_lines(stage.versions()[-1].path.removeprefix("file:")) == [
        "0,0\t9"
    ]
    assert square(3, "nightly") == 9 and len(stage.versions()) == 1
    with pytest.raises(ValueError, match="other operands"):
        square(4, "nightly")
    assert (square(4, None), square(5, None)) == (16, 25) and len(
        list(tmp_path.iterdir())
    ) == 3


def test_salary_ranking_is_sorted_across_part_files(spark, sample_tables, tmp_path):
    output_dir = tmp_path / "ranking"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranking_df = write_salary_ranking(
            load_table(spark, sample_tables, "employees"), str(output_dir)
        )
    assert len(list(output_dir.glob("part-*"))) > 1
    assert [int(line.split("|")[2]) for line in read_output_lines(output_dir)] == list(
        range(1, ranking_df.count() + 1)
    )


def test_quantiles_return_actual_salaries_beyond_double_precision(spark, tmp_path):
    employees = [(0, "alone", 2**53 + 1, "")] + [
        (n, "", 2**63 - 101 + n, "") for n in range(1, 101)
    ]
    quantiles = approx_salary_quantiles(
        spark, write_tables(tmp_path, employees=employees)
    ).collect()
    assert len(quantiles) == 12
    for row in quantiles:
        salaries = sorted(
            salary for _, dept, salary, _ in employees if row.dept_id in (None, dept)
        )
        assert row.approx_salary == salaries[-(-row.pct * len(salaries) // 100) - 1]


def test_audience_estimates_read_only_stored_sketches(spark, sample_tables, tmp_path):
    ratings_df, movies_df = (
        load_table(spark, sample_tables, name) for name in ("ratings", "movies")
    )
    estimates_df = estimate_audiences(
        store_audience_sketches(ratings_df, movies_df, str(tmp_path))
    )
    assert all(path.startswith(tmp_path.as_uri()) for path in estimates_df.inputFiles())
