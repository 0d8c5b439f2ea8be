"""Streaming tests. Each stream must match its reference SQL after multiple input batches and a simulated crash."""

import threading
import time
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tabulon.sources.stored import VersionedFolder, read_stored_table
from tabulon.sources.tables import LINE_TABLES, get_table_path
from tabulon.streaming import (
    bursts,
    dispatch,
    employees,
    matrices,
    movies,
    products,
    videos,
)
from tabulon.streaming.running import TriggerConfig
from tests import awkward
from tests.support import (
    assert_same_table,
    connect,
    rows_of,
    count_shuffle_records,
    write_files,
    write_parquet,
)

NUM_DELIVERIES = 3
STREAMS = [
    (movies.stream_genre_counts, movies.keep_genre_counts, "movies", None),
    (movies.stream_top_fantasy_movies, movies.keep_top_movies, "ratings", "movies"),
    (
        movies.stream_daily_genre_ratings,
        movies.keep_daily_genre_ratings,
        "ratings",
        "movies",
    ),
    (movies.stream_distinct_ratings, movies.append_distinct_ratings, "ratings", None),
    (dispatch.stream_weekday_totals, dispatch.keep_weekday_totals, "dispatch", None),
    (
        videos.stream_video_category_means,
        videos.keep_category_means,
        "video_lines",
        None,
    ),
    (matrices.stream_matrix_sum, matrices.keep_matrix_sum, "matrix_lines", None),
    (
        employees.stream_high_salary_select,
        employees.append_high_salaries,
        "employee_lines",
        None,
    ),
    (
        products.stream_product_lookup,
        products.append_described_products,
        "product_lines",
        "codes",
    ),
]


@dataclass
class StreamInput:
    folder: Path
    table: str

    def deliver(self, batch_index):
        rows = awkward.TABLES[self.table][batch_index::NUM_DELIVERIES]
        if self.table not in LINE_TABLES:
            write_parquet(self.folder / f"{batch_index}.parquet", rows, self.table)
            return
        if self.table == "product_lines":
            rows = [row for row in rows if "relation_a" in row[1]]
        write_files(
            self.folder, {f"relation_a_{batch_index}": [line for _, _, line in rows]}
        )


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("**/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda entry: int(entry.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_ratings_go_to_side_output(spark, awkward_tables, tmp_path):
    table_paths = (
        get_table_path(awkward_tables, name) for name in ("ratings", "movies")
    )
    movies.keep_daily_genre_ratings(spark, *table_paths, str(tmp_path))
    expected = connect(awkward_tables).sql(
        "FROM ratings WHERE isfinite(rating) AND received_on > rated_at::DATE + 7"
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "late")).toArrow(), expected.to_arrow_table()
    )


def test_batch_writes_only_changed_cells_and_quarantines_bad_lines(spark, tmp_path):
    # The input is synthetic and includes one intentionally malformed line.
    for files in ({"a": ["0 0 1", "5 5 1", "0 0 x"]}, {"b": ["0 0 2"]}):
        matrix_df = matrices.keep_matrix_sum(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
        )
    latest_version = VersionedFolder(spark, str(tmp_path / "out/result")).versions()[-1]
    assert rows_of(spark.read.parquet(latest_version.path)) == [(0, 0, 2, 1)]
    assert rows_of(matrix_df) == [(0, 0, 3, 2), (5, 5, 1, 1)] and not list(
        tmp_path.glob("out/**/state")
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out/quarantine"))) == [
        ("a", "number", "0 0 x")
    ]


def test_leaderboard_stores_totals_only_for_selected_genre(
    spark, awkward_tables, tmp_path
):
    table_paths = (
        get_table_path(awkward_tables, name) for name in ("ratings", "movies")
    )
    leaderboard_df = movies.keep_top_movies(spark, *table_paths, str(tmp_path), k=1000)
    assert (
        read_stored_table(spark, str(tmp_path / "totals")).count()
        == leaderboard_df.count()
    )


def test_deduplicating_late_rating_does_not_shuffle_stored_ratings(spark):
    exprs = (
        "nullif(id, 0) AS user_id",
        "make_date(2023, 1, id DIV 9999 + 1) AS day",
        "'2023-01' AS month",
    )
    new_df = movies.filter_new_rows(
        spark.range(-5, 1, 5).selectExpr(*exprs), spark.range(50_000).selectExpr(*exprs)
    )
    assert count_shuffle_records(new_df) <= 4
    assert [row.user_id for row in new_df.collect()] == [-5]


def test_alerts_are_emitted_and_retracted_and_old_state_expires(spark, tmp_path):
    noon = datetime(2024, 4, 1, 12)
    output_dir = tmp_path / "out"

    def ingest(received_minute, *groups):
        received_at = noon + timedelta(minutes=received_minute)
        events = [
            (movie, noon + timedelta(minutes=minute))
            for movie, minute, count in groups
            for _ in range(count)
        ]
        rows = [(1, movie, 4.0, rated_at, received_at) for movie, rated_at in events]
        write_parquet(
            tmp_path / "in" / f"{received_minute}.parquet", rows, "rating_feed"
        )
        return rows_of(
            bursts.keep_burst_alerts(spark, str(tmp_path / "in"), str(output_dir))
        )

    assert ingest(30, (1, 0, 10), (2, 30, 10), (3, 0, 9), (3, 31, 1)) == [
        (1, noon, 10, 0),
        (2, noon, 10, 0),
    ]
    delete_last_commits(output_dir)
    previous_hour = noon - timedelta(hours=1)
    active_alerts = [
        (1, previous_hour, 79, 0),
        (1, noon, 10, 79),
        (2, previous_hour, 80, 0),
    ]
    assert (
        ingest(60, (1, -60, 79), (1, -61, 1), (2, -1, 80))
        == ingest(5000, (4, 5000, 1))
        == active_alerts
    )
    rejected_df = spark.read.parquet(str(output_dir / "untimely"))
    assert rows_of(rejected_df.select("movie_id", "reason")) == [
        (1, "late"),
        (3, "early"),
    ]
    state_df = spark.read.format("statestore").load(str(output_dir / "checkpoint"))
    assert rows_of(state_df.select("key.movie_id").distinct()) == [(4,)]


def test_failure_propagates_and_leaves_no_active_queries(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a": [f"0 0 {2**62}"] * 2})
    with pytest.raises(StreamingQueryException, match="overflow"):
        matrices.keep_matrix_sum(
            spark,
            source,
            str(tmp_path / "out"),
            pace=TriggerConfig(interval="1 second"),
        )
    assert spark.streams.active == []


def test_stream_with_trigger_interval_waits_for_new_files(spark, tmp_path):
    source = write_files(tmp_path / "in", {})
    output = str(tmp_path / "out")
    trigger = TriggerConfig(interval="100 milliseconds")
    worker = threading.Thread(
        target=matrices.keep_matrix_sum,
        args=(spark, source, output),
        kwargs={"pace": trigger},
    )
    worker.start()
    try:
        for batch_id in range(2):
            write_files(tmp_path, {"arriving": ["0 0 4"]})
            (tmp_path / "arriving").rename(tmp_path / "in" / str(batch_id))
            deadline = time.monotonic() + 60
            while not VersionedFolder(spark, f"{output}/result").has(
                f"batch-{batch_id}"
            ):
                assert time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.stop()
        worker.join()
    assert rows_of(matrices.keep_matrix_sum(spark, source, output)) == [(0, 0, 8, 2)]
