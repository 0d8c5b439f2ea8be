"""Exports of the movie and rating tables to text files that the file-based jobs can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from tabulon.functions.numbers import raise_on_overflow
from tabulon.functions.text import fields, concat_fields, tags
from tabulon.operators.aggregates import max_row_by
from tabulon.operators.ordered import rank_all
from tabulon.operators.skew import find_hot_keys, skew_join
from tabulon.plans.movies.inputs import filter_valid_ratings
from tabulon.plans.movies.jobs import count_genres
from tabulon.plans.text_job import validate_output_paths
from tabulon.sources.layouts import MOVIES
from tabulon.sources.paths import check_no_input_overlap
from tabulon.sources.readers import read_delimited
from tabulon.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from tabulon.sources.screening import write_quarantine
from tabulon.sources.tables import SCHEMAS, get_table_path, read_parquet
from tabulon.sources.writers import write_lines


class ExportMismatchError(RuntimeError):
    """Raised when the exported files do not match the source data."""


def _read_export_source(
    spark: SparkSession,
    path: str,
    table: str,
    output_path: str,
    quarantine_path: str | None,
) -> DataFrame:
    validate_output_paths(spark, path, output_path, quarantine_path)
    df = read_parquet(spark, path, SCHEMAS[table])
    check_no_input_overlap(df, output_path)
    return df


def verify_genre_counts(movies: DataFrame, path: str) -> None:
    """Raise `ExportMismatchError` if the genre counts across all files under `path` differ from those in `movies`."""
    actual = count_genres(
        read_delimited(movies.sparkSession, path, MOVIES.schema, MOVIES.sep)
    )
    expected = count_genres(movies, tags("genres")).withColumnRenamed("n", "expected")
    if (
        mismatch := actual.join(expected, "genre", "full")
        .fillna(0)
        .filter("n != expected")
        .first()
    ):
        raise ExportMismatchError(
            f"{path} has the genre {mismatch.genre!r} {mismatch.n} times, not {mismatch.expected}"
        )


def export_catalogue(
    spark: SparkSession,
    movies_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite the output with an `id::title::genres` line per movie in a Parquet table, and verify the genre counts.

    Rows are deduplicated by ID, keeping the maximum `(title, genres)`. Records that do not round-trip through the
    text format go to `quarantine_path`; if it is not set, they fail the job before any output is written.
    """
    movies = _read_export_source(
        spark, movies_path, "movies", output_path, quarantine_path
    )
    line = concat_fields(movies.columns, MOVIES.sep)
    round_trips = fields(line, MOVIES.sep) == array(
        *(concat_fields([name], "") for name in movies.columns)
    )
    records, metrics = materialize_with_metrics(
        max_row_by(movies, ["movie_id"], ["title", "genres"]).withColumn(
            "out_line", when(round_trips, line)
        ),
        unwritable=F.min(when(isnull("out_line"), col("movie_id"))),
    )
    if quarantine_path is not None:
        write_quarantine(
            records.filter(isnull("out_line")).drop("out_line"), quarantine_path
        )
    elif metrics["unwritable"] is not None:
        raise ValueError(f"movie {metrics['unwritable']} cannot be written as a line")
    exported = records.filter(isnotnull("out_line"))
    write_lines(exported, output_path, col("out_line"), mode="overwrite")
    verify_genre_counts(exported, output_path)
    n_tags = when(isnotnull("out_line"), zeroifnull(array_size(tags("genres"))))
    return records.select("movie_id", "out_line", n_tags.alias("n_tags"))


def _write_id_mapping(
    ratings: DataFrame, id_col: str, index_col: str, path: str
) -> DataFrame:
    """Assign zero-based indices to the sorted distinct IDs, then write and return the mapping."""
    ranked = rank_all(ratings.select(id_col).distinct(), id_col, [])
    id_mapping = ranked.select(
        (col("n_ranked") - col("place")).alias(index_col), id_col
    )
    id_mapping.write.mode("overwrite").parquet(path)
    return read_parquet(ratings.sparkSession, path, id_mapping.schema)


def export_rating_matrix(
    spark: SparkSession, ratings_path: str, output_path: str
) -> DataFrame:
    """Export a Parquet table of ratings as a zero-indexed user-by-movie matrix, with values in half stars.

    Keeps the latest rating per user and movie, breaking ties by highest rating. Overwrites three subdirectories:
    `matrix` with `row column value` lines, and the Parquet tables `users` and `movies`, which map indices to IDs.
    """
    ratings = filter_valid_ratings(
        _read_export_source(spark, ratings_path, "ratings", output_path, None),
        "user_id",
        "rated_at",
    )
    latest_ratings = max_row_by(
        ratings.drop("received_on"), ["user_id", "movie_id"], ["rated_at", "rating"]
    )
    half_stars = F.round(2 * col("rating"))
    v = raise_on_overflow(when(half_stars < 2.0**63, half_stars.try_cast("long")))
    cells = indexed = materialize(
        latest_ratings.select("user_id", "movie_id", v.alias("v"))
    )
    for id_col, index_col, subdir in (
        ("user_id", "i", "users"),
        ("movie_id", "j", "movies"),
    ):
        id_mapping = _write_id_mapping(
            cells, id_col, index_col, f"{output_path}/{subdir}"
        )
        indexed = skew_join(
            indexed, id_mapping, id_col, hot=find_hot_keys(cells, id_col)
        )
    exported = indexed.select(
        "user_id",
        "movie_id",
        "i",
        "j",
        "v",
        concat_fields(["i", "j", "v"], " ").alias("out_line"),
    )
    write_lines(exported, f"{output_path}/matrix", col("out_line"), mode="overwrite")
    return exported


def movie_catalog_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the `movies` table and return each movie's output line and tag count, both null if it was quarantined."""
    movies_path = get_table_path(tables_dir, "movies")
    run_dir = new_scratch_path(spark, "catalogue-export")
    return export_catalogue(
        spark, movies_path, f"{run_dir}/lines", quarantine_path=f"{run_dir}/unwritable"
    )


def rating_matrix_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the latest rating per user and movie, and return the matrix cells with their output lines."""
    return export_rating_matrix(
        spark,
        get_table_path(tables_dir, "ratings"),
        new_scratch_path(spark, "rating-matrix"),
    )
