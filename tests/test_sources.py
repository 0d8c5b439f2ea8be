"""Test readers, writers and scratch storage. All file contents are synthetic."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tabulon.sources.lines import (
    list_file_names,
    read_lines,
    route_by_filename,
    with_line_ids,
    write_line_folder,
)
from tabulon.sources.readers import (
    read_delimited,
    read_key_value,
    read_matrix,
    read_tuples,
)
from tabulon.sources.scratch import (
    LoopState,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tabulon.sources.writers import write_delimited, write_key_value, write_tuples
from tests.support import create_df, read_output_lines, rows_of, settings, write_files

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_read_lines_handles_lf_crlf_and_gzip_and_skips_hidden_files(spark, tmp_path):
    (tmp_path / "a b+100%.txt").write_bytes(b"one\r\n\r\ntwo")
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"three\n"))
    write_files(tmp_path, {"_SUCCESS": ["x"], ".hidden": ["x"]})
    expected = [
        ("a b+100%.txt", ""),
        ("a b+100%.txt", "one"),
        ("a b+100%.txt", "two"),
        ("c.gz", "three"),
    ]
    lines = read_lines(spark, tmp_path)
    assert rows_of(lines) == expected and list_file_names(lines) == [
        "a b+100%.txt",
        "c.gz",
    ]


def test_route_by_filename_prunes_unselected_files(spark, tmp_path):
    lines = read_lines(
        spark,
        write_files(
            tmp_path, {"left": ["1"], "left.old": ["2"], "broken.gz": ["not gzip"]}
        ),
    )
    assert rows_of(route_by_filename(lines, "left")[0]) == [
        ("left", "1"),
        ("left.old", "2"),
    ]
    assert rows_of(route_by_filename(lines, "left", exact=True)[0]) == [("left", "1")]
    assert rows_of(route_by_filename(lines, "broken")[1]) == [
        ("left", "1"),
        ("left.old", "2"),
    ]


def test_line_ids_preserve_file_order_across_input_splits(spark, tmp_path):
    folder = write_files(tmp_path, {"b": range(20, 900), "a": range(20)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = with_line_ids(read_lines(spark, folder)).orderBy("line_id").collect()
    assert [int(row.line) for row in lines] == list(range(900))


def test_line_folder_round_trips_file_names_and_lines(spark, tmp_path):
    names = [
        "007",
        "7",
        "a=b:c*",
        "%41 +",
        "영화",
        "2024-01-01",
        "null",
        "x.gz",
        "영화" * 42,
        "x" * 255,
        "???>>>",
    ]
    rows = sorted((name, line) for name in names for line in ("", ' "a",\t', " "))
    write_line_folder(
        create_df(spark, rows, "file_name string, line string"), tmp_path / "folder"
    )
    lines = read_lines(spark, tmp_path / "folder")
    assert rows_of(lines) == rows and list_file_names(lines) == sorted(names)


def test_line_folder_preserves_leading_bom(spark, tmp_path):
    rows = [("a", "\ufeffone"), ("a", "\ufeffone"), ("é", "\ufeff")]
    write_line_folder(
        create_df(spark, rows, "file_name string, line string"), tmp_path / "folder"
    )
    assert rows_of(read_lines(spark, tmp_path / "folder")) == rows


def test_read_lines_supports_directory_partitioned_by_file_name(spark, tmp_path):
    rows = [("007", "x"), ("a=b 5%", "y")]
    create_df(spark, rows, "file_name string, line string").write.partitionBy(
        "file_name"
    ).text(str(tmp_path / "folder"))
    lines = read_lines(spark, tmp_path / "folder")
    assert rows_of(lines) == rows and list_file_names(lines) == ["007", "a=b 5%"]


def test_delimited_options(spark, tmp_path):
    folder = write_files(tmp_path, {"a": ['"x|| 7 |8', "short"]})

    def read_rows(schema, **options):
        return rows_of(
            read_delimited(spark, folder, schema, "|", on_short="drop", **options)
        )

    assert read_rows("a string, b string") == [('"x', "")]
    assert read_rows("a string, b string", skip_empty=True) == [('"x', " 7 ")]
    assert read_rows("a string, b string, c double", skip_empty=True, trim=True) == [
        ('"x', "7", 8.0)
    ]
    with pytest.raises(Exception, match=r"bad line \(shape\)"):
        read_rows("a string, b string", on_long="fail")
    with pytest.raises(ValueError, match="cannot read boolean"):
        read_rows("a boolean")
    with pytest.raises(ValueError, match="may not be named 'line'"):
        read_rows("line string")


def test_strict_read_fails_on_malformed_line_despite_plan_pruning(spark, tmp_path):
    matrix = read_matrix(spark, write_files(tmp_path, {"m": ["0 0 1", "1 1 x"]}))
    for df in (
        matrix.select("i"),
        matrix.filter("v > 0"),
        matrix.filter("i = 0"),
        matrix.groupBy().count(),
    ):
        with pytest.raises(Exception, match=r"bad line \(number\) in m: '1 1 x'"):
            df.collect()


_FIELDS = st.text(st.characters(codec="utf-8", exclude_characters=",\r\n"), max_size=6)


@search(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            _FIELDS, _FIELDS, st.integers(-(2**63), 2**63 - 1), st.floats(-1e300, 1e300)
        )
    )
)
def test_write_read_round_trip(spark, rows):
    schema = "a string, b string, n long, x double"
    folder = new_scratch_path(spark, "test")
    df = create_df(spark, rows, schema)
    write_key_value(df, f"{folder}/pairs", ["a", "b"], ["n", "x"])
    write_delimited(df, f"{folder}/plain", ",")
    write_tuples(df, f"{folder}/tuples")
    assert rows_of(
        read_key_value(
            spark, f"{folder}/pairs", "a string, b string", "n long, x double"
        )
    ) == rows_of(df)
    assert rows_of(read_delimited(spark, f"{folder}/plain", schema, ",")) == rows_of(df)
    assert rows_of(read_tuples(spark, f"{folder}/tuples", schema)) == rows_of(df)


@pytest.mark.parametrize("sort_by", [(), ["key"]], ids=["unsorted", "sorted"])
def test_write_delimited_preserves_leading_bom_in_every_part_file(
    spark, tmp_path, sort_by
):
    keys = spark.range(0, 40, 1, 4).select(concat(lit("\ufeff"), "id").alias("key"))
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.files.maxRecordsPerFile": "3"}):
        write_delimited(keys, tmp_path / "out", ",", sort_by=sort_by)
    assert rows_of(
        read_delimited(spark, tmp_path / "out", "key string", ",")
    ) == rows_of(keys)


def test_write_delimited_adds_no_bom_unless_part_file_starts_with_one(spark, tmp_path):
    lines = create_df(spark, [("a",), ("\ufeffb",)], "line string").coalesce(1)
    write_delimited(lines, tmp_path / "out", ",")
    assert read_output_lines(tmp_path / "out") == ["a", "\ufeffb"]


def test_sorted_output_distributes_hot_key_across_files(spark, tmp_path):
    keys = spark.range(0, 9000, 1, 16).select(
        when(col("id") % 2 == 0, 4000).otherwise(col("id")).alias("key")
    )
    with settings(spark, NO_COALESCE_CONF):
        write_delimited(keys, tmp_path / "out", ",", sort_by=["key"])
    assert list(map(int, read_output_lines(tmp_path / "out"))) == sorted(
        row.key for row in keys.collect()
    )
    assert (
        max(len(part.read_text().split()) for part in (tmp_path / "out").glob("part-*"))
        < 9000 / 4
    )


def test_writers_require_overwrite_mode_and_never_overwrite_input(spark, tmp_path):
    output_path = tmp_path / "out"
    write_delimited(spark.range(1), output_path, " ")
    with pytest.raises(Exception, match="already exists"):
        write_delimited(spark.range(1), output_path, " ")
    write_delimited(spark.range(5, 6), output_path, " ", mode="overwrite")
    with pytest.raises(ValueError, match="holds the input"):
        write_delimited(
            read_lines(spark, output_path), output_path, " ", mode="overwrite"
        )
    assert read_output_lines(output_path) == ["5"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def is_on_disk(df):
    return any(Path(path.removeprefix("file://")).exists() for path in df.inputFiles())


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = LoopState()
    first_df, _ = state.save(spark.range(3))
    second_df, metrics = state.save(
        first_df.selectExpr("id + 1 AS id"), total=F.sum("id")
    )
    assert metrics == {"total": 6} and rows_of(second_df) == [(1,), (2,), (3,)]
    assert not is_on_disk(first_df)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(outer_df)
        assert is_on_disk(scoped_df)
    assert is_on_disk(outer_df) and not is_on_disk(scoped_df)
