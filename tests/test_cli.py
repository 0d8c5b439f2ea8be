"""Tests for the command-line interface, using synthetic input files."""

import pytest

from tabulon.catalog import all_queries
from tabulon.cli import COMMANDS, main
from tests.support import read_output_lines, rows_of, write_files

pytestmark = pytest.mark.usefixtures("spark")

FILMS = {
    "movies.dat": ["1::A::War", "2::B::War", ""],
    "votes": ["u::1::2", "u::2::4", "u::2::n/a"],
}


@pytest.fixture
def folders(tmp_path):
    return (
        write_files(tmp_path / "in", FILMS),
        str(tmp_path / "out"),
        str(tmp_path / "bad"),
    )


def test_passes_arguments_and_options(folders):
    input_dir, output_dir, quarantine_dir = folders
    main(
        [
            "top-movies",
            input_dir,
            output_dir,
            "1",
            "--genre",
            "War",
            "--quarantine-path",
            quarantine_dir,
        ]
    )
    assert read_output_lines(output_dir) == ["B\t4.0"]


def test_strict_mode_exits_with_status_one_on_invalid_line(folders, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["genre-counts", *folders[:2]])
    assert (
        exc_info.value.code == 1
        and "bad line (blank) in movies.dat" in capsys.readouterr().err
    )


def test_inventory(folders, tmp_path):
    input_dir, output_dir, _ = folders
    write_files(tmp_path / "in", {"cut off": []})
    main(["inventory", input_dir, output_dir])
    assert read_output_lines(output_dir) == [
        "cut off\t0\t0\t0\t0",
        "movies.dat\t3\t1\t18\t9",
        "votes\t3\t0\t23\t9",
    ]


def test_validation(spark, folders):
    input_dir, output_dir, quarantine_dir = folders
    main(["validate", "film_lines", input_dir, output_dir, quarantine_dir])
    assert read_output_lines(output_dir) == [
        "movies.dat\tblank\t1",
        "movies.dat\tok\t2",
        "votes\tnumber\t1",
        "votes\tok\t2",
    ]
    quarantined_df = spark.read.parquet(quarantine_dir).select(
        "file_name", "verdict", "line"
    )
    assert rows_of(quarantined_df) == [
        ("movies.dat", "blank", ""),
        ("votes", "number", "u::2::n/a"),
    ]


def test_runs_streaming_job(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a": ["1|D|5|x"], "b": ["2|D|4|y"]})
    main(
        [
            "append-high-salaries",
            input_dir,
            str(tmp_path / "out"),
            "--threshold",
            "5",
            "--max-files",
            "1",
        ]
    )
    assert rows_of(spark.read.text(str(tmp_path / "out/result"))) == [("1|5\t",)]


def test_lists_and_runs_queries(spark, sample_tables, tmp_path, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    main(["query", "most_viewed_video_rows", sample_tables, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out
