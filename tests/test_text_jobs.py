"""End-to-end tests for the text file jobs. All input lines are synthetic; some are intentionally malformed."""

from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import pytest

from tabulon.plans.dispatch.jobs import (
    write_tolerant_weekday_totals,
    write_weekday_totals,
)
from tabulon.plans.employees.jobs import write_high_salaries, write_top_earners
from tabulon.plans.matrices.jobs import write_matrix_product, write_matrix_sum
from tabulon.plans.movies.jobs import (
    write_genre_counts,
    write_plain_genre_counts,
    write_top_movies,
)
from tabulon.plans.products.jobs import write_product_lookup
from tabulon.plans.videos.jobs import write_top_categories
from tabulon.sources.screening import BadLineError
from tests.support import read_output_lines, rows_of, write_files

FILMS = {
    "movies.dat": [
        "1::Paper Dragon (1995)::Animation|Fantasy",
        "2::Night Ferry (1996)::Drama",
        "3::Glass Forest, The (1997)::Fantasy|Adventure",
        "4::Orbit: Zero (1998)::Sci-Fi|Adventure|Fantasy",
        "5::Salt Road (1999)::Drama||Adventure",
        "6::Moth King (2000)::Dark Fantasy",
    ],
    "ratings.dat": [
        *(
            "10::1::5::1000",
            "11::1::4::1001",
            "10::2::5::1002",
            "10::3::3::1003",
            "11::3::4::1004",
        ),
        *("12::3::4::1005", "12::4::2::1006", "12::6::5::1007", "13::99::5::1008"),
    ],
}
DISPATCH = [
    *("B001,1/1/2015,10,100", "B001,01/08/2015,20,250", "B001,1/4/2015,5,40"),
    *("B002,1/1/2015,7,70", "B002,1/5/2015,3,31"),
]
DIRTY_DATES = [
    "B003,2/30/2015,1,10",
    "B003,13/1/2015,2,20",
    "B003,1/1/2015 0:11,3,30",
    "B003,n/a,4,40",
]
VIDEOS = [
    *(
        "v1|u1|100|Music|200|1000|4.5",
        "v2|u2|101|Music|180|500|3.5",
        "v3|u3|102|Comedy|90|800|4.75",
    ),
    *(
        "v4|u1|103|People & Blogs|60|20|5",
        "v5|u4|104|Comedy|75|300|4.25",
        "v6|u5|105|People & Blogs|30|10|0",
    ),
]
EMPLOYEES = [
    *("1|D1|3500000|alpha", "2|D1|3499999|beta", "3 | D2 | 5200000 | gamma"),
    *("4|D2|4100000|delta|ignored", "5|D3|2800000|epsilon"),
]
PRODUCTS = {
    "relation_a": ["p4|30|Z", "p1|100|K", "p3|75|M", "p1|100|K"],
    "relation_b": ["K|kitchen", "M|sheet music", "T|toys"],
}
MATRICES = {
    "matrix_a": ["0 0 1", "0 1 2", "1 0 3", "1 1 4"],
    "matrix_b": ["0 0 5", "0  1  6", "1\t0\t7", "1 1 8"],
}
GENRE_COUNTS = [
    "Adventure\t3",
    "Animation\t1",
    "Dark Fantasy\t1",
    "Drama\t2",
    "Fantasy\t3",
    "Sci-Fi\t1",
]


@dataclass
class JobCase:
    job: Callable
    files: dict[str, list[str]]
    expected: list[str]
    bad_line: str
    options: dict = field(default_factory=dict)
    ordered: bool = True
    replaces: bool = True

    def written(self, output_dir):
        return (
            read_output_lines(output_dir)
            if self.ordered
            else sorted(read_output_lines(output_dir))
        )


CASES = [
    JobCase(write_genre_counts, FILMS, GENRE_COUNTS, "7::Short"),
    JobCase(
        write_plain_genre_counts,
        FILMS,
        [line.replace("\t", " ") for line in GENRE_COUNTS],
        "",
        ordered=False,
        replaces=False,
    ),
    JobCase(
        write_weekday_totals,
        {"dispatch.csv": DISPATCH},
        ["B001,SUN\t40,5", "B001,THR\t350,30", "B002,MON\t31,3", "B002,THR\t70,7"],
        "B001,2/30/2015,1,10",
    ),
    JobCase(
        write_tolerant_weekday_totals,
        {"dispatch.csv": DISPATCH, "dirty.csv": DIRTY_DATES},
        [
            *(
                "(B001,SUN,40,5)",
                "(B001,THR,350,30)",
                "(B002,MON,31,3)",
                "(B002,THR,70,7)",
            ),
            *("(B003,,40,4)", "(B003,FRI,20,2)", "(B003,MON,10,1)", "(B003,THR,30,3)"),
        ],
        "region,date,vehicles,trips",
        ordered=False,
        replaces=False,
    ),
    JobCase(
        write_top_movies,
        FILMS,
        ["Glass Forest, The (1997)\t3.6666666666666665", "Paper Dragon (1995)\t4.5"],
        "7::Short",
        {"k": 2},
    ),
    JobCase(
        write_top_categories,
        {"videos.txt": VIDEOS},
        ["Music\t4.0", "Comedy\t4.5"],
        "v|u|1|c|2|3|5|8",
        {"k": 2},
    ),
    JobCase(
        write_high_salaries,
        {"employees.txt": EMPLOYEES},
        ["1|3500000\t", "3|5200000\t", "4|4100000\t"],
        "6|D1|abc|zeta",
        ordered=False,
    ),
    JobCase(
        write_top_earners,
        {"employees.txt": EMPLOYEES},
        ["1|D1|3500000|alpha", "4|D2|4100000|delta", "3|D2|5200000|gamma"],
        "6|D1|9000000",
    ),
    JobCase(
        write_product_lookup,
        PRODUCTS,
        ["p1\t100 kitchen", "p1\t100 kitchen", "p3\t75 sheet music", "p4\t30 "],
        "p5||K",
    ),
    JobCase(
        write_matrix_sum, MATRICES, ["0,0\t6", "0,1\t8", "1,0\t10", "1,1\t12"], "0 0 x"
    ),
    JobCase(
        write_matrix_product,
        MATRICES,
        ["0,0\t19", "0,1\t22", "1,0\t43", "1,1\t50"],
        "0 0",
    ),
]
parametrize_jobs = pytest.mark.parametrize(
    "case", CASES, ids=lambda case: case.job.__name__
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, files, **options):
        job(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out"), **options
        )
        return read_output_lines(tmp_path / "out")

    return run_job


@parametrize_jobs
def test_writes_expected_lines(run, tmp_path, case):
    run(case.job, case.files, **case.options)
    assert case.written(tmp_path / "out") == case.expected


@parametrize_jobs
def test_bad_line_fails_in_strict_mode_and_is_quarantined_otherwise(
    spark, run, tmp_path, case
):
    name = next(iter(case.files))
    files = case.files | {name: [*case.files[name], case.bad_line]}
    with pytest.raises(BadLineError, match=name):
        run(case.job, files, **case.options)
    assert not (tmp_path / "out").exists()

    run(case.job, files, quarantine_path=str(tmp_path / "bad"), **case.options)
    assert case.written(tmp_path / "out") == case.expected
    assert rows_of(
        spark.read.parquet(str(tmp_path / "bad")).select("file_name", "line")
    ) == [(name, case.bad_line)]


@parametrize_jobs
def test_existing_output_is_replaced_or_left_untouched(run, tmp_path, case):
    write_files(tmp_path / "out", {"part-99999": ["stale"]})
    write_files(
        tmp_path / "out/_temporary/0/task_0", {"part-99998": ["left by a stopped run"]}
    )
    if case.replaces:
        run(case.job, case.files, **case.options)
        assert case.written(tmp_path / "out") == case.expected
    else:
        with pytest.raises(FileExistsError):
            run(case.job, case.files, quarantine_path=str(tmp_path / "bad"))
        assert (
            read_output_lines(tmp_path / "out") == ["stale"]
            and not (tmp_path / "bad").exists()
        )


@parametrize_jobs
def test_rejects_overwriting_input(spark, tmp_path, case):
    source = write_files(tmp_path / "in put", case.files)
    (tmp_path / "link").symlink_to(source)
    input_file = f"{source}/{next(iter(case.files))}"
    for target in (
        source,
        f"file://{source}/",
        f"{source}/../in put",
        str(tmp_path),
        f"{tmp_path}/link",
        input_file,
    ):
        with pytest.raises((ValueError, FileExistsError)):
            case.job(spark, source, target)
        with pytest.raises(ValueError):
            case.job(
                spark, f"{tmp_path}/in*", f"{tmp_path}/out", quarantine_path=target
            )
    assert sorted(path.name for path in Path(source).iterdir()) == sorted(case.files)


def test_failed_run_preserves_output_and_quarantine_accumulates_across_runs(
    spark, run, tmp_path
):
    for bad_line in ("first", "second"):
        run(
            write_matrix_sum,
            {"m": ["0 0 1", bad_line]},
            quarantine_path=str(tmp_path / "bad"),
        )
    with pytest.raises(BadLineError):
        run(write_matrix_sum, {"m": ["0 0 2", "third"]})
    assert read_output_lines(tmp_path / "out") == ["0,0\t1"]
    assert rows_of(spark.read.parquet(str(tmp_path / "bad")).select("line")) == [
        ("first",),
        ("second",),
    ]


def test_rejects_quarantine_path_inside_input_or_output(run, tmp_path):
    with pytest.raises(ValueError, match="among its input"):
        run(write_genre_counts, FILMS, quarantine_path=str(tmp_path / "in/bad"))
    with pytest.raises(ValueError, match="overlaps"):
        run(write_genre_counts, FILMS, quarantine_path=str(tmp_path / "out/bad"))


@pytest.mark.parametrize(
    "job", [write_top_movies, write_top_categories, write_top_earners]
)
def test_rejects_k_below_one(run, job):
    with pytest.raises(ValueError, match="at least 1"):
        run(job, {}, k=0)


def test_accepts_single_movie_file_with_any_name(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"films.txt": ["1::A::War|War", "7::Untagged::"]}
    )
    write_genre_counts(spark, f"{source}/films.txt", str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ["War\t2"]


def test_missing_movie_file_raises_and_preserves_genre_report(run, tmp_path):
    assert run(write_genre_counts, {"films.txt": ["1::A::War"]}, movie_files="") == [
        "War\t1"
    ]
    with pytest.raises(ValueError, match="movies.dat"):
        run(write_genre_counts, {})
    assert read_output_lines(tmp_path / "out") == ["War\t1"]


def test_sorted_weekday_report_accepts_five_digit_years(run):
    assert run(
        write_weekday_totals, {"a": ["B,1/1/12023,1,2", "B,1/1/2023,10,20"]}
    ) == ["B,SUN\t22,11"]


def test_top_movies_ranks_by_unrounded_mean(run):
    files = {
        "movies.dat": ["1::A::Fantasy", "2::B::Fantasy"],
        "votes": ["u::1::4", "u::2::4.0000000000002"],
    }
    assert run(write_top_movies, files, k=1) == ["B\t4.0000000000002"]


def test_duplicate_bad_lines_are_all_quarantined(spark, run, tmp_path):
    run(
        write_matrix_sum,
        {"m": ["0 0 x", "0 0 1", "0 0 x"]},
        quarantine_path=str(tmp_path / "bad"),
    )
    assert (
        rows_of(spark.read.parquet(str(tmp_path / "bad")).select("line"))
        == [("0 0 x",)] * 2
    )


@pytest.mark.parametrize("line", DIRTY_DATES)
def test_sorted_weekday_report_rejects_invalid_dates(run, line):
    with pytest.raises(BadLineError, match=r"\(date\)"):
        run(write_weekday_totals, {"a": [line]})


def test_top_movies_handles_numeric_titles_half_stars_duplicate_ids_and_unrated_movies(
    run,
):
    movies = [
        "0::Unrated::Fantasy",
        "1::300::Fantasy",
        "2::A::Fantasy",
        "2::B::Fantasy",
        "2::Z::War",
    ]
    files = {"movies.dat": movies, "votes": ["u::1::4.5", "u::2::3", "u::02::5"]}
    assert run(write_top_movies, files) == ["B\t3.0", "300\t4.5"]
    assert run(write_top_movies, files, genre="War") == ["Z\t3.0"]


def test_top_categories_breaks_ties_by_name_ascending(run):
    videos = [
        f"v|u|1|{category}|2|3|{rating}"
        for category, rating in [("b", 4), ("a", 4), ("c", 5)]
    ]
    assert run(write_top_categories, {"a": videos}, k=2) == ["a\t4.0", "c\t5.0"]


def test_salary_filter_skips_lines_with_missing_fields(run):
    assert run(
        write_high_salaries, {"a": ["1|D1|900", "", "007|D1|+0100|x"]}, threshold=100
    ) == ["007|100\t"]


def test_top_earners_deduplicates_records(run):
    lines = ["1|D|9|x", "01|D|9|x", "1|D|9|x", "2|D|8|y", "3|D|7|z", "4|D|6|w"]
    assert run(write_top_earners, {"a": lines}) == ["3|D|7|z", "2|D|8|y", "1|D|9|x"]


def test_product_lookup_deduplicates_codes_and_preserves_commas(run):
    files = {"relation_a": ["p,1|1,200|K"], "codes": ["K|kitchen", "K|pots, pans"]}
    assert run(write_product_lookup, files) == ["p,1\t1,200 pots, pans"]


def test_skewed_product_key_is_split_across_sorted_part_files(run, tmp_path):
    files = {
        f"relation_a_{n}": ["p|1|K"] * 200 + [f"a{n}|1|A{n}", f"z{n}|1|Z{n}"]
        for n in range(8)
    }
    product_keys = [line.split("\t")[0] for line in run(write_product_lookup, files)]
    assert product_keys == [f"a{n}" for n in range(8)] + ["p"] * 1600 + [
        f"z{n}" for n in range(8)
    ]
    assert (
        sum("p\t" in part.read_text() for part in (tmp_path / "out").glob("part-*")) > 1
    )


def test_matrix_sum_exceeds_int32_keeps_zeros_and_sorts_lexicographically(run):
    files = {"x": ["2 0 2147483647", "10 0 5"], "y": ["2 0 1", "10 0 -5"]}
    assert run(write_matrix_sum, files) == ["10,0\t0", "2,0\t2147483648"]


def test_matrix_product_accepts_any_shape_and_treats_missing_cells_as_zero(
    run, tmp_path
):
    identity = {"matrix_a": ["0 0 1", "1 1 1"], "matrix_a.old": ["never opened"]}
    assert run(write_matrix_product, MATRICES | identity) == [
        "0,0\t5",
        "0,1\t6",
        "1,0\t7",
        "1,1\t8",
    ]
    ones = [f"{i} {j} 1" for i in range(3) for j in range(3)]
    staged_lines = run(
        write_matrix_product,
        {"matrix_a": ones, "matrix_b": ones},
        staging_path=str(tmp_path / "stage"),
    )
    assert staged_lines == [f"{i},{j}\t3" for i in range(3) for j in range(3)]


def test_resumed_matrix_product_skips_parsing_and_rejects_changed_inputs(
    spark, run, tmp_path
):
    options = {
        "staging_path": str(tmp_path / "stage"),
        "run_id": "nightly",
        "quarantine_path": str(tmp_path / "bad"),
    }
    for _ in range(2):
        assert run(
            write_matrix_product,
            {"matrix_a": ["0 0 2", "x"], "matrix_b": ["0 0 3"]},
            **options,
        ) == ["0,0\t6"]
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1
    with pytest.raises(ValueError, match="other operands"):
        run(write_matrix_product, {"matrix_b": ["0 0 4"]}, **options)
