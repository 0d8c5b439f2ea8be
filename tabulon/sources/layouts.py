"""Input file layouts, and the file names that identify each dataset in a mixed folder."""

from dataclasses import replace

from tabulon.sources.records import Layout

# File name substrings that identify movie and product files. All other files contain ratings and codes, respectively.
MOVIE_FILES = "movies.dat"
PRODUCT_FILES = "relation_a"
# Exact file names of the matrix multiplication operands.
LEFT_MATRIX_FILE = "matrix_a"
RIGHT_MATRIX_FILE = "matrix_b"

MOVIES = Layout("movie_id string, title string, genres array<string>", "::")
MOVIES_UNSPLIT = replace(MOVIES, schema="movie_id string, title string, genres string")
RATINGS = Layout(
    "user_id string, movie_id string, rating double, seconds string", "::", optional=1
)

DISPATCH = Layout(
    "region string, trip_date date, vehicles long, trips long",
    ",",
    skip_empty=True,
    any_year=True,
)
DISPATCH_ANY_DATE = Layout(
    "region string, date_text string, vehicles long, trips long", ","
)

VIDEOS = Layout(
    "video_id string, uploader string, age string, category string, length string, views string, "
    "rating double",
    "|",
    skip_empty=True,
    on_long="fail",
)

EMPLOYEES = Layout(
    "emp_id long, dept_id string, salary long, emp_info string",
    "|",
    skip_empty=True,
    trim=True,
)
EMPLOYEES_ANY_ID = replace(
    EMPLOYEES,
    schema="emp_id string, dept_id string, salary long, emp_info string",
    on_short="drop",
)

PRODUCTS = Layout("product_id string, price string, code string", "|", skip_empty=True)
CODES = Layout("code string, description string", "|", skip_empty=True)

MATRIX = Layout("i long, j long, v long", None, skip_empty=True)
