"""Small test tables covering edge cases and malformed input.

All data is synthetic, and much of the text is intentionally corrupted.
"""

import random
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

_rng = random.Random(5)
_choice = _rng.choice


def _with_line_ids(files):
    lines = [(name, line) for name, lines in files.items() for line in lines]
    return [(3 * n + 1, name, line) for n, (name, line) in enumerate(lines)]


def _with_duplicate_skew(rows):
    """Append duplicates of the first row so that they make up a third of the table."""
    return rows + [rows[0]] * (len(rows) // 2)


_NUMBERS = [
    *(
        "7",
        "007",
        "+7",
        "-7",
        " 7 ",
        "\t7",
        "7\x0b",
        "7\xa0",
        "7\u2028",
        "٧",
        "7 7",
        "7_0",
        "0x7",
        "",
        " ",
    ),
    *(
        "7.",
        ".5",
        "7.50",
        "7e2",
        "7e999",
        "7d",
        "7f",
        "7,5",
        "NaN",
        "Infinity",
        "-",
        "+-7",
        ".",
    ),
    *(str(2**53 + 1), str(LARGEST + 1), "0" * 30 + "7"),
]
_DATES = [
    *(
        "1/5/2023",
        "01/05/2023",
        "001/005/02023",
        "1/5/23",
        "2/29/2024",
        "2/29/2023",
        "2/29/1900",
        "10/10/1582",
    ),
    *(
        "13/1/2023",
        "0/0/2023",
        "1/400/2023",
        " 1/5/2023",
        "1/5/2023 ",
        "1/5/2023 9:15",
        "1/5/2023/7",
        "1//5/2023",
    ),
    *(
        "1/1/1",
        "1/0/1",
        "1/1/0",
        "13/1/0",
        "12/31/9999",
        "12/32/9999",
        "1/0/10000",
        "1/1/10000",
        "1/1/202300",
    ),
    *(
        "99999999999/1/2023",
        "1/3000000/1",
        "-1/5/2023",
        "2023-01-05",
        "1/5",
        "n/a",
        "",
        "\t1/5/2023",
    ),
]
_TEXTS = [
    "a",
    "A",
    "a ",
    " a",
    "a b",
    "a\tb",
    "a!",
    "(a)",
    '"a',
    "caf\xe9",
    "cafe\u0301",
    "～",
    "\U0001f600",
]
_GENRES = [
    *(
        "Fantasy",
        "Fantasy|Drama",
        "Drama|Fantasy|Fantasy",
        "|Drama||",
        "",
        "|",
        "Dark Fantasy",
        "fantasy| Fantasy",
    ),
    *("Drama|Crime|War", "a\tb|a b", "～|\U0001f600"),
]

FILM_LINES = {
    "movies.dat": [
        f"{n}::{_choice(_TEXTS)}::{genres}" for n, genres in enumerate(_GENRES * 2)
    ]
    + [
        "",
        " \t",
        "1::short",
        "07::300::Fantasy",
        "7 ::Padded::Fantasy::extra",
        "::::Fantasy",
        "3:::colon:::Fantasy",
    ],
    "100% more+movies.dat (영화)": [
        "1::Second title::Fantasy",
        "2::::",
        "900::Kept::Drama",
        "901::::",
    ],
    "movies_votes": [
        f"u::{_choice(['0', '1', '2', '07', '7 ', ''])}::{number}"
        for number in _NUMBERS[:-3]
    ],
    "007": [
        f"{n}::{n % 14}::{_choice(['3', '3.5', '5'])}::{1_710_037_800 + 900 * n}"
        for n in range(60)
    ]
    + [
        f"::1::4::{time}::x"
        for time in ("", "0", "9999999999", "10000000000", "-1", " 5", "5.0")
    ],
    "7": ["user::movie::rating::time", "1::2", ""],
}
DISPATCH_LINES = {
    "dates.csv": [f"R1,{text},2,30" for text in _DATES],
    "counts.csv": [f"R2,1/2/2023,{number},1" for number in _NUMBERS]
    + [f"R3,1/2/2023,1,{n}" for n in _NUMBERS],
    "shapes.csv": _with_duplicate_skew(
        [f"{text},3/1/2023,4000000000,-5,extra" for text in _TEXTS]
    )
    + [
        "",
        "R1",
        "R1,",
        "region,date,vehicles,trips",
        ",1/5/2023,1,2",
        ",R1,,1/5/2023,,1,2",
        "R1,,1,2",
    ],
}
VIDEO_LINES = {
    "a.txt": [f"v|u|1|c{n % 3}|2|3|{number}" for n, number in enumerate(_NUMBERS[:-3])],
    "b.txt": [
        f"v|u|1|{text}|2|3|{rating}"
        for text in _TEXTS
        for rating in _choice([("0.1", "0.2"), ("0.15",)])
    ]
    + [
        "",
        "v|u|1|c|2|3",
        "v|u|1|c|2|3|4|5",
        "|v||u|1|shifted|2|3|0|",
        "|".join(["v|u|1|c|2|3|5"] * 2),
    ],
}
EMPLOYEE_LINES = {
    "a.txt": [f"{n}|D1|{number}|x" for n, number in enumerate(_NUMBERS)]
    + [f"{n}|D2|3600000|y" for n in _NUMBERS],
    "b.txt": _with_duplicate_skew(
        [
            "7|D9|9000000000|top",
            "007| D9\t|+09000000000|top\x01|more",
            "7|D9|9000000000|a",
        ]
        * 3
    )
    + [
        "",
        "8|D1|9999999",
        "T-1| |3500000| ",
        " |D1|3500000|x",
        "a\tb|D1|3500001|x",
        "9||D1|3499999|x",
    ],
}
PRODUCT_LINES = {
    "relation_a": _with_duplicate_skew(
        [f"p|{number}|{_choice(['K', 'k', 'K ', '1', '01'])}" for number in _NUMBERS]
    ),
    "old_relation_a.txt": ["", "p|1", "|p,1||on request|X|extra", "p\t2|1,200|M"],
    "relation_b": [
        "K|pots, pans",
        "K|kitchen",
        "K|kitchen",
        "1|～",
        "1|\U0001f600",
        "M|pots, pans|x",
        "T|toys",
    ],
    "RELATION_A": ["k|", "", "K | "],
}
MATRIX_LINES = {
    "matrix_a": [
        f"{_rng.randrange(12)} {_rng.randrange(6)}\t {_rng.randint(-3, 3)}"
        for _ in range(50)
    ]
    + [
        "",
        " \t",
        "1 2",
        "1 2 x",
        "1 2 3.0",
        " 001 +2 -03 note",
        f"{LARGEST} 1 3000000000",
        "-1\f0 5",
    ],
    "matrix_b": _with_duplicate_skew(
        [
            f"{_rng.randrange(8)} {_rng.randrange(12)} {_rng.randint(-3, 3)}"
            for _ in range(40)
        ]
    ),
    "matrix_a.old": ["20 0 -2"] * 63
    + ["21 0 2"] * 63
    + ["22 0 3"] * 39
    + ["23 0 9"] * 80
    + ["23 0 0"],
    "matrix_c": ["24 0 -1"] * 101
    + ["25 0 -2"] * 70
    + [f"26 0 {SMALLEST}", f"27 0 {LARGEST}", "27 0 -1"],
}

MOVIES = _with_duplicate_skew(
    [
        (
            _rng.randrange(30),
            _choice(
                [None, f"{_choice(_TEXTS)} ({_choice([1999, 2020, 2021])})", *_TEXTS]
            ),
            genres,
        )
        for genres in [*_GENRES, None] * 3
    ]
    + [
        (LARGEST, "Far (2020)", "Fantasy"),
        (900, "Kept", "Drama"),
        (901, "", None),
        (902, "300", ""),
        (903, None, None),
    ]
)


def _random_rating(user_id, movie_id):
    day = date(2023, _choice([1, 2, 4, 9, 10, 12]), _choice([1, 1, 28]))
    rated_at = datetime.combine(day, _choice([datetime.min, datetime.max]).time())
    rating = _choice(
        [0.5, 2.0, 3.0, 3.0, 4.5, 5.0] * 4 + [0.0, -1.0, 10.0, NAN, INF, None]
    )
    return (
        user_id,
        movie_id,
        rating,
        _choice([rated_at] * 12 + [None]),
        day + timedelta(_choice([-1, 0, 7, 8, 90])),
    )


RATINGS = _with_duplicate_skew(
    [(1, 1, 4.0, datetime(2023, 3, 12, 2, 30), date(2023, 3, 12))]
    + [
        _random_rating(
            _choice([None, SMALLEST, *range(25)]), _choice([LARGEST, 77, *range(24)])
        )
        for _ in range(260)
    ]
    + [
        _random_rating(user_id, movie_id)
        for user_id in (100, 101)
        for movie_id in range(24)
    ]
    + [
        _random_rating(user_id, movie_id)
        for user_id in range(200, 212)
        for movie_id in (40, 41)
    ]
    + [_random_rating(None, 78)]
)

DISPATCH = _with_duplicate_skew(
    [("a", date(2023, 6, 5), 3, 40, date(2023, 6, 5))]
    + [
        (
            region,
            day,
            _choice([None, 0, -1, 5, 9, 12]),
            _choice([None, 0, -20, 50, 100, 100, 200, 201]),
            day,
        )
        for region in [None, *_TEXTS[:7]]
        for day in (
            date(2023, 5, 20) + timedelta(_rng.randrange(50)) for _ in range(60)
        )
    ]
    + [("flat", None, 4, trips, date(2023, 1, 1)) for trips in (1, 2, 5_000_000_000)]
    + [("idle", date(2023, 1, day), day - 2, -7, date(2023, 1, 9)) for day in (1, 2, 3)]
)

VIDEOS = _with_duplicate_skew(
    [("top", "u", 70, "a", 10, 5_000_000_000, 4.5)]
    + [
        (
            f"v{_rng.randrange(70)}",
            _choice([None, *_TEXTS[:6]]),
            _choice([None, 60, 61, 400, 400, 400]),
            _choice([None, "a", "a", "a ", "～", "\U0001f600"]),
            _choice([None, -1, 0, 300]),
            _choice([None, -5, 0, 10, 10, 999]),
            _choice([None, NAN, -INF, 0.0, 0.0, 0.1, 0.2, 0.15, 5.0]),
        )
        for _ in range(150)
    ]
    + [("unrated", None, None, "zeros", None, 0, 0.0)]
)

EMPLOYEES = _with_duplicate_skew(
    [(7, "D1", 8_000_000, None)]
    + [
        (
            _choice([LARGEST, *range(-3, 90)]),
            _choice([None, "D1", "D1", "D1", "d1", "D1 ", ""]),
            _choice(
                [
                    None,
                    0,
                    3_499_999,
                    3_500_000,
                    3_500_000,
                    3_500_000,
                    _rng.randrange(-100, 5_000_000_000),
                ]
            ),
            _choice([None, *_TEXTS]),
        )
        for _ in range(160)
    ]
)

MATRIX_CELLS = _with_duplicate_skew(
    [("a", 1, 0, 1)]
    + [
        (
            name,
            _rng.randrange(n_rows),
            _choice([0, _rng.randrange(n_cols)]),
            _choice([None, 0, -4, -1, 1, 2, 3, 4, 9]),
        )
        for name, n_rows, n_cols in [
            ("a", 14, 14),
            ("b", 14, 14),
            ("tall", 14, 6),
            ("small", 5, 3),
            ("vec", 16, 2),
        ]
        for _ in range(90)
    ]
    + [
        ("a", 50, 50, 2),
        ("a", 60, 61, 5),
        ("a", 60, 61, -5),
        ("a", LARGEST, SMALLEST, 3),
        ("a", -1, 2, 7),
    ]
    + [("a", 70 + n, 69 + n if n else 0, 1) for n in range(7)]
    + [("A", 0, 0, None), ("zero", 0, 0, 0), ("wide", 0, 0, 4_000_000_000)]
)

_CORRECTED_LINES = [
    "R1,1/5/2023,1,2",
    "R9,1/1/12023,-1,5",
    "R1,,1/6/23,3,4",
    "R1,2/30/2023,1,2",
    "R1,1/5/2023,x,2",
    "",
]
DISPATCH_CORRECTIONS = [
    (
        500 - n,
        _choice([16, 2, 3 * _rng.randrange(130) + 1, 3 * _rng.randrange(40) + 1]),
        _choice(_CORRECTED_LINES),
        day,
    )
    for n, day in enumerate(date(2024, 3, _choice([11, 12])) for _ in range(300))
]

MATRIX_CHANGES = [
    (
        n,
        _choice("aabbc"),
        _rng.randrange(16),
        _choice([0, _rng.randrange(16)]),
        _choice([None, None, 0, -3, 1, 7000]),
        day,
    )
    for n, day in enumerate(date(2024, 1, _choice([1, 9])) for _ in range(200))
]


def _random_feed_event(movie_id, hour):
    rated_at = datetime(2024, 3, 9) + timedelta(
        hours=hour, microseconds=_choice([0, 1, 3_599_999_999])
    )
    delay = _choice(
        [timedelta(0), timedelta(hours=2)] * 6
        + [-timedelta.resolution, timedelta(hours=2, microseconds=1)]
    )
    return (
        _choice([None, 1]),
        movie_id,
        _choice([4.0] * 20 + [NAN, None]),
        _choice([rated_at] * 20 + [None]),
        rated_at + delay,
    )


# The time range spans the start of daylight saving time in the test session's time zone.
RATING_FEED = [
    _random_feed_event(movie_id, hour)
    for movie_id in (1, 2, LARGEST)
    for hour in range(70)
    for _ in range(_choice([0, 0, 0, 0, 1, 2, 12, 14, 16]))
]

TABLES = {
    "film_lines": _with_line_ids(FILM_LINES),
    "dispatch_lines": _with_line_ids(DISPATCH_LINES),
    "video_lines": _with_line_ids(VIDEO_LINES),
    "employee_lines": _with_line_ids(EMPLOYEE_LINES),
    "product_lines": _with_line_ids(PRODUCT_LINES),
    "matrix_lines": _with_line_ids(MATRIX_LINES),
    "movies": MOVIES,
    "ratings": RATINGS,
    "dispatch": DISPATCH,
    "videos": VIDEOS,
    "employees": EMPLOYEES,
    "matrix_cells": MATRIX_CELLS,
    "dispatch_corrections": DISPATCH_CORRECTIONS,
    "matrix_changes": MATRIX_CHANGES,
    "rating_feed": RATING_FEED,
}
