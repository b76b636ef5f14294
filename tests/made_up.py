"""Edge-case warehouse tables for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matinee.functions.genres import GENRE_FLAG_COLUMNS

NAN, INFINITY = float("nan"), float("inf")
MAX_ID = 2**63 - 1
GUEST_USER_ID = 7
USER_IDS = [*range(1, 21), -3, 0, 2**32 + 1, MAX_ID]
EDGE_CASE_TITLES = {
    41: None,
    42: "",
    43: "   ",
    44: "Zé & Bo (1999)",
    45: " SHOUTED\tTITLE\N{NO-BREAK SPACE}HERE ",
    46: 'The "Quoted" \\ One\nOn Two Lines',
    47: "Μεβγ 映画 🎬",
    48: "İstanbul at 300\N{KELVIN SIGN}",
    49: "drama drama war",
    50: " ".join(f"word{number}" for number in range(400)),
    -5: "Twin Film (2001)",
    2**32 + 1: "Twin Film (2001)",
    MAX_ID: "Twin Film (2001)",
}
MOVIE_IDS = [*range(1, 41), *EDGE_CASE_TITLES]
UNCATALOGED_MOVIE_IDS = [900, 901]

RATING_FIELDS = {
    "user_id": pa.int64(),
    "movie_id": pa.int64(),
    "rating": pa.float32(),
    "rated_at": pa.int64(),
}
INVALID_RATINGS = [
    (None, 1, 4.0, 10),
    (1, None, 4.0, 10),
    (1, 1, None, 10),
    (1, 1, 4.0, None),
    (None, None, None, None),
    *(
        (2, 2, rating, 10)
        for rating in (NAN, INFINITY, -INFINITY, -1.0, 0.0, -0.0, 0.5, 5.5, 99.0)
    ),
]
VALID_RATING_LINES = [
    "+1\t-5\t05.000\t-86401",
    f"0000000000000000000000002\t{MAX_ID}\t3.125\t0",
    "3\t3\t4.99999999999\t1",
]
# Deliberately malformed lines, mapped to their expected rejection reasons.
INVALID_RATING_LINES = {
    "": "blank_line",
    " ": "wrong_field_count",
    "1,2,3,4": "wrong_field_count",
    "1\t2\t3": "wrong_field_count",
    "1\t2\t3\t4\t": "wrong_field_count",
    "user_id\tmovie_id\trating\ttimestamp": "bad_user_id",
    "\N{ZERO WIDTH NO-BREAK SPACE}1\t2\t3\t4": "bad_user_id",
    '"1"\t2\t3\t4': "bad_user_id",
    " 1\t2\t3\t4": "bad_user_id",
    "\N{ARABIC-INDIC DIGIT ONE}\t2\t3\t4": "bad_user_id",
    f"1\t{MAX_ID + 1}\t3\t4": "bad_movie_id",
    "1\t2.0\t3\t4": "bad_movie_id",
    "1\t2\t\t4": "bad_rating",
    "1\t2\t3.\t4": "bad_rating",
    "1\t2\t+3\t4": "bad_rating",
    "1\t2\t3e0\t4": "bad_rating",
    "1\t2\tNaN\t4": "bad_rating",
    "1\t2\t5.00000001\t4": "rating_off_scale",
    "1\t2\t0.99999999999\t4": "rating_off_scale",
    "1\t2\t3\t2023-01-01": "bad_rated_at",
    "1\t2\t3\t4\N{LINE SEPARATOR}": "bad_rated_at",
    "1\t2\t3\t4\0": "bad_rated_at",
}
FILE_NAMES = [
    "a.tsv",
    "A.tsv",
    "",
    "_hidden",
    "sub/dir=%41 ü*.tsv",
    "n" * 255,
    "映画" * 200,
]

_TITLE_WORDS = [
    "red",
    "river",
    "night",
    "the",
    "of",
    "storm",
    "garden",
    "iron",
    "last",
    "echo",
]
_RATING_VALUES = [1.0, 2.0, 2.5, 3.0, 3.3, 3.5, 4.0, 4.0, 4.5, 5.0]
_MIDNIGHT = datetime(2024, 1, 2)


def write_warehouse(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def table(fields: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def make_catalog_line(movie_id: object, title: str, flags: str = "01") -> bytes:
    fields = [
        str(movie_id),
        title,
        "01-Jan-2001",
        "",
        "",
        *flags.ljust(len(GENRE_FLAG_COLUMNS), "0"),
    ]
    return "|".join(fields).encode("iso-8859-1")


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(5)
    history = _generate_ratings(rng, 420)
    return {
        "ratings": table(RATING_FIELDS, history + INVALID_RATINGS),
        "movies": _movies(rng),
        "rating_lines": _generate_rating_lines(rng),
        "movie_lines": _generate_movie_lines(rng),
        "rating_feed": _generate_feed_events(rng, history),
        "api_requests": _generate_requests(rng),
        "saved_user_factors": _factors(rng, "user_id", [*USER_IDS[3:], 800]),
        "saved_movie_factors": _factors(
            rng, "movie_id", MOVIE_IDS[3:] + UNCATALOGED_MOVIE_IDS
        ),
    }


def _generate_ratings(rng: random.Random, count: int) -> list[tuple]:
    """Generate ratings with timestamp ties and exact duplicates, about a third from the guest user."""
    rows = [
        (
            GUEST_USER_ID if rng.random() < 1 / 3 else rng.choice(USER_IDS),
            rng.choice(MOVIE_IDS + UNCATALOGED_MOVIE_IDS),
            rng.choice(_RATING_VALUES),
            rng.choice([-86401, -1, 0, 5, 86399, 86400, 200_000, 1_700_000_000]),
        )
        for _ in range(count)
    ]
    single_rating_user = 30
    blank_movie_user = 31
    low_rating_user = 32
    high_coverage_user = 33
    return [
        *rows,
        *[rows[0]] * 30,
        (single_rating_user, 902, 4.0, 1),
        (high_coverage_user, 903, 2.0, 0),
        *[(blank_movie_user, 42, 5.0, 1)] * 3,
        *[(low_rating_user, movie_id, 1.1, 2) for movie_id in (1, 2, 3)],
        *[(high_coverage_user, movie_id, 4.0, 3) for movie_id in MOVIE_IDS[2:]],
    ]


def _generate_title(rng: random.Random) -> str:
    return (
        f"{' '.join(rng.sample(_TITLE_WORDS, 2)).title()} ({rng.randint(1999, 2002)})"
    )


def _movies(rng: random.Random) -> pa.Table:
    string_columns = ("title", "release_date", "video_release_date", "page_url")
    fields = {"movie_id": pa.int64()} | dict.fromkeys(string_columns, pa.string())
    rows = []
    for movie_id in MOVIE_IDS:
        title = EDGE_CASE_TITLES.get(movie_id, _generate_title(rng))
        flags = rng.choices(
            [0, 1, 2, None], [12, 2, 1, 1], k=len(GENRE_FLAG_COLUMNS) - 1
        ) + [0]
        if movie_id in (41, 42, 43) or title == "Twin Film (2001)":
            flags = [0] * len(GENRE_FLAG_COLUMNS)
        rows.append(
            (
                movie_id,
                title,
                "01-Jan-2001" if movie_id != 3 else None,
                None,
                "",
                *flags,
            )
        )
    return table(fields | dict.fromkeys(GENRE_FLAG_COLUMNS, pa.int32()), rows)


def _generate_rating_lines(rng: random.Random) -> pa.Table:
    regular_lines = ["\t".join(map(str, row)) for row in _generate_ratings(rng, 200)]
    bom_lines = [
        line
        for line in INVALID_RATING_LINES
        if line[:1] == "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    lines = [*bom_lines, *regular_lines, *VALID_RATING_LINES, *INVALID_RATING_LINES, ""]
    fields = {"line_id": pa.int64(), "file_name": pa.string(), "raw_line": pa.string()}
    return table(
        fields, [(i, rng.choice(FILE_NAMES), line) for i, line in enumerate(lines)]
    )


def _generate_movie_lines(rng: random.Random) -> pa.Table:
    lines = [
        b"\xef\xbb\xbf" + make_catalog_line(99, "Marked"),
        *(
            make_catalog_line(
                movie_id, _generate_title(rng), "".join(rng.choices("0001Y", k=19))
            )
            for movie_id in [*range(20, 41), *range(100, 112)]
        ),
        make_catalog_line(-5, "Twin Film (2001)", "0"),
        make_catalog_line(41, "", "0"),
        make_catalog_line(42, "", "0"),
        make_catalog_line("+0112", ' "Café" \x85 ÿ '),
        make_catalog_line(100, "Revised Once"),
        make_catalog_line(100, "Revised Twice"),
        make_catalog_line(101, "Cut|Title"),
        make_catalog_line("id", "Header"),
        make_catalog_line("", "No Id"),
        make_catalog_line(MAX_ID + 1, "Overlong Id"),
        b"",
        b"102|Cut Line",
    ]
    rows = [(3 * index - 10, line) for index, line in enumerate(lines)]
    rng.shuffle(rows)
    return table({"line_id": pa.int64(), "raw_line": pa.binary()}, rows)


def _generate_feed_events(rng: random.Random, history: list[tuple]) -> pa.Table:
    timestamp_ties = [
        (user_id, movie_id, 1.0, rated_at)
        for user_id, movie_id, _, rated_at in history[:10] * 2
    ]
    new_user_ratings = [
        (user_id, movie_id, 4.5, 9)
        for user_id in (500, 501)
        for movie_id in (1, 20, 21, 21)
    ]
    ratings = (
        _generate_ratings(rng, 90)[:90]
        + timestamp_ties
        + new_user_ratings
        + INVALID_RATINGS
    )
    ratings += [(4, movie_id, 3.0, 7) for movie_id in MOVIE_IDS[:30]] + [
        (4, 1, 3.0, MAX_ID)
    ]
    events = [
        (
            index - 5,
            *rating,
            _MIDNIGHT + timedelta(hours=rng.choice([-0.001, 0, 13, 30])),
        )
        for index, rating in enumerate(ratings)
    ]
    rng.shuffle(events)
    fields = {
        "event_id": pa.int64(),
        **RATING_FIELDS,
        "received_at": pa.timestamp("us"),
    }
    return table(fields, events + events[:40] + events[:3])


def _generate_requests(rng: random.Random) -> pa.Table:
    endpoints = ["/recommend", "/similar", "/movies"] * 4 + [
        "/health",
        "/Movies",
        "/similar ",
        "",
    ]
    rows = [
        (
            request_id,
            _MIDNIGHT + timedelta(hours=[-1, 0, 0, 13, 20][request_id % 5]),
            rng.choice(endpoints),
            rng.choice([*USER_IDS, *[GUEST_USER_ID] * 8, 30, 31, 33, 800, 999, None]),
            rng.choice([*MOVIE_IDS[30:], 0, 900, None]),
            rng.choice([None, None, 1, 3, 10, 50, 51, 0, -(2**31)]),
            rng.choice([None, 1, 2, 3, 9, 0, 2**31 - 1]),
            rng.choice([None, 1, 7, 100, 101, 0]),
        )
        for request_id in range(240)
    ]
    fields = {
        "request_id": pa.int64(),
        "requested_at": pa.timestamp("us"),
        "endpoint": pa.string(),
    }
    fields |= dict.fromkeys(["user_id", "movie_id"], pa.int64())
    return table(
        fields | dict.fromkeys(["top_n", "page_no", "page_size"], pa.int32()), rows
    )


def _factors(rng: random.Random, id_column: str, ids: list[int]) -> pa.Table:
    vectors = [[rng.gauss(0.4, 0.5) for _ in range(10)] for _ in ids]
    base = vectors[0]
    invalid_vectors = [
        [],
        base[:9],
        [*base, 1.0],
        [NAN, *base[1:]],
        [-INFINITY, *base[1:]],
        [None] * 10,
    ]
    edge_cases = [
        [0.0] * 10,
        base,
        [2 * x for x in base],
        [-abs(x) for x in base],
        *invalid_vectors,
    ]
    vectors[5 : 5 + len(edge_cases)] = edge_cases
    return table(
        {id_column: pa.int64(), "features": pa.list_(pa.float32())},
        list(zip(ids, vectors)),
    )
