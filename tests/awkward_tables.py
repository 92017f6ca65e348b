"""Small tables of edge cases. All data, including the malformed CSV lines, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

USER_IDS = [11, -7, 0, 2**31, 2**63 - 1, -(2**63), *range(100, 160)]
MOVIE_IDS = [1, -3, 0, 2**32 + 1, 2**63 - 1, *range(100, 290)]
GENRES = ["Drama", "drama", "Dark Comedy", "Cabaré", "Space", " Space"]
TITLE_TEMPLATES = [
    "Plain ({year})",
    "Comma, The ({year})  ",
    'Say "Hi" \\ Bo ({year})',
    "Range ({year}-2020)",
    "Two (1901) ({year})",
    "Zelvorath rising (2018)",
    "\U0001f3ac Ｗide é ({year})",
    "￮ Digits (١٩٩٠)",
    " No year",
]


def utc_datetime(year: int, month: int = 1, day: int = 1, **offset: float) -> datetime:
    return datetime(year, month, day, tzinfo=timezone.utc) + timedelta(**offset)


def write(folder: Path, **tables: list[tuple]) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in (field.split() for field in ddl.split(", "))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def build() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "ratings": _make_ratings(rng),
        "movies": _make_movies(rng),
        "rating_lines": _make_rating_lines(rng),
        "movie_lines": _make_movie_lines(),
        "user_accounts": [
            (user, rng.choice([None, utc_datetime(2020)]))
            for user in [*USER_IDS[:50], 900, 901, 5000]
        ],
        "movie_credits": _make_credits(rng),
        "watch_events": _plays(rng),
        "score_requests": [
            (
                i,
                rng.choice([*USER_IDS[:9], None, 900]),
                rng.choice([*MOVIE_IDS[:9], None, 999]),
                utc_datetime(2025, hours=i),
            )
            for i in range(150)
        ],
    }


def _make_ratings(rng: random.Random) -> list[tuple]:
    def make_row(user, movie):
        edge_ratings = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 3.25, 10.0]
        rating = (
            rng.choice(edge_ratings) if rng.random() < 0.06 else rng.randint(1, 10) / 2
        )
        edge_timestamps = [
            None,
            utc_datetime(2024),
            utc_datetime(2024, seconds=-1),
            utc_datetime(2024, 3, hours=1),
            utc_datetime(2025),
            utc_datetime(1969, 12, 31, hours=23),
        ]
        return (
            user,
            movie,
            rating,
            (
                rng.choice(edge_timestamps)
                if rng.random() < 0.3
                else utc_datetime(2023, days=rng.randint(0, 729))
            ),
        )

    rows = [
        make_row(rng.choice([*USER_IDS, None]), rng.choice([*MOVIE_IDS[:40], None]))
        for _ in range(700)
    ]
    rows += [make_row(rng.choice(USER_IDS), 1) for _ in range(600)]
    rows += [(11, movie, 4.5, utc_datetime(2022)) for movie in MOVIE_IDS[:170]]
    rows += [(100, movie, 2.0, utc_datetime(2022)) for movie in MOVIE_IDS[100:175]]
    rows += [(101, 280, 5.0, utc_datetime(2021))] * 500 + [(None, 281, 4.0, None)] * 501
    rows += [
        (700, 700, 0.0, None),
        (700, 701, 0.0, None),
        (701, 700, 0.0, None),
        (701, 701, 3.0, None),
    ]
    rows += [
        (800 + i, 840 - i - offset, 4.0, None) for i in range(20) for offset in (0, 1)
    ]
    rows += [(900, 282, None, None), (None, None, None, None), (None, None, None, None)]
    rng.shuffle(rows)
    return rows


def _make_movies(rng: random.Random) -> list[tuple]:
    def make_row(movie):
        title = rng.choice(TITLE_TEMPLATES).format(year=rng.randint(1985, 2012))
        genres = "|".join(
            rng.choices([*GENRES, ""], [6, 1, 2, 2, 2, 1, 1], k=rng.randint(1, 3))
        )
        return (
            movie,
            None if rng.random() < 0.05 else title,
            None if rng.random() < 0.05 else genres,
        )

    rows = [
        make_row(movie)
        for movie in [*MOVIE_IDS[:20], *MOVIE_IDS[23:], *MOVIE_IDS[5:12], None, None]
    ]
    return [
        *rows,
        rows[2],
        (1, None, None),
        *[(100, "Zelvorath Rising (2018)", "Space")] * 2,
        (5, "Two\nlines", "Drama"),
    ]


def _make_credits(rng: random.Random) -> list[tuple]:
    person_ids = [None, 2**40, *range(1, 60)]
    rows = [
        (
            rng.choice([*MOVIE_IDS, 999]),
            rng.choice(person_ids),
            rng.choice(["director", "actor", None]),
        )
        for _ in range(400)
    ]
    return rows + [(movie, 1, "actor") for movie in MOVIE_IDS[:150]] + rows[:10]


def _plays(rng: random.Random) -> list[tuple]:
    rows, last_play_at = [], {}
    for i in range(900):
        user = rng.choice([11, 11, 11, 11, None, *USER_IDS[1:9]])
        gap_seconds = rng.choice(
            [0, 0, 60, 3600, 3 * 3600, 3 * 3600 + 0.000001, 6 * 3600, 86400]
        )
        last_play_at[user] = event_time = last_play_at.get(
            user, utc_datetime(2024, 10, 28)
        ) + timedelta(seconds=gap_seconds)
        delay = timedelta(
            seconds=rng.choice([-5, 1, 1, 1, 86400, 86400.000001, 14 * 86400])
        )
        movie = rng.choice([1, 1, 1, None, *MOVIE_IDS[: 60 if user == 11 else 18]])
        watched_at = None if rng.random() < 0.03 else event_time
        rows.append(
            (
                i * 7919 % 1009,
                user,
                movie,
                watched_at,
                event_time + delay,
                rng.choice([None, 0, 2**31 - 1, 90]),
            )
        )
    rows += rng.sample(rows, 90)
    rng.shuffle(rows)
    return rows


def _make_rating_lines(rng: random.Random) -> list[tuple]:
    def make_valid_lines(count):
        user_ids = [*USER_IDS[:12], 900, 5001, 5002]
        timestamps = [1640995200, 1700000000, 1736000000]
        return [
            f"{rng.choice(user_ids)},{rng.choice([*MOVIE_IDS[:12], 999])},{rng.randint(1, 10) / 2},{rng.choice(timestamps)}"
            for _ in range(count)
        ]

    edge_case_lines = [
        "",
        "userId,movieId,rating,timestamp",
        ",,,",
        ",,",
        "5",
        "5,6",
        "5,6,",
        '5,6,""',
        '"5,6",7',
        '"5,6",7,3.0',
        '"5","6","4.5","1736000000"',
        "5;6;4.0;1736000000",
        "+5,-6,+4,-5",
        "005,6,4.50,unknown",
        "7.0,6,4.0,1",
        "5,9223372036854775808,4.0,1",
        "٥,6,4.0,1",
        "5,6,4f,1",
        "5,6,four,1",
        "5,7,3.25,1.5",
        "5,8,-1,",
        "5,9,4.0,1736000000,tv," + "long " * 2000,
        "5,10,4.0,1736000000" + ",x" * 25_000,
        '"5,x",11,4.0' + ',"y"' * 25_000,
        "#5,6,4.0,1",
        "11,1,4.5,1640995200",
    ]
    return to_line_rows(
        {
            "ratings_1.csv": [
                "﻿user,film,stars,when",
                *make_valid_lines(60),
                *edge_case_lines,
            ],
            "ratings 2+b%20=é.csv": ["1,2,3.0,4", *make_valid_lines(60)],
            "ratings_3.csv": ["userId,movieId,rating,timestamp"],
            "_ratings_4.csv": ["", *make_valid_lines(30)],
        }
    )


def _make_movie_lines() -> list[tuple]:
    return to_line_rows(
        {
            "movies_1.csv": [
                "﻿ID,Title,Genres",
                '1,"Say ""Hi"", Bo (2001)",Drama',
                '101,"Ends in \\",Drama',
                "102,Back\\slash (1999)  ,Drama,extra",
                "103,,",
                '104,"",""',
                "105",
                '106,"Wide, Very",Drama' + "," * 25_000,
                "",
                "movieId,title,genres",
                "7.0,Bad id,Drama",
                "7000,First,Drama",
                "7000,Second,Drama",
                "7001,Earlier file,Drama",
                '7002,"""Quoted"" ニケ é ' + "x" * 5000 + '",Space',
            ],
            "movies_2.csv": [
                "movieId,title,genres",
                "7001, Later file,",
                "100,Zelvorath Rising (2018),Space",
            ],
            "movies_3.csv": ["movieId,title,genres"],
        }
    )
