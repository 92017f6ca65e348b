"""Common table expressions and helpers shared by the DuckDB reference queries."""

VALID_RATINGS_CTE = """
usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

SPLITS_CTE = f"""{VALID_RATINGS_CTE},
hashed AS (
    SELECT *, CAST('0x' || substr(md5(concat_ws(':', 42, user_id, movie_id)), 1, 8) AS BIGINT) AS number
    FROM usable
),
labelled AS (
    SELECT *, CAST(number % 100 AS INT) AS bucket, CAST(number % 3 AS INT) AS fold,
           CASE WHEN number % 100 < 60 THEN 'train' WHEN number % 100 < 80 THEN 'validation' ELSE 'test' END AS split
    FROM hashed
),
train AS (SELECT * FROM labelled WHERE split = 'train'),
test AS (SELECT * FROM labelled WHERE split = 'test')"""

MOVIE_STATS_CTE = """
stats AS (
    SELECT movie_id, count(*) FILTER (isfinite(rating)) AS n_ratings,
           avg(rating) FILTER (isfinite(rating)) AS avg_rating
    FROM ratings GROUP BY movie_id
)"""

TITLES_CTE = """
titles AS (SELECT movie_id, min(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id)"""

MOVIE_GENRES_CTE = """
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE movie_id IS NOT NULL AND genre <> ''
)"""

MOVIE_PEOPLE_CTE = """
movie_people AS (SELECT DISTINCT movie_id, person_id FROM movie_credits WHERE person_id IS NOT NULL)"""

LAGGED_PLAYS_CTE = """
plays AS (
    SELECT *, lag(movie_id) OVER viewing AS previous_id, lag(watched_at) OVER viewing AS previous_at
    FROM (SELECT DISTINCT * FROM watch_events)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND watched_at IS NOT NULL
    WINDOW viewing AS (PARTITION BY user_id ORDER BY watched_at, event_id)
)"""

QUALIFY_LATEST_PER_PAIR = "QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"


def csv_field_sql(position: int) -> str:
    """Return SQL that extracts and unquotes the CSV field at 1-based ``position``; null if missing or empty."""
    field_pattern = '(?:"[^"]*")+|[^,"][^,]*|'
    raw_field = f"regexp_extract(line_text, '^(?:(?:{field_pattern}),){{{position - 1}}}({field_pattern})', 1)"
    return f"""nullif(CASE WHEN {raw_field} LIKE '"%' THEN replace({raw_field}[2:-2], '""', '"') ELSE {raw_field} END, '')"""


def parse_bigint_sql(expr: str) -> str:
    """Return SQL that parses an optionally signed integer string as a BIGINT; null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


DELIVERED_RATINGS_CTE = f"""
rating_fields AS (
    SELECT *, {csv_field_sql(1)} AS f1, {csv_field_sql(2)} AS f2, {csv_field_sql(3)} AS f3, {csv_field_sql(4)} AS f4
    FROM rating_lines WHERE line_no > 1 AND trim(line_text) <> ''
),
delivered AS (
    SELECT *, {parse_bigint_sql("f1")} AS user_id, {parse_bigint_sql("f2")} AS movie_id,
           CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
           to_timestamp({parse_bigint_sql("f4")}) AS rated_at
    FROM rating_fields
),
usable_delivered AS (
    SELECT * FROM delivered WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

EXPORTED_MOVIES_CTE = f"""
exported AS (
    SELECT file_name, line_no, {parse_bigint_sql("f1")} AS movie_id, title, genres
    FROM (SELECT *, {csv_field_sql(1)} AS f1, {csv_field_sql(2)} AS title, {csv_field_sql(3)} AS genres
          FROM movie_lines WHERE line_no > 1 AND trim(line_text) <> '')
)"""
