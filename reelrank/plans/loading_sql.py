"""DuckDB reference queries for the loading jobs."""

from reelrank.plans.shared_sql import (
    DELIVERED_RATINGS_CTE,
    EXPORTED_MOVIES_CTE,
    QUALIFY_LATEST_PER_PAIR,
    VALID_RATINGS_CTE,
)
from reelrank.sources.tables import SCHEMAS

LOAD_AND_CHECK = f"""
WITH {DELIVERED_RATINGS_CTE}, {EXPORTED_MOVIES_CTE},
checks(check_name, expected, observed) AS (
    SELECT 'ratings_rows_kept', (SELECT count(*) FROM rating_lines WHERE line_no > 1 AND trim(line_text) <> ''),
           count(*) FROM delivered
    UNION ALL
    SELECT 'movies_rows_kept', (SELECT count(*) FROM movie_lines WHERE line_no > 1 AND trim(line_text) <> ''),
           count(*) FROM exported
    UNION ALL SELECT 'ratings_count', 20000263, count(*) FROM delivered
    UNION ALL SELECT 'movies_count', 27278, count(*) FROM exported
    UNION ALL SELECT 'known_title', 1, count(*) FROM exported WHERE title = 'Zelvorath Rising (2018)'
    UNION ALL SELECT 'known_rating', 1, count(*) FROM delivered WHERE user_id = 11 AND movie_id = 1 AND rating = 4.5
)
SELECT *, expected = observed AS passed FROM checks
"""

READ_RATINGS_CSV = (
    f"WITH {DELIVERED_RATINGS_CTE} SELECT user_id, movie_id, rating FROM delivered"
)

READ_MOVIES_CSV = f"WITH {EXPORTED_MOVIES_CTE} SELECT movie_id, title FROM exported"

QUARANTINE_RATING_LINES = f"""
WITH {DELIVERED_RATINGS_CTE}
SELECT file_name, line_no,
       CASE WHEN len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ',')) < 3 THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN movie_id IS NULL THEN 'bad_movie_id'
            WHEN f3 IS NULL THEN 'missing_rating'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rating NOT BETWEEN 0.5 AND 5 OR rating * 2 <> floor(rating * 2) THEN 'off_scale' END AS reason,
       line_text
FROM delivered WHERE reason IS NOT NULL
"""

MERGE_RATING_DELIVERIES = f"""
WITH {VALID_RATINGS_CTE}, {DELIVERED_RATINGS_CTE},
stored AS (SELECT * FROM usable {QUALIFY_LATEST_PER_PAIR}),
merged AS (
    SELECT * FROM (FROM usable UNION ALL SELECT user_id, movie_id, rating, rated_at FROM usable_delivered)
    {QUALIFY_LATEST_PER_PAIR}
)
SELECT user_id, movie_id, m.rating, m.rated_at,
       CASE WHEN s.rating IS NULL THEN 'inserted'
            WHEN m.rating = s.rating AND m.rated_at IS NOT DISTINCT FROM s.rated_at THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged m LEFT JOIN stored s USING (user_id, movie_id)
"""

MERGE_CATALOGUE_EXPORT = f"""
WITH {EXPORTED_MOVIES_CTE},
sent AS (
    SELECT * FROM exported WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
),
stored AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS LAST, genres NULLS LAST) = 1
)
SELECT movie_id, e.title, e.genres,
       CASE WHEN s.movie_id IS NULL THEN 'inserted'
            WHEN e.title IS NOT DISTINCT FROM s.title AND e.genres IS NOT DISTINCT FROM s.genres THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM sent e LEFT JOIN stored s USING (movie_id)
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM stored ANTI JOIN sent USING (movie_id)
"""

RATINGS_QUALITY_AUDIT = """
WITH findings(finding, n_rows) AS (
    SELECT 'all_rows', count(*) FROM ratings
    UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
    UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'exact_repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id))
              FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    UNION ALL SELECT 'unknown_movie', count(*)
              FROM ratings ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL
    UNION ALL SELECT 'unknown_user', count(*)
              FROM ratings ANTI JOIN user_accounts USING (user_id) WHERE user_id IS NOT NULL
)
SELECT *, n_rows / nullif((SELECT count(*) FROM ratings), 0) AS share FROM findings
"""

CATALOGUE_MISMATCHES = """
WITH counts AS (
    SELECT movie_id, count(*) FILTER (rated) AS n_rating_rows, count(*) FILTER (NOT rated) AS n_catalogue_rows,
           count(DISTINCT title) AS n_titles
    FROM (SELECT movie_id, title, false AS rated FROM movies UNION ALL SELECT movie_id, NULL, true FROM ratings)
    WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT movie_id,
       CASE WHEN n_catalogue_rows = 0 THEN 'uncatalogued' WHEN n_catalogue_rows > 1 THEN 'repeated'
            WHEN n_rating_rows = 0 THEN 'unrated' END AS problem,
       n_rating_rows, n_catalogue_rows, n_titles
FROM counts WHERE problem IS NOT NULL
"""

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in SCHEMAS
)

PREVIEW_INPUTS = """
SELECT 'ratings' AS table_name,
       CAST(row_number() OVER (ORDER BY user_id NULLS LAST, movie_id NULLS LAST, rating NULLS LAST) AS INT) AS row_no,
       count(*) OVER () AS n_rows, user_id, movie_id, rating, CAST(NULL AS VARCHAR) AS title
FROM ratings QUALIFY row_no <= 3
UNION ALL
SELECT 'movies', CAST(row_number() OVER (ORDER BY movie_id NULLS LAST, title NULLS LAST) AS INT) AS row_no,
       count(*) OVER (), NULL, movie_id, NULL, title
FROM movies QUALIFY row_no <= 3
"""

RATINGS_OF_TITLE = """
SELECT * FROM ratings WHERE movie_id IN (SELECT movie_id FROM movies WHERE title = 'Zelvorath Rising (2018)')
"""

FIND_RATINGS = "SELECT * FROM ratings WHERE movie_id = 1 AND rating = 4.5"

LOOKUP_REQUESTED_RATINGS = f"""
WITH {VALID_RATINGS_CTE},
given AS (SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_matches FROM usable {QUALIFY_LATEST_PER_PAIR})
SELECT request_id, user_id, movie_id, coalesce(n_matches, 0) AS n_matches, rating, rated_at
FROM score_requests LEFT JOIN given USING (user_id, movie_id)
"""
