"""DuckDB reference queries for the watch event jobs."""

from reelrank.plans.shared_sql import LAGGED_PLAYS_CTE, VALID_RATINGS_CTE

INTERACTION_COUNTS = f"""
WITH {VALID_RATINGS_CTE},
played AS (
    SELECT user_id, movie_id, count(*) AS n_plays, CAST(coalesce(sum(seconds_watched), 0) AS BIGINT) AS total_seconds,
           max(watched_at) AS last_watched_at
    FROM (SELECT DISTINCT * FROM watch_events)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id
),
given AS (SELECT user_id, movie_id, avg(rating) AS avg_rating FROM usable GROUP BY user_id, movie_id)
SELECT * FROM played LEFT JOIN given USING (user_id, movie_id)
"""

WATCH_NEXT = f"""
WITH {LAGGED_PLAYS_CTE},
moves AS (
    SELECT previous_id AS from_id, movie_id AS next_id, count(*) AS n_moves FROM plays
    WHERE previous_id <> movie_id AND watched_at <= previous_at + INTERVAL 3 HOUR GROUP BY previous_id, movie_id
)
SELECT from_id AS movie_id,
       CAST(row_number() OVER (PARTITION BY from_id ORDER BY n_moves DESC, next_id) AS INT) AS rank_no,
       next_id, n_moves, n_moves / sum(n_moves) OVER (PARTITION BY from_id) AS share
FROM moves QUALIFY rank_no <= 10
"""
