"""DuckDB reference queries that compute each streaming job's final output as a batch over the full input."""

from reelrank.plans.shared_sql import (
    DELIVERED_RATINGS_CTE,
    MOVIE_STATS_CTE,
    QUALIFY_LATEST_PER_PAIR,
    LAGGED_PLAYS_CTE,
    TITLES_CTE,
    VALID_RATINGS_CTE,
)

STREAM_INGEST_RATING_FILES = f"""
WITH {DELIVERED_RATINGS_CTE} SELECT file_name, user_id, movie_id, rating, rated_at FROM usable_delivered
"""

STREAM_MOST_RATED = f"""
WITH {MOVIE_STATS_CTE}, {TITLES_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INT) AS rank_no,
       movie_id, title, n_ratings, avg_rating
FROM stats JOIN titles USING (movie_id) WHERE n_ratings > 500 QUALIFY rank_no <= 20
"""

STREAM_CURRENT_RATINGS = (
    f"WITH {VALID_RATINGS_CTE} SELECT * FROM usable {QUALIFY_LATEST_PER_PAIR}"
)

STREAM_TRENDING_PLAYS = """
WITH windowed AS (
    SELECT event_id, movie_id,
           time_bucket(INTERVAL 6 HOUR, watched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM watch_events WHERE movie_id IS NOT NULL AND received_at <= watched_at + INTERVAL 24 HOUR
),
counts AS (SELECT window_start, movie_id, count(DISTINCT event_id) AS n_plays FROM windowed GROUP BY ALL)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_plays DESC, movie_id) AS INT) AS rank_no,
       movie_id, n_plays
FROM counts QUALIFY rank_no <= 10
"""

STREAM_WATCH_SESSIONS = f"""
WITH {LAGGED_PLAYS_CTE},
numbered AS (
    SELECT *, count(*) FILTER (watched_at > previous_at + INTERVAL 3 HOUR)
              OVER (PARTITION BY user_id ORDER BY watched_at, event_id) AS sitting
    FROM plays
)
SELECT user_id, min(watched_at) AS started_at, max(watched_at) AS last_play_at, count(*) AS n_plays,
       count(DISTINCT movie_id) AS n_movies, last(movie_id ORDER BY watched_at, event_id) AS last_movie_id
FROM numbered GROUP BY user_id, sitting
"""
