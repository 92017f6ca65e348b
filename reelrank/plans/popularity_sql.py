"""DuckDB reference queries for the popularity jobs."""

from reelrank.plans.shared_sql import (
    DELIVERED_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    MOVIE_STATS_CTE,
    QUALIFY_LATEST_PER_PAIR,
    TITLES_CTE,
    VALID_RATINGS_CTE,
)

_WEIGHTED_SCORES_CTE = f"""{VALID_RATINGS_CTE},
scores AS (
    SELECT movie_id, count(*) AS n_ratings,
           (sum(rating) + 500 * (SELECT avg(rating) FROM usable)) / (count(*) + 500) AS score
    FROM usable GROUP BY movie_id
)"""

MOVIE_RATING_STATS = f"WITH {MOVIE_STATS_CTE} SELECT * FROM stats"

MOST_RATED_MOVIES = f"""
WITH {MOVIE_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id, title NULLS LAST) AS INT) AS rank_no,
       movie_id, title, n_ratings, avg_rating
FROM stats JOIN movies USING (movie_id) WHERE n_ratings > 500 QUALIFY rank_no <= 20
"""

TITLED_MOVIE_RANKING = f"""
WITH {MOVIE_STATS_CTE}
SELECT row_number() OVER (ORDER BY n_ratings DESC, movie_id, title NULLS LAST) AS rank_no,
       movie_id, title, n_ratings, avg_rating, n_ratings > 500 AS above_threshold
FROM stats JOIN movies USING (movie_id)
"""

TOP_RATED_MOVIES = f"""
WITH {MOVIE_STATS_CTE}, {TITLES_CTE}
SELECT CAST(row_number() OVER (ORDER BY round(avg_rating, 9) DESC, n_ratings DESC, movie_id) AS INT) AS rank_no,
       movie_id, title, n_ratings, avg_rating
FROM stats JOIN titles USING (movie_id) WHERE n_ratings >= 500 QUALIFY rank_no <= 20
"""

WEIGHTED_TOP_MOVIES = f"""
WITH {_WEIGHTED_SCORES_CTE}, {TITLES_CTE}
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS INT) AS rank_no,
       movie_id, title, n_ratings, score
FROM scores JOIN titles USING (movie_id) QUALIFY rank_no <= 20
"""

TOP_MOVIES_PER_GENRE_DECADE = f"""
WITH {_WEIGHTED_SCORES_CTE}, {MOVIE_GENRES_CTE},
decades AS (
    SELECT movie_id, min(TRY_CAST(regexp_extract(title, '[(]([0-9]{{4}})[)] *$', 1) AS INT)) // 10 * 10 AS decade
    FROM movies GROUP BY movie_id
)
SELECT genre, decade,
       CAST(row_number() OVER (PARTITION BY genre, decade ORDER BY round(score, 9) DESC, movie_id) AS INT) AS rank_no,
       movie_id, n_ratings, score
FROM scores JOIN decades USING (movie_id) JOIN movie_genres USING (movie_id)
WHERE decade IS NOT NULL QUALIFY rank_no <= 10
"""

TRENDING_MOVIES = f"""
WITH {VALID_RATINGS_CTE},
weighted AS (
    SELECT *, pow(0.5, (epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch(rated_at)) / (30 * 86400)) AS weight
    FROM usable WHERE rated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
heats AS (
    SELECT movie_id, count(*) AS n_ratings, sum(weight) AS heat,
           sum(weight * rating) / nullif(sum(weight), 0) AS recent_rating
    FROM weighted GROUP BY movie_id
)
SELECT CAST(row_number() OVER (ORDER BY round(heat, 9) DESC, movie_id) AS INT) AS rank_no, *
FROM heats QUALIFY rank_no <= 20
"""

POPULAR_UNSEEN_PER_USER = f"""
WITH {VALID_RATINGS_CTE},
ranking AS (
    SELECT movie_id, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
    FROM usable SEMI JOIN movies USING (movie_id) GROUP BY movie_id
),
places AS (
    SELECT user_id, unnest(range(1, count(movie_id) + 11)) AS place
    FROM user_accounts LEFT JOIN usable USING (user_id) GROUP BY user_id
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY place) AS INT) AS rank_no, movie_id, n_ratings
FROM places JOIN ranking USING (place) ANTI JOIN usable USING (user_id, movie_id) QUALIFY rank_no <= 10
"""

SUPPORT_THRESHOLD_SWEEP = f"""
WITH {MOVIE_STATS_CTE},
swept AS (
    SELECT more_than, count(movie_id) AS n_movies, CAST(coalesce(sum(n_ratings), 0) AS BIGINT) AS n_ratings,
           max(avg_rating) AS best_avg_rating
    FROM (SELECT unnest([0, 10, 50, 100, 500, 1000, 5000]) AS more_than)
    LEFT JOIN stats ON movie_id IS NOT NULL AND n_ratings > more_than GROUP BY more_than
)
SELECT more_than, n_movies, n_ratings, n_ratings / nullif(max(n_ratings) OVER (), 0) AS share, best_avg_rating
FROM swept
"""

REFRESH_MOVIE_STATS = f"""
WITH {VALID_RATINGS_CTE}, {DELIVERED_RATINGS_CTE},
earlier AS (
    SELECT movie_id, count(*) AS n_before, avg(rating) AS avg_before
    FROM (SELECT * FROM usable {QUALIFY_LATEST_PER_PAIR}) GROUP BY movie_id
),
everything AS (FROM usable UNION ALL SELECT user_id, movie_id, rating, rated_at FROM usable_delivered),
later AS (
    SELECT movie_id, count(*) AS n_after, avg(rating) AS avg_after
    FROM (SELECT * FROM everything {QUALIFY_LATEST_PER_PAIR}) GROUP BY movie_id
)
SELECT movie_id, coalesce(n_before, 0) AS n_before, avg_before, n_after, avg_after
FROM later LEFT JOIN earlier USING (movie_id)
"""

USER_RATING_PROFILES = f"""
WITH {VALID_RATINGS_CTE},
habits AS (
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
           median(rating) AS median_rating, avg(movie_mean) AS crowd_rating,
           min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
    FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM usable) GROUP BY user_id
)
SELECT user_id, a.user_id IS NOT NULL AS has_account, coalesce(n_ratings, 0) AS n_ratings,
       coalesce(n_movies, 0) AS n_movies, avg_rating, median_rating, crowd_rating, first_rated_at, last_rated_at
FROM user_accounts a FULL JOIN habits USING (user_id)
"""
