"""DuckDB reference queries for the splitting and baseline jobs."""

from reelrank.plans.shared_sql import (
    QUALIFY_LATEST_PER_PAIR,
    SPLITS_CTE,
    VALID_RATINGS_CTE,
)

STABLE_SPLIT = (
    f"WITH {SPLITS_CTE} SELECT user_id, movie_id, rating, bucket, split FROM labelled"
)

SPLIT_SIZES = f"""
WITH {SPLITS_CTE}
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating
FROM labelled GROUP BY split
"""

HOLDOUT_LATEST_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, latest AS (SELECT * FROM usable {QUALIFY_LATEST_PER_PAIR}),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_movies,
           row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id) AS place
    FROM latest
)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN n_movies < 3 OR place > 2 THEN 'train' WHEN place = 1 THEN 'test' ELSE 'validation' END AS split
FROM placed
"""

FOLD_COLD_START_REPORT = f"""
WITH {SPLITS_CTE},
known AS (
    SELECT *, count(DISTINCT fold) OVER (PARTITION BY user_id) > 1 AS user_known,
           count(DISTINCT fold) OVER (PARTITION BY movie_id) > 1 AS movie_known
    FROM labelled
)
SELECT fold,
       CASE WHEN user_known AND movie_known THEN 'scorable' WHEN movie_known THEN 'new_user'
            WHEN user_known THEN 'new_movie' ELSE 'both_new' END AS status,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) / sum(count(*)) OVER (PARTITION BY fold) AS share
FROM known GROUP BY fold, status
"""

MEAN_BASELINE_RMSE = f"""
WITH {SPLITS_CTE}
SELECT split, count(rating) AS n_rows, (SELECT avg(rating) FROM train) AS train_mean,
       sqrt(avg(pow(rating - (SELECT avg(rating) FROM train), 2))) AS rmse
FROM (SELECT unnest(['train', 'validation', 'test']) AS split) LEFT JOIN labelled USING (split) GROUP BY split
"""

_BIAS_CTE_TEMPLATE = """
movies_{this} AS MATERIALIZED (
    SELECT movie_id, sum(residual - coalesce(shift, 0)) / (count(*) + 5) AS shift
    FROM residuals LEFT JOIN users_{last} USING (user_id) WHERE split = 'train' GROUP BY movie_id
),
users_{this} AS MATERIALIZED (
    SELECT user_id, sum(residual - shift) / (count(*) + 5) AS shift
    FROM residuals JOIN movies_{this} USING (movie_id) WHERE split = 'train' GROUP BY user_id
)"""

_BIAS_RMSE_TEMPLATE = """
SELECT {this} AS round_no, sqrt(avg(error * error) FILTER (split = 'train')) AS train_rmse,
       sqrt(avg(error * error) FILTER (split = 'test')) AS test_rmse
FROM (SELECT split, residual - coalesce(u.shift, 0) - coalesce(m.shift, 0) AS error
      FROM residuals LEFT JOIN users_{this} u USING (user_id) LEFT JOIN movies_{this} m USING (movie_id))"""

BIAS_BASELINE_ROUNDS = f"""
WITH {SPLITS_CTE},
residuals AS MATERIALIZED (
    SELECT user_id, movie_id, split, rating - (SELECT avg(rating) FROM train) AS residual FROM labelled
),
users_0 AS (SELECT DISTINCT user_id, CAST(0 AS DOUBLE) AS shift FROM train),
movies_0 AS (SELECT DISTINCT movie_id, CAST(0 AS DOUBLE) AS shift FROM train),
{",".join(_BIAS_CTE_TEMPLATE.format(this=iteration, last=iteration - 1) for iteration in range(1, 6))}
{" UNION ALL ".join(_BIAS_RMSE_TEMPLATE.format(this=iteration) for iteration in range(6))}
"""

POPULARITY_RANKING_QUALITY = f"""
WITH {SPLITS_CTE},
relevant AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 4),
wanted AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY user_id),
ranking AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place FROM train GROUP BY movie_id
),
places AS (
    SELECT user_id, unnest(range(1, count(movie_id) + 11)) AS place
    FROM wanted LEFT JOIN train USING (user_id) GROUP BY user_id
),
lists AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY place) AS rank_no
    FROM places JOIN ranking USING (place) ANTI JOIN train USING (user_id, movie_id) QUALIFY rank_no <= 10
),
hits AS (
    SELECT user_id, count(*) AS n_hits, sum(1 / log2(rank_no + 1)) AS gain
    FROM lists JOIN relevant USING (user_id, movie_id) GROUP BY user_id
)
SELECT count(*) AS n_users, avg(coalesce(n_hits, 0) / 10) AS precision_at_10,
       avg(coalesce(n_hits, 0) / n_relevant) AS recall_at_10,
       avg(coalesce(gain, 0) / list_sum([1 / log2(p + 1) FOR p IN range(1, least(10, n_relevant) + 1)])) AS ndcg_at_10
FROM wanted LEFT JOIN hits USING (user_id)
"""
