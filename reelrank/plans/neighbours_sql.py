"""DuckDB reference queries for the neighbourhood jobs."""

from reelrank.plans.shared_sql import MOVIE_GENRES_CTE, SPLITS_CTE, VALID_RATINGS_CTE

SIMILAR_MOVIES_BY_RATINGS = f"""
WITH {VALID_RATINGS_CTE},
cells AS (
    SELECT user_id, movie_id, avg(rating) AS mean, sqrt(sum(pow(avg(rating), 2)) OVER (PARTITION BY movie_id)) AS norm
    FROM usable GROUP BY user_id, movie_id
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
           sum(a.mean * b.mean) / any_value(a.norm * b.norm) AS similarity
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 2 AND sum(a.mean * b.mean) > 0
)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS INT) AS rank_no,
       similar_id, n_common, similarity
FROM pairs QUALIFY rank_no <= 20
"""

BECAUSE_YOU_LIKED = f"""
WITH {VALID_RATINGS_CTE},
liked AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n_likers
    FROM usable WHERE rating >= 4 GROUP BY user_id, movie_id
),
nearest AS (
    SELECT a.movie_id AS liked_id, b.movie_id, count(*) / sqrt(any_value(a.n_likers * b.n_likers)) AS similarity
    FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY round(similarity, 9) DESC, b.movie_id) <= 20
),
scored AS (
    SELECT user_id, n.movie_id, sum(similarity) AS score,
           first(liked_id ORDER BY round(similarity, 9) DESC, liked_id) AS because_id
    FROM liked l JOIN nearest n ON l.movie_id = n.liked_id GROUP BY user_id, n.movie_id
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS INT) AS rank_no,
       movie_id, score, because_id
FROM scored ANTI JOIN usable USING (user_id, movie_id) QUALIFY rank_no <= 10
"""

NEIGHBOUR_TEST_PREDICTIONS = f"""
WITH {SPLITS_CTE},
known AS (SELECT user_id, movie_id, avg(rating) AS rating FROM train GROUP BY user_id, movie_id),
asked AS (SELECT user_id, movie_id, avg(rating) AS rating FROM test GROUP BY user_id, movie_id),
gaps AS (
    SELECT i.movie_id AS from_id, j.movie_id AS to_id, count(*) AS n_raters, sum(j.rating - i.rating) AS gap
    FROM known i JOIN known j USING (user_id) GROUP BY i.movie_id, j.movie_id
),
evidence AS (
    SELECT a.user_id, a.movie_id, CAST(sum(n_raters) AS BIGINT) AS n_evidence,
           least(5, greatest(0.5, sum(n_raters * k.rating + gap) / sum(n_raters))) AS prediction
    FROM asked a JOIN known k USING (user_id) JOIN gaps ON from_id = k.movie_id AND to_id = a.movie_id
    GROUP BY a.user_id, a.movie_id
)
SELECT user_id, movie_id, rating, coalesce(n_evidence, 0) AS n_evidence, prediction
FROM asked LEFT JOIN evidence USING (user_id, movie_id)
"""

GENRE_AFFINITY = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE},
tried AS (
    SELECT user_id, genre, max(rating) >= 4 AS is_fan
    FROM usable JOIN movie_genres USING (movie_id) GROUP BY user_id, genre
),
fans AS (SELECT user_id, genre FROM tried WHERE is_fan),
shares AS (SELECT genre, count(*) / (SELECT count(DISTINCT user_id) FROM fans) AS share FROM fans GROUP BY genre)
SELECT f.genre, o.genre AS other_genre, count(*) AS n_fans, count(*) FILTER (t.is_fan) AS n_both,
       count(*) FILTER (t.is_fan IS NULL) AS n_untried, n_both / n_fans AS confidence,
       n_both / n_fans / any_value(o.share) AS lift
FROM fans f JOIN shares o ON f.genre <> o.genre LEFT JOIN tried t ON t.user_id = f.user_id AND t.genre = o.genre
GROUP BY f.genre, o.genre
"""
