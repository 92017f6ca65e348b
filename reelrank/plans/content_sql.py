"""DuckDB reference queries for the content-based jobs."""

from reelrank.plans.shared_sql import (
    MOVIE_GENRES_CTE,
    MOVIE_PEOPLE_CTE,
    VALID_RATINGS_CTE,
)

_PROFILES_CTE = f"""{VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE},
profiles AS (
    SELECT *, n_liked / sqrt(sum(n_liked * n_liked) OVER (PARTITION BY user_id)) AS weight
    FROM (SELECT user_id, genre, count(DISTINCT movie_id) AS n_liked
          FROM usable JOIN movie_genres USING (movie_id) WHERE rating >= 4 GROUP BY user_id, genre)
)"""

USER_GENRE_PROFILES = f"WITH {_PROFILES_CTE} SELECT * FROM profiles"

CONTENT_TOP_N = f"""
WITH {_PROFILES_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_genres FROM movie_genres),
scored AS (
    SELECT user_id, movie_id, sum(weight / sqrt(n_genres)) AS score
    FROM profiles JOIN sized USING (genre) GROUP BY user_id, movie_id
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS INT) AS rank_no,
       movie_id, score
FROM scored ANTI JOIN usable USING (user_id, movie_id) QUALIFY rank_no <= 10
"""

SIMILAR_MOVIES_BY_CONTENT = f"""
WITH {MOVIE_GENRES_CTE}, {MOVIE_PEOPLE_CTE},
features AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_features
    FROM (SELECT movie_id, 'g' || genre AS feature FROM movie_genres
          UNION ALL SELECT movie_id, 'p' || person_id FROM movie_people SEMI JOIN movies USING (movie_id))
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_shared,
           count(*) / sqrt(any_value(a.n_features * b.n_features)) AS similarity
    FROM features a JOIN features b ON a.feature = b.feature AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS INT) AS rank_no,
       similar_id, n_shared, similarity
FROM pairs QUALIFY rank_no <= 10
"""

WATCHED_PEOPLE_TOP_N = f"""
WITH {MOVIE_PEOPLE_CTE},
watched AS (SELECT DISTINCT user_id, movie_id FROM watch_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
scored AS (
    SELECT user_id, other.movie_id, count(*) AS score
    FROM watched JOIN movie_people own USING (movie_id) JOIN movie_people other ON own.person_id = other.person_id
    GROUP BY user_id, other.movie_id
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INT) AS rank_no,
       movie_id, score
FROM scored ANTI JOIN watched USING (user_id, movie_id) QUALIFY rank_no <= 10
"""
