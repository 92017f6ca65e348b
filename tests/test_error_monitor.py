"""Tests for the shuffle cost of monitoring model error. All ratings and vectors are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone

from reelrank.operators import joins
from reelrank.operators.factorization import AlsConfig, FactorModel
from reelrank.sources.workspace import materialize
from reelrank.streaming import ratings
from tests.test_disk_use import measure_shuffle_writes


def test_small_batch_does_not_shuffle_entire_model(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100 * 64)
    monkeypatch.setattr(
        ratings, "for_each_batch", lambda batch_df, _, handler: handler(batch_df, 0)
    )
    ids = session.range(5010).selectExpr("IF(id < 10, 'movie', 'user') AS side", "id")
    vectors = materialize(
        ids.selectExpr("*", "1L AS n_ratings", "array(2D) AS factors")
    )
    model = FactorModel(vectors, AlsConfig(rank=1), 3.0, 5000, 10, 5000)
    batch_df = session.range(30).selectExpr(
        "id AS user_id",
        "id % 10 AS movie_id",
        "5D AS rating",
        "timestamp'2024-02-10' AS rated_at",
    )
    metrics = ratings.MonthlyErrorMetrics(session, str(tmp_path))
    since = datetime(2024, 1, 1, tzinfo=timezone.utc)
    assert (
        measure_shuffle_writes(session, lambda: metrics.follow(batch_df, model, since))[
            0
        ]
        < model.n_users / 10
    )
    assert metrics.report().collect() == [(date(2024, 2, 1), 30, 20, 1.0, 2.0)]
