"""Tables maintained from the play event stream, which contains late and duplicate events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from reelrank.functions.times import to_micros, micros_between, utc_date
from reelrank.operators.behaviour import SITTING_GAP, sittings, timed_plays
from reelrank.operators.joins import join_lookup
from reelrank.operators.ranking import get_top_k_per_group
from reelrank.sources.tables import SCHEMAS
from reelrank.sources.workspace import materialize
from reelrank.stores.versioned import VersionedTable
from reelrank.streaming.feeds import for_each_batch

LATENESS_THRESHOLD = timedelta(hours=24)


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def _epoch_week(timestamp_col: str) -> Column:
    return floor(unix_date(utc_date(timestamp_col)) / 7)


class TrendingPlays(VersionedTable):
    """The most played movies per sliding window. Plays that arrive too late to count are stored in ``stale``.

    Seen events and counts are stored in tables partitioned by week rather than in streaming state. A batch reads
    only the affected partitions, so its cost does not grow with history and no watermark ever drops a play.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "window_start timestamp, rank_no int, movie_id bigint, n_plays bigint"
        super().__init__(spark, path, schema, ["window_start"])
        event_schema = SCHEMAS["watch_events"]
        count_schema = "window_start timestamp, movie_id bigint, n_plays bigint"
        self.stale = VersionedTable(spark, f"{path}/stale", event_schema, ["event_id"])
        self._seen = VersionedTable(
            spark,
            f"{path}/seen",
            event_schema,
            ["event_id"],
            bucket=_epoch_week("watched_at"),
        )
        count_keys = ["window_start", "movie_id"]
        self._counts = VersionedTable(
            spark,
            f"{path}/counts",
            count_schema,
            count_keys,
            bucket=_epoch_week("window_start"),
        )

    def follow(
        self,
        events: DataFrame,
        k: int = 10,
        window_duration: timedelta = timedelta(hours=24),
        slide_duration: timedelta = timedelta(hours=6),
        stale_after: timedelta = LATENESS_THRESHOLD,
    ) -> DataStreamWriter:
        """Deduplicate and store each batch's plays, update the window counts, and re-rank the affected windows.

        Counts only increase, so a window's new top k can be computed from its previous top k and the updated
        counts. Every table uses the batch id as its version, so a replayed batch is not counted twice.
        """
        is_stale = micros_between("watched_at", "received_at") > to_micros(stale_after)
        window = F.window(
            "watched_at",
            _format_interval(window_duration),
            _format_interval(slide_duration),
        )
        count_keys = self._counts.keys

        def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
            plays = materialize(
                batch_df.dropna(subset=["movie_id", "watched_at"]).dropDuplicates(
                    ["event_id"]
                )
            )
            unseen_plays = plays.join(
                self._seen.read(touched_by=plays), "event_id", "left_anti"
            )
            new_plays = self._seen.changes(self._seen.upsert(unseen_plays, batch_id))
            self.stale.upsert(new_plays.filter(is_stale), batch_id)

            increments = new_plays.filter(~is_stale).groupBy(window, "movie_id").count()
            increments = materialize(
                increments.selectExpr(
                    "window.start AS window_start", "movie_id", "count"
                )
            )
            totals = increments.join(
                self._counts.read(touched_by=increments), count_keys, "left"
            )
            totals = totals.select(
                *count_keys, (col("count") + zeroifnull("n_plays")).alias("n_plays")
            )
            updated_counts = self._counts.changes(
                self._counts.upsert(totals, batch_id)
            ).drop("version")

            previous_top_k = self.read().join(
                updated_counts.select("window_start").distinct(),
                "window_start",
                "left_semi",
            )
            candidates = (
                previous_top_k.select(updated_counts.columns)
                .union(updated_counts)
                .groupBy(count_keys)
                .agg(F.max("n_plays").alias("n_plays"))
            )
            self.upsert(
                get_top_k_per_group(
                    candidates, self.keys, [desc("n_plays"), "movie_id"], k
                ),
                batch_id,
            )

        return for_each_batch(events, self.path, update_rankings)


class WatchSessions(VersionedTable):
    """Watch sessions per user, including sessions that are still open."""

    def __init__(self, spark: SparkSession, path: str):
        base_schema = "user_id bigint, started_at timestamp, last_play_at timestamp"
        schema = f"{base_schema}, n_plays bigint, n_movies bigint, last_movie_id bigint"
        super().__init__(spark, path, schema, ["user_id", "started_at"])
        play_schema = (
            "event_id bigint, user_id bigint, movie_id bigint, watched_at timestamp"
        )
        self._plays = VersionedTable(spark, f"{path}/plays", play_schema, ["event_id"])

    def follow(
        self, events: DataFrame, gap: timedelta = SITTING_GAP
    ) -> DataStreamWriter:
        """Store each batch's plays and rebuild its users' sessions, starting from the earliest affected session.

        Spark's session windows close at the watermark and drop later arrivals. Here a late play can still
        extend a session or merge two, and no task ever holds a user's history as state.
        """

        def rebuild_sessions(batch_df: DataFrame, batch_id: int) -> None:
            batch_plays = self._plays.changes(
                self._plays.upsert(timed_plays(batch_df), batch_id)
            )
            lookback_start = timestamp_micros(
                unix_micros(F.min("watched_at")) - to_micros(gap)
            )
            affected_users = materialize(
                batch_plays.groupBy("user_id").agg(lookback_start.alias("since"))
            )
            affected_sessions = materialize(
                _filter_user_rows_since(self.read(), "last_play_at", affected_users)
            )
            user_cutoffs = affected_users.union(
                affected_sessions.select("user_id", "started_at")
            )
            user_cutoffs = user_cutoffs.groupBy("user_id").agg(
                F.min("since").alias("since")
            )
            plays = _filter_user_rows_since(
                self._plays.written(), "watched_at", user_cutoffs
            )
            self.upsert(sittings(plays, gap), batch_id, removed=affected_sessions)

        return for_each_batch(events, self.path, rebuild_sessions)


def _filter_user_rows_since(
    df: DataFrame, timestamp_col: str, user_cutoffs: DataFrame
) -> DataFrame:
    """Return each given user's rows at or after their ``since`` cutoff. The earliest cutoff enables file skipping."""
    min_cutoff_micros = user_cutoffs.agg(unix_micros(F.min("since"))).first()[0]
    recent_df = df.filter(
        col(timestamp_col) >= timestamp_micros(lit(min_cutoff_micros).cast("long"))
    )
    return (
        join_lookup(recent_df, user_cutoffs, "user_id")
        .filter(col(timestamp_col) >= col("since"))
        .drop("since")
    )
