"""Jobs that load, validate, inspect and merge ratings and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelrank.functions.ratings import USER_MOVIE_KEYS
from reelrank.operators import audit, lookups
from reelrank.operators.checks import row_counts
from reelrank.operators.merging import catalogue_changes
from reelrank.plans.inputs import Expectations, load_inputs
from reelrank.session import run_concurrently
from reelrank.sources import csv_files
from reelrank.sources.line_archive import archived_movies, restore_files
from reelrank.sources.tables import SCHEMAS, read_table, read_tables
from reelrank.sources.workspace import materialize, new_workspace_path
from reelrank.stores.deliveries import pending_for
from reelrank.stores.merged import CurrentRatings, StoredCatalogue
from reelrank.stores.versioned import VersionedTable

KNOWN_TITLE = "Zelvorath Rising (2018)"
KNOWN_RATING = (11, 1, 4.5)

# Expected row counts for a full export of the ratings and catalogue, plus one known record from each.
COMPLETE_EXPORT = Expectations(
    n_ratings=20_000_263,
    n_movies=27_278,
    known_title=KNOWN_TITLE,
    known_rating=KNOWN_RATING,
)


def restored(lines: DataFrame) -> str:
    """Restore a line archive's CSV files to a new workspace directory and return its path."""
    output_dir = new_workspace_path(lines.sparkSession, "delivered")
    restore_files(lines, output_dir)
    return output_dir


def load_and_check(
    spark: SparkSession,
    data_dir: str,
    expect: Expectations = COMPLETE_EXPORT,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Load the raw rating and catalogue files and return check results for dropped rows, counts and known records."""
    paths = run_concurrently(
        spark, restored, read_tables(spark, data_dir, "rating_lines", "movie_lines")
    )
    inputs = load_inputs(spark, *paths, expect, stop_on_failure)
    inputs.release()
    return inputs.checks


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw rating files into typed rows. Unparseable values become null."""
    return csv_files.read_ratings(
        spark, restored(read_table(spark, data_dir, "rating_lines"))
    )


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalogue files into ids and titles, preserving titles verbatim."""
    return csv_files.read_movies(
        spark, restored(read_table(spark, data_dir, "movie_lines"))
    )


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert valid rating lines into a typed table, then quarantine and return the rest with a rejection reason."""
    work_dir = work_dir or new_workspace_path(spark, "validation")
    accepted_table, quarantine_table = (
        VersionedTable(
            spark,
            f"{work_dir}/{name}",
            f"file_name string, line_no bigint, {columns_ddl}",
            ["file_name"],
        )
        for name, columns_ddl in (
            ("accepted", SCHEMAS["ratings"]),
            ("quarantine", "reason string, line_text string"),
        )
    )
    for version, lines in pending_for(
        quarantine_table, read_table(spark, data_dir, "rating_lines")
    ):
        validated_lines = materialize(audit.validate_rating_lines(lines))
        accepted_table.upsert(audit.get_accepted_rows(validated_lines), version)
        quarantine_table.upsert(audit.get_rejected_lines(validated_lines), version)
    return quarantine_table.written().drop("version")


def upsert_current_ratings(
    spark: SparkSession, data_dir: str, path: str
) -> CurrentRatings:
    """Update and return the current ratings store. The history is version 0; each run with new files adds a version."""
    current_ratings = CurrentRatings(spark, path)
    current_ratings.merge(read_table(spark, data_dir, "ratings"), version=0)
    for version, lines in pending_for(
        current_ratings, read_table(spark, data_dir, "rating_lines")
    ):
        current_ratings.merge(
            csv_files.read_ratings(spark, restored(lines), keep_time=True), version
        )
    return current_ratings


def merge_rating_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new rating files and label each pair as inserted, updated or unchanged relative to the history."""
    current_ratings = upsert_current_ratings(
        spark,
        data_dir,
        f"{work_dir or new_workspace_path(spark, 'merge')}/current_ratings",
    )
    outcome = when(col("version") == 0, "unchanged").when(
        col("first_version") > 0, "inserted"
    )
    return current_ratings.read().select(
        *USER_MOVIE_KEYS,
        "rating",
        "rated_at",
        outcome.otherwise("updated").alias("outcome"),
    )


def merge_catalogue_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new export files into the stored catalogue and report how each movie differs from the initial snapshot."""
    catalogue = StoredCatalogue(
        spark, f"{work_dir or new_workspace_path(spark, 'merge')}/catalogue"
    )
    catalogue.start_from(read_table(spark, data_dir, "movies"))
    for version, lines in pending_for(
        catalogue, read_table(spark, data_dir, "movie_lines")
    ):
        catalogue.merge(archived_movies(lines), version)
    changes = catalogue_changes(catalogue.read(as_of=0), catalogue.read())
    outcome = when(col("version") == 0, "kept").otherwise(col("outcome"))
    return changes.select("movie_id", "title", "genres", outcome.alias("outcome"))


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, duplicates, off-scale values and unknown ids in the rating history."""
    return audit.audit_ratings(
        *read_tables(spark, data_dir, "ratings", "movies", "user_accounts")
    )


def catalogue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies that are rated but missing from the catalogue, duplicated in it, or never rated."""
    return audit.find_catalogue_mismatches(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each source table."""
    return row_counts({name: read_table(spark, data_dir, name) for name in SCHEMAS})


def preview_inputs(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` rows of the ratings and catalogue in deterministic order, with each table's row count."""
    previews = [
        lookups.preview(
            read_table(spark, data_dir, name).select(*columns), columns, n
        ).select(lit(name).alias("table_name"), "*")
        for name, columns in {
            "ratings": [*USER_MOVIE_KEYS, "rating"],
            "movies": ["movie_id", "title"],
        }.items()
    ]
    return previews[0].unionByName(previews[1], allowMissingColumns=True)


def ratings_of_title(
    spark: SparkSession, data_dir: str, title: str = KNOWN_TITLE
) -> DataFrame:
    """Return all ratings for movies whose title exactly matches ``title``."""
    return lookups.get_ratings_by_title(
        *read_tables(spark, data_dir, "ratings", "movies"), title
    )


def find_ratings(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    movie_id: int | None = 1,
    rating: float | None = 4.5,
) -> DataFrame:
    """Filter the rating history by user, movie and rating; ``None`` matches any value."""
    filters = {"user_id": user_id, "movie_id": movie_id, "rating": rating}
    active_filters = {
        name: value for name, value in filters.items() if value is not None
    }
    return lookups.lookup(read_table(spark, data_dir, "ratings"), **active_filters)


def lookup_requested_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current rating, if any, for each requested user-movie pair."""
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", *USER_MOVIE_KEYS
    )
    return lookups.lookup_current_ratings(
        requests, read_table(spark, data_dir, "ratings")
    )
