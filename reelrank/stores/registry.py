"""A registry of named factor model versions, with a promotion log that tracks the live version."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from reelrank.functions.ratings import USER_MOVIE_KEYS
from reelrank.operators.factorization import AlsConfig, FactorModel, fit_als
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.sources import files


def build_version_name(label: str, ratings: DataFrame, *settings: object) -> str:
    """Return ``<label>-<digest>``. The digest covers the valid ratings and the settings, and ignores row order."""
    row_hash = xxhash64(*USER_MOVIE_KEYS, "rating").cast("decimal(20, 0)")
    fingerprint = filter_valid_ratings(ratings).agg(count("*"), F.sum(row_hash)).first()
    return f"{label}-{hashlib.sha256(repr((*fingerprint, *settings)).encode()).hexdigest()[:16]}"


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the model saved at ``path``, or the live model if ``path`` is a registry."""
    return ModelRegistry(spark, path).live_model() or FactorModel.load(spark, path)


class ModelRegistry:
    """A directory of saved models. Promotion writes one small file, so a crash leaves the previous version live."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def find(self, version: str) -> FactorModel | None:
        """Load the given version, or return None if it is missing or only partially saved."""
        metadata_paths = files.find(self.spark, self._folder(version), "*/model.json")
        return (
            FactorModel.load(self.spark, metadata_paths[0].removesuffix("/model.json"))
            if metadata_paths
            else None
        )

    def get_or_fit(self, version: str, fit: Callable[[], FactorModel]) -> FactorModel:
        """Load a version from storage, first saving the result of ``fit`` if the version does not exist."""
        if model := self.find(version):
            return model
        fit().save(f"{self._folder(version)}/{uuid.uuid4().hex[:8]}")
        return self.find(version)

    def fitted(
        self, label: str, ratings: DataFrame, config: AlsConfig = AlsConfig()
    ) -> FactorModel:
        """Return the model for these exact ratings and config, fitting it only if it is not already saved."""
        return self.get_or_fit(
            build_version_name(label, ratings, config), lambda: fit_als(ratings, config)
        )

    def versions(self, prefix: str = "") -> list[str]:
        """List the saved version names that start with ``prefix``."""
        metadata_paths = files.find(
            self.spark, f"{self.path}/versions", "*/*/model.json"
        )
        return sorted(
            {
                name
                for path in metadata_paths
                if (name := path.split("/")[-3]).startswith(prefix)
            }
        )

    def live_model(self) -> FactorModel | None:
        """Load the most recently promoted model, if any."""
        version = self.live_version()
        return self.find(version) if version else None

    def live_version(self) -> str | None:
        """Return the name of the most recently promoted version, if any."""
        promotions = self._promotions()
        return (
            files.read_record(self.spark, promotions[-1])["version"]
            if promotions
            else None
        )

    def promote(self, version: str) -> None:
        """Make a saved version the live one. Promoting an earlier version rolls back."""
        if self.find(version) is None:
            raise LookupError(f"No model {version!r} is saved in {self.path}.")
        if self.live_version() != version:
            files.write_record(
                self.spark,
                f"{self.path}/live-{len(self._promotions()):08d}.json",
                {"version": version},
            )

    def _promotions(self) -> list[str]:
        return files.find(self.spark, self.path, "live-*.json")

    def _folder(self, version: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", version):
            raise ValueError(f"{version!r} cannot name a folder.")
        return f"{self.path}/versions/{version}"
