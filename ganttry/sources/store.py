"""A merge-on-read table that supports upserts by key without rewriting unchanged rows."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, xxhash64

from ganttry.common.ranking import latest_per_key
from ganttry.common.scaling import UNKNOWN_BYTES, estimate_size_bytes, skew_join
from ganttry.common.storage import Location
from ganttry.sources.releases import (
    BucketedTable,
    ReleasePart,
    Release,
    publish_release,
    list_releases,
)

BUCKETS, MAX_BUCKETS = 8, 1 << 16
BUCKET_BYTES = 16 << 20

_BUCKET_DIR_PATTERN = re.compile(r"bucket_of_(\d+)=(\d+)")


@dataclass(frozen=True)
class KeyedStore:
    """Stores the rows with the highest version merged so far for each key.

    Each update is a delta release containing only the changed rows. Every `compact_every` releases,
    the store is compacted into a full snapshot, so a read never opens more than that many. With
    `many_rows`, each version of a key is a set of rows that is replaced as a whole.

    Keys are hash-partitioned into at least `buckets` buckets, and an update reads only the affected
    ones. A full snapshot gets one bucket per `bucket_bytes`, so a lookup reads about that much per
    key regardless of the store's size. The store assumes a single writer, which lists the folder
    once and then tracks its own releases in memory.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    version: Sequence[str]
    many_rows: bool = False
    compact_every: int = 16
    buckets: int = BUCKETS
    bucket_bytes: int = BUCKET_BYTES

    def read(self) -> DataFrame:
        """Return the current rows for all keys."""
        releases = self._list_live()
        if not releases:
            raise FileNotFoundError(f"{self.folder} holds no complete release")
        return (
            _read_release_rows(releases)
            if len(releases) == 1
            else self.newest(_read_release_rows(releases))
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `df`, which must have the store's schema."""
        if not self._live:
            return df.limit(0)
        keys = df.select(*self.key).distinct()
        return self.newest(self._buckets_of(df).join(keys, list(self.key), "left_semi"))

    def merge(self, df: DataFrame) -> Release:
        """Upsert the rows of `df` that are newer than the stored version. This is idempotent."""
        if not self._live:
            return self.append(self.newest(df))
        stored_versions = self._versions(self._buckets_of(df)).withColumnRenamed(
            "_version", "_held"
        )
        joined = self._versions(df).join(stored_versions, list(self.key), "left")
        newer_versions = joined.filter("_held IS NULL OR _version > _held").drop(
            "_held"
        )
        return self.append(
            self._rows_at(df if self.many_rows else self.newest(df), newer_versions)
        )

    def append(
        self,
        changes: DataFrame,
        number: int | None = None,
        extra_parts: Mapping[str, ReleasePart] | None = None,
    ) -> Release:
        """Publish `changes` with any `extra_parts`. All changes must be newer than the stored rows."""
        releases = self._live
        if number is None:
            number = releases[0].number + 1 if releases else 0
        should_compact = releases and self._generation(number) != self._generation(
            releases[0].number
        )
        size_bytes = 0 if releases else estimate_size_bytes(changes)
        if should_compact:
            existing = _read_release_rows(releases)
            changes = self.newest(changes.unionByName(existing))
            size_bytes = estimate_size_bytes(existing)
        required_buckets = (
            min(size_bytes // self.bucket_bytes, MAX_BUCKETS)
            if size_bytes < UNKNOWN_BYTES
            else 0
        )
        num_buckets = max(self.buckets, required_buckets)
        bucket_col = f"bucket_of_{num_buckets}"
        table = BucketedTable(
            changes.withColumn(bucket_col, self._bucket(num_buckets)), bucket_col
        )
        release = publish_release(
            changes.sparkSession,
            self.folder,
            {"rows": table, **(extra_parts or {})},
            number,
        )
        releases[:] = [release] if should_compact else [release, *releases]
        return release

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` with the highest version for each key."""
        if self.many_rows:
            return self._rows_at(df, self._versions(df))
        return latest_per_key(df, self.key, self.version)

    def _rows_at(self, df: DataFrame, versions: DataFrame) -> DataFrame:
        joined = skew_join(df, versions, self.key)
        return joined.filter(struct(*self.version) == col("_version")).select(
            *df.columns
        )

    def _versions(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(F.max(struct(*self.version)).alias("_version"))

    def _generation(self, number: int) -> int:
        return number // self.compact_every

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(num_buckets))

    def _buckets_of(self, df: DataFrame) -> DataFrame:
        """Read all stored versions from the buckets that the keys in `df` hash to."""
        bucket_by_path = {
            f"{release.part_path('rows')}/{name}": tuple(map(int, match.groups()))
            for release in self._live
            for name in Location(self.spark, release.part_path("rows")).children()
            if (match := _BUCKET_DIR_PATTERN.fullmatch(name))
        }
        bucket_counts = {self.buckets, *(count for count, _ in bucket_by_path.values())}
        key_buckets = inline(
            array(*(struct(lit(count), self._bucket(count)) for count in bucket_counts))
        )
        affected = set(df.select(key_buckets).distinct().collect())
        return self._live[0].read_like(
            "rows",
            [path for path in bucket_by_path if bucket_by_path[path] in affected],
        )

    @cached_property
    def _live(self) -> list[Release]:
        return self._list_live()

    def _list_live(self) -> list[Release]:
        releases: list[Release] = []
        for release in list_releases(self.spark, self.folder):
            if releases and self._generation(release.number) != self._generation(
                releases[0].number
            ):
                break
            releases.append(release)
        return releases


def _read_release_rows(releases: Sequence[Release]) -> DataFrame:
    return releases[0].read_like(
        "rows", [release.part_path("rows") for release in releases]
    )
