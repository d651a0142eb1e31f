"""Atomic, versioned job output.

A job never overwrites its output folder. Each run adds a numbered release containing all of its
tables and files, and the release is committed only once its manifest is written. Readers use the
latest committed release, so they never see partial output, no matter where a run fails.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ganttry.common.storage import Location
from ganttry.session import run_concurrently

MANIFEST = "_MANIFEST.json"
RELEASE_NAME = re.compile(r"release-(\d+)-[0-9a-f]+")

# File systems with atomic directory renames. Object stores would copy the data instead.
ATOMIC_RENAME_SCHEMES = ("file:", "hdfs:", "viewfs:", "abfs:", "abfss:")


class BucketedTable(NamedTuple):
    """A table partitioned on disk by `column`, which is omitted from the stored schema."""

    rows: DataFrame
    column: str


ReleasePart = DataFrame | BucketedTable | Callable[[str], object]


@dataclass(frozen=True)
class Release:
    """A committed version of a job's output."""

    spark: SparkSession
    path: str
    number: int
    schemas: Mapping[str, dict]

    def part_path(self, name: str) -> str:
        """Return the path of the table, file or folder `name`."""
        return f"{self.path}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read the table `name` from this release."""
        return self.read_like(name, [self.part_path(name)])

    def read_like(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read `folders` in a single scan, using the schema of the table `name`."""
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )


def list_releases(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield the committed releases in `folder`, latest first."""
    for name in sorted(Location(spark, folder).children(), reverse=True):
        match = RELEASE_NAME.fullmatch(name)
        manifest = Location(spark, f"{folder}/{name}/{MANIFEST}")
        if match and manifest.exists():
            yield Release(
                spark, f"{folder}/{name}", int(match[1]), json.loads(manifest.read())
            )


def get_latest_release(spark: SparkSession, folder: str) -> Release:
    """Return the latest committed release in `folder`, or raise FileNotFoundError if none exists."""
    for release in list_releases(spark, folder):
        return release
    raise FileNotFoundError(f"{folder} holds no complete release")


def read_appended_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `name` across all releases of an append-only stream.

    A stream starts a release only after committing the previous one. Manifests of earlier releases
    are therefore checked only when an interrupted run has left several folders with the same number.
    """
    latest = get_latest_release(spark, folder)
    paths = []
    matches = filter(
        None, map(RELEASE_NAME.fullmatch, sorted(Location(spark, folder).children()))
    )
    for number, attempts in groupby(matches, lambda match: int(match[1])):
        attempts = [
            f"{folder}/{match[0]}" for match in attempts if number <= latest.number
        ]
        if len(attempts) > 1:
            attempts = [
                path
                for path in attempts
                if Location(spark, f"{path}/{MANIFEST}").exists()
            ]
        paths += [f"{path}/{name}" for path in attempts]
    return latest.read_like(name, paths)


def publish_release(
    spark: SparkSession,
    folder: str,
    parts: Mapping[str, ReleasePart],
    number: int | None = None,
) -> Release:
    """Write and commit a release in `folder`. `number` defaults to the next release number.

    Each part is either a table, written as Parquet, or a callable that writes to a given path.
    """
    if number is None:
        number = next(
            (release.number + 1 for release in list_releases(spark, folder)), 0
        )
    folder = Location(spark, folder).qualified()
    name = f"release-{number:010d}-{uuid.uuid4().hex[:12]}"
    path = f"{folder}/{name}"
    staging = Location(
        spark, f"{folder}/_{name}" if folder.startswith(ATOMIC_RENAME_SCHEMES) else path
    )
    tables, writers = {}, dict(parts)
    for key, part in parts.items():
        if isinstance(part, BucketedTable):
            rebalanced = part.rows.hint("rebalance", part.column)
            tables[key] = part.rows.drop(part.column)
            writers[key] = rebalanced.write.partitionBy(part.column).parquet
        elif isinstance(part, DataFrame):
            tables[key], writers[key] = part, part.write.parquet
    writes = [partial(write, f"{staging.path}/{key}") for key, write in writers.items()]
    try:
        run_concurrently(spark, writes)
    except BaseException:
        staging.discard()
        raise
    schemas = {key: table.schema.jsonValue() for key, table in tables.items()}
    Location(spark, f"{staging.path}/{MANIFEST}").write(json.dumps(schemas).encode())
    if staging.path != path:
        staging.rename(path)
    return Release(spark, path, number, schemas)
