"""Convert raw files to and from tables of (file_id, file_path, lang, modified_at, file_bytes).

Jobs accept either a folder or such a table. Prefer a table for many millions of small files, since
Spark can read it without listing and opening each file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.streaming import DataStreamReader

from ganttry.common.storage import Location, resolve_task_file_system
from ganttry.functions.text import project_name
from ganttry.sources.listing import list_files

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
FILES_PER_BATCH = 10_000

LISTING_DIR = "_files"
UNPACKED_MARKER = "_unpacked"

# An unpacked file's name encodes its source metadata, split into segments within file system limits.
_SOURCE_METADATA_TYPES = {
    "file_id": "bigint",
    "file_path": "string",
    "lang": "string",
    "modified_at": "timestamp_ntz",
}
_MAX_SEGMENT_CHARACTERS = 200
_MAX_NAME_CHARACTERS = 700

# Source file metadata columns included in every row read from a schedule export.
FILE_COLUMNS = ("file_id", "project", "modified_at")

FileSource = str | DataFrame


def read_files(
    spark: SparkSession, source: FileSource, pattern: str = "*", lang: str | None = None
) -> DataFrame:
    """Recursively read files matching `pattern`, one row each, or accept a table of such rows.

    `lang` is the default language for files that have none. A folder written by `unpack_files`
    preserves the original IDs, paths, languages and modification times. In any other folder, the ID
    is a hash of the path and modification time, so it is stable across runs, and empty files have
    a null `modified_at`.
    """
    if isinstance(source, DataFrame):
        files_df = source
    else:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        binary_files_df = reader.load(source, pathGlobFilter=pattern)
        if _is_unpacked(spark, source):
            files_df = _restore_source_metadata(binary_files_df, source)
        else:
            empty_files_df = _list_empty_files(spark, source, pattern)
            files_df = _to_file_rows(
                binary_files_df.unionByName(empty_files_df, allowMissingColumns=True)
            )
    return _with_default(files_df, "lang", lit(lang).cast("string"))


def get_file_order_column(spark: SparkSession, source: FileSource) -> str:
    """Return the sort column for `read_files`: `file_id` if IDs were supplied, else `file_path`."""
    has_ids = isinstance(source, DataFrame) or _is_unpacked(spark, source)
    return "file_id" if has_ids else "file_path"


def read_file_stream(
    spark: SparkSession, folder: str, lang: str | None = None
) -> DataFrame:
    """Stream the rows of `read_files`, emitting each file once as it arrives in `folder`."""
    reader = arrivals(spark, BINARY_FILE_SCHEMA).format("binaryFile")
    files_df = _to_file_rows(reader.load(folder, recursiveFileLookup=True))
    return files_df.withColumn("lang", lit(lang).cast("string"))


def arrivals(
    spark: SparkSession, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader that picks up new files regardless of their age.

    By default, Spark skips files that are more than a week older than the newest file.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)


def with_project(files_df: DataFrame) -> DataFrame:
    """Add a `project` column derived from each export's file name."""
    return files_df.withColumn("project", project_name("file_path"))


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Unpack a table of files into the new `folder`, for tools and jobs that need physical files.

    Source paths may be duplicated or unsafe, so each file is named with its Base64-encoded ID,
    path, language and modification time, plus its extension. Reading it back therefore needs no
    join. Each task writes to its own subfolder. Files that are empty or whose encoded name is too
    long are stored in a table in the same folder.
    """
    files_df = _with_default(files_df, "lang", expr("string(NULL)"))
    files_df = _with_default(
        files_df, "modified_at", expr("cast(NULL AS timestamp_ntz)")
    )
    metadata = ", ".join(f"string({name})" for name in _SOURCE_METADATA_TYPES)
    encoded = rf"translate(base64(binary(to_json(array({metadata})))), '+/\r\n=', '-,')"
    segments = (
        rf"regexp_replace({encoded}, '(.{{{_MAX_SEGMENT_CHARACTERS}}})(?=.)', '$1/')"
    )
    extension = r"regexp_extract(file_path, r'\.\w{1,16}\z', 0)"
    should_unpack = (
        f"octet_length(file_bytes) > 0 AND length(name) <= {_MAX_NAME_CHARACTERS}"
    )
    named_df = files_df.selectExpr(
        "*", f"'+' || spark_partition_id() || '/' || {segments} || {extension} AS name"
    )
    output_df = named_df.selectExpr(
        *_SOURCE_METADATA_TYPES,
        "name",
        f"if({should_unpack}, file_bytes, NULL) AS content",
        f"if({should_unpack}, NULL, file_bytes) AS file_bytes",
    )
    write_files(output_df, folder, f"{UNPACKED_MARKER}/files")


def write_files(
    files_df: DataFrame, folder: str, listing_dir: str = LISTING_DIR
) -> None:
    """Write each non-null binary `content` to the file `name` in the new `folder`.

    The other columns are saved as Parquet in `listing_dir`. Spark's built-in writers cannot set
    file names, so tasks write the files directly. Each file appears only once it is complete, and
    task retries are idempotent because they overwrite their files with the same content.
    """
    location = Location(files_df.sparkSession, folder)
    if location.exists():
        raise FileExistsError(folder)
    folder = location.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_file_system(folder)
        for batch in batches:
            non_null_rows = batch.filter(batch["content"].is_valid())
            for name, content in zip(
                non_null_rows["name"].to_pylist(), non_null_rows["content"]
            ):
                parent_dir = f"{root}/{name}".rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.drop_columns("content")

    files_df.mapInArrow(write_partition, files_df.drop("content").schema).write.parquet(
        f"{folder}/{listing_dir}"
    )


def _to_file_rows(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "path AS file_path",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros(modificationTime)"
        " AS modified_at",
        "content AS file_bytes",
    )


def _list_empty_files(spark: SparkSession, source: str, pattern: str) -> DataFrame:
    """List the zero-byte files, which Spark's file scan skips."""
    empty_files_df = list_files(spark, source, pattern).filter("size = 0")
    return empty_files_df.select(
        col("file_path").alias("path"), lit(b"").alias("content")
    )


def _is_unpacked(spark: SparkSession, folder: str) -> bool:
    return Location(spark, f"{folder}/{UNPACKED_MARKER}").exists()


def _restore_source_metadata(binary_files_df: DataFrame, folder: str) -> DataFrame:
    encoded = r"regexp_extract(path, r'.*/\+\d+/([^.]+)')"
    metadata = f"from_json(string(unbase64(translate({encoded}, '-,/', '+/'))), 'array<string>')"
    metadata_cols = [
        f"origin[{i}]::{dtype} AS {name}"
        for i, (name, dtype) in enumerate(_SOURCE_METADATA_TYPES.items())
    ]
    unpacked_df = binary_files_df.selectExpr(
        f"{metadata} AS origin", "content"
    ).selectExpr(*metadata_cols, "content AS file_bytes")
    listing_df = binary_files_df.sparkSession.read.schema(unpacked_df.schema).parquet(
        f"{folder}/{UNPACKED_MARKER}/files"
    )
    return unpacked_df.union(listing_df.filter("file_bytes IS NOT NULL"))


def _with_default(df: DataFrame, col_name: str, default: Column) -> DataFrame:
    return df.withColumn(
        col_name, coalesce(col_name, default) if col_name in df.columns else default
    )
