"""Read directory trees into DataFrames and write DataFrames as trees of text files.

Spark's built-in file sources skip empty and hidden files and cannot set output file names, but a
conversion must account for every PDF and mirror its name. Tasks therefore list, read and write
through Arrow's file systems, which support local and mounted folders, HDFS and object stores.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, make_valid_utf8
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from haulsheet.functions.paths import document_name, source_of
from haulsheet.sources.workspace import materialize_with

BATCH_BYTES = 32 << 20
BATCH_ENTRIES = 10_000
BYTES_PER_TASK = 128 << 20
OPEN_COST_BYTES = 64 << 10

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modificationtime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
_ENTRY_DDL = "path string, is_folder boolean, modificationtime timestamp, length bigint"


def _absolute_root(root: str) -> str:
    """Make a relative root absolute, since executors have their own working directories."""
    return root if re.match(r"\w+:/", root) else posixpath.abspath(root)


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder path or Hadoop-style URI to its file system and base path."""
    if root.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/*", "/", root)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root))


def _iter_entries(system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Local or mounted listings are lazy and skip directory symlinks."""
    if not isinstance(system, fs.LocalFileSystem):
        yield from system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir(follow_symlinks=False):
                    yield system.get_file_info(entry.path)


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, base = open_root(root)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        for entries in batched(
            _iter_entries(system, posixpath.join(base, folder)), BATCH_ENTRIES
        ):
            columns = [
                [posixpath.join(folder, entry.base_name) for entry in entries],
                [entry.type == fs.FileType.Directory for entry in entries],
                [entry.mtime for entry in entries],
                [entry.size or 0 for entry in entries],
            ]
            yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)


def list_tree(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Recursively list all files under ``root/folder``, including hidden and empty files.

    The result has the file table schema, with ``path`` relative to ``root``, except that ``root``
    replaces ``content`` until ``with_content`` is called. Folders at each depth are listed in
    parallel, and the files are then repartitioned by path so large folders do not cause skew.
    """
    root = _absolute_root(root)
    parallelism = spark.sparkContext.defaultParallelism
    folders = spark.range(1, numPartitions=1).select(
        lit(folder.strip("/")).alias("path")
    )
    files_by_level, cost_bytes, num_pending = [], 0, 1
    while num_pending:
        entries, metrics = materialize_with(
            folders.mapInArrow(partial(_list_folders, root), _ENTRY_DDL),
            folders=count_if("is_folder"),
            weight=F.sum(col("length") + OPEN_COST_BYTES),
        )
        files_by_level.append(entries.filter("NOT is_folder"))
        num_pending = metrics["folders"]
        cost_bytes = cost_bytes + (metrics["weight"] or 0)
        folders = entries.filter("is_folder").repartition(
            max(1, min(num_pending, parallelism)), "path"
        )
    return (
        reduce(DataFrame.union, files_by_level)
        .repartition(max(parallelism, cost_bytes // BYTES_PER_TASK), "path")
        .withColumn("root", lit(root))
        .withColumn("source", source_of(concat_ws("/", "root", "path")))
        .select("path", "source", "modificationtime", "length", "root")
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_root_cached = cache(open_root)

    def read_file(root: str, path: str) -> bytes | None:
        system, base = open_root_cached(root)
        try:
            with system.open_input_stream(f"{base}/{path}", compression=None) as stream:
                return stream.read()
        except (FileNotFoundError, PermissionError):
            return None

    for batch in batches:
        start, contents, buffered_bytes = 0, [], 0
        for end, file in enumerate(batch.select(["root", "path"]).to_pylist(), start=1):
            contents.append(read_file(**file))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BATCH_BYTES or end == batch.num_rows:
                rows = batch.slice(start, end - start).drop_columns("root")
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                start, contents, buffered_bytes = end, [], 0


def with_content(files: DataFrame) -> DataFrame:
    """Read each listed file's bytes into ``content``, unless that column already exists.

    Call this after filters and joins, so only the required files are read and their content is not
    shuffled. Missing files and permission errors produce null content. Other storage errors fail
    the task, which Spark then retries.
    """
    if "content" in files.columns:
        return files
    schema = StructType(
        [*files.drop("root").schema, StructField("content", BinaryType())]
    )
    return files.mapInArrow(_read_files, schema)


def scan_texts(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a folder's top-level ``*.txt`` files, as a stream if ``bytes_per_batch`` is set.

    Each file becomes one document, whose ``source_file`` is the ``document_name`` of its URL. Empty
    and hidden files are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    reader = spark.read
    if bytes_per_batch:
        reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(folder, "binaryFile", schema, pathGlobFilter="*.txt").select(
        document_name(col("_metadata.file_path")).alias("source_file"),
        source_of(col("path")).alias("source"),
        "modificationtime",
        make_valid_utf8(col("content").cast("string")).alias("text"),
    )


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, base = open_root(root)
    ensure_dir = cache(system.create_dir)
    staging_dir = f"{base}/_staging-{uuid.uuid4().hex}"

    def write(text_path: str, text: str, should_write: bool) -> str | None:
        if not should_write:
            return None
        if ".." in text_path.split("/"):
            return "the path leaves the target folder"
        target_path = f"{base}/{text_path}"
        temp_path = f"{staging_dir}/draft"
        try:
            ensure_dir(posixpath.dirname(target_path))
            with system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.encode())
            system.move(temp_path, target_path)
        except (OSError, pa.ArrowInvalid) as error:
            return str(error)
        return None

    ensure_dir(staging_dir)
    try:
        for batch in batches:
            rows = zip(batch["text_path"], batch["text"], batch["written"])
            errors = pa.array(
                [write(*(cell.as_py() for cell in row)) for row in rows], pa.string()
            )
            yield batch.append_column("write_error", errors)
    finally:
        system.delete_dir(staging_dir)


def write_texts(documents: DataFrame, root: str) -> DataFrame:
    """Write ``text`` to ``root/text_path`` where ``written`` is true, and add ``write_error``.

    Writes are lazy and run when the result is evaluated. Each task writes a temporary file to its
    own hidden staging directory and then moves it into place, so an interrupted or retried task
    leaves no partial output.
    """
    schema = StructType([*documents.schema, StructField("write_error", StringType())])
    return documents.mapInArrow(partial(_write_files, _absolute_root(root)), schema)
