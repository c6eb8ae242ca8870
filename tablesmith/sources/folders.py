"""Read folders of uploaded files into a DataFrame of file names and binary content.

Spark's ``binaryFile`` source lists files on a single machine and silently skips empty files and names that start with
``_``. This module lists and reads in executor tasks and takes every name literally. No file system can parallelize the
listing of a single folder, so read very large folders from a manifest instead, such as an object store inventory.
"""

import errno
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tablesmith.operators.ordered import number_rows
from tablesmith.sources.filesystem import Location
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.scratch import materialize

FILES_PER_TASK = 20_000
BYTES_PER_BATCH = 32 * 2**20


def read_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` with ``list_folders`` and read them with ``read_listed_files``."""
    return read_listed_files(list_folders(spark, root), root)


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the files in ``root`` and its direct subfolders as ``(folder, file_name)`` rows.

    ``folder`` is empty for top-level files. Each folder is listed by a single task, which holds the listing in memory
    unless the file system is local.
    """
    uri = Location(spark, root).uri
    parallelism = spark.sparkContext.defaultParallelism

    def list_entries(folders_df: DataFrame) -> DataFrame:
        return folders_df.mapInArrow(
            partial(_list_folder_batches, uri),
            "folder string, file_name string, is_folder boolean",
        )

    root_entries = materialize(
        list_entries(create_literal_df(spark, [("",)], "folder string"))
    )
    subfolder_entries = list_entries(
        root_entries.filter("is_folder")
        .select("file_name")
        .repartition(parallelism, "file_name")
    )
    return (
        root_entries.union(subfolder_entries).filter("NOT is_folder").drop("is_folder")
    )


def read_listed_files(
    listing: DataFrame, root: str, allow_missing: bool = False
) -> DataFrame:
    """Read the files under ``root`` given by a ``(folder, file_name)`` listing, skipping dotfiles.

    Returns ``file_id`` (sequential by folder and file name), ``folder``, ``file_name``, ``modified_at`` and
    ``content``. No folder is listed, and each folder's files are distributed across all tasks. Duplicate entries are
    read once. A missing file, a null path or a path outside ``root`` fails the job; with ``allow_missing`` it gets
    a null timestamp and content instead.
    """
    spark = listing.sparkSession
    path_cols = ["folder", "file_name"]
    visible_df = (
        listing.select(*path_cols)
        .filter("startswith(file_name, '.') IS NOT TRUE")
        .distinct()
    )
    files_df = number_rows(visible_df, path_cols, "file_id")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files_df.count() // FILES_PER_TASK
    )
    return (
        files_df.select("file_id", *path_cols)
        .repartition(num_partitions, "file_id")
        .mapInArrow(
            partial(_read_file_batches, Location(spark, root).uri, allow_missing),
            "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary",
        )
    )


def build_inventory(files_df: DataFrame) -> DataFrame:
    """Return each file's path, size and SHA-256 digest, for comparing copies of a folder."""
    metadata_exprs = (
        "bigint(octet_length(content)) AS size",
        "sha2(content, 256) AS digest",
    )
    return files_df.selectExpr("folder", "file_name", *metadata_exprs)


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, for use inside tasks."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _entries(filesystem: fs.FileSystem, path: str) -> Iterator[tuple[str, bool]]:
    if isinstance(filesystem, fs.LocalFileSystem):
        # Unlike Arrow's listing, os.scandir streams its entries.
        with os.scandir(path) as entries:
            yield from (
                (entry.name, entry.is_dir())
                for entry in entries
                if entry.is_dir() or entry.is_file()
            )
    else:
        yield from (
            (info.base_name, not info.is_file)
            for info in filesystem.get_file_info(fs.FileSelector(path))
        )


def _list_folder_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_file_system(uri)
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            for entries in batched(
                _entries(filesystem, os.path.join(root, folder)), 10_000
            ):
                names, is_folder = zip(*entries)
                yield pa.record_batch(
                    {
                        "folder": [folder] * len(names),
                        "name": names,
                        "is_folder": is_folder,
                    }
                )


def _find_file(
    filesystem: fs.FileSystem, root: str, folder: str | None, name: str | None
) -> fs.FileInfo | None:
    """Return the file's metadata, or None if it does not exist or its path is invalid or outside ``root``."""
    if (
        folder is None
        or name is None
        or "/" in name
        or "\0" in folder + name
        or ".." in folder.split("/")
    ):
        return None
    try:
        info = filesystem.get_file_info(os.path.join(root, folder.lstrip("/"), name))
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return None
        raise
    return info if info.is_file else None


def _read_file_batches(
    uri: str, allow_missing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_file_system(uri)

    def read_file(
        folder: str | None, name: str | None
    ) -> tuple[int | None, bytes | None]:
        if (info := _find_file(filesystem, root, folder, name)) is not None:
            with filesystem.open_input_file(info.path) as stream:
                return info.mtime_ns // 1_000, stream.read()
        if allow_missing:
            return None, None
        raise FileNotFoundError(f"no file {name!r} in the folder {folder!r} of {uri}")

    for batch in batches:
        mtimes, contents, buffered_bytes = [], [], 0
        for num_read, row in enumerate(batch.to_pylist(), start=1):
            mtime, content = read_file(row["folder"], row["file_name"])
            mtimes.append(mtime)
            contents.append(content)
            buffered_bytes += len(content or b"")
            if buffered_bytes >= BYTES_PER_BATCH or num_read == len(batch):
                chunk = batch[num_read - len(contents) : num_read]
                chunk_with_mtime = chunk.append_column(
                    "modified_at", pa.array(mtimes, pa.timestamp("us"))
                )
                yield chunk_with_mtime.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                mtimes, contents, buffered_bytes = [], [], 0
