"""List files as DataFrames with ``path``, ``modified_at`` and ``size_bytes`` columns.

A DataFrame of files either carries their bytes in an additional ``content`` column or references
them by path only, as the ones created here do. Tasks open referenced files themselves, so a file's
bytes never have to fit in a single Spark value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corpus_topics.batches import map_columns_in_batches
from corpus_topics.filesystem import SharedPath, open_in_task, resolve_in_task
from corpus_topics.functions.paths import file_extension, file_format, is_hidden
from corpus_topics.runtime import materialize

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# The file stream source stops tracking, and ignores, files much older than the newest one seen.
# Archived files keep their modification times when moved in, so effectively disable that limit.
MAX_FILE_AGE = "100000d"

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
FOLDERS_PER_TASK = 1_000
BYTES_PER_TASK = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 2**17
READ_CHUNK_BYTES = 2**22


def scan_files(spark: SparkSession, glob: str, name_filter: str = "*") -> DataFrame:
    """List all files that match a glob or are under a matching folder, even hidden or empty ones.

    Executors list the tree breadth-first, and the result is repartitioned based on total file size.
    Any path segment of the glob may contain ``*``, ``?``, ``[a-z]`` and ``{a,b}``.

    Args:
        name_filter: A glob pattern for file base names, such as ``*.{txt,pdf}``.
    """
    parts = SharedPath(spark, glob).uri().split("/")
    prefix_len = next(
        (i for i, part in enumerate(parts) if re.search(r"[*?\[{]", part)), len(parts)
    )
    root = SharedPath(spark, "/".join(parts[:prefix_len]) + "/")
    if not root.exists():
        raise FileNotFoundError(f"{root.uri()} does not exist")
    prefix_len -= not root.is_folder()

    n_cores = spark.sparkContext.defaultParallelism
    folders = spark.range(1).select(F.lit("/".join(parts[:prefix_len])).alias("path"))
    patterns = parts[prefix_len:]
    n_folders = 1
    levels = []
    while n_folders:
        n_tasks = max(min(n_folders, n_cores), n_folders // FOLDERS_PER_TASK)
        list_entries = partial(
            _list_folders, patterns=patterns, name_filter=name_filter
        )
        entries = folders.repartition(n_tasks, "path").mapInArrow(
            list_entries, from_arrow_schema(ENTRY_SCHEMA)
        )
        levels.append(materialize(entries))
        folders = levels[-1].where("is_folder").select("path")
        patterns = patterns[1:]
        n_folders = folders.count()

    files = reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")
    n_files, n_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    n_tasks_by_size = (n_bytes + n_files * OPEN_COST_BYTES) // BYTES_PER_TASK
    return files.repartition(
        max(min(n_files, max(n_cores, n_tasks_by_size)), 1), "path"
    )


def read_file_stream(
    spark: SparkSession, glob: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files under a glob, emitting each file once as it arrives.

    Files and folders whose names start with '.' or '_' or end in '._COPYING_' are treated as
    in-progress writes and are picked up only after they are renamed.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": MAX_FILE_AGE,
    }
    new_files = reader.options(**options).load(glob).where(~is_hidden(F.col("path")))
    return new_files.drop("content").toDF("path", "modified_at", "size_bytes")


def build_inventory(files: DataFrame) -> DataFrame:
    """Return the extension, format family, bytes read and SHA-256 digest for each file path.

    Hidden and empty files are excluded. Files that cannot be opened have a null size and digest.
    """
    path = F.col("path")
    extension = file_extension(F.col("path"))
    classified = files.where(~is_hidden(path) & (F.col("size_bytes") > 0)).select(
        path, extension.alias("extension"), file_format(extension).alias("file_format")
    )
    return _with_size_and_digest(classified)


def file_digests(files: DataFrame) -> DataFrame:
    """Return each file's ``path`` and SHA-256 ``digest``, which is null if it is unreadable."""
    if "content" in files.columns:
        return files.select("path", F.sha2("content", 256).alias("digest"))
    return _with_size_and_digest(files.select("path")).drop("size_bytes")


def _with_size_and_digest(files: DataFrame) -> DataFrame:
    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sizes, digests = zip(*map(_size_and_digest, batch["path"].to_pylist()))
            yield batch, [pa.array(sizes, pa.int64()), pa.array(digests, pa.string())]

    return map_columns_in_batches(
        files, [], "size_bytes bigint, digest string", hash_files
    )


def read_file_bytes(path: str) -> bytes | None:
    """Read a file's bytes from within a task, returning None if it cannot be opened."""
    if (file := _try_open(path)) is None:
        return None
    with file:
        return file.read()


def _size_and_digest(path: str) -> tuple[int | None, str | None]:
    if (file := _try_open(path)) is None:
        return None, None
    digest = hashlib.sha256()
    with file:
        while chunk := file.read(READ_CHUNK_BYTES):
            digest.update(chunk)
        return file.tell(), digest.hexdigest()


def _try_open(path: str) -> pa.NativeFile | None:
    """Open a file, returning None if it is missing or permission is denied.

    Any other error indicates a storage failure and propagates so that Spark retries the task.
    """
    try:
        return open_in_task(path)
    except (FileNotFoundError, PermissionError):
        return None


def _list_folders(
    batches: Iterator[pa.RecordBatch], patterns: Sequence[str], name_filter: str
) -> Iterator[pa.RecordBatch]:
    """List entries matching the first pattern, including files only if no more patterns follow."""
    entry_patterns = _expand_braces(patterns[0] if patterns else "*")
    file_patterns = _expand_braces(name_filter)
    for folder in (folder for batch in batches for folder in batch["path"].to_pylist()):
        fs, fs_path = resolve_in_task(f"{folder}/")
        rows = []
        for info in fs.get_file_info(FileSelector(fs_path, allow_not_found=True)):
            name, file_type = _name_and_kind(info)
            is_folder = file_type == FileType.Directory
            is_file = (
                file_type == FileType.File
                and len(patterns) <= 1
                and _matches_any(name, file_patterns)
            )
            if (is_folder or is_file) and _matches_any(name, entry_patterns):
                values = f"{folder}/{name}", info.mtime, info.size, is_folder
                rows.append(dict(zip(ENTRY_SCHEMA.names, values)))
        yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)


def _name_and_kind(info: FileInfo) -> tuple[str, FileType]:
    """Return an entry's base name and file type.

    An entry with a non-UTF-8 name cannot be opened, so it is listed as a file to get it reported.
    """
    try:
        return info.base_name, info.type
    except UnicodeDecodeError as error:
        return error.object.decode(errors="replace"), FileType.File


def _expand_braces(pattern: str) -> list[str]:
    """Expand ``{a,b}`` alternatives in a glob pattern into plain `fnmatch` patterns."""
    if not (match := re.search(r"\{([^{}]*)\}", pattern)):
        return [pattern.replace("[^", "[!")]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return [
        expanded
        for alt in match[1].split(",")
        for expanded in _expand_braces(prefix + alt + suffix)
    ]


def _matches_any(name: str, patterns: Sequence[str]) -> bool:
    return any(fnmatchcase(name, pattern) for pattern in patterns)
