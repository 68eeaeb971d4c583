"""Finding the booking-request files of a corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formweave.functions import base_name
from formweave.session import ensure_importable, new_run_dir

# File-name suffixes that are read, and the format each one stands for; matched case-sensitively.
SUFFIX_FORMATS = {".docx": "docx", ".pdf": "pdf"}

FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LISTED_SCHEMA = "path string, is_folder boolean, length long, modified_at timestamp"
LISTED = pa.schema(
    [("path", pa.string()), ("is_folder", pa.bool_()), ("length", pa.int64()), ("modified_at", pa.timestamp("us", "UTC"))]
)


def _format_of(path: F.Column) -> F.Column:
    fmt = None
    for suffix, name in SUFFIX_FORMATS.items():
        fmt = (F.when if fmt is None else fmt.when)(path.endswith(suffix), F.lit(name))
    return fmt


def scan_documents(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the files whose name ends in ``.docx`` or ``.pdf`` (exact case) and tag their format.

    ``files`` holds one row per file with ``path``, ``length`` and ``content``. The suffix test is a
    plain ``endsWith`` on ``path``, so it reaches the Parquet scan as a pushed filter, and the
    ``content`` column is only read when a later step uses it. Columns named in ``keep`` are
    carried along. Hidden, lock and archive names are kept, as a full directory walk would keep
    them.
    """
    path = F.col("path")
    wanted = None
    for suffix in SUFFIX_FORMATS:
        wanted = path.endswith(suffix) if wanted is None else wanted | path.endswith(suffix)
    return files.filter(wanted).select(
        "path",
        base_name(path).alias("file_name"),
        _format_of(path).alias("format"),
        F.col("length").cast("bigint").alias("length"),
        "content",
        *keep,
    )


def _filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``root``, and the folder's path in it."""
    root = re.sub("^s3[an]:", "s3:", root.rstrip("/"))
    # Local folders may come as a plain path or with "file:" and any number of slashes.
    local = re.match("(?:file:/*)?(/.*)|file:/*(.*)", root)
    return (fs.LocalFileSystem(), "/" + (local[1] or local[2]).lstrip("/")) if local else fs.FileSystem.from_uri(root)


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List every file and folder below ``root``: ``path`` relative to it, ``is_folder, length, modified_at``.

    Empty files and names that start with ``_``, ``.`` or ``~`` are listed too, which Spark's own file
    sources leave out. Each level of the tree is one job that lists its folders in parallel and stores what it
    found, so neither the driver nor one task holds the tree. Times are cut to whole seconds, as some file
    systems keep no more. A missing folder has no rows; links to folders above would never end.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _filesystem(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                rows = [
                    {
                        "path": f"{folder}/{info.base_name}".lstrip("/"),
                        "is_folder": info.type == fs.FileType.Directory,
                        "length": info.size or 0,
                        "modified_at": info.mtime and info.mtime.replace(microsecond=0),
                    }
                    for info in found
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=LISTED)

    ensure_importable(spark)
    levels = new_run_dir(spark, "folder_listing")
    folders, depth = spark.createDataFrame([("",)], "path string"), 0
    while True:
        level = f"{levels}/level={depth}"
        folders.mapInArrow(entries, LISTED_SCHEMA).write.parquet(level)
        folders = spark.read.schema(LISTED_SCHEMA).parquet(level).filter("is_folder").select("path")
        if folders.isEmpty():
            return spark.read.schema(LISTED_SCHEMA).parquet(levels).select("path", "is_folder", "length", "modified_at")
        folders, depth = folders.repartition("path"), depth + 1


def folder_files(spark: SparkSession, root: str) -> DataFrame:
    """The request files of a real folder without their content: ``path, file_name, format, length, modified_at``."""
    files = list_folder(spark, root).filter("not is_folder").withColumn("content", F.lit(None).cast("binary"))
    return scan_documents(files, keep=("modified_at",)).drop("content")


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """The request files of a real folder with their content, as :func:`scan_documents` gives them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _filesystem(root)
        for batch in batches:
            # One file at a time, so that a task never holds more than one.
            for i, path in enumerate(batch.column("path").to_pylist()):
                with system.open_input_stream(f"{base}/{path}") as file:
                    content = pa.array([file.read()], pa.binary())
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([*row.columns, content], names=[*row.schema.names, "content"])

    files = folder_files(spark, root).drop("modified_at")
    return files.repartition("path").mapInArrow(read, FILES_SCHEMA)
