"""Writing record tables, reports and JSON-lines exports.

A table is written in full beside its location. Then the earlier table's folder is moved away and the
new one takes its place: two moves, however many files there are. If a job dies between them,
:func:`read_output` reads the new table where it was written, and the next write moves it into place.
Earlier tables stay in hidden folders beside the location and are never deleted; retention is up to its owner.
"""

from __future__ import annotations

import datetime
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.schema import FIELD_LABELS, FIELDS

# CSV marker for null, so that null and "" stay distinct through a round trip.
CSV_NULL = "\\N"

# With no rows, "main" leaves no output and "standalone" leaves a table with the schema only.
EMPTY_POLICIES = ("main", "standalone")


def _hadoop(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _exists(spark: SparkSession, location: str) -> bool:
    fs, path = _hadoop(spark, location)
    return fs.exists(path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _hadoop(spark, source), _hadoop(spark, target)
    if not fs.rename(source_path, target_path):
        raise IOError(f"could not move {source} to {target}")


def _new_version() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _beside(location: str, kind: str, version: str) -> str:
    """A hidden folder next to ``location``: the ``new`` table of a version, or the ``old`` one that it replaced."""
    parent, name = location.rsplit("/", 1)
    return f"{parent}/_{name}.{kind}-{version}"


def _current(spark: SparkSession, location: str) -> str | None:
    """The folder of the current table; not ``location`` itself if a job died between its two moves."""
    if _exists(spark, location):
        return location
    fs, parent = _hadoop(spark, location.rsplit("/", 1)[0])
    start = _beside(location, "old", "").rsplit("/", 1)[1]
    names = [s.getPath().getName() for s in fs.listStatus(parent)] if fs.exists(parent) else []
    replaced = [name.removeprefix(start) for name in names if name.startswith(start)]
    # A table that was replaced by nothing has no new one beside it.
    staged = _beside(location, "new", max(replaced)) if replaced else None
    return staged if staged and _exists(spark, staged) else None


def _replace(spark: SparkSession, location: str, version: str, empty: bool) -> str | None:
    """Let the new table of ``version``, or nothing, take the place of the table at ``location``."""
    current = _current(spark, location)
    if current not in (None, location):
        _move(spark, current, location)
    if current:
        _move(spark, location, _beside(location, "old", _new_version() if empty else version))
    if empty:
        return None
    _move(spark, _beside(location, "new", version), location)
    return location


def _marked(df: DataFrame) -> DataFrame:
    """Double a leading backslash of text columns, so that no text looks like the CSV marker for null."""
    texts = [name for name, kind in df.dtypes if kind == "string"]
    return df.withColumns({n: F.when(F.col(n).startswith("\\"), F.concat(F.lit("\\"), n)).otherwise(F.col(n)) for n in texts})


def _unmarked(df: DataFrame) -> DataFrame:
    texts = [name for name, kind in df.dtypes if kind == "string"]
    return df.withColumns({n: F.when(F.col(n).startswith("\\\\"), F.substr(n, F.lit(2))).otherwise(F.col(n)) for n in texts})


def write_table(df: DataFrame, location: str, format: str = "parquet", on_empty: str = "main") -> str | None:
    """Replace the table stored at ``location`` with ``df``; returns the location.

    Parquet is lossless for every column type used here (``""`` and null stay distinct and
    leading spaces survive). CSV is offered for hand-off; every value is quoted, so surrounding
    spaces and newlines survive. Null is written as ``\\N`` and a leading backslash is doubled, which
    :func:`read_output` reverses. With no rows, ``on_empty="main"`` leaves no table and
    ``on_empty="standalone"`` leaves a schema-only table.
    """
    if on_empty not in EMPTY_POLICIES:
        raise ValueError(f"on_empty must be one of {EMPTY_POLICIES}")
    spark, location = df.sparkSession, location.rstrip("/")
    version = _new_version()
    target = _beside(location, "new", version)
    writer = (_marked(df) if format == "csv" else df).write.mode("errorifexists")
    if format == "parquet":
        writer.parquet(target)
    elif format == "csv":
        (
            writer.option("header", "true")
            .option("quoteAll", "true")
            .option("escape", '"')
            .option("nullValue", CSV_NULL)
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(target)
        )
    elif format == "json":
        writer.json(target)
    else:
        raise ValueError(f"unsupported format {format}")
    empty = on_empty == "main" and _read(spark, target, format).isEmpty()
    return _replace(spark, location, version, empty)


def read_output(spark: SparkSession, location: str, format: str = "parquet", schema=None) -> DataFrame | None:
    """Read the current table at ``location``; None when the location holds no output."""
    folder = _current(spark, location.rstrip("/"))
    if folder is None:
        return None
    table = _read(spark, folder, format, schema)
    return _unmarked(table) if format == "csv" else table


def _read(spark: SparkSession, folder: str, format: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    if format == "csv":
        reader = (
            reader.option("header", "true")
            .option("nullValue", CSV_NULL)
            .option("emptyValue", "")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", "true")
        )
    elif format not in ("parquet", "json", "text"):
        raise ValueError(f"unsupported format {format}")
    return reader.format(format).load(folder)


def json_lines(records: DataFrame) -> DataFrame:
    """One JSON object per record: ``{file_name: {label: value, ...}}`` with the 13 labels in rank order."""
    body = F.struct(*[F.coalesce(F.col(f), F.lit("")).alias(FIELD_LABELS[f]) for f in FIELDS])
    line = F.to_json(F.create_map(F.col("file_name"), body))
    return records.select("file_name", line.alias("line"))


def write_json(records: DataFrame, location: str) -> str | None:
    """Write the records as UTF-8 JSON lines, replacing earlier output; nothing is written for no records."""
    lines = json_lines(records)
    spark, location = records.sparkSession, location.rstrip("/")
    version = _new_version()
    target = _beside(location, "new", version)
    lines.select("line").write.mode("errorifexists").option("compression", "none").text(target)
    return _replace(spark, location, version, _read(spark, target, "text").isEmpty())


def read_json_lines(spark: SparkSession, location: str) -> DataFrame | None:
    """Read a JSON-lines export back as ``file_name, line`` rows."""
    text = read_output(spark, location, "text")
    if text is None:
        return None
    key = F.get(F.json_object_keys("value"), 0)
    return text.select(key.alias("file_name"), F.col("value").alias("line"))


def dumps_record(file_name: str, record: dict) -> str:
    """The JSON line of one record, as :func:`json_lines` writes it; used to check exports."""
    return json.dumps({file_name: {FIELD_LABELS[f]: record.get(f, "") for f in FIELDS}}, ensure_ascii=False, separators=(",", ":"))
