"""Loading the corpus tables and the rule tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rule tables are configuration; a broadcast copy of one must stay within this many rows.
MAX_RULE_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rules(df: DataFrame, limit: int = MAX_RULE_ROWS) -> DataFrame:
    """Mark a rule table for broadcast after checking its size.

    Rule tables join every row of the corpus, usually on a substring or prefix condition that has
    no shuffle-based plan, so they are sent whole to every executor. The row count is checked
    first; a table above ``limit`` is returned without the hint so the planner can choose a
    shuffle join for equi-joins instead of copying a large table everywhere, and keyword
    matching switches to an exact equi-join (:func:`formweave.operators.joins.keyword_hits`).
    """
    n = df.count()
    if n > limit:
        return df
    return F.broadcast(df.cache())


class Corpus:
    """The tables of one corpus folder: files, decoded pages, stored records and the three rule tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._rules: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def files(self) -> DataFrame:
        return self.table("form_files")

    @property
    def pages(self) -> DataFrame:
        return self.table("form_pages")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("file_deliveries")

    @property
    def record_store(self) -> DataFrame:
        return self.table("record_store")

    def rule(self, name: str) -> DataFrame:
        if name not in self._rules:
            self._rules[name] = rules(self.table(name))
        return self._rules[name]

    @property
    def keyword_rules(self) -> DataFrame:
        return self.rule("keyword_rules")

    @property
    def cell_rules(self) -> DataFrame:
        return self.rule("cell_rules")

    @property
    def item_rules(self) -> DataFrame:
        return self.rule("item_rules")


def stream_source(spark: SparkSession, location: str) -> tuple[str, dict[str, str]]:
    """Folder and reader options that stream the table at ``location``.

    A streaming file source watches a folder. A table stored as a single file is streamed from
    its parent folder, filtered to that file name.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return str(path.getParent().toString()), {"pathGlobFilter": path.getName()}
    return location, {}
