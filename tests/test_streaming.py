"""The streaming jobs give the batch result, across restarts and repeated deliveries."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from formweave.operators.records import drop_failed
from formweave.operators.routing import doc_type
from formweave.plans.extract import build_docs, extract_all, extract_forms
from formweave.schema import FIELDS
from formweave.session import new_run_dir
from formweave.sources.tables import Corpus
from formweave.streaming import files as SF
from formweave.streaming import pages as SP

from tests.conftest import data_dir


def _chunks(folder, n):
    table = pq.read_table(folder)
    step = -(-table.num_rows // n)
    return [table.slice(i * step, step) for i in range(n)]


def _deliver(source, chunk, name):
    pq.write_table(chunk, os.path.join(source, name))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_page_stream_survives_restart_and_duplicates(spark, rules, tmp_path):
    c = Corpus(spark, data_dir())
    source = str(tmp_path / "pages")
    os.makedirs(source)
    chunks = _chunks(os.path.join(c.folder, "form_pages.parquet"), 4)
    run = new_run_dir(spark, "test_stream_pages")
    location, checkpoint = f"{run}/records", f"{run}/checkpoint"
    for i, chunk in enumerate(chunks[:2]):
        _deliver(source, chunk, f"part-{i}.parquet")
    SP.start(spark, source, c.files, rules, location, checkpoint, max_files_per_trigger=1).awaitTermination()
    for i, chunk in enumerate(chunks[2:], start=2):
        _deliver(source, chunk, f"part-{i}.parquet")
    _deliver(source, chunks[0], "again-0.parquet")
    SP.start(spark, source, c.files, rules, location, checkpoint, max_files_per_trigger=2).awaitTermination()
    got = SP.current_records(spark, location)

    docs = build_docs(c.files, c.pages).filter(F.col("format") == "pdf")
    docs = docs.join(c.pages.select("path").distinct(), "path", "left_semi").withColumn("doc_type", doc_type())
    want = extract_all(docs, rules)
    cols = ["path", "file_name", "doc_type", *FIELDS]
    assert _rows(got, cols) == _rows(want, cols)


def test_file_stream_upserts_across_restarts(spark, rules, tmp_path):
    c = Corpus(spark, data_dir())
    source = str(tmp_path / "files")
    os.makedirs(source)
    chunks = _chunks(os.path.join(c.folder, "form_files.parquet"), 3)
    run = new_run_dir(spark, "test_stream_files")
    location, checkpoint = f"{run}/records", f"{run}/checkpoint"
    _deliver(source, chunks[2], "part-2.parquet")
    SF.start(spark, source, c.pages, rules, location, checkpoint, buckets=4).awaitTermination()
    _deliver(source, chunks[0], "part-0.parquet")
    _deliver(source, chunks[1], "part-1.parquet")
    _deliver(source, chunks[2], "again-2.parquet")
    SF.start(spark, source, c.pages, rules, location, checkpoint, max_files_per_trigger=1, buckets=4).awaitTermination()
    got = SF.read_records(spark, location)

    docs = build_docs(c.files, c.pages).withColumn("doc_type", doc_type()).withColumn("compat_doc_type", doc_type(True))
    want = extract_forms(docs, rules)
    cols = ["file_name", "path", *FIELDS]
    assert _rows(got, cols) == _rows(want, cols)
    assert drop_failed(extract_all(docs, rules)).select("file_name").distinct().count() == got.count()


def test_replayed_batches_keep_all_records(spark):
    location = new_run_dir(spark, "test_record_log")
    assert SF.read_records(spark, location).count() == 0

    def records(*paths):
        return spark.createDataFrame([(p[-5:], p, *["x"] * len(FIELDS)) for p in paths], ", ".join(f"{c} string" for c in SF.OUTPUT))

    SF.append(records("b/1.pdf", "a/2.pdf"), location, 0)
    for _ in range(2):  # the second time as after a restart
        SF.append(records("a/1.pdf", "c/2.pdf", "a/3.pdf"), location, 1)
    assert _rows(SF.read_records(spark, location), ["path"]) == [("a/3.pdf",), ("b/1.pdf",), ("c/2.pdf",)]
