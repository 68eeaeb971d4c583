"""Properties of the extraction: independent of input layout, safe on ragged grids, one status per file."""

from collections import Counter
from hypothesis import strategies as st
from pyspark.sql import functions as F
from formweave.operators.routing import doc_type
from formweave.plans import extract as X
from formweave.plans import jobs
from formweave.schema import FIELDS
from formweave.sources.scan import scan_documents
from formweave.sources.tables import Corpus

from tests.conftest import data_dir

RECORD = ["file_name", "path", "format", "doc_type", *FIELDS]


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _routed(docs):
    return docs.withColumn("doc_type", doc_type(False)).withColumn("compat_doc_type", doc_type(True))


def test_result_does_not_depend_on_input_partitioning(spark, rules):
    c = Corpus(spark, data_dir())
    plain = X.extract_forms(_routed(X.build_docs(c.files, c.pages)), rules)
    files = c.files.repartition(7, "length").sortWithinPartitions(F.desc("path"))
    pages = c.pages.repartition(3, "page_no").sortWithinPartitions("decoded_at")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = _rows(X.extract_forms(_routed(X.build_docs(files, pages)), rules), RECORD)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert shuffled == _rows(plain, RECORD)


def test_every_scanned_file_has_one_status_row(spark):
    folder = data_dir()
    status = jobs.processing_status_job(spark, folder)
    scanned = scan_documents(Corpus(spark, folder).files)
    assert status.count() == scanned.count() == status.select("path").distinct().count()
    assert status.join(scanned, "path", "left_anti").count() == 0


# Short made-up cell texts: keywords of the form, blanks, whitespace, pipes and item-like codes.
CELL = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "\t", "Название мероприятия", "Организатор", "Формат мероприятия", "9.3", "|5|x|y|", " a "]),
    st.text(max_size=6),
)
GRID = st.lists(st.lists(st.lists(CELL, max_size=5), max_size=6), max_size=5)
