"""Deliveries, their versions and copies against plain Python over the same tables."""

import os
import unicodedata
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from formweave.plans.extract import Rules
from formweave.schema import FIELDS
from formweave.session import new_run_dir
from formweave.sources.docx import docx_tables
from formweave.streaming import deliveries as SD
from tests.docx_builder import docx_bytes

STATE = ["doc_type", *FIELDS]


def cell(text, span=1, merge=None):
    return text, span, merge


def merged_docx(monkeypatch, rows, before=()):
    """A package with one table whose cells span columns and rows; texts are made up."""
    xml = ""
    for i, row in enumerate(rows):
        xml += "<w:tr>" + (f'<w:trPr><w:gridBefore w:val="{before[i]}"/></w:trPr>' if before else "")
        for text, span, merge in row:
            properties = f'<w:gridSpan w:val="{span}"/>' if span > 1 else ""
            properties += {None: "", "restart": '<w:vMerge w:val="restart"/>', "continue": "<w:vMerge/>"}[merge]
            xml += f"<w:tc><w:tcPr>{properties}</w:tcPr><w:p><w:r><w:t>{text}</w:t></w:r></w:p></w:tc>"
        xml += "</w:tr>"
    from tests import docx_builder

    whole = docx_builder.document_xml([]).replace("<w:body>", f"<w:body><w:tbl>{xml}</w:tbl>")
    monkeypatch.setattr(docx_builder, "document_xml", lambda *_: whole)
    return docx_bytes([])


def test_merged_cells_fill_their_columns(monkeypatch):
    rows = [
        [cell("a", 2), cell("b", 1, "restart"), cell("c")],
        [cell("d"), cell("e"), cell("lost", 1, "continue"), cell("f")],
        [cell("g", 2, "restart"), cell("lost", 1, "continue")],
        [cell("lost", 2, "continue"), cell("h", 1, "restart"), cell("i", 1, "continue")],
    ]
    content = merged_docx(monkeypatch, rows)
    want = [["a", "a", "b", "c"], ["d", "e", "b", "f"], ["g", "g", "b"], ["g", "g", "h", "i"]]
    assert docx_tables(content, by_column=True) == [want]
    assert docx_tables(content)[0][1] == ["d", "e", "lost", "f"]


def test_skipped_columns_add_nothing_but_place_merges(monkeypatch):
    rows = [[cell("a"), cell("b", 1, "restart")], [cell("", 1, "continue")], [cell("", 1, "continue")]]
    assert docx_tables(merged_docx(monkeypatch, rows, before=(0, 1, 1)), by_column=True) == [[["a", "b"], ["b"], ["b"]]]


def test_tables_without_merges_are_read_as_stored():
    content = docx_bytes([[["a", "b\nc"], ["d"]], [[""]]])
    assert docx_tables(content, by_column=True) == docx_tables(content)


def deliveries(folder):
    """Each delivery of a document once, with its tables, as plain documents by number."""
    rows = {r["delivery_id"]: r for r in pq.read_table(f"{folder}/file_deliveries.parquet").to_pylist()}
    docs = {}
    for number, r in rows.items():
        name = r["path"].split("/")[-1]
        if name.endswith(".docx"):
            doc = dict(format="docx", tables=None, error=None)
            try:
                doc["tables"] = docx_tables(r["content"], by_column=True)
            except Exception as e:
                doc["error"] = str(e) or "error"
        elif name.endswith(".pdf"):
            doc = dict(format="pdf", text=r["text"], tables=r["tables"], n_pages=max(r["n_pages"] or 0, 0), error=r["error"])
        else:
            continue
        docs[number] = dict(doc, path=number, file_name=name)
    return rows, docs


def test_a_failed_delivery_hands_the_name_to_another_path(spark):
    location = new_run_dir(spark, "test_log")
    at = "timestamp'2025-01-0{}'"
    rows = [("b/x.pdf", 1, 2, "pdf_text"), ("a/x.pdf", 2, 1, "pdf_text"), ("b/x.pdf", 3, 3, "error"), ("b/x.pdf", 4, 1, "pdf_text")]
    for path, number, day, kind in rows:
        fields = [f"'{number}' {f}" for f in FIELDS]
        row = spark.range(1).selectExpr(f"{at.format(day)} delivered_at", "'x.pdf' file_name", f"'{path}' path", f"{number}L delivery_id", f"'{kind}' doc_type", *fields)
        row.write.parquet(f"{location}/{number}")
        found = [(r.path, r.delivery_id) for r in SD.read_records(spark, location).collect()]
        assert found == [("b/x.pdf", 1) if number < 3 else ("a/x.pdf", 2)]


def test_equivalent_characters_join_and_case_does_not(spark):
    from pyspark.sql import functions as F

    from formweave.plans.history import distinct_requests

    names = ["й  a", "й a ", "Й a", " ", ""]
    rows = [(f"{i}/f", "f", "new", n, *[""] * 12) for i, n in enumerate(names)]
    found = distinct_requests(spark.createDataFrame(rows, ["path", "file_name", *STATE])).select("path", F.col("copies")).collect()
    assert sorted(map(tuple, found)) == [("1/f", 2), ("2/f", 1), ("3/f", 1), ("4/f", 1)]
