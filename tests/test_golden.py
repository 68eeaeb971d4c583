"""Hand-traced documents run through the whole extraction in both modes and the standalone readers."""

import pytest
from pyspark.sql import functions as F

from formweave.operators import lines as L
from formweave.operators import tables as T
from formweave.operators.routing import doc_type
from formweave.plans.extract import extract_all
from formweave.schema import FIELDS

from tests.cases import CASES, case_path, docs_frame


@pytest.fixture(scope="module")
def docs(spark):
    d = docs_frame(spark, CASES)
    return d.withColumn("doc_type", doc_type(False)).withColumn("compat_doc_type", doc_type(True)).cache()


def _records(df):
    return {r["path"]: r.asDict() for r in df.collect()}


def _check(got: dict, want: dict, keys=("doc_type", *FIELDS)):
    for k in keys:
        if k in want or k in FIELDS:
            assert got[k] == want.get(k, ""), (k, got[k], want.get(k, ""))


@pytest.mark.parametrize("compat", [False, True])
def test_golden_records(spark, docs, rules, compat):
    got = _records(extract_all(docs, rules, compat))
    assert len(got) == len(CASES)
    for case in CASES:
        want = case["compat"] if compat else case.get("default", case["compat"])
        _check(got[case_path(case)], want)


def test_section_reader(spark, docs, rules):
    pages = docs.filter(F.col("format") == "pdf").select("path", "tables")
    got = {}
    for r in T.match_labels_by_section(pages, rules.keyword_rules).collect():
        got.setdefault(r["path"], {})[r["field"]] = r["value"]
    for case in CASES:
        if "by_section" in case:
            assert got.get(case_path(case), {}) == case["by_section"], case["id"]


def test_phrase_reader(spark, docs, rules):
    pages = docs.filter(F.col("format") == "pdf").select("path", "text")
    tagged = L.tag_lines_by_phrase(L.split_lines(pages), rules.keyword_rules)
    values = L.last_value_wins(L.assemble_blocks(L.carry_field_forward(tagged)))
    got = {}
    for r in values.collect():
        got.setdefault(r["path"], {})[r["field"]] = r["value"]
    for case in CASES:
        if "by_phrase" in case:
            assert got.get(case_path(case), {}) == case["by_phrase"], case["id"]


def test_partition_count_does_not_change_results(spark, docs, rules):
    a = sorted(tuple(r) for r in extract_all(docs, rules).collect())
    b = sorted(tuple(r) for r in extract_all(docs.repartition(7), rules).collect())
    assert a == b
