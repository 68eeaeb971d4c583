"""Physical plans of the corpus jobs keep the shape that scales."""

import re

import pytest

from formweave.plans import extract as X
from formweave.plans import standalone as S
from formweave.session import new_run_dir
from formweave.sources.tables import Corpus

from tests.conftest import data_dir


def plan_of(df) -> str:
    """The executed plan (after adaptive re-planning), without the initial plan AQE also prints."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def stored(spark):
    c = Corpus(spark, data_dir())
    return X.store_docs(c.files, c.pages, new_run_dir(spark, "test_plans")), X.Rules(c.keyword_rules, c.cell_rules, c.item_rules)


@pytest.mark.parametrize("make", ["default", "compat", "standalone"])
def test_extraction_plan_shape(spark, stored, make):
    docs, rules = stored
    if make == "standalone":
        df = S.standalone_extract(docs, rules)
    else:
        df = X.extract_forms(docs, rules, compat=make == "compat")
    plan = plan_of(df)
    assert "CartesianProduct" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    for window in re.findall(r"Window \[.*", plan):
        assert "windowspecdefinition(path" in window or "windowspecdefinition(doc_type" in window
    for nested in re.findall(r"BroadcastNestedLoopJoin.*", plan):
        assert "BuildRight" in nested


def test_branch_needs_one_exchange(spark, stored):
    docs, rules = stored
    text, _ = X.text_branch(docs, rules.keyword_rules)
    plan = plan_of(text)
    assert plan.count("Exchange hashpartitioning(path") == 1


def test_docs_store_prunes_by_layout(spark, stored):
    docs, _ = stored
    df = docs.filter("doc_type = 'pdf_text'").select("path", "text")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(doc_type" in plan and "pdf_text" in plan
    assert "ReadSchema: struct<path:string,text:string>" in plan


def test_large_keyword_tables_plan_no_nested_loop(spark, stored, monkeypatch):
    from formweave.operators import joins

    docs, rules = stored
    # A keyword table over the bound carries no broadcast hint, so read the plain table.
    keywords = Corpus(spark, data_dir()).table("keyword_rules")
    large = X.Rules(keywords, rules.cell_rules, rules.item_rules)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYWORDS", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [plan_of(X.text_branch(docs, keywords)[0]), plan_of(X.table_branch(docs, keywords))]
        plans.append(plan_of(S.standalone_extract(docs, large)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    for plan in plans:
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_docs_store_prunes_by_compat_layout(spark, stored):
    docs, _ = stored
    df = X.with_mode(docs, compat=True).filter("doc_type = 'pdf_text'").select("path", "text")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(compat_doc_type" in plan and "pdf_text" in plan
