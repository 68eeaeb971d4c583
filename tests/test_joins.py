"""Keyword joins: the exact equi-join used beyond the broadcast bound agrees with the broadcast join."""

import os
from collections import Counter

import pytest

from formweave.operators import joins
from formweave.plans import jobs
from formweave.plans.extract import extract_forms, store_docs
from formweave.session import new_run_dir
from formweave.sources.tables import Corpus

from tests.compare import norm
from tests.conftest import data_dir


def _bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_exact_hits_match_python(spark):
    # Made-up label texts and keywords for the test, with blanks, nulls and repeated letters.
    texts = [("a", "Название мероприятия: Форум", "x"), ("b", "ааа", None), ("c", None, "Организатор"), ("d", "", "")]
    df = spark.createDataFrame(texts, "k string, t1 string, t2 string")
    keywords = ["Название", "мероприятия", "а", "аа", "", "Организатор", "очень длинное ключевое слово"]
    rules = spark.createDataFrame([(i, w) for i, w in enumerate(keywords)], "rank int, keyword string")
    for prefix in (False, True):
        want = Counter()
        for k, t1, t2 in texts:
            for i, w in enumerate(keywords):
                hit = any(t is not None and (t.startswith(w) if prefix else w in t) for t in (t1, t2))
                if hit:
                    want[(k, t1, t2, i, w)] += 1
        exact = joins.exact_keyword_hits(df, ["t1", "t2"], rules, prefix).select("k", "t1", "t2", "rank", "keyword")
        broadcast = joins.keyword_hits(df, ["t1", "t2"], rules, prefix).select("k", "t1", "t2", "rank", "keyword")
        assert _bag(exact) == want == _bag(broadcast)


MATCHING = ["match_labels", "match_labels_by_section", "tag_lines_by_prefix", "tag_lines_by_phrase", "extract_pdf_text"]


@pytest.mark.parametrize("name", MATCHING)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_large_keyword_tables_give_the_same_rows(spark, monkeypatch, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(jobs, f"{name}_job")
    broadcast = _bag(job(spark, path))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYWORDS", 0)
    assert _bag(job(spark, path)) == broadcast


def test_record_table_is_the_same_beyond_the_broadcast_bound(spark, rules, monkeypatch):
    c = Corpus(spark, data_dir())
    docs = store_docs(c.files, c.pages, new_run_dir(spark, "test_joins"))
    broadcast = _bag(extract_forms(docs, rules))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYWORDS", 0)
    assert _bag(extract_forms(docs, rules)) == broadcast
