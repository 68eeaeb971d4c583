"""Stages of the corpus pipeline on rows with missing labels and with missing or repeated identifiers."""

import os
import random

import pytest

import corpus_pipeline as P

# Made-up texts: words of random letters, long enough to be compared by shingles.
RNG = random.Random(3)
A, B, C, ITEM = (" ".join("".join(RNG.choices("abcdefghij", k=6)) for _ in range(n)) for n in (60, 60, 60, 30))
SCHEMA = "doc_id long, text string, lang string, source string"


def table(spark, *rows):
    return spark.createDataFrame([(i, t, None, "s") for i, t in rows], SCHEMA).repartition(3)


def texts(df):
    return sorted(r.text for r in df.collect())


def test_unlabelled_documents_are_kept(spark):
    docs = table(spark, (1, A), (2, "12 !"), (3, None), (4, ""), (None, B))
    assert texts(P.keep_known_languages(spark, docs, "")) == sorted([A, B])


@pytest.mark.parametrize("ids", [(1, 1, 2, 3), (None, None, None, 4), (1, None, None, None)])
def test_one_of_similar_rows_stays_whatever_their_identifiers(spark, ids):
    docs = table(spark, *zip(ids, (A, A, B, C)))
    assert texts(P.drop_similar(spark, docs, "")) == sorted([A, B, C])


def test_benchmark_copies_go_and_rows_of_the_same_identifier_stay(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, (1, A), (1, f"{B} {ITEM}"), (None, f"{C} {ITEM}"), (None, C))
    assert texts(P.drop_benchmark_copies(spark, docs, str(tmp_path))) == sorted([A, C])


def test_mix_takes_rows_without_identifiers(spark):
    mixed = P.mix(spark, table(spark, (None, A), (None, B), (7, C), (7, A)), "")
    assert set(texts(mixed)) == {A, B, C} and 5 <= mixed.count() <= 7
    assert mixed.columns == ["doc_id", "text", "lang", "source", P.ROW]


EXTRA = ["body", "score", "copy", "copies", "lang_pred", "slot", "document", "n.n"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_all_stages_carry_other_columns_along(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [A, A, B, f"{C} {ITEM}", None, "", "12 !", *(f"{C} {i} {A[i:]}" for i in range(0, 200, 40))]
    rows = [(i, t, "xx" if i % 2 else None, "st"[i % 2], *[f"{c} {i}" for c in EXTRA]) for i, t in enumerate(texts)]
    schema = f"{SCHEMA}, " + ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in P.STAGES[:-1]:
        before, docs = docs, P.tables.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == [*(c for c in before.columns if c != P.ROW), P.ROW], name
        for row in docs.collect():
            assert tuple(row)[:-1] == rows[row.doc_id], name
    kept = [r.doc_id for r in docs.orderBy(P.ROW).collect()]
    assert 3 not in kept and not {0, 1} <= set(kept)
    tokens = P.write_tokens(spark, docs, str(tmp_path)).orderBy("start").collect()
    assert sorted(t.doc_id for t in tokens) == sorted(kept)
    places = {}
    for row in docs.collect():
        places.setdefault(row.doc_id, []).append(row[P.ROW])
    order = [places[t.doc_id] for t in tokens]
    assert all(min(a) <= max(b) for a, b in zip(order, order[1:]))
    assert P.run(spark, str(tmp_path)).count() == len(kept)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, (1, A)).limit(0)
    for _, stage in P.STAGES[: -1 if "TOKENIZER_DIR" not in os.environ else None]:
        docs = P.tables.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.isEmpty()
