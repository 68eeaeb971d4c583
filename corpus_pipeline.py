"""From raw documents to training tokens: five stages, each written as Parquet before the next begins.

Documents have the columns ``doc_id, text, source`` and, to learn languages from, ``lang``; each may be
null anywhere. Any others, whatever their names, are carried along untouched. An empty table passes all
stages without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm import decontaminate, language_id, mixing, similar_documents, tables, token_files
from formweave.session import ensure_importable

#: Tells rows apart where identifiers are missing or repeated. The first stage adds it; after the mix it
#: gives the order of the documents, which the token output follows.
ROW = "pipeline_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored row number; documents that have one keep it."""
    if ROW in docs.columns:
        return docs
    return tables.stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def whole(docs: DataFrame) -> F.Column:
    """All columns of ``docs`` but the row number in one, where their names clash with no other."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != ROW]).alias("document")


def chosen(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` with or without the row numbers in the only column of ``rows``."""
    return docs.join(rows.toDF(f"{ROW}_chosen"), F.col(ROW) == F.col(f"{ROW}_chosen"), how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts, those without letters, and no others.

    If no document has a language to learn from, those with letters stay.
    """
    ensure_importable(spark)
    model = language_id.fit(docs)
    row = F.monotonically_increasing_id().alias(ROW)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(whole(docs)).select("document.*", row)
    found = language_id.identify(docs.select(whole(docs), "text"), model)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select("document.*", row)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest identifier, of each class of similar ones.

    Documents without words are like no other and stay.
    """
    docs = numbered(docs)
    classes = similar_documents.similar_documents(docs, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")
    kept = classes.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first)
    return chosen(docs, kept.select(f"first.{ROW}"), "left_semi")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items; null and empty texts contain none."""
    docs = numbered(docs)
    found = decontaminate.find_items(docs, tables.read(spark, sf_dir, "benchmark"), id_col=ROW)
    return chosen(docs, found.select("doc_id").distinct(), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares of words.

    Rows are numbered by the slots of the mix. Documents without words are left out, and those without
    a source form one of their own.
    """
    docs = numbered(docs)
    copies = mixing.mix_sources(docs, weights=[5, 2, 1], share=1.5, row_col=ROW).copies()
    mixed = docs.select(ROW, whole(docs)).join(copies.withColumnRenamed("row_no", ROW), ROW)
    return mixed.select("document.*", F.col("slot").alias(ROW))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token ids in its order; returns what the files hold of each document.

    Null texts count as empty.
    """
    return token_files.written_tokens(docs, order_col=ROW if ROW in docs.columns else None)


STAGES = [
    ("language identification", keep_known_languages),
    ("similar documents", drop_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
