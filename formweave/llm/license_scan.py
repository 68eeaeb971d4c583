"""Licence scan by looking up canonical digests of entire texts.

A text is a whole document or one of its lines. Case, punctuation, copyright lines and equivalent
spellings are normalised away, so every rendering of a licence has one digest, and a hash join with
the known digests finds it. Nothing is matched by fragment. All work is in built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.llm.known_licenses import KNOWN
from formweave.llm.tables import read

#: Spellings that licence texts use for the same thing.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noncommercial": "non commercial",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "v2 0": "version 2 0",
    "v3": "version 3",
}
#: What follows the word in a line that states who holds the copyright: a sign, a year or a blank to fill in, or a name.
_HOLDER = (
    r"(?:©|\([cC]\)|[0-9]{4}|[<\[{]|(?<=Copyright[ ])(?:by )?"
    r"(?!Holder|Owner|Licen[cs]|Notice|Law|Act\b|Right|Protection|Treat|Statement|Disclaimer|Interest)\p{Lu})"
)
#: A line that only states who holds the copyright, or that all rights are reserved. Licences also have
#: sentences with a line that begins with the word, and items (c).
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:(?:©|\([cC]\)\h*+(?:[0-9]{4}|[<\[{])|\(?(?i:copyright)[\h:,]*+" + _HOLDER + r")[^\n]*+"
    r"|(?i:all rights reserved)[^\p{L}\p{N}\n]*+)$"
)


def canonical(text: Column) -> Column:
    """The words of a text, lower-cased and separated by single spaces, in their usual spelling."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]++", " ")
    spelled = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for variant, usual in SPELLINGS.items():
        spelled = F.replace(spelled, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(spelled)


def known_digests(known: DataFrame) -> DataFrame:
    """``digest, license`` for a table of ``license, text``; a text given twice keeps its first name in order."""
    return (
        known.select("license", canonical(F.col("text")).alias("text"))
        .filter("text != ''")
        .groupBy(F.sha2("text", 256).alias("digest"))
        .agg(F.min("license").alias("license"))
    )


def license_scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find documents that are a known licence, or have a line that is a known notice.

    Returns one row per input row: ``doc_id, licenses`` (sorted, distinct; empty if none),
    ``whole_text`` (the licence that the entire document is, else null), ``n_notices`` (matching
    lines) and ``text_digest``. Null and empty texts match nothing and have the digest of an empty
    text. Repeated rows each give a row; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"), F.monotonically_increasing_id().alias("row_no")
    )
    whole = F.struct(F.lit(True).alias("whole"), F.sha2(canonical(F.col("text")), 256).alias("digest"))
    lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(canonical(line), 256).alias("digest")),
    )
    units = rows.select("row_no", "doc_id", F.explode(F.concat(F.array(whole), lines)).alias("unit")).select(
        "row_no", "doc_id", "unit.whole", "unit.digest"
    )
    found = units.join(known_digests(known), "digest", "left")
    # The units of a row are read together, so they are combined to one row before the shuffle.
    return found.groupBy("row_no", "doc_id").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.max(F.when(F.col("whole"), F.col("license"))).alias("whole_text"),
        F.count(F.when(~F.col("whole"), F.col("license"))).alias("n_notices"),
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
    ).drop("row_no")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences of all documents."""
    known = spark.createDataFrame(KNOWN, "license string, text string")
    return license_scan(read(spark, folder, "documents"), known)
