"""The records of files that are delivered again and again: their versions, and copies of one request."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formweave.functions import normalize_whitespace
from formweave.plans.extract import Rules, extract_all, store_routed
from formweave.schema import FIELDS
from formweave.session import ensure_importable
from formweave.sources.deliveries import delivered_docs, delivery_keys, scanned_deliveries

STATE = ["doc_type", *FIELDS]


def delivered_records(scanned: DataFrame, rules: Rules, location: str) -> DataFrame:
    """``delivery_id, file_name, doc_type`` and the 13 fields of every delivery, failed ones with empty fields.

    The decoded documents are stored at ``location``, so that decoding runs once.
    """
    records = extract_all(store_routed(delivered_docs(scanned), location), rules)
    return records.select(F.col("path").cast("long").alias("delivery_id"), "file_name", *STATE)


def request_history(deliveries: DataFrame, rules: Rules, location: str) -> DataFrame:
    """Every version of every path's record, with the time it was valid and what it changed.

    Deliveries of a path are ordered by time, then number. Neighbours with equal layout and fields form
    one version, and a state that returns later is a new one. Values are compared exactly.
    """
    records = delivered_records(scanned_deliveries(deliveries), rules, location)
    states = delivery_keys(deliveries).join(records, "delivery_id")
    in_order = Window.partitionBy("path").orderBy("delivered_at", "delivery_id")
    # Only the first delivery of a version differs from the one before it.
    before = F.lag(F.struct(*STATE)).over(in_order)
    rows = states.withColumn("before", before).withColumn("place", F.row_number().over(in_order))
    rows = rows.withColumn("of", F.count("*").over(Window.partitionBy("path")))
    firsts = rows.filter(F.col("before").isNull() | (F.col("before") != F.struct(*STATE)))
    differs = [F.when(F.col(f"before.{c}") != F.col(c), F.lit(c)) for c in sorted(STATE)]
    following = Window.partitionBy("path").orderBy("place")
    versions = firsts.withColumns(
        {
            "version": F.row_number().over(following),
            "valid_from": F.col("delivered_at"),
            "valid_to": F.lead("delivered_at").over(following),
            "deliveries": (F.coalesce(F.lead("place").over(following), F.col("of") + 1) - F.col("place")).cast("long"),
            "changed_fields": F.array_compact(F.array(*differs)),
        }
    )
    return versions.select("path", "version", "valid_from", "valid_to", "deliveries", "changed_fields", *STATE)


@F.arrow_udf(StringType())
def _composed(texts: pa.Array) -> pa.Array:
    """Texts in composed form, which is the same for all canonically equivalent ones."""
    return pc.utf8_normalize(texts, form="NFC")


def request_key(fields: list[str] = FIELDS) -> Column:
    """A text that is equal for copies of one request: cleaned white space, equivalent characters alike."""
    # No cleaned text has a line break, so joined ones differ if any of them does.
    return _composed(F.concat_ws("\n", *[normalize_whitespace(F.col(f)) for f in fields]))


def distinct_requests(records: DataFrame) -> DataFrame:
    """One row per request: the copy with the greatest path, and how many copies and file names there are.

    Records are copies if all 13 fields are equal once cleaned; case counts. Those without an event
    name are never joined.
    """
    ensure_importable(records.sparkSession)
    named = normalize_whitespace(F.col("event_name")) != ""
    keyed = records.select("path", "file_name", *STATE, request_key().alias("request"), F.when(~named, F.col("path")).alias("alone"))
    # Grouped by name first, so that the copies of a common request are combined before they meet.
    kept = F.struct("path", "file_name", *STATE)
    names = keyed.groupBy("request", "alone", "file_name").agg(F.max_by(kept, "path").alias("kept"), F.count("*").alias("copies"))
    found = names.groupBy("request", "alone").agg(
        F.max_by("kept", "kept.path").alias("kept"), F.sum("copies").alias("copies"), F.count("*").alias("file_names")
    )
    return found.select("kept.*", "copies", "file_names")
