"""Runnable jobs: each takes a session and a folder of corpus tables and returns a DataFrame.

The folder holds the Parquet tables ``form_files``, ``form_pages``, ``record_store``,
``keyword_rules``, ``cell_rules`` and ``item_rules``. Jobs that write output put it in a fresh
folder under the session's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formweave.functions import base_name, combine_equipment, normalize_whitespace, phone_digits, responsible_phone, schedule_tokens
from formweave.functions import strip_whitespace
from formweave.operators import lines as L
from formweave.operators import positional as P
from formweave.operators import reports as R
from formweave.operators import routing as RT
from formweave.operators import tables as T
from formweave.operators.days import venue_calendar
from formweave.operators.labels import unknown_labels
from formweave.operators.records import drop_failed, limit_documents, pivot_records
from formweave.plans import extract as X
from formweave.plans import history as H
from formweave.plans import recover as RC
from formweave.plans import standalone as S
from formweave.plans import store as ST
from formweave.schema import (
    DOC_COLUMNS,
    EQUIPMENT_PARTS,
    FIELDS,
    NEW,
    NUMBERED,
    OLD,
    PDF_TABLE,
    PDF_TEXT,
    RECORD_COLUMNS,
    TABLE_FORM,
    TEXT_FORM,
)
from formweave.session import new_run_dir
from formweave.sources.deliveries import delivered_tables
from formweave.sources.docx import decode_docx, decode_documents, docx_decoder, load_docx_tables
from formweave.sources.pages import first_pages
from formweave.sources.scan import scan_documents
from formweave.sources.sinks import read_json_lines, read_output, write_json, write_table
from formweave.sources.tables import Corpus

RECORD_OUT = ["file_name", "path", "format", "doc_type", *FIELDS]


def _setup(spark: SparkSession, folder: str) -> tuple[Corpus, X.Rules]:
    c = Corpus(spark, folder)
    return c, X.Rules(c.keyword_rules, c.cell_rules, c.item_rules)


def _scanned(c: Corpus) -> DataFrame:
    return scan_documents(c.files)


def _first_pages(c: Corpus) -> DataFrame:
    return first_pages(_scanned(c).select("path", "file_name", "format"), c.pages)


def _routed_pdfs(c: Corpus, compat: bool = False) -> DataFrame:
    return _first_pages(c).withColumn("doc_type", RT.doc_type(compat))


def _routed_docx(c: Corpus) -> DataFrame:
    return decode_docx(_scanned(c)).withColumn("doc_type", RT.doc_type())


def _stored_docs(spark: SparkSession, c: Corpus) -> DataFrame:
    return X.store_docs(c.files, c.pages, new_run_dir(spark, "docs"))


def _saved(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    location = new_run_dir(spark, job)
    write_table(df, location, on_empty="standalone")
    return read_output(spark, location)


# Sources


def scan_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every .docx and .pdf file of the tree with its format."""
    return _scanned(Corpus(spark, folder))


def base_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """The file name of every stored path."""
    files = Corpus(spark, folder).files
    return files.select("path", base_name("path").alias("file_name"))


def load_docx_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded cell grids of every scanned DOCX, stored once and read back."""
    c = Corpus(spark, folder)
    return load_docx_tables(_scanned(c), new_run_dir(spark, "docx_tables")).select(*DOC_COLUMNS)


def decode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The generic decoder run with the DOCX decoder; PDF bytes have no decoder here and become errors."""
    c = Corpus(spark, folder)
    return decode_documents(_scanned(c), {"docx": docx_decoder})


def first_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """First page, page count and decode error of every scanned PDF."""
    return _first_pages(Corpus(spark, folder))


def limit_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """A trial slice: the first 100 DOCX documents by path with at most 3 tables each."""
    c = Corpus(spark, folder)
    files = _scanned(c)
    # Paths alone decide, so only the chosen files are decoded.
    chosen = limit_documents(files.select("path", "format"), 100, "docx").select("path")
    docx = load_docx_tables(files.join(F.broadcast(chosen), "path", "left_semi"), new_run_dir(spark, "docx_tables"))
    return limit_documents(docx, 100, "docx", 3).select("path", "file_name", "tables", "error")


# Routing


def classify_docx_job(spark: SparkSession, folder: str) -> DataFrame:
    """new / old / error for every decoded DOCX."""
    return RT.classify_docx(decode_docx(_scanned(Corpus(spark, folder))))


def detect_numbered_form_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered-item form flag for every PDF first page."""
    return RT.detect_numbered_form(_first_pages(Corpus(spark, folder)))


def validate_table_header_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recognised header flag for every PDF first page."""
    return RT.validate_table_header(_first_pages(Corpus(spark, folder)))


def route_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The layout tag of every scanned document."""
    c = Corpus(spark, folder)
    docs = X.build_docs(c.files, c.pages)
    return RT.route_documents(docs).select("path", "format", "doc_type")


# PDF tables


def _table_pages(c: Corpus) -> DataFrame:
    return _first_pages(c).filter(F.col("tables").isNotNull()).select("path", "tables")


def label_value_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned label, label, value triples of every first-page table row."""
    return T.label_value_rows(_table_pages(Corpus(spark, folder)))


def match_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matching field ranks of every first-page table row."""
    c, rules = _setup(spark, folder)
    return T.match_labels(T.label_value_rows(_table_pages(c)).repartition("path"), rules.keyword_rules)


def fill_from_later_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fields resolved from first-page table rows in table order."""
    c, rules = _setup(spark, folder)
    pairs = T.label_value_rows(_table_pages(c)).repartition("path")
    return T.fill_from_later_tables(T.match_labels(pairs, rules.keyword_rules), rules.keyword_rules)


def match_labels_by_section_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fields read section by section from first-page tables."""
    c, rules = _setup(spark, folder)
    return T.match_labels_by_section(_table_pages(c).repartition("path"), rules.keyword_rules)


# PDF text and numbered items


def _lines(c: Corpus) -> DataFrame:
    return L.split_lines(_first_pages(c).select("path", "text")).repartition("path")


def split_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered, stripped, non-blank lines of every first page."""
    return L.split_lines(_first_pages(Corpus(spark, folder)).select("path", "text"))


def numbered_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-delimited items of every first page."""
    return L.numbered_items(split_lines_job(spark, folder))


def map_item_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose code is a known item code, with their field."""
    c, rules = _setup(spark, folder)
    return L.map_item_codes(L.numbered_items(L.split_lines(_first_pages(c).select("path", "text"))), rules.item_rules)


def tag_lines_by_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines tagged by the keyword that starts them."""
    c, rules = _setup(spark, folder)
    return L.tag_lines_by_prefix(_lines(c), rules.keyword_rules)


def tag_lines_by_phrase_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines tagged by the first keyword of a field found anywhere in them."""
    c, rules = _setup(spark, folder)
    return L.tag_lines_by_phrase(_lines(c), rules.keyword_rules)


def carry_field_forward_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label blocks of every first page."""
    return L.carry_field_forward(tag_lines_by_prefix_job(spark, folder))


def assemble_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The joined value of every label block."""
    return L.assemble_blocks(carry_field_forward_job(spark, folder))


def last_value_wins_job(spark: SparkSession, folder: str) -> DataFrame:
    """The last block's value per document and field."""
    return L.last_value_wins(assemble_blocks_job(spark, folder))


# Positional DOCX


def _cells(c: Corpus, rules: X.Rules, kind: str) -> DataFrame:
    docx = _routed_docx(c)
    return P.extract_cells(docx, rules.cell_rules, kind)


def extract_cells_new_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 cells of every new-form DOCX, absent cells null."""
    c, rules = _setup(spark, folder)
    return _cells(c, rules, NEW)


def extract_cells_old_job(spark: SparkSession, folder: str) -> DataFrame:
    """The field cells of every old-form DOCX, absent cells null."""
    c, rules = _setup(spark, folder)
    return _cells(c, rules, OLD)


def stop_at_first_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positional cells kept before each document's first absent cell."""
    c, rules = _setup(spark, folder)
    docx = _routed_docx(c)
    return P.stop_at_first_missing(P.extract_cells(docx, rules.cell_rules).repartition("path"))


# Field post-processing


def combine_equipment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Combined equipment of old DOCX forms and numbered forms."""
    c, rules = _setup(spark, folder)
    docx = _routed_docx(c)
    kept = P.stop_at_first_missing(P.extract_cells_old(docx, rules.cell_rules).repartition("path"))
    first, second = EQUIPMENT_PARTS
    parts = kept.filter(F.col("field").isin(EQUIPMENT_PARTS)).groupBy("path").agg(
        F.max(F.when(F.col("field") == first, F.col("value"))).alias(first),
        F.max(F.when(F.col("field") == second, F.col("value"))).alias(second),
    )
    old = parts.filter(F.col(first).isNotNull() & F.col(second).isNotNull()).select(
        "path", F.lit(OLD).alias("doc_type"), combine_equipment(first, second).alias("equipment")
    )
    pdfs = _routed_pdfs(c)
    numbered = X.numbered_branch(pdfs, rules.item_rules).filter(F.col("field") == "equipment")
    numbered = numbered.select("path", F.lit(NUMBERED).alias("doc_type"), F.col("value").alias("equipment"))
    return old.unionByName(numbered)


def annotate_record_job(spark: SparkSession, folder: str) -> DataFrame:
    """Responsible person and event format of numbered forms, with their suffixes."""
    c, rules = _setup(spark, folder)
    pdfs = _routed_pdfs(c).filter(F.col("doc_type") == NUMBERED)
    records = pivot_records(pdfs, X.numbered_branch(pdfs, rules.item_rules))
    return records.select("path", "responsible", "event_format")


def normalize_whitespace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-normalised text of every distinct decoded page."""
    pages = Corpus(spark, folder).pages.filter(F.col("page_no").isNotNull())
    distinct = pages.groupBy("path", "page_no").agg(F.max("text").alias("text"))
    return distinct.select("path", "page_no", normalize_whitespace("text").alias("clean"))


def strip_whitespace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored schedules stripped at both ends."""
    store = Corpus(spark, folder).record_store
    return store.select("file_name", strip_whitespace("schedule").alias("schedule_stripped"))


def phone_digits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digits of every stored responsible value."""
    store = Corpus(spark, folder).record_store
    return store.select("file_name", phone_digits("responsible").alias("digits"))


def responsible_phone_job(spark: SparkSession, folder: str) -> DataFrame:
    """Phone taken from the second-to-last token of every stored responsible value."""
    store = Corpus(spark, folder).record_store
    return store.select("file_name", responsible_phone("responsible").alias("responsible_phone"))


def schedule_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored schedule as one word per line."""
    store = Corpus(spark, folder).record_store
    return store.select("file_name", schedule_tokens("schedule").alias("schedule_words"))


# Branch records


def _branch_records(docs: DataFrame, values: DataFrame) -> DataFrame:
    return pivot_records(docs, values).select("path", *FIELDS)


def extract_new_docx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of new-form DOCX documents."""
    c, rules = _setup(spark, folder)
    docs = _routed_docx(c).filter(F.col("doc_type") == NEW)
    return _branch_records(docs, X.positional_branch(docs, rules.cell_rules))


def extract_old_docx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of old-form DOCX documents."""
    c, rules = _setup(spark, folder)
    docs = _routed_docx(c).filter(F.col("doc_type") == OLD)
    return _branch_records(docs, X.positional_branch(docs, rules.cell_rules))


def extract_pdf_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of table-style PDFs."""
    c, rules = _setup(spark, folder)
    docs = _routed_pdfs(c).filter(F.col("doc_type") == PDF_TABLE)
    return _branch_records(docs, X.table_branch(docs, rules.keyword_rules))


def extract_pdf_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of free-text PDFs."""
    c, rules = _setup(spark, folder)
    docs = _routed_pdfs(c).filter(F.col("doc_type") == PDF_TEXT)
    values, _ = X.text_branch(docs, rules.keyword_rules)
    return _branch_records(docs, values)


def extract_numbered_forms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of numbered-item PDFs."""
    c, rules = _setup(spark, folder)
    docs = _routed_pdfs(c).filter(F.col("doc_type") == NUMBERED)
    return _branch_records(docs, X.numbered_branch(docs, rules.item_rules))


def _standalone_pdfs(c: Corpus) -> DataFrame:
    return _first_pages(c).withColumn("doc_type", RT.standalone_type())


def extract_section_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Standalone records of PDFs with tables, read by section."""
    c, rules = _setup(spark, folder)
    docs = _standalone_pdfs(c).filter(F.col("doc_type") == TABLE_FORM)
    return _branch_records(docs, S.section_values(docs, rules.keyword_rules))


def extract_phrase_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Standalone records of PDFs without tables, read by phrase."""
    c, rules = _setup(spark, folder)
    docs = _standalone_pdfs(c).filter(F.col("doc_type") == TEXT_FORM)
    return _branch_records(docs, S.phrase_values(docs, rules.keyword_rules))


# Corpus jobs


def pivot_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """One record per scanned document, every layout included."""
    c, rules = _setup(spark, folder)
    return X.extract_all(_stored_docs(spark, c), rules).select(*RECORD_COLUMNS)


def drop_failed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every document that decoded and has pages, before dedupe by name."""
    c, rules = _setup(spark, folder)
    records = drop_failed(X.extract_all(_stored_docs(spark, c), rules))
    return records.select("path", "file_name", "format", "doc_type", *FIELDS)


def _extract(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    c, rules = _setup(spark, folder)
    return X.extract_forms(_stored_docs(spark, c), rules, compat)


def extract_forms_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated record table of the corpus, written and read back."""
    return _saved(_extract(spark, folder), spark, "records").select(*RECORD_OUT)


def extract_forms_compat_job(spark: SparkSession, folder: str) -> DataFrame:
    """The record table in compatibility mode (legacy behaviour kept), written and read back."""
    return _saved(_extract(spark, folder, compat=True), spark, "records_compat").select(*RECORD_OUT)


def mode_differences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose record differs between default and compatibility extraction."""
    c, rules = _setup(spark, folder)
    docs = _stored_docs(spark, c)
    return R.mode_differences(X.extract_all(docs, rules, False), X.extract_all(docs, rules, True))


def write_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON-lines export of the record table, read back."""
    location = new_run_dir(spark, "json")
    write_json(_extract(spark, folder), location)
    lines = read_json_lines(spark, location)
    if lines is None:
        return spark.createDataFrame([], "file_name string, line string")
    return lines


def write_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored record table written to a new location and read back."""
    return _saved(Corpus(spark, folder).record_store, spark, "table")


def event_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five-field event table, written and read back."""
    return _saved(R.event_view(_extract(spark, folder)), spark, "events")


def column_widths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Display widths of the export sheet's 15 columns."""
    return R.column_widths(R.report_rows(_extract(spark, folder)))


def field_fill_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per layout and field, how often the field is filled."""
    c, rules = _setup(spark, folder)
    return R.field_fill_rates(drop_failed(X.extract_all(_stored_docs(spark, c), rules)))


def routing_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, distinct names and bytes per format and layout tag."""
    c = Corpus(spark, folder)
    routed = RT.route_documents(X.build_docs(c.files, c.pages)).select("path", "format", "file_name", "doc_type")
    sized = routed.join(_scanned(c).select("path", "length"), "path")
    return R.routing_summary(sized)


def name_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """File names shared by several successful documents."""
    c, rules = _setup(spark, folder)
    return R.name_collisions(drop_failed(X.extract_all(_stored_docs(spark, c), rules)))


def requests_by_department_job(spark: SparkSession, folder: str) -> DataFrame:
    """Successful requests per cleaned department."""
    return R.requests_by_department(_extract(spark, folder))


def unmatched_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without a scanned file and scanned PDFs without pages."""
    c = Corpus(spark, folder)
    return R.unmatched_pages(_scanned(c), c.pages)


def late_decodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """PDFs decoded more than a day after their last modification."""
    c = Corpus(spark, folder)
    return R.late_decodes(c.files, _scanned(c), c.pages)


def store_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records whose file name is no longer in the corpus."""
    c = Corpus(spark, folder)
    return R.store_orphans(c.record_store, _scanned(c))


def upsert_record_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored record table after merging this run's records into it."""
    c = Corpus(spark, folder)
    location = new_run_dir(spark, "record_store")
    write_table(c.record_store, location, on_empty="standalone")
    fresh = _extract(spark, folder)
    merged = ST.upsert_record_store(fresh, location)
    return merged.select(*ST.STORE_COLUMNS, "source")


def reextract_changed_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Names whose files changed since they were stored, re-extracted, with what would change."""
    c, rules = _setup(spark, folder)
    store = c.record_store
    files = ST.files_of_names(c.files, ST.changed_names(c.files, store))
    pages = c.pages.join(files.select("path"), "path", "left_semi")
    docs = X.store_docs(files, pages, new_run_dir(spark, "docs"))
    records = X.extract_forms(docs, rules)
    return ST.compare_with_store(records, c.files, store)


def standalone_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """The standalone variant's records (written with a status table), read back."""
    c, rules = _setup(spark, folder)
    docs = _stored_docs(spark, c)
    run = new_run_dir(spark, "standalone")
    write_table(R.processing_status(S.with_standalone_type(docs)), f"{run}/status", on_empty="standalone")
    write_table(S.standalone_extract(docs, rules), f"{run}/records", on_empty="standalone")
    return read_output(spark, f"{run}/records")


def export_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The export sheet of the record table: file name, layout tag and the 13 labelled fields."""
    return R.report_rows(_extract(spark, folder))


def processing_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per scanned document: processed, or the decode error message."""
    c = Corpus(spark, folder)
    return R.processing_status(RT.route_documents(X.build_docs(c.files, c.pages)))


# Deliveries


def docx_cell_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of every delivered DOCX file by grid position, so that merged cells shift nothing."""
    return delivered_tables(Corpus(spark, folder).deliveries)


def request_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every delivered request, with its validity times and what changed."""
    c, rules = _setup(spark, folder)
    return _saved(H.request_history(c.deliveries, rules, new_run_dir(spark, "docs")), spark, "request_history")


def distinct_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every different request once, with the number of its copies and of the names they were sent under."""
    c, rules = _setup(spark, folder)
    records = drop_failed(X.extract_all(_stored_docs(spark, c), rules))
    return _saved(H.distinct_requests(records), spark, "distinct_requests")


def venue_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many requests and departments want the venue on each day."""
    return venue_calendar(distinct_requests_job(spark, folder))


def unknown_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row labels of submitted forms that no keyword recognises, with how often they occur."""
    c = Corpus(spark, folder)
    docx = load_docx_tables(_scanned(c), new_run_dir(spark, "docx_tables"))
    return unknown_labels(docx.unionByName(_first_pages(c)), c.keyword_rules)


def recover_unread_forms_job(spark: SparkSession, folder: str) -> DataFrame:
    """The requests that extraction leaves blank, read another way."""
    c, rules = _setup(spark, folder)
    docs = _stored_docs(spark, c)
    return RC.recover_unread_forms(docs, _scanned(c), rules, new_run_dir(spark, "unread_docs"))
