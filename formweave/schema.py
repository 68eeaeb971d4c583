"""Column names, types and fixed values shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# A grid of cell texts: tables -> rows -> cells.
GRID = T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))

# The 13 record fields in rank order.
FIELDS = [
    "event_name",
    "department",
    "event_date",
    "installation_date",
    "order_ref",
    "participants",
    "responsible",
    "event_format",
    "guests",
    "event_level",
    "schedule",
    "equipment",
    "audio_training",
]

# Report labels of the 13 fields, in the same order as FIELDS.
LABELS = [
    "Event name",
    "Department",
    "Date of event",
    "Date of installation",
    "Order",
    "Participants",
    "Responsible",
    "Event format",
    "Guests of honor",
    "Event level",
    "Schedule",
    "Necessary technical equipment",
    "Training on working with audio equipment",
]

FIELD_LABELS = dict(zip(FIELDS, LABELS))

# Text in cell (0, 0, 0) that marks the new DOCX form.
NEW_FORM_MARKER = "Название мероприятия"

# Header phrases that make a PDF's first table a recognised form table.
KNOWN_HEADERS = ["Название мероприятия", "Организатор", "Даты проведения"]

# Organiser recorded for every numbered-item form.
NUMBERED_FORM_DEPARTMENT = "Молодежный коворкинг А11"

# Keyword that the section-table reader leaves out.
SECTION_SKIP_KEYWORDS = ["Подразделение"]

# Helper fields of the rule tables: equipment parts of old DOCX forms and numbered-form extras.
EQUIPMENT_PARTS = ["equipment_1", "equipment_2"]
PHONE_FIELD = "responsible_phone"
EXTRA_FIELD = "extra_requirements"

# Suffixes written by the numbered-form annotation.
PHONE_PREFIX = " (тел.: "
PHONE_SUFFIX = ")"
EXTRA_PREFIX = ". Доп.требования: "
NO_EXTRA = "-"

# Layout tags.
NEW = "new"
OLD = "old"
ERROR = "error"
EMPTY_PDF = "empty_pdf"
NUMBERED = "old_pdf_format"
PDF_TABLE = "pdf_table"
PDF_TEXT = "pdf_text"
TABLE_FORM = "pdf_table_form"
TEXT_FORM = "pdf_text_form"
FAILED_TYPES = [ERROR, EMPTY_PDF]

DOC_COLUMNS = ["path", "file_name", "format", "n_pages", "text", "tables", "error"]
RECORD_KEYS = ["path", "file_name", "format", "doc_type", "error"]
RECORD_COLUMNS = RECORD_KEYS + FIELDS

DOCS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("n_pages", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("tables", GRID),
        T.StructField("error", T.StringType()),
    ]
)

VALUES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
