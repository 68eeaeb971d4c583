"""Reference SQL, in DuckDB's dialect, that states what the PDF, page and store queries return.

Each constant is one query over the corpus tables registered as views under their own names
(``form_files``, ``form_pages``, ``record_store``, ``keyword_rules``, ``cell_rules``,
``item_rules``). They restate the jobs independently of Spark, so the tests can compare the
two. DOCX packages cannot be opened in SQL, so queries that need decoded DOCX grids have none.
"""

# The 29 characters Python's str.split/str.strip treat as whitespace, as an RE2 class.
WS = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"


def _clean(x: str) -> str:
    return f"trim(regexp_replace(coalesce({x}, ''), '{WS}+', ' ', 'g'))"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


SCANNED = """
scanned AS (
  SELECT path, string_split(path, '/')[-1] AS file_name,
         CASE WHEN ends_with(path, '.docx') THEN 'docx' ELSE 'pdf' END AS format, length, content
  FROM form_files
  WHERE ends_with(path, '.docx') OR ends_with(path, '.pdf')
)"""

FIRST = SCANNED + """,
page_first AS (
  SELECT path, max(error) AS error,
         arg_min({'t': text, 'tb': tables}, page_no) FILTER (WHERE page_no IS NOT NULL) AS first,
         count(DISTINCT page_no) AS n
  FROM form_pages GROUP BY path
),
first_pages AS (
  SELECT s.path, s.file_name, s.format, coalesce(p.n, 0)::INTEGER AS n_pages,
         CASE WHEN p.first IS NULL THEN '' ELSE p.first.t END AS text,
         CASE WHEN p.first IS NULL THEN []::VARCHAR[][][] ELSE p.first.tb END AS tables,
         p.error
  FROM scanned s LEFT JOIN page_first p USING (path)
  WHERE s.format = 'pdf'
)"""

NUMBERED_TEST = (
    "coalesce(len(list_filter(string_split(text, chr(10)), lambda l: "
    f"regexp_matches(l, '^{WS}*\\|?{WS}*9\\.3') AND NOT regexp_matches(l, '^{WS}*\\|?{WS}*9\\.3\\p{{Nd}}'))) > 0, false)"
)
HEADER_TEST = (
    "coalesce(len(tables[1][1]) >= 2 AND len(list_filter(tables[1][1], lambda c: "
    "contains(c, 'Название мероприятия') OR contains(c, 'Организатор') OR contains(c, 'Даты проведения'))) > 0, false)"
)

ROUTED_PDFS = FIRST + f""",
routed AS (
  SELECT *, CASE WHEN error IS NOT NULL THEN 'error' WHEN n_pages = 0 THEN 'empty_pdf'
                 WHEN {NUMBERED_TEST} THEN 'old_pdf_format'
                 WHEN {HEADER_TEST} THEN 'pdf_table' ELSE 'pdf_text' END AS doc_type
  FROM first_pages
)"""

LINES = ROUTED_PDFS + f""",
pieces AS (
  SELECT path, doc_type, (generate_subscripts(parts, 1) - 1)::INTEGER AS line_no, unnest(parts) AS raw
  FROM (SELECT path, doc_type, string_split(text, chr(10)) AS parts FROM routed WHERE text IS NOT NULL)
),
lines AS (
  SELECT path, doc_type, line_no, {_strip('raw')} AS line FROM pieces WHERE {_strip('raw')} <> ''
)"""

PREFIX_TAGS = LINES + f""",
prefix_hits AS (
  SELECT l.path, l.doc_type, l.line_no, l.line,
         arg_min({{'field': k.field, 'keyword': k.keyword}}, (k.field_rank, k.keyword_rank)) AS tag
  FROM lines l LEFT JOIN keyword_rules k ON starts_with(l.line, k.keyword)
  GROUP BY l.path, l.doc_type, l.line_no, l.line
),
prefix_tags AS (
  SELECT path, doc_type, line_no, line, tag.field AS field,
         CASE WHEN tag.field IS NOT NULL
              THEN regexp_replace(substr(line, length(tag.keyword) + 1), '^[:{WS[1:-1]}]+', '') END AS head
  FROM prefix_hits
)"""

PHRASE_TAGS = LINES + f""",
phrase_hits AS (
  SELECT l.path, l.doc_type, l.line_no, l.line, arg_min({{'field': k.field, 'keyword': k.keyword}}, k.field_rank) AS tag
  FROM lines l LEFT JOIN (SELECT * FROM keyword_rules WHERE keyword_rank = 0) k ON contains(l.line, k.keyword)
  GROUP BY l.path, l.doc_type, l.line_no, l.line
),
phrase_tags AS (
  SELECT path, doc_type, line_no, line, tag.field AS field,
         CASE WHEN tag.field IS NOT NULL
              THEN {_strip("substr(line, strpos(line, tag.keyword) + length(tag.keyword))")} END AS head
  FROM phrase_hits
)"""


def _blocks(tags: str) -> str:
    return f""",
carried AS (
  SELECT path, doc_type, line_no,
         count(field) OVER w::INTEGER AS block_no,
         last_value(field IGNORE NULLS) OVER w AS field, line, head
  FROM {tags}
  WINDOW w AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
blocks AS (
  SELECT path, doc_type, block_no, field,
         coalesce(string_agg(CASE WHEN head IS NOT NULL THEN nullif(head, '') ELSE line END, ' ' ORDER BY line_no), '') AS value
  FROM carried WHERE block_no >= 1 GROUP BY path, doc_type, block_no, field
),
last_values AS (
  SELECT path, doc_type, field, arg_max(value, block_no) AS value FROM blocks GROUP BY path, doc_type, field
)"""


TABLE_ROWS = FIRST + f""",
tables_x AS (
  SELECT path, (generate_subscripts(tables, 1) - 1)::INTEGER AS table_no, unnest(tables) AS tbl
  FROM first_pages WHERE tables IS NOT NULL
),
rows_x AS (
  SELECT path, table_no, (generate_subscripts(tbl, 1) - 1)::INTEGER AS row_no, unnest(tbl) AS cells FROM tables_x
),
pairs AS (
  SELECT path, table_no, row_no, {_clean('cells[1]')} AS label1, {_clean('cells[2]')} AS label2,
         {_clean('cells[4]')} AS value
  FROM rows_x WHERE len(cells) >= 4 AND {_clean('cells[4]')} <> ''
)"""

ITEMS = LINES + f""",
items AS (
  SELECT path, doc_type, line_no, parts[1] AS code, parts[3] AS value
  FROM (SELECT path, doc_type, line_no,
               list_filter(list_transform(string_split(line, '|'), lambda p: {_strip('p')}), lambda p: p <> '') AS parts
        FROM lines WHERE starts_with(line, '|'))
  WHERE len(parts) >= 3
),
mapped AS (
  SELECT i.path, i.doc_type, i.line_no, i.code, r.field, i.value FROM items i JOIN item_rules r ON i.code = r.code
)"""

FIELD_COLUMNS = [
    "event_name", "department", "event_date", "installation_date", "order_ref", "participants", "responsible",
    "event_format", "guests", "event_level", "schedule", "equipment", "audio_training",
]


def _pivot(values: str, docs: str) -> str:
    cols = ", ".join(
        f"coalesce(max(CASE WHEN v.field = '{f}' THEN v.value END), '') AS {f}" for f in FIELD_COLUMNS
    )
    return f"SELECT d.path, {cols} FROM {docs} d LEFT JOIN {values} v USING (path) GROUP BY d.path"


SCAN_DOCUMENTS = f"WITH {SCANNED} SELECT path, file_name, format, length, content FROM scanned"

BASE_NAME = "SELECT path, string_split(path, '/')[-1] AS file_name FROM form_files"

FIRST_PAGES = f"WITH {FIRST} SELECT path, file_name, format, n_pages, text, tables, error FROM first_pages"

DETECT_NUMBERED_FORM = f"WITH {FIRST} SELECT path, {NUMBERED_TEST} AS is_numbered FROM first_pages"

VALIDATE_TABLE_HEADER = f"WITH {FIRST} SELECT path, {HEADER_TEST} AS has_header FROM first_pages"

SPLIT_LINES = f"WITH {LINES} SELECT path, line_no, line FROM lines"

NUMBERED_ITEMS = f"WITH {ITEMS} SELECT path, line_no, code, value FROM items"

MAP_ITEM_CODES = f"WITH {ITEMS} SELECT path, line_no, code, field, value FROM mapped"

LABEL_VALUE_ROWS = f"WITH {TABLE_ROWS} SELECT path, table_no, row_no, label1, label2, value FROM pairs"

MATCH_LABELS = f"""WITH {TABLE_ROWS}
SELECT p.path, p.table_no, p.row_no, p.value, list_sort(list_distinct(list(k.field_rank))) AS ranks
FROM pairs p JOIN keyword_rules k ON contains(p.label1, k.keyword) OR contains(p.label2, k.keyword)
GROUP BY p.path, p.table_no, p.row_no, p.value"""

MATCH_LABELS_BY_SECTION = f"""WITH {TABLE_ROWS},
section_rows AS (
  SELECT path, table_no, row_no,
         {_clean("CASE WHEN cells[1] IS NULL OR cells[1] = '' THEN cells[2] ELSE cells[1] END")} AS label,
         {_clean('cells[4]')} AS value
  FROM rows_x WHERE len(cells) >= 4
),
hits AS (
  SELECT s.path, s.table_no, s.row_no, s.value, arg_min(k.field, k.field_rank) AS field
  FROM section_rows s JOIN keyword_rules k
    ON s.table_no = k.section_no AND contains(s.label, k.keyword) AND k.keyword <> 'Подразделение'
  WHERE s.value <> '' AND s.label <> ''
  GROUP BY s.path, s.table_no, s.row_no, s.value
)
SELECT path, field, arg_max(value, (table_no, row_no)) AS value FROM hits GROUP BY path, field"""

TAG_LINES_BY_PREFIX = f"WITH {PREFIX_TAGS} SELECT path, line_no, line, field, head FROM prefix_tags"

TAG_LINES_BY_PHRASE = f"WITH {PHRASE_TAGS} SELECT path, line_no, line, field, head FROM phrase_tags"

CARRY_FIELD_FORWARD = (
    f"WITH {PREFIX_TAGS}{_blocks('prefix_tags')} "
    "SELECT path, line_no, block_no, field, line, head FROM carried WHERE block_no >= 1"
)

ASSEMBLE_BLOCKS = f"WITH {PREFIX_TAGS}{_blocks('prefix_tags')} SELECT path, block_no, field, value FROM blocks"

LAST_VALUE_WINS = f"WITH {PREFIX_TAGS}{_blocks('prefix_tags')} SELECT path, field, value FROM last_values"

EXTRACT_PDF_TEXT = (
    f"WITH {PREFIX_TAGS}{_blocks('prefix_tags')} "
    + _pivot("last_values", "(SELECT path FROM routed WHERE doc_type = 'pdf_text')")
)

EXTRACT_PHRASE_TEXT = (
    f"WITH {PHRASE_TAGS}{_blocks('phrase_tags')} "
    + _pivot(
        "last_values",
        "(SELECT path FROM routed WHERE error IS NULL AND n_pages > 0 AND coalesce(len(tables), 0) = 0)",
    )
)

EXTRACT_SECTION_TABLES = MATCH_LABELS_BY_SECTION.replace(
    "SELECT path, field, arg_max(value, (table_no, row_no)) AS value FROM hits GROUP BY path, field",
    ",\nsection_values AS (SELECT path, field, arg_max(value, (table_no, row_no)) AS value FROM hits GROUP BY path, field)\n"
    + _pivot(
        "section_values",
        "(SELECT path FROM first_pages WHERE error IS NULL AND n_pages > 0 AND coalesce(len(tables), 0) > 0)",
    ),
)

NUMBERED_FIELDS = ITEMS + """,
numbered_docs AS (SELECT path FROM routed WHERE doc_type = 'old_pdf_format'),
last_items AS (
  SELECT m.path, m.field, arg_max(m.value, m.line_no) AS value
  FROM mapped m JOIN numbered_docs USING (path) GROUP BY m.path, m.field
),
equipment_items AS (
  SELECT path, string_agg(value, ', ' ORDER BY code) AS value
  FROM (SELECT m.path, m.code, arg_max(m.value, m.line_no) AS value
        FROM mapped m JOIN numbered_docs USING (path) WHERE m.field = 'equipment' GROUP BY m.path, m.code)
  GROUP BY path
),
numbered_values AS (
  SELECT path, field, value FROM last_items WHERE field <> 'equipment'
  UNION ALL SELECT path, 'equipment', value FROM equipment_items
),
annotated AS (
  SELECT d.path,
         coalesce(max(CASE WHEN v.field = 'responsible' THEN v.value END), '')
           || coalesce(' (тел.: ' || max(CASE WHEN v.field = 'responsible_phone' THEN v.value END) || ')', '') AS responsible,
         coalesce(max(CASE WHEN v.field = 'event_format' THEN v.value END), '')
           || coalesce(CASE WHEN max(CASE WHEN v.field = 'extra_requirements' THEN v.value END) NOT IN ('-', '')
                            THEN '. Доп.требования: ' || max(CASE WHEN v.field = 'extra_requirements' THEN v.value END) END, '')
           AS event_format
  FROM numbered_docs d LEFT JOIN numbered_values v USING (path) GROUP BY d.path
)"""

ANNOTATE_RECORD = f"WITH {NUMBERED_FIELDS} SELECT path, responsible, event_format FROM annotated"

EXTRACT_NUMBERED_FORMS = f"""WITH {NUMBERED_FIELDS},
final_values AS (
  SELECT path, field, value FROM numbered_values
  WHERE field NOT IN ('responsible', 'event_format', 'department', 'responsible_phone', 'extra_requirements')
  UNION ALL SELECT path, 'responsible', responsible FROM annotated
  UNION ALL SELECT path, 'event_format', event_format FROM annotated
  UNION ALL SELECT path, 'department', 'Молодежный коворкинг А11' FROM numbered_docs
)
{_pivot('final_values', 'numbered_docs')}"""

NORMALIZE_WHITESPACE = f"""SELECT path, page_no, {_clean('max(text)')} AS clean
FROM form_pages WHERE page_no IS NOT NULL GROUP BY path, page_no"""

STRIP_WHITESPACE = f"SELECT file_name, {_strip('schedule')} AS schedule_stripped FROM record_store"

PHONE_DIGITS = r"SELECT file_name, regexp_replace(responsible, '\P{Nd}', '', 'g') AS digits FROM record_store"

RESPONSIBLE_PHONE = f"""SELECT file_name,
  CASE WHEN len(tokens) >= 2 THEN regexp_replace(tokens[-2], '\\P{{Nd}}', '', 'g') END AS responsible_phone
FROM (SELECT file_name,
             CASE WHEN {_clean('responsible')} = '' THEN []::VARCHAR[]
                  ELSE string_split({_clean('responsible')}, ' ') END AS tokens
      FROM record_store)"""

SCHEDULE_TOKENS = f"SELECT file_name, replace({_clean('schedule')}, ' ', chr(10)) AS schedule_words FROM record_store"

UNMATCHED_PAGES = f"""WITH {SCANNED},
page_paths AS (SELECT path, count(DISTINCT page_no) AS pages FROM form_pages GROUP BY path),
pdfs AS (SELECT path FROM scanned WHERE format = 'pdf')
SELECT path, 'page_only' AS side, pages FROM page_paths WHERE path NOT IN (SELECT path FROM pdfs)
UNION ALL
SELECT path, 'file_only' AS side, 0::BIGINT AS pages FROM pdfs WHERE path NOT IN (SELECT path FROM page_paths)"""

LATE_DECODES = f"""WITH {SCANNED},
latest AS (SELECT path, max(decoded_at) AS decoded_at FROM form_pages GROUP BY path)
SELECT s.path, f.modified_at, l.decoded_at,
       (epoch_us(l.decoded_at) - epoch_us(f.modified_at)) / 3600000000.0 AS delay_hours
FROM scanned s JOIN form_files f USING (path) JOIN latest l USING (path)
WHERE s.format = 'pdf' AND (epoch_us(l.decoded_at) - epoch_us(f.modified_at)) / 3600000000.0 > 24"""

STORE_ORPHANS = f"""WITH {SCANNED}
SELECT file_name, path, updated_at FROM record_store
WHERE file_name NOT IN (SELECT file_name FROM scanned)"""

# Query name -> reference SQL.
BY_QUERY = {
    "scan_documents": SCAN_DOCUMENTS,
    "base_name": BASE_NAME,
    "first_pages": FIRST_PAGES,
    "detect_numbered_form": DETECT_NUMBERED_FORM,
    "validate_table_header": VALIDATE_TABLE_HEADER,
    "split_lines": SPLIT_LINES,
    "numbered_items": NUMBERED_ITEMS,
    "map_item_codes": MAP_ITEM_CODES,
    "label_value_rows": LABEL_VALUE_ROWS,
    "match_labels": MATCH_LABELS,
    "match_labels_by_section": MATCH_LABELS_BY_SECTION,
    "tag_lines_by_prefix": TAG_LINES_BY_PREFIX,
    "tag_lines_by_phrase": TAG_LINES_BY_PHRASE,
    "carry_field_forward": CARRY_FIELD_FORWARD,
    "assemble_blocks": ASSEMBLE_BLOCKS,
    "last_value_wins": LAST_VALUE_WINS,
    "extract_pdf_text": EXTRACT_PDF_TEXT,
    "extract_phrase_text": EXTRACT_PHRASE_TEXT,
    "extract_section_tables": EXTRACT_SECTION_TABLES,
    "annotate_record": ANNOTATE_RECORD,
    "extract_numbered_forms": EXTRACT_NUMBERED_FORMS,
    "normalize_whitespace": NORMALIZE_WHITESPACE,
    "strip_whitespace": STRIP_WHITESPACE,
    "phone_digits": PHONE_DIGITS,
    "responsible_phone": RESPONSIBLE_PHONE,
    "schedule_tokens": SCHEDULE_TOKENS,
    "unmatched_pages": UNMATCHED_PAGES,
    "late_decodes": LATE_DECODES,
    "store_orphans": STORE_ORPHANS,
}
