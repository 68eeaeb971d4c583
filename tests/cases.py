"""Hand-built documents for the golden tests; every form text here is made up for the tests."""

from __future__ import annotations

from formweave.schema import DOCS_SCHEMA

# Each case: the document (format, tables, text, n_pages, error) and the expected records.
# "compat" is the legacy extractor's result, "default" ours where it differs, "by_section" and
# "by_phrase" the standalone readers' results. Omitted fields are "".
CASES = [
    {"id": "docx-1", "format": "docx",
     "tables": [[["Название мероприятия", " Форум "], ["", "ИТ"], ["", "5 мая"], ["", "4 мая"], ["", "№ 7"], ["", "40"], ["", "Петров"]],
                [["", "очно"], ["", ""], ["", "вуз"], ["", "10:00 сбор\n11:00 доклад"]],
                [["", "проектор"], ["", "да"]]],
     "compat": {"doc_type": "new", "event_name": "Форум", "department": "ИТ", "event_date": "5 мая", "installation_date": "4 мая",
                "order_ref": "№ 7", "participants": "40", "responsible": "Петров", "event_format": "очно", "event_level": "вуз",
                "schedule": "10:00 сбор\n11:00 доклад", "equipment": "проектор", "audio_training": "да"}},
    {"id": "docx-2", "format": "docx",
     "tables": [[["Название мероприятия", "Форум"], ["", "ИТ"]], [["", "очно"]], [["", "проектор"]]],
     "compat": {"doc_type": "new", "event_name": "Форум", "department": "ИТ"}},
    {"id": "docx-3", "format": "docx",
     "tables": [[["", "", "ИТ"], ["", "", "5 мая"], ["", "", "очно"], ["", "", "40"], ["", "", "Форум"], ["", "", "проектор"],
                 ["", "", "x"], ["", "", "y"], ["", "", "стулья"]]],
     "compat": {"doc_type": "old", "event_name": "Форум", "department": "ИТ", "event_date": "5 мая", "event_format": "очно",
                "participants": "40", "schedule": "Форум", "equipment": "стулья, проектор"}},
    {"id": "docx-4", "format": "docx",
     "tables": [[["", "", "ИТ"], ["", "", "5 мая"], ["", "", "очно"], ["", "", "40"], ["", "", "Форум"]]],
     "compat": {"doc_type": "old", "event_name": "Форум", "department": "ИТ", "event_date": "5 мая", "event_format": "очно",
                "participants": "40", "schedule": "Форум"}},
    {"id": "docx-5", "format": "docx", "tables": [[["Название мероприятия", "", "ИТ"], ["", "", "5 мая"]]],
     "compat": {"doc_type": "old"}},
    {"id": "docx-6", "format": "docx", "compat": {"doc_type": "old"}},
    {"id": "docx-7", "format": "docx", "tables": [[], [["a"]], [["b"]]], "compat": {"doc_type": "error"}},
    {"id": "table-1", "format": "pdf",
     "tables": [[["Название мероприятия", None, None, "Черновик"], ["Название\nмероприятия", None, None, " Форум\n науки "],
                 [None, "Подразделение", None, "ИТ"], ["Формат мероприятия", None, None, " "], ["Уровень мероприятия", "x", "вуз"]],
                [["Название мероприятия", None, None, "Поздно"], ["Формат мероприятия", None, None, "очно"],
                 ["Формат мероприятия", None, None, "онлайн"]]],
     "compat": {"doc_type": "pdf_table", "event_name": "Форум науки", "department": "ИТ", "event_format": "очно"},
     "by_section": {"event_name": "Форум науки"}},
    {"id": "table-2", "format": "pdf",
     "tables": [[["Организатор", None, None, "A"], ["Организатор, контингент", None, None, "B"]],
                [["Организатор, контингент, Расписание", None, None, "C"], ["Организатор, контингент, Расписание", None, None, "D"],
                 ["Организатор, контингент, Расписание", None, None, "E"]]],
     "compat": {"doc_type": "pdf_table", "department": "B", "participants": "C", "schedule": "D"},
     "by_section": {"department": "B"}},
    {"id": "table-3", "format": "pdf",
     "tables": [[["Организатор", None, None, "A"], [" ", "Название мероприятия", None, "B"], ["", "Даты монтажа", None, "C"]],
                [["Формат мероприятия", None, None, "D"]], [["Формат мероприятия", None, None, "E"]], [],
                [["Обучение работе", None, None, "F"]]],
     "compat": {"doc_type": "pdf_table", "department": "A", "event_name": "B", "installation_date": "C", "event_format": "D",
                "audio_training": "F"},
     "by_section": {"department": "A", "installation_date": "C", "event_format": "E", "audio_training": "F"}},
    {"id": "table-4", "format": "pdf", "tables": [[["Название\nмероприятия", None, None, "Форум"]]],
     "compat": {"doc_type": "pdf_text"}, "by_section": {"event_name": "Форум"}},
    {"id": "text-1", "format": "pdf",
     "text": "Заявка\nНазвание мероприятия: Форум\nнауки\n\nОрганизатор ИТ\nРасписание: утро\nкофе\nРасписание: вечер",
     "compat": {"doc_type": "pdf_text", "event_name": " науки", "department": " "},
     "default": {"doc_type": "pdf_text", "event_name": "Форум науки", "department": "ИТ", "schedule": "вечер"},
     "by_phrase": {"event_name": ": Форум науки", "department": "ИТ", "schedule": ": вечер"}},
    {"id": "text-2", "format": "pdf", "text": "Название мероприятия\nФорум",
     "compat": {"doc_type": "error"}, "default": {"doc_type": "pdf_text", "event_name": "Форум"},
     "by_phrase": {"event_name": "Форум"}},
    {"id": "text-3", "format": "pdf", "text": "1. Расписание ведёт Организатор ИТ",
     "compat": {"doc_type": "pdf_text"}, "by_phrase": {"department": "ИТ"}},
    {"id": "text-4", "format": "pdf", "text": "Расписание: день 1\n9.30 кофе",
     "compat": {"doc_type": "old_pdf_format", "department": "Молодежный коворкинг А11"},
     "default": {"doc_type": "pdf_text", "schedule": "день 1 9.30 кофе"}},
    {"id": "item-1", "format": "pdf",
     "text": "|1|Заявитель|Иванов|\n|2||5 мая|\n|5|Повестка|Форум|\n|6.1|ТВ|проектор|\n|6.2|Звук|микрофон|\n|7|Прочее|x|\n"
             "|9.1|ФИО|Петров|\n|9.2|Тел|555-0100|\n|9.3|Доп|вода|\n9.3 конец",
     "compat": {"doc_type": "old_pdf_format", "department": "Молодежный коворкинг А11", "event_name": "Форум",
                "responsible": "Петров (тел.: 555-0100)", "event_format": ". Доп.требования: вода", "equipment": "микрофон"},
     "default": {"doc_type": "old_pdf_format", "department": "Молодежный коворкинг А11", "event_name": "Форум",
                 "responsible": "Петров (тел.: 555-0100)", "event_format": ". Доп.требования: вода",
                 "equipment": "проектор, микрофон"}},
    {"id": "item-2", "format": "pdf", "text": "|3|Формат|очно|\n|9.3|Доп|-|",
     "compat": {"doc_type": "pdf_text"},
     "default": {"doc_type": "old_pdf_format", "department": "Молодежный коворкинг А11", "event_format": "очно"}},
    {"id": "item-3", "format": "pdf", "text": "5 Повестка Форум\n9.3 Доп вода", "tables": [[["Организатор", None, None, "ИТ"]]],
     "compat": {"doc_type": "old_pdf_format", "department": "Молодежный коворкинг А11"}},
    {"id": "fail-1", "format": "pdf", "n_pages": 0, "compat": {"doc_type": "empty_pdf"}},
    {"id": "fail-2", "format": "pdf", "error": "bad header", "compat": {"doc_type": "error"}},
]


def case_path(case: dict) -> str:
    return f"cases/{case['id']}.{case['format']}"


def docs_rows(cases: list[dict]) -> list[tuple]:
    rows = []
    for case in cases:
        pdf = case["format"] == "pdf"
        error = case.get("error")
        tables = None if error else case.get("tables", [])
        text = case.get("text", "") if pdf and not error else None
        n_pages = case.get("n_pages", 1) if pdf else None
        if error:
            n_pages = 0
        path = case_path(case)
        rows.append((path, path.rsplit("/", 1)[-1], case["format"], n_pages, text, tables, error))
    return rows


def docs_frame(spark, cases: list[dict]):
    return spark.createDataFrame(docs_rows(cases), DOCS_SCHEMA)
