"""Pages that come late, twice or in reverse order give the records of a batch run."""

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from formweave.plans.extract import Rules
from formweave.session import new_run_dir
from formweave.streaming import late_pages as LP


def micros(moment):
    return moment and round(moment.timestamp() * 1_000_000)


def test_a_late_first_page_corrects_the_record(spark, rules):
    location = new_run_dir(spark, "test_late_first_page")
    files = "'a/x.pdf' path, 'x.pdf' file_name, 'pdf' format, timestamp'2025-01-02' modified_at"
    write = LP.make_batch_writer(spark.sql(f"select {files}"), rules, location)

    def arrive(batch, page, text, error="null", day=3):
        page = f"'a/x.pdf' path, {page} page_no, {text} text, cast(null as array<array<array<string>>>) tables"
        write(spark.sql(f"select {page}, {error} error, timestamp'2025-01-0{day}' decoded_at"), batch)
        r = LP.read_records(spark, location).first()
        return r.doc_type, r.event_name, r.open_hours

    name = "'Название мероприятия: {}'"
    assert arrive(0, "cast(null as int)", "cast(null as string)", "cast(null as string)") == ("empty_pdf", "", 24)
    assert arrive(1, 3, name.format("третья"), "cast(null as string)", 1) == ("pdf_text", "третья", 24)
    assert arrive(2, 1, name.format("первая"), "cast(null as string)", 5) == ("pdf_text", "первая", 72)
    assert arrive(3, 2, name.format("вторая"), "cast(null as string)") == ("pdf_text", "первая", 72)
    assert arrive(4, "cast(null as int)", "cast(null as string)", "'broken'") == ("error", "", 72)
    assert arrive(5, 1, name.format("первая"), "cast(null as string)") == ("error", "", 72)
