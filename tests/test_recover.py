"""Requests left blank by the usual extraction, against plain Python and built documents."""

import os
import re

import pytest

from formweave.operators.lines import captioned_items
from formweave.sources.docx import docx_paragraphs
from tests.docx_builder import docx_bytes


def plain_items(text, item_rules):
    for line in map(str.strip, (text or "").split("\n")):
        fits = [(len(r["code"]), r["code"], r["field"], m[1]) for r in item_rules if (m := re.match(rf"{re.escape(r['code'])}\s+{re.escape(r['caption'])}[:\s]*(.*)", line))]
        if fits and max(fits)[3]:
            yield max(fits)[1:]


def test_paragraphs_leave_tables_out():
    assert docx_paragraphs(docx_bytes([[["cell"]]], ["first", "", "second"])) == "first\n\nsecond\n"


def test_captioned_items(spark):
    rules = spark.createDataFrame([("6", "Зал", "a"), ("6 6", "Зал", "b"), ("6.1", "Звук", "c")], "code string, caption string, field string")
    lines = ["6 Зал: : малый", "6 6 Зал большой", "6.1 Звук", "6.1 звук да", "6.1Звук да", "6.1\t Звук: да", "x 6 Зал малый"]
    found = captioned_items(spark.createDataFrame([("p", i, line) for i, line in enumerate(lines)], "path string, line_no int, line string"), rules)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(0, "6", "a", "малый"), (1, "6 6", "b", "большой"), (5, "6.1", "c", "да")]
