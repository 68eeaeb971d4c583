"""Dates written as free text, and the venue's calendar, against plain Python."""

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formweave.operators.days import requested_days, venue_calendar

# Made-up date texts with the days that they ask for.
TEXTS = {
    "05.01.2026": ("2026-01-05", "2026-01-05"),
    " форум  7 МАЯ \n2026 г., 9:00–21:00": ("2026-05-07", "2026-05-07"),
    "28.12–03.01.2027": ("2026-12-28", "2027-01-03"),
    "3.1-3.1.2027": ("2027-01-03", "2027-01-03"),
    "30.12.2025–02.01.2026": ("2025-12-30", "2026-01-02"),
    "29.02–01.03.2024": ("2024-02-29", "2024-03-01"),
    "29.02–01.03.2025, 01.04.2025": None,
    "30.02.2025 или 01.03.2025": None,
    "05.01.2026–04.01.2026": None,
    "1.2.2025–3.4.20255": ("2025-02-01", "2025-02-01"),
    "105.01.2026 6.1.2026": ("2026-01-06", "2026-01-06"),
    "05.01.0926": None,
    "0.1.2026": None,
    "1.13.2026": None,
    "5 – 6 мая 2026": ("2026-05-06", "2026-05-06"),
    "31.12–01.01.1000": ("0999-12-31", "1000-01-01"),
    "31.12.9999": ("9999-12-31", "9999-12-31"),
    "май 2026": None,
    "": None,
    None: None,
}


def test_requested_days(spark):
    days = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", requested_days(F.col("t")).alias("d"))
    found = days.selectExpr("t", "string(d.first_day) a", "string(d.last_day) b").collect()
    assert {r.t: (r.a, r.b) if r.a else None for r in found} == TEXTS


def test_a_department_counts_once_however_its_requests_meet(spark):
    rows = [("А", "01.05–03.05.2026"), ("А", "03.05–04.05.2026"), ("А ", "05.05.2026"), ("Б", "04.05–06.05.2026"), ("", "06.05.2026"), (None, None)]
    got = venue_calendar(spark.createDataFrame(rows, "department string, event_date string")).collect()
    days = {r.day and r.day.day: (r.requests, r.departments) for r in got}
    assert days == {1: (1, 1), 2: (1, 1), 3: (2, 1), 4: (2, 2), 5: (2, 2), 6: (2, 1), None: (1, 0)}
    assert venue_calendar(spark.createDataFrame([], "department string, event_date string")).count() == 0
