"""Days on which requests want the venue, read from dates that people wrote as free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formweave.functions import normalize_whitespace

# Russian month names in the genitive, as written between a day and a year, from January on.
MONTHS = [
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
]
YEAR = "[1-9][0-9]{3}"
DAY_MONTH = r"[0-9]{1,2}\.[0-9]{1,2}"
# Of forms that start at the same place, the range is the longest, so it is tried first.
DATE = (
    rf"(?<![0-9])(?:{DAY_MONTH}(?:\.{YEAR})?[–-]{DAY_MONTH}\.{YEAR}"
    rf"|{DAY_MONTH}\.{YEAR}"
    rf"|[0-9]{{1,2}} (?iu:{'|'.join(MONTHS)}) {YEAR})(?![0-9])"
)


def _day(year: Column, month: Column, day: Column) -> Column:
    """The date, or null where the calendar has none."""
    return F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"), day.cast("string")).try_cast("date")


def requested_days(text: Column) -> Column:
    """A struct ``first_day, last_day`` of the first date in ``text``; null without a possible one.

    Dates are ``D.M.Y``, ``D month Y``, or ranges ``D.M–D.M.Y`` and ``D.M.Y–D.M.Y``. A range whose first
    year is left out may begin in the year before. One that ends before it begins has no days.
    """
    ends = F.split(F.regexp_substr(normalize_whitespace(text), F.lit(DATE)), "[–-]")
    first, last = (F.split(end, "[. ]") for end in (ends[0], F.element_at(ends, -1)))
    named = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(last[1]))
    last_month = F.when(named > 0, named).otherwise(last[1].try_cast("int"))
    last_date = _day(last[2], last_month, last[0])
    day, month, year = (F.get(first, i).try_cast("int") for i in range(3))
    turns = F.struct(month, day) > F.struct(last_month.cast("int"), last[0].cast("int"))
    first_date = _day(F.coalesce(year, last[2].cast("int") - turns.cast("int")), month, day)
    first_date = F.when(F.size(ends) == 1, last_date).otherwise(first_date)
    return F.when(first_date <= last_date, F.struct(first_date.alias("first_day"), last_date.alias("last_day")))


def venue_calendar(requests: DataFrame) -> DataFrame:
    """Per day, how many requests want the venue, and how many departments they come from.

    ``requests`` has one row per request with ``event_date`` and ``department``. A row with ``day`` null
    counts the requests without a day. Requests are never spread over their days: each adds one where it
    begins and takes one away after it ends, so long ranges cost no more than single days, and the sums
    that follow have at most one row per day, or per day and department.
    """
    asked = requests.select(
        normalize_whitespace("department").alias("department"), requested_days(F.col("event_date")).alias("days")
    )
    steps = F.array(
        F.struct(F.col("days.first_day").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("days.last_day", 1).alias("day"), F.lit(-1).alias("step")),
    )
    changes = asked.filter("days is not null").select("department", F.inline(steps)).groupBy("department", "day").agg(F.sum("step").alias("step"))
    # A department is there from its first open request to the end of its last one.
    open_now = F.sum("step").over(Window.partitionBy("department").orderBy("day"))
    present = (open_now > 0).cast("int") - (open_now - F.col("step") > 0).cast("int")
    changes = changes.select("day", "step", F.when(F.col("department") != "", present).otherwise(0).alias("present"))
    daily = changes.groupBy("day").agg(F.sum("step").alias("step"), F.sum("present").alias("present"))
    by_day = Window.orderBy("day")
    spans = daily.select(
        F.sum("step").over(by_day).alias("requests"),
        F.sum("present").over(by_day).alias("departments"),
        "day",
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
    )
    calendar = spans.filter("requests > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "requests", "departments")
    undated = asked.filter("days is null").agg(
        F.lit(None).cast("date").alias("day"),
        F.count("*").alias("requests"),
        F.countDistinct(F.when(F.col("department") != "", F.col("department"))).alias("departments"),
    )
    return calendar.unionByName(undated.filter("requests > 0"))
