"""Text functions as native Spark column expressions.

Whitespace follows Python's ``str.split``/``str.strip``: the 29 characters TAB..CR, FS..US, SPACE,
NEL and the Unicode separator categories (Zs, Zl, Zp). Spark's ``trim`` only removes spaces and
Java's ``\\s`` misses most of these, so every function here uses the explicit class ``WS``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formweave.schema import EXTRA_PREFIX, NO_EXTRA, PHONE_PREFIX, PHONE_SUFFIX

# The 29 characters Python treats as whitespace, as a Java regex character class. Patterns repeat it
# possessively and never start inside a run, so a long run of blanks is passed over only once.
WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse every whitespace run to one space and trim the ends; null becomes ""."""
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), WS + "++", " "))


def strip_whitespace(c: Column | str) -> Column:
    """Remove whitespace at both ends only; inner spaces and newlines stay, null stays null."""
    return F.regexp_replace(_col(c), r"\A" + WS + "++|(?<!" + WS + ")" + WS + r"++\z", "")


def phone_digits(c: Column | str) -> Column:
    """Every decimal digit (Unicode Nd) of the value, in order; null stays null."""
    return F.regexp_replace(_col(c), r"\P{Nd}", "")


def responsible_phone(c: Column | str) -> Column:
    """Digits of the second-to-last whitespace token, or null with fewer than two tokens."""
    cleaned = normalize_whitespace(c)
    tokens = F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))
    return F.when(F.size(tokens) >= 2, phone_digits(F.get(tokens, F.size(tokens) - 2)))


def schedule_tokens(c: Column | str) -> Column:
    """The schedule as one word per line."""
    return F.regexp_replace(normalize_whitespace(c), " ", "\n")


def combine_equipment(first: Column | str, second: Column | str) -> Column:
    """Join two equipment entries with ", "; null when either entry is absent."""
    return F.concat(_col(first), F.lit(", "), _col(second))


def annotate_responsible(responsible: Column | str, phone: Column | str) -> Column:
    """Append " (тел.: <phone>)" to the responsible person when a phone item exists."""
    base = F.coalesce(_col(responsible), F.lit(""))
    return F.when(_col(phone).isNull(), base).otherwise(
        F.concat(base, F.lit(PHONE_PREFIX), _col(phone), F.lit(PHONE_SUFFIX))
    )


def annotate_event_format(event_format: Column | str, extra: Column | str) -> Column:
    """Append ". Доп.требования: <extra>" to the format when extra requirements exist and are not "-"."""
    base = F.coalesce(_col(event_format), F.lit(""))
    keep = _col(extra).isNotNull() & (_col(extra) != NO_EXTRA) & (_col(extra) != "")
    return F.when(keep, F.concat(base, F.lit(EXTRA_PREFIX), _col(extra))).otherwise(base)


def base_name(c: Column | str) -> Column:
    """The last path segment, extension included (the whole value when it has no "/")."""
    return F.substring_index(_col(c), "/", -1)
