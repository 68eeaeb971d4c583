"""Column expressions: whitespace handling, digits, and field post-processing."""

from formweave.functions.text import (
    WS,
    annotate_event_format,
    annotate_responsible,
    base_name,
    combine_equipment,
    normalize_whitespace,
    phone_digits,
    responsible_phone,
    schedule_tokens,
    strip_whitespace,
)

__all__ = [
    "WS",
    "annotate_event_format",
    "annotate_responsible",
    "base_name",
    "combine_equipment",
    "normalize_whitespace",
    "phone_digits",
    "responsible_phone",
    "schedule_tokens",
    "strip_whitespace",
]
