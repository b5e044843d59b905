"""Column expressions."""

from tessera.functions.numeric import (
    first_flagged, is_decimal_literal, is_integer_literal, parse_decimal, parse_integer, ratio,
    round_half_away,
)
from tessera.functions.temporal import (
    date_from_parts, format_date, from_epoch_ms, from_epoch_ms_truncated, parse_date,
    parse_timestamp, time_parts, weekday_number,
)
from tessera.functions.text import (
    absolute_url, decode_codes, extract_pattern, format_clock, hash_key, merge_labels,
    normalize_label, nullify, replace_values, slice_text, split_clock, strip, strip_strings,
)

__all__ = [
    "absolute_url", "date_from_parts", "decode_codes", "extract_pattern", "first_flagged",
    "format_clock", "format_date", "from_epoch_ms", "from_epoch_ms_truncated", "hash_key",
    "is_decimal_literal", "is_integer_literal", "merge_labels", "normalize_label", "nullify",
    "parse_date", "parse_decimal", "parse_integer", "parse_timestamp", "ratio", "replace_values",
    "round_half_away", "slice_text", "split_clock", "strip", "strip_strings", "time_parts",
    "weekday_number",
]
