"""Column functions: keys, hashes, JSON, time and money parsing."""

from tidemark.functions.columns import (
    AMOUNT_PATTERN,
    DEFAULT_OFFSET_HOURS,
    ISO_INSTANT_PATTERN,
    expiry_timestamp,
    is_amount,
    is_iso_instant,
    is_json,
    is_json_object,
    json_canonical,
    json_text_field,
    load_timestamp,
    local_wall_time,
    mark_to_instant,
    normalized_label,
    ntz_literal,
    null_safe_concat,
    parse_instant,
    row_hash,
    run_time_text,
    salted_key,
    suffix_flag,
    surrogate_key,
    to_amount,
    to_local,
    try_amount,
    try_parse_instant,
    update_counter,
)

__all__ = [
    "AMOUNT_PATTERN",
    "DEFAULT_OFFSET_HOURS",
    "ISO_INSTANT_PATTERN",
    "expiry_timestamp",
    "is_amount",
    "is_iso_instant",
    "is_json",
    "is_json_object",
    "json_canonical",
    "json_text_field",
    "load_timestamp",
    "local_wall_time",
    "mark_to_instant",
    "normalized_label",
    "ntz_literal",
    "null_safe_concat",
    "parse_instant",
    "row_hash",
    "run_time_text",
    "salted_key",
    "suffix_flag",
    "surrogate_key",
    "to_amount",
    "to_local",
    "try_amount",
    "try_parse_instant",
    "update_counter",
]
