"""Column helpers: every function returns a native Spark ``Column`` expression."""

from larkspur.functions.text import (
    WHITESPACE_RUN,
    decode_text,
    field,
    split_fields,
    strip_ws,
    tokens,
    java_split,
    has_text,
)
from larkspur.functions.time import parse_time, format_epoch_ms, hours_since

__all__ = [
    "WHITESPACE_RUN", "decode_text", "field", "split_fields", "strip_ws", "tokens", "java_split",
    "has_text", "parse_time", "format_epoch_ms", "hours_since",
]
