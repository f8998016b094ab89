"""Column expressions shared by the operators: keys, versions and text."""

from cellar.functions.keys import as_bytes, key_prefix, key_range, key_range_columns, prefix_stop
from cellar.functions.text import attribute_of, decode, escape_quotes, is_valid_text, utf8
from cellar.functions.versions import MAX_TS, MIN_TS, in_time_range, newest

__all__ = [
    "MAX_TS",
    "MIN_TS",
    "as_bytes",
    "attribute_of",
    "decode",
    "escape_quotes",
    "in_time_range",
    "is_valid_text",
    "key_prefix",
    "key_range",
    "key_range_columns",
    "newest",
    "prefix_stop",
    "utf8",
]
