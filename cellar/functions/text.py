"""Text views of cell bytes.

Stored keys, qualifiers and values are bytes whose only interpretation is
UTF-8 text. ``decode`` repairs malformed input the standard way: each maximal
ill-formed subsequence becomes one U+FFFD, exactly as Python's
``bytes.decode("utf-8", "replace")`` does. ``make_valid_utf8`` runs inside the
JVM, so none of this leaves whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(col: Column | str) -> Column:
    """UTF-8 text of a binary column, malformed sequences replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_valid_text(col: Column | str) -> Column:
    """Whether the bytes are well-formed UTF-8 (empty is well-formed)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def escape_quotes(col: Column | str) -> Column:
    """Replace every ``"`` with ``\\"``; export records escape nothing else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit('"'), F.lit('\\"'))


def attribute_of(qualifier_text: Column | str) -> Column:
    """Attribute name of a decoded qualifier: the text before its first colon.

    The whole text when it has no colon, and empty when it starts with one
    (``:q``, ``::`` and the empty qualifier all give the empty name).
    """
    c = F.col(qualifier_text) if isinstance(qualifier_text, str) else qualifier_text
    return F.substring_index(c, ":", 1)


def utf8(text: Column | str) -> Column:
    """UTF-8 bytes of a text column."""
    c = F.col(text) if isinstance(text, str) else text
    return F.encode(c, "UTF-8")
