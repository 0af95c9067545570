"""String expressions: line splitting, ASCII case folding and glob matching."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    translate,
    when,
)

_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"


def split_lines(text: Column | str) -> Column:
    """Split text into lines on LF, CRLF or CR only, dropping the line terminators.

    Blank lines and an unterminated last line are kept. An empty string yields an empty array.
    """
    return regexp_extract_all(text, lit(_LINE_PATTERN), 1)


def ascii_lower(text: Column) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(text.rlike("[A-Z]"), lowercased).otherwise(text)


def matches_glob(path: Column | str, pattern: Column | str) -> Column:
    """Check whether the entire path matches a glob pattern.

    ``*`` matches zero or more characters other than ``/``. Everything else is literal.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    regex = concat(lit(r"\A"), regexp_replace(escaped, r"\*+", "[^/]*"), lit(r"\z"))
    return regexp_like(path, regex)


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, so that it may contain dots or backticks."""
    return "`" + column.replace("`", "``") + "`"


def quoted_col(column: str) -> Column:
    """Reference a column by its literal name, without treating dots as field access."""
    return col(quoted(column))
