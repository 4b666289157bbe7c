"""SQL quoting for data-derived names, and locale-independent case folding."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and other punctuation are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def caseless(name: str) -> str:
    """Return a key shared by names that Spark resolves to one column, such as ``s``, ``S`` and long s (U+017F)."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def sql_string(text: str) -> str:
    """Return ``text`` as a SQL string literal, escaping quotes and preventing ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        + "'"
    )


def normalize_ascii_key(text: Column | str) -> Column:
    """Trim spaces from ``text`` and lowercase its ASCII letters. Other letters keep their case."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
