"""Helpers for building and parsing request URLs."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    url_encode,
    when,
)

from tideweir.functions.text import quoted


def extract_placeholders(template: str) -> list[str]:
    """Return the ``{placeholder}`` names in a path template."""
    return [name for _, name, _, _ in Formatter().parse(template) if name is not None]


def percent_encode(value: Column) -> Column:
    """Percent-encode ``value`` for use in a path segment or query string."""
    return replace(url_encode(value.cast("string")), lit("+"), lit("%20"))


def build_request_url(
    base_url: Column, path_template: str, params: Mapping[str, Any]
) -> Column:
    """Build a URL from a base URL, a path template whose ``{placeholders}`` name columns, and query parameters.

    Each parameter is a constant or a column and is omitted when null. A null placeholder fails
    the job, because the resulting URL would point to a different collection.
    """
    url_parts = [base_url, when(base_url.endswith("/"), "").otherwise("/")]
    for literal_text, name, _, _ in Formatter().parse(path_template.lstrip("/")):
        url_parts.append(lit(literal_text))
        if name is not None:
            missing_value_error = raise_error(
                f"no value for {{{name}}} in {path_template}"
            )
            url_parts.append(
                coalesce(percent_encode(col(quoted(name))), missing_value_error)
            )
    query = concat_ws(
        "&",
        *(
            _format_query_param(name, value)
            for name, value in params.items()
            if value is not None
        ),
    )
    return concat_ws("?", concat(*url_parts), nullif(query, lit("")))


def _format_query_param(name: str, value: Any) -> Column:
    prefix = quote(name, safe="") + "="
    if isinstance(value, Column):
        return concat(lit(prefix), percent_encode(value))
    return lit(
        prefix
        + quote(str(value).lower() if isinstance(value, bool) else str(value), safe="")
    )


def extract_url_host(url: Column | str) -> Column:
    """Extract the raw text between the first ``://`` and the next slash, or an empty string if there is no ``://``."""
    return regexp_extract(url, "://([^/]*)", 1)
