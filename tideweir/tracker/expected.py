"""DuckDB reference queries that define each job's expected result for the tests.

Each query is in a ``.sql`` file named after the job, next to its module. It reads the input tables by
name, and may use the views in ``expected_views`` and the strictly typed ``json_*`` macros below.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).with_name("expected_views")

_RFC_3339_PATTERN = r"^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)(Z|[+-]([01]\d|2[0-3]):[0-5]\d)$"

# Each macro takes a JSON document and a path, and returns null on a type mismatch.
_JSON_MACROS = {
    "json_integer": "CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN try_cast({text} AS BIGINT) END",
    "json_number": "CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({text} AS DOUBLE) END",
    "json_boolean": "CASE WHEN {kind} = 'BOOLEAN' THEN {text} = 'true' END",
    "json_text": "CASE WHEN {kind} = 'VARCHAR' THEN {text} END",
    "json_list": "CASE WHEN {kind} = 'ARRAY' THEN json_extract({text}, '$[*]') END",
    "json_time": r"""(try_cast(regexp_extract({text}, '{rfc_3339}', 1) AS TIMESTAMP) - to_minutes(coalesce(
        60 * try_cast(regexp_extract({text}, '([+-]..):..$', 1) AS INTEGER)
        + try_cast(regexp_replace({text}, '.*([+-])..:(..)$', '\1\2') AS INTEGER), 0)))""",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_JSON_MACROS)})\(([\w.]+, '[^']*')\)")


def get_expected_sql(job: Callable) -> str | None:
    """Return a self-contained query for the expected rows of ``job``, or ``None`` if it has no fixed result."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        expand_sql(sql_path.read_text(encoding="utf-8")) if sql_path.exists() else None
    )


def expand_sql(query: str) -> str:
    """Prepend the views that ``query`` depends on as CTEs and expand the ``json_*`` macros."""
    sql, ctes = f"SELECT * FROM (\n{query}\n)", []
    for view_path in sorted(_VIEWS_DIR.glob("*.sql"), reverse=True):
        name = view_path.stem.partition("_")[2]
        if any(re.search(rf"\b{name}\b", text) for text in (sql, *ctes)):
            ctes.insert(
                0, f"{name} AS MATERIALIZED (\n{view_path.read_text(encoding='utf-8')})"
            )
    sql = "WITH " + ",\n".join(ctes) + "\n" + sql if ctes else sql
    return _MACRO_CALL_PATTERN.sub(_written_out, sql)


def _written_out(call: re.Match) -> str:
    macro_name, args = call.groups()
    return _JSON_MACROS[macro_name].format(
        kind=f"json_type({args})",
        text=f"json_extract_string({args})",
        rfc_3339=_RFC_3339_PATTERN,
    )
