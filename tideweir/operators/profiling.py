"""Profiling of JSON records: type counts per field path, and schema drift between runs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lag

from tideweir.functions.json import JsonValue, json_type_sql
from tideweir.functions.times import format_timestamp_sql, parse_timestamp_sql
from tideweir.session import checkpoint, materialize, materialize_with_metrics

# Number of nesting levels traversed per scan. Deeper records are rare and require an additional scan.
LEVELS_PER_SCAN = 5

_KEY_COLUMNS = [f"key{level}" for level in range(1, LEVELS_PER_SCAN + 1)]
_PATH_SQL = f"concat(prefix, slice(array({', '.join(_KEY_COLUMNS)}), 1, depth))"


def count_leaves(
    records: DataFrame,
    by: Sequence[str] = (),
    tells_times: bool = False,
    max_depth: float = math.inf,
) -> DataFrame:
    """Count the leaf values of the VARIANT column ``record`` by ``path`` and ``json_type``.

    A path is an array of field names, with null marking an array element. The first leaf of an
    object or array also represents that container, so a leaf counts toward its ancestors starting at level
    ``counts_from``. Values are aggregated in the task that parsed them; only counts are shuffled.

    If ``tells_times`` is set, RFC 3339 strings get the type ``time``, or ``respelled time`` if they aren't in
    canonical UTC format. Scanning stops at ``max_depth``, where objects and arrays are counted as leaves.
    """
    roots = _select_roots(records, by)
    scan_results = []
    while True:
        leaves = _descend(roots, by)
        counts, metrics = materialize_with_metrics(
            _count_by_path_and_type(leaves, by, tells_times),
            goes_deeper=bool_or("is_cut_off"),
        )
        scan_results.append(counts)
        if (
            not metrics["goes_deeper"]
            or len(scan_results) * LEVELS_PER_SCAN >= max_depth
        ):
            return reduce(DataFrame.union, scan_results)
        deepest_leaves = leaves.where(f"depth = {LEVELS_PER_SCAN}")
        roots = checkpoint(
            deepest_leaves.selectExpr(*by, f"{_PATH_SQL} AS prefix", "leaf AS value")
        )


def count_shallow_leaves(
    records: DataFrame, by: Sequence[str] = (), tells_times: bool = False
) -> DataFrame:
    """Lazily build the first scan of :func:`count_leaves`. The result is complete if no row has ``is_cut_off`` set."""
    return _count_by_path_and_type(
        _descend(_select_roots(records, by), by), by, tells_times
    )


def _select_roots(records: DataFrame, by: Sequence[str]) -> DataFrame:
    return records.selectExpr(
        *by, "cast(array() AS array<string>) AS prefix", "record AS value"
    )


def _count_by_path_and_type(
    leaves: DataFrame, by: Sequence[str], tells_times: bool
) -> DataFrame:
    tagged_df = leaves.selectExpr("*", f"{JsonValue('leaf').type_tag()} AS tag")
    text_df = tagged_df.selectExpr(
        "*", f"CASE WHEN {tells_times} AND tag = 'ST' THEN string(leaf) END AS text"
    )
    is_canonical_timestamp = f"CASE WHEN substr(text, 11, 1) = 'T' THEN {format_timestamp_sql(parse_timestamp_sql('text'))} = text END"
    timestamp_type_sql = (
        "CASE is_usual_time WHEN true THEN 'time' WHEN false THEN 'respelled time' END"
    )
    return (
        text_df.groupBy(
            *by,
            "prefix",
            *_KEY_COLUMNS,
            "depth",
            "fork",
            "tag",
            expr(f"{is_canonical_timestamp} AS is_usual_time"),
        )
        .count()
        .selectExpr(
            *by,
            f"{_PATH_SQL} AS path",
            "size(prefix) + fork AS counts_from",
            f"coalesce({timestamp_type_sql}, {json_type_sql('tag')}) AS json_type",
            "count AS n_values",
            f"depth = {LEVELS_PER_SCAN} AND tag IN ('OB', 'AR') AS is_cut_off",
        )
    )


def _descend(roots: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode one scan's levels into a row per ``leaf``. ``fork`` is the deepest level with a preceding sibling."""
    levels = range(1, LEVELS_PER_SCAN + 1)
    reversed_levels = levels[::-1]
    lateral_joins = "".join(
        f", LATERAL variant_explode_outer(level{n - 1}.value) level{n}"
        for n in levels[1:]
    )
    query = f"""
        SELECT {", ".join(f"level0.{name}" for name in (*by, "prefix"))},
               {", ".join(f"level{n}.key AS key{n}" for n in levels)},
               CASE {" ".join(f"WHEN level{n}.pos >= 0 THEN {n}" for n in reversed_levels)} END AS depth,
               CASE {" ".join(f"WHEN level{n}.pos > 0 THEN {n}" for n in reversed_levels)} ELSE 1 END AS fork,
               coalesce({", ".join(f"level{n}.value" for n in reversed_levels)}) AS leaf
        FROM {{values}} level0, LATERAL variant_explode(level0.value) level1 {lateral_joins}"""
    return roots.sparkSession.sql(query, values=roots)


def profile_fields(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count every value below the root of the VARIANT column ``record``, grouped by the ``by`` columns.

    Returns ``by``, ``field_path`` (e.g. ``labels[].name``), ``json_type`` and ``n_values``.
    """
    path_segments_sql = (
        "transform(slice(path, 1, level), step -> coalesce(concat('.', step), '[]'))"
    )
    return (
        count_leaves(records, by)
        .selectExpr("*", "explode(sequence(counts_from, size(path))) AS level")
        .selectExpr(
            *by,
            f"regexp_replace(array_join({path_segments_sql}, ''), '^[.]', '') AS field_path",
            "if(level = size(path), json_type, if(path[level] IS NULL, 'array', 'object')) AS json_type",
            "n_values",
        )
        .groupBy(*by, "field_path", "json_type")
        .agg(F.sum("n_values").alias("n_values"))
    )


def detect_schema_drift(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find top-level fields of the VARIANT column ``record`` whose types changed since the group's previous ``run_no``.

    Returns ``old_types`` and ``new_types``, which exclude null values, and a ``change_type`` of
    ``added``, ``dropped`` or ``retyped``.
    """
    fields = records.sparkSession.sql(
        f"""SELECT DISTINCT {", ".join(by)}, run_no, key AS field_name, {JsonValue("value").type_tag()} AS tag
            FROM {{records}}, LATERAL variant_explode(record)""",
        records=records,
    )
    types_sql = f"array_join(sort_array(collect_set(nullif({json_type_sql('tag')}, 'null'))), ',')"
    field_types = materialize(
        fields.groupBy(*by, "run_no", "field_name").agg(
            expr(f"nullif({types_sql}, '') AS types")
        )
    )
    previous_run = lag("run_no").over(Window.partitionBy(*by).orderBy("run_no"))
    runs = field_types.select(*by, "run_no").distinct()
    run_pairs = runs.withColumn("earlier_run", previous_run).where(
        "earlier_run IS NOT NULL"
    )
    previous_df = field_types.toDF(*by, "earlier_run", "field_name", "old_types").join(
        run_pairs, [*by, "earlier_run"]
    )
    current_df = field_types.toDF(*by, "run_no", "field_name", "new_types").join(
        run_pairs, [*by, "run_no"]
    )
    change_type_sql = "CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'dropped' ELSE 'retyped' END"
    return (
        previous_df.join(current_df, [*by, "run_no", "field_name"], "full")
        .where("old_types IS DISTINCT FROM new_types")
        .selectExpr(
            *by,
            "run_no",
            "field_name",
            "old_types",
            "new_types",
            f"{change_type_sql} AS change_type",
        )
    )
