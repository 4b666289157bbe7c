"""Mapping of JSON field names to column names that cannot collide or fail a load."""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection, Iterable

from tideweir.functions.text import caseless

PATH_SEPARATOR = "__"

# Holds the raw JSON of any record with a field that is not mapped to a column.
RAW_RECORD_COLUMN = "_whole_record"

# Names reserved for parent keys, array positions and elements, companion columns, and Spark's reader metadata.
_RESERVED_NAME_PATTERN = r"\A(?:_pos(?:_\d+)?|_value|_tmp_metadata_row_index)\Z|\A_(?:parent|unreadable)_|(?:as_given|\[\])\Z"
# Names that would make a flattened path ambiguous.
_PATH_LIKE_PATTERN = r"__|_\Z"


def get_ancestor_names(qualified_names: Iterable[str]) -> set[str]:
    """Return the qualified names of the tables, objects and arrays that contain the given columns."""
    paths = [name.split(PATH_SEPARATOR) for name in qualified_names]
    return {
        PATH_SEPARATOR.join(path[:depth])
        for path in paths
        for depth in range(1, len(path))
    }


class FieldNameResolver:
    """Resolves a batch's field names consistently with ``stored_columns``, given as ``<table>__<column>``.

    A field keeps its name unless it is reserved, looks like a path when flattening is enabled, or differs only
    in case from a previously assigned name (Spark is case-insensitive). Such names get a checksum suffix.
    """

    def __init__(self, stored_columns: Collection[str] = (), will_flatten: bool = True):
        self._stored = {*stored_columns, *get_ancestor_names(stored_columns)}
        self._spellings = {caseless(name): name for name in self._stored}
        self._unusable = re.compile(
            (
                f"{_RESERVED_NAME_PATTERN}|{_PATH_LIKE_PATTERN}"
                if will_flatten
                else _RESERVED_NAME_PATTERN
            ),
            re.IGNORECASE,
        )

    def choose(
        self, parent_path: str, fields: Iterable[str], used_names: Iterable[str] = ()
    ) -> dict[str, str]:
        """Map each field of the object at ``parent_path`` to a column name. Earlier fields take precedence."""
        column_names = {}
        used_names = set(map(caseless, used_names))
        for field in fields:
            name = field
            if (
                self._unusable.search(field)
                or parent_path + PATH_SEPARATOR + _add_checksum_suffix(field)
                in self._stored
            ):
                name = _add_checksum_suffix(field)
            while caseless(name) in used_names or not self.claim(parent_path, name):
                name = _add_checksum_suffix(name)
            column_names[field] = name
            used_names.add(caseless(name))
        return column_names

    def claim(self, parent_path: str, name: str) -> bool:
        """Reserve ``name`` under ``parent_path``. Return False if it is already reserved with different casing."""
        qualified_name = parent_path + PATH_SEPARATOR + name
        return (
            self._spellings.setdefault(caseless(qualified_name), qualified_name)
            == qualified_name
        )


def _add_checksum_suffix(name: str) -> str:
    return f"{re.sub('_+', '_', name).rstrip('_')}_{zlib.crc32(name.encode(errors='replace')):08x}"
