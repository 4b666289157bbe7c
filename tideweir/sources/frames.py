"""Convert any DataFrame to landed records, so database tables and files can be loaded like API endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct, to_json

from tideweir.functions.text import quoted
from tideweir.session import materialize

_RFC_3339_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def land_rows(df: DataFrame, listing_columns: Sequence[str]) -> DataFrame:
    """Serialize each row to a JSON ``payload``, keeping ``listing_columns`` (the scope and any link columns) separate.

    The result is materialized so that every step of the load sees the same records with the same ``fetch_seq``.
    """
    record = struct(
        *(quoted(name) for name in df.columns if name not in listing_columns)
    )
    fetch_seq = monotonically_increasing_id().alias("fetch_seq")
    return materialize(
        df.select(
            *listing_columns,
            fetch_seq,
            to_json(record, _RFC_3339_OPTIONS).alias("payload"),
        )
    )
