"""A small test source and helpers for building its landed records."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tideweir import Cursor, Parent, Resource, Source

RUN_DATE = date(2024, 2, 1)

SHOP_SOURCE = Source(
    name="shop",
    scope="shop_id",
    resources=[
        Resource("orders", where={"state": "open"}, cursor=Cursor("changed_at")),
        Resource(
            "notes",
            path="orders/{order_no}/notes",
            parent=Parent("orders", link={"order_no": "number"}),
        ),
    ],
)
ORDERS_SOURCE = SHOP_SOURCE.only("orders")

LANDED_SCHEMA = "shop_id bigint, order_no bigint, fetch_seq bigint, payload string"


def order(order_id: int, day: int, **fields) -> dict:
    """Build an open order updated on ``day`` of January 2024. The lookback window for ``RUN_DATE`` starts on day 2."""
    return {
        "id": order_id,
        "number": order_id * 10,
        "state": "open",
        "changed_at": f"2024-01-{day:02}T00:00:00Z",
        **fields,
    }


def landed(
    spark: SparkSession, *records, shop_id: int = 1, order_no: int | None = None
) -> DataFrame:
    """Create a DataFrame of landed records in fetch order. Strings are used as raw payloads."""
    payloads = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    rows = [
        (shop_id, order_no, fetch_seq, payload)
        for fetch_seq, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1)
