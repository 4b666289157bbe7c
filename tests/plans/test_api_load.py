from __future__ import annotations

import pytest

from tests.comparison import collect_sorted_rows
from tests.fake_api import TOKEN, FakeApi
from tests.landing import ORDERS_SOURCE, RUN_DATE, SHOP_SOURCE, order
from tideweir import Client, Flow, IncompleteListing, Loader, Model, load_from_api
from tideweir.plans.api_load import REQUESTS_TABLE, UNLOADED_TABLE

ONE = "https://one.example"
TWO = "https://two.example"


@pytest.fixture
def shops(spark):
    return spark.createDataFrame(
        [(1, ONE), (2, TWO)], "shop_id bigint, base_url string"
    )


def test_incomplete_scope_is_skipped_and_loaded_by_next_run(dataset, shops, tmp_path):
    records_by_url = {
        f"{ONE}/orders": [order(1, 5), order(2, 9, state="closed")],
        f"{ONE}/orders/10/notes": [{"id": n} for n in range(250)],
        f"{TWO}/orders": [order(3, 7), order(4, 8)],
        f"{TWO}/orders/30/notes": [{"id": 300}],
    }
    api = FakeApi(records_by_url, tmp_path / "log", broken=["orders/40/notes"])
    client = Client(TOKEN, api, max_connections=2, max_attempts=1)
    model = Model(
        "note_counts",
        "SELECT _orders_id, count(*) AS n FROM notes GROUP BY ALL",
        "table",
    )
    flow = Flow(
        Loader(SHOP_SOURCE, dataset, RUN_DATE), [model], str(tmp_path / "exports")
    )

    assert collect_sorted_rows(flow.from_api(shops, client)["note_counts"]) == [
        (1, 250)
    ]
    assert collect_sorted_rows(dataset.read("orders"), "id") == [(1,)]
    assert collect_sorted_rows(
        dataset.read(UNLOADED_TABLE), "shop_id", "order_no", "outcome", "resume_page"
    ) == [(2, 40, "failed_page", 1)]

    api.broken.clear()
    n_previous_requests = len(api.requests())
    assert collect_sorted_rows(flow.from_api(shops, client)["note_counts"]) == [
        (1, 250),
        (3, 1),
    ]
    assert sorted(api.requests()[n_previous_requests:][:2]) == [
        f"{ONE}/orders?per_page=100&state=open&since=2024-01-05T00%3A00%3A00Z",
        f"{TWO}/orders?per_page=100&state=open&since=2024-01-02T00%3A00%3A00Z",
    ]
    request_log = dataset.read(REQUESTS_TABLE).collect()
    assert sorted(row.url for row in request_log) == sorted(api.requests())
    assert TOKEN not in repr(request_log)


def test_replace_mode_fails_when_any_scope_is_incomplete(dataset, shops, tmp_path):
    client = Client(
        TOKEN,
        FakeApi({}, tmp_path / "log", broken=[TWO]),
        max_connections=1,
        max_attempts=1,
    )
    source = ORDERS_SOURCE.changed("orders", write_mode="replace", cursor=None)
    with pytest.raises(IncompleteListing):
        load_from_api(Loader(source, dataset, RUN_DATE), shops, client)
    assert dataset.version == 0
