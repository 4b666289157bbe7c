from __future__ import annotations

import pytest

from tideweir import Cursor, Parent, Resource, Source


def test_resource_settings_override_defaults_and_params_are_merged():
    custom_resource = Resource(
        "b", path="x/y", params={"sort": "new"}, key="code", write_mode="append"
    )
    source = Source(
        "s", ["a", custom_resource], params={"per_page": 100, "sort": "old"}
    )
    assert (source["a"].path, source["a"].key, source["a"].write_mode) == (
        "a",
        ("id",),
        "merge",
    )
    assert (source["b"].path, source["b"].key, source["b"].write_mode) == (
        "x/y",
        ("code",),
        "append",
    )
    assert source["b"].params == {"per_page": 100, "sort": "new"}


@pytest.mark.parametrize(
    "resources",
    [
        ["a", "a"],
        ["a__b"],
        ["../a"],
        [Resource("a", write_mode="upsert")],
        [Resource("a", path="a/{n}")],
        [
            Resource("a", cursor=Cursor()),
            Resource("b", "{n}", write_mode="replace", parent=Parent("a", {"n": "id"})),
        ],
        [Resource("b", path="a/{n}", parent=Parent("a", {"n": "id"})), "a"],
    ],
)
def test_rejects_invalid_source_spec(resources):
    with pytest.raises(ValueError):
        Source("s", resources)
