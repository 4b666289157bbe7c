from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tideweir.sources.rest import render_requests


def build_urls(spark, rows, template, params):
    requests_df = render_requests(
        spark.createDataFrame(rows, "base_url string, name string"), template, params
    )
    return [row.url for row in requests_df.collect()]


def test_percent_encodes_values_and_preserves_base_url(spark):
    rows = [("https://H.example/a%20b", "x y/ü+&"), ("https://h.example/", "z")]
    assert build_urls(
        spark, rows, "/labels/{name}", {"q": col("name"), "all": True, "a b": "c:d"}
    ) == [
        "https://H.example/a%20b/labels/x%20y%2F%C3%BC%2B%26?q=x%20y%2F%C3%BC%2B%26&all=true&a%20b=c%3Ad",
        "https://h.example/labels/z?q=z&all=true&a%20b=c%3Ad",
    ]


def test_omits_null_query_parameters(spark):
    rows = [("https://h.example", None)]
    assert build_urls(spark, rows, "labels", {"q": col("name"), "page": None}) == [
        "https://h.example/labels"
    ]


def test_null_path_parameter_raises(spark):
    with pytest.raises(SparkRuntimeException, match="no value for {name}"):
        build_urls(spark, [("https://h.example", None)], "labels/{name}", {})
