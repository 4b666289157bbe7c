"""Replay recorded responses to rerun or test a load without contacting the server."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tideweir.functions.json import is_json_sql
from tideweir.operators.merge import get_latest_per_key
from tideweir.operators.ordering import with_global_row_number
from tideweir.session import materialize, materialize_with_metrics

_NEXT_LINK_PATTERN = r'<([^>]*)>[^<]*\brel="next"'


@dataclass(frozen=True)
class Recording:
    """Offline replacement for a :class:`~tideweir.sources.http.Client`. Lookups are joins, so it scales to any size.

    Attributes:
        answers: The response to replay for each ``url``.
        links: Each ``url`` in ``answers``, with its ``next_url`` and its position in the recording as ``page_seq``.
    """

    answers: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, responses_df: DataFrame) -> Recording:
        """Build a recording from a log with ``response_id``, ``url``, ``http_status``, ``link_header`` and ``body``.

        Mirrors client retries by keeping each URL's first response with status 200 and a JSON array body.
        """
        is_valid = (
            rf"http_status = 200 AND body RLIKE r'\A\s*\[' AND {is_json_sql('body')}"
        )
        valid_df = responses_df.where(is_valid).select(
            "url", "response_id", "http_status", "link_header", "body"
        )
        deduped_df = materialize(
            get_latest_per_key(
                valid_df.selectExpr("*", "~response_id AS age"), ["url"], ["age"]
            ).drop("age")
        )
        next_url_sql = f"get(regexp_extract_all(link_header, r'{_NEXT_LINK_PATTERN}'), 0) AS next_url"
        links_df = with_global_row_number(
            deduped_df.selectExpr("url", "response_id", next_url_sql),
            [col("response_id")],
            "page_seq",
        )
        return cls(deduped_df, materialize(links_df.drop("response_id")))

    def fetch_listings(self, requests_df: DataFrame) -> DataFrame:
        """Replay every page of each ``url`` and return the response log, preserving the other columns.

        A URL with no recorded response yields a failed page, and a link cycle ends on a page that still has
        a next link, so neither listing counts as complete. Pointer jumping doubles the pages covered in each
        iteration, so long listings need few iterations.
        """
        listing_columns = [name for name in requests_df.columns if name != "url"]
        pages_df = requests_df.withColumn("page_no", lit(1))
        jumps_df = self.links.where("next_url IS NOT NULL").select("url", "next_url")
        stride = 1
        while True:
            next_pages_df = pages_df.join(jumps_df, "url").selectExpr(
                *listing_columns, "next_url AS url", f"page_no + {stride} AS page_no"
            )
            reachable_df = (
                pages_df.unionByName(next_pages_df)
                .groupBy(*listing_columns, "url")
                .agg(F.min("page_no").alias("page_no"))
            )
            pages_df, metrics = materialize_with_metrics(
                reachable_df, longest=F.max("page_no")
            )
            if (metrics["longest"] or 0) < (stride := 2 * stride):
                return pages_df.join(self.links.drop("next_url"), "url", "left").join(
                    self.answers, "url", "left"
                )
            jumps_df = materialize(
                jumps_df.toDF("url", "via")
                .join(jumps_df.toDF("via", "next_url"), "via")
                .drop("via")
            )
