"""Load a source from paginated API responses, either recorded or fetched live.

Each scope is loaded atomically. If any of its required listings is incomplete, its tables and cursors
are left unchanged, so the next run requests the same records again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tideweir.operators.projections import with_literals, union_with_source, union_all
from tideweir.plans.loader import Loader
from tideweir.session import materialize, temporary_steps
from tideweir.sources.http import Client
from tideweir.sources.pages import Listings
from tideweir.sources.replay import Recording
from tideweir.sources.rest import IncompleteListing, fetch_listings, plan_requests

# Incomplete listings that blocked a scope from loading, each with the page to resume from.
UNLOADED_TABLE = "_unloaded"

# Log of every request attempt in a live load, without response bodies.
REQUESTS_TABLE = "_requests"

# Returns a resource's listings, given its name and, for a child resource, the listings its parents require.
ListingReader = Callable[[str, DataFrame | None], Listings]


def load_responses(loader: Loader, run_no: int, responses: DataFrame) -> None:
    """Load a recorded response log as one run."""
    with temporary_steps(loader.dataset.spark):
        listings = Listings.land(responses, loader.source)
        landed_dfs, incomplete_df = _read_complete_scopes(
            loader, run_no, lambda name, child_listings: listings
        )
        loader.load(run_no, landed_dfs, logs={UNLOADED_TABLE: incomplete_df})


def load_from_api(loader: Loader, scopes: DataFrame, client: Client | Recording) -> int:
    """Fetch changes since the saved cursors, load them as the next run, and return the run number.

    ``scopes`` has one row per scope, with its ``base_url``. Pass a ``Recording`` as ``client`` to replay responses.
    """
    source = loader.source
    run_no = loader.next_run_no
    logs = []

    def fetch_resource(name: str, child_listings: DataFrame | None) -> Listings:
        requests = plan_requests(
            source,
            name,
            scopes,
            loader.run_date,
            loader.saved_cursors(name),
            child_listings,
        )
        is_replay = isinstance(client, Recording)
        logs.append(
            client.fetch_listings(requests)
            if is_replay
            else fetch_listings(requests, client)
        )
        return Listings.land(logs[-1], source)

    with temporary_steps(loader.dataset.spark):
        landed_dfs, incomplete_df = _read_complete_scopes(
            loader, run_no, fetch_resource
        )
        loader.load(
            run_no,
            landed_dfs,
            logs={
                UNLOADED_TABLE: incomplete_df,
                REQUESTS_TABLE: union_all(logs).drop("body"),
            },
        )
    return run_no


def _read_complete_scopes(
    loader: Loader, run_no: int, reader: ListingReader
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the landed records of fully fetched scopes and the incomplete listings of the remaining scopes."""
    source = loader.source
    landed_dfs = {}
    parent_dfs = {}
    incomplete_dfs = {}
    for name in (resource.name for resource in source.resources):
        child_listings = loader.listings_called_for(name, parent_dfs)
        listings = reader(
            name, None if child_listings is None else child_listings.drop("run_no")
        )
        required_df = (
            listings.scopes()
            if child_listings is None
            else child_listings.select(*source.listing_columns(name))
        )
        incomplete_dfs[name] = listings.unread(name, required_df)
        landed_dfs[name] = listings.records(name)
        if source.children(name):
            validated_df = loader.check(
                name, with_literals(landed_dfs[name], run_no=run_no)
            )
            parent_dfs[name] = loader.select(
                name, validated_df, child_listings, [run_no]
            )

    incomplete_df = materialize(union_with_source(incomplete_dfs, "resource_name"))
    if any(resource.write_mode == "replace" for resource in source.resources) and (
        failure := incomplete_df.first()
    ):
        raise IncompleteListing(
            f"a table cannot be replaced from part of its records: {failure.asDict()}"
        )
    blocked_scopes = incomplete_df.select(source.scope)
    return {
        name: df.join(blocked_scopes, source.scope, "left_anti")
        for name, df in landed_dfs.items()
    }, incomplete_df
