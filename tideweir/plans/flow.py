"""End-to-end pipeline: load records into raw tables, run the models and write verified exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tideweir.plans.api_load import load_from_api
from tideweir.plans.loader import Loader
from tideweir.plans.models import Model, run_models
from tideweir.session import run_concurrently
from tideweir.sources.http import Client
from tideweir.sources.replay import Recording
from tideweir.storage.exports import export_path, export_verified
from tideweir.storage.object_store import ObjectStore


@dataclass(frozen=True)
class Flow:
    """Loads a source, runs the models, and exports each table model to ``<export_location>/<dataset>/<name>.parquet``.

    Both entry points return the exports as read back from storage. If an export does not match its
    model, they raise ``ExportMismatch`` and that model's previous export stays published.
    """

    loader: Loader
    models: Sequence[Model]
    export_location: str
    store: ObjectStore | None = None

    def from_landed(
        self, run_no: int, landed_dfs: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Run the pipeline on the landed records of a single run."""
        self.loader.load(run_no, landed_dfs)
        return self._publish()

    def from_api(
        self, scopes: DataFrame, client: Client | Recording
    ) -> dict[str, DataFrame]:
        """Run the pipeline on records fetched incrementally from the API."""
        load_from_api(self.loader, scopes, client)
        return self._publish()

    def _publish(self) -> dict[str, DataFrame]:
        run_models(self.loader.dataset, self.models)
        tables = [model.name for model in self.models if model.kept_as == "table"]
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.loader.dataset.spark,
                    [partial(self._export, t) for t in tables],
                ),
            )
        )

    def _export(self, table: str) -> DataFrame:
        dataset = self.loader.dataset
        uri = export_path(self.export_location, dataset.name, table)
        return export_verified(dataset.read(table), uri, self.store)
