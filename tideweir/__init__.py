"""Incremental ingestion on Spark: merge REST API records into tables, run SQL models and write verified exports."""

from tideweir.operators.evolution import SchemaConflict
from tideweir.plans.api_load import load_from_api, load_responses
from tideweir.plans.flow import Flow
from tideweir.plans.loader import Loader
from tideweir.plans.models import Model, query, read_models, run_models
from tideweir.session import build_session, configure
from tideweir.sources.frames import land_rows
from tideweir.sources.http import Client
from tideweir.sources.replay import Recording
from tideweir.sources.rest import IncompleteListing, scan_dependent_resource, rest_scan
from tideweir.sources.spec import Cursor, Parent, Resource, Source
from tideweir.storage.dataset import Dataset
from tideweir.storage.exports import (
    ExportMismatch,
    export_tables,
    export_verified,
    parquet_glob_scan,
)
from tideweir.storage.object_store import ObjectStore

__all__ = [
    "Client",
    "Cursor",
    "Dataset",
    "ExportMismatch",
    "Flow",
    "IncompleteListing",
    "Loader",
    "Model",
    "ObjectStore",
    "Parent",
    "Recording",
    "Resource",
    "SchemaConflict",
    "Source",
    "build_session",
    "configure",
    "export_tables",
    "export_verified",
    "land_rows",
    "load_from_api",
    "load_responses",
    "parquet_glob_scan",
    "query",
    "read_models",
    "run_models",
]
