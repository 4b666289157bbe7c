"""SQL models: named queries over a dataset, materialized as views or tables that downstream models can read."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from importlib.resources.abc import Traversable
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tideweir.functions.text import quoted
from tideweir.storage.dataset import Dataset

logger = logging.getLogger(__name__)

_MODEL_FILE_PATTERN = re.compile(
    r"(?P<order>\d+)_(?P<name>\w+)\.(?P<kept_as>view|table)\.sql"
)


@dataclass(frozen=True)
class Model:
    """A SQL query that references the dataset's tables and upstream models by name."""

    name: str
    sql: str
    kept_as: Literal["view", "table"] = "view"

    def __post_init__(self) -> None:
        if (
            not self.name.isidentifier()
            or self.name.startswith("_")
            or self.kept_as not in ("view", "table")
        ):
            raise ValueError(
                f"a model needs a plain name and is kept as a view or a table: {self.name!r}"
            )


def read_models(directory: Traversable) -> list[Model]:
    """Read models from files named like ``20_issue_threads.table.sql``, sorted by numeric prefix."""
    entries = []
    for file in directory.iterdir():
        if match := _MODEL_FILE_PATTERN.fullmatch(file.name):
            model = Model(
                match["name"], file.read_text(encoding="utf-8"), match["kept_as"]
            )
            entries.append((int(match["order"]), file.name, model))
        elif file.name.endswith(".sql"):
            raise ValueError(
                f"{file.name} is not named <order>_<name>.<view or table>.sql"
            )
    return [model for _, _, model in sorted(entries)]


def run_models(dataset: Dataset, models: Sequence[Model]) -> None:
    """Run the models in order, replacing their previous versions. If any model fails, nothing is committed."""
    if conflicts := {model.name.lower() for model in models} & {
        table.lower() for table in dataset.raw_tables
    }:
        raise ValueError(
            f"a model cannot take the name of a raw table: {', '.join(sorted(conflicts))}"
        )
    session = _create_isolated_session(dataset)
    with dataset.transaction() as transaction:
        for model in models:
            transaction.define_model(model.name, model.sql)
            if model.kept_as == "view":
                _create_view(session, model.name, model.sql)
                transaction.drop(model.name)
            else:
                stored_table = transaction.replace(model.name, session.sql(model.sql))
                stored_table.read(session).createOrReplaceTempView(quoted(model.name))


def query(dataset: Dataset, sql: str) -> DataFrame:
    """Run a SQL query against the dataset's tables and views."""
    return _create_isolated_session(dataset).sql(sql)


def _create_isolated_session(dataset: Dataset) -> SparkSession:
    """Register the dataset's tables and views in a new session, avoiding name collisions with the caller's views."""
    session = dataset.spark.newSession()
    for name, value in dataset.spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    for table in dataset:
        dataset.read(table, session).createOrReplaceTempView(quoted(table))
    # Views may depend on each other in any order, so retry until no more resolve. A view broken by a
    # later change is skipped so that it cannot block the run that fixes it.
    pending, previous_count = dataset.views, None
    while len(pending) != previous_count:
        previous_count = len(pending)
        for name in list(pending):
            with suppress(AnalysisException):
                _create_view(session, name, pending[name])
                del pending[name]
    if pending:
        logger.warning("these views no longer resolve: %s", ", ".join(pending))
    return session


def _create_view(session: SparkSession, name: str, sql: str) -> None:
    session.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS\n{sql}")
