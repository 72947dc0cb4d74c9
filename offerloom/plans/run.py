"""The context for one run of a query or job: its configuration, inputs and output locations."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from offerloom.config import Config, Sources
from offerloom.functions.lineage import scratch_folder
from offerloom.plans.marketplace import Marketplace
from offerloom.plans.snapshot import USER_TABLES, SnapshotMarketplace
from offerloom.sources.feeds import FeedPoller
from offerloom.sources.files import HadoopDirectory
from offerloom.sources.readers import SourceTables
from offerloom.sources.serving import (
    ParquetServingTable,
    ServingTable,
    open_serving_table,
)
from offerloom.sources.tables import TableSpec, TableSet

log = logging.getLogger(__name__)

# Dry runs use fixed timestamps so that their results are comparable.
DRY_RUN_TIMESTAMPS = {
    "run_time": datetime(2025, 1, 6, tzinfo=UTC),
    "merge_since": datetime(2024, 10, 1, tzinfo=UTC),
    "backtest_cut": datetime(2024, 7, 15, tzinfo=UTC),
}

ConfigSource = Config | str | os.PathLike[str]


def build_dry_run_config(folder: str | os.PathLike[str]) -> Config:
    """Build a default configuration that reads from a folder of Parquet tables.

    All output goes to a new folder in shared storage, with a copy of `past_recommendations` as the serving table.
    """
    return Config(Sources(folder=os.fspath(folder)), **DRY_RUN_TIMESTAMPS)


def resolve_config(source: ConfigSource) -> Config:
    """Return `source` if it is a `Config`, otherwise a dry-run configuration for that folder."""
    return source if isinstance(source, Config) else build_dry_run_config(source)


class Run:
    """The configuration, inputs and outputs of a plan. Passing a folder instead of a `Config` creates a dry run."""

    def __init__(self, spark: SparkSession, source: ConfigSource) -> None:
        self.spark = spark
        self.config = resolve_config(source)
        self.sources = SourceTables(spark, self.config.sources)
        self.stamp = f"{self.config.run_time.astimezone(UTC):%Y%m%dT%H%M%S.%f}"
        self._attempt = f"{self.stamp}-{uuid.uuid4().hex[:12]}"

    @cached_property
    def market(self) -> Marketplace:
        """The derived tables, backed by the user snapshot if one is configured."""
        sources = self.sources.narrowed()
        snapshot_path = self.config.sources.user_snapshot
        if snapshot_path:
            return SnapshotMarketplace(
                sources, TableSet(self.spark, snapshot_path, USER_TABLES).current()
            )
        return Marketplace(sources)

    @cached_property
    def folder(self) -> str:
        """The work folder for all output but the serving table. If not configured, `scratch_space` cleans it up."""
        return (
            self.config.work_folder
            or f"{scratch_folder(self.spark)}/trial-{self._attempt}"
        ).rstrip("/")

    @cached_property
    def poller(self) -> FeedPoller:
        """The poller that feeds source tables to this run's streams. Runs with the same work folder share feeds."""
        return FeedPoller(
            self.spark, f"{self.folder}/feeds", self.sources, self.config.streaming
        )

    @cached_property
    def serving(self) -> ServingTable:
        """The writable serving table."""
        if self.config.serving:
            return open_serving_table(self.spark, self.config.serving)
        serving_copy = ParquetServingTable(self.spark, f"{self.folder}/serving")
        if not serving_copy.publications():
            serving_copy.replace(
                self.sources["past_recommendations"], ["past_recommendations"]
            )
        return serving_copy

    @cached_property
    def served(self) -> DataFrame:
        """The rows of the serving table, for read-only reports."""
        return (
            self.serving.read()
            if self.config.serving
            else self.sources["past_recommendations"]
        )

    def outputs(self, name: str, table_specs: Mapping[str, TableSpec]) -> TableSet:
        """Return the named table set in the work folder."""
        return TableSet(self.spark, f"{self.folder}/{name}", table_specs)

    def report(self, name: str, metrics: Any) -> None:
        """Log metrics and write them as JSON to this attempt's report folder."""
        log.info("%s: %s", name, metrics)
        HadoopDirectory(
            self.spark, f"{self.folder}/reports/{self._attempt}"
        ).create_json(f"{name}.json", metrics)
