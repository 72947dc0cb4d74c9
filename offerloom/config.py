"""Run configuration: sources, serving table, training and streaming settings."""

from __future__ import annotations

import itertools
import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Any


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or inconsistent."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Credentials are read from the named environment variables, not stored in the config."""

    url: str = field(repr=False)
    user_env: str | None = None
    password_env: str | None = None
    jdbc_class: str | None = None
    connections: int = 8

    def properties(self) -> dict[str, str]:
        """Return the JDBC connection properties, with credentials read from the environment."""
        properties = {"driver": self.jdbc_class} if self.jdbc_class else {}
        for name, env_var in (("user", self.user_env), ("password", self.password_env)):
            if env_var is None:
                continue
            if env_var not in os.environ:
                raise ConfigError(
                    f"environment variable {env_var} must hold the database {name}"
                )
            properties[name] = os.environ[env_var]
        return properties


@dataclass(frozen=True)
class Sources:
    """Location of the source tables.

    Tables are read from Parquet files under `folder`, from the `snapshot` directory written by the snapshot or extract
    job, from `database`, or otherwise from the Spark catalog. `tables` overrides the path or qualified name of
    individual tables.

    If `log_copies` is set, jobs read searches and orders from the replicas that the incremental extract maintains in
    that directory. If `user_snapshot` is set, they read contacts, searches, wishes and purchases from the user snapshot
    job's output there.
    """

    folder: str | None = None
    snapshot: str | None = None
    database: Database | None = None
    namespace: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    log_copies: str | None = None
    user_snapshot: str | None = None

    def __post_init__(self) -> None:
        if (
            sum(
                map(bool, (self.folder, self.snapshot, self.database or self.namespace))
            )
            > 1
        ):
            raise ConfigError(
                "sources are in only one of a folder, a snapshot, and a database or namespace"
            )

    def address(self, table: str) -> str:
        """Return the path or qualified name of a table."""
        if table in self.tables:
            return self.tables[table]
        if self.folder:
            return f"{self.folder.rstrip('/')}/{table}.parquet"
        return f"{self.namespace}.{table}" if self.namespace else table


@dataclass(frozen=True)
class Serving:
    """Where recommendations are published: Parquet under `folder`, `table` in `database`, or `table` in a `namespace`.

    `namespace` is a Spark catalog namespace. Its table is stored in `folder` if set, otherwise in the warehouse.
    """

    folder: str | None = None
    database: Database | None = None
    table: str = "recommendations"
    namespace: str | None = None

    def __post_init__(self) -> None:
        if bool(self.folder or self.namespace) == bool(self.database):
            raise ConfigError(
                "the serving table needs either a folder or a database, or else a catalog namespace"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of a factor model. Observed user-course pairs have loss weight `1 + alpha`, all other cells 1.

    By default vectors are solved exactly, which takes memory quadratic in the number of factors. Setting
    `gradient_steps` switches to the conjugate gradient solver, with that many steps per iteration for the course
    vectors; three is enough.
    """

    num_factors: int = 10
    regularization: float = 0.00001
    alpha: int = 10
    gradient_steps: int = 0

    def __post_init__(self) -> None:
        if self.num_factors < 1 or self.regularization <= 0:
            raise ConfigError(
                "a model needs at least one factor and a positive regularization"
            )
        if not isinstance(self.alpha, int) or self.alpha < 1:
            raise ConfigError("alpha must be a positive whole number")
        if not isinstance(self.gradient_steps, int) or self.gradient_steps < 0:
            raise ConfigError(
                "gradient_steps must be a whole number, or 0 for the exact solver"
            )


def settings_grid(**choices: Sequence[float]) -> tuple[ModelSettings, ...]:
    """Build a parameter grid from every combination of the given values. Omitted settings keep their defaults."""
    return tuple(
        ModelSettings(**dict(zip(choices, values)))
        for values in itertools.product(*choices.values())
    )


DEFAULT_GRID = settings_grid(num_factors=(5, 10), alpha=(10, 40))


@dataclass(frozen=True)
class Training:
    """Training and hyperparameter tuning settings for factor models.

    `rounds` is the number of ALS iterations when there is no tuning. A stream warm-starts from the saved model and runs
    `refresh_rounds` more iterations, in its first micro-batch with new wishes and then once every `retrain_every`.

    Tuning holds out `holdout_draws` random draws per user, for all users or for a sample if `holdout_fraction` is set.
    It compares the settings in `grid` by precision@k, where k is `precision_at`, at the iteration counts in
    `checkpoints`. Without a `grid`, the version-specific jobs evaluate only `model`, and the grid searches use
    `DEFAULT_GRID`. `wide_model` is a second, high-rank wish model.
    """

    model: ModelSettings = ModelSettings()
    wide_model: ModelSettings = ModelSettings(num_factors=100, gradient_steps=3)
    rounds: int = 10
    refresh_rounds: int = 2
    retrain_every: int = 24
    checkpoints: Sequence[int] = tuple(range(2, 40, 2))
    grid: Sequence[ModelSettings] | None = None
    precision_at: int = 4
    holdout_draws: int = 4
    holdout_fraction: float | None = None

    def __post_init__(self) -> None:
        if not self.checkpoints or not (self.grid is None or self.grid):
            raise ConfigError("tuning needs at least one checkpoint and one grid point")
        counts = (
            self.rounds,
            self.refresh_rounds,
            self.retrain_every,
            self.precision_at,
            self.holdout_draws,
        )
        if min(*counts, *self.checkpoints) < 1:
            raise ConfigError(
                "counts of rounds, batches, courses and hold-out draws must be positive"
            )


@dataclass(frozen=True)
class Streaming:
    """Input and trigger settings for streaming jobs.

    `inboxes` maps a table to the landing directory for its Parquet files, if that differs from the source table.
    Without a trigger `interval`, a stream processes the available data and stops. With `clean_up`, it deletes obsolete
    output that it has written since it started; readers of its tables must then finish within one micro-batch.

    Tables in `polled` need not be file-based. Their source is polled for new rows when a stream starts and, if it has
    an interval, every `poll_seconds`. Each poll re-reads the last `id_overlap` ids to pick up rows that were committed
    out of id order.
    """

    interval: str | None = None
    files_per_batch: int = 1000
    clean_up: bool = False
    inboxes: Mapping[str, str] = field(default_factory=dict)
    polled: Sequence[str] = ()
    poll_seconds: float = 60
    id_overlap: int = 10_000

    def __post_init__(self) -> None:
        if conflicts := sorted(set(self.polled) & set(self.inboxes)):
            raise ConfigError(
                f"{', '.join(conflicts)} cannot both be polled and arrive in an inbox"
            )
        if self.poll_seconds < 0 or self.id_overlap < 0:
            raise ConfigError("poll_seconds and id_overlap must not be negative")


@dataclass(frozen=True)
class Config:
    """Top-level configuration for a run.

    `work_folder` persists models, reports, exports and stream state between runs; without it each run gets a new
    directory. Without `serving`, jobs publish to a copy of the `past_recommendations` source table. `run_time`
    identifies a published run, so a restart must reuse the run time of the interrupted attempt. `merge_since`, if
    set, is the start of the new batch in an incremental merge. `backtest_cut` is the train/test cutoff of a backtest.
    `user_buckets` is the bucket count of a user snapshot and defaults to the number of shuffle partitions.
    """

    sources: Sources
    serving: Serving | None = None
    work_folder: str | None = None
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    merge_since: datetime | None = None
    backtest_cut: datetime | None = None
    user_buckets: int | None = None
    seed: int = 0
    training: Training = Training()
    streaming: Streaming = Streaming()

    def __post_init__(self) -> None:
        for timestamp in filter(
            None, (self.run_time, self.merge_since, self.backtest_cut)
        ):
            if not isinstance(timestamp, datetime) or timestamp.tzinfo is None:
                raise ConfigError(
                    f"{timestamp} must be a time with a time zone, as in 2025-01-06T00:00:00Z"
                )
        if self.user_buckets is not None and self.user_buckets < 1:
            raise ConfigError("user_buckets must be positive")

    @property
    def month_before_run(self) -> datetime:
        """The time 30 days before `run_time`, used as the default `backtest_cut`."""
        return self.run_time - timedelta(days=30)


_SECTION_TYPES = {
    "sources": Sources,
    "serving": Serving,
    "database": Database,
    "training": Training,
    "model": ModelSettings,
    "wide_model": ModelSettings,
    "grid": settings_grid,
    "streaming": Streaming,
}


def load_config(path: str | os.PathLike[str]) -> Config:
    """Read a TOML file whose sections and keys are named after the fields of `Config`."""
    try:
        with open(path, "rb") as file:
            return Config(**_parse_sections(tomllib.load(file)))
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"{path}: {error}") from error


def _parse_sections(values: Mapping[str, Any]) -> dict[str, Any]:
    return {
        key: (
            _SECTION_TYPES[key](**_parse_sections(value))
            if key in _SECTION_TYPES
            else value
        )
        for key, value in values.items()
    }
