"""Jobs that build the user snapshot, and jobs that read it to avoid shuffling by user."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from offerloom.config import Config
from offerloom.operators.profiles import user_profiles
from offerloom.plans import rates, versions
from offerloom.plans.run import Run, ConfigSource, resolve_config
from offerloom.plans.snapshot import SNAPSHOTTED_SOURCES, USER_TABLES, write_snapshot
from offerloom.sources.tables import TableSet


def user_snapshot_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Store every user's contact, searches, wishes and purchases bucketed by user, and return each user's profile.

    The snapshot is committed atomically, once per run time. Any job whose sources set `user_snapshot` to its path then
    reads from it.
    """
    return _build_profiles(spark, _ensure_snapshot(spark, resolve_config(source)))


def user_snapshot_refresh_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Incrementally refresh the user snapshot with new searches, and return each user's profile.

    Searches with ids above the snapshot's high-water mark are merged into the stored buckets without shuffling those
    buckets. Contacts, wishes and purchases are mutable, so they are fully recomputed. The result matches that of
    `user_snapshot_job`, unless older searches have been edited or deleted, which only that job picks up.
    """
    return _build_profiles(
        spark, _ensure_snapshot(spark, resolve_config(source), incremental=True)
    )


def bucketed_search_buy_rates(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the search-to-purchase rates from this run time's user snapshot; only per-pair sums are shuffled."""
    return rates.search_buy_rates(
        spark, _ensure_snapshot(spark, resolve_config(source))
    )


def bucketed_baseline_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Publish version 0.0 from this run time's user snapshot, building the snapshot first if needed."""
    return versions.baseline_job(spark, _ensure_snapshot(spark, resolve_config(source)))


def _build_profiles(spark: SparkSession, config: Config) -> DataFrame:
    market = Run(spark, config).market
    return user_profiles(
        market.identity_counts,
        market.user_contacts,
        market.leading_searches,
        market.searched_courses,
        market.bought_courses,
    )


def _ensure_snapshot(
    spark: SparkSession, config: Config, incremental: bool = False
) -> Config:
    """Write the snapshot unless it is current for this run time, and return a configuration that reads from it."""
    run = Run(
        spark, replace(config, sources=replace(config.sources, user_snapshot=None))
    )
    snapshot = TableSet(
        spark,
        config.sources.user_snapshot or f"{run.folder}/user_snapshot",
        USER_TABLES,
    )
    if snapshot.current().notes.get("run_time") != run.stamp:
        # Skip the search log in incremental mode: opening it from a database would load the whole table.
        run.market.open(
            SNAPSHOTTED_SOURCES - {"interests"} if incremental else SNAPSHOTTED_SOURCES
        )
        n_buckets = config.user_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        with snapshot.change() as pending_commit:
            run.report(
                "snapshot_searches",
                write_snapshot(run.market, pending_commit, n_buckets, incremental),
            )
            pending_commit.notes["run_time"] = run.stamp
    return replace(
        config,
        sources=replace(config.sources, user_snapshot=snapshot.folder),
        work_folder=run.folder,
    )
