"""Jobs that maintain incremental copies of searches and orders, so that other jobs can avoid a full extract."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerloom.functions.lineage import run_concurrently
from offerloom.functions.measures import write_with_metrics
from offerloom.functions.summaries import union_with_label
from offerloom.operators.drift import find_drifted_rows, get_affected_values
from offerloom.operators.searches import USER_COURSE_KEYS
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.increments import (
    COPY_TABLES,
    ORDER_CORRECTIONS_TABLE,
    LOG_TABLES,
    SEARCH_CORRECTIONS_TABLE,
    append_increment,
    get_extract_progress,
)
from offerloom.sources.readers import SourceTables
from offerloom.sources.tables import Commit, TableSet


def incremental_extract_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Append searches and orders added since the last run, including late-arriving rows, to the stored copies.

    Only ids above each copy's high-water mark are read from the source. Returns one audit row per table: the rows
    added by this run, plus the max id, row count and id sum read back from the copy, for reconciliation with the
    source. The job is idempotent: rerunning it with the same run time extracts nothing.
    """
    run = Run(spark, source)
    source_tables, copies = _open_source_and_copies(run)
    if copies.current().notes.get("run_time") != run.stamp:
        with copies.change() as txn:
            increments = {
                name: source_tables.above(name, get_extract_progress(txn, name).mark)
                for name in LOG_TABLES
            }
            run_concurrently(
                spark,
                lambda name: append_increment(txn, name, increments[name]),
                LOG_TABLES,
            )
            txn.notes["run_time"] = run.stamp
    commit = copies.current()
    return union_with_label(
        "table_name", {name: _build_audit_row(commit, name) for name in LOG_TABLES}
    )


def extract_repair_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Reconcile the stored searches and orders with the source, and return the ids of the repaired rows.

    The incremental extract misses updates, deletes and inserts below the high-water mark, so this job does a full
    scan of the sources and should run far less often. Repaired orders are also upserted into `order_corrections`
    for `purchase_retraction_job`, and the users and courses of repaired searches into `search_corrections` for
    `search_retraction_job`.
    """
    run = Run(spark, source)
    source_tables, copies = _open_source_and_copies(run)
    with copies.change() as txn:

        def repair_table(name: str) -> DataFrame:
            source_df = source_tables[name].where(
                col("id") <= lit(get_extract_progress(txn, name).mark)
            )
            drifted_df, metrics = write_with_metrics(
                find_drifted_rows(txn.read(name), source_df)
            )
            if metrics["n_rows"]:
                txn.upsert(
                    name, drifted_df.where("drift != 'deleted'"), removed=drifted_df
                )
                if name == "course_orders":
                    txn.upsert(ORDER_CORRECTIONS_TABLE, drifted_df)
                else:
                    txn.upsert(
                        SEARCH_CORRECTIONS_TABLE,
                        get_affected_values(drifted_df, USER_COURSE_KEYS),
                    )
            return drifted_df.select("id", "drift")

        return union_with_label(
            "table_name",
            dict(zip(LOG_TABLES, run_concurrently(spark, repair_table, LOG_TABLES))),
        )


def _open_source_and_copies(run: Run) -> tuple[SourceTables, TableSet]:
    source_config = run.config.sources
    copies_dir = source_config.log_copies or f"{run.folder}/log_copies"
    return SourceTables(run.spark, replace(source_config, log_copies=None)), TableSet(
        run.spark, copies_dir, COPY_TABLES
    )


def _build_audit_row(commit: Commit, name: str) -> DataFrame:
    progress = get_extract_progress(commit, name)
    return commit.read(name).selectExpr(
        f"{progress.run_no} AS run_no",
        f"{progress.n_new}L AS n_new",
        f"{progress.n_late}L AS n_late",
        "max(id) AS high_mark",
        "count(*) AS n_stored",
        "coalesce(sum(CAST(id AS decimal(38, 0))), 0) AS id_sum",
    )
