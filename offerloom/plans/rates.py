"""Queries and jobs that compute purchase probabilities."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit

from offerloom.config import ConfigError
from offerloom.functions.joins import lookup_table
from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.functions.measures import write_with_metrics
from offerloom.functions.summaries import union_all
from offerloom.operators import purchases, rates, searches
from offerloom.plans.marketplace import PURCHASE_LOOKUPS, Marketplace
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.increments import (
    ORDER_CORRECTIONS_TABLE,
    LOG_TABLES,
    SEARCH_CORRECTIONS_TABLE,
)
from offerloom.sources.schemas import (
    COUNT,
    ID,
    REAL,
    SOURCE_SCHEMAS,
    columns,
    create_empty_df,
)
from offerloom.sources.tables import Commit, PendingCommit, TableSpec, TableSet

# Name of the table set shared by all jobs that update the rates incrementally.
RATES_STATE_NAME = "incremental_rates"
# The stored rates, plus ledgers of the searches, orders and purchases already merged. Summing a ledger's signed deltas
# gives whether a searched course is active, how many orders support a purchase and its weight in identities.
RATE_TABLES = {
    "searched": TableSpec(columns(base_user_id=ID, searched=ID, sign=COUNT)),
    "supports": TableSpec(
        columns(order_id=ID, base_user_id=ID, buy=ID, n_orders=COUNT)
    ),
    "bought": TableSpec(
        columns(base_user_id=ID, buy=ID, n_orders=COUNT, n_identities=COUNT)
    ),
    "rates": TableSpec(
        columns(searched=ID, buy=ID, qtd=COUNT, qtd_full=COUNT, prob=REAL),
        key=["searched"],
    ),
}
# Committed with the rates to detect schema changes: a missing column would read as null and cause double counting.
RATE_COLUMNS = {name: spec.schema.names for name, spec in RATE_TABLES.items()}


def search_buy_pairs(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Pair every course that a user searched with every course that they bought."""
    market = Run(spark, source).market
    market.keep("purchases", "searched_courses")
    return purchases.build_search_buy_pairs(market.purchases, market.searched_courses)


def search_buy_rates(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Estimate the probability of buying each course given a searched course, from all searches and paid orders."""
    return Run(spark, source).market.search_buy_rates


def top_copurchased(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Build the baseline model: for each searched course, roughly the top four courses that its searchers bought."""
    return Run(spark, source).market.top_copurchased.select(
        "searched", "buy", "qtd", "mean_rank"
    )


def wish_buy_rates(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Estimate purchase probabilities from wishes, alongside the search-based ones that the wish model publishes."""
    market = Run(spark, source).market
    market.keep("wished_courses", "counted_purchases")
    return rates.compute_wish_buy_rates(
        market.wished_courses, market.counted_purchases, market.search_buy_rates
    )


def incremental_rates_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Merge new searches, orders and identities into the stored rates, and return them with each pair's previous count.

    The merge is idempotent, so all rows are scanned and neither missed runs nor late-arriving rows cause data loss.
    Setting `merge_since` skips dated rows before that time, which are assumed to be merged already. If no rates are
    stored yet, they are first bootstrapped from those rows.
    """
    run = Run(spark, source)
    tables = run.outputs(RATES_STATE_NAME, RATE_TABLES)
    since = run.config.merge_since
    if not tables.is_done(run.stamp):
        has_rates = tables.current().has("rates")
        market = Marketplace(run.sources.narrowed(since if has_rates else None))
        market.keep(*PURCHASE_LOOKUPS)
        is_undated = isnull("created_at")
        created_at = col("created_at")
        if since and not has_rates:
            with tables.change() as pending_commit:
                merge_rates(
                    pending_commit, market.during(is_undated | (created_at < since))
                )
        with tables.change(run.stamp) as pending_commit:
            batch = (
                market.during(is_undated | (created_at >= since)) if since else market
            )
            merge_rates(
                pending_commit, batch, find_reweighted_buyers(pending_commit, market)
            )
    return _diff_last_commit(tables).where("qtd > 0")


def rates_catch_up_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Merge the searches, orders and order lines with ids above the last run's high-water marks into the stored rates.

    The marks are committed with the rates, so an interrupted run loses no data, and backdated rows are still picked up.
    Rows updated after ingestion must go through `purchase_retraction_job` or `search_retraction_job`.
    """
    run = Run(spark, source)
    tables = run.outputs(RATES_STATE_NAME, RATE_TABLES)
    if not tables.is_done(step := f"catch-up {run.stamp}"):
        market = Marketplace(run.sources.narrowed())
        market.keep(*PURCHASE_LOOKUPS)
        with tables.change(step) as pending_commit:
            watermarks = pending_commit.notes.setdefault(
                "marks", dict.fromkeys(LOG_TABLES)
            )

            def ingest_new_rows(name: str) -> DataFrame:
                max_id = greatest(F.max("id"), lit(watermarks[name]))
                new_rows_df, metrics = write_with_metrics(
                    market.sources.above(name, watermarks[name]), mark=max_id
                )
                watermarks[name] = metrics["mark"]
                run.report(f"{name}_merged", metrics)
                return new_rows_df

            merge_rates(
                pending_commit,
                market.with_arrivals(
                    *run_concurrently(spark, ingest_new_rows, LOG_TABLES)
                ),
                find_reweighted_buyers(pending_commit, market),
            )
    return _diff_last_commit(tables).where("qtd > 0")


def purchase_retraction_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Retract purchases from the stored rates when their orders have been refunded or marked unreliable.

    Each row of `order_corrections` replaces the order with the same id; no other orders or searches are read from the
    sources. A purchase is removed only when no paid order supports it, and a correction may also restore one. Returns
    every pair with its counts before and after; a deleted pair has `qtd` 0 and a null probability.
    """
    run = Run(spark, source)
    tables = _open_rate_tables(run)
    if not tables.is_done(step := f"corrections {run.stamp}"):
        corrections_df = materialize(
            purchases.resolve_corrections(run.sources[ORDER_CORRECTIONS_TABLE])
        )
        batch = Marketplace(run.sources).with_arrivals(
            create_empty_df(spark, SOURCE_SCHEMAS["interests"]), corrections_df
        )
        with tables.change(step) as pending_commit:
            merge_rates(pending_commit, batch)
    return _diff_last_commit(tables)


def search_retraction_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Retract deleted or edited searches from the stored rates, and merge the new values of the edited ones.

    `search_corrections` lists the old and new user-course pair of each such search. Only these pairs are looked up in
    the search log, in a single scan; no orders are read. A pair is removed only when no valid search for it remains,
    so listing an unchanged pair is a no-op. The output has the same format as that of `purchase_retraction_job`.
    """
    run = Run(spark, source)
    tables = _open_rate_tables(run)
    if not tables.is_done(step := f"search corrections {run.stamp}"):
        corrected_pairs_df = lookup_table(
            run.sources[SEARCH_CORRECTIONS_TABLE].dropna().distinct()
        )
        market = Marketplace(run.sources.narrowed())
        remaining_searches_df = market.sources["interests"].join(
            corrected_pairs_df, searches.USER_COURSE_KEYS, "left_semi"
        )
        batch = market.with_activity(
            remaining_searches_df,
            create_empty_df(spark, SOURCE_SCHEMAS["course_orders"]),
        )
        with tables.change(step) as pending_commit:
            merge_rates(
                pending_commit,
                batch,
                doubted=corrected_pairs_df.toDF(*searches.USER_SEARCHED_KEYS),
            )
    return _diff_last_commit(tables)


def find_reweighted_buyers(commit: Commit, market: Marketplace) -> DataFrame:
    """Return the users whose stored purchase weights differ from their current identity count."""
    empty_deltas_df = commit.read("supports").limit(0)
    return purchases.compute_weight_deltas(
        commit.read("bought"), empty_deltas_df, market.identity_counts
    ).select("base_user_id")


def merge_rates(
    pending_commit: PendingCommit,
    batch: Marketplace,
    *extra_user_dfs: DataFrame,
    doubted: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch's searches and orders into `RATE_TABLES`, and return the affected `searched` courses.

    The merge is idempotent: a search counts only if its course is new to the user, and an order replaces any earlier
    one with the same id. Purchases of the users in the batch and in `extra_user_dfs` are also reweighted to their
    current identity counts. The stored rows are filtered to these users in a single scan, and only searched courses
    whose pairs change are rewritten. Each pair of user and `searched` course in `doubted` is retracted unless the batch
    contains a search for it.
    """
    if not pending_commit.has("rates"):
        return _initialize_rates(pending_commit, batch).select("searched").distinct()
    if pending_commit.notes.get("rate_columns") != RATE_COLUMNS:
        raise ConfigError(
            f"the rates in {pending_commit.tables.folder} have other columns; build them anew in a fresh folder"
        )
    spark = pending_commit.tables.spark
    order_deltas_df = purchases.compute_ledger_deltas(
        pending_commit.read("supports"),
        batch.sources["course_orders"],
        batch.order_courses,
    )
    tasks = [
        lambda: materialize(batch.searched_courses),
        lambda: pending_commit.append("supports", order_deltas_df),
    ]
    searched_df, order_deltas_df = run_concurrently(spark, operator.call, tasks)
    user_dfs = (
        df
        for df in (searched_df, order_deltas_df, doubted, *extra_user_dfs)
        if df is not None
    )
    affected_users_df = materialize(
        union_all(df.select("base_user_id") for df in user_dfs).distinct()
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("n_orders", "n_identities"))
    old_searches_df, old_weights_df, identity_counts_df = (
        df.join(affected_users_df, "base_user_id", "left_semi")
        for df in (
            pending_commit.read("searched"),
            pending_commit.read("bought"),
            batch.identity_counts,
        )
    )
    old_weights_df = old_weights_df.groupBy("base_user_id", "buy").agg(*sum_exprs)
    state_dfs = [
        searches.get_current_searches(old_searches_df),
        old_weights_df,
        identity_counts_df,
    ]
    old_searches_df, old_weights_df, identity_counts_df = run_concurrently(
        spark, materialize, state_dfs
    )
    deltas = {
        "searched": searches.compute_search_deltas(
            old_searches_df, searched_df, doubted
        ),
        "bought": purchases.compute_weight_deltas(
            old_weights_df, order_deltas_df, identity_counts_df
        ),
    }
    search_deltas_df, weight_deltas_df = run_concurrently(
        spark, lambda name: pending_commit.append(name, deltas[name]), deltas
    )
    search_pair_deltas_df = rates.count_signed_pairs(
        search_deltas_df, old_weights_df.union(weight_deltas_df)
    )
    pair_deltas_df = materialize(
        search_pair_deltas_df.union(
            rates.count_signed_pairs(old_searches_df, weight_deltas_df)
        ).where("qtd != 0")
    )
    changed_courses_df = pair_deltas_df.select("searched").distinct()
    pending_commit.upsert(
        "rates",
        rates.apply_rate_deltas(pending_commit.read("rates"), pair_deltas_df),
        removed=changed_courses_df,
    )
    return changed_courses_df


def _open_rate_tables(run: Run) -> TableSet:
    tables = run.outputs(RATES_STATE_NAME, RATE_TABLES)
    if not tables.current().has("rates"):
        raise ConfigError(
            f"no rates are stored in {run.folder}; run incremental_rates_job or rates_catch_up_job first"
        )
    return tables


def _initialize_rates(pending_commit: PendingCommit, batch: Marketplace) -> DataFrame:
    pending_commit.notes["rate_columns"] = RATE_COLUMNS
    order_deltas_df = batch.order_courses.withColumn("n_orders", lit(1))
    stored_dfs = pending_commit.replace_all(
        {
            "searched": batch.searched_courses.withColumn("sign", lit(1)),
            "supports": order_deltas_df,
        }
    )
    weights_df = purchases.compute_weight_deltas(
        pending_commit.read("bought"), stored_dfs["supports"], batch.identity_counts
    )
    pair_counts_df = rates.count_pairs(
        stored_dfs["searched"], pending_commit.replace("bought", weights_df)
    )
    return pending_commit.replace(
        "rates", rates.normalize_pair_counts(pair_counts_df.where("qtd > 0"))
    )


def _diff_last_commit(tables: TableSet) -> DataFrame:
    """Return every pair in the previous or latest commit of the rates, with its count in each."""
    previous_df = (
        tables.previous()
        .read("rates")
        .selectExpr("searched", "buy", "qtd AS qtd_before")
    )
    joined_df = (
        tables.read("rates")
        .join(previous_df, ["searched", "buy"], "full")
        .fillna(0, ["qtd_before", "qtd"])
    )
    return joined_df.select("searched", "buy", "qtd_before", "qtd", "qtd_full", "prob")
