"""End-to-end recommendation jobs, from the source tables to the serving table.

| version | courses recommended to a user                               | write   |
| ------- | ----------------------------------------------------------- | ------- |
| 0.0     | those bought most by searchers of the user's first search   | append  |
| 1.0     | four predicted from searches                                | replace |
| 2.0     | the first search, and three predicted from searches         | append  |
| 3.0     | all wishes, and three predicted from wishes                 | append  |
| -1.0    | none: four random offers, as a control group                | append  |

Each version is published atomically and only once per run time, so an interrupted job is safe to rerun.
"""

import operator
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerloom.config import DEFAULT_GRID
from offerloom.factors.model import FactorModel, Grid
from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.functions.measures import conditional_counts, discard, write_with_metrics
from offerloom.operators import interactions, recommendations, searches
from offerloom.operators.rates import DEFAULT_PROB
from offerloom.operators.searches import USER_COURSE_KEYS
from offerloom.plans import models
from offerloom.plans.marketplace import BASELINE_LOOKUPS, MODEL_LOOKUPS, Marketplace
from offerloom.plans.rates import RATE_TABLES
from offerloom.plans.recipes import (
    STRATEGIES_BY_VERSION,
    SEARCH_SIGNAL,
    WISH_SIGNAL,
    RecommendationStrategy,
    TrainingSignal,
)
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.schemas import COUNT, ID, PRICE, SOURCE_SCHEMAS, TEXT, columns
from offerloom.sources.serving import (
    Publication,
    conform_to_serving_schema,
    format_publication_name,
)
from offerloom.sources.tables import TableSpec

BASELINE, CONTROL = "0.0", "-1.0"
# The version that overwrites the serving table, and the order in which a full refresh publishes.
OVERWRITE_VERSION = "1.0"
REFRESH_ORDER = ("1.0", "0.0", "2.0", "3.0")

BASELINE_COLUMNS = (
    "channel",
    "model_version",
    "contact_id",
    "base_user_id",
    "id_offer",
    "prob",
)
CONTEXT_COLUMNS = ("city", "canonical_course_id", "searched")
SEARCH_SOURCES = [name for name in SOURCE_SCHEMAS if name != "wishes"]
# Conditional row counts collected while a run is published.
RECOMMENDATION_METRICS = {
    "n_default_prob": f"prob = {DEFAULT_PROB}D",
    "n_whatsapp": "channel = 'whatsapp'",
}

_RECIPIENT_FIELDS = {"base_user_id": ID, "contact_id": ID, "channel": TEXT}
# All inputs to training and serving. A refresh persists them so that a restart reads the same rows.
REFRESH_INPUT_TABLES = {
    "top_searches": TableSpec(
        columns(
            **_RECIPIENT_FIELDS, canonical_course_id=ID, city=TEXT, search_rank=COUNT
        )
    ),
    "wish_lists": TableSpec(
        columns(**_RECIPIENT_FIELDS, canonical_course_id=ID, city=TEXT, n_rows=COUNT)
    ),
    "cheapest_offers": TableSpec(
        columns(id_offer=ID, city=TEXT, canonical_course_id=ID, offered_price=PRICE)
    ),
    "search_buy_rates": RATE_TABLES["rates"],
}


def baseline_candidates(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """List the baseline's candidate courses for each reachable user, before offers are looked up."""
    market = Run(spark, source).market
    market.keep("user_contacts", "top_copurchased")
    return market.baseline_candidates.drop("prob")


def own_search_offers(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Retarget users with the cheapest offers for their first-searched course in all their top cities."""
    return _recommend_own_offers(Run(spark, source).market, SEARCH_SIGNAL)


def own_wish_offers(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Retarget users with the cheapest offers for every course in every city on their wish list."""
    return _recommend_own_offers(Run(spark, source).market, WISH_SIGNAL)


def baseline_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Publish version 0.0: the cheapest local offers for the courses bought most by users with the same first search."""
    run = Run(spark, source)
    if is_published(run, BASELINE):
        published_df = read_published_rows(run, BASELINE)
    else:
        _prepare_inputs(run, SEARCH_SOURCES, BASELINE_LOOKUPS)
        published_df = publish(run, BASELINE, build_baseline_rows(run.market))
    return published_df.select(*BASELINE_COLUMNS, "last_update_recommendation")


def baseline_run_report(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Publish version 0.0 like `baseline_job`, and return the metrics collected while writing each of its tables.

    The metrics need no extra scan, unless the run is already published and has to be read back.
    """
    run = Run(spark, source)
    _prepare_inputs(run, SEARCH_SOURCES, BASELINE_LOOKUPS)
    if is_published(run, BASELINE):
        metric_exprs = conditional_counts(RECOMMENDATION_METRICS)
        _, run.market.figures["published"] = write_with_metrics(
            read_published_rows(run, BASELINE), discard, **metric_exprs
        )
    else:
        publish(run, BASELINE, build_baseline_rows(run.market))
    rows = [
        {"table_name": table, "figure": metric_name, "value": value}
        for table, metrics in run.market.figures.items()
        for metric_name, value in metrics.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def search_model_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Publish version 1.0, overwriting the serving table: offers for four courses predicted from searches."""
    return _run_model_job(Run(spark, source), "1.0")


def grid_winner_serving_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Publish version 1.0 from the best grid search model, and return it with hyperparameters and test precision."""
    run = Run(spark, source)
    grid = run.config.training.grid or DEFAULT_GRID
    published_df = _run_model_job(run, OVERWRITE_VERSION, grid=grid)
    best_model = _get_or_train_model(run, SEARCH_SIGNAL, grid)
    model_summary = {
        "num_factors": best_model.settings.num_factors,
        "alpha": best_model.settings.alpha,
        "rounds": best_model.rounds,
        "test_precision": models.get_model_tables(run, SEARCH_SIGNAL.model)
        .current()
        .notes["model"]["test_precision"],
    }
    return published_df.withColumns(
        {name: lit(value) for name, value in model_summary.items()}
    )


def search_model_plus_own_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Publish version 2.0: offers for each user's first search and for three courses predicted from searches."""
    return _run_model_job(Run(spark, source), "2.0")


def wish_model_plus_own_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Publish version 3.0: offers for each user's wishes and for three courses predicted from wishes."""
    return _run_model_job(Run(spark, source), "3.0")


def saved_model_serving_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Publish version 2.0 from the saved search model and current offers, contacts and rates, without training."""
    return _run_model_job(Run(spark, source), "2.0", train=False)


def random_control_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Publish version -1.0: four random cheapest offers per reachable user, as the control group for the models."""
    run = Run(spark, source)
    sampled_df = recommendations.sample_random_offers(
        run.market.user_contacts, run.market.cheapest_offers, run.config.seed
    )
    if not is_published(run, CONTROL):
        sampled_df = materialize(sampled_df)
        publish(run, CONTROL, sampled_df.drop("draw_no"))
    return sampled_df.withColumn("model_version", lit(CONTROL))


def all_versions_refresh_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Rebuild the serving table with all four model versions from a single snapshot of the sources.

    A restart with the same run time publishes only the remaining versions, reusing the stored inputs and models.
    """
    run = Run(spark, source)
    has_started = is_published(run, OVERWRITE_VERSION)
    pending_versions = [
        version
        for version in REFRESH_ORDER
        if not (has_started and is_published(run, version))
    ]
    if pending_versions:
        _use_stored_inputs(run)
    signals = list(
        dict.fromkeys(
            STRATEGIES_BY_VERSION[version].signal
            for version in pending_versions
            if version in STRATEGIES_BY_VERSION
        )
    )
    models_by_signal = dict(
        zip(
            signals,
            run_concurrently(
                spark, lambda signal: _get_or_train_model(run, signal), signals
            ),
        )
    )
    for version in pending_versions:
        if version == BASELINE:
            publish(run, version, build_baseline_rows(run.market))
        else:
            strategy = STRATEGIES_BY_VERSION[version]
            publish(
                run,
                version,
                strategy.recommend(run.market, models_by_signal[strategy.signal]),
            )
    return run.serving.read()


def build_baseline_rows(market: Marketplace) -> DataFrame:
    """Build the baseline recommendations for publishing, without the city, course and searched course columns."""
    market.keep(*BASELINE_LOOKUPS)
    return market.baseline_offers.drop(*CONTEXT_COLUMNS)


def is_published(run: Run, version: str) -> bool:
    """Return whether the version has already been published to the serving table for this run time."""
    return (
        format_publication_name(version, run.config.run_time)
        in run.serving.publications()
    )


def publish(run: Run, version: str, recommendations_df: DataFrame) -> DataFrame:
    """Add run metadata to a version's rows, write them to the serving table with a publication record, and return them.

    Row counts are collected during the write for the run's report.
    """
    serving_df = conform_to_serving_schema(
        recommendations.with_run_metadata(
            recommendations_df, version, run.config.run_time
        )
    )
    publication_name = format_publication_name(version, run.config.run_time)

    def write(df: DataFrame) -> DataFrame:
        if version == OVERWRITE_VERSION:
            return run.serving.replace(df, [publication_name], version)
        return run.serving.append(df, publication_name, None, version)

    published_df, run.market.figures["published"] = write_with_metrics(
        serving_df, write, **conditional_counts(RECOMMENDATION_METRICS)
    )
    run.report(f"published_{version}", run.market.figures["published"])
    return published_df


def read_published_rows(run: Run, version: str) -> DataFrame:
    """Read this run's rows for a version from the serving table."""
    return run.serving.read().where(Publication(version, run.config.run_time).condition)


def _recommend_own_offers(market: Marketplace, signal: TrainingSignal) -> DataFrame:
    market.keep(signal.table, *MODEL_LOOKUPS)
    return RecommendationStrategy(signal, with_own=True, learned=0).recommend(market)


def _run_model_job(
    run: Run, version: str, train: bool = True, grid: Grid | None = None
) -> DataFrame:
    if is_published(run, version):
        return read_published_rows(run, version)
    market = run.market
    strategy = STRATEGIES_BY_VERSION[version]
    saved_model = None if train else models.load_model(run, strategy.signal.model)
    if strategy.signal is SEARCH_SIGNAL:
        market.open(SEARCH_SOURCES)
        market.keep_searches("cheapest_offers", "counted_purchases")
    else:
        market.open(SOURCE_SCHEMAS)
        market.keep("user_contacts", "cheapest_offers", "counted_purchases")
    market.keep(strategy.signal.table, *MODEL_LOOKUPS)
    market.share_lookups()
    _report_reachable_users(run)
    return publish(
        run,
        version,
        strategy.recommend(
            market, saved_model or _get_or_train_model(run, strategy.signal, grid)
        ),
    )


def _prepare_inputs(
    run: Run, source_names: Iterable[str], lookup_names: Iterable[str] = ()
) -> None:
    """Validate the sources, materialize the contacts and the given lookups, and report the reachable user count."""
    run.market.open(source_names)
    run.market.keep("user_contacts", *lookup_names)
    _report_reachable_users(run)


def _report_reachable_users(run: Run) -> None:
    run.report(
        "reach", {"reachable_users": run.market.figures["user_contacts"]["n_rows"]}
    )


def _use_stored_inputs(run: Run) -> None:
    input_tables = run.outputs("refresh_inputs", REFRESH_INPUT_TABLES)
    if input_tables.current().notes.get("run_time") != run.stamp:
        _prepare_inputs(run, SOURCE_SCHEMAS)
        with input_tables.change() as pending_commit:
            pending_commit.replace_all(
                {name: getattr(run.market, name) for name in REFRESH_INPUT_TABLES}
            )
            pending_commit.notes["run_time"] = run.stamp
    stored_dfs = {name: input_tables.read(name) for name in REFRESH_INPUT_TABLES}
    run.market.use(
        {
            **stored_dfs,
            "first_search": searches.first_search(stored_dfs["top_searches"]),
        }
    )
    run.market.keep("top_copurchased")
    run.market.share_lookups()


def _get_or_train_model(
    run: Run, signal: TrainingSignal, grid: Grid | None = None
) -> FactorModel:
    """Load or train the model tuned for this run time. It is reused across restarts and versions with the same signal."""
    tables = models.get_model_tables(run, signal.model)
    training_config = run.config.training
    latest_commit = tables.current()
    if latest_commit.notes.get("model", {}).get("tuned_for") == run.stamp:
        return FactorModel.read(latest_commit)
    history_df = getattr(run.market, signal.table)
    stats_df = interactions.build_interaction_report({signal.table: history_df}).drop(
        "origin"
    )
    tasks = [
        stats_df.first,
        lambda: materialize(history_df.select(*USER_COURSE_KEYS).distinct()),
    ]
    stats_row, pairs_df = run_concurrently(run.spark, operator.call, tasks)
    run.report(f"{signal.model}_pairs", stats_row.asDict())
    tuning_result = models.tune(
        run,
        signal.model,
        pairs_df,
        grid or training_config.grid or [training_config.model],
    )
    return tuning_result.model.save(
        tables, tuned_for=run.stamp, test_precision=tuning_result.chosen.test_precision
    )
