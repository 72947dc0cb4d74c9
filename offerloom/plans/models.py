"""Jobs that train, tune and apply factor models without publishing recommendations."""

from dataclasses import asdict, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from offerloom.config import DEFAULT_GRID, ConfigError
from offerloom.factors import algebra, metrics, scoring, training
from offerloom.factors.model import MODEL_TABLES, CurvePoint, FactorModel, Grid
from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.functions.summaries import union_with_label
from offerloom.operators import holdout
from offerloom.plans.run import Run, ConfigSource
from offerloom.plans.training_data import (
    SAMPLE_FRACTION,
    split_pairs,
    materialize_wish_pairs,
)
from offerloom.sources.tables import TableSet

SEARCH_MODEL = "search_model"
WISH_MODEL = "wish_model"
WIDE_MODEL = "wide_wish_model"
# Conjugate gradient steps per iteration for each solver in the comparison; 0 selects the exact solver.
CG_STEP_COUNTS = (0, 1, 3)


def als_factors(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Train and save the wish model, and return its user and course factors."""
    run = Run(spark, source)
    model = train_and_save_model(run, WISH_MODEL, materialize_wish_pairs(run))
    return union_with_label("side", {"user": model.users, "course": model.courses})


def als_top_courses(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Train and save the wish model, and return the four highest-scoring courses for each user."""
    run = Run(spark, source)
    return scoring.top_courses(
        train_and_save_model(run, WISH_MODEL, materialize_wish_pairs(run))
    )


def als_pruned_top_courses(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the `als_top_courses` result with the number of courses scored per user and the fraction pruned."""
    run = Run(spark, source)
    return scoring.search_courses(
        train_and_save_model(run, WISH_MODEL, materialize_wish_pairs(run))
    )


def als_wide_unseen_courses(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Train and save the wide wish model (100 factors by default), and return each user's top four unseen courses."""
    run = Run(spark, source)
    pairs = materialize_wish_pairs(run)
    settings = run.config.training
    model = training.fit(pairs, settings.wide_model, settings.rounds, run.config.seed)
    return scoring.top_courses(
        model.save(get_model_tables(run, WIDE_MODEL)), barred=pairs
    )


def als_solver_comparison(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compare exact and conjugate gradient solvers on the wish model, to see how many steps match the exact loss."""
    run = Run(spark, source)
    pairs = materialize_wish_pairs(run)
    settings = run.config.training

    def evaluate_solver(cg_steps: int) -> dict[str, Any]:
        model = training.fit(
            pairs,
            replace(settings.model, gradient_steps=cg_steps),
            settings.rounds,
            run.config.seed,
        )
        loss = metrics.training_loss(
            replace(model, users=materialize(model.users)), pairs
        )
        return {
            "steps": cg_steps,
            "bytes_per_course": 8 * algebra.numbers_per_vector(model.settings),
            "loss": loss,
        }

    results = run_concurrently(spark, evaluate_solver, CG_STEP_COUNTS)
    loss_ratio_expr = f"try_divide(loss, {results[0]['loss']!r}D) AS loss_ratio"
    results_df = spark.createDataFrame(pa.Table.from_pylist(results))
    return results_df.selectExpr(
        "int(steps) AS gradient_steps", "bytes_per_course", "loss", loss_ratio_expr
    )


def als_unseen_courses(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Train and save the wish model, and return each user's top four courses that are not on their wish list."""
    run = Run(spark, source)
    pairs = materialize_wish_pairs(run)
    return scoring.top_courses(
        train_and_save_model(run, WISH_MODEL, pairs), barred=pairs
    )


def als_similar_courses(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Train and save the wish model, and find each course's four nearest neighbors, for use when it has no offer."""
    run = Run(spark, source)
    return scoring.similar_courses(
        train_and_save_model(run, WISH_MODEL, materialize_wish_pairs(run))
    )


def als_learning_curve(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the wish model's train and test precision and MSE at each checkpoint, to choose an iteration count."""
    run = Run(spark, source)
    return _compute_learning_curve(
        run, materialize_wish_pairs(run), run.config.training.holdout_fraction
    )


def sampled_learning_curve(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the wish model's learning curve on sampled users with long wish lists, who all retain training pairs."""
    run = Run(spark, source)
    return _compute_learning_curve(
        run,
        materialize_wish_pairs(run),
        run.config.training.holdout_fraction or SAMPLE_FRACTION,
    )


def search_learning_curve(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the search model's learning curve, which determines the iteration count for versions 1.0 and 2.0."""
    run = Run(spark, source)
    run.market.keep("search_interactions")
    return _compute_learning_curve(
        run, run.market.search_interactions, run.config.training.holdout_fraction
    )


def als_grid_search(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Grid-search the wish model's hyperparameters using learning curves, then refit and save the best model."""
    run = Run(spark, source)
    tuning_result = tune(
        run,
        WISH_MODEL,
        materialize_wish_pairs(run),
        run.config.training.grid or DEFAULT_GRID,
    )
    tuning_result.model.save(get_model_tables(run, WISH_MODEL))
    rows = [
        {**_flatten_metrics(point), "chosen": point is tuning_result.chosen}
        for point in tuning_result.points
    ]
    int_cast_exprs = [
        f"int({name}) AS {name}" for name in ("num_factors", "alpha", "rounds")
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).selectExpr(
        *int_cast_exprs,
        "double(regularization) AS regularization",
        "test_precision",
        "test_mse",
        "chosen",
    )


def continue_training_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Resume training the saved wish model up to the configured iteration count, and return its course weights."""
    run = Run(spark, source)
    return explode_course_weights(
        resume_training(run, materialize_wish_pairs(run), run.config.training.rounds)
    )


def fold_in_job(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Fold current wish-list users into the saved model without retraining, and return their top four courses."""
    run = Run(spark, source)
    return scoring.top_courses(
        training.fold_in(run.market.wish_interactions, load_model(run, WISH_MODEL))
    )


def saved_model_report(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Evaluate the saved wish model's precision and MSE on current wishes, to detect when it needs retraining."""
    run = Run(spark, source)
    pairs = materialize_wish_pairs(run)
    model = load_model(run, WISH_MODEL)
    cohorts = build_user_cohorts(run, pairs)
    mse_df = metrics.full_matrix_mse(model, pairs, cohorts)
    precision_df = metrics.precision(
        model, pairs, cohorts, run.config.training.precision_at
    )
    return precision_df.join(mse_df, ["cohort", "n_users"])


def get_model_tables(run: Run, name: str) -> TableSet:
    """Return the table set that stores the named model."""
    return run.outputs(name, MODEL_TABLES)


def load_model(run: Run, name: str) -> FactorModel:
    """Load the named model saved by an earlier job, raising `ConfigError` if there is none."""
    model = FactorModel.read(get_model_tables(run, name).current())
    if model is None:
        raise ConfigError(
            f"no {name} is saved in {run.folder}; run a job that trains it first"
        )
    return model


def train_and_save_model(run: Run, name: str, pairs: DataFrame) -> FactorModel:
    """Train a model with the configured hyperparameters and iteration count, and save it."""
    settings = run.config.training
    return training.fit(pairs, settings.model, settings.rounds, run.config.seed).save(
        get_model_tables(run, name)
    )


def resume_training(
    run: Run, pairs: DataFrame, rounds: int, initial_factors: DataFrame | None = None
) -> FactorModel:
    """Resume training the saved wish model up to `rounds` iterations.

    If no model is saved, initialize the course factors from `initial_factors`.
    """
    tables = get_model_tables(run, WISH_MODEL)
    return training.fit_and_save(
        tables,
        pairs,
        run.config.training.model,
        rounds,
        run.config.seed,
        initial_factors,
    )


def tune(run: Run, name: str, pairs: DataFrame, grid: Grid) -> training.TuningResult:
    """Tune a model on a holdout set, report the learning curves and best hyperparameters, and refit on all pairs."""
    settings = run.config.training
    split = split_pairs(run, pairs, settings.holdout_fraction)
    tuning_result = training.tune(
        split, grid, settings.checkpoints, run.config.seed, settings.precision_at
    )
    run.report(
        f"{name}_curves", [_flatten_metrics(point) for point in tuning_result.points]
    )
    run.report(f"{name}_choice", _flatten_metrics(tuning_result.chosen))
    return tuning_result


def build_user_cohorts(run: Run, pairs: DataFrame) -> dict[str, DataFrame]:
    """Build the evaluation cohorts: all users, and users with enough interactions for a holdout."""
    eligible_users = holdout.get_eligible_users(
        pairs, run.config.training.holdout_draws
    )
    return {"all": pairs.select("base_user_id").distinct(), "eligible": eligible_users}


def explode_course_weights(model: FactorModel) -> DataFrame:
    """Explode the course vectors into one row per factor, with a 1-based `factor_no`."""
    exploded = model.courses.selectExpr("id", "posexplode(factors) AS (place, weight)")
    return exploded.selectExpr(
        "id AS canonical_course_id", "place + 1 AS factor_no", "weight"
    )


def _compute_learning_curve(
    run: Run, pairs: DataFrame, holdout_fraction: float | None
) -> DataFrame:
    settings = run.config.training
    split = split_pairs(run, pairs, holdout_fraction)
    points = training.learning_curves(
        split,
        [settings.model],
        settings.checkpoints,
        run.config.seed,
        settings.precision_at,
    )
    curve_df = run.spark.createDataFrame(
        pa.Table.from_pylist([_flatten_metrics(point) for point in points])
    )
    return curve_df.selectExpr(
        "int(rounds) AS rounds",
        "train_precision",
        "test_precision",
        "train_mse",
        "test_mse",
    )


def _flatten_metrics(point: CurvePoint) -> dict[str, Any]:
    fields = point._asdict()
    return {**asdict(fields.pop("settings")), **fields}
