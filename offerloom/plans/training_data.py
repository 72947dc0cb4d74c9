"""Queries that prepare and profile the user-course pairs used for model training."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import holdout, interactions
from offerloom.operators.searches import USER_COURSE_KEYS
from offerloom.plans.run import Run, ConfigSource
from offerloom.sources.schemas import ID, columns
from offerloom.sources.tables import TableSpec

SAMPLE_FRACTION = 0.2

INDEX_MAP_TABLES = {
    "users": TableSpec(columns(base_user_id=ID, user_idx=ID)),
    "courses": TableSpec(columns(canonical_course_id=ID, course_idx=ID)),
}
SPLIT_TABLES = dict.fromkeys(
    ("train", "test"), TableSpec(columns(base_user_id=ID, canonical_course_id=ID))
)


def search_interactions(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Build the training pairs for the search models: the courses in each reachable user's top searches."""
    return Run(spark, source).market.search_interactions


def wish_interactions(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Build the training pairs for the wish model: all courses on each reachable user's wish list."""
    return Run(spark, source).market.wish_interactions


def interaction_report(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Report the size, duplicates and density of both training sets before a model is fitted."""
    market = Run(spark, source).market
    market.keep_reachable_users()
    return interactions.build_interaction_report(
        {"searches": market.top_searches, "wishes": market.counted_wishes}
    )


def interaction_matrix(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Assign contiguous zero-based indexes to the users and courses of the wish pairs, and save both index maps."""
    run = Run(spark, source)
    pairs_df = materialize_wish_pairs(run)
    with run.outputs("index_maps", INDEX_MAP_TABLES).change() as pending_commit:
        index_maps = interactions.IndexMaps(
            **pending_commit.replace_all(vars(interactions.index_maps(pairs_df)))
        )
    return index_maps.to_indexes(pairs_df).select(
        *USER_COURSE_KEYS, "user_idx", "course_idx", "rating"
    )


def holdout_split(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Split each user's wish pairs into train and test sets by seeded sampling, for offline evaluation."""
    run = Run(spark, source)
    split = split_pairs(run, materialize_wish_pairs(run))
    return split.pairs.selectExpr(
        *USER_COURSE_KEYS, "if(held_out, 'test', 'train') AS split"
    )


def eligible_user_holdout(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Hold out wish pairs only from a sample of the users with enough pairs, and save the train and test sets."""
    run = Run(spark, source)
    pairs_df = materialize_wish_pairs(run)
    training_config = run.config.training
    fraction = training_config.holdout_fraction or SAMPLE_FRACTION
    sampled_df = holdout.sample_eligible_users(
        pairs_df, fraction, training_config.holdout_draws, run.config.seed
    )
    split = holdout.split_sampled_users(pairs_df, sampled_df)
    with run.outputs("holdout", SPLIT_TABLES).change() as pending_commit:
        pending_commit.replace_all({"train": split.train, "test": split.test})
    return sampled_df


def materialize_wish_pairs(run: Run) -> DataFrame:
    """Materialize and return the wish model's training pairs, so that later passes do not recompute them."""
    run.market.keep("wish_interactions")
    return run.market.wish_interactions


def split_pairs(
    run: Run, pairs_df: DataFrame, fraction: float | None = None
) -> holdout.HoldoutSplit:
    """Hold out pairs from all users, or from a `fraction` of them, using the configured draw count and seed."""
    n_draws = run.config.training.holdout_draws
    seed = run.config.seed
    if not fraction:
        return holdout.split_all_users(pairs_df, n_draws, seed)
    return holdout.split_sampled_users(
        pairs_df, holdout.sample_eligible_users(pairs_df, fraction, n_draws, seed)
    )
