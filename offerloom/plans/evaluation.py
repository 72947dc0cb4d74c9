"""Queries that evaluate model versions by user coverage and purchase outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from offerloom.factors import training
from offerloom.factors.model import DEFAULT_TOP_K, FactorModel
from offerloom.functions.lineage import materialize, run_concurrently
from offerloom.operators import outcomes
from offerloom.operators.searches import (
    USER_COURSE_KEYS,
    select_anchor_courses,
    first_search,
)
from offerloom.plans.marketplace import BASELINE_LOOKUPS, PURCHASE_LOOKUPS, Marketplace
from offerloom.plans.recipes import STRATEGIES_BY_VERSION, SEARCH_SIGNAL, WISH_SIGNAL
from offerloom.plans.run import Run, ConfigSource


def baseline_funnel(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Report user drop-off at each stage of the baseline job, from a missing contact to a missing local offer."""
    run = Run(spark, source)
    market, users = run.market, run.sources["users"]
    market.keep("user_contacts", *BASELINE_LOOKUPS)
    return outcomes.compute_baseline_funnel(
        users, market.user_contacts, market.baseline_candidates, market.cheapest_offers
    )


def baseline_offer_exposure(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the number of baseline recipients and the expected purchases for each cheapest offer."""
    market = Run(spark, source).market
    market.keep("user_contacts", *BASELINE_LOOKUPS)
    return outcomes.compute_offer_exposure(
        market.cheapest_offers, market.baseline_candidates
    )


def baseline_backtest(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Backtest the baseline as of `backtest_cut` on later purchases, and compare it with the best-selling courses."""
    run = Run(spark, source)
    run.market.keep(*PURCHASE_LOOKUPS)
    is_before_cutoff = col("created_at") < (
        run.config.backtest_cut or run.config.month_before_run
    )
    train_market, test_market = (
        run.market.during(period) for period in (is_before_cutoff, ~is_before_cutoff)
    )
    run_concurrently(
        spark,
        lambda market: market.keep("counted_purchases"),
        [train_market, test_market],
    )
    test_purchases = _get_purchased_pairs(test_market)
    train_market.use(
        {
            "first_search": materialize(
                train_market.first_search.join(
                    test_purchases, "base_user_id", "left_semi"
                )
            )
        }
    )
    eval_users = train_market.first_search.select("base_user_id")
    baseline_recs = train_market.baseline_candidates.where(
        "buy IS NOT NULL"
    ).withColumnRenamed("buy", "canonical_course_id")
    recs_by_method = {
        "baseline": baseline_recs,
        "popular": outcomes.recommend_most_popular(
            _get_purchased_pairs(train_market), eval_users, DEFAULT_TOP_K
        ),
    }
    hits = outcomes.count_recommendation_hits(
        recs_by_method, eval_users, test_purchases
    )
    return hits.withColumn(
        f"precision_at_{DEFAULT_TOP_K}",
        expr(f"try_divide(n_hits, {DEFAULT_TOP_K} * n_users)"),
    )


def model_purchase_comparison(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Evaluate the three trained versions on actual purchases, and compare them with the most searched courses."""
    run = Run(spark, source)
    market, settings = run.market, run.config.training
    market.keep("user_contacts")
    market.keep("top_searches", "wish_interactions", "counted_purchases")
    histories = {
        SEARCH_SIGNAL: market.top_searches,
        WISH_SIGNAL: market.wish_interactions,
    }
    pairs_by_signal = {
        SEARCH_SIGNAL: materialize(market.search_interactions),
        WISH_SIGNAL: market.wish_interactions,
    }
    purchased_pairs = _get_purchased_pairs(market)
    search_users, wish_users, buyers = (
        df.select("base_user_id") for df in (*pairs_by_signal.values(), purchased_pairs)
    )
    eval_users = materialize(search_users.intersect(wish_users).intersect(buyers))

    def fit_eval_model(signal_pairs: DataFrame) -> FactorModel:
        return training.fit(
            signal_pairs, settings.model, settings.rounds, run.config.seed
        ).for_users(eval_users)

    models = dict(
        zip(
            pairs_by_signal,
            run_concurrently(spark, fit_eval_model, pairs_by_signal.values()),
        )
    )
    recs_by_method = {
        version: strategy.propose(histories[strategy.signal], models[strategy.signal])
        for version, strategy in STRATEGIES_BY_VERSION.items()
    }
    recs_by_method["popular"] = outcomes.recommend_most_popular(
        pairs_by_signal[SEARCH_SIGNAL], eval_users, DEFAULT_TOP_K
    )
    hits = outcomes.count_recommendation_hits(
        recs_by_method, eval_users, purchased_pairs
    )
    return hits.withColumn("hit_rate", expr("try_divide(n_hits, n_candidates)"))


def recommendable_purchases(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count purchased offers that are eligible for recommendation, and those excluded by contact, city or price."""
    run = Run(spark, source)
    market = run.market
    market.keep_reachable_users("offer_statuses")
    market.keep("wish_lists")
    top_searches = market.top_searches
    line_items = run.sources["line_items"]
    city_sources = {
        "first_search": first_search(top_searches),
        "top_searches": top_searches,
        "user_wishes": market.wish_lists,
    }
    return outcomes.classify_purchase_eligibility(
        market.paid_orders,
        line_items,
        market.user_contacts,
        market.offer_statuses,
        city_sources,
    )


def anchor_search_comparison(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compare the first search, which is just the lowest course id, with other anchors as a purchase predictor."""
    market = Run(spark, source).market
    return outcomes.compute_anchor_hit_rates(
        select_anchor_courses(market.valid_searches), market.counted_purchases
    )


def version_conversion(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compare runs, including the random control, by recipients' 30-day conversion on recommended offers."""
    run = Run(spark, source)
    return outcomes.compute_version_conversion(
        run.served, run.market.paid_orders, run.sources["line_items"]
    )


def probability_calibration(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compare the published probabilities with the observed 30-day purchase rate of the recommended offers."""
    run = Run(spark, source)
    return outcomes.compute_probability_calibration(
        run.served, run.market.paid_orders, run.sources["line_items"]
    )


def _get_purchased_pairs(market: Marketplace) -> DataFrame:
    return market.counted_purchases.select("base_user_id", "buy").toDF(
        *USER_COURSE_KEYS
    )
