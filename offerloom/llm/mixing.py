"""Resample a corpus to target domain weights under soft domain assignments, using only built-in Spark functions.

A document with n tokens, posteriors p and sampling rate r contributes r n p[k] expected tokens to domain k. The rates
minimize the sum over domains of (expected tokens - target)^2 / (tokens at rate 1), subject to rates >= 0, by projected
gradient descent starting with all rates at 1. In the token-weighted norm the objective has curvature at most 1, so a
step size of 1 is always safe: each step adds the domains' posterior-weighted relative shortfalls to every rate.

The rates stay in a DataFrame. Each step runs one aggregation and collects one value per domain to the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from offerloom.functions.lineage import materialize
from offerloom.functions.measures import write_with_metrics
from offerloom.llm.domains import DomainClassifier
from offerloom.llm.selection import (
    row_key,
    deterministic_uniform,
    unique_column_name,
    left_join_lookup,
)

log = logging.getLogger(__name__)

STEPS_PER_TABLE = 8
# Minimum posterior for a confident domain assignment. Such documents alone can meet any target share of 5% or more.
CONFIDENT_POSTERIOR = 0.95


class MixtureError(ValueError):
    """Raised when the fitted rates do not bring the domains close enough to their targets."""


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain weights (on any scale), and the constraints and stopping criteria for the fit."""

    weights: Mapping[str, float]
    total_tokens: float | None = None  # defaults to the corpus token count
    max_rate: float = math.inf  # with a finite cap, a scarce domain may miss its target
    tolerance: float = 1e-4  # as a fraction of total tokens
    allowed_miss: float = (
        0.01  # as a fraction of total tokens; a larger deviation in any domain raises an error
    )
    min_share: float = (
        0.001  # fraction of total tokens confidently assigned to a domain for it to count as present
    )
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if any(not weight >= 0 for weight in self.weights.values()):
            raise ValueError(f"weights must not be negative: {dict(self.weights)}")


def mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Compute the sampling rate of each document in `docs` (`doc_id`, `text`) for the target mixture.

    Returns one row per distinct id and text, including nulls: `doc_id`, `row_key`, the input row count `n_rows`,
    `n_tokens`, the most likely `domain` (ties broken by name), the `posteriors` map, the `rate` of each input row,
    and `n_copies`, which is the rate after stochastic rounding.

    Domains without a weight default to 0. Posteriors are never exactly zero, so a domain counts as present only if
    `min_share` of the corpus tokens are confidently assigned to it. Absent domains get no target and their weights are
    redistributed; if no weight remains, all domains keep their current shares. Texts without tokens get rate 0, and
    empty input produces empty output. Infeasible targets are approximated as closely as possible, and a deviation
    above `allowed_miss` raises `MixtureError`.
    """
    confident_shares = {
        f"share_{k}": expr(
            f"try_divide(sum(if(posteriors[{k}] >= {CONFIDENT_POSTERIOR}, n_rows * n_tokens, 0)), sum(n_rows * n_tokens))"
        )
        for k in range(len(classifier.domains))
    }
    posteriors_df, metrics = write_with_metrics(
        classifier.posteriors(docs), **confident_shares
    )
    shares = zip(classifier.domains, (metrics[name] or 0 for name in confident_shares))
    absent_domains = [
        domain for domain, share in shares if not share or share < config.min_share
    ]
    if absent_domains:
        log.warning(
            "the corpus has next to nothing of %s, which therefore get no target",
            absent_domains,
        )
    domain_names = lit(list(classifier.domains)).cast("array<string>")
    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    return fit_rates(posteriors_df, classifier.domains, config, absent_domains).select(
        *posteriors_df.drop("posteriors").columns,
        get(
            domain_names,
            expr("int(array_position(posteriors, array_max(posteriors))) - 1"),
        ).alias("domain"),
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        rate.alias("rate"),
        floor(rate + deterministic_uniform(config.seed, "mixing", "row_key")).alias(
            "n_copies"
        ),
    )


def apply_mixing_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row of `docs` per `mixing_rates`, numbering copies from 1 in `copy` (`_copy` if that exists)."""
    n_copies_col = unique_column_name(docs, "n_copies")
    overrides = rates.where("n_copies != 1").select(
        "row_key", col("n_copies").alias(n_copies_col)
    )
    n_copies = coalesce(n_copies_col, lit(1))
    sampled_df = left_join_lookup(docs, row_key(), overrides).where(n_copies > 0)
    copy_number = explode(sequence(lit(1), n_copies.cast("int")))
    return sampled_df.withColumn(unique_column_name(docs, "copy"), copy_number).drop(
        n_copies_col
    )


def fit_rates(
    posteriors_df: DataFrame,
    domains: Sequence[str],
    config: MixtureConfig,
    absent_domains: Collection[str] = (),
) -> DataFrame:
    """Add `rate` to `posteriors_df` (`n_rows`, `n_tokens`, `posteriors`) by gradient descent with Nesterov momentum."""
    state = posteriors_df.withColumns({"rate": lit(1.0), "last_rate": lit(1.0)})
    totals = prev_totals = base_totals = _expected_tokens(state, len(domains))
    targets = _target_token_counts(domains, base_totals, config, absent_domains)
    abs_tolerance = config.tolerance * sum(targets.values())

    def max_abs_error(expected: Sequence[float]) -> float:
        return max(
            (abs(expected[k] - target) for k, target in targets.items()), default=0
        )

    def loss(expected: Sequence[float]) -> float:
        return sum(
            (expected[k] - target) ** 2 / base_totals[k]
            for k, target in targets.items()
        )

    steps_since_restart = 0
    for step in range(1, config.max_steps + 1):
        if max_abs_error(totals) <= abs_tolerance:
            break
        momentum = max(steps_since_restart - 1, 0) / (steps_since_restart + 2)
        lookahead = [
            current + momentum * (current - prev)
            for current, prev in zip(totals, prev_totals)
        ]
        update = sum(
            col("posteriors")[k] * ((target - lookahead[k]) / base_totals[k])
            for k, target in targets.items()
        )
        unclipped_rate = (
            col("rate") + momentum * (col("rate") - col("last_rate")) + update
        )
        state = state.withColumns(
            {
                "rate": least(greatest(unclipped_rate, lit(0.0)), lit(config.max_rate)),
                "last_rate": col("rate"),
            }
        )
        if step % STEPS_PER_TABLE == 0:
            state = materialize(state)
        prev_totals, totals = totals, _expected_tokens(state, len(domains))
        improvement = loss(prev_totals) - loss(totals)
        if not momentum and improvement <= config.tolerance * loss(totals):
            break
        steps_since_restart = (
            steps_since_restart + 1
            if improvement > config.tolerance * loss(totals)
            else 0
        )
    if max_abs_error(totals) > abs_tolerance:
        expected_vs_target = {
            domains[k]: (round(totals[k]), round(target))
            for k, target in targets.items()
        }
        message = f"the mixture misses its targets; expected and wanted tokens by domain: {expected_vs_target}"
        if max_abs_error(totals) > config.allowed_miss * sum(targets.values()):
            raise MixtureError(message)
        log.warning(message)
    return state.drop("last_rate")


def _expected_tokens(state: DataFrame, n_domains: int) -> list[float]:
    sums = (
        expr(f"coalesce(sum(rate * n_rows * n_tokens * posteriors[{k}]), 0)")
        for k in range(n_domains)
    )
    return list(state.agg(*sums).first()) if n_domains else []


def _target_token_counts(
    domains: Sequence[str],
    base_totals: Sequence[float],
    config: MixtureConfig,
    absent_domains: Collection[str],
) -> dict[int, float]:
    """Return target token counts by domain index, splitting the present domains' combined tokens by weight."""
    present = {
        k: total
        for k, total in enumerate(base_totals)
        if total > 0 and domains[k] not in absent_domains
    }
    weights = {k: config.weights.get(domains[k], 0) for k in present}
    if not any(weights.values()):
        weights = present
    scale = (
        1
        if config.total_tokens is None or not present
        else config.total_tokens / sum(base_totals)
    )
    return {
        k: scale * sum(present.values()) * weight / sum(weights.values())
        for k, weight in weights.items()
    }
