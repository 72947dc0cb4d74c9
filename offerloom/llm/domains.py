"""Naive Bayes domain classifier for text, trained and applied using only built-in Spark functions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from offerloom.functions.joins import broadcast_if_small, spread
from offerloom.functions.lineage import checkpoint, materialize
from offerloom.llm.selection import row_key, sample_texts

# A token is a run of letters and digits, or a run of other non-whitespace characters.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
MAX_DOMAINS = 64


@dataclass(frozen=True)
class DomainClassifier:
    """Trained model: domain labels, log priors, and a table of log probabilities (`domain_0`, ...) per token `bucket`."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_probabilities: DataFrame
    n_buckets: int

    def posteriors(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `row_key`, `n_rows`, `n_tokens` and a `posteriors` array per distinct `doc_id` and `text`.

        Tokens within a text are strongly correlated, so the log-likelihood is divided by the square root of the token
        count. Null and blank texts have no tokens and fall back to the priors. Token scores are aggregated map-side.
        """
        domain_cols = [f"domain_{index}" for index in range(len(self.domains))]
        sums_df = (
            docs_df.select("doc_id", row_key().alias("row_key"), "text")
            .select(
                "doc_id",
                "row_key",
                posexplode_outer(_tokenize()).alias("place", "token"),
            )
            .withColumn(
                "bucket", when(isnotnull("token"), _token_bucket(self.n_buckets))
            )
            .join(broadcast_if_small(self.log_probabilities), "bucket", "left")
            .groupBy("doc_id", "row_key")
            .agg(
                expr("count_if(coalesce(place, 0) = 0) AS n_rows"),
                F.count("place").alias("n"),
                *(F.sum(name).alias(name) for name in domain_cols),
            )
            .withColumn("n_tokens", expr("n DIV n_rows"))
        )
        log_likelihoods = (
            expr(f"coalesce({name}, 0) / n_rows / sqrt(greatest(n_tokens, 1))")
            for name in domain_cols
        )
        scores = array(
            *(score + prior for score, prior in zip(log_likelihoods, self.log_priors))
        ).cast("array<double>")
        posteriors_expr = "transform(odds, own -> own / aggregate(odds, 0D, (sum, each) -> sum + each)) AS posteriors"
        return (
            sums_df.withColumn("scores", scores)
            .withColumn(
                "odds",
                expr("transform(scores, score -> exp(score - array_max(scores)))"),
            )
            .selectExpr("doc_id", "row_key", "n_rows", "n_tokens", posteriors_expr)
        )


def train_domain_classifier(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 1 << 16,
    smoothing: float = 0.1,
    seed: int = 0,
) -> DomainClassifier:
    """Train on a random sample of at most `max_examples` distinct texts from the rows with a `text` and a `domain`.

    `smoothing` is the weight used to interpolate each domain's token distribution with the overall distribution.
    Tokens not seen in training favour no domain. With no training examples, the classifier has no domains.
    """
    labelled_df = labelled_df.where("domain IS NOT NULL").selectExpr(
        "text", "string(domain)"
    )
    examples_df = checkpoint(
        spread(sample_texts(labelled_df, max_examples, seed).distinct(), "text")
    )
    domain_sizes = dict(
        examples_df.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(domain_sizes) > MAX_DOMAINS:
        raise ValueError(f"domain has more than {MAX_DOMAINS} different values")
    count_cols = {
        f"domain_{index}": count_if(col("domain") == domain)
        for index, domain in enumerate(domain_sizes)
    }
    counts_df = materialize(
        examples_df.select("domain", explode(_tokenize()).alias("token"))
        .groupBy(_token_bucket(n_buckets).alias("bucket"))
        .agg(
            F.count("*").alias("overall"),
            *(count.alias(name) for name, count in count_cols.items()),
        )
    )
    totals = counts_df.agg(
        *(F.sum(name).alias(name) for name in ("overall", *count_cols))
    ).first()

    def token_prob(name: str) -> Column:
        return col(name) / (totals[name] or 1)

    log_probs = (
        log(
            (1 - smoothing) * token_prob(name) + smoothing * token_prob("overall")
        ).alias(name)
        for name in count_cols
    )
    log_priors = tuple(
        math.log(size / sum(domain_sizes.values())) for size in domain_sizes.values()
    )
    return DomainClassifier(
        tuple(domain_sizes),
        log_priors,
        counts_df.select("bucket", *log_probs),
        n_buckets,
    )


def _tokenize() -> Column:
    return regexp_extract_all("text", lit(TOKEN_PATTERN), 0)


def _token_bucket(n_buckets: int) -> Column:
    return pmod(F.hash("token"), n_buckets)
