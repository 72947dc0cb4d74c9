"""Queries that run each operator over its full input table with production settings.

The input folder contains `<table>.parquet` for `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html), `embeddings` (vec_id, embedding) and `conversations`
(conv_id, turn, role, text). Extra columns are ignored.
"""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from offerloom.functions.joins import broadcast_if_small, skew_join, spread
from offerloom.functions.lineage import materialize, new_folder
from offerloom.llm.captures import assemble_captures, get_header_field
from offerloom.llm.chat import conversation_digests, format_conversations
from offerloom.llm.copies import near_duplicate_weights
from offerloom.llm.decontamination import find_leaks
from offerloom.llm.domains import DomainClassifier, train_domain_classifier
from offerloom.llm.embeddings import cluster_embeddings
from offerloom.llm.fim import FillInMiddleConfig
from offerloom.llm.jaccard import JaccardJoinConfig, jaccard_components
from offerloom.llm.language import LanguageModel, train_language_model
from offerloom.llm.lines import LineDedupConfig, deduplicate_lines
from offerloom.llm.mixing import MixtureConfig, mixing_rates
from offerloom.llm.quality import fit_importance, resample
from offerloom.llm.selection import semi_join
from offerloom.llm.toxicity import ToxicityModel, train_toxicity_model
from offerloom.llm.url_filter import apply_url_rules, create_rules_df
from offerloom.llm.warc import PAGE_ID_FIELD, read_records, write_archives
from offerloom.llm.whitening import fit_whitening
from offerloom.sources.files import HadoopDirectory

# Plain DuckDB SQL equivalents of the queries that can be expressed in SQL; see `offerloom.definitions`.
SQL_FOLDERS = (Path(__file__).parent / "sql",)

# Spark reads each row group in a single task. Smaller inputs are fast anyway, and larger ones have multiple row groups.
REPARTITION_SIZE_RANGE = range(8 << 20, 256 << 20)

TOXICITY_THRESHOLD = 0.3

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Target token share per domain. A domain is high-quality text in one language, or low-quality text in any language.
LOW_QUALITY = "low_quality"
MIXTURE = MixtureConfig(
    {"en": 0.40, "de": 0.20, "fr": 0.20, "es": 0.15, LOW_QUALITY: 0.05}
)

# Pages have no timestamp, so all captures use this fixed one, which keeps the records identical across runs.
CAPTURE_TIME = datetime(2025, 1, 6, tzinfo=UTC)

LINE_DEDUP_CONFIG = LineDedupConfig(min_chars=40, min_documents=5, keeper="last")
LINE_FIM_CONFIG = FillInMiddleConfig(unit="line", percent=100, spm_percent=50, seed=7)

# Embeddings are quantized to integers before whitening, so that their sums and distances can be computed exactly.
QUANTIZE_ENTRY_EXPR = (
    "if(abs(entry) < 1e17D, floor(64 * double(entry)) + 1000000, NULL)"
)
N_COMPONENTS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning it across all cores if it has few files and a size in `REPARTITION_SIZE_RANGE`."""
    path = f"{folder}/{name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df, (n_files, n_bytes) = (
        spark.read.parquet(path),
        HadoopDirectory(spark, path).extent(),
    )
    return (
        df.repartition(n_cores)
        if n_files < n_cores and n_bytes in REPARTITION_SIZE_RANGE
        else df
    )


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, excluded from toxicity and language model training."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train on the documents labelled toxic and on all documents. Non-toxic labels are used only for the prior."""
    docs, labels = (
        read_table(spark, folder, name).where(~held_out())
        for name in ("documents", "labels")
    )
    labelled_hashes = docs.selectExpr("doc_id", "xxhash64(text) AS content").join(
        labels.select("doc_id", "toxic"), "doc_id"
    )
    content_labels = labelled_hashes.groupBy("content").agg(
        expr("bool_or(toxic = 1) AS toxic")
    )
    weights = near_duplicate_weights(
        semi_join(
            docs, col("doc_id"), labels.where("toxic IS NOT NULL").select("doc_id")
        )
    )
    prior = (
        content_labels.join(weights, "content")
        .selectExpr("sum(weight * int(toxic)) / sum(weight)")
        .first()[0]
        or 0
    )
    return train_toxicity_model(
        semi_join(docs, col("doc_id"), labels.where("toxic = 1").select("doc_id")),
        docs,
        prior,
    )


def language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Train a language identification model on the documents that have a language label."""
    return train_language_model(
        read_table(spark, folder, "documents").where(~held_out())
    )


def domain_classifier(spark: SparkSession, folder: str) -> DomainClassifier:
    """Train a classifier for the `MIXTURE` domains on documents with a quality label, using each one's lowest label."""
    labels = (
        read_table(spark, folder, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    return train_domain_classifier(
        docs.join(broadcast_if_small(materialize(labels)), "doc_id").withColumn(
            "domain", domain
        )
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training text and loss mask of each conversation."""
    return format_conversations(read_table(spark, folder, "conversations"))


def chat_digests(
    spark: SparkSession, folder: str, further_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including any in `further_turns`, and parse them back into digests."""
    turns = read_table(spark, folder, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return conversation_digests(
        format_conversations(
            turns.unionByName(further_turns) if further_turns else turns
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it is at least `TOXICITY_THRESHOLD`."""
    score = toxicity_model(spark, folder).score()
    scored_df = read_table(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`, propagating blocks through the aliases that pages declare."""
    return apply_url_rules(
        read_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links at a cosine similarity threshold of 0.95, its cluster, and whether to keep it."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), threshold=0.95)


def domain_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and number of copies under `MIXTURE`."""
    docs = read_table(spark, folder, "documents")
    return mixing_rates(docs, domain_classifier(spark, folder), MIXTURE).drop("row_key")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read the captures back, and report where each page's payload is stored."""
    archive_dir = new_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_dir, CAPTURE_TIME)
    columns = (
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "head",
        "payload_bytes",
        "payload_digest",
    )
    captures = assemble_captures(read_records(spark, archive_dir, columns))
    page_id = get_header_field(get("metadata", 0).head, PAGE_ID_FIELD).cast("bigint")
    pages = materialize(
        captures.select(page_id.alias("page_id"), "response.*").drop(
            "concurrent_to", "head"
        )
    )
    responses = pages.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to",
        "page_id AS original",
        "payload_bytes",
        "payload_digest",
    )
    revisits = pages.where("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to"
    )
    resolved = responses.unionByName(
        skew_join(revisits, originals.distinct(), "refers_to", "left"),
        allowMissingColumns=True,
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language, its score, and the proportions of all detected languages."""
    prediction = language_model(spark, folder).identify()
    predictions_df = read_table(spark, folder, "documents").select(
        "doc_id", held_out().alias("held_out"), prediction.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.proportions",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the item has leaked into the document."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Resample documents toward those labelled high quality, selecting the same fraction as the labels rate high."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    high_quality_fraction = labels.selectExpr(
        "coalesce(avg(double(quality = 1)), 1)"
    ).first()[0]
    model = fit_importance(
        semi_join(docs, col("doc_id"), labels.where("quality = 1").select("doc_id")),
        docs,
    )
    return resample(docs, model, round(high_quality_fraction * docs.count()))


def trigram_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking those with word trigram Jaccard similarity >= 0.9."""
    return jaccard_components(
        read_table(spark, folder, "documents"),
        JaccardJoinConfig(shingle_words=3, threshold=0.9),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts under `LINE_DEDUP_CONFIG`, and a digest of the result."""
    deduplicated_df = deduplicate_lines(
        read_table(spark, folder, "documents"), LINE_DEDUP_CONFIG
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid embedding's whitened components, fitted on the `n` distinct quantized vectors.

    `deviation` is a vector's exact squared distance from the mean, times n squared, or null on 64-bit overflow. A
    vector is invalid if any entry does not fit in 64 bits when quantized with `QUANTIZE_ENTRY_EXPR`.
    """
    quantize_expr = f"transform(embedding, entry -> {QUANTIZE_ENTRY_EXPR}) AS embedding"
    quantized_df = materialize(
        read_table(spark, folder, "embeddings").selectExpr("vec_id", quantize_expr)
    )
    distinct_df = materialize(
        spread(quantized_df.select("embedding").distinct(), "embedding")
    )
    model = fit_whitening(distinct_df, N_COMPONENTS)
    entries = distinct_df.where(model.transform().isNotNull()).selectExpr(
        "posexplode(embedding) AS (place, entry)"
    )
    dimension_sums = entries.groupBy("place").agg(try_sum("entry")).collect()
    scaled_diffs = zip_with(
        "embedding",
        lit([total for _, total in sorted(dimension_sums)]).cast("array<bigint>"),
        lambda entry, total: try_subtract(
            try_multiply(entry, lit(model.n_vectors)), total
        ),
    )
    deviation = aggregate(
        scaled_diffs,
        expr("0L"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened_df = quantized_df.select(
        "vec_id", deviation.alias("deviation"), model.transform().alias("components")
    )
    return whitened_df.select(
        "*", posexplode("components").alias("place", "whitened")
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        lit(model.n_vectors).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(model.identity_error(distinct_df)).alias("identity_error"),
    )


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's split points and form under `LINE_FIM_CONFIG`, with output and restored text digests."""
    docs = read_table(spark, folder, "documents")
    examples = docs.select(
        "doc_id", LINE_FIM_CONFIG.transform().alias("example")
    ).select("doc_id", "example.*")
    return examples.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(LINE_FIM_CONFIG.restore(col("text"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )
