"""Build a training mixture from raw documents: filter by toxicity and language, deduplicate, decontaminate and mix.

Each stage takes a session, the output of the previous stage, and the table directory described in
`offerloom.llm.queries`. Models are trained on that directory's labelled documents, so they do not depend on what
earlier stages filtered out. Stages require only `doc_id` and `text`, pass all other columns through unchanged
regardless of their names or null values, and return empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.lineage import new_folder, scratch_space
from offerloom.llm import queries
from offerloom.llm.decontamination import remove_leaks
from offerloom.llm.jaccard import JaccardJoinConfig, remove_near_duplicates
from offerloom.llm.mixing import apply_mixing_rates, mixing_rates
from offerloom.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score below `queries.TOXICITY_THRESHOLD`.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return docs.where(
        queries.toxicity_model(spark, sf_dir).score() < queries.TOXICITY_THRESHOLD
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows written mostly in one known language.

    Texts with no letters are dropped. Duplicate rows get the same result.
    """
    return docs.where(
        queries.language_model(spark, sf_dir).identify().score >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id.

    Rows with a blank text or a null id are never treated as duplicates.
    """
    return remove_near_duplicates(
        docs, JaccardJoinConfig(shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return remove_leaks(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match `queries.MIXTURE`.

    Copies are numbered as in `apply_mixing_rates`. Blank texts are dropped.
    """
    return apply_mixing_rates(
        docs,
        mixing_rates(docs, queries.domain_classifier(spark, sf_dir), queries.MIXTURE),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared storage and deleting the stage's temporary files."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line, and remove its intermediate tables once the mixture is written."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mixture")
    args = parser.parse_args()
    spark = build_session("offerloom corpus pipeline")
    with scratch_space(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
