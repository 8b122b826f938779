"""Prepare training tokens from raw documents: filter toxicity, deduplicate, decontaminate, encode.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last are filters that leave retained rows and their columns unchanged. Null
texts are treated as empty, so one of them survives deduplication. Rows with a null ID are processed
like any other, and rows with the same ID and text are reduced to one. Empty input produces empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import decontamination, exact_dedup, queries, simhash, toxicity
from tillhouse.llm.decisions import apply_dedup_decisions
from tillhouse.session import build_session
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (smallest ID on ties)."""
    return apply_dedup_decisions(docs, exact_dedup.exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of SimHash matches."""
    return apply_dedup_decisions(
        docs, simhash.find_near_duplicates(docs, shingle_words=3, max_distance=2)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE ``ids``, token count, and digests of the IDs and decoded text."""
    return queries.with_bpe_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing one table per stage to ``target``."""
    target = target or create_scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), target, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet, benchmark.parquet"
    )
    parser.add_argument("target", help="gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder, arguments.target)
