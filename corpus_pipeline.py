"""Build training shards from a stored corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the corpus directory. Its result is written as Parquet to
the session's shared scratch directory and read back, so losing an executor never recomputes an earlier stage.

All stages process texts of any length without truncation, accept nulls in any column, pass through extra columns
regardless of name, and return no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoptide.llm import corpus
from shoptide.llm.decontamination import drop_contaminated
from shoptide.llm.sharding import shard_documents, write_shards
from shoptide.llm.simhash import drop_near_duplicates
from shoptide.session import build_session, new_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept; duplicate rows are kept or dropped together."""
    return corpus.train_toxicity_model(docs, sf_dir).drop_toxic(
        docs, corpus.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.NEAR_BITS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents quoting the benchmark. Null and empty texts are kept; duplicates are kept or dropped together."""
    return drop_contaminated(
        docs, corpus.table(spark, sf_dir, "benchmark"), corpus.BENCHMARK_WINDOW_SIZE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight. Null counts as a source, and texts without words are dropped."""
    return corpus.build_source_mixture(docs).documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns on every row, including duplicate and null rows."""
    return shard_documents(docs, corpus.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Extra columns pass through, and empty input returns no rows."""
    docs = corpus.table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder",
        help="the corpus, with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.folder), args.output)


if __name__ == "__main__":
    main()
