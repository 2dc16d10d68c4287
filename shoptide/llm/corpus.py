"""Table access and preprocessing settings for a corpus directory with one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.mixing import Mixture, assign_round_robin_weights
from shoptide.llm.toxicity import ToxicityModel, fit_toxicity

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 24
SHINGLE_WORDS, NEAR_BITS = 4, 4
BENCHMARK_WINDOW_SIZE = 10
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to the given fold, based only on a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def is_toxicity_holdout() -> Column:
    return in_fold(0, 5)


def train_toxicity_model(docs: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, holding out one fifth for evaluation."""
    return fit_toxicity(
        docs,
        table(docs.sparkSession, corpus_dir, "labels").filter(~is_toxicity_holdout()),
    )


def build_source_mixture(docs: DataFrame) -> Mixture:
    """Build a corpus-sized mixture with round-robin source weights of 1, 2 and 3, capped at three epochs per source."""
    return Mixture(
        assign_round_robin_weights(docs, (1, 2, 3)), share=1.0, most_epochs=3
    )
