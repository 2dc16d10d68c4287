"""Synthetic test documents, including edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = (
    "row draw size group shard slot node serial identity fingerprint digest toxicity score n_tokens taken"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}" + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\r\n\v\f", "en", None),
    (9004, "Said twice, word for word.", "en", "a"),
    (9004, "Said twice, word for word.", "en", "a"),
    (None, "Nobody gave this one an id", None, "b"),
    (9005, "ÀÉÎ straße 漢字 😀 \x00 ▁ <s>", "de", "ü"),
    (9006, generate_text(9006, 220_000), "en", "b"),
    (-9007, "x" * 70_000, "en", "b"),
]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``DOCUMENT_SCHEMA`` plus ``CONFLICTING_COLUMNS``. Rows may omit trailing fields."""
    docs = frame(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {name: F.lit("kept") for name in CONFLICTING_COLUMNS}
    )
    return docs.repartition(num_partitions) if rows else docs


def preserves_conflicting_columns(df: DataFrame, *output_cols: str) -> bool:
    """Return whether the conflicting columns are unchanged, ignoring the operator's own ``output_cols``."""
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name not in output_cols]
    return all(
        set(row) == {"kept"}
        for row in df.select(*passthrough_cols).distinct().collect()
    )


def texts(*values: str | None) -> pa.Array:
    return pa.array(values, pa.string())
