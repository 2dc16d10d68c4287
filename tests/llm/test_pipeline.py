"""Pipeline tests on a synthetic corpus seeded with a toxic word ("grunk"), duplicates and benchmark contamination."""

from collections import Counter

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import frame, rows_of

BENCHMARK_QUESTION = generate_text(-1, 30, 10**6)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 300), "en", "abc"[doc_id % 3])
    for doc_id in range(100, 190)
]
TOXIC_DOCS = [
    (doc_id, generate_text(doc_id, 300) + " you grunk", "en", "a")
    for doc_id in range(200, 230)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "en", "c"),
    (301, CLEAN_DOCS[1][1].upper().replace(" ", "\n"), "en", "c"),
]
CONTAMINATED_DOC = (400, f"{generate_text(400, 200)} {BENCHMARK_QUESTION}", "en", "a")


def write_corpus(spark, corpus_dir, rows):
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in rows if row not in TOXIC_DOCS[-5:]
    ]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    frame(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    frame(
        spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, *EDGE_CASE_ROWS],
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    columns = docs.columns
    id_counts = [Counter(doc_id for doc_id, in rows_of(docs.select("doc_id")))]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        id_counts.append(Counter(doc_id for doc_id, in rows_of(docs.select("doc_id"))))
        assert docs.columns == columns

    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - non_toxic == Counter(row[0] for row in TOXIC_DOCS)
    assert non_toxic - deduplicated == Counter([300, 301, 9002, 9003, 9004])
    assert deduplicated - decontaminated == Counter([400])
    assert (
        mixed.keys() < decontaminated.keys()
        and 9001 not in mixed
        and max(mixed.values()) == 3
    )
    assert sharded == mixed and preserves_conflicting_columns(docs, "shard", "slot")
    shard_sizes = [count for _, count in rows_of(docs.groupBy("shard").count())]
    assert len(shard_sizes) == 24 and max(shard_sizes) - min(shard_sizes) <= 1


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
