"""Queries that run each operator over a full stored corpus and return one row per document, page or match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm import corpus
from shoptide.llm.corpus import table
from shoptide.llm.cross_entropy import score_corpus
from shoptide.llm.decontamination import compute_benchmark_overlap
from shoptide.llm.language import fit_language_models
from shoptide.llm.main_text import with_main_text
from shoptide.llm.sharding import shard_documents
from shoptide.llm.simhash import find_near_duplicates
from shoptide.llm.token_counts import compute_token_counts
from shoptide.llm.top_k import top_k_inner_products
from shoptide.llm.vocabulary import read_pieces, resolve_tokenizer_path
from shoptide.operators.frames import broadcast_if_small


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5("text").alias("digest"),
    )
    sharded = shard_documents(docs, corpus.SHARDS, linked_by=["digest"])
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, and whether it was held out from training."""
    docs = table(spark, folder, "documents")
    scored = corpus.train_toxicity_model(docs, folder).score(docs)
    return scored.select(
        "doc_id",
        corpus.is_toxicity_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= corpus.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained on three quarters of the corpus, flagging held-out rows."""
    docs = table(spark, folder, "documents")
    held_out = corpus.in_fold(2, 4)
    models = fit_language_models(
        docs.filter(~held_out), read_pieces(resolve_tokenizer_path(corpus.TOKENIZER))
    )
    predictions = models.identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by integer inner product for each embedding whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256
    )


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's cross-entropy under the other high-quality documents, minus that under all the others."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels")
    high_quality = broadcast_if_small(
        labels.filter("quality = 1").select("doc_id", "quality").distinct()
    )
    return score_corpus(
        docs.join(high_quality, "doc_id", "left"), in_target=F.col("quality") == 1
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, with a digest of the matched item ids."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_benchmark_overlap(
        docs, benchmark, corpus.BENCHMARK_WINDOW_SIZE
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words the weighted mixture samples from each document, with its source's size and target."""
    docs = table(spark, folder, "documents")
    return corpus.build_source_mixture(docs).plan(docs)


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = table(spark, folder, "documents").select("doc_id", n_bytes, "text")
    token_counts = compute_token_counts(docs, resolve_tokenizer_path(corpus.TOKENIZER))
    return token_counts.withColumn(
        "over_limit", F.col("n_tokens") > corpus.CONTEXT_TOKENS
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        table(spark, folder, "documents"), corpus.SHINGLE_WORDS, corpus.NEAR_BITS
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
