"""The text-preparation jobs over a folder of tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.llm import (contamination, importance, labelled, language_model, mixing, quality, repeats, set_join, simhash, toxicity,
                           url_rules, vector_codes, vector_search)
from stagedoor.session import ensure_checkpoint_dir

#: Which sites' pages may be used: verdict, host, beginning of the path.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

LEAST_QUALITY = 0.3
BULK_SOURCE = "src0"
MIX_LEVELS = ["domain", "lang", "source"]
MIX_SHARE, MIX_EPOCHS, MIX_SEED = 0.9, 2, 17  # of all tokens; passes over a leaf at most
#: Weights among siblings in the tree of domains, languages and sources; others have 1.
MIX_WEIGHTS = {
    ("crawl",): 1.0, ("partner",): 2.0,
    ("crawl", "en"): 4.0, ("partner", "en"): 3.0, ("partner", "fr"): 1.5,
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), PAGE_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every 20th vector."""
    return vector_search.nearest_by_product(_table(spark, folder, "embeddings"), every=20, k=20)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every vector, and how much it loses."""
    coded = vector_codes.compress_vectors(_table(spark, folder, "embeddings"), parts=16, k=64, rounds=2)
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), width=4, max_bits=4)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of five words."""
    return set_join.similar_text_groups(_table(spark, folder, "documents"), width=5, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and of which items."""
    return contamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Adds ``domain``: the bulk crawl (source ``src0``) or a partner's feed (all others)."""
    return docs.withColumn("domain", F.when(F.col("source") == BULK_SOURCE, "crawl").otherwise("partner"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training mix takes, and in which epoch."""
    docs = with_domain(_table(spark, folder, "documents"))
    mixed = mixing.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS, MIX_SEED)
    return mixed.select("doc_id", "domain", "lang", "source", "mix_tokens", "mix_epoch")


def _judged(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for testing."""
    docs, held_out = _table(spark, folder, "documents"), labelled.remainder("doc_id", 5) == 0
    field = quality.learn_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return _judged(quality.score_quality(docs, field), held_out, LEAST_QUALITY)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for testing."""
    docs, held_out = _table(spark, folder, "documents"), labelled.remainder("doc_id", 3) == 1
    models = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return _judged(toxicity.score_toxicity(docs, models), held_out, 0.7)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have: word counts and a digest."""
    cleaned = repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for a benchmark-like training set, and the twentieth drawn by it."""
    return importance.importance_ranks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=5)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a tenth is held out of the training."""
    docs, held_out = _table(spark, folder, "documents"), labelled.remainder("doc_id", 10) == 0
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
