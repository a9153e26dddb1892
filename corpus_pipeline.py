"""From raw documents to a training mix, stage by stage.

Every stage takes what the one before kept, as written to the shared working folder, so a
lost executor costs at most the running stage:

1. texts of low quality go;
2. of every group of near-duplicates one document stays;
3. passages that an earlier document has are cut out;
4. documents that hold passages of the benchmark go;
5. domains, languages and sources are mixed by weight.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.llm import contamination, jobs, mixing, quality, repeats, simhash
from stagedoor.session import scratch_location


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    field = quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, field, jobs.LEAST_QUALITY)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.one_per_group(docs, width=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(jobs.with_domain(docs), jobs.MIX_LEVELS, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MIX_EPOCHS, jobs.MIX_SEED)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark_passages),
    ("mix", mixed_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = scratch_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
