"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Each stage takes (spark, docs, sf_dir) and returns what the next one works on. ``run`` writes each
stage's result as Parquet to the session's shared work folder and reads it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import byte_bpe, decontaminate, exact_dedup, ngram_join, quality
from sightline.llm.components import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects."""
    labels = quality.good_documents(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_documents(docs, labels).filter("keep").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.remove_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with 80% of their 5-word shingles in common."""
    groups = ngram_join.similar_documents(docs.select("doc_id", "text"), n=5, percent=80)
    dropped = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out, and drop documents that are mostly such."""
    return decontaminate.remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids and the SHA-256 of the bytes that these decode to."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    return both.select("row.*", "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of corpus tables."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, scratch.keep(stage(spark, docs, sf_dir))
        scratch.drop(before)
    return docs
