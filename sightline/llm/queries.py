"""Jobs over a folder of corpus tables; each takes (spark, tables_dir) and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    hard_negatives,
    language_id,
    lexical_search,
    licenses,
    lines,
    ngram_join,
    paragraphs,
    quality,
    secrets,
    substrings,
)
from sightline.sources import workspace


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in 10-word windows of benchmark items, and of which."""
    found = decontaminate.find_benchmark_windows(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        _table(spark, tables_dir, "benchmark"),
        keep=["doc_id"],
    )
    items = F.col("found.items")
    return found.select(
        "row.doc_id",
        F.col("found.words").alias("n_words"),
        F.col("found.hits").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.encode(F.array_join(F.array_sort(items), ","), "UTF-8"), 256).alias("items_sha256"),
        (F.col("found.hits") > 0).alias("contaminated"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, which of the documents with the same text stays."""
    marked = exact_dedup.mark_copies(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return marked.select("*", F.lower(F.hex("digest")).alias("text_sha256")).drop("digest")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the language that its text shows, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    found = language_id.identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the chance that it is good by text, by metadata and by both, and the decision."""
    docs = _table(spark, tables_dir, "documents")
    labels = quality.good_documents(_table(spark, tables_dir, "labels"))
    found = quality.score_documents(docs, labels, keep=["doc_id"])
    return found.select("row.doc_id", "text_score", "metadata_score", "quality_score", "keep")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group that links of at least 90% common 3-word shingles put it in."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return ngram_join.similar_documents(docs, n=3, percent=90)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.token_digests(_table(spark, tables_dir, "documents"), ranks)


def repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that nearly repeats an earlier one, with the one that stays."""
    return paragraphs.repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def whole_text_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the digest of its canonical text and the licence that this text is."""
    known = spark.createDataFrame(licenses.known_licenses(), "license_id string, text string")
    return licenses.match_licenses(_table(spark, tables_dir, "documents"), known)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that nearly repeats an earlier one, with the earliest such line."""
    return lines.repeated_lines(_table(spark, tables_dir, "documents"))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what stays of its bytes without 50-byte strings of documents with smaller ids."""
    return substrings.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def training_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hundredth vector and its nearest rows of the same label, the best rows of other labels
    that score 80% to 100% as high. Every seventh label is moved on by one first, as noise."""
    rows = _table(spark, tables_dir, "embeddings")
    finite = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x.cast("double")))
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = rows.select("vec_id", noisy.alias("label"), F.transform("embedding", finite).alias("vector"))
    return hard_negatives.mine_hard_negatives(whole, F.col("vec_id") % 100 == 0, id="vec_id")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the 20 documents with the highest scores by weighted common terms."""
    return lexical_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of each kind its text shows, and where."""
    ledger = workspace.new_folder(spark, "secret_ledger")
    found = secrets.scan_versions(_table(spark, tables_dir, "documents"), ledger)
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        number("assign"),
        number("access"),
        number("hex"),
        F.sha2(F.encode(listed(base), "UTF-8"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
