"""Queries that run the corpus operators with production parameters on a directory of tables.

The directory contains ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.decontamination import find_contamination
from airledger.llm.frames import in_fold, with_small_batches
from airledger.llm.jaccard_join import similarity_classes
from airledger.llm.language_model import score_texts, train_model
from airledger.llm.packing import pack_documents
from airledger.llm.pii import find_personal_data
from airledger.llm.pii_labelers import VALIDATED_KINDS
from airledger.llm.quality_classifier import score_quality
from airledger.llm.quality_rules import BASE_RULES, apply_rules
from airledger.llm.substring_dedup import remove_duplicate_chunks
from airledger.llm.token_counts import count_tokens

CONTEXT_TOKENS = 1024
CONTEXT_TIERS = (CONTEXT_TOKENS // 4, CONTEXT_TOKENS // 2, CONTEXT_TOKENS)
END_ID = 0

# (number of folds, index of the fold held out from training)
_CLASSIFIER_HOLD_OUT = (3, 1)
_LANGUAGE_MODEL_HOLD_OUT = (7, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids labelled as high quality, excluding the held-out fold (one third)."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~in_fold(*_CLASSIFIER_HOLD_OUT)
    ).select("doc_id")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of the matched item ids."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's remaining text and removed spans."""
    return remove_duplicate_chunks(read_table(spark, sf_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules and ``kept`` flag."""
    base_rule_names = F.array(*(F.lit(rule.name) for rule in BASE_RULES))
    return apply_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, labelling each cluster with its minimum document id."""
    clusters = similarity_classes(read_table(spark, sf_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "class_size")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    docs = with_small_batches(read_table(spark, sf_dir, "documents"))
    return pack_documents(docs, default_tokenizer(), END_ID, CONTEXT_TIERS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = with_small_batches(read_table(spark, sf_dir, "documents"))
    counts = count_tokens(docs, default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of the corpus's seven folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(*_LANGUAGE_MODEL_HOLD_OUT)
    model = train_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on positive and unlabelled examples."""
    scores = score_quality(
        read_table(spark, sf_dir, "documents"), read_trusted_documents(spark, sf_dir)
    )
    held_out = in_fold(*_CLASSIFIER_HOLD_OUT).alias("held_out")
    return scores.select(
        "doc_id", held_out, "score", F.expr("int(score >= 0.5) AS predicted")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated spans."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    counts = (
        F.expr(
            f"bigint(size(filter(spans, s -> s.is_valid AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in VALIDATED_KINDS
    )
    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *counts,
        F.sha2(format_spans(F.expr("filter(spans, s -> s.is_valid)")), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )
