"""Queries that run each corpus operator on a folder of Parquet tables.

The folder holds ``documents``, ``labels`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession

from girolake.functions import columns
from girolake.llm.decontamination import find_contamination
from girolake.llm.jaccard import SimilarityConfig, find_similarity_groups
from girolake.llm.language import identify_language, train_language_models
from girolake.llm.lines import deduplicate_lines
from girolake.llm.mixing import plan_mix, assign_weights_round_robin
from girolake.llm.pseudonyms import pseudonymise
from girolake.llm.quality import fit_rules, score_quality
from girolake.llm.sharding import assign_shards
from girolake.llm.substrings import deduplicate_substrings

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8

PSEUDONYM_KEY_SETTING = "spark.girolake.pseudonym.secret"

# Fallback for trial runs with no key configured. Anyone can reverse pseudonyms made with this key.
DEFAULT_PSEUDONYM_KEY = "trial"


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the labels from training."""
    docs = read_table(spark, corpus_dir)
    is_held_out = _in_fold(0, of=5)
    model = fit_rules(
        docs, read_table(spark, corpus_dir, "labels").filter(f"NOT {is_held_out}")
    )
    return score_quality(docs, model).select(
        *columns("doc_id", held_out=is_held_out),
        *columns("score", predicted=f"int(score >= {MIN_QUALITY}D)"),
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    return deduplicate_lines(read_table(spark, corpus_dir)).select(
        *columns(
            "doc_id",
            "n_lines",
            n_dropped="bigint(size(dropped_lines))",
            kept_sha256="sha2(coalesce(text, ''), 256)",
        )
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix the size of the corpus."""
    docs = read_table(spark, corpus_dir)
    return plan_mix(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS)).select(
        *columns("doc_id", "size", "source_size", "target", taken="size * copies"),
        *columns("source", "copies"),
    )


def pseudonymised_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pseudonymise the PII in every text with the key in the session's ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEFAULT_PSEUDONYM_KEY)
    return pseudonymise(read_table(spark, corpus_dir).select("doc_id", "text"), key)


def identified_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language, holding out one quarter of the corpus from training."""
    docs = read_table(spark, corpus_dir)
    is_held_out = _in_fold(2, of=4)
    return identify_language(
        docs, train_language_models(docs.filter(f"NOT {is_held_out}"))
    ).select(*columns("doc_id", held_out=is_held_out), *columns("lang_pred", "score"))


def deduplicated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 words or more, keeping the first occurrence."""
    return deduplicate_substrings(
        read_table(spark, corpus_dir).select("doc_id", "text")
    )


def shard_places(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count."""
    text_bytes = "binary(coalesce(text, ''))"
    return assign_shards(read_table(spark, corpus_dir), SHARDS).select(
        *columns(
            "doc_id",
            size=f"length({text_bytes}) + 1L",
            text_crc32=f"crc32({text_bytes})",
        ),
        *columns(law="'rows'"),
        *columns("shard", "slot", grown_shard="int(NULL)"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    groups = find_similarity_groups(
        read_table(spark, corpus_dir), SimilarityConfig(4, 0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return find_contamination(read_table(spark, corpus_dir), benchmark).select(
        *columns(
            "doc_id",
            "n_words",
            "n_hit",
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="n_hit > 0",
        )
    )


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(string(doc_id)) % {of} <=> {fold})"
