"""Queries that run each corpus operator on its full table with production settings.

Large outputs such as texts and token ids are reduced to digests here, so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, sort_array

from tabulon.llm.bpe import encode
from tabulon.llm.chat import format_conversations
from tabulon.llm.decontamination import find_contamination
from tabulon.llm.jaccard_join import SimilarityConfig, similarity_classes
from tabulon.llm.line_dedup import remove_repeated_lines
from tabulon.llm.quality import evaluate_quality
from tabulon.llm.substring_dedup import remove_repeated_substrings
from tabulon.llm.tables import load_corpus_table
from tabulon.llm.token_counts import count_tokens
from tabulon.llm.toxicity import fit_toxicity, score_toxicity
from tabulon.llm.url_filter import (
    build_host_keyword_rules,
    classify_urls,
    build_site_rules,
)
from tabulon.llm.vocabulary import load_default_vocabulary

# Crawl policy by host and path. The longest matching entry takes precedence.
SITE_POLICY = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Hostname keywords for gambling, drug, loan and adult spam. Applied only when no site policy entry matches.
SPAM_HOST_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "pills",
    "viagra",
    "payday",
    "porn",
    "xxx",
)


def _load_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")


def _concat_sha256(values: Column) -> Column:
    return sha2(concat_ws(",", values), 256)


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once in the corpus and return per-document statistics."""
    return remove_repeated_substrings(
        _load_texts(spark, tables_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard similarity threshold of 0.9."""
    return similarity_classes(
        _load_texts(spark, tables_dir), SimilarityConfig(width=3, threshold=0.9)
    )


def url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site policy, falling back to spam keywords in its hostname."""
    pages = load_corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, build_site_rules(SITE_POLICY) + build_host_keyword_rules(SPAM_HOST_WORDS)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matching items."""
    return find_contamination(
        _load_texts(spark, tables_dir),
        load_corpus_table(spark, tables_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _concat_sha256(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def chat_formatting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping those that are snapshots of a longer one."""
    return format_conversations(load_corpus_table(spark, tables_dir, "conversations"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove runs of three lines or 200 bytes that appear earlier in the corpus from each document."""
    return remove_repeated_lines(_load_texts(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of ids so that accuracy can be measured."""
    docs = _load_texts(spark, tables_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity(
        docs, load_corpus_table(spark, tables_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model, keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    return encode(
        _load_texts(spark, tables_dir), load_default_vocabulary(), decode_again=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _concat_sha256(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed a 1,024-token context window."""
    return count_tokens(
        _load_texts(spark, tables_dir),
        load_default_vocabulary(),
        limit=1024,
        keep_text=False,
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules calibrated for its language."""
    docs, labels = (
        load_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )
