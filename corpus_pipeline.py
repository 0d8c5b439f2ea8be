"""Convert raw documents to training tokens: quality filtering, line dedup, near-dedup, decontamination and BPE.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory that also contains the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns, regardless of their names. Texts are
never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from tabulon.llm.bpe import encode
from tabulon.llm.columns import (
    WORD_PATTERN,
    pack_passthrough_columns,
    columns_except,
    text_or_empty,
)
from tabulon.llm.command import add_path_arguments, write_result
from tabulon.llm.decontamination import drop_contaminated
from tabulon.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tabulon.llm.line_dedup import remove_repeated_lines
from tabulon.llm.quality import drop_low_quality
from tabulon.llm.staging import staged
from tabulon.llm.tables import load_corpus_table
from tabulon.llm.vocabulary import load_default_vocabulary
from tabulon.sources.scratch import LoopState


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the per-language rules calibrated on `labels`.

    Null or empty text fails. A null language is treated as an empty string. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs, load_corpus_table(spark, sf_dir, "labels"))


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and update `n_chars`. Drop documents left with no words.

    Null and empty texts pass through unchanged. Null ids sort last, and duplicate rows receive the same edits.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", pack_passthrough_columns(docs, "doc_id", "text"))
    )
    is_modified = col("n_removed_lines") > 0
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(WORD_PATTERN))
    return filtered_df.select("doc_id", "text", "row.*").select(*columns_except(docs))


def near_duplicate_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles.

    Texts with no words never match. One row is kept per id; rows with a null id are all kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontamination_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with `benchmark` passages.

    Rows are evaluated independently, regardless of id. Null and empty texts are kept; an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, `n_tokens` and `round_trip` (whether the ids decode back to the original text).

    Emits one row per input row, including duplicates. Null text is treated as empty: no ids, and `round_trip` is true.
    """
    hashed_df = docs.select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return encode(hashed_df, load_default_vocabulary(), decode_again=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", quality_stage),
    ("line_dedup", line_dedup_stage),
    ("ngram_jaccard_join", near_duplicate_stage),
    ("benchmark_decontamination", decontamination_stage),
    ("bpe_encoding", encoding_stage),
]


@staged
def _through_all_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    loop_state = LoopState()
    for stage in cleaning_stages:
        docs, _ = loop_state.save(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results in the shared scratch directory."""
    return _through_all_stages(load_corpus_table(spark, sf_dir, "documents"), sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    add_path_arguments(parser)
    write_result(run, **vars(parser.parse_args()))
