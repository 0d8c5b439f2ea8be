"""Toxicity scoring with a factorization machine trained on labelled texts.

A text's terms are its distinct words and their byte prefixes, which approximate stems. Feature hashing maps them to
a fixed-size table. Texts are not truncated, and no other column affects the score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

from tabulon.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)
from tabulon.llm.columns import text_bytes
from tabulon.llm.factorization import FactorizationMachine, TermSets
from tabulon.llm.tasks import BLOCK_SIZE, map_blocks, share
from tabulon.llm.words import ASCII_NON_ALPHANUMERIC, hash_strings, split_words
from tabulon.sources.scratch import materialize, scratch_scope

_STEM_BYTES = (4, 5, 6)


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    Labelled documents are sampled by a hash of their ids, up to `max_documents` documents and `max_entries` terms
    in total. The model holds `(rank + 2) * 2**hash_bits` floats regardless of corpus size.
    """

    hash_bits: int = 20
    rank: int = 4
    epochs: int = 4
    max_documents: int = 12_000
    max_entries: int = 8_000_000


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def hash_terms(texts: pa.Array, n_terms: int) -> TermSets:
    """Return the distinct terms of each text, hashed to ids in `[0, n_terms)`, with their counts."""
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    base_keys = offsets_to_parent_indices(words.offsets) * n_terms
    word_forms = [
        words.distinct,
        *(pc.binary_slice(words.distinct, 0, size) for size in _STEM_BYTES),
    ]
    term_ids_by_form = (
        (hash_strings(form) % np.uint64(n_terms)).astype(np.int64)
        for form in word_forms
    )
    keys = np.sort(
        np.concatenate(
            [base_keys + term_ids[words.codes] for term_ids in term_ids_by_form]
        )
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * n_terms)
    return TermSets((keys % n_terms).astype(np.int32), counts.astype(np.int32), offsets)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect `terms`, `counts` and the label of each sampled text, deduplicated so that copies add no weight."""
    n_terms = 1 << config.hash_bits

    def extract_terms(texts: pa.Array) -> list[pa.Array]:
        term_sets = hash_terms(texts, n_terms)
        return [
            to_list_array(values, term_sets.offsets)
            for values in (term_sets.terms, term_sets.counts)
        ]

    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1) & isnotnull("doc_id")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "toxic")
        .limit(config.max_documents)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            map_blocks(
                sampled_docs,
                extract_terms,
                [text_bytes()],
                "terms array<int>, counts array<int>",
                drop=["doc_id", "text"],
            )
            .groupBy("terms", "counts", "toxic")
            .agg(xxhash64(F.min("draw"), "terms", "counts", "toxic").alias("draw"))
        )
        sizes = examples.select("draw", F.size("terms").alias("n"))
        sizes = sizes.orderBy("draw").limit(config.max_documents).toArrow()
        selected_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["n"].to_numpy()) <= config.max_entries
        ]
        within_bounds = (
            col("draw") <= int(selected_hashes[-1])
            if len(selected_hashes)
            else lit(False)
        )
        return examples.filter(within_bounds).toArrow().sort_by("draw")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> FactorizationMachine:
    """Train a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other labels, null ids and labels without a document are ignored. A text with both labels counts once per label.
    With no training examples, every text gets the same score, below 0.5.
    """
    sample = _sample_training_data(docs, labels, config)
    terms, counts = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "counts")
    )
    term_sets = TermSets(
        terms,
        counts,
        sizes_to_offsets(pc.list_value_length(sample["terms"]).to_numpy()),
    )
    # Train for more epochs on a small sample so that the model still gets enough update steps.
    epochs = math.ceil(
        config.epochs * math.sqrt(config.max_documents / max(len(term_sets), 100))
    )
    return FactorizationMachine.fit(
        term_sets,
        sample["toxic"].to_numpy(),
        1 << config.hash_bits,
        config.rank,
        epochs,
    )


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, keep_text: bool = True
) -> DataFrame:
    """Add a `score` from 0 to 1, and `predicted`: 1 if the score is at least 0.5, otherwise 0.

    Rows are scored independently. A text that is null or has no words is scored from the model's bias alone.
    """
    get_model = share(docs.sparkSession, model)

    def score_block(texts: pa.Array) -> list[np.ndarray]:
        scores = get_model().probabilities(hash_terms(texts, len(get_model().weights)))
        return [scores, (scores >= 0.5).astype(np.int32)]

    drop_columns = [] if keep_text else ["text"]
    return map_blocks(
        docs,
        score_block,
        [text_bytes()],
        "score double, predicted int",
        drop_columns,
        BLOCK_SIZE // 2,
    )
