"""Deduplicate runs of lines by winnowing over line hashes, keeping the first occurrence.

A run of consecutive lines qualifies if it has at least `min_lines` lines or `min_bytes` bytes. The shortest
qualifying run starting at each line is a window, and its minimum line hash is a fingerprint. Every qualifying run
contains a full window, so all of its occurrences have a fingerprint at the same line (Schleimer, Wilkerson
and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003).

Positions are joined on fingerprint and extended backward and forward over adjacent lines. Identical extensions are
grouped into one match rather than compared pairwise, and the earliest position is kept. The work therefore stays
linear even for a line that appears in a third of all documents, and no match is missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tabulon.llm.columns import (
    WORD_PATTERN,
    pack_passthrough_columns,
    bind_once,
    index_range,
)
from tabulon.llm.staging import staged
from tabulon.operators.skew import skew_join
from tabulon.sources.scratch import materialize

# Composite key that identifies and orders documents even when IDs are null or duplicated.
_DOCUMENT_KEYS = ["doc_order", "text_hash"]
_MAX_DOC_ORDER = 2**63 - 1


def _meets_min_length(run: Column, min_lines: int, min_bytes: int) -> Column:
    n_bytes = aggregate(run["n_bytes"], lit(0), lambda acc, x: acc + x)
    return (size(run) >= min_lines) | (n_bytes >= min_bytes)


def _max_extension_lines(min_lines: int) -> int:
    """Return the maximum extension length: at least two lines, so that blank lines between them are covered."""
    return max(min_lines, 2)


def _hash_lines(rows: DataFrame) -> DataFrame:
    """Hash each non-blank line. `hash` selects fingerprints, and an independent `check` hash confirms matches."""
    lines = rows.select(
        *_DOCUMENT_KEYS, posexplode_outer(split("text", "\n")).alias("number", "line")
    )
    return lines.filter(col("line").rlike(WORD_PATTERN)).select(
        *_DOCUMENT_KEYS,
        "number",
        xxhash64("line").alias("hash"),
        xxhash64(lit("check"), "line").alias("check"),
        octet_length("line").alias("n_bytes"),
    )


def _select_fingerprints(lines: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Select the line with the minimum hash in each window.

    `around` holds the selected line and its context lines, `n_before` of which precede it.
    """
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("number")
    context_size = _max_extension_lines(min_lines) - 1
    lookahead = col("ahead")
    window_lines = F.filter(
        lookahead,
        lambda _, i: ~_meets_min_length(F.slice(lookahead, 1, i), min_lines, min_bytes),
    )
    min_hash_line = when(
        _meets_min_length(lookahead, min_lines, min_bytes),
        array_min(window_lines)["number"],
    )
    lines_with_minima = lines.withColumn(
        "ahead",
        collect_list(struct("hash", "number", "n_bytes")).over(
            doc_window.rowsBetween(0, context_size)
        ),
    ).withColumn("minimum", min_hash_line)
    context_lines = collect_list(struct("check", "number", "n_bytes")).over(
        doc_window.rowsBetween(-context_size, context_size)
    )
    minima = collect_list("minimum").over(doc_window.rowsBetween(-context_size, 0))
    candidates = lines_with_minima.select(
        *_DOCUMENT_KEYS,
        col("hash").alias("fingerprint"),
        context_lines.alias("around"),
        least(row_number().over(doc_window) - 1, lit(context_size)).alias("n_before"),
        array_contains(minima, col("number")).alias("chosen"),
    )
    return candidates.filter("chosen").drop("chosen")


def _extend_fingerprints(
    fingerprints: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Extend each fingerprint into all qualifying runs of at most `max(min_lines, 2)` lines.

    Longer matches need no further extension because each of their windows has its own fingerprint.
    """
    extensions = [
        struct(lit(back).alias("back"), lit(forward).alias("forward"))
        for back in range(_max_extension_lines(min_lines))
        for forward in range(_max_extension_lines(min_lines) - back)
    ]
    back = col("back")
    forward = col("forward")
    n_before = col("n_before")
    run = col("run")
    return (
        fingerprints.select("*", inline(array(*extensions)))
        .filter((back <= n_before) & (n_before + forward < size("around")))
        .withColumn(
            "run",
            F.slice(
                "around", greatest(n_before - back, lit(0)) + 1, back + forward + 1
            ),
        )
        .filter(_meets_min_length(run, min_lines, min_bytes))
        .select(
            unhex(
                md5(concat_ws(",", "fingerprint", run["check"].cast("array<string>")))
            ).alias("match"),
            *_DOCUMENT_KEYS,
            array_min(run["number"]).alias("first"),
            array_max(run["number"]).alias("last"),
        )
    )


@staged
def _repeated_lines(rows: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return the line numbers to remove from each document that contains duplicate runs."""
    fingerprints = materialize(
        _select_fingerprints(_hash_lines(rows).distinct(), min_lines, min_bytes)
    )
    repeated_fingerprints = materialize(
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    runs = materialize(
        _extend_fingerprints(
            skew_join(fingerprints, repeated_fingerprints, "fingerprint", "left_semi"),
            min_lines,
            min_bytes,
        )
    )
    position = struct(*_DOCUMENT_KEYS, "first")
    matches = runs.groupBy("match").agg(
        F.min(position).alias("earliest"), count("*").alias("n")
    )
    duplicate_runs = skew_join(
        runs, materialize(matches.filter(col("n") > 1)), "match"
    ).filter(position > col("earliest"))
    line_numbers = duplicate_runs.select(
        *_DOCUMENT_KEYS, explode(sequence("first", "last")).alias("number")
    )
    return line_numbers.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set("number")).alias("removed")
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    return array_join(
        transform(
            array_except(index_range(size(lines)), line_numbers), lambda i: lines[i]
        ),
        "\n",
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200
) -> DataFrame:
    """Remove each run of at least `min_lines` lines or `min_bytes` bytes that also starts earlier in the corpus.

    Lines are split on LF and compared verbatim by hash. Blank lines neither count toward nor interrupt a run, and
    are removed with the run that encloses them. Occurrences are ordered by `doc_id`, then line number, so the first
    occurrence of every line is kept. Null IDs sort last, different texts with the same ID are ordered by hash, and
    duplicate rows are treated as one document and get the same result.

    Replaces `text` with the deduplicated text, preserving nulls. Adds `n_lines` (the original count; 0 for null
    text), `n_removed_lines` and `removed_lines` (zero-based line numbers).
    """
    if min_lines < 1 or min_bytes < 1:
        raise ValueError("min_lines and min_bytes must be positive")
    rows = docs.select(
        pack_passthrough_columns(
            docs, "text", "n_lines", "n_removed_lines", "removed_lines"
        ),
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ORDER)).alias("doc_order"),
        xxhash64("text").alias("text_hash"),
        col("text").cast("string"),
    )
    # Removals grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    rows_with_removals = rows.join(
        _repeated_lines(rows, min_lines, min_bytes).hint("shuffle_hash"),
        _DOCUMENT_KEYS,
        "left",
    )
    lines = split("text", "\n")
    removed_lines = coalesce("removed", array().cast("array<int>"))
    deduplicated_text = when(isnull("removed"), col("text")).otherwise(
        bind_once(lines, lambda x: _remove_lines(x, removed_lines))
    )
    result_columns = {
        "text": deduplicated_text,
        "n_lines": zeroifnull(array_size(lines)).cast("long"),
        "n_removed_lines": size(removed_lines).cast("long"),
        "removed_lines": removed_lines,
    }
    return rows_with_removals.withColumns(result_columns).select(
        "row.*", *result_columns
    )
