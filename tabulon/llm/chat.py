"""Convert conversation logs to training text.

Chat services often log a conversation again after every turn, so the log contains many snapshots that are just
prefixes of longer ones. These are detected with a rolling hash of each conversation's first n turns and dropped
with an anti-join. The remaining conversations are rendered with a chat template.

The input has one `(conv_id, turn, role, text)` row per turn. Rows are deduplicated. Turns are ordered by turn number
(nulls last), then by role and text; turn numbers and gaps between them are not part of the content. Null text is
treated as empty, a null role defaults to `unknown`, and rows with a null `conv_id` are dropped.

Conversations are processed in parts of `turns_per_part` turns, so no single task collects all of a very large
conversation, even if its turn numbers are all equal or null.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tabulon.llm.staging import staged
from tabulon.operators.ordered import add_row_number_by
from tabulon.operators.skew import find_hot_keys, skew_join
from tabulon.sources.scratch import materialize_with_metrics

_PART_KEYS = ["conv_id", "part"]
_HASH_COLUMNS = ["hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `before_role` + role + `before_text` + text + `after_text`."""

    before_role: str
    before_text: str
    after_text: str
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return concat(lit(self.before_role), turn["role"], lit(self.before_text))

    def body(self, turn: Column) -> Column:
        """Render a turn's text and end-of-turn marker, which together form the training target."""
        return concat(turn["text"], lit(self.after_text))


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")
PLAIN = ChatTemplate("", ": ", "\n\n")


def _turn_struct() -> Column:
    """Pack a turn into a struct that sorts in conversation order."""
    return struct(isnull("number").alias("unnumbered"), "number", "role", "text").alias(
        "turn"
    )


@staged
def _cut_into_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each distinct turn to a `part`, using a sort that distributes a single conversation across tasks."""
    numbered_df = add_row_number_by(
        rows.select("conv_id", _turn_struct()).distinct(), "conv_id", "turn"
    )
    return numbered_df.select(
        "conv_id",
        floor(col("place") / turns_per_part).cast("int").alias("part"),
        "turn",
    )


def _parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect the sorted, distinct `turns` of each part. Rows are counted first to detect oversized conversations."""
    normalized_df = turns_df.filter(isnotnull("conv_id")).select(
        "conv_id",
        col("turn").cast("long").alias("number"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    oversized_df = (
        normalized_df.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .select("conv_id")
    )
    long_ids_df, metrics = materialize_with_metrics(oversized_df, n_long=count("*"))
    # Spark would optimize a literal 0 out of the grouping keys, then reshuffle the texts for every join on the part keys.
    single_part_columns = [
        "conv_id",
        when(isnotnull("conv_id"), 0).alias("part"),
        _turn_struct(),
    ]
    if metrics["n_long"]:
        hot_keys = find_hot_keys(normalized_df, "conv_id")
        short_df, long_df = (
            skew_join(normalized_df, long_ids_df, "conv_id", how, hot_keys)
            for how in ("left_anti", "left_semi")
        )
        assigned_df = short_df.select(*single_part_columns).union(
            _cut_into_parts(long_df, turns_per_part)
        )
    else:
        assigned_df = normalized_df.select(*single_part_columns)
    return assigned_df.groupBy(*_PART_KEYS).agg(
        sort_array(collect_set("turn")).alias("turns")
    )


@staged
def _hashes_within_parts(parts: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute a 128-bit prefix hash at each turn within a part, flagging the last turn with `ends_part`.

    The hash is a running XOR of (position, turn) hashes, so parts can be hashed independently and then combined.
    """
    turns_df = parts.select(
        *_PART_KEYS,
        size("turns").alias("n_turns"),
        posexplode("turns").alias("index", "turn"),
    )
    digests_df = turns_df.select(
        *_PART_KEYS,
        (col("index") == col("n_turns") - 1).alias("ends_part"),
        (col("part").cast("long") * turns_per_part + col("index")).alias("place"),
        md5(to_json(array("turn.role", "turn.text"))).alias("digest"),
    )
    prefix_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_hashes = (
        bit_xor(xxhash64(lit(name), "place", "digest")).over(prefix_window).alias(name)
        for name in _HASH_COLUMNS
    )
    return digests_df.select(*_PART_KEYS, "ends_part", *prefix_hashes)


@staged
def _prefix_hashes(within_parts: DataFrame) -> DataFrame:
    """Compute the conversation-level prefix hash at each turn, flagging the full conversation with `is_whole`."""
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_hashes_df = within_parts.filter("ends_part").select(
        *_PART_KEYS,
        isnull(lead("part").over(conversation_window)).alias("is_last_part"),
        *(
            zeroifnull(bit_xor(name).over(preceding_window)).alias(f"{name}_before")
            for name in _HASH_COLUMNS
        ),
    )
    return within_parts.join(preceding_hashes_df, _PART_KEYS).select(
        "conv_id",
        (col("ends_part") & col("is_last_part")).alias("is_whole"),
        *(
            col(name).bitwiseXOR(col(f"{name}_before")).alias(name)
            for name in _HASH_COLUMNS
        ),
    )


@staged
def _maximal(prefixes: DataFrame) -> DataFrame:
    """Return the lowest `conv_id` and copy count of each distinct conversation that is not a prefix of a longer one."""
    grouped_by_hash = prefixes.filter("is_whole").groupBy(*_HASH_COLUMNS)
    deduped_df = grouped_by_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes_df = (
        prefixes.filter(~col("is_whole")).select(*_HASH_COLUMNS).distinct()
    )
    return deduped_df.join(proper_prefixes_df, _HASH_COLUMNS, "left_anti").drop(
        *_HASH_COLUMNS
    )


@staged
def _kept_parts(parts: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the part keys and `n_copies` of the maximal conversations. Conversations are compared by hash only."""
    part_hashes_df = _hashes_within_parts(parts, turns_per_part)
    return skew_join(
        part_hashes_df.filter("ends_part").select(*_PART_KEYS),
        _maximal(_prefix_hashes(part_hashes_df)),
        "conv_id",
    )


def _build_loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + length(template.header(turn))
        end = start + length(template.body(turn))
        updated_spans = array_append(
            acc["spans"], struct(start.alias("begin"), end.alias("end"))
        )
        spans = when(
            turn["role"].isin(*template.trained_roles), updated_spans
        ).otherwise(acc["spans"])
        return struct(end.alias("at"), spans.alias("spans"))

    initial_acc = struct(
        lit(0).alias("at"),
        array().cast("array<struct<begin:int,end:int>>").alias("spans"),
    )
    return aggregate(turns, initial_acc, accumulate_spans)["spans"]


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 1024
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the lowest id among duplicates.

    Returns `conv_id`, `part`, `n_turns`, `n_copies` (number of identical conversations, including this one), `text` and
    `trained_spans` (half-open character ranges of the turn bodies for the template's trained roles). A conversation
    with at most `turns_per_part` turns produces one row with part 0; for longer ones, concatenate the parts in order
    to get the full text. Other input columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    parts = _parts(turns_df, turns_per_part)
    rendered_turns = transform(
        "turns", lambda turn: concat(template.header(turn), template.body(turn))
    )
    return parts.join(
        _kept_parts(parts, turns_per_part).hint("shuffle_hash"), _PART_KEYS
    ).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        array_join(rendered_turns, "").alias("text"),
        _build_loss_mask_spans(col("turns"), template).alias("trained_spans"),
    )
