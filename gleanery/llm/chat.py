"""Chat formatting by prefix-target expansion: one training example for every assistant turn.

A turn is formatted as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
``<|`` is escaped in the text to prevent injection of turn delimiters.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    left,
    length,
    lit,
    md5,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import running_totals
from gleanery.runtime.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
REPLY_ROLE = "assistant"
TURNS_PER_PART = 1024
SUMMARIES_PER_BATCH = 10_000


def escape(text: Column) -> Column:
    """Escape ``<|`` by inserting a backslash. Already escaped sequences get one more."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = split(left(turn, length(turn) - len(TURN_END)), "\n", 2)
        return struct(
            url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    turns = array_remove(split(formatted, rf"\Q{TURN_START}\E"), "")
    return transform(turns, parse_turn)


def expand_replies(
    turns: DataFrame,
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build an example per assistant turn from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    An example is keyed by ``conv_id`` and ``n_turns``. Its ``text`` contains all turns through the
    reply. Only the reply is trainable: the zero-based code point range from ``loss_start`` to
    ``loss_end`` (exclusive). ``is_whole`` is true if no turn follows. With ``keep_unanswered``, a
    conversation that doesn't end in a reply gets a final example with an empty loss span.

    An example with more than ``turns_per_part`` turns is split into rows to be concatenated in
    ``part_no`` order, so that no row or task has to hold an arbitrarily long conversation.

    Turns are ordered by ``turn`` with nulls last, then by role and the text's MD5. Duplicate rows
    are separate turns. A null role or text is treated as empty, and null ids form one conversation.
    Other columns are ignored. Empty input produces empty output.
    """
    normalized_df = turns.select(
        "conv_id",
        # Wrap the id in a struct to get a null-safe join key.
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("is_unnumbered"),
        "turn",
        url_encode(coalesce("role", lit(""))).alias("role"),
        md5(coalesce("text", lit(""))).alias("digest"),
        escape(coalesce("text", lit(""))).alias("body"),
    )
    sort_cols = ["is_unnumbered", "turn", "role", "digest"]
    turn_counts = normalized_df.groupBy("conversation").agg(count("*").alias("n_all"))
    long_convs = stage(turn_counts.where(col("n_all") > turns_per_part))
    has_long_convs = not long_convs.isEmpty()

    short_df = (
        lookup_join(normalized_df, long_convs, "conversation", "left_anti")
        if has_long_convs
        else normalized_df
    )
    parts = _collect_turns(short_df, ["conv_id"], sort_cols)
    parts = parts.selectExpr("*", "0L AS part_no", "bigint(size(turns)) AS n_all")
    examples = _build_final_parts(parts, keep_unanswered, turns_per_part)
    if has_long_convs:
        long_df = lookup_join(normalized_df, long_convs, "conversation").withColumn(
            "one", lit(1)
        )
        numbered_df = running_totals(
            long_df, sort_cols, {"place": "one"}, ["conversation"]
        )
        numbered_df = numbered_df.withColumn(
            "part_no", expr(f"(place - 1) div {turns_per_part}")
        )
        parts = stage(
            _collect_turns(
                numbered_df, ["conv_id", "part_no", "n_all"], ["place", "role"]
            )
        )
        final_parts = _build_final_parts(parts, keep_unanswered, turns_per_part)
        examples = examples.unionByName(final_parts).unionByName(
            _build_context_parts(final_parts, parts)
        )
    return examples


def _collect_turns(
    df: DataFrame, group_cols: list[str], sort_cols: list[str]
) -> DataFrame:
    turns = sort_array(collect_list(struct(*sort_cols, "body")))
    return df.groupBy(*group_cols).agg(turns.alias("turns"))


def _format_turns(turns: Column) -> Column:
    def format_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), turn["body"], lit(TURN_END)
        )

    return array_join(transform(turns, format_turn), "")


def _build_final_parts(
    parts: DataFrame, keep_unanswered: bool, turns_per_part: int
) -> DataFrame:
    """Build each example's last part, which is its only part unless the conversation is long."""
    n_turns = col("part_no") * turns_per_part + col("pos") + 1
    is_reply = col("col.role") == REPLY_ROLE
    is_last_turn = n_turns == col("n_all")
    targets = parts.select("*", posexplode("turns")).where(
        is_reply | is_last_turn & keep_unanswered
    )
    loss_end = length("text") - len(TURN_END)
    return targets.withColumn(
        "text", _format_turns(F.slice("turns", 1, col("pos") + 1))
    ).select(
        "conv_id",
        n_turns.alias("n_turns"),
        is_last_turn.alias("is_whole"),
        "part_no",
        "text",
        when(is_reply, loss_end - length("col.body")).otherwise(0).alias("loss_start"),
        when(is_reply, loss_end).otherwise(0).alias("loss_end"),
    )


def _build_context_parts(final_parts: DataFrame, parts: DataFrame) -> DataFrame:
    required_parts = final_parts.where("part_no > 0").selectExpr(
        "conv_id",
        "n_turns",
        "is_whole",
        "explode(sequence(0L, part_no - 1)) AS part_no",
    )
    join_key = struct("conv_id", "part_no").alias("part")
    part_texts = parts.select(join_key, _format_turns(col("turns")).alias("text"))
    context_parts = lookup_join(
        required_parts.select("*", join_key), part_texts, "part"
    ).drop("part")
    return context_parts.selectExpr("*", "0 AS loss_start", "0 AS loss_end")


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Checksum the output of ``expand_replies`` per conversation, to audit it against the source.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the ``is_whole`` example, with a
    newline after each role and text. ``loss_chars`` and ``loss_sha256`` cover the unescaped
    trainable text of all ``n_examples`` in order, and ``formatted_chars`` is the examples' total
    length. Hashing is sequential, so each conversation streams through one task without being held
    in memory. Examples already partitioned by conversation are not shuffled again.
    """
    lines = transform(
        parse_turns(col("text")),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parts = examples.select(
        "conv_id",
        "n_turns",
        "part_no",
        length("text").alias("n_chars"),
        when(col("is_whole"), lines).otherwise(array()).alias("turns"),
        unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)")).alias(
            "loss"
        ),
    )
    schema = StructType.fromDDL(
        f"conv_id {dict(examples.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_examples bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (_digest(*group) for group in groupby(rows, itemgetter("conv_id")))
        for summary_batch in batched(summaries, SUMMARIES_PER_BATCH):
            yield pa.record_batch(list(zip(*summary_batch)), schema=arrow_schema)

    sorted_df = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "n_turns", "part_no"
    )
    return sorted_df.mapInArrow(summarize_partition, schema)


def _digest(conv_id: object, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_examples = 0
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["loss"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss"])
        n_chars += part["n_chars"]
        n_examples += part["part_no"] == 0
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_examples,
    )
