"""Format conversations as ChatML with a loss mask for training, and parse them back.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Texts are escaped
with an extra backslash between ``<`` and ``|``, which prevents control token injection and is
reversible. Roles are percent-encoded for the same reason.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from slipwatch.llm.reply_trees import select_best_paths
from slipwatch.llm.text import let, null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Select reply tree paths with ``select_best_paths`` and format them with ``format_paths``.

    A tree may be of any size, but each selected path must fit in one row.
    """
    return format_paths(select_best_paths(messages, branches), trained_roles)


def format_paths(
    paths: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format each path from ``select_best_paths`` or ``build_paths_from_logs`` as one row.

    The result has ``tree_id``, ``branch``, ``branch_score`` and:

    - ``formatted``: the conversation in the chat template. Null roles and texts are treated as
      empty, and rows with the same turn number are ordered by role and text.
    - ``loss_mask``: the text spans of ``trained_roles``, as zero-based ``start`` and ``length``
      in code points, and as ``byte_start`` and ``byte_length`` in UTF-8.
    """
    path_keys = ["tree_id", "branch"]
    header = concat(lit(TURN_START), url_encode(null_to_empty("role")), lit("\n"))
    turns = paths.withColumns({"head": header, "body": escape(null_to_empty("text"))})
    turn_text = concat("head", "body", lit(TURN_END))
    turn_window = Window.partitionBy(*path_keys).orderBy("turn", "role", "text")
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    span_fields = []
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        start = (
            F.sum(length_fn(turn_text)).over(running_window)
            - length_fn(turn_text)
            + length_fn("head")
        )
        span_fields += [
            start.alias(f"{prefix}start"),
            length_fn("body").cast("bigint").alias(f"{prefix}length"),
        ]
    turn_struct = struct(
        row_number().over(turn_window).alias("number"),
        turn_text.alias("text"),
        when(col("role").isin(list(trained_roles)), struct(*span_fields)).alias("span"),
    )
    conversations = (
        turns.select(*path_keys, "branch_score", turn_struct.alias("placed"))
        .groupBy(*path_keys, "branch_score")
        .agg(sort_array(collect_list("placed")).alias("turns"))
    )
    return conversations.select(
        *path_keys,
        "branch_score",
        concat_ws("", "turns.text").alias("formatted"),
        array_compact("turns.span").alias("loss_mask"),
    )


def escape(text: Column) -> Column:
    """Escape a text so that it never contains ``<|``."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into its original turns, as ``(role, text)`` structs."""

    def parse_turn(parts: Column) -> Column:
        role = url_decode(substr(parts[0], lit(len(TURN_START) + 1)))
        return struct(role.alias("role"), unescape(parts[1]).alias("text"))

    turns = array_remove(split(formatted, re.escape(TURN_END)), "")
    return transform(turns, lambda turn: let(split(turn, "\n", 2), parse_turn))


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract the unescaped texts covered by a loss mask, in order."""

    def extract_spans(formatted_bytes: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: unescape(
                substr(
                    formatted_bytes, span["byte_start"] + 1, span["byte_length"]
                ).cast("string")
            ),
        )

    return let(formatted.cast("binary"), extract_spans)
