r"""A losslessly parseable chat template with a loss mask over the assistant's messages.

A turn is ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. In roles and texts, backslashes are doubled and
delimiters are escaped with a backslash after the ``<``, as in ``<\/turn>``, so user input cannot end or inject a turn.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from skymart.llm.batches import Columns, iter_chunks, map_batches, make_temp_column_name
from skymart.llm.reply_trees import (
    BRANCH_COLUMNS,
    SEGMENT_TURNS,
    select_segmented_branches,
)
from skymart.operators.relational import with_expensive_column

PATH_KEY = ["conv_id", "leaf_id"]
OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), r"\\|<(?=/?turn>|text>)", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def format_conversations(
    messages: DataFrame,
    max_branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Apply the chat template to each path that ``select_best_branches`` selects from the reply trees.

    Returns ``conv_id``, ``leaf_id``, ``branch_rank``, ``branch_score``, ``branch_length``, the ``formatted`` text and
    its ``loss_spans``: the zero-based ``start`` and the ``length``, in UTF-8 bytes, of each message from one of the
    ``trained_roles``. Null roles and texts are treated as empty strings.

    A conversation longer than ``segment_turns`` turns is split into ``n_segments`` rows that are formatted in parallel.
    Concatenating them in ``segment`` order gives the full conversation. Each row's spans are relative to its own text.
    """
    dfs = [
        _format_paths(df, trained_roles)
        for df in select_segmented_branches(messages, max_branches, segment_turns)
    ]
    return reduce(lambda acc, df: acc.union(df), dfs)


def _format_paths(messages: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    group_cols = ["conv_id", *BRANCH_COLUMNS, "segment", "n_segments"]
    header = concat(lit(OPEN), escape(col("role")), lit(BODY))
    body = escape(col("text"))
    is_trained = col("role").isin(*trained_roles).alias("trained")
    turns = messages.select(
        *group_cols, "position", is_trained, header.alias("head"), body.alias("body")
    )
    body_length = octet_length("body").cast("bigint")
    running_window = Window.partitionBy(*PATH_KEY, "segment").orderBy("position")
    end_offset = F.sum(octet_length("head") + body_length + len(CLOSE)).over(
        running_window
    )
    span = struct(
        (end_offset - len(CLOSE) - body_length).alias("start"),
        body_length.alias("length"),
    )
    turns_with_spans = turns.select(
        *group_cols,
        struct("position", concat("head", "body", lit(CLOSE)).alias("text")).alias(
            "turn"
        ),
        when(col("trained"), span).alias("span"),
    )
    return turns_with_spans.groupBy(*group_cols).agg(
        array_join(sort_array(collect_list("turn"))["text"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations, adding unescaped ``turns`` (role, text) and the ``loss_text`` in the loss spans."""
    bytes_col = make_temp_column_name()

    def parse_turn(raw_turn: Column) -> Column:
        role = substr(substring_index(raw_turn, BODY, 1), lit(len(OPEN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(raw_turn, BODY, -1)).alias("text"),
        )

    def extract_span_text(span: Column) -> Column:
        return unescape(
            substr(col(bytes_col), span["start"] + 1, span["length"]).cast("string")
        )

    turns = transform(array_remove(split("formatted", CLOSE), ""), parse_turn)
    return (
        with_expensive_column(conversations, bytes_col, "binary(formatted)")
        .withColumns(
            {
                "turns": turns,
                "loss_text": array_join(transform("loss_spans", extract_span_text), ""),
            }
        )
        .drop(bytes_col)
    )


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Parse each formatted conversation and compute counts and SHA-256 digests for validation against the source.

    Returns one row per ``conv_id`` and ``leaf_id`` with ``n_turns``; ``turns_sha256``, over every role and text, each
    newline-terminated; ``loss_chars`` and ``loss_sha256``, over all text in the loss spans; and ``formatted_chars``.
    The results are independent of segmentation.
    """
    segments = parse_conversations(conversations).selectExpr(
        *PATH_KEY,
        "segment",
        "n_segments",
        "bigint(size(turns)) AS n_turns",
        r"binary(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')) AS said",
        "bigint(length(loss_text)) AS loss_chars",
        "binary(loss_text) AS masked",
        "bigint(length(formatted)) AS formatted_chars",
    )
    digest_exprs = [
        "sha2(said, 256) AS turns_sha256",
        "loss_chars",
        "sha2(masked, 256) AS loss_sha256",
    ]
    single_segment = segments.filter("n_segments = 1").selectExpr(
        *PATH_KEY, "n_turns", *digest_exprs, "formatted_chars"
    )
    multi_segment = (
        segments.filter("n_segments > 1")
        .repartition(*PATH_KEY)
        .sortWithinPartitions(*PATH_KEY, "segment")
    )
    return single_segment.union(
        map_batches(multi_segment, _digest_segments, single_segment.schema.toDDL())
    )


def _digest_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Hash each conversation's segments incrementally and in order, since per-segment digests can't be combined."""
    rows = (row for chunk in iter_chunks(batches, "said") for row in chunk.to_pylist())
    for key, segments in groupby(rows, itemgetter(*PATH_KEY)):
        counts = Counter()
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for segment in segments:
            counts.update(
                {
                    name: segment[name]
                    for name in ("n_turns", "loss_chars", "formatted_chars")
                }
            )
            turns_hash.update(segment["said"])
            loss_hash.update(segment["masked"])
        result = dict(
            zip(PATH_KEY, key),
            **counts,
            turns_sha256=turns_hash.hexdigest(),
            loss_sha256=loss_hash.hexdigest(),
        )
        yield {name: [value] for name, value in result.items()}
