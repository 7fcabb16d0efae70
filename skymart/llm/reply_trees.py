"""Select conversations from reply trees, where a message can have multiple replies.

A conversation is a root-to-leaf path. Paths are resolved by pointer jumping: each self-join doubles the distance
covered towards the root, so a tree of depth ``d`` takes ``log2(d)`` iterations. These joins carry only IDs and scores.
Texts are then attached to the selected paths in one shuffle by tree; large trees are partitioned by message instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr

from skymart.operators.numbering import number_rows
from skymart.operators.relational import (
    is_broadcastable,
    broadcast_or_salted_join,
    materialise_if_large,
    summarise,
)
from skymart.sources.scratch import ScratchFolder, spill

# ``tree`` wraps ``conv_id`` in a struct to make it a null-safe join key.
TREE = "struct(conv_id) AS tree"
KEY = ["tree", "message_id"]
BRANCH_COLUMNS = ["leaf_id", "branch_rank", "branch_score", "branch_length"]
# Maximum number of messages from one tree that are grouped together.
SEGMENT_TURNS = 4096


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, integer ``turn``, ``role`` and ``text`` into linear reply chains.

    Every row, including duplicates, becomes a reply to the previous row. Ties on ``turn`` are broken by role and text,
    with nulls last. ``message_id`` is consecutive within a conversation, so the first message's parent is missing,
    which makes it the root.

    Turn numbers that are already consecutive are reused as IDs, which avoids shuffling their texts. Conversations with
    ties, gaps or null turns are renumbered by a distributed sort, so even a very long one is split across tasks.
    """
    rows = turns.selectExpr(TREE, "bigint(turn) AS turn", "role", "text")
    gapless_expr = "count(DISTINCT turn) = count(*) AND try_subtract(max(turn), min(turn)) <=> count(*) - 1 AS gapless"
    trees_to_renumber = spill(
        summarise(rows, ["tree"], gapless_expr).filter("NOT gapless").select("tree")
    )
    numbered = rows.withColumnRenamed("turn", "message_id")
    if not trees_to_renumber.isEmpty():
        # Use the input partition ID as the final tiebreaker so the sort can split identical rows across partitions.
        unsorted = broadcast_or_salted_join(
            rows.selectExpr("*", "spark_partition_id() AS task"),
            trees_to_renumber,
            ["tree"],
            "left_semi",
        )
        sort_order = [
            asc_nulls_last(name) for name in ("tree", "turn", "role", "text", "task")
        ]
        renumbered = number_rows(unsorted, "message_id", sort_order).drop(
            "turn", "task"
        )
        numbered = broadcast_or_salted_join(
            numbered, trees_to_renumber, ["tree"], "left_anti"
        ).unionByName(renumbered)
    parent_expr = "try_subtract(message_id, 1) AS parent_id"
    return numbered.selectExpr(
        "tree.conv_id", "message_id", parent_expr, "0D AS score", "role", "text"
    )


def select_best_branches(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return the messages on each tree's top ``max_branches`` root-to-leaf paths, or on all paths if ``None``.

    ``messages`` must have ``conv_id`` (the tree ID), ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``;
    other columns are ignored. The result has ``conv_id``, ``leaf_id``, ``branch_rank`` (null when selecting all paths),
    ``branch_score``, ``branch_length``, ``position`` (0 at the root), ``message_id``, ``role`` and ``text``.

    Paths are ranked by mean message score, treating null and NaN as 0. Ties are broken by longer path, then by smaller
    leaf ID. A message whose parent is null or missing is a root. Rows with the same IDs are deduplicated by keeping the
    minimum by parent, score, role and text. Rows with a null ``conv_id`` form one tree. Messages with a null ID or a
    cycle in their ancestry are excluded.
    """
    parts = [
        part.drop("segment", "n_segments")
        for part in select_segmented_branches(messages, max_branches)
    ]
    return reduce(lambda acc, df: acc.union(df), parts)


def select_segmented_branches(
    messages: DataFrame,
    max_branches: int | None = 1,
    segment_turns: int = SEGMENT_TURNS,
) -> list[DataFrame]:
    """Return the rows of ``select_best_branches`` with a zero-based ``segment`` index and each path's ``n_segments``.

    The first DataFrame holds trees with at most ``segment_turns`` messages. It is partitioned by ``conv_id``, so
    grouping it by conversation needs no further shuffle. A second DataFrame is returned if there are larger trees.
    """
    if segment_turns < 1:
        raise ValueError("A segment has at least one turn.")
    rows = messages.filter("message_id IS NOT NULL").selectExpr(
        TREE,
        "message_id",
        "parent_id",
        "nanvl(coalesce(double(score), 0D), 0D) AS score",
        "role",
        "text",
    )
    with ScratchFolder(messages.sparkSession) as scratch:
        deduplicated = summarise(
            rows, KEY, "min(struct(parent_id, score)) AS link", "count(*) AS n_rows"
        )
        edges = scratch.spill(deduplicated.select(*KEY, "link.*", "n_rows"))
        paths = spill(_choose_paths(edges, max_branches, scratch))
        large_trees = spill(
            edges.groupBy("tree")
            .count()
            .filter(col("count") > segment_turns)
            .select("tree")
        )
        duplicate_keys = (
            None
            if edges.filter("n_rows > 1").isEmpty()
            else spill(edges.filter("n_rows > 1").select(*KEY))
        )
    texts = _deduplicate_messages(rows, duplicate_keys)
    if large_trees.isEmpty():
        parts = [_attach_texts_by_tree(paths, texts)]
    else:
        small_tree_inputs = [
            broadcast_or_salted_join(df, large_trees, ["tree"], "left_anti")
            for df in (paths, texts)
        ]
        large_tree_inputs = [
            broadcast_or_salted_join(df, large_trees, ["tree"], "left_semi")
            for df in (paths, texts)
        ]
        parts = [
            _attach_texts_by_tree(*small_tree_inputs),
            _attach_texts_by_message(*large_tree_inputs, segment_turns),
        ]
    position_cols = ["segment", "n_segments", "position"]
    return [
        part.select(
            "conv_id",
            *BRANCH_COLUMNS,
            *position_cols,
            "message_id",
            "said.role",
            "said.text",
        )
        for part in parts
    ]


def _deduplicate_messages(
    messages: DataFrame, duplicate_keys: DataFrame | None
) -> DataFrame:
    """Return one ``said`` struct (role, text) per message, aggregating only the rows that match ``duplicate_keys``."""
    texts = messages.selectExpr(*KEY, "struct(role, text) AS said")
    if duplicate_keys is None:
        return texts
    duplicates = broadcast_or_salted_join(messages, duplicate_keys, KEY, "left_semi")
    deduplicated = summarise(
        duplicates,
        KEY,
        "min(struct(parent_id, score, struct(role, text) AS said)).said AS said",
    )
    return broadcast_or_salted_join(
        texts, duplicate_keys, KEY, "left_anti"
    ).unionByName(deduplicated)


def _attach_texts_by_tree(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach the text to each path row. Unlike a join on both IDs, a window keeps the rows partitioned by tree."""
    combined = (
        paths.unionByName(texts, allowMissingColumns=True)
        .select("tree.conv_id", "*")
        .drop("tree")
    )
    content = expr("first(said, true) OVER (PARTITION BY conv_id, message_id)")
    with_texts = (
        combined.repartition("conv_id")
        .withColumn("said", content)
        .filter("position IS NOT NULL")
    )
    return with_texts.selectExpr("*", "0L AS segment", "1L AS n_segments")


def _attach_texts_by_message(
    paths: DataFrame, texts: DataFrame, segment_turns: int
) -> DataFrame:
    with_texts = (
        texts.join(broadcast(paths), KEY)
        if is_broadcastable(paths)
        else broadcast_or_salted_join(paths, texts, KEY)
    )
    segment_exprs = [
        f"position DIV {segment_turns} AS segment",
        f"ceil(branch_length / {segment_turns}) AS n_segments",
    ]
    return with_texts.selectExpr("tree.conv_id", "*", *segment_exprs)


def _choose_paths(
    edges: DataFrame, max_branches: int | None, scratch: ScratchFolder
) -> DataFrame:
    path_totals, jump_tables = _compute_ancestor_jumps(edges, scratch)
    parents = (
        edges.selectExpr("tree", "parent_id AS message_id")
        .filter("message_id IS NOT NULL")
        .distinct()
    )
    # Materialise the union first; otherwise Spark would repeat the join for each iteration's output.
    leaves = (
        scratch.spill(path_totals)
        .join(parents, KEY, "left_anti")
        .selectExpr("*", "score / length AS branch_score")
    )
    rank_expr = "row_number() OVER (PARTITION BY tree ORDER BY branch_score DESC, length DESC, message_id)"
    # Spark pushes down the rank limit, so each task shuffles only its top leaves per tree.
    ranked = leaves.selectExpr(
        "*", f"{'int(NULL)' if max_branches is None else rank_expr} AS branch_rank"
    )
    selected = (
        ranked
        if max_branches is None
        else ranked.filter(col("branch_rank") <= max_branches)
    )
    leaf_rows = selected.selectExpr(
        "*",
        "message_id AS leaf_id",
        "length AS branch_length",
        "length - 1 AS position",
    )
    return _expand_paths(
        scratch.spill(
            leaf_rows.select("tree", *BRANCH_COLUMNS, "message_id", "position")
        ),
        jump_tables,
        scratch,
    )


def _expand_paths(
    leaves: DataFrame, jump_tables: list[DataFrame], scratch: ScratchFolder
) -> DataFrame:
    """Expand each leaf into one row for itself and one for each of its ancestors.

    Each path starts with the longest jump that fits. Every shorter jump then doubles the number of messages found.
    """
    paths = leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        visited = paths.unionByName(
            leaves.filter(col("position").between(1 << level, (2 << level) - 1))
        )
        current = "struct(message_id, position)"
        ancestor = f"struct(above AS message_id, position - {1 << level} AS position)"
        expand_expr = f"inline(IF(position >= {1 << level}, array({current}, {ancestor}), array({current})))"
        paths = broadcast_or_salted_join(visited, jump_table, KEY, "left").selectExpr(
            "tree", *BRANCH_COLUMNS, expand_expr
        )
        paths = paths if is_broadcastable(paths) else scratch.spill(paths)
    return paths.unionByName(leaves.filter("position = 0"))


def _compute_ancestor_jumps(
    edges: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and total ``score`` of each message's path to its root, and the ancestor jump tables.

    Jump table ``k`` maps each sufficiently deep message to its ancestor ``2 ** k`` levels up (``above``). An iteration
    materialises only the messages that were still unresolved, so a few deep trees don't add work for the shallow ones.
    """
    pointers = edges.selectExpr(*KEY, "parent_id AS above", "1L AS length", "score")
    resolved = pointers.limit(0)
    jump_tables = []
    previous_count = None
    while True:
        resolved = resolved.union(pointers.filter("above IS NULL"))
        pending = pointers.filter("above IS NOT NULL")
        # Each iteration resolves at least one message, unless all remaining messages lead into cycles.
        if (pending_count := pending.count()) in (0, previous_count):
            return resolved, jump_tables
        jump_tables.append(pending.select(*KEY, "above"))
        ancestors = resolved.union(pending).toDF(
            "tree", "above", "next_above", "upper_length", "upper_score"
        )
        join_keys = ["tree", "above"]
        if is_broadcastable(pending):
            ancestors = materialise_if_large(
                ancestors.join(
                    broadcast(pending.select(*join_keys)), join_keys, "left_semi"
                )
            )
        next_pointers = broadcast_or_salted_join(
            pending, ancestors, join_keys, "left"
        ).selectExpr(
            *KEY,
            "next_above AS above",
            "length + coalesce(upper_length, 0) AS length",
            "score + coalesce(upper_score, 0) AS score",
        )
        pointers = scratch.spill(next_pointers)
        previous_count = pending_count
