"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Group documents with identical shingle sets, using the smallest id as each group's representative.
2. Match sketch blocks within size bands. A set with too few shared blocks cannot be similar to any other set, which
   filters out most sets.
3. Join the remaining sets on their rarest blocks, using as many as the pigeonhole principle requires. Blocks from
   common phrases or shared passages therefore only produce candidates among texts that contain little else.
4. Collect matching sets into candidate groups and split these into tiles of bounded size. Each task prunes a tile's
   pairs by Hamming distance and verifies the rest against the shingles. Candidate pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from skymart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix_hash,
    list_parent_indices,
    reduce_lists,
    find_run_offsets,
)
from skymart.llm.batches import (
    Columns,
    annotate,
    iter_chunks,
    map_batches,
    map_groups,
    make_temp_column_name,
)
from skymart.llm.components import connected_components
from skymart.llm.parity_sketch import ShingleSets, Similarity
from skymart.operators.relational import (
    broadcast_if_small,
    broadcast_or_salted_join,
    lookup_join,
    summarise,
    with_group_totals,
)
from skymart.sources.scratch import ScratchFolder, spill

# Multipliers on a sketch's minimum block count: lower for prefiltering all sets, higher for joining the candidates.
SCREEN_SURPLUS, JOIN_SURPLUS = 1.25, 2.0
# Extra bits in a prefilter key, beyond those needed to index all shingles, to keep hash collisions rare.
SPARE_KEY_BITS = 6
# Minimum number of shingles that justifies a separate block-matching task.
MIN_TASK_SHINGLES = 1 << 17
# Each side of a tile holds about TILE_SETS sets, or fewer if they would exceed TILE_SHINGLES shingles.
TILE_SETS, TILE_SHINGLES = 256, 1 << 20
# Each set goes to only one of its leader's tiles, so smaller tiles improve load balancing at no extra cost.
LEADER_TILE = "least(capacity, 64)"
LINKS = "left bigint, right bigint, n_shared bigint, n_union bigint"


def cluster_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``representative_id`` and ``component_id`` per row.

    The representative is the smallest id with the same shingle set, and the component id is the smallest id in the
    connected component. Components are exact, but a pair is verified only if it isn't already connected. The cost of a
    cluster is therefore linear in its size, plus one comparison with the cluster for each close non-member.

    The similarity threshold is inclusive. Null and empty texts have no shingles and match nothing. Rows with the same
    id are one document regardless of their texts, and rows with a null id get nulls. Other columns are ignored.
    """
    members = group_by_shingle_set(documents, similarity)
    with ScratchFolder(documents.sparkSession) as scratch:
        entries = _sketch_candidates(documents, members, similarity, scratch)
        candidate_groups = _build_candidate_groups(entries, scratch)
        same_id_edges = members.selectExpr(
            "representative_id AS left", "first_of_id AS right"
        ).filter("left != right")
        edges = _link_tiles(
            scratch.spill(_build_leader_tiles(candidate_groups)), entries, similarity
        )
        components = connected_components(
            edges.select("left", "right").union(same_id_edges)
        )

        multi_tile_groups = candidate_groups.filter(f"members > {LEADER_TILE}")
        if not multi_tile_groups.isEmpty():
            remaining_tiles = scratch.spill(
                _build_remaining_tiles(
                    _with_component(multi_tile_groups, components, "doc_id")
                )
            )
            edges = scratch.spill(
                _link_tiles(remaining_tiles, entries, similarity).select(
                    "left", "right"
                )
            )
            components = (
                components
                if edges.isEmpty()
                else connected_components(edges.union(components))
            )
    clustered = _with_component(members, components, "representative_id")
    return clustered.selectExpr(
        "doc_id", "n_shingles", "representative_id", "component AS component_id"
    )


def find_similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets: representatives ``left`` < ``right``, ``n_shared``, ``n_union``.

    ``group_by_shingle_set`` maps documents to their representatives. The output is quadratic in the cluster size, so
    prefer ``cluster_near_duplicates``, which handles edge cases the same way, unless you need the pairs themselves.
    """
    with ScratchFolder(documents.sparkSession) as scratch:
        entries = _sketch_candidates(
            documents, group_by_shingle_set(documents, similarity), similarity, scratch
        )
        tiles = _build_remaining_tiles(
            _build_candidate_groups(entries, scratch).withColumn(
                "component", col("doc_id")
            )
        )
        return spill(
            _link_tiles(
                scratch.spill(tiles), entries, similarity, every_pair=True
            ).distinct()
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving the input columns.

    Texts without words and rows with a null id are all kept. Rows with the same id are deduplicated to one.
    """
    clusters = cluster_near_duplicates(documents, similarity).filter(
        "doc_id IS NOT NULL"
    )
    keep_col = make_temp_column_name()
    id_stats = summarise(
        clusters,
        ["doc_id"],
        f"max(doc_id = component_id) AS {keep_col}",
        "count(*) AS n_rows",
    )
    duplicate_ids = spill(
        id_stats.filter(f"NOT {keep_col} OR n_rows > 1").drop("n_rows")
    )
    unique_docs = documents.join(
        broadcast_if_small(duplicate_ids),
        documents["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    multi_row_ids = duplicate_ids.filter(keep_col)
    if multi_row_ids.isEmpty():
        return unique_docs
    versions = documents.join(
        broadcast_if_small(multi_row_ids),
        documents["doc_id"] == multi_row_ids["doc_id"],
        "left_semi",
    )
    deduped = versions.groupBy("doc_id").agg(
        min_by(struct("*"), xxhash64(to_json(struct("*")))).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def group_by_shingle_set(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return a materialized DataFrame with each row's ``doc_id``, ``n_shingles`` and ``representative_id``.

    For ids with multiple texts, ``first_of_id`` and ``last_of_id`` are the minimum and maximum representative ids.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        return dict(
            zip(["n_shingles", "high", "low"], [sets.sizes, *sets.fingerprints()])
        )

    fingerprints = annotate(
        _select_texts(documents),
        compute_fingerprints,
        "n_shingles bigint, high bigint, low bigint",
        "text",
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        groups = with_group_totals(
            scratch.spill(fingerprints.drop("text")),
            ["high", "low"],
            smallest=F.min("doc_id"),
        )
        representative_expr = "if(n_shingles > 0 AND doc_id IS NOT NULL, smallest, doc_id) AS representative_id"
        members = scratch.spill(
            groups.selectExpr("doc_id", "n_shingles", representative_expr)
        )
        min_max_aggs = {
            "first_of_id": F.min("representative_id"),
            "last_of_id": F.max("representative_id"),
        }
        return spill(with_group_totals(members, ["doc_id"], **min_max_aggs))


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("bigint"), "text")


def _with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    joined = broadcast_or_salted_join(
        rows, components.toDF(node, "component"), [node], "left"
    )
    return joined.withColumn("component", coalesce("component", node))


def _sketch_candidates(
    documents: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    scratch: ScratchFolder,
) -> DataFrame:
    """Materialize an ``entry`` with shingles and block keys for each set and each band in which it may have a match."""
    texts = _select_texts(documents).filter("doc_id IS NOT NULL")
    duplicate_ids = scratch.spill(
        members.filter("last_of_id < doc_id").select("doc_id")
    )
    distinct_texts = texts.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    (total_shingles,) = summarise(members, [], "coalesce(sum(n_shingles), 0)").first()
    candidates = scratch.spill(
        _prefilter_candidates(distinct_texts, total_shingles, similarity)
    )

    def compute_sketches(texts: pa.Array, band_offsets: pa.Array) -> Columns:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        bands = (similarity.own_bands(sets.sizes) - band_offsets.to_numpy()).clip(0)
        n_blocks = similarity.blocks(bands, JOIN_SURPLUS)
        return {
            "band": bands,
            "shingles": to_list_array(sets.hashes.view(np.int64), sets.bounds),
            "keys": to_list_array(
                sets.block_keys(bands, n_blocks), lengths_to_offsets(n_blocks)
            ),
            "needed": n_blocks - similarity.tolerance(sets.sizes, bands),
            "capacity": (TILE_SHINGLES // similarity.band_tops[bands]).clip(
                2, tile_sets
            ),
        }

    tile_sets = TILE_SETS
    schema = (
        "band int, shingles array<bigint>, keys array<bigint>, needed int, capacity int"
    )
    sketches = annotate(
        texts.join(broadcast_if_small(candidates), "doc_id"),
        compute_sketches,
        schema,
        "text",
        "bands_down",
    )
    # A text without words can reach this point if it shares its id with another text.
    entries = sketches.filter("size(shingles) > 0").drop("text", "bands_down")
    return scratch.spill(entries.withColumn("entry", monotonically_increasing_id()))


def _prefilter_candidates(
    texts: DataFrame, shingles: int, similarity: Similarity
) -> DataFrame:
    """Return ``doc_id`` and ``bands_down`` for sketches that share enough blocks to possibly match a different id.

    Hashes don't compress, so keys are truncated to the length needed for the ``shingles`` count. Collisions can only
    add candidates. The partition count is set explicitly; otherwise, the better the rows compress, the more of them a
    single task would have to sort.
    """
    key_bits = min(shingles.bit_length() + SPARE_KEY_BITS, 64)
    n_partitions = min(
        shingles // MIN_TASK_SHINGLES + 1,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = "key bigint, doc_id bigint, bands_down int, needed int"
    # Each output row depends on the other rows in its chunk, so sort to keep task retries deterministic.
    blocks = map_batches(
        texts.sortWithinPartitions("doc_id"),
        partial(_emit_blocking_keys, similarity, key_bits),
        schema,
    )
    key_window = "OVER (PARTITION BY key)"
    has_multiple_ids = f"min(doc_id) {key_window} < max(doc_id) {key_window} OR bool_or(doc_id IS NULL) {key_window}"
    # Two sets are compared in the smaller set's band, so a block counts only if a set containing it is in its own band.
    shared_expr = f"({has_multiple_ids}) AND min(bands_down) {key_window} = 0 AS shared"
    flagged = blocks.repartition(n_partitions, "key").selectExpr("*", shared_expr)
    matched = flagged.filter("doc_id IS NOT NULL AND (shared OR needed IS NOT NULL)")
    candidate_flags = summarise(
        matched,
        ["doc_id", "bands_down"],
        "count_if(needed IS NULL) >= min(needed) AS suspect",
    )
    return candidate_flags.filter("suspect").drop("suspect")


def _emit_blocking_keys(
    similarity: Similarity, key_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one row per distinct block in a chunk, and one per sketch with the number of shared blocks still ``needed``.

    A key repeated within a chunk is known to be shared and counts toward its sketches immediately. It is emitted once,
    with a null ``doc_id``, for matching against other chunks. This avoids skew however many texts share the key.
    ``bands_down`` is how far below its own band a set is sketched; for a key, it is the minimum over the key's sets.
    """
    for chunk in iter_chunks(batches):
        sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
        rows, bands = similarity.bands(sets.sizes)
        ids = chunk["doc_id"].to_numpy()[rows]
        sizes = sets.sizes[rows]
        n_blocks = similarity.blocks(bands, SCREEN_SURPLUS)
        band_offsets = similarity.own_bands(sizes) - bands
        keys = sets.take(rows).block_keys(bands, n_blocks) & (-1 << (64 - key_bits))
        sketch_idx = list_parent_indices(n_blocks)

        key_order = np.argsort(keys)
        run_offsets = find_run_offsets(keys[key_order])
        key_counts = np.diff(run_offsets)
        distinct_idx = key_order[run_offsets[:-1]]
        min_band_offsets = reduce_lists(
            np.minimum, band_offsets[sketch_idx[key_order]], run_offsets
        )
        # Emit rows in text order so that adjacent rows differ in little but the key.
        text_order = np.argsort(distinct_idx)
        distinct_idx = distinct_idx[text_order]
        is_repeated = key_counts[text_order] > 1
        yield {
            "key": keys[distinct_idx],
            "doc_id": pa.array(ids[sketch_idx[distinct_idx]], mask=is_repeated),
            "bands_down": min_band_offsets[text_order],
            "needed": pa.nulls(len(distinct_idx)),
        }

        n_unmatched = np.bincount(
            sketch_idx[distinct_idx[~is_repeated]], minlength=len(rows)
        )
        n_needed = n_unmatched - similarity.tolerance(sizes, bands)
        yield {
            "key": mix_hash(ids, rows).view(np.int64),
            "doc_id": ids,
            "bands_down": band_offsets,
            "needed": n_needed,
        }


def _build_candidate_groups(entries: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Materialize groups of entries, keyed by ``leader``, such that any two similar sets share a group.

    Uses prefix filtering: two sketches that share ``needed`` blocks still share one after each drops its ``needed - 1``
    most frequent blocks. Entries with the same block are assigned to a pivot, the one with the most shared blocks, and
    each pivot is in turn assigned to its own highest-ranked pivot. Near-duplicates therefore end up in one or two
    groups instead of one group per block.
    """
    blocks = entries.selectExpr("entry", "needed", "explode(keys) AS key")
    shared_blocks = with_group_totals(blocks, ["key"], holders=count("*")).filter(
        "holders > 1"
    )
    ranked = summarise(
        shared_blocks,
        ["entry", "needed"],
        "sort_array(collect_list(struct(holders, key))).key AS keys",
    )
    prefixes = ranked.filter("size(keys) >= needed").selectExpr(
        "entry",
        "size(keys) AS typical",
        "slice(keys, 1, size(keys) - needed + 1) AS keys",
    )
    probes = scratch.spill(prefixes).selectExpr(
        "entry", "typical", "explode(keys) AS key"
    )
    buckets = with_group_totals(
        probes, ["key"], holders=count("*"), pivot=F.max(struct("typical", "entry"))
    )
    entry_pivots = scratch.spill(
        buckets.filter("holders > 1").select("entry", "pivot").distinct()
    )
    leaders = summarise(entry_pivots, ["entry AS pivot"], "max(pivot).entry AS leader")
    assignments = lookup_join(
        entry_pivots.selectExpr("entry", "pivot.entry AS pivot"), leaders, ["pivot"]
    ).select("leader", "entry")
    groups = scratch.spill(
        assignments.distinct().join(
            entries.select("entry", "doc_id", "capacity"), "entry"
        )
    )
    return scratch.spill(with_group_totals(groups, ["leader"], members=count("*")))


def _build_leader_tiles(candidate_groups: DataFrame) -> DataFrame:
    """Hash-partition each group, replicating its leader to every part. Covers all pairs of a single-part group."""
    n_parts_expr = f"ceil(members / {LEADER_TILE})"
    part_ids_expr = f"if(entry = leader, sequence(0, {n_parts_expr} - 1), array(pmod(xxhash64(entry), {n_parts_expr})))"
    partitioned = candidate_groups.selectExpr(
        "leader", "entry", "doc_id AS component", f"explode({part_ids_expr}) AS part"
    )
    return partitioned.selectExpr("*", "part AS low_part", "part AS high_part")


def _build_remaining_tiles(candidate_groups: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each candidate group, except pairs within its largest component.

    Members outside that component are hash-partitioned into the first ``outer`` parts, and members inside it into the
    rest. Each outer part is paired with every part once.
    """
    component_sizes = summarise(
        candidate_groups, ["leader", "component"], "count(*) AS size"
    )
    largest_components = summarise(
        component_sizes, ["leader"], "max(struct(size, component)) AS largest"
    )
    return (
        lookup_join(candidate_groups, largest_components, ["leader"])
        .filter("members > largest.size")
        .selectExpr(
            "*",
            "ceil((members - largest.size) / capacity) AS outer",
            "ceil(largest.size / capacity) AS inner",
        )
        .selectExpr(
            "*", "component = largest.component AS inside", "xxhash64(entry) AS draw"
        )
        .selectExpr(
            "*", "if(inside, outer + pmod(draw, inner), pmod(draw, outer)) AS part"
        )
        .selectExpr(
            "*", "explode(sequence(0, if(inside, outer, outer + inner) - 1)) AS other"
        )
        .selectExpr(
            "*", "least(part, other) AS low_part", "greatest(part, other) AS high_part"
        )
        .select("leader", "entry", "component", "part", "low_part", "high_part")
    )


def _link_tiles(
    tiles: DataFrame,
    entries: DataFrame,
    similarity: Similarity,
    every_pair: bool = False,
) -> DataFrame:
    tile_entries = entries.select("entry", "band", "shingles").join(
        broadcast_if_small(tiles), "entry"
    )
    return map_groups(
        tile_entries,
        ["leader", "low_part", "high_part"],
        partial(_link_tile, similarity, every_pair),
        LINKS,
    )


def _link_tile(similarity: Similarity, every_pair: bool, tile: pa.Table) -> Columns:
    """Return the similarity edges between a tile's components: all if ``every_pair``, otherwise a spanning forest."""
    shingles = tile["shingles"].combine_chunks()
    sets = ShingleSets(
        shingles.flatten().to_numpy().view(np.uint64),
        shingles.value_lengths().to_numpy().astype(int),
    )
    sketches = sets.folded_sketches(
        int(similarity.blocks(tile["band"][0].as_py(), SCREEN_SURPLUS))
    )
    component_ids = tile["component"].to_numpy()
    parts = tile["part"].to_numpy()
    is_diagonal_tile = tile["low_part"][0] == tile["high_part"][0]
    roots, edges = component_ids.copy(), []
    for i in range(1, len(component_ids)):
        candidates = np.flatnonzero(
            (roots[:i] != roots[i]) & (is_diagonal_tile | (parts[:i] != parts[i]))
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        within_threshold = similarity.allows(
            sets.sizes[i], sets.sizes[candidates], distances
        )
        candidates = candidates[within_threshold][
            np.argsort(distances[within_threshold])
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            n_shared = sets.shared(i, j)
            n_union = sets.sizes[i] + sets.sizes[j] - n_shared
            if similarity.allows(sets.sizes[i], sets.sizes[j], n_union - n_shared):
                edges.append((*sorted(component_ids[[i, j]]), n_shared, n_union))
                if not every_pair:
                    roots[roots == roots[j]] = roots[i]
                    candidates = candidates[roots[candidates] != roots[i]]
    return dict(
        zip(
            ["left", "right", "n_shared", "n_union"],
            np.array(edges, np.int64).reshape(-1, 4).T.copy(),
        )
    )
