"""Test the parity-sketch join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skymart.llm import jaccard_join, queries
from skymart.llm.components import connected_components
from skymart.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from skymart.llm.parity_sketch import ShingleSets, Similarity
from skymart.sources.scratch import ScratchFolder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_rows_by_doc_id,
    generate_text,
    make_dataframe,
    make_documents,
    add_conflicting_columns,
    words_of,
)


def compute_shingles(text: str | None, width: int) -> frozenset:
    words = words_of(text)
    return frozenset(
        hash(tuple(words[start : start + width]))
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(shingle_sets: dict[int, frozenset], threshold_pct: int) -> list[tuple]:
    pairs = []
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if left_set and 100 * min(len(left_set), len(right_set)) >= threshold_pct * max(
            len(left_set), len(right_set)
        ):
            intersection_size = len(left_set & right_set)
            if 100 * intersection_size >= threshold_pct * (
                union_size := len(left_set) + len(right_set) - intersection_size
            ):
                pairs.append((left_id, right_id, intersection_size, union_size))
    return pairs


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right, *_ in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}


def expected_classes(
    texts: dict[int, str | None], similarity: Similarity
) -> list[tuple]:
    shingle_sets = {
        doc_id: compute_shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    components = find_connected_components(
        shingle_sets, all_links(shingle_sets, similarity.percent)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]


def generate_borderline_texts() -> list[str | None]:
    """Generate variants that diverge by small edits across size bands, plus texts that share a long passage."""
    rng = random.Random(3)
    texts = list(EDGE_CASE_TEXTS)
    for length in (4, 9, 12, 20, 27, 40, 58, 90, 130, 300):
        variants = [generate_text(length, length).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 40)):
                start = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[start : start + rng.randint(0, 2)] = generate_text(
                    rng.random(), rng.randint(0, 2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text('passage', 60)} {generate_text(seed, seed % 12, 'bb')}"
        for seed in range(40)
    ]
    rng.shuffle(texts)
    return texts


def test_corpus_clusters_match_brute_force(spark, corpus_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in read_rows_by_doc_id(corpus_dir, "documents").items()
    }
    clusters_df = queries.near_duplicate_groups(spark, corpus_dir)
    assert_same_rows(clusters_df.collect(), expected_classes(texts, Similarity(3, 90)))


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)], ids=str)
def test_clusters_near_duplicates_across_tiles(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 3)
    texts = generate_borderline_texts()
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), similarity
    ).drop("representative_id")
    assert_same_rows(
        clusters_df.collect(), expected_classes(dict(enumerate(texts)), similarity)
    )


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(1, 50)], ids=str)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 7)
    texts = generate_borderline_texts()
    first_id_by_set = {
        compute_shingles(text, similarity.shingle_words): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    expected = all_links(
        {doc_id: shingles for shingles, doc_id in first_id_by_set.items()},
        similarity.percent,
    )
    assert any(
        100 * intersection_size == similarity.percent * union_size
        for _, _, intersection_size, union_size in expected
    )
    assert_same_rows(
        find_similar_pairs(make_documents(spark, texts), similarity).collect(), expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark, nothing_is_small):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_a} more"),
        (3, None),
        (4, ""),
        (None, text_a),
        (7, text_b),
        (7, text_a),
        (8, text_b),
    ]
    documents_df = add_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows),
        "component_id",
        "band",
        "row",
        "n_rows",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(1, text_a), (3, None), (4, ""), (None, text_a)],
    )


def union_in_separate_partitions(
    spark, first_rows: list[tuple], second_rows: list[tuple]
):
    first_df, second_df = (
        make_dataframe(spark, "doc_id bigint, text string", rows).coalesce(1)
        for rows in (first_rows, second_rows)
    )
    return first_df.rdd.union(second_df.rdd).toDF(first_df.schema)


def test_prefilter_keeps_only_sets_with_candidate_match_in_band(spark, stored_plans):
    # A set of 300 shingles is just above the band that ends at 291, so it is sketched in that band too.
    upper_band_text = generate_text(1, 304)
    cross_band_text = generate_text(2, 304)
    duplicate_text = generate_text(3, 304)
    truncated_text = " ".join(cross_band_text.split()[:280])
    first_rows = [(1, upper_band_text), (3, cross_band_text), (5, duplicate_text)]
    second_rows = [
        (2, f"{upper_band_text} more"),
        (4, truncated_text),
        (5, duplicate_text),
    ]
    documents_df = union_in_separate_partitions(spark, first_rows, second_rows)
    with ScratchFolder(spark) as scratch:
        members_df = jaccard_join.group_by_shingle_set(documents_df)
        candidates_df = jaccard_join._sketch_candidates(
            documents_df, members_df, Similarity(), scratch
        )
        assert_same_rows(
            candidates_df.select("doc_id", "band").collect(),
            [(1, 14), (2, 14), (3, 13), (4, 13)],
        )
    (prefilter_plan,) = [plan for plan in stored_plans if "MapInArrow" in plan]
    assert "REPARTITION_BY_NUM" in prefilter_plan


def test_blocking_keys_are_truncated_and_deduplicated_per_batch():
    batch = pa.record_batch({"doc_id": range(50), "text": [generate_text(1, 200)] * 50})
    blocks, sketches = jaccard_join._emit_blocking_keys(Similarity(), 32, iter([batch]))
    assert len(set(blocks["key"])) == len(blocks["key"]) < 200
    assert not (blocks["key"] % 2**32).any()
    assert set(sketches["doc_id"]) == set(range(50)) and (sketches["needed"] <= 0).all()


@pytest.mark.parametrize("spare_bits", [jaccard_join.SPARE_KEY_BITS, -2])
def test_clusters_are_unaffected_by_small_batches_and_key_collisions(
    spark, monkeypatch, spare_bits
):
    monkeypatch.setattr(jaccard_join, "SPARE_KEY_BITS", spare_bits)
    texts = generate_borderline_texts()
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts).repartition(40)
    ).drop("representative_id")
    assert_same_rows(
        clusters_df.collect(), expected_classes(dict(enumerate(texts)), Similarity())
    )


def test_duplicate_ids_are_clustered_by_their_non_empty_texts(spark):
    text_a = generate_text(1, 304)
    text_b = generate_text(2, 304)
    first_rows = [
        (1, text_a),
        (1, None),
        (1, "few words"),
        (3, text_b),
        (3, ""),
        (5, None),
        (None, text_a),
    ]
    second_rows = [
        (2, " ".join(text_a.split()[:280])),
        (4, f"{text_b} more"),
        (4, f"{text_b} more"),
    ]
    clusters_df = cluster_near_duplicates(
        union_in_separate_partitions(spark, first_rows, second_rows)
    ).select("doc_id", "component_id")
    assert set(clusters_df.collect()) == {
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 5),
        (None, None),
    }


def test_sketch_hamming_distance_is_bounded_by_symmetric_difference():
    shingle_sets = ShingleSets.of(pa.array(generate_borderline_texts()[:60]), 2)
    sketches = shingle_sets.folded_sketches(16)
    keys = shingle_sets.block_keys(np.zeros(60), np.full(60, 16)).reshape(60, 16)
    for left, right in combinations(range(60), 2):
        symmetric_diff_size = (
            shingle_sets.sizes[left]
            + shingle_sets.sizes[right]
            - 2 * shingle_sets.shared(left, right)
        )
        assert (
            np.bitwise_count(sketches[left] ^ sketches[right]).sum()
            <= symmetric_diff_size
        )
        assert (keys[left] != keys[right]).sum() <= symmetric_diff_size


def test_connected_components_of_shuffled_chain_star_and_cycles(spark, monkeypatch):
    monkeypatch.setattr("skymart.llm.components.CONTRACTION_BYTES", 1)
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_dataframe(spark, "left bigint, right bigint", edges).repartition(8)
    )
    assert_same_rows(
        components_df.collect(),
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )
