"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from latemile.llm import queries
from latemile.llm.batches import Ragged
from latemile.llm.jaccard_join import JoinSettings, jaccard_join
from latemile.llm.link_verification import SimilarityVerifier
from latemile.llm.minhash import Banding, pairwise_intersection_sizes
from tests.llm.support import documents, edge_case_documents, random_text, stored_rows
from tests.support import sorted_rows


def brute_force_clusters(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if 5 * intersection_size >= 4 * (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if clusters[a] is not clusters[b]:
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted(
        (doc_id, min(cluster), link_counts[doc_id], doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    )


def replace_words(text, positions, tag):
    return " ".join(
        f"{tag}-{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def near_duplicate_texts():
    """Generate exact duplicates, near-threshold variants, a transitive chain, and texts sharing only a long passage."""
    rng = random.Random(1)
    base = random_text(1, 120)
    passage = random_text(2, 60)
    chain = random_text(3, 400).split()
    texts = [base] * 30 + [
        replace_words(base, rng.sample(range(120), rng.randint(1, 3)), tag)
        for tag in range(90)
    ]
    texts += [replace_words(base, [30, 90], f"alike{tag}") for tag in range(10)]
    texts += [replace_words(random_text(4, 50), [20], tag) for tag in range(12)]
    texts += [f"{passage} {random_text(seed, 12)}" for seed in range(60)]
    texts += [
        passage,
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 6)),
    ]
    texts += texts[40:60] + [random_text(seed, 30) for seed in range(100, 120)]
    return dict(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, recall", [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99), (1.0, 0.99)]
)
def test_banding_uses_fewest_bands_for_target_recall(similarity, recall):
    banding = Banding.for_recall(similarity, recall, 300)
    assert banding.bands * banding.rows <= 300
    assert (
        Banding(banding.bands - 1, banding.rows).recall(similarity)
        < recall
        <= banding.recall(similarity)
    )


def test_band_collision_rate_matches_theoretical_probability():
    elements = np.random.default_rng(0).integers(-(2**63), 2**63, (2000, 100))
    sets = Ragged.from_lengths(
        np.concatenate([elements[:, :90], elements[:, 10:]]).ravel(), np.full(4000, 90)
    )
    left_hashes, right_hashes = (
        Banding(10, 7).band_hashes(sets, seed=0).values.reshape(2, 2000, 10)
    )
    assert (left_hashes == right_hashes).mean() == pytest.approx(0.8**7, abs=0.01)
    assert (left_hashes == right_hashes).any(axis=1).mean() == pytest.approx(
        Banding(10, 7).recall(0.8), abs=0.02
    )


def test_intersection_sizes_with_rare_and_frequent_elements():
    rng = np.random.default_rng(0)
    membership = rng.random((50, 9000)) < rng.random(9000)
    expected = membership.astype(int) @ membership.T
    np.fill_diagonal(expected, 0)
    assert (
        pairwise_intersection_sizes(
            Ragged.from_lengths(np.nonzero(membership)[1], membership.sum(axis=1))
        )
        == expected
    ).all()


def test_near_duplicates_query_matches_brute_force(spark, sample_data):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in stored_rows(sample_data)}
    )
    assert sorted(sorted_rows(queries.near_duplicates(spark, sample_data))) == expected


def test_single_tile_join_matches_brute_force(spark):
    texts = near_duplicate_texts()
    assert sorted(
        sorted_rows(jaccard_join(documents(spark, texts.items())))
    ) == brute_force_clusters(texts)


def test_multi_tile_join_with_pruning_matches_brute_force(spark, no_broadcasts):
    texts = near_duplicate_texts()
    result_df = jaccard_join(
        documents(spark, texts.items()), JoinSettings(block_texts=10)
    )
    assert sorted(sorted_rows(result_df)) == brute_force_clusters(texts)


def test_large_cluster_and_shared_passage_need_few_comparisons(spark, monkeypatch):
    row_counts = []
    original_in_tiles = SimilarityVerifier._in_tiles
    monkeypatch.setattr(
        SimilarityVerifier,
        "_in_tiles",
        lambda self, df: row_counts.append(df.count()) or original_in_tiles(self, df),
    )
    variants = [
        replace_words(
            replace_words(random_text(1, 200), [i % 50], "a"), [100 + i // 50], "b"
        )
        for i in range(1500)
    ]
    shared_passage_texts = [
        f"{random_text(2, 70)} {random_text(i + 10, 15)}" for i in range(1500)
    ]
    result_df = jaccard_join(
        documents(spark, enumerate(variants + shared_passage_texts))
    )
    assert sorted_rows(result_df.groupBy("n_links", "kept").count()) == [
        (0, True, 1500),
        (1499, False, 1499),
        (1499, True, 1),
    ]
    assert 0 < sum(row_counts) < 10


def test_long_edit_chain_compares_only_neighbours(spark, monkeypatch):
    row_counts = []
    original_in_tiles = SimilarityVerifier._in_tiles
    monkeypatch.setattr(
        SimilarityVerifier,
        "_in_tiles",
        lambda self, df: row_counts.append(df.count()) or original_in_tiles(self, df),
    )
    words = random_text(1, 10_100).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 10_000, 10)]
    result_df = jaccard_join(
        documents(spark, enumerate(chain)),
        JoinSettings(block_texts=10, recall=0.999999),
    )
    assert sorted_rows(result_df.groupBy("class_id", "n_links").count()) == [
        (0, 1, 2),
        (0, 2, 998),
    ]
    assert sum(row_counts) <= 19 * len(
        chain
    ), "of the 100 blocks, a text needs its own and those of the 18 it overlaps"


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(1, 14).split()
    texts = [" ".join(words), " ".join(words[:12]), " ".join(words[:10])]
    result_df = jaccard_join(documents(spark, enumerate(texts)))
    assert sorted_rows(result_df) == [
        (0, 0, 1, True),
        (1, 0, 1, False),
        (2, 2, 0, True),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    singletons = [(doc_id, doc_id, 0, True) for doc_id in (4, 6, 7)]
    assert sorted_rows(jaccard_join(edge_case_documents(spark))) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 1, 2, False),
        *singletons,
    ]
    assert jaccard_join(documents(spark, [])).isEmpty()
