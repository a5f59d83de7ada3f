"""Test SimHash fingerprints, Golay keys and near-duplicate groups against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gleanery.llm import queries
from gleanery.llm.golay import GolayHasher, flip_masks
from gleanery.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from gleanery.runtime.frames import create_small_df
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, find_components, read_rows, to_sorted_tuples


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return find_components(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, 2)
    groups = [components.get(fp, [fp])[0] for fp in fingerprints]
    doc_groups = sorted(
        ((row[0], group) for row, group in zip(rows, groups) if row[0] is not None)
    )
    min_ids = {group: doc_id for doc_id, group in reversed(doc_groups)}
    return [
        (row[0], fp, min_ids.get(group))
        for row, fp, group in zip(rows, fingerprints, groups)
    ]


def corpus():
    base_text = generate_text("base", 1500)
    duplicate_text = generate_text("copied", 40)
    near_duplicates = [
        (100 + i, f"{base_text} {generate_text(i, 1 + i // 4)}") for i in range(60)
    ]
    duplicates = [
        (i, duplicate_text.replace("k", "K", i).replace(" ", "\n ", i))
        for i in range(40)
    ]
    return [*near_duplicates, *duplicates, *make_edge_case_rows()]


def test_words_have_one_or_six_codewords_and_share_one_within_two_bits():
    hasher = GolayHasher(2)
    error_masks = flip_masks(23, 2).astype(np.int64)
    # The Golay code is linear, so testing the words nearest the zero codeword covers all cases.
    for word in flip_masks(23, 3).astype(np.int64):
        positions, indices = hasher.nearby_codewords(word ^ error_masks)
        base_indices = indices[positions == 0]
        assert len(base_indices) == (6 if int(word).bit_count() == 3 else 1)
        assert len(set(positions[np.isin(indices, base_indices)])) == len(error_masks)


@pytest.mark.parametrize("distance", range(5))
def test_similar_fingerprints_share_key_and_random_fingerprints_rarely_collide(
    distance,
):
    rng = np.random.default_rng(distance)
    hasher = GolayHasher(distance)
    error_masks = flip_masks(64, distance).view(np.int64)
    error_masks = np.append(0, rng.permutation(error_masks)[:20_000])
    for fingerprint in rng.integers(-(2**63), 2**63, 5):
        positions, keys = hasher.keys(fingerprint ^ error_masks)
        assert len(set(positions[np.isin(keys, keys[positions == 0])])) == len(
            error_masks
        )
    _, keys = hasher.keys(rng.integers(-(2**63), 2**63, 2000))
    assert len(set(keys)) > 0.99 * len(keys)


@pytest.mark.parametrize(
    ("distance", "max_joined"), [(2, 10**6), (2, 1), (1, 3), (3, 3)]
)
def test_components_match_brute_force_including_oversized_buckets(
    spark, distance, max_joined
):
    rng = random.Random(distance)
    centers = [rng.randrange(-(2**63), 2**63) for _ in range(3)]
    bits = [-(2**63), *(2**bit for bit in range(0, 63, 3))]
    fingerprints = [
        c ^ sum(rng.sample(bits, rng.randrange(8))) for c in centers for _ in range(70)
    ]
    df = create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = to_sorted_tuples(link_fingerprints(df, distance, max_joined))
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    assert find_components(edges) == reference_components(fingerprints, distance)


def test_groups_match_reference_on_edge_case_rows(large_spark):
    rows = corpus()
    groups = near_duplicate_groups(
        documents(large_spark, rows, ["fingerprint", "group"])
    ).collect()
    unsigned_rows = [(doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in groups]
    assert_same_rows(unsigned_rows, reference_groups(rows))
    assert len({fp for _, fp, min_id in groups if min_id == 100}) > 5


def test_deduplication_keeps_only_first_row_per_group(spark):
    rows = corpus()
    deduplicated_rows = drop_near_duplicates(
        documents(spark, rows, ["fingerprint"])
    ).collect()
    min_ids = {min_id for *_, min_id in reference_groups(rows)} - {None}
    # Two groups have a null ID, and two others share ID -6.
    assert_same_rows(
        [row[:1] for row in deduplicated_rows], zip([None, None, -6, *min_ids])
    )
    assert_extra_columns_unchanged(deduplicated_rows)


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distance"):
        near_duplicate_groups(documents(spark, []), max_distance=5)


def test_simhash_components_query_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in reference_groups(rows)
    ]
    assert_same_rows(queries.simhash_components(spark, small_dir), expected)
