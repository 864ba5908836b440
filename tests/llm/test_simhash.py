import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from signalsift.llm import plans
from signalsift.llm.components import connected_components
from signalsift.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    find_simhash_clusters,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    PROSE,
    make_document,
    create_df_with_conflicting_columns,
)
from tests.support import create_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_classes(fingerprints, radius):
    """Return the smallest index in each fingerprint's cluster, using all-pairs Hamming distances."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def to_duplicate_sets(pairs):
    clusters = {}
    for member, cluster_id in pairs:
        clusters.setdefault(cluster_id, set()).add(member)
    return {frozenset(members) for members in clusters.values() if len(members) > 1}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    for matched_bits in (0, covering_masks(radius)[0]):
        masks, free_bits = covering_masks(radius, matched_bits), [
            1 << bit for bit in range(64) if not matched_bits >> bit & 1
        ]
        assert len(masks) == 2 ** (radius + 1) - 1 and all(
            -(2**63) <= mask < 2**63 for mask in masks
        )
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 8), (3, 512)])
def test_clusters_match_reference_with_oversized_buckets(spark, radius, bucket_size):
    rng = random.Random(6)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    bit_flips = (rng.sample(range(64), rng.randrange(6)) for _ in range(1_500))
    values = list(
        {
            rng.choice(centres[: rng.choice([1, 22])]) ^ sum(1 << bit for bit in bits)
            for bits in bit_flips
        }
    )
    signed = np.array(values, np.uint64).view(np.int64)
    actual = cluster_fingerprints(
        create_df(spark, {"fingerprint": signed}), radius, bucket_size
    ).collect()
    assert to_duplicate_sets(actual) == to_duplicate_sets(
        zip(signed.tolist(), reference_classes(values, radius))
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_connected_components_handles_long_chain_and_large_star(spark):
    edges = {
        "a": [*range(200), *[1_000] * 500],
        "b": [*range(1, 201), *range(1_001, 1_501)],
    }
    actual = connected_components(create_df(spark, edges)).collect()
    assert to_duplicate_sets(actual) == {
        frozenset(range(201)),
        frozenset(range(1_000, 1_501)),
    }


def test_document_fingerprints_and_clusters_match_reference(
    spark, medium_data, stored_rows
):
    fingerprints = [reference_fingerprint(row["text"]) for row in stored_rows]
    cluster_ids = [
        stored_rows[index]["doc_id"] for index in reference_classes(fingerprints, 2)
    ]
    expected = [
        (row["doc_id"], f"{value:016x}", cluster_id)
        for row, value, cluster_id in zip(stored_rows, fingerprints, cluster_ids)
    ]
    assert (
        sorted(plans.near_duplicate_classes(spark, medium_data).collect()) == expected
    )


def test_edge_case_rows_are_clustered_and_deduplicated(spark, no_documents):
    rows = [
        *EDGE_CASE_ROWS,
        make_document(0, "Two WORDS"),
        make_document(7, " two\twords"),
        make_document(None, PROSE.upper()),
    ]
    docs = create_df_with_conflicting_columns(spark, rows)
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_simhash_clusters(docs).collect()
    )
    cluster_ids = [1, 1, 1, 2, 2, 2, 5, -6, None, 2, 0, 0, 1]
    assert actual == Counter(
        (r["doc_id"], reference_fingerprint(r["text"]), cluster_id)
        for r, cluster_id in zip(rows, cluster_ids)
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = (
        tuple(rows[index].values()) + ("theirs",) * len(CONFLICTING_COLUMNS)
        for index in (0, 2, 3, 6, 7, 8, 10)
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)
    assert drop_near_duplicates(no_documents).collect() == []
