from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from runrate.llm.components import connected_components
from runrate.llm.simhash import (
    PigeonRing,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    generate_text,
    rows_of,
    split_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints, 2)
        if (x ^ y).bit_count() <= max_distance
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in fingerprints}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sorted(
        (doc_id, to_signed_int64(fingerprint), component_ids[doc_id])
        for doc_id, fingerprint in fingerprints
    )


def passes_ring_filter(ring, chains, diff_bits, chain_length):
    return any(
        all(
            (diff_bits & mask).bit_count() <= budget
            for mask, budget in zip(chain[:chain_length], ring.budgets)
        )
        for chain in chains
    )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonRing(0, 1),
        PigeonRing(2, 3),
        PigeonRing(2, 5),
        PigeonRing(2, 9),
        PigeonRing(3, 7),
    ],
)
def test_ring_filter_has_no_false_negatives(ring):
    chains = ring.chains(-1)
    for flipped_bits in combinations(range(64), ring.max_distance):
        assert passes_ring_filter(
            ring, chains, sum(1 << bit for bit in flipped_bits), ring.segments
        )


def test_longer_chains_prune_candidate_pair_with_shared_key():
    ring = PigeonRing(2, 5)
    three_bits_in_one_segment = 1 | 1 << 5 | 1 << 10
    diff_bits = three_bits_in_one_segment | three_bits_in_one_segment << 2
    assert passes_ring_filter(
        ring, ring.chains(-1), diff_bits, 2
    ) and not passes_ring_filter(ring, ring.chains(-1), diff_bits, 3)


def test_groups_match_brute_force_on_edge_cases(spark):
    original = generate_text(1, 1500).split()
    edited = [
        " ".join(original[:n] + ["changed"] + original[n + 1 :])
        for n in range(0, 1500, 100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        "two words",
        generate_text(2, 40),
        generate_text(2, 40).replace(" ", "\n "),
    ]
    rows = [*enumerate(texts, -5), (-2, "one")]
    expected = brute_force_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows], 2
    )
    assert rows_of(find_near_duplicate_groups(make_corpus(spark, rows))) == expected
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 12), (3, 1024)])
def test_splitting_oversized_buckets_preserves_groups(spark, distance, max_bucket):
    rng = Random(distance)
    centre = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randrange(7)))
        for _ in range(400)
    ]
    fingerprints = list(
        zip(
            rng.sample(range(1000), 500),
            cluster + [rng.getrandbits(64) for _ in range(100)],
        )
    )
    table = pa.table(
        {
            "doc_id": [row[0] for row in fingerprints],
            "fingerprint": [to_signed_int64(row[1]) for row in fingerprints],
        }
    )
    groups_df = group_fingerprints(
        spark.createDataFrame(table), distance, max_bucket=max_bucket
    )
    assert rows_of(groups_df) == brute_force_groups(fingerprints, distance)


def test_long_shuffled_path_and_star_graph_each_form_one_component(spark):
    path = Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, n) for n in range(100, 200)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert rows_of(components_df) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 999]
    ]


def test_empty_input_gives_no_groups(spark):
    assert find_near_duplicate_groups(empty_corpus(spark)).isEmpty()
