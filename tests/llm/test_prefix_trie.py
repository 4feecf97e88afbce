"""Tests for the prefix trie. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from runrate.llm import prefix_trie
from runrate.llm.prefix_trie import PrefixTrie, compute_end_digests
from runrate.llm.queries import trie_nodes
from tests.llm.corpora import EDGE_CASE_TEXTS, rows_of, split_words

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_conversations(spark, rows):
    """Build a conversations DataFrame, adding a row with a null id and extra columns to test name collisions."""
    table = pa.table(
        [*map(list, zip(*rows, (None, 0, "user", "nobody's")))], schema=SCHEMA
    )
    extra_columns = (
        lit("extra").alias(name)
        for name in ("depth", "node", "count", "place", "stretch", "a.b")
    )
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(rows, conv_ids=()):
    turns = {conv_id: () for conv_id in conv_ids}
    members = defaultdict(list)
    for conv_id, _, _, *turn in sorted(
        (c, t is not None, t, role or "", text or "") for c, t, role, text in rows
    ):
        turns[conv_id] = (*turns.get(conv_id, ()), tuple(turn))
    for conv_id, path in turns.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        yield (
            min(ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(ids),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(members[other]) - 1) * len(split_words(other[-1][1]))
                for other in subtree
                if other
            ),
            hash_ids(conv_id for conv_id in ids if turns[conv_id] == node),
        )


@pytest.mark.parametrize("block_turns", [1, 3])
def test_trie_matches_brute_force_across_chunk_boundaries_ties_and_edge_cases(
    spark, monkeypatch, block_turns
):
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", 4)
    rng, paths = Random(block_turns), [[]]
    messages = [
        ("user", "yes"),
        ("assistant", "yes"),
        ("user", "no thanks"),
        ("use", "ryes"),
        (None, ""),
        ("", None),
    ]
    for _ in range(70):
        paths.append(
            rng.choice(paths)[: rng.randrange(16)]
            + rng.choices(messages, k=rng.choice([0, 1, 7]))
        )
    paths += [
        [("user", text), ("assistant", "noted")]
        for text in (*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1], EDGE_CASE_TEXTS[-1] + "!")
    ]
    ids = rng.sample(range(-40_000, 40_000), len(paths))
    rows = [
        (conv_id, 3 * n - 7, *turn)
        for conv_id, path in zip(ids, paths)
        for n, turn in enumerate(path)
    ]
    rows += [
        (2**62, None, "user", "yes"),
        *[(2**62, 5, *turn) for turn in messages * 2],
        (-(2**63), 2**63 - 1, *messages[0]),
    ]
    conv_ids_df = spark.createDataFrame(pa.table({"conv_id": [*ids, ids[0], None]}))
    assert rows_of(
        trie_nodes(make_conversations(spark, rows), conv_ids_df, block_turns)
    ) == sorted(brute_force_trie(rows, ids))


def test_trie_round_trips_conversations_and_deduplicates_shared_turns(spark):
    prefix = [
        ("system", "be brief"),
        (None, None),
        ("user", "hello"),
        ("user", "hello"),
        ("assistant", "hi"),
    ]
    paths = [
        prefix[: n % 6] + [("user", text)] for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [prefix, prefix, prefix[:2]]
    trie = PrefixTrie(
        make_conversations(
            spark,
            [
                (c, n, *turn)
                for c, path in enumerate(paths)
                for n, turn in enumerate(path)
            ],
        )
    )
    parents = {
        (row.conv_id, row.depth): row.parent_conv_id for row in trie.nodes().collect()
    }
    stored_turns = trie.turns().collect()
    turn_by_node = {
        (row.conv_id, row.depth): (row.role, row.text) for row in stored_turns
    }

    def reconstruct_path(conv_id, depth):
        return (
            (
                *reconstruct_path(parents[conv_id, depth], depth - 1),
                turn_by_node[conv_id, depth],
            )
            if depth
            else ()
        )

    expected = [
        tuple((role or "", text or "") for role, text in path) for path in paths
    ]
    assert [reconstruct_path(*node) for _, *node in rows_of(trie.ends())] == expected
    assert len(stored_turns) == len(
        {path[: depth + 1] for path in expected for depth in range(len(path))}
    )


def test_only_blocks_with_siblings_are_split_into_turns(spark):
    rows = [
        (conv_id, n, "user", f"{conv_id if n == 5 else 0}")
        for conv_id in (1, 2)
        for n in range(12)
    ]
    segments_df = PrefixTrie(make_conversations(spark, rows))._segments.where(
        "start >= 0"
    )
    turn_counts_df = segments_df.selectExpr("start", "size(words)", "n_convs")
    assert rows_of(turn_counts_df) == [
        (0, 4, 2),
        (4, 1, 2),
        *[(n, 1, 1) for n in (5, 5, 6, 6, 7, 7)],
        *[(8, 4, 1)] * 2,
    ]


def test_digest_of_large_duplicate_group_matches_hash_of_sorted_ids(spark):
    ends_df = spark.range(-50_000, 50_000).selectExpr(
        "id AS member", "0L AS conv_id", "3L AS depth"
    )
    assert rows_of(compute_end_digests(ends_df)) == [
        (0, 3, hash_ids(range(-50_000, 50_000)))
    ]


def test_empty_input_gives_no_nodes(spark):
    assert trie_nodes(make_conversations(spark, [])).isEmpty()
