from collections import Counter
from random import Random

import pytest

from runrate.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, empty_corpus, rows_of


def reference_shard_assignments(rows, n_shards):
    doc_sizes = sorted(
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in rows
    )
    total_size = sum(size for _, size in doc_sizes)
    offset = 0
    next_slot = Counter()
    for doc_id, size in doc_sizes:
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id, size, shard, next_slot[shard]
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1


@pytest.mark.parametrize("shards", [1, 24, 10**6])
def test_assignments_match_running_total_reference_on_edge_cases(spark, shards):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -4),
        (0, EDGE_CASE_TEXTS[4]),
        (0, "same id"),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
    ]
    assigned_df = assign_shards(make_corpus(spark, rows), shards)
    assert rows_of(assigned_df, "doc_id", "size", "shard", "slot") == list(
        reference_shard_assignments(rows, shards)
    )


def test_written_shards_are_balanced_despite_duplicate_texts(spark, tmp_path):
    rng = Random(0)
    rows = [
        (n**3, "copy" * 20 if n < 1000 else "é" * rng.randrange(100))
        for n in range(3000)
    ]
    written_df = write_shards(make_corpus(spark, rows), str(tmp_path / "shards"), 7)
    assert rows_of(written_df, "doc_id", "text", "range", "`a.b`") == [
        (*row, "extra", "extra") for row in rows
    ]
    assert rows_of(written_df, "doc_id", "size", "shard", "slot") == list(
        reference_shard_assignments(rows, 7)
    )
    shard_sizes = [size for _, size in rows_of(written_df.groupBy("shard").sum("size"))]
    assert all(abs(size - sum(shard_sizes) / 7) < 206 for size in shard_sizes)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 7


def test_empty_input_gives_no_shards(spark, tmp_path):
    assert write_shards(empty_corpus(spark), str(tmp_path / "shards"), 24).isEmpty()
