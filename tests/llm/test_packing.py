from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runrate.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_best_fit,
)
from runrate.llm.queries import PACKING_VOCABULARY
from runrate.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    generate_text,
    rows_of,
)


def reference_fill_sizes(lengths, capacity):
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in fill_sizes if size + length <= capacity]:
            fill_sizes[fill_sizes.index(max(candidates))] += length
        else:
            fill_sizes.append(length)
    return sorted(fill_sizes)


def contiguous_fill_sizes(placements):
    """Assert that (sequence, offset, length) placements are contiguous and return sorted per-sequence token counts."""
    fill_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    assert list(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 21))
def test_plan_matches_reference_best_fit_decreasing(lengths, capacity):
    placements = [
        (
            step.first_sequence + n // step.each,
            step.filled + n % step.each * step.piece_length,
            step.piece_length,
        )
        for step in plan_best_fit(Counter(lengths), capacity)
        for n in range(step.end_rank - step.first_rank)
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert contiguous_fill_sizes(placements) == reference_fill_sizes(lengths, capacity)


def test_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 2049)}, 2048)
        )
        < 20_000
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        plan_best_fit({length: 1}, 10)


def test_packed_sequences_preserve_all_token_ids(spark):
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY)
    capacity = 256
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        *(generate_text(n, n) for n in range(120)),
        *[generate_text(0, 9)] * 60,
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    piece_index * capacity,
                    len(piece),
                    piece.tobytes(),
                )
            )

    pieces_df = split_into_pieces(make_corpus(spark, rows), tokenizer_path, capacity)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'old' AS offset", "'extra' AS rank"), capacity
    )
    assert rows_of(packed_df, "doc_id", "piece", "start", "length", "ids") == sorted(
        expected
    )
    placements = rows_of(packed_df, "sequence_id", "offset", "length", "ids", "doc_id")
    assert contiguous_fill_sizes(row[:3] for row in placements) == reference_fill_sizes(
        [row[3] for row in expected], capacity
    )
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert all(
        sequences[sequence_id][4 * offset : 4 * (offset + length)] == ids
        for sequence_id, offset, length, ids, _ in placements
    )
    repacked_df = pack_pieces(pieces_df.repartition(5), capacity)
    assert (
        rows_of(repacked_df, "sequence_id", "offset", "length", "ids", "doc_id")
        == placements
    )


def test_empty_input_gives_no_sequences(spark):
    assert pack_pieces(
        split_into_pieces(
            empty_corpus(spark), resolve_tokenizer_path(PACKING_VOCABULARY)
        )
    ).isEmpty()
