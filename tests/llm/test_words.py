import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm.arrays import from_binary_array, to_binary_array
from runrate.llm.corpus import iter_text_slices
from runrate.llm.words import Words
from tests.llm.corpora import split_words

TEXTS = st.lists(st.text("ab\x00é \n\x0b ", max_size=60), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [split_words(text) for text in texts]
    flat_words = [word for row in expected for word in row]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == flat_words
    assert words.counts.tolist() == [len(row) for row in expected]
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    variants = [
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    ] + ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    assert len(set(Words(pa.array(variants)).hashes)) == len(variants)


def test_windows_do_not_cross_text_boundaries():
    assert Words(pa.array(["a b c", "", "d", "e f"])).window_starts(2).tolist() == [
        0,
        1,
        4,
    ]


def test_slices_are_bounded_and_preserve_whole_rows():
    texts = ["x" * size for size in (0, 4, 4, 4, 50, 1, 0, 9, 9)]
    batch = pa.record_batch({"text": texts})
    slices = [
        part["text"].to_pylist() for part in iter_text_slices([batch[:0], batch], 10)
    ]
    assert sum(slices, []) == texts
    assert all(part and len("".join(part[:-1])) < 10 for part in slices)


def test_ragged_rows_round_trip_through_sliced_binary_array():
    values, offsets = from_binary_array(
        to_binary_array(np.arange(6), np.array([0, 2, 2, 6]))[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])
