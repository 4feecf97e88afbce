from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from runrate.llm import tokenizing
from runrate.llm.perfect_hash import find_pilots, pilot_index, slot_index
from runrate.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from runrate.llm.token_store import TokenStore, write_token_store
from runrate.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    generate_text,
    rows_of,
)

FRAGMENTS = [*" \n\t  ́aZ7.é字🙂Σ<", " ", " ", "'s", ",", "?", "the", "<|endoftext|>"]


@pytest.mark.parametrize("vocabulary", [STORE_VOCABULARY, PACKING_VOCABULARY])
def test_cached_chunk_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    tokenizer_json = Path(resolve_tokenizer_path(vocabulary)).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("vocabulary", [STORE_VOCABULARY, PACKING_VOCABULARY])
def test_token_ids_are_independent_of_next_text(vocabulary):
    tokenizer_json = Path(resolve_tokenizer_path(vocabulary)).read_text(
        encoding="utf-8"
    )
    suffixes = [
        "".join(spaces)
        for count in range(4)
        for spaces in product(" \n\t\r\xa0", repeat=count)
    ]
    next_texts = [
        "Word",
        " word",
        "\nword",
        ".",
        "'s",
        "7",
        "é",
        "字",
        "<|endoftext|>",
        " ",
        "",
    ]
    cases = product(["Hello world.", "Hello", ""], suffixes, next_texts)
    texts = [
        text
        for prefix, suffix, next_text in cases
        for text in (prefix + suffix, next_text)
    ]
    ids, offsets = Encoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*encoding.ids, 0] for encoding in expected
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50_000])
@pytest.mark.parametrize("stride", [1, -(2**40)])
def test_hash_is_perfect_and_minimal(size, stride):
    keys = np.arange(size) * stride
    slots = slot_index(keys, find_pilots(keys)[pilot_index(keys, size)], size)
    assert sorted(slots.tolist()) == list(range(size))


def test_documents_are_stored_in_order_and_retrievable_by_key(spark, tmp_path):
    texts = (
        dict(enumerate(EDGE_CASE_TEXTS, -3))
        | {n * 2**33: generate_text(n, n) for n in range(1, 60)}
        | {-(2**63): "least"}
    )
    rows = [
        *texts.items(),
        (0, texts[0]),
        (1, "another text under the same id, sorting later"),
    ]
    tokenizer_path = resolve_tokenizer_path(STORE_VOCABULARY)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    store_dir = tmp_path / "a store"
    ids = {
        key: tokenizer.encode(texts[key] or "", add_special_tokens=False).ids + [0]
        for key in sorted(texts)
    }

    write_token_store(
        make_corpus(spark, rows), store_dir, tokenizer_path, shards=4, keys_per_part=20
    )
    payload = b"".join(path.read_bytes() for path in sorted(store_dir.glob("*.ids")))
    assert np.frombuffer(payload, "<u2").tolist() == sum(ids.values(), [])
    assert len(list(store_dir.glob("*.ids"))) == len(list(store_dir.glob("*.mph"))) == 4

    store = TokenStore.open(str(store_dir))
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (key, start, len(row), np.array(row, "<u4").tobytes())
        for (key, row), start in zip(ids.items(), starts)
    ]
    assert rows_of(store.fetch(store.keys(spark))) == expected
    keys_df = spark.createDataFrame(
        [(2,), (2,), (5,), (2**33,), (99,), (None,)], "doc_id long"
    )
    assert rows_of(store.fetch(keys_df)) == [
        row for row in expected if row[0] in (2, 5, 2**33)
    ]
    assert {key: store.get(key).tolist() for key in ids} == ids
    assert all(store.get(key) is None for key in range(100, 300))
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus(spark, rows), store_dir, tokenizer_path)


def test_round_trips_large_token_ids_and_multiword_tokens(spark, tmp_path):
    Tokenizer(WordLevel({"?": 1, "two words": 70_000}, unk_token="?")).save(
        str(tmp_path / "vocabulary.json")
    )
    store = write_token_store(
        make_corpus(spark, [(1, "two words")]),
        tmp_path / "store",
        str(tmp_path / "vocabulary.json"),
    )
    assert store.get(1).tolist() == [70_000, 0]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        empty_corpus(spark), tmp_path, resolve_tokenizer_path(STORE_VOCABULARY)
    )
    assert store.fetch(store.keys(spark)).isEmpty() and store.get(0) is None


@pytest.mark.parametrize("vocabulary", [STORE_VOCABULARY, PACKING_VOCABULARY])
def test_encoding_concatenated_words_preserves_per_word_ids(vocabulary):
    # Generate enough random words to require multiple tokenizer calls.
    chars = np.random.default_rng(3).choice([*"etaoinshrTA19'.,<|/>\n    "], (40, 2000))
    texts = ["".join(row) for row in chars]
    texts += [" ".join(reversed(text.split(" "))) for text in texts]
    tokenizer_json = Path(resolve_tokenizer_path(vocabulary)).read_text(
        encoding="utf-8"
    )
    ids, offsets = Encoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*encoding.ids, 0] for encoding in expected
    ]
