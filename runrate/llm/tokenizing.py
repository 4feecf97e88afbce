"""Encode texts with a `tokenizers` vocabulary, caching the token ids of each distinct word.

Most tokenizers never merge across the space before a word or the punctuation after it. A text can then be split at
those boundaries and its token ids assembled from those of its chunks, which repeat so often that this is several
times faster. For the same reason, uncached words can be concatenated and encoded together to avoid per-text overhead.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from runrate.llm.arrays import (
    counts_to_offsets,
    count_flags_per_row,
    from_binary_array,
    to_binary_array,
)

END_ID = 0

# UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXTS = [
    "It's one of the  best, isn't it?\n\n  1 000 of  \tthe é ́ Σ 字 . ",
    " in the end",
    "So, it.\n\nIs it?\nNo: a.b!",
]
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_CACHE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 5_000
_CHUNKS_PER_TEXT = 50
# ASCII chunks that end in a visible character, so counting visible characters identifies each chunk's last token.
_PLAIN_CHUNK_PATTERN = r"\A [[:alnum:]]([!-~\n]*[!-~])?\z"
_VISIBLE_ASCII_PATTERN = re.compile("[!-~]")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer definition, and return a function that tasks call to get their worker's cached encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Produces the token ids of `Tokenizer.encode(text, add_special_tokens=False)`, followed by `END_ID`.

    Falls back to encoding whole texts if chunking changes the token ids of a few probe texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = ~np.isin(
            np.arange(256),
            _WHITESPACE_LEAD_BYTES + [token[0] for token in added_tokens],
        )
        self._closing_marks = set(b".,;:!?").difference(*added_tokens)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self._tokenizer.get_vocab()
        self._visible = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._visible[[*vocabulary.values()]] = [
            len(_VISIBLE_ASCII_PATTERN.findall(t.removesuffix(suffix)))
            for t in vocabulary
        ]
        self._forget()
        expected_ids = [
            token
            for ids in self._tokenize(pa.array(_PROBE_TEXTS)).to_pylist()
            for token in (*ids, END_ID)
        ]
        if self.encode(pa.array(_PROBE_TEXTS))[0].tolist() != expected_ids:
            self._starts_word[:] = False
            self._closing_marks.clear()
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, and the offsets that delimit each text."""
        data, text_offsets = from_binary_array(texts, np.uint8)
        is_space = (data == ord(" ")) | (data == ord("\n"))
        # Ignore each text's last byte: the byte after it belongs to the next text and must not affect the split.
        is_space[text_offsets[text_offsets > 0] - 1] = False
        space_positions = np.flatnonzero(is_space)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions[self._starts_word[data[space_positions + 1]]]] = (
            True
        )
        for punctuation in self._closing_marks:
            preceding_positions = np.flatnonzero(data[1:] == punctuation)
            is_boundary[
                preceding_positions[_IS_LETTER[data[preceding_positions]]] + 1
            ] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        # Growing the cache frees its previous copy, whose pages Arrow would otherwise retain for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return np.insert(
            ids.values.to_numpy(), id_offsets[1:], END_ID
        ), id_offsets + np.arange(len(id_offsets))

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, tokenizing and caching any that are not yet cached."""
        if self._chunks.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            chunks.take(misses), _PLAIN_CHUNK_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self._starts_word.any()
        new_indices = np.concatenate((misses[is_plain], misses[~is_plain]))
        cache_indices[new_indices] = len(self._chunks) + np.arange(len(new_indices))
        encoded_batches = [
            tokenize(chunks.take(indices[start : start + _CHUNKS_PER_CALL]))
            for tokenize, indices in (
                (self._tokenize_joined, misses[is_plain]),
                (self._tokenize, misses[~is_plain]),
            )
            for start in range(0, len(indices), _CHUNKS_PER_CALL)
        ]
        self._chunks = pa.concat_arrays([self._chunks, chunks.take(new_indices)])
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])
        return self._ids.take(cache_indices)

    def _tokenize_joined(self, chunks: pa.Array) -> pa.Array:
        """Tokenize plain chunks as concatenated text, or individually if the tokens do not align with the chunks."""
        data, offsets = from_binary_array(chunks, np.uint8)
        texts = to_binary_array(
            data, np.append(offsets[:-1:_CHUNKS_PER_TEXT], offsets[-1])
        ).view(pa.string())
        ids = self._tokenize(texts).flatten()
        token_char_offsets = counts_to_offsets(self._visible[ids.to_numpy()])
        chunk_char_offsets = counts_to_offsets(
            count_flags_per_row(data > ord(" "), offsets)
        )
        id_offsets = np.searchsorted(token_char_offsets, chunk_char_offsets)
        if (
            id_offsets[-1] != len(ids)
            or (token_char_offsets[id_offsets] != chunk_char_offsets).any()
        ):
            return self._tokenize(chunks)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )
