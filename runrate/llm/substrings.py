"""Removes passages that an earlier document already holds, found through difference-cover anchors.

A difference cover modulo v is a set of residues in which every difference modulo v occurs (Burkhardt and
Kärkkäinen, CPM 2003). Wherever two copies of a window start, fewer than v words further on both stand on a cover
position. Hashing `window - v + 1` words at the cover positions alone therefore finds an anchor inside every repeat.

1. Anchors that several documents hold are found.
2. Each is extended to the windows around it, and of equal windows all but the earliest document's are marked.
3. The marked windows are cut.

Occurrences are never paired: a hash is only held against the smallest `doc_id` that has it. Each slice of texts
settles its own repeats and forwards one occurrence per hash, so a passage in every document makes no hot key.
Texts are shuffled once; hashes travel packed, one row per slice and destination.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, count
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, struct
from pyspark.sql.types import StructType

from runrate.llm.arrays import (
    counts_to_offsets,
    count_flags_per_row,
    from_binary_array,
    mix64,
    run_offsets,
    to_binary_array,
    to_struct_lists,
)
from runrate.llm.corpus import (
    Columns,
    arrow_schema,
    column,
    iter_text_slices,
    select_texts,
)
from runrate.llm.skew import shuffle_partitions
from runrate.llm.words import Words

_HASH_BATCH_SCHEMA = "bucket long, marked boolean, hashes binary, doc_ids binary"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<first_word: long, n_words: long>>"
_SLICE_BYTES = 2 << 20
_MIN_GROUP_BYTES = 1 << 18
_SETTLE_EVERY = 1 << 20


def difference_cover(period: int) -> tuple[int, ...]:
    """A smallest set of residues whose differences give every residue, by search; meant for periods up to 40."""
    covers = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in covers
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7, group_bytes: int = 8 << 20
) -> DataFrame:
    """Cut every word covered by `window` consecutive words that also stand in a document with a smaller id.

    Words end at ASCII white space and are compared unchanged; windows are judged on the input. Each row gives
    `doc_id`, the remaining `text`, `n_words` before the cut, `n_removed`, the `removed` runs of words, and
    `others`, a struct of all its columns but the text. A word goes with the white space after it; all other bytes
    stay. Repeats within a document stay, as do those among rows with the same id, each of which is returned.
    A null text comes back empty, and rows without an id are left out.

    `period` and `group_bytes`, the text that one task holds at a time, change the cost only. Two windows count as
    equal if a 64-bit hash and an independently chosen bucket agree. Buckets keep their size as the corpus grows,
    so the chance of a false match stays near 1e-13 per window.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window length")
    others = struct(*(column(name) for name in docs.columns if name != "text")).alias(
        "others"
    )
    rows = select_texts(docs, others)
    buckets = _choose_bucket_count(rows, group_bytes)
    search = _RepeatSearch(
        window,
        period,
        difference_cover(period),
        anchors=_HashMatcher(np.uint32, buckets, mark_earliest=True),
        windows=_HashMatcher(np.uint64, buckets, mark_earliest=False),
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(rows.schema["others"])
    result = arrow_schema(schema)

    def with_marks(parcels: DataFrame, matcher: _HashMatcher) -> GroupedData:
        def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return matcher.settle_bucket(batches)

        marks = parcels.groupBy("bucket").applyInArrow(settle, _HASH_BATCH_SCHEMA)
        groups = rows.withColumn("bucket", pmod("doc_id", lit(buckets)))
        return groups.groupBy("bucket").cogroup(marks.groupBy("bucket"))

    def extend(group: pa.Table, parcels: pa.Table) -> pa.Table:
        marks = search.anchors.received(parcels)
        return pa.Table.from_batches(
            search.extend(batch, marks) for batch in _iter_slices(group)
        )

    def cut(group: pa.Table, parcels: pa.Table) -> pa.Table:
        marks = search.windows.received(parcels)
        parts = (
            pa.RecordBatch.from_pydict(search.cut(batch, marks), schema=result)
            for batch in _iter_slices(group)
        )
        return pa.Table.from_batches(parts, result)

    anchors = rows.drop("others").mapInArrow(search.send_anchors, _HASH_BATCH_SCHEMA)
    windows = with_marks(anchors, search.anchors).applyInArrow(
        extend, _HASH_BATCH_SCHEMA
    )
    return with_marks(windows, search.windows).applyInArrow(cut, schema)


def _choose_bucket_count(rows: DataFrame, group_bytes: int) -> int:
    """Enough buckets to bound each and to occupy the cluster; a prime, so that ids in strides spread evenly."""
    total = rows.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    least = max(
        2,
        total // group_bytes,
        min(2 * shuffle_partitions(rows), total // _MIN_GROUP_BYTES),
    )
    return next(
        n for n in count(least) if all(n % factor for factor in range(2, isqrt(n) + 1))
    )


def _iter_slices(group: pa.Table) -> Iterator[pa.RecordBatch]:
    return iter_text_slices(group.to_batches(), _SLICE_BYTES)


@dataclass(frozen=True)
class _HashMatcher:
    """Tells each document which of its hashes an earlier one holds, or with `mark_earliest` any other one.

    A parcel that is not `marked` goes to the bucket of its hashes; a marked one goes to that of its documents.
    """

    width: type
    buckets: int
    mark_earliest: bool

    def send(
        self, hashes: np.ndarray, routes: np.ndarray, doc_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Mark what one slice can decide alone, and forward the earliest holder of each hash."""
        earliest, marked = self._settle(hashes, doc_ids)
        forwarded = self._parcels(
            routes[earliest] >> 32, False, hashes[earliest], doc_ids[earliest]
        )
        return pa.concat_batches(
            [forwarded, self._marks(hashes[marked], doc_ids[marked])]
        )

    def settle_bucket(
        self, parcels: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Turn the parcels of one bucket into marks, holding little more than one occurrence per hash."""
        hashes = np.zeros(0, self.width)
        doc_ids = np.zeros(0, np.int64)
        for table in _coalesce_batches(parcels, _SETTLE_EVERY * 8):
            passing = table["marked"].to_numpy()
            yield from table.filter(passing).to_batches()
            more_hashes, more_ids = self._unpack(table.filter(~passing))
            hashes = np.concatenate((hashes, more_hashes))
            doc_ids = np.concatenate((doc_ids, more_ids))
            earliest, marked = self._settle(hashes, doc_ids)
            yield self._marks(hashes[marked], doc_ids[marked])
            hashes = hashes[earliest]
            doc_ids = doc_ids[earliest]

    def received(self, parcels: pa.Table) -> pd.Index:
        """The marks for a group of documents, as a hash table."""
        return pd.Index(pd.unique(self._mark_keys(*self._unpack(parcels))))

    def is_marked(
        self, marks: pd.Index, hashes: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Which of these occurrences are among the marks."""
        return marks.get_indexer(self._mark_keys(hashes, doc_ids)) >= 0

    def _settle(
        self, hashes: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The index of one earliest occurrence of each hash, and the indexes of the occurrences to mark."""
        order = np.argsort(hashes)
        bounds = run_offsets(hashes[order])
        ids = doc_ids[order]
        later = ids > np.repeat(np.minimum.reduceat(ids, bounds[:-1]), np.diff(bounds))
        firsts = order[~later]
        earliest = firsts[run_offsets(hashes[firsts])[:-1]]
        if not self.mark_earliest:
            return earliest, order[later]
        return earliest, np.concatenate(
            (order[later], earliest[np.logical_or.reduceat(later, bounds[:-1])])
        )

    def _marks(self, hashes: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        return self._parcels(doc_ids, True, hashes, doc_ids)

    def _parcels(
        self, routes: np.ndarray, marked: bool, hashes: np.ndarray, doc_ids: np.ndarray
    ) -> pa.RecordBatch:
        buckets = (routes % self.buckets).astype(np.int64)
        # Equal ids end up side by side, where the shuffle's compression removes them.
        order = np.argsort(buckets << 32 | doc_ids & 0xFFFFFFFF)
        bounds = run_offsets(buckets[order])
        return pa.record_batch(
            {
                "bucket": buckets[order[bounds[:-1]]],
                "marked": np.full(len(bounds) - 1, marked),
                "hashes": to_binary_array(hashes[order].astype(self.width), bounds),
                "doc_ids": to_binary_array(doc_ids[order], bounds),
            }
        )

    def _unpack(self, parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            from_binary_array(parcels["hashes"], self.width)[0],
            from_binary_array(parcels["doc_ids"], np.int64)[0],
        )

    def _mark_keys(self, hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return hashes.astype(self.width) + mix64(doc_ids)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """The batches, gathered into tables of at least `size` bytes but for the last."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield pa.Table.from_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held)


@dataclass(frozen=True)
class _RepeatSearch:
    """The three passes over a slice of texts. Anchors get short hashes, as a false match only adds an extension."""

    window: int
    period: int
    cover: tuple[int, ...]
    anchors: _HashMatcher
    windows: _HashMatcher

    def send_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """The parcels of all anchors."""
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            words, owners = _split_words_with_doc_ids(batch)
            starts, hashes = self._anchors(words)
            yield self.anchors.send(hashes, hashes, owners[starts])

    def extend(self, batch: pa.RecordBatch, marks: pd.Index) -> pa.RecordBatch:
        """The parcels of the windows that contain a shared anchor."""
        words, owners = _split_words_with_doc_ids(batch)
        starts, hashes = self._anchors(words)
        shared = starts[self.anchors.is_marked(marks, hashes, owners[starts])]
        in_reach = np.zeros(len(words), bool)
        for back in range(self.period):
            in_reach[np.maximum(shared - back, 0)] = True
        starts = words.window_starts(self.window)
        starts = starts[in_reach[starts]]
        hashes, routes = (
            words.gram_hashes(starts, range(self.window), seed) for seed in (0, 1)
        )
        return self.windows.send(hashes, routes, owners[starts])

    def cut(self, batch: pa.RecordBatch, marks: pd.Index) -> Columns:
        """The result rows, without the words of the marked windows."""
        words, owners = _split_words_with_doc_ids(batch)
        starts = words.window_starts(self.window)
        repeated = self.windows.is_marked(
            marks, words.gram_hashes(starts, range(self.window)), owners[starts]
        )
        gone = words.covered(starts[repeated], self.window)
        continues = gone & np.roll(gone, 1) & (words.place > 0)
        firsts = np.flatnonzero(gone & ~continues)
        lasts = np.flatnonzero(gone & ~np.roll(continues, -1))
        runs = np.searchsorted(firsts, words.bounds)
        return {
            "doc_id": batch["doc_id"],
            "text": _remove_word_spans(words, firsts, lasts),
            "n_words": words.counts,
            "n_removed": count_flags_per_row(gone, words.bounds),
            "removed": to_struct_lists(
                runs, first_word=words.place[firsts], n_words=lasts - firsts + 1
            ),
            "others": batch["others"],
        }

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        length = self.window - self.period + 1
        starts = words.window_starts(length)
        starts = starts[
            np.isin(np.arange(self.period), self.cover)[
                words.place[starts] % self.period
            ]
        ]
        return starts, words.gram_hashes(starts, range(length))


def _split_words_with_doc_ids(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    words = Words(batch["text"])
    return words, np.repeat(batch["doc_id"].to_numpy(), words.counts)


def _remove_word_spans(words: Words, firsts: np.ndarray, lasts: np.ndarray) -> pa.Array:
    """The texts without these runs of words and the white space after each."""
    text_ends = words.text_bounds[1:] - 1
    texts = words.text[firsts]
    cut_from = words.starts[firsts]
    cut_to = np.minimum(
        np.append(words.starts, len(words.data))[lasts + 1], text_ends[texts]
    )
    stretches = np.diff(
        np.column_stack((cut_from, cut_to)).ravel(), prepend=0, append=len(words.data)
    )
    stays = np.repeat(np.arange(len(stretches)) % 2 == 0, stretches)
    stays[text_ends] = False
    sizes = np.diff(words.text_bounds) - 1
    np.subtract.at(sizes, texts, cut_to - cut_from)
    return to_binary_array(words.data[stays], counts_to_offsets(sizes)).view(
        pa.string()
    )
