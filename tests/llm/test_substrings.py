from random import Random

import pytest

from runrate.llm import substrings
from runrate.llm.substrings import difference_cover, remove_repeated_passages
from tests.comparing import explain_plan
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    generate_text,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    def windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: -row[0]):
        min_doc_ids |= {passage: doc_id for _, passage in windows(split_words(text))}
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            start + n
            for start, passage in windows(words)
            if min_doc_ids[passage] < doc_id
            for n in range(window)
        }
        yield doc_id, [word for n, word in enumerate(words) if n not in removed], len(
            words
        ), len(removed), sorted(removed)


def summarize_removals(deduped_df):
    for row in deduped_df.collect():
        removed = [
            span.first_word + n for span in row.removed for n in range(span.n_words)
        ]
        yield row.doc_id, split_words(row.text), row.n_words, row.n_removed, removed


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (8, 4), (13, 4), (21, 5)]
)
def test_difference_cover_covers_every_offset(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((residue + offset) % period in cover for residue in cover)
        for offset in range(period)
    )


def test_removes_window_length_repeats_at_any_alignment_and_keeps_shorter_ones(spark):
    texts = []
    for case, (offset_a, offset_b, length) in enumerate(
        (a, b, n) for a in range(7) for b in range(7) for n in (12, 13)
    ):
        passage = generate_text(case, length)
        texts += [
            f"{'a ' * offset_a}{passage}{' a' * (case % 3)}",
            f"{'b ' * offset_b}{passage}{' b' * (case % 5)}",
        ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS], -20),
        (500, generate_text(500, 30)),
        (500, generate_text(500, 30)),
    ]
    rows += [(501, generate_text(500, 20)), (501, generate_text(501, 40))]
    assert sorted(
        summarize_removals(remove_repeated_passages(make_corpus(spark, rows)))
    ) == sorted(brute_force_substring_dedup(rows, 13))


@pytest.mark.parametrize(("window", "period"), [(13, 7), (9, 3), (7, 7)])
def test_overlapping_repeats_match_brute_force_with_small_buckets(
    spark, monkeypatch, window, period
):
    monkeypatch.setattr(substrings, "_SETTLE_EVERY", 1)
    session, rng = spark.newSession(), Random(window)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)] + [
        generate_text(0, 20)
    ] * 40
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    deduped_df = remove_repeated_passages(
        make_corpus(session, rows), window, period, group_bytes=2000
    )
    assert sorted(summarize_removals(deduped_df)) == sorted(
        brute_force_substring_dedup(rows, window)
    )


def test_preserves_whitespace_and_extra_columns(spark):
    passage = generate_text(1, 13)
    deduped_df = remove_repeated_passages(
        make_corpus(
            spark, [(1, f"\t{passage}\n"), (2, f" Top  é\n{passage}\n\nEnd\t.\n")]
        )
    )
    first, second = sorted(deduped_df.collect())
    assert (first.text, second.text) == (f"\t{passage}\n", " Top  é\nEnd\t.\n")
    assert second.others.asDict() == {"doc_id": 2} | dict.fromkeys(
        CLASHING_NAMES, "extra"
    )


def test_texts_are_shuffled_only_once(spark, small):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{small}/documents.parquet")
    )
    deduped_df.collect()
    assert "ReusedExchange" in explain_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(empty_corpus(spark)).isEmpty()
