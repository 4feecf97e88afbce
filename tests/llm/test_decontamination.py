from itertools import combinations
from random import Random

import pytest

from runrate.llm import decontamination
from runrate.llm.decontamination import find_contamination, find_matching_windows
from runrate.operators.joins import Lookup
from runrate.storage import materialise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    generate_text,
    rows_of,
)


def make_benchmark(spark, items):
    return (
        spark.createDataFrame(items, "item_id long, text string")
        .coalesce(1)
        .selectExpr("*", "'extra' AS doc_id")
    )


def replace_words(text, positions):
    return " ".join(
        "changed" if position in positions else word
        for position, word in enumerate(text.split())
    )


def test_window_matching_tolerates_at_most_two_substitutions(spark):
    item = generate_text(1, 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs_df = make_corpus(
        spark,
        [
            (n, f"{'x ' * (n % 5)}{replace_words(item, positions)}")
            for n, positions in enumerate(edits)
        ],
    )
    expected = [
        (n, n % 5, n % 5 + 13, len(positions), 7)
        for n, positions in enumerate(edits)
        if len(positions) <= 2
    ]
    assert (
        rows_of(
            find_matching_windows(
                docs_df, make_benchmark(spark, [(8, item), (7, item)])
            )
        )
        == expected
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_window_matches_equal_brute_force(spark, monkeypatch, large_benchmark):
    if large_benchmark:
        monkeypatch.setattr(decontamination, "_MAX_FILTER_POWER", 6)
        monkeypatch.setattr(decontamination, "_MAX_BROADCAST_SEEDS", 0)
    rng = Random(0)
    items, texts = (
        [rng.choices("ab", k=rng.randrange(13, 30)) for _ in range(count)]
        for count in (4, 40)
    )
    expected = []
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 12):
            best_match = min(
                (
                    sum(
                        a != b for a, b in zip(words[start : start + 13], item[offset:])
                    ),
                    item_id,
                )
                for item_id, item in enumerate(items)
                for offset in range(len(item) - 12)
            )
            expected += [(doc_id, start, start + 13, *best_match)] * (
                best_match[0] <= 2
            )
    docs_df = make_corpus(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark(spark, [*enumerate(map(" ".join, items))])
    assert rows_of(find_matching_windows(docs_df, benchmark_df)) == expected != []


def test_merges_leaks_per_document_and_does_not_flag_edge_cases(spark):
    long_item = generate_text(1, 40)
    short_item = generate_text(2, 9)
    benchmark_df = make_benchmark(
        spark,
        [(1, long_item), (None, short_item), (3, "Two words"), (4, None), (5, "")],
    )
    perturbed = replace_words(long_item, [9, 19, 29]).upper().replace(" ", ",\n")
    contaminated = [
        (
            100,
            f"{generate_text(3, 20_000)} {perturbed} between {replace_words(short_item, [4])}",
        ),
        (101, long_item),
        (101, long_item),
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 10), replace_words(short_item, [2, 6])]
        ),
        *contaminated,
    ]
    assert rows_of(find_contamination(make_corpus(spark, rows), benchmark_df)) == [
        *(
            (doc_id, False, 0, [], 0, 0, text == "Two WORDS")
            for doc_id, text in rows[:-3]
        ),
        (100, True, 49, [(20_000, 40, 1), (20_041, 9, None)], 1, 0, 0),
        *[(101, True, 40, [(0, 40, 1)], 1, 0, 0)] * 2,
    ]


def test_detects_short_and_cjk_items_and_counts_very_short_hits_separately(spark):
    # Synthetic questions and answers.
    short_item = "Who wrote the epic poem Paradise Lost?"
    cjk_item = "世界上最长的河流是哪一条，它流经哪些国家？"
    benchmark_df = make_benchmark(
        spark, [(1, short_item), (2, cjk_item), (3, "Yes"), (4, generate_text(4, 40))]
    )
    texts = [
        f"She asked: “{short_item}”",
        cjk_item,
        f"请问{cjk_item.replace('，', ',')}谢谢",
        "Yes, yes!",
        generate_text(4, 20),
        "河流",
    ]
    result_df = find_contamination(make_corpus(spark, enumerate(texts)), benchmark_df)
    assert rows_of(result_df, "doc_id", "leaks", "item_share", "n_short_hits") == [
        (0, [(2, 7, 1)], 1, 0),
        (1, [(0, 19, 2)], 1, 0),
        (2, [(2, 19, 2)], 1, 0),
        (3, [], 0, 2),
        (4, [(0, 20, 4)], 0.5, 0),
        (5, [], 0, 0),
    ]


def test_shared_instruction_is_not_flagged_and_causes_no_join_explosion(
    spark, monkeypatch
):
    def spy_attach_to(*args):
        joined_df = materialise(attach_to(*args))
        join_counts.append(joined_df.count())
        return joined_df

    attach_to = Lookup.attach_to
    join_counts = []
    instruction = generate_text(-1, 16)
    monkeypatch.setattr(Lookup, "attach_to", spy_attach_to)
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_SEEDS", 0)
    items = [
        (n, f"{instruction} {generate_text(n + 2, 3 if n % 2 else 14)}")
        for n in range(2000)
    ]
    texts = [
        items[0][1],
        items[1][1],
        *(f"{instruction} {generate_text(n, 10)}" for n in range(5000, 7000)),
    ]
    result_df = find_contamination(
        make_corpus(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    long_row, short_row, *clean_rows = rows_of(
        result_df, "doc_id", "leaks", "n_shared_words"
    )
    assert (long_row, short_row) == ((0, [(0, 30, 0)], 0), (1, [(0, 19, 1)], 0))
    assert all(
        not leaks and n_shared_words >= 16 for _, leaks, n_shared_words in clean_rows
    )
    assert max(join_counts) < 100 * len(items)


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        make_corpus(spark, [(1, generate_text(1, 20))]), make_benchmark(spark, [])
    )
    assert rows_of(result_df) == [(1, False, 0, [], 0, 0, 0)]
    assert find_contamination(
        empty_corpus(spark), make_benchmark(spark, [(1, generate_text(1, 20))])
    ).isEmpty()
