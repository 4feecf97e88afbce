import pytest

from runrate.llm.labelled import sample_labelled_docs
from tests.llm.corpora import make_corpus, labels, rows_of

EXAMPLES = [(n, f"text {n:05d}") for n in range(1, 41)]


def test_deduplicates_texts_per_label_and_keeps_distinct_texts_for_duplicate_ids(spark):
    duplicates = [(n, "copied") for n in range(100, 400)]
    docs_df = make_corpus(
        spark,
        [
            *duplicates,
            (1, "one"),
            (1, "one"),
            (1, "other"),
            (2, None),
            (3, "unlabelled"),
            (4, "odd label"),
        ],
    )
    labels_df = labels(
        spark,
        [*((n, n % 2) for n, _ in duplicates), (1, 0), (1, 1), (2, 0), (4, 7), (5, 1)],
    )
    sample_df = sample_labelled_docs(
        docs_df, labels_df, max_examples=1000, max_bytes=1000
    )
    assert rows_of(sample_df, "text", "label") == [
        ("", 0),
        ("copied", 0),
        ("copied", 1),
        ("one", 1),
        ("other", 1),
    ]


@pytest.mark.parametrize(
    ("max_examples", "max_bytes", "taken"), [(7, 1000, 7), (100, 129, 12), (100, 9, 0)]
)
def test_samples_in_hash_order_up_to_example_or_byte_limit(
    spark, max_examples, max_bytes, taken
):
    docs_df = make_corpus(spark, EXAMPLES)
    labels_df = labels(spark, [(n, n % 2) for n, _ in EXAMPLES])
    sorted_rows = rows_of(
        docs_df.where("doc_id IS NOT NULL").selectExpr(
            "xxhash64(doc_id) AS draw", "text"
        )
    )
    assert (
        rows_of(
            sample_labelled_docs(docs_df, labels_df, max_examples, max_bytes),
            "draw",
            "text",
        )
        == sorted_rows[:taken]
    )
