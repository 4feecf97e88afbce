"""Tests that run the operators with production settings on the sample tables."""

import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from runrate.llm import queries
from runrate.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_tables_equal, connect, explain_plan


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values("doc_id", ignore_index=True)


def encode_documents(data_dir, vocabulary):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    texts = table(data_dir, "documents").sort_values("doc_id").text.tolist()
    return [
        np.array([*encoding.ids, 0], "<u4")
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_stored_token_id_checksums_match_tokenizer_output(spark, small):
    stored = to_sorted_pandas(queries.stored_token_ids(spark, small))
    ids = encode_documents(small, queries.STORE_VOCABULARY)
    assert stored.ids_crc32.tolist() == list(map(zlib.crc32, ids))
    assert (stored.start + stored.n_tokens).tolist() == np.cumsum(
        list(map(len, ids))
    ).tolist()


def test_packing_wastes_under_two_percent(spark, small):
    pieces = to_sorted_pandas(queries.packed_pieces(spark, small)).sort_values(
        ["doc_id", "piece"]
    )
    ids = encode_documents(small, queries.PACKING_VOCABULARY)
    assert pieces.ids_crc32.tolist() == [
        zlib.crc32(row[n : n + 2048]) for row in ids for n in range(0, len(row), 2048)
    ]
    assert pieces.length.sum() > 0.98 * 2048 * pieces.sequence_id.nunique()


def test_repeated_passages_match_reference_sql(spark, medium):
    with connect(medium) as connection:
        connection.register("documents", table(medium, "documents"))
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_tables_equal(queries.repeated_passages(spark, medium), expected)


def test_exact_duplicates_share_a_group_and_fingerprints_are_hexadecimal(spark, small):
    groups = to_sorted_pandas(queries.near_duplicates(spark, small)).merge(
        table(small, "documents")
    )
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (groups.groupby("text").component_id.nunique() == 1).all()
    assert groups.component_id.equals(
        groups.groupby("component_id").doc_id.transform("min")
    )


def test_log_ratio_filter_agrees_with_quality_labels(spark, medium):
    results = to_sorted_pandas(queries.quality_verdicts(spark, medium)).merge(
        table(medium, "labels")
    )
    assert results.kept.equals(~results.base_failed & (results.quality == 1))


def test_documents_containing_benchmark_text_are_flagged_as_contaminated(spark, medium):
    docs = to_sorted_pandas(queries.benchmark_leaks(spark, medium)).merge(
        table(medium, "documents")
    )
    benchmark = table(medium, "benchmark")
    has_leak = docs.text.map(lambda text: any(item in text for item in benchmark.text))
    assert (
        has_leak.any()
        and docs.contaminated[has_leak].all()
        and docs.contaminated[~has_leak].mean() < 0.005
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_are_accurate_on_held_out_documents_without_label_leakage(
    spark, large, tmp_path, job, label
):
    labels = table(large, "labels")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(
        **{label: labels[label].mask(held_out, 1 - labels[label])}
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large}/documents.parquet")
    scores = to_sorted_pandas(job(spark, large))
    pd.testing.assert_frame_equal(to_sorted_pandas(job(spark, str(tmp_path))), scores)

    predictions = scores[scores.held_out].merge(labels)
    assert len(predictions) == held_out.sum()
    assert (predictions.predicted == predictions[label]).groupby(
        predictions[label]
    ).mean().min() > 0.9


def test_shard_and_license_queries_are_correct_without_python_udfs(spark, small):
    shards_df = queries.balanced_shards(spark, small)
    licenses_df = queries.license_findings(spark, small)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian",
        explain_plan(shards_df) + explain_plan(licenses_df),
    )
    docs = (
        table(small, "documents")
        .merge(to_sorted_pandas(shards_df))
        .merge(to_sorted_pandas(licenses_df))
        .sort_values("doc_id")
    )
    assert docs.shard.is_monotonic_increasing and docs.shard.max() == 23
    assert docs.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in docs.text]
    assert docs.n_base.equals(
        docs.text.str.count("CC BY|General Public License|All rights reserved")
    )
    assert docs.labels.str.contains("mit").equals(docs.text.str.contains("MIT License"))
    assert docs.first_word.isna().equals(docs.base_labels == "") and (
        docs.score > 0
    ).equals(docs.labels != "")


def test_unigram_scores_match_reference_sql_and_model_generalizes_to_held_out_documents(
    spark, small
):
    docs = table(small, "documents")
    scores = queries.text_probabilities(spark, small).toArrow()
    held_out = docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    with connect(small) as connection:
        connection.register("documents", docs.assign(held_out=held_out))
        expected = connection.sql(queries.BASE_SCORES_SQL).to_arrow_table()
    assert_tables_equal(scores.select(expected.column_names), expected)
    totals = scores.to_pandas().groupby("held_out").sum()
    assert (10 ** -(totals.score / totals.n_subwords) < 120).all()
