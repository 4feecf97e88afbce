import shutil
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from runrate.llm.queries import PACKING_VOCABULARY
from runrate.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    labels,
    empty_corpus,
    generate_text,
    rows_of,
)
from tests.stopping import Stopped

BOILERPLATE = generate_text(9001, 60)
QUESTION = generate_text(9002, 30)
CLEAN_DOCS = {n: generate_text(n, 100 + n) for n in range(60)}
PLANTED_DOCS = {
    100: generate_text(100, 300).upper().replace(" ", "!! "),
    101: "too short",
    102: None,
    110: CLEAN_DOCS[5],
    111: CLEAN_DOCS[6].replace("k", "K", 1).replace(" ", "  "),
    120: f"{generate_text(120, 300)}\n{BOILERPLATE}",
    121: f"{generate_text(121, 300)}\n{BOILERPLATE}\nthe end",
    122: BOILERPLATE,
    130: f"{generate_text(130, 100)} {QUESTION}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_corpus(
        spark, [*(CLEAN_DOCS | PLANTED_DOCS).items(), (7, CLEAN_DOCS[7])]
    )
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels(spark, [(n, 1) for n in range(40)]).toDF("doc_id", "quality").write.parquet(
        str(data_dir / "labels.parquet")
    )
    pd.DataFrame({"item_id": [1], "text": [QUESTION]}).to_parquet(
        data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def unpack_sequences(sequences_df):
    """Return the token ids of each packed chunk, grouped by (doc_id, start offset in the document)."""
    chunks = defaultdict(list)
    for row in sequences_df.collect():
        token_ids = np.frombuffer(row.ids, row.id_type)
        assert len(token_ids) == row.n_tokens <= 2048
        for doc_id, start, chunk in zip(
            row.doc_ids, row.starts, np.split(token_ids, row.offsets[1:]), strict=True
        ):
            chunks[doc_id, start].append(chunk.tolist())
    return chunks


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))
    chunks = defaultdict(list)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 2048):
            chunks[doc_id, start].append(token_ids[start : start + 2048])
    return chunks


def stop(*_):
    raise Stopped("stopped by the test")


def test_pipeline_resumes_after_crash_and_each_stage_drops_expected_docs(
    spark, folder, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, stop) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, folder, tmp_path)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(
            spark, shutil.copytree(folder, tmp_path / "other"), tmp_path
        )
    packed_df = corpus_pipeline.run(spark, folder, tmp_path)

    source_df, expected = (
        spark.read.parquet(f"{folder}/documents.parquet"),
        CLEAN_DOCS | PLANTED_DOCS,
    )
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [(100, 101, 102), (110, 111), (122,), (130,)]
    ):
        stage_df = spark.read.parquet(str(tmp_path / name))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert {
            row.doc_id for row in stage_df.collect()
        } == expected.keys() and stage_df.dtypes == source_df.dtypes
    expected[121] = f"{generate_text(121, 300)}\nthe end"
    assert rows_of(stage_df, "doc_id", "text", "n_chars", "row") == [
        (n, text, len(text), "extra") for n, text in expected.items()
    ]
    assert unpack_sequences(packed_df) == expected_pieces(expected.items())


def test_packing_round_trips_edge_case_duplicate_and_long_docs(spark, folder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (11, EDGE_CASE_TEXTS[11]),
        (12, generate_text(12, 300_000)),
    ]
    assert unpack_sequences(
        corpus_pipeline.pack(spark, make_corpus(spark, rows), folder)
    ) == expected_pieces(rows)


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.drop_low_quality, [11, 11]),
        (corpus_pipeline.drop_near_duplicates, [0, *range(3, 12)]),
        (corpus_pipeline.cut_repeated_passages, [*range(12), 11]),
        (corpus_pipeline.drop_contaminated, [*range(12), 11]),
    ],
)
def test_stage_retains_expected_edge_case_rows(spark, folder, stage, survivors):
    docs_df = make_corpus(
        spark, [*enumerate(EDGE_CASE_TEXTS), (11, EDGE_CASE_TEXTS[11])]
    )
    result_df = stage(spark, docs_df, folder)
    assert (
        result_df.columns == docs_df.columns
        and sorted(row.doc_id for row in result_df.collect()) == survivors
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_stage_output_round_trips_through_parquet(
    spark, folder, tmp_path, name, stage
):
    stage(spark, empty_corpus(spark), folder).write.parquet(str(tmp_path / name))
    assert spark.read.parquet(str(tmp_path / name)).isEmpty()
