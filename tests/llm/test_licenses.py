import re
from random import Random

import duckdb
import pyarrow as pa
import pytest

from runrate.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES, Template
from runrate.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    empty_corpus,
    generate_text,
    rows_of,
)


def normalize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_finds_all_occurrences_of_exact_phrases(spark):
    templates = [
        *BASE_PHRASES,
        Template("long", "by cc by cc by"),
        Template("single", "k"),
    ]
    rng = Random(0)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license",
        "all_rights",
        "reserved.",
        "é",
        "K",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by écc by cc byé",
        "cc by " * 3000,
        f"{generate_text(1, 20_000)} all rights reserved",
    ]
    rows = [*enumerate(texts), (5, texts[5]), (6, "cc by under a repeated id")]
    expected = []
    for doc_id, text in rows:
        words = normalize_words(text)
        matches = [
            (start, len(phrase), index, templates[index].label, 1.0)
            for index, phrase in enumerate(
                normalize_words(template.text) for template in templates
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        expected.append((doc_id, len(words), sorted(matches)))
    assert rows_of(scan_licenses(make_corpus(spark, rows), templates)) == sorted(
        expected
    )


def test_notice_matching_tolerates_insertions_and_deletions_but_rejects_fragments(
    spark,
):
    notice = next(
        normalize_words(template.text)
        for template in LICENSE_NOTICES
        if template.label == "mit"
    )
    edited = [
        *notice[:6],
        "and",
        *notice[6:12],
        "who",
        "is",
        *notice[12:18],
        *notice[19:24],
        "any",
        *notice[25:],
    ]
    texts = [
        f"{generate_text(1, 50)} {' '.join(edited)} {generate_text(2, 50)}",
        " ".join(notice * 2),
        f"{' '.join(notice[:14])} {generate_text(3, 50)}",
        " ".join(
            word for start in range(27, -1, -3) for word in notice[start : start + 3]
        ),
    ]
    matches_per_doc = [
        row[2] for row in rows_of(scan_licenses(make_corpus(spark, enumerate(texts))))
    ]
    assert [
        [(match.first_word, match.n_words, match.label) for match in matches]
        for matches in matches_per_doc
    ] == [
        [(50, len(edited), "mit")],
        [(0, len(notice), "mit"), (len(notice), len(notice), "mit")],
        [],
        [],
    ]
    assert 0.75 < matches_per_doc[0][0].similarity < 1


def test_labels_license_names_spdx_tags_and_notices_after_partial_matches(spark):
    notice = next(
        template.text for template in LICENSE_NOTICES if template.label == "mit"
    )
    label_by_text = {
        "Permission is hereby " * 4 + notice + " without restriction" * 9: "mit",
        "Creative Commons Attribution 4.0 International License": "cc-by",
        "BSD 3-Clause License": "bsd-3-clause",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
    }
    actual = rows_of(
        scan_licenses(make_corpus(spark, enumerate(label_by_text))),
        "doc_id",
        "matches.label",
        "matches.similarity",
    )
    assert actual == [
        (n, [label], [1]) for n, label in enumerate(label_by_text.values())
    ]


def test_edited_notice_recall_is_at_least_90_percent_against_brute_force_alignment(
    spark, record_property
):
    rng, texts, spans = Random(0), [], []
    for doc_id in range(160):
        template_words = normalize_words(LICENSE_NOTICES[doc_id % 8].text)
        words = template_words.copy()
        for _ in range(1 + doc_id // 20):
            position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            words[position : position + n_deleted] = ["zebra"] * n_inserted
        words = ["before"] * 3 + words + ["after"] * 3
        texts.append(" ".join(words))
        ends = range(len(words) - 10, len(words) + 1)
        spans += [
            (doc_id, " ".join(words[start:end]), " ".join(template_words))
            for start in range(11)
            for end in ends
        ]
    alignments = duckdb.from_arrow(
        pa.table([*map(list, zip(*spans))], ["doc_id", "seen", "wanted"])
    )
    accepted = alignments.filter(
        "levenshtein(seen, wanted) <= 0.25 * greatest(len(seen), len(wanted))"
    )
    expected = set(accepted.project("doc_id, doc_id % 8").fetchall())
    scanned_df = scan_licenses(make_corpus(spark, enumerate(texts)), LICENSE_NOTICES)
    actual = set(
        rows_of(
            scanned_df.selectExpr("doc_id", "explode(matches.template) AS template")
        )
    )
    record_property("recall", f"{len(actual)} of {len(expected)}")
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 100


def test_each_notice_matches_only_its_own_template(spark):
    scanned_df = scan_licenses(
        make_corpus(spark, enumerate(template.text for template in LICENSE_NOTICES)),
        LICENSE_NOTICES,
    )
    assert rows_of(scanned_df, "doc_id", "matches.template") == [
        (n, [n]) for n in range(len(LICENSE_NOTICES))
    ]


def test_empty_input_gives_no_matches_and_empty_template_raises(spark):
    assert scan_licenses(empty_corpus(spark)).isEmpty()
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(empty_corpus(spark), [Template("none", "...")])
