"""Detects license text by diagonal voting (as in FASTA; Pearson and Lipman, 1988), using only built-in functions.

Every word n-gram of a text is hashed and joined to the template n-grams. A hit at word i of the text and word j of
a template votes for diagonal i - j, the position where that template would start. An insertion or deletion shifts
later votes to a neighbouring diagonal, so neighbours are merged into bands. The span of each band with enough votes
is then verified against the template by edit distance. Only hits are shuffled.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from runrate.llm.corpus import select_texts
from runrate.llm.license_templates import TEMPLATES, Template
from runrate.operators.joins import apply_join_hint
from runrate.storage.workspace import materialise

# Translation table that lowercases ASCII letters, keeps digits and maps all other ASCII characters to spaces.
_ASCII_NORMALIZATION = {
    code: chr(code).lower() if chr(code).isalnum() else " " for code in range(128)
}
_ROW_KEYS = ["doc_id", "text_hash"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 4,
    min_vote_fraction: float = 0.3,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, `n_words` and all license `matches` for each row, with matches ordered by position.

    ASCII letters are lowercased, and words are split on non-alphanumeric ASCII characters. Each match has
    `first_word`, `n_words`, the `template` index, `label` and `similarity` (1 - edit distance / longer length).
    Exact templates match wherever their words appear consecutively. For fuzzy templates, diagonals within
    `max_shift` of the best one are merged, at least `min_vote_fraction` of the n-grams must match, and the span
    must reach `min_similarity`.

    Null and empty texts have no words and no matches. Duplicate rows and different texts sharing an id are scanned
    independently. Rows with a null id and extra columns are dropped.
    """
    word_lists = [
        [*filter(None, template.text.translate(_ASCII_NORMALIZATION).split(" "))]
        for template in templates
    ]
    if not word_lists or not all(word_lists):
        raise ValueError("there must be a template, and each must have a word")
    lengths = sorted({min(ngram_size, len(words)) for words in word_lists})
    records = [
        {"label": template.label, "exact": template.exact, "words": words}
        for template, words in zip(templates, word_lists)
    ]
    templates_col = from_json(
        lit(json.dumps(records)),
        "array<struct<label string, exact boolean, words array<string>>>",
    )

    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    ngrams = apply_join_hint(
        _build_template_ngrams(docs.sparkSession, templates_col, ngram_size, lengths),
        sum(map(len, word_lists)),
    )
    spans = _find_candidate_spans(
        _match_ngrams(texts, ngrams, lengths), max_shift, min_vote_fraction
    )
    candidate = struct("first_word", "end_word", "template")
    spans = materialise(
        spans.groupBy(*_ROW_KEYS).agg(
            array_sort(collect_list(candidate)).alias("spans")
        )
    )
    n_spans = spans.agg(F.sum(size("spans"))).first()[0]

    words = _split_words(when(col("spans").isNotNull(), col("text")))
    matches = _evaluate_once(
        words,
        lambda words: _verify_spans(
            coalesce("spans", array()), words, templates_col, min_similarity
        ),
    )
    return texts.join(apply_join_hint(spans, n_spans), _ROW_KEYS, "left").select(
        "doc_id",
        size(_split_words(col("text"))).cast("long").alias("n_words"),
        matches.alias("matches"),
    )


def _split_words(text: Column) -> Column:
    """Normalize the text and split it into words. Splitting on one literal character is much cheaper than a regex."""
    normalized = translate(
        text,
        "".join(map(chr, _ASCII_NORMALIZATION)),
        "".join(_ASCII_NORMALIZATION.values()),
    )
    return array_remove(split(normalized, " "), "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`. Spark would otherwise recompute it per inner-loop element."""
    return transform(array(value), func)[0]


def _ngram_hash(start_col: str, length: int) -> Column:
    return xxhash64(
        *(get("words", col(start_col) + offset) for offset in range(length))
    )


def _variable_length_ngram_hash(start_col: str, lengths: list[int]) -> Column:
    return coalesce(
        *(
            when(col("gram_words") == length, _ngram_hash(start_col, length))
            for length in lengths
        )
    )


def _build_template_ngrams(
    spark: SparkSession, templates_col: Column, ngram_size: int, lengths: list[int]
) -> DataFrame:
    """Return each template's n-gram hashes by `offset`. A template under `ngram_size` words yields one shorter n-gram."""
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(templates_col).alias("template", "known"))
        .selectExpr(
            "template",
            "known.exact",
            "known.words",
            "size(known.words) AS template_words",
        )
        .withColumn("gram_words", least(lit(ngram_size), "template_words"))
        .withColumn("offset", explode(expr("sequence(0, template_words - gram_words)")))
        .withColumns(
            {
                "head": _ngram_hash("offset", lengths[0]),
                "gram": _variable_length_ngram_hash("offset", lengths),
            }
        )
        .drop("words")
    )


def _match_ngrams(
    texts: DataFrame, template_ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    """Join text n-grams to matching template n-grams. Keying on the shortest n-gram's hash covers all lengths at once."""
    hashes = [
        _ngram_hash("position", length).alias(f"gram_{length}") for length in lengths
    ]
    text_ngrams = (
        texts.select(*_ROW_KEYS, _split_words(col("text")).alias("words"))
        .withColumn(
            "position", explode(expr("sequence(0, greatest(size(words) - 1, 0))"))
        )
        .select(*_ROW_KEYS, "position", *hashes)
    )
    full_hash = coalesce(
        *(
            when(col("gram_words") == length, col(f"gram_{length}"))
            for length in lengths
        )
    )
    return text_ngrams.join(
        template_ngrams,
        (col(f"gram_{lengths[0]}") == col("head")) & (full_hash == col("gram")),
    )


def _find_candidate_spans(
    hits: DataFrame, max_shift: int, min_vote_fraction: float
) -> DataFrame:
    """Return `first_word` and `end_word` for each diagonal band with votes from enough distinct n-grams.

    Each band is centred on a local maximum of the vote count, so spurious hits cannot chain together and extend it.
    The span's bounds come from the diagonals of the first and last matching template n-grams, with ties broken by
    distance to the centre.
    """
    group_keys = [*_ROW_KEYS, "template", "exact", "template_words", "gram_words"]
    band_window = (
        Window.partitionBy(*_ROW_KEYS, "template")
        .orderBy("diagonal")
        .rangeBetween(-max_shift, max_shift)
    )
    min_votes = when(col("exact"), 1.0).otherwise(min_vote_fraction) * expr(
        "template_words - gram_words + 1"
    )

    def find_edge_diagonal(sort_expr: str) -> Column:
        return expr(
            f"array_min(transform(band, near -> array({sort_expr}, abs(near.at - diagonal), near.at)))[2]"
        )

    return (
        hits.select(*group_keys, "offset", expr("position - offset AS diagonal"))
        .repartition(*_ROW_KEYS)
        .groupBy(*group_keys, "diagonal")
        .agg(collect_set("offset").alias("votes"))
        .withColumn(
            "band",
            expr("collect_list(struct(diagonal AS at, votes))").over(band_window),
        )
        .withColumn(
            "band",
            expr(
                "filter(band, near -> abs(near.at - diagonal) < if(exact, 1, template_words))"
            ),
        )
        .where(
            "forall(band, near -> array(size(near.votes), -near.at) <= array(size(votes), -diagonal))"
        )
        .where(expr("size(array_distinct(flatten(band.votes)))") >= min_votes)
        .withColumn("first_diagonal", find_edge_diagonal("array_min(near.votes)"))
        .withColumn("last_diagonal", find_edge_diagonal("-array_max(near.votes)"))
        .selectExpr(
            *_ROW_KEYS,
            "template",
            "greatest(first_diagonal, 0) AS first_word",
            "last_diagonal + template_words AS end_word",
        )
        .where("end_word > first_word")
    )


def _verify_spans(
    spans: Column, words: Column, templates_col: Column, min_similarity: float
) -> Column:
    """Score each span against its template by edit distance and keep those that meet the similarity threshold."""

    def score_span(span: Column) -> Column:
        template = templates_col[span.template]
        span_words = F.slice(
            words, span.first_word + 1, span.end_word - span.first_word
        )
        actual = array_join(span_words, " ")
        expected = array_join(template.words, " ")
        return struct(
            span.first_word.cast("long").alias("first_word"),
            size(span_words).cast("long").alias("n_words"),
            span.template.alias("template"),
            template.label.alias("label"),
            (
                1
                - levenshtein(actual, expected)
                / greatest(F.length(actual), F.length(expected))
            ).alias("similarity"),
        )

    def meets_threshold(match: Column) -> Column:
        return match.similarity >= when(
            templates_col[match.template].exact, 1.0
        ).otherwise(min_similarity)

    return F.filter(transform(spans, score_span), meets_threshold)
