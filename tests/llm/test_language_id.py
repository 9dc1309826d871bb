from collections import Counter
from statistics import mean
from string import ascii_lowercase

import pyarrow as pa
import pytest

from artloom.llm.language_id import identify_languages, train_language_filters
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import DOCS_SCHEMA, SYLLABLES, prose, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples(table):
    rows = [
        (prose(seed, 100 + 200 * (lang == "lo"), lang), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    return table(
        LABELLED_SCHEMA, [*rows, (None, "ka"), ("", "empty"), (prose(1, 50), None)]
    )


def test_identifies_language_of_unseen_and_edge_case_texts(table, examples):
    cases = [
        (prose(seed, 5, lang), lang) for seed in range(100, 120) for lang in SYLLABLES
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 !? 🙂", "und"),
        (prose(7, 9, "ре").upper(), "ре"),
        ("qqq", "lo"),
    ]
    cases += [(f"{prose(1, 20_000)} {prose(1, 60_000, 'ре')}", "ре")]
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    input_df = with_conflicting_columns(
        table(DOCS_SCHEMA, [*docs, docs[0], (None, docs[0][1])]), "score", "lang"
    )
    result_df = identify_languages(
        input_df, train_language_filters(examples), keep=["doc_id", "score"]
    )
    assert_rows(
        result_df.drop("score"),
        [*enumerate(lang for _, lang in cases), (0, "ka"), (None, "ka")],
    )
    assert result_df.filter(
        "NOT score BETWEEN 0 AND 1 OR lang_pred = 'und' AND score > 0"
    ).isEmpty()


def test_hit_rates_are_corrected_for_filter_false_positives(examples):
    filters = train_language_filters(examples, slot_bits=10)
    assert filters.false_positive_rates.max() > 0.3
    hit_rates = dict(
        zip(filters.languages, filters.shares(pa.array([prose(1, 3000, "ре")]))[0])
    )
    assert hit_rates["ре"] > 0.95 and hit_rates["ka"] < 0.15 and hit_rates["lo"] < 0.15


def test_supports_hundreds_of_languages(table):
    rows = [
        (f"{first}{second}{first}{second}{first}", first + second)
        for first in ascii_lowercase
        for second in ascii_lowercase
    ]
    filters = train_language_filters(table(LABELLED_SCHEMA, rows), slot_bits=12)
    assert filters.planes == 85 and len(filters.languages) == 676
    assert (
        identify_languages(table(LABELLED_SCHEMA, rows), filters, ["lang"])
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_filters_match_exact_ngram_sets(table, examples):
    def extract_ngrams(text: str) -> list[bytes]:
        words = [b" %s " % word for word in text.encode().split()]
        return [
            word[start : start + size]
            for word in words
            for size in (3, 5)
            for start in range(len(word) - size + 1)
        ]

    rows = collect_sorted_rows(examples.filter("text != '' AND lang IS NOT NULL"))
    rows += [(prose(50, 40), "lo"), (prose(51, 5, "lo"), "ре")]
    counts = {
        lang: Counter(
            ngram
            for text, label in rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in SYLLABLES
    }
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    def predict_language(text: str) -> tuple[str, float]:
        ngram_freqs = [
            {
                lang: lang_counts[ngram] / totals[lang]
                for lang, lang_counts in counts.items()
            }
            for ngram in extract_ngrams(text)
        ]
        hit_rates = {
            lang: mean(
                0 < freqs[lang] >= max(freqs.values()) / 4 for freqs in ngram_freqs
            )
            for lang in counts
        }
        return max(hit_rates.items(), key=lambda entry: (entry[1], totals[entry[0]]))

    mixed_texts = [
        f"{prose(n, n)} {prose(n, 31 - n, 'lo')} {prose(n, n % 9, 'ре')} unheard"
        for n in range(30)
    ]
    result_df = identify_languages(
        table(DOCS_SCHEMA, list(enumerate(mixed_texts))),
        train_language_filters(table(LABELLED_SCHEMA, rows)),
    )
    assert_rows(
        result_df,
        [(doc_id, *predict_language(text)) for doc_id, text in enumerate(mixed_texts)],
        tolerance=1e-4,
    )


def test_empty_tables(table):
    empty_filters = train_language_filters(table(LABELLED_SCHEMA, []))
    assert_rows(
        identify_languages(table(DOCS_SCHEMA, [(1, "word")]), empty_filters),
        [(1, "und", 0.0)],
    )
    assert identify_languages(table(DOCS_SCHEMA, []), empty_filters).isEmpty()
