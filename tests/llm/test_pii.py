"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from artloom.llm import queries
from artloom.llm.boosted_trees import BoostedTrees
from artloom.llm.pii import find_pii, fit_isotonic_rates, redact_pii, train_pii_model
from artloom.llm.pii_examples import generate_synthetic_examples
from tests.compare import assert_rows, get_data_folder, read_table_rows
from tests.inspection import get_plan
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def find_regex_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def corpus(table):
    return table(
        DOCS_SCHEMA,
        [*EDGE_CASE_DOCS, *((doc_id, prose(doc_id, 40)) for doc_id in range(300))],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_pii_model(generate_synthetic_examples(corpus))


def test_rules_match_reference_regexes_on_edge_case_rows(table, model):
    rng = random.Random(0)
    fragments = [
        *"ab_@.-+ ()1209é🙂\n",
        "255",
        "256",
        "0001",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+44 20 7946",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(900)
    ]
    docs += [*EDGE_CASE_DOCS, (None, "a@b.c_d@e.f"), docs[5], docs[5]]
    input_df = with_conflicting_columns(
        table(DOCS_SCHEMA, docs), "spans", "span", "value", "at"
    )
    result_rows = find_pii(
        input_df, model, ["doc_id", "spans", "value", "at"]
    ).collect()
    rule_spans = [
        (row.doc_id, [tuple(span[:3]) for span in row.spans if span.by_rule])
        for row in result_rows
    ]
    assert rule_spans == [(doc_id, find_regex_spans(text)) for doc_id, text in docs]


def test_model_redacts_pii_missed_by_rules_and_ignores_hard_negatives(table, model):
    cases = {
        "Write to jo.doe [at] example [dot] org today": "Write to [EMAIL] today",
        "🙂 mail: zoë@exämple.com, thanks": "🙂 mail: [EMAIL], thanks",
        "Call (212) 555-0187 or 020 7946 0958.": "Call [PHONE] or [PHONE].",
        "seen +1 (843) 555-7672 170.106.47.218 there": "seen [PHONE] [IP] there",
        "both 4111111111111111 5500005555555559 failed": "both [CARD] [CARD] failed",
        "amex 3782 822463 10005 expired": "amex [CARD] expired",
        "from 2001:db8::8a2e:7334 and 203[.]0[.]113[.]7": "from [IP] and [IP]",
    }
    negatives = [
        "order 7536784127813051 shipped",
        "on 2024-03-15 12:30:45",
        "ISBN 978-0-306-40615-7",
        None,
        "",
    ]
    negatives += [
        "neither 5500005555555550 nor this",
        "and 4111111111111110 fails the check digit too",
    ]
    cases |= {
        text: text
        for text in [
            *negatives,
            "look at setup.py first",
            "it took 2147483647 bytes",
            "pi is 3.14159",
        ]
    }
    docs_df = with_conflicting_columns(
        table("given string, text string", [(text, text) for text in cases]),
        "spans",
        "one",
    )
    assert_rows(redact_pii(docs_df, model).select("given", "text"), cases.items())


def test_held_out_precision_recall_and_calibration(corpus, model):
    holdout_df = (
        generate_synthetic_examples(corpus, 8000)
        .subtract(generate_synthetic_examples(corpus))
        .withColumnRenamed("spans", "truth")
    )
    rows = find_pii(holdout_df, model, ["truth"]).collect()
    predictions = [
        (span, tuple(span[:3]) in map(tuple, row.truth))
        for row in rows
        for span in row.spans
    ]
    model_predictions = [
        (span.probability, is_correct)
        for span, is_correct in predictions
        if not span.by_rule
    ]
    n_true_spans, (mean_probability, precision) = sum(
        len(row.truth) for row in rows
    ), np.mean(model_predictions, axis=0)
    assert (
        sum(is_correct for span, is_correct in predictions if span.by_rule)
        < 0.5 * n_true_spans
    )
    assert sum(is_correct for _, is_correct in predictions) > 0.9 * n_true_spans
    assert precision > 0.9 and abs(mean_probability - precision) < 0.03


def test_long_texts_with_many_spans_or_repeated_patterns(table, model):
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a." * 100_000,
        "x" * 200_000 + " @",
    ]
    docs = [
        (0, "é a@b.co " * 20_000),
        (1, "a@" + "b." * 100_000 + "c"),
        *enumerate(repetitive_texts, 2),
    ]
    expected = [
        (0, "é [EMAIL] " * 20_000),
        (1, "[EMAIL]"),
        *enumerate(repetitive_texts, 2),
    ]
    assert_rows(redact_pii(table(DOCS_SCHEMA, docs), model).drop("spans"), expected)


def test_redaction_plan_has_no_shuffle_or_python_udf(spark, model):
    plan = get_plan(
        redact_pii(
            queries.read_corpus_table(spark, get_data_folder("sf0.001"), "documents"),
            model,
        )
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_falls_back_to_rules_without_labels(table, model):
    untrained_model = train_pii_model(table(LABELLED_SCHEMA, []))
    redacted_df = redact_pii(
        table(DOCS_SCHEMA, [(1, "a@b.co, call (212) 555-0187")]), untrained_model
    )
    assert_rows(redacted_df.drop("spans"), [(1, "[EMAIL], call (212) 555-0187")])
    assert (
        train_pii_model(
            table(LABELLED_SCHEMA, [(None, None), ("12 34", None)])
        ).thresholds
        == untrained_model.thresholds
    )
    assert (
        find_pii(table(DOCS_SCHEMA, []), model).isEmpty()
        and generate_synthetic_examples(table(DOCS_SCHEMA, []), 10).count() == 10
    )


def test_boosted_trees_learn_feature_interaction_and_match_sql_margins(table):
    features = np.random.default_rng(0).integers(0, 6, (2000, 3))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 1)
    trees = BoostedTrees.fit(features[:1500], labels[:1500], trees=10, depth=3)
    margins = trees.margins(features[1500:])
    assert ((margins > 0) == labels[1500:]).all()
    sql_margins_df = table(
        "a int, b int, c int", list(map(tuple, features[1500:].tolist()))
    ).selectExpr(trees.sql("abc"))
    assert [row[0] for row in sql_margins_df.collect()] == pytest.approx(margins)


def test_isotonic_rates_pool_violators_and_empty_bins():
    hits = np.array([0, 0, 3, 1, 0, 4])
    totals = np.array([0, 2, 4, 4, 0, 4])
    assert fit_isotonic_rates(hits, totals).tolist() == [0, 0, 0.5, 0.5, 0.5, 1]


def test_personal_data_query_matches_reference_regexes(spark):
    folder, expected = get_data_folder("sf0.01"), {}
    for row in read_table_rows(folder, "documents"):
        expected[row["doc_id"]] = [
            ":".join(map(str, span)) for span in find_regex_spans(row["text"])
        ]
    result_rows = queries.personal_data(spark, folder).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(expected)
    for row in result_rows:
        regex_spans = expected[row.doc_id]
        assert [row[f"n_{kind}"] for kind in PII_PATTERNS] == [
            sum(span.startswith(kind) for span in regex_spans) for kind in PII_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(regex_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in regex_spans
        ] == regex_spans
