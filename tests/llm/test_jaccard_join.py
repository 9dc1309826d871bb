import random

import pytest

from artloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.compare import assert_rows
from tests.inspection import stages_of
from tests.llm import brute_force
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    edited,
    prose,
    with_conflicting_columns,
)


def corpus() -> list[tuple]:
    """Build documents with borderline near-duplicates, a chain of edits, shared boilerplate and nested shingle sets."""
    texts = [edited(prose(seed % 3, 200), seed, seed % 7) for seed in range(90)]
    texts.append(prose(5, 150))
    for seed in range(12):
        texts.append(edited(texts[-1], seed, 2))
    texts += [f"{prose(6, 60)} {prose(seed, seed % 12)}" for seed in range(100, 160)]
    texts += [" ".join(f"w{word}" for word in range(length)) for length in range(1, 25)]
    return [
        *enumerate(texts),
        *EDGE_CASE_DOCS,
        (2000, edited(EDGE_CASE_DOCS[-1][1], 1, 300)),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"),
    [(3, "0.9", 1024), (5, "0.8", 7), (1, "0.5", 20)],
)
def test_join_matches_brute_force(table, width, threshold, block_sets):
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, corpus()).repartition(3), "n_shingles", "grp", "text_hash"
    )
    result_df = jaccard_join(
        docs_df, width, float(threshold), block_sets, sketch_bits=12
    )
    assert_rows(result_df, brute_force.jaccard_join(corpus(), width, threshold))


def make_form_records(count: int) -> list[str]:
    """Generate records of 30 fields with four possible values each, so that every shingle is frequent."""
    rng = random.Random(count)
    return [
        " ".join(f"field{field}={rng.randrange(4)}" for field in range(30))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (2, "0.8"), (1, "0.75")])
def test_join_finds_all_links_with_frequent_shingles(table, width, threshold):
    texts = make_form_records(1200)
    for i, fields in enumerate(map(str.split, texts[:240])):
        fields[i % 30] = fields[i % 30][:-1] + str(i % 5)
        texts.append(" ".join(fields[i % 7 :]))
    docs = list(enumerate(texts))
    result_df = jaccard_join(
        table(DOCS_SCHEMA, docs), width, float(threshold), sketch_bits=16
    )
    assert_rows(result_df, brute_force.jaccard_join(docs, width, threshold))


def test_frequent_shingles_do_not_cause_quadratic_shuffle(spark, table):
    with stages_of(spark) as stages:
        assert (
            jaccard_join(
                table(DOCS_SCHEMA, list(enumerate(make_form_records(20_000)))), 3, 0.9
            )
            .filter("n_links > 0")
            .count()
            == 0
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 15 * 20_000


def test_links_duplicate_rows_but_not_null_ids_or_texts(table):
    docs_df = table(
        DOCS_SCHEMA,
        [
            (2, "a b c"),
            (2, "a b c"),
            (1, "A  B C"),
            (None, "a b c"),
            (3, None),
            (4, None),
        ],
    )
    expected = [
        (1, 1, 1, 2),
        (2, 1, 1, 2),
        (2, 1, 1, 2),
        (None, 1, None, 0),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
    ]
    assert_rows(jaccard_join(docs_df), expected)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(table):
    text = prose(1, 300)
    docs = [
        (5, edited(text, 1, 2)),
        (3, text),
        (3, text),
        (9, prose(2, 300)),
        (None, text),
        (7, ""),
        (8, ""),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(table(DOCS_SCHEMA, docs), "is_first")
    )
    assert_rows(deduped_df, [(*doc, "clash") for doc in docs[2:]])


def test_distinct_texts_with_same_id_are_deduplicated_independently(table):
    a, b, c = (prose(seed, 300) for seed in range(3))
    unique_docs = [(1, a), (1, b), (5, c), (7, prose(3, 300))]
    docs_df = table(
        DOCS_SCHEMA,
        [
            *unique_docs,
            (5, edited(a, 1, 2)),
            (6, edited(b, 1, 2)),
            (7, edited(c, 1, 2)),
        ],
    )
    expected = [
        (1, 1, 1),
        (1, 1, 1),
        (5, 5, 1),
        (7, 7, 0),
        (5, 1, 1),
        (6, 1, 1),
        (7, 5, 1),
    ]
    assert_rows(jaccard_join(docs_df).drop("n_shingles"), expected)
    assert_rows(
        drop_near_duplicates(with_conflicting_columns(docs_df, "text_hash")),
        [(*doc, "clash") for doc in unique_docs],
    )


def test_empty_table_and_invalid_threshold(table):
    assert jaccard_join(table(DOCS_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(table(DOCS_SCHEMA, []), threshold=0)
