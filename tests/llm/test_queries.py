"""Test the predefined queries on generated tables against SQL, brute-force results or held-out labels."""

import zlib
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest

from artloom.llm import queries, sql
from tests.compare import (
    assert_rows,
    get_data_folder,
    collect_sorted_rows,
    read_table_rows,
)
from tests.llm import brute_force
from tests.llm.test_packing import count_sequences
from tests.odd_tables import to_arrow

DATA_FOLDER = get_data_folder("sf0.01")


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    return sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(DATA_FOLDER, "documents")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["similar_documents", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, query, statement):
    with duckdb.connect() as conn:
        for name in queries.SCHEMAS:
            conn.read_parquet(f"{DATA_FOLDER}/{name}.parquet").create_view(name)
        result_df = query(spark, DATA_FOLDER)
        expected = conn.sql(statement)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_token_file_digests(spark, docs):
    unsplit_docs = brute_force.pieces(docs, 10**9)
    offsets = accumulate((piece[3] for piece in unsplit_docs), initial=0)
    assert_rows(
        queries.token_file_digests(spark, DATA_FOLDER),
        [(row[0], offset, *row[3:]) for row, offset in zip(unsplit_docs, offsets)],
    )


def test_similar_embeddings(spark, tmp_path):
    """The generated vectors have no near-duplicates, so add a scaled, slightly perturbed copy of every fifth one."""
    rows = [tuple(row.values()) for row in read_table_rows(DATA_FOLDER, "embeddings")]
    rows += [
        (-1 - vec_id, [3 * value + 1e-4 for value in vector], label)
        for vec_id, vector, label in rows[::5]
    ]
    pq.write_table(
        to_arrow(queries.SCHEMAS["embeddings"], rows), tmp_path / "embeddings.parquet"
    )
    ground_truth = brute_force.find_embedding_links(rows, 0.98)
    assert sum(num_links for num_links, _ in ground_truth.values()) >= len(rows) / 4
    expected = [
        (vec_id, num_links, component, vec_id == component)
        for vec_id, (num_links, component) in ground_truth.items()
    ]
    assert_rows(
        queries.similar_embeddings(spark, str(tmp_path)).drop("measured_recall"),
        expected,
    )


def test_document_languages(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(DATA_FOLDER, "documents")
    }
    predictions = queries.document_languages(spark, DATA_FOLDER).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == [
        (i, assign_fold(i, 3) == 1) for i in sorted(labels)
    ]
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_packed_sequences(spark, docs):
    result_df = queries.packed_sequences(spark, DATA_FOLDER)
    expected = brute_force.pieces(docs, 4096)
    assert_rows(result_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(result_df, 4096)
        < sum(piece[3] for piece in expected) / 4096 + 2
    )


def test_document_probabilities(spark, docs):
    result_df = queries.document_probabilities(spark, DATA_FOLDER)
    train_texts = [text for doc_id, text in docs if assign_fold(doc_id, 7) != 2]
    total_tokens = sum(len(brute_force.words(text)) + 1 for text in train_texts)
    unigram_scores = brute_force.unigram_scores(train_texts, docs)
    expected = [
        (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            num_tokens,
            num_known,
            total_tokens,
            base_score,
        )
        for doc_id, num_tokens, num_known, base_score in unigram_scores
    ]
    assert_rows(result_df.drop("score", "perplexity"), expected)
    assert (
        result_df.filter("held_out")
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.9
    )
    short_docs = [doc for doc in docs if len(doc[1]) < 600]
    reference_scores = zip(
        (doc_id for doc_id, _ in short_docs),
        brute_force.trigram_scores(train_texts, (text for _, text in short_docs)),
    )
    scores_by_id = dict(collect_sorted_rows(result_df, "doc_id", "score"))
    assert len(short_docs) > 100
    assert all(
        scores_by_id[doc_id] == pytest.approx(score, rel=0.005, abs=0.02)
        for doc_id, score in reference_scores
    )


def test_url_verdicts(spark):
    def build_expected_row(page: dict) -> tuple:
        host, slash, path = (
            page["url"].split("#")[0].split("?")[0].partition("://")[2].partition("/")
        )
        host, path = host.lower(), slash + path
        matching_rules = [
            (domain + prefix, action)
            for action, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return (
            page["page_id"],
            host,
            path,
            *max(
                matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
            ),
        )

    result_df = queries.url_verdicts(spark, DATA_FOLDER).drop(
        "alias_group", "blocked_by"
    )
    assert_rows(
        result_df, map(build_expected_row, read_table_rows(DATA_FOLDER, "pages"))
    )


def test_toxicity_scores(spark):
    folder = get_data_folder("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(folder, "labels")}
    predictions = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    for label, min_recall in ((0, 0.98), (1, 0.88)):
        is_correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
