import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from artloom.llm.arrays import count_unique
from artloom.llm.elias_fano import EliasFano
from artloom.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from artloom.llm.ngram_trie import KneserNeySmoothing, TrigramTrie, continuation_counts
from artloom.llm.store import map_arrays, write_arrays
from artloom.llm.trigrams import (
    MAX_FREQUENT_TOKENS,
    EMPTY_TRIGRAMS,
    encode_trigram_keys,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.brute_force import kneser_ney_probability
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_conflicting_columns,
)

INTEGER_LISTS = st.lists(
    st.one_of(st.integers(0, 200), st.integers(0, 2**50)), max_size=300
)


@settings(deadline=None, database=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_matches_sorted_array(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + targets, np.int64
    )
    encoded = EliasFano.encode(values)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    positions, is_equal = encoded.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_memory_mapped_trie_returns_kneser_ney_probabilities(tmp_path):
    unigram_probs = 1 / np.arange(1, 21) ** 1.5
    unigram_probs /= unigram_probs.sum()
    tokens = np.random.default_rng(0).choice(20, 3000, p=unigram_probs)
    trigram_counts = defaultdict(Counter)
    bigram_continuations = defaultdict(Counter)
    for (first, second, token), count in Counter(
        zip(tokens, tokens[1:], tokens[2:])
    ).items():
        trigram_counts[first, second][token] += count
        bigram_continuations[second][token] += 1

    keys, counts = count_unique(
        encode_trigram_keys(tokens[:-2], tokens[1:-1], tokens[2:])
    )
    trie = TrigramTrie.estimate(
        continuation_counts(keys),
        EMPTY_TRIGRAMS._replace(keys=keys, counts=counts),
        KneserNeySmoothing(),
    )
    write_arrays(f"file:{tmp_path}", "trie", trie.arrays())
    arrays = map_arrays(f"file:{tmp_path}", "trie")
    assert not any(values.flags.owndata for values in arrays.values())

    all_trigrams = np.indices((20, 20, 20)).reshape(3, -1)
    queries = EMPTY_TRIGRAMS._replace(keys=encode_trigram_keys(*all_trigrams))
    bigram_backoff, bigram_probs, trigram_backoff, trigram_probs = (
        TrigramTrie.from_arrays(arrays).look_up(queries)
    )
    log_probs = np.log10(
        trigram_probs
        + trigram_backoff
        * (bigram_probs + bigram_backoff * unigram_probs[all_trigrams[2]])
    )
    expected = [
        kneser_ney_probability(
            trigram_counts[u, v],
            w,
            kneser_ney_probability(bigram_continuations[v], w, unigram_probs[w]),
        )
        for u, v, w in all_trigrams.T
    ]
    assert log_probs == pytest.approx(np.log10(expected), abs=0.015)
    assert (10**log_probs).reshape(400, 20).sum(axis=1) == pytest.approx(1, abs=0.02)


def test_scores_edge_case_rows_with_many_shards_and_volumes(spark, table, tmp_path):
    train_docs = [
        *EDGE_CASE_DOCS,
        *EDGE_CASE_DOCS[:6],
        *((doc_id, "the cat sat on the mat") for doc_id in range(50)),
    ]
    train_df = with_conflicting_columns(
        table(DOCS_SCHEMA, train_docs), "token", "score"
    )
    model = train_language_model(train_df, str(tmp_path / "model"), shard_tokens=2000)
    assert model.train_tokens == sum(
        len(brute_force.words(text)) + 1 for _, text in train_docs
    )

    docs = [
        *EDGE_CASE_DOCS,
        (None, "The cat sat on the mat"),
        (1, "mat the on sat cat the"),
        (2, prose(9, 5000, "lo")),
    ]
    input_df = with_conflicting_columns(
        table(DOCS_SCHEMA, docs := docs + docs[-3:]), "n_tokens", "text_hash"
    )
    scores_df = score_documents(
        input_df, LanguageModel.load(spark, str(tmp_path / "model")), volume_shards=3
    )
    assert_rows(
        scores_df.drop("score", "perplexity"),
        brute_force.unigram_scores((text for _, text in train_docs), docs),
    )
    assert_rows(
        score_documents(input_df, model), collect_sorted_rows(scores_df), tolerance=1e-6
    )
    by_id = {row.doc_id: row for row in scores_df.collect()}
    assert (
        by_id[None].score > by_id[None].base_score + 10
        and by_id[1].score < by_id[1].base_score
    )
    assert all(
        row.score < 0 and math.isfinite(row.perplexity) for row in by_id.values()
    )


def test_scores_are_independent_of_shard_size(table, tmp_path):
    # Each noun follows "the" in only three contexts, which land in different shards when shards are small.
    texts = [f"verb{n} the noun{n % 200}" for n in range(600)] + ["verb0 the noun0"] * 3
    train_df = table(DOCS_SCHEMA, list(enumerate(texts)))
    docs_df = table(
        DOCS_SCHEMA,
        list(
            enumerate(
                [*texts[:200], "unseen the noun7", "verb1 the verb2", "the the the"]
            )
        ),
    )
    unsharded_model, sharded_model = (
        train_language_model(train_df, str(tmp_path / f"{n}"), shard_tokens=n)
        for n in (1 << 20, 64)
    )
    assert unsharded_model.shards == 1 and sharded_model.vocabulary().spreads.max() > 30

    expected, actual = (
        score_documents(docs_df, model).orderBy("doc_id").collect()
        for model in (unsharded_model, sharded_model)
    )
    # The tolerance covers four tokens, each quantized to one byte in both models.
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], abs=4 * 0.015
    )


@pytest.mark.parametrize(
    ("shard_tokens", "frequent_tokens"),
    [(1 << 20, MAX_FREQUENT_TOKENS), (1500, 14), (5000, 0)],
)
def test_scores_match_brute_force_trigram_model(
    table, tmp_path, shard_tokens, frequent_tokens
):
    train_texts = [prose(seed % 400, 30) for seed in range(900)] + [
        f"{prose(seed, 1)} ka kakakaka" for seed in range(3)
    ]
    tokens = " ".join(
        [*train_texts[:40], prose(5000, 200), "ki ka kakakaka unheard of"]
    ).split()
    texts = [" ".join(tokens[start : start + 3]) for start in range(len(tokens))]
    train_df = table(DOCS_SCHEMA, list(enumerate(train_texts)))
    sizes = (shard_tokens, frequent_tokens)
    model = train_language_model(
        train_df, str(tmp_path / "model"), KneserNeySmoothing(), *sizes
    )
    scores_df = score_documents(
        table(DOCS_SCHEMA, list(enumerate(texts))), model, volume_shards=16
    ).select("doc_id", "score")
    # The tolerance covers four tokens, whose values are quantized to one byte.
    assert_rows(
        scores_df,
        enumerate(brute_force.trigram_scores(train_texts, texts)),
        tolerance=4 * 0.008,
    )


def test_document_vocabulary_exceeding_short_id_range(spark, tmp_path):
    text_expr = "array_join(transform(sequence(1, 530000), n -> 'w' || n), ' ')"
    docs_df = spark.range(2).selectExpr(
        "id AS doc_id", f"if(id = 0, {text_expr}, 'w7 w8 w9 w10') AS text"
    )
    model = train_language_model(docs_df, str(tmp_path / "model"))
    long_doc, short_doc = score_documents(docs_df, model).orderBy("doc_id").collect()
    assert model.distinct_tokens == long_doc.n_tokens == long_doc.n_known == 530_001
    # Only "w7 w8 w9" and "w8 w9 w10" occur twice, and only "w7 w8" has two distinct left contexts.
    gain = math.log10(
        1 - 1.1 / 32 + 1.1 / 32 * (model.train_tokens + model.distinct_tokens + 1) / 3
    )
    assert [
        row.score - row.base_score for row in (long_doc, short_doc)
    ] == pytest.approx([3 * gain] * 2, abs=0.03)


def test_empty_tables(table, tmp_path):
    model = train_language_model(table(DOCS_SCHEMA, []), str(tmp_path / "model"))
    assert_rows(
        score_documents(table(DOCS_SCHEMA, [(1, "two words")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(table(DOCS_SCHEMA, []), model).isEmpty()
