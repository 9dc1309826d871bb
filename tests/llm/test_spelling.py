import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import pyarrow as pa
import pytest

from artloom.llm.spelling import (
    group_spelling_variants,
    find_similar_word_pairs,
    extract_words,
)
from artloom.llm.variable_grams import GramDictionary, build_dictionary
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_conflicting_columns,
)

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def expected_spelling_groups(
    occurrences: list[str], min_length: int = 7
) -> list[tuple]:
    """Compute the expected groups, finding neighbours by checking each position for a deletion or substitution."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= 2
    }
    neighbours = defaultdict(set)
    deletion_index = defaultdict(set)
    corrections = {}
    for word in counts:
        for pos in range(len(word)):
            deletion_index[pos, variant := word[:pos] + word[pos + 1 :]].add(word)
            if variant in counts:
                neighbours[word].add(variant)
                neighbours[variant].add(word)
    for words in deletion_index.values():
        for word in words:
            neighbours[word] |= words - {word}
    for word, n in counts.items():
        most_frequent = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        corrections[word] = (
            most_frequent if counts.get(most_frequent, 0) >= 10 * n else None
        )

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


@pytest.mark.parametrize(
    ("edits", "options", "list_words"),
    [
        (1, {"rare_count": 3}, 2048),
        (1, {"rare_count": 10_000}, 7),
        (2, {"rare_count": 20}, 50),
        (1, {"rare_count": 1, "grams_per_length": 100}, 2048),
        (2, {"rare_count": 2, "grams_per_length": 400, "longest": 9}, 2048),
    ],
)
def test_finds_all_pairs_within_edit_distance_for_any_dictionary(
    table, edits, options, list_words
):
    rng = random.Random(edits)
    words = sorted(
        {"".join(rng.choices("aaabbé🙂", k=rng.randrange(11))) for _ in range(600)}
    )
    word_counts_df = table("word string, n bigint", [(word, 1) for word in words])
    dictionary = build_dictionary(word_counts_df.selectExpr("word AS text"), **options)
    actual_pairs = collect_sorted_rows(
        find_similar_word_pairs(word_counts_df, edits, dictionary, list_words), "a", "b"
    )
    candidate_pairs = (
        pair
        for pair in combinations(words, 2)
        if abs(len(pair[0]) - len(pair[1])) <= edits
    )
    assert sorted(tuple(sorted(pair)) for pair in actual_pairs) == [
        pair for pair in candidate_pairs if distance(*pair) <= edits
    ]


def test_extending_frequent_grams_shortens_posting_lists(table):
    words = sorted({word for word in prose(1, 20_000).split() if len(word) >= 7})
    texts_df = table("text string", [(word,) for word in words])

    def count_candidate_pairs(dictionary: GramDictionary) -> int:
        return sum(
            n * n
            for n in Counter(
                dictionary.decompose(pa.array(words), 1).rarest.tolist()
            ).values()
        )

    assert count_candidate_pairs(
        build_dictionary(texts_df)
    ) < 0.2 * count_candidate_pairs(GramDictionary(2, 6))
    assert (
        max(
            map(
                len,
                build_dictionary(texts_df, rare_count=1, grams_per_length=100).frequent,
            )
        )
        <= 100
    )


def test_posting_lists_stay_short_with_small_alphabet_and_full_dictionary(table):
    rng = random.Random(0)
    words = sorted({"".join(rng.choices("acgt", k=24)) for _ in range(20_000)})
    texts_df = table("text string", [(word,) for word in words])

    def mean_candidates_per_word(dictionary: GramDictionary) -> float:
        posting_list_sizes = Counter(
            dictionary.decompose(pa.array(words), 1).rarest.tolist()
        )
        return sum(n * (n - 1) for n in posting_list_sizes.values()) / len(words)

    uncapped_dict, length_capped_dict = (
        build_dictionary(texts_df, longest=max_length, rare_count=4)
        for max_length in (None, 6)
    )
    assert (
        mean_candidates_per_word(uncapped_dict) < 50
        and mean_candidates_per_word(length_capped_dict) > 300
    )
    size_capped_dict = build_dictionary(texts_df, rare_count=4, grams_per_length=1000)
    assert max(map(len, size_capped_dict.frequent)) <= 1000
    assert mean_candidates_per_word(size_capped_dict) < 0.1 * mean_candidates_per_word(
        replace(size_capped_dict, overhang=0)
    )


def test_handles_correction_chains_ties_and_edge_cases(table):
    # Deliberately misspelled words.
    chain_counts = {
        "abcdefgh": 20_000,
        "abcdefgx": 2000,
        "abcdefyx": 200,
        "abcdezyx": 20,
        "abcdezyxw": 2,
    }
    tie_counts = {
        "tiedword": 20,
        "tiedwörd": 20,
        "tiedwrd": 2,
        "tiedwords": 3,
        "lonesome": 1,
        "ÉCLAIRÉS×": 2,
    }
    docs = [
        (None, f"{word.title()}, " * n)
        for word, n in (chain_counts | tie_counts).items()
    ]
    docs += [*EDGE_CASE_DOCS, *EDGE_CASE_DOCS, (1, f"{'x' * 8999} " * 2)]
    input_df = with_conflicting_columns(table(DOCS_SCHEMA, docs), "word", "run", "n")
    occurrences_df = extract_words(input_df).unionByName(
        table("doc_id bigint, word string", [(1, None), (1, None)])
    )
    result_df = group_spelling_variants(
        with_conflicting_columns(occurrences_df, "n", "form", "root", "text")
    )
    expected = expected_spelling_groups(
        [word for _, text in docs for word in brute_force.words(text, WORD_PATTERN)]
    )
    assert ("abcdezyxw", "abcdezyx", "abcdefgh", 2, 1, 20) in expected
    assert ("tiedwrd", "tiedword", "tiedword", 2, 2, 20) in expected
    assert_rows(result_df, expected)


def test_accepts_empty_input_and_rejects_ratio_allowing_cycles(table):
    assert group_spelling_variants(extract_words(table(DOCS_SCHEMA, []))).isEmpty()
    with pytest.raises(ValueError, match="above 1"):
        group_spelling_variants(extract_words(table(DOCS_SCHEMA, [])), ratio=1)
