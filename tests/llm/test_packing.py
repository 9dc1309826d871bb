import zlib
from collections import defaultdict
from functools import cache

import numpy as np

from artloom.llm.grouping_ga import UNASSIGNED, Island
from artloom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from artloom.llm.tokenization import tokenizer_file
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_conflicting_columns,
)

WORD_BPE = tokenizer_file("word_bpe_49k.json")
PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def make_triplet_lengths(n_bins: int) -> np.ndarray:
    """Generate triplets of lengths that exactly fill bins of capacity 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def count_sequences(placements_df, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(placements_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_crossover_inherits_whole_bins_from_parents():
    island = Island(make_triplet_lengths(40), 1000, [], [0])
    (_, parent), (_, donor) = island.population[:2]
    child = island.crossover(parent, donor)

    def get_bins(packing: np.ndarray) -> set[tuple]:
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in set(packing.tolist()) - {UNASSIGNED}
        }

    assert get_bins(child) <= get_bins(parent) | get_bins(donor)
    assert get_bins(child) - get_bins(parent) and UNASSIGNED in child


def test_island_ga_beats_best_fit_decreasing_regardless_of_partitioning(table):
    pieces_df = table(
        PIECES_SCHEMA,
        [
            (doc_id, 0, 0, length, 0)
            for doc_id, length in enumerate(make_triplet_lengths(60).tolist())
        ],
    )
    placements_df = pack_pieces(pieces_df, 1000, children=150)
    assert (
        60
        <= count_sequences(placements_df, 1000)
        < count_sequences(pack_pieces(pieces_df, 1000, epochs=1, children=0), 1000)
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 1000, children=150)
    ) == collect_sorted_rows(placements_df)


def test_each_piece_is_placed_once_and_assembled_correctly(table):
    docs = [
        *EDGE_CASE_DOCS,
        *((doc_id, prose(doc_id, doc_id)) for doc_id in range(200)),
        *[(None, "same")] * 500,
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(table(DOCS_SCHEMA, docs), "length", "piece"),
        WORD_BPE,
        1,
        256,
    )
    placements_df = pack_pieces(pieces_df, 256, shard_pieces=200)
    expected = brute_force.pieces(docs, 256)
    assert_rows(placements_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(placements_df, 256)
        <= 1.06 * sum(piece[3] for piece in expected) / 256
    )

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(pieces_df, placements_df).collect()
    }
    for row in placements_df.collect():
        assert (
            zlib.crc32(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
            == row.ids_crc32
        )


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: frozenset[int]) -> tuple[int, int]:
        """Return the minimum bin count for these pieces and the minimum load of the last bin at that count."""
        subproblems = (
            (*solve(remaining - {piece}), lengths[piece]) for piece in remaining
        )
        candidates = (
            (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            for n_bins, load, size in subproblems
        )
        return min(candidates, default=(1, 0))

    return solve(frozenset(range(len(lengths))))[0]


def test_small_packings_are_mostly_optimal_and_use_at_most_one_extra_bin():
    # The first case has a perfect three-bin packing, which the search does not find.
    cases = [[440, 440, 240, 240, 220, 210, 170, 80, 80, 60, 60, 410, 350]]
    cases += np.random.default_rng(1).integers(100, 600, size=(60, 11)).tolist()
    extra_bins = []
    for lengths in cases:
        island = Island(np.array(lengths), 1000, [], [0])
        island.evolve(120)
        extra_bins.append(
            island.population[0][1].max() + 1 - optimal_bin_count(lengths, 1000)
        )
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 0.1 * len(cases), extra_bins


def test_empty_table(table):
    assert pack_pieces(
        tokenize_into_pieces(table(DOCS_SCHEMA, []), WORD_BPE, 1, 16), 16
    ).isEmpty()
