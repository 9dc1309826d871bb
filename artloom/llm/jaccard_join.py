"""An exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Identical shingle sets are deduplicated, and similar sets share a *group*, keyed by size band and MinHash. A group
   whose members have little else in common is split using additional minimum hashes.
2. The matrix has a (token, group) entry for each token in the prefix (the rarest tokens) of any group member. Two sets
   that meet the threshold share a known number of prefix tokens, so counting common entries yields the candidate
   group pairs. Frequent tokens are not indexed. A set with too few rare tokens is indexed by compound tokens from
   ``build_compound_tokens`` in their place.
3. Groups are split into blocks of bounded size, and the blocks of candidate groups are paired into tiles. Within a
   tile, each query is first checked against the union of the target block's tokens, and only queries that pass this
   bound are compared with the individual sets.

Each step prunes only what a bound rules out, so there are no false negatives. Texts never need a dedicated shuffle,
and full sets are shuffled only for documents that have a candidate.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.llm.arrays import (
    to_binary_array,
    count_unique,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    sum_rows,
    spans,
)
from artloom.llm.compound_tokens import (
    MIN_THRESHOLD,
    MIN_SHARED_COMPOUNDS,
    SIZE_BAND_RATIO,
    build_compound_tokens,
    compute_size_bands,
)
from artloom.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_node_ids,
    resolve_links,
    summarize_links,
)
from artloom.llm.shingles import (
    HASH_BITS,
    HASH_MASK,
    LEVEL_SHIFT,
    count_frequencies,
    build_shingle_sets,
)
from artloom.llm.texts import map_text_column
from artloom.operators.skew import prepare_build_side, skew_join
from artloom.operators.tasks import map_batches
from artloom.sources.tables import materialize, ensure_parallelism

BLOCK_SETS, BLOCK_TOKENS = 1024, 1 << 18
MAX_BROADCAST_IDS = 1_000_000
COLUMN_BATCH_SIZE = 4096
FREQUENT_TOKEN_LEVEL = 3
NUM_FINE_HASHES = 6
SKETCH_BITS = 22

_PROFILE_SCHEMA = (
    "n_shingles bigint, digest_a bigint, digest_b bigint, grp bigint, fine_grp bigint, shared bigint, "
    "rarest array<bigint>, compounds array<bigint>"
)
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = BLOCK_SETS,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Find near-duplicate documents and group them into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row. Each document is
    represented as a set of ``width``-word shingles, after lowercasing A-Z and splitting on ASCII whitespace. Two
    documents are linked if their Jaccard similarity, computed exactly, is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and ``n_links`` counts the directly linked rows. A task compares about
    ``block_sets`` by ``block_sets`` sets; ``2 ** sketch_bits`` bytes of frequency levels are broadcast.

    A text with fewer than ``width`` words is a single shingle. Null or blank texts have no shingles and no links. A
    row with a null id has no links and a null component. Repeated rows count as duplicates, and different texts with
    the same id are evaluated independently. Texts are never truncated. Empty input returns no rows. Other columns are
    ignored.
    """
    components = _assign_components(docs, width, threshold, block_sets, sketch_bits)
    return components.selectExpr(
        "doc_id", "n_shingles", "leader.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each ``jaccard_join`` component.

    Ties are broken by text hash. Rows with no links are always kept, regardless of id. All columns are preserved.
    """
    linked = _assign_components(docs, width, threshold, BLOCK_SETS, SKETCH_BITS).filter(
        "n_links > 0"
    )
    linked = prepare_build_side(
        linked.selectExpr(
            *_ROW_KEY_COLUMNS, "struct(doc_id, text_hash) = leader AS leads"
        ),
        MAX_BROADCAST_IDS,
    )
    source = docs.alias("given")
    linked = linked.alias("linked")
    join_condition = F.expr(
        "bigint(given.doc_id) = linked.doc_id AND xxhash64(given.text) = linked.text_hash"
    )
    representatives = source.join(
        linked.filter("leads"), join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return source.join(linked, join_condition, "left_anti").union(representatives)


def _assign_components(
    docs: DataFrame, width: int, threshold: float, block_sets: int, sketch_bits: int
) -> DataFrame:
    """Assign each row to a connected component.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``n_links`` and ``leader``, the component's smallest row key.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    exact_threshold = Fraction(str(threshold)).limit_denominator(10**6)
    docs = ensure_parallelism(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id"
    )
    frequencies = docs.sparkSession.sparkContext.broadcast(
        count_frequencies(docs, width, sketch_bits)
    )
    docs = docs.withColumn("text_hash", F.xxhash64("text"))

    def profile_texts(texts: pa.Array) -> list:
        return _profile_sets(
            *build_shingle_sets(texts, width, frequencies.value), exact_threshold
        )

    def serialize_sets(texts: pa.Array) -> list:
        return [to_binary_array(*build_shingle_sets(texts, width, frequencies.value))]

    profiles = materialize(
        map_text_column(docs, profile_texts, _PROFILE_SCHEMA, _ROW_KEY_COLUMNS),
        "shingle-profiles",
    )
    is_linkable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    grouped = _refine_groups(profiles.filter(is_linkable))
    unique_sets = assign_node_ids(_group_exact_duplicates(grouped), "shingle-classes")
    group_stats = materialize(
        _compute_group_stats(unique_sets, block_sets), "shingle-groups"
    )
    token_groups = grouped.select(
        F.explode(F.concat("rarest", "compounds")).alias("token"), "grp"
    )
    tile_assignments = materialize(
        _assign_blocks_to_tiles(
            _find_candidate_group_pairs(token_groups, group_stats, exact_threshold)
        ),
        "shingle-tiles",
    )

    summaries = _verify_tiles(
        _collect_sets_by_tile(docs, unique_sets, tile_assignments, serialize_sets),
        exact_threshold,
    )
    components = resolve_links(
        unique_sets.select(
            *_DIGEST_COLUMNS,
            "node",
            "copies",
            F.struct(*_ROW_KEY_COLUMNS).alias("first"),
        ),
        summaries,
    )
    linkable = skew_join(profiles.filter(is_linkable), components, _DIGEST_COLUMNS)
    unlinkable = profiles.filter(~is_linkable).select(
        *_ROW_KEY_COLUMNS, "n_shingles", F.lit(0), F.struct(*_ROW_KEY_COLUMNS)
    )
    return linkable.select(*_ROW_KEY_COLUMNS, "n_shingles", "n_links", "leader").union(
        unlinkable
    )


def _profile_sets(tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction) -> list:
    """Compute each set's size, 128-bit digest, group keys, required prefix overlap and indexed tokens.

    A matching set shares at least ``min_overlap`` of the set's tokens. After dropping the last
    ``min_overlap - prefix_overlap`` tokens of each set, the prefixes therefore still share at least the smaller of the
    two ``prefix_overlap`` counts. If any of those shared tokens is frequent, both sets have compound tokens.
    """
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_overlap = np.minimum(min_overlap, 2 + sizes // 50)
    prefix_lengths = sizes - min_overlap + prefix_overlap
    prefix_tokens = tokens[spans(offsets[:-1], prefix_lengths)]
    levels = tokens >> LEVEL_SHIFT
    is_indexed = (prefix_tokens >> LEVEL_SHIFT < FREQUENT_TOKEN_LEVEL) | (
        threshold < MIN_THRESHOLD
    )
    indexed_counts = sum_rows(is_indexed, lengths_to_offsets(prefix_lengths))
    compounds = to_list_array(
        *build_compound_tokens(
            tokens, offsets, np.flatnonzero(indexed_counts < prefix_lengths), threshold
        )
    )
    digests = [
        sum_rows(values, offsets).view(np.int64) for values in (tokens, mix64(tokens))
    ]

    # Derive the group key from tokens at the set's median frequency level, so that neither edits in a near-duplicate
    # nor surrounding boilerplate determine it.
    non_empty, (groups, fine_groups) = sizes > 0, np.zeros((2, len(sizes)), np.uint64)
    median_levels = np.repeat(
        levels[(offsets[:-1] + sizes // 2)[non_empty]], sizes[non_empty]
    )
    hashes = np.where(levels == median_levels, tokens & HASH_MASK, HASH_MASK)
    bands = compute_size_bands(sizes[non_empty]).view(np.uint64) << HASH_BITS
    groups[non_empty] = bands | np.minimum.reduceat(hashes, offsets[:-1][non_empty])
    fine_groups[non_empty] = bands
    for row in np.flatnonzero(indexed_counts < prefix_lengths):
        fine_groups[row] |= (
            mix64(
                np.sort(hashes[offsets[row] : offsets[row + 1]])[:NUM_FINE_HASHES]
            ).sum()
            & HASH_MASK
        )
    groups = groups.view(np.int64), pa.array(
        fine_groups.view(np.int64), mask=indexed_counts == prefix_lengths
    )
    # Shift right to keep regular tokens non-negative; negative values are reserved for compound tokens.
    indexed_tokens = to_list_array(
        (prefix_tokens[is_indexed] >> 1).view(np.int64),
        lengths_to_offsets(indexed_counts),
    )
    return [sizes, *digests, *groups, prefix_overlap, indexed_tokens, compounds]


def _refine_groups(profiles: DataFrame) -> DataFrame:
    """Split groups of dissimilar sets by their fine-grained group key.

    Sets of frequent tokens can share a MinHash by chance, while near-duplicates usually share the next hashes too.
    """
    unique_sets = (
        profiles.filter("fine_grp IS NOT NULL")
        .select("grp", "fine_grp", "digest_a")
        .distinct()
    )
    subgroup_stats = (
        unique_sets.groupBy("grp", "fine_grp")
        .count()
        .groupBy("grp")
        .agg(F.avg("count").alias("members"))
    )
    groups_to_split = prepare_build_side(
        subgroup_stats.filter("members < 2").selectExpr("grp", "true AS is_loose"),
        MAX_BROADCAST_IDS,
    )
    group_key = F.expr("if(is_loose, coalesce(fine_grp, grp), grp)")
    return skew_join(profiles, groups_to_split, "grp", "left").withColumn(
        "grp", group_key
    )


def _group_exact_duplicates(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(*_DIGEST_COLUMNS, "n_shingles", "grp", "shared").agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("text_hash", "doc_id").alias("text_hash"),
        F.count("*").alias("copies"),
    )


def _compute_group_stats(unique_sets: DataFrame, block_sets: int) -> DataFrame:
    num_blocks_expr = f"least(count(*), ceil(greatest(count(*) / {block_sets}, sum(n_shingles) / {BLOCK_TOKENS})))"
    return unique_sets.groupBy("grp").agg(
        F.count("*").alias("members"),
        F.expr(num_blocks_expr).alias("blocks"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.min("shared").alias("shared"),
    )


def _find_candidate_group_pairs(
    token_groups: DataFrame, group_stats: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the group pairs that pass the prefix and size filters, as ``query`` and ``opened`` (target) structs."""
    postings = token_groups.distinct()
    max_band_distance = 1 + int(math.log(1 / threshold, SIZE_BAND_RATIO) + 1e-9)
    overlaps = (
        postings.toDF("token", "ours")
        .join(postings.toDF("token", "theirs"), "token")
        .filter(
            f"ours < theirs AND (theirs >> {HASH_BITS}) - (ours >> {HASH_BITS}) <= {max_band_distance}"
        )
        .groupBy("ours", "theirs")
        .agg(
            F.expr("count_if(token >= 0) AS tokens"),
            F.expr("count_if(token < 0) AS compounds"),
        )
    )
    for join_key, side in (("ours", "query"), ("theirs", "opened")):
        overlaps = overlaps.join(
            group_stats.select(F.col("grp").alias(join_key), F.struct("*").alias(side)),
            join_key,
        )
    cross_group_pairs = overlaps.filter(
        f"""(tokens >= least(query.shared, opened.shared) OR compounds >= {MIN_SHARED_COMPOUNDS})
        AND query.largest * {threshold.denominator} >= opened.smallest * {threshold.numerator}
        AND opened.largest * {threshold.denominator} >= query.smallest * {threshold.numerator}"""
    )
    return cross_group_pairs.select("query", "opened").union(
        group_stats.filter("members > 1").select(F.struct("*"), F.struct("*"))
    )


def _assign_blocks_to_tiles(pairs: DataFrame) -> DataFrame:
    """Return one row per ``tile`` and group ``block``; ``is_opened`` is true for targets and false for queries."""
    tiles = (
        pairs.withColumn(
            "query_block", F.expr("explode(sequence(0L, query.blocks - 1))")
        )
        .withColumn("opened_block", F.expr("explode(sequence(0L, opened.blocks - 1))"))
        .filter("query.grp != opened.grp OR query_block <= opened_block")
    )
    assignments = tiles.selectExpr(
        "array(query.grp, query_block, opened.grp, opened_block) AS tile",
        "stack(2, query.grp, query.blocks, query_block, false, opened.grp, opened.blocks, opened_block, true)"
        " AS (grp, blocks, block, is_opened)",
    )
    return assignments.filter("is_opened OR slice(tile, 1, 2) != slice(tile, 3, 2)")


def _collect_sets_by_tile(
    docs: DataFrame,
    unique_sets: DataFrame,
    tile_assignments: DataFrame,
    serialize_sets: Callable,
) -> DataFrame:
    """Return one row per tile with the full shingle ``sets`` of its one or two blocks."""
    candidates = skew_join(
        unique_sets, tile_assignments.select("grp", "blocks").distinct(), "grp"
    ).selectExpr(
        *_ROW_KEY_COLUMNS, "node", "copies", "grp", "pmod(digest_b, blocks) AS block"
    )
    texts = docs.join(
        prepare_build_side(candidates, MAX_BROADCAST_IDS), _ROW_KEY_COLUMNS
    )
    sets = map_text_column(
        texts, serialize_sets, "tokens binary", ["node", "copies", "grp", "block"]
    )
    return (
        sets.join(prepare_build_side(tile_assignments.drop("blocks")), ["grp", "block"])
        .groupBy("tile")
        .agg(
            F.collect_set(F.struct("is_opened", "node", "copies", "tokens")).alias(
                "sets"
            )
        )
        .selectExpr("slice(tile, 1, 2) = slice(tile, 3, 2) AS is_one_block", "sets")
    )


def _verify_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_target, nodes, copies, tokens = (
                column.to_numpy(zero_copy_only=False)
                for column in batch["sets"].flatten().flatten()
            )
            offsets = lengths_to_offsets(batch["sets"].value_lengths().to_numpy())
            summaries = []
            for is_same_block, tile in zip(
                batch["is_one_block"].to_pylist(), map(slice, offsets, offsets[1:])
            ):
                targets = np.flatnonzero(is_target[tile])
                queries = targets if is_same_block else np.flatnonzero(~is_target[tile])
                linked = _compute_link_matrix(
                    _Block.of(tokens[tile][queries]),
                    _Block.of(tokens[tile][targets]),
                    is_same_block,
                    threshold,
                )
                rows, columns = np.nonzero(linked)
                summaries.append(
                    summarize_links(
                        queries[rows], targets[columns], nodes[tile], copies[tile]
                    )
                )
            yield pa.concat_batches(summaries)

    return map_batches(tiles, verify_partition, LINK_SUMMARY_SCHEMA)


@dataclass(frozen=True)
class _Block:
    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: np.ndarray) -> "_Block":
        return cls(
            np.frombuffer(b"".join(sets), np.uint64),
            np.fromiter(map(len, sets), np.int64, len(sets)) >> 3,
        )

    def cells(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index (row) and vocabulary index (column) of every token found in ``vocabulary``."""
        columns = np.searchsorted(vocabulary[:-1], self.tokens)
        in_vocabulary = vocabulary[columns] == self.tokens
        return lengths_to_row_indices(self.sizes)[in_vocabulary], columns[in_vocabulary]


def _compute_link_matrix(
    queries: _Block, targets: _Block, is_same_block: bool, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of linked query and target sets. Links within a single block are reported once."""
    linked = np.zeros((len(queries.sizes), len(targets.sizes)), bool)
    vocabulary, token_counts = count_unique(targets.tokens)
    vocabulary = vocabulary[token_counts > 1] if is_same_block else vocabulary
    if not len(vocabulary):
        return linked
    rows, columns = queries.cells(vocabulary)
    is_candidate = (
        np.bincount(rows, minlength=len(linked)) * threshold.denominator
        >= queries.sizes * threshold.numerator
    )
    if not is_candidate.any():
        return linked

    vocabulary = vocabulary[count_unique(columns[is_candidate[rows]])[0]]
    queries = _Block(
        queries.tokens[np.repeat(is_candidate, queries.sizes)],
        queries.sizes[is_candidate],
    )
    sides = [
        (len(block.sizes), *block.cells(vocabulary)) for block in (queries, targets)
    ]
    overlaps = np.zeros((len(queries.sizes), len(targets.sizes)), np.int64)
    for start in range(0, len(vocabulary), COLUMN_BATCH_SIZE):
        query_matrix, target_matrix = (
            _build_incidence_matrix(
                *side, start, min(start + COLUMN_BATCH_SIZE, len(vocabulary))
            )
            for side in sides
        )
        overlaps += (query_matrix @ target_matrix.T).astype(np.int64)
    linked[is_candidate] = (
        overlaps * threshold.denominator
        >= (queries.sizes[:, None] + targets.sizes - overlaps) * threshold.numerator
    )
    return np.triu(linked, 1) if is_same_block else linked


def _build_incidence_matrix(
    num_sets: int, rows: np.ndarray, columns: np.ndarray, start: int, end: int
) -> np.ndarray:
    in_bounds = (columns >= start) & (columns < end)
    matrix = np.zeros((num_sets, end - start), np.float32)
    matrix[rows[in_bounds], columns[in_bounds] - start] = 1
    return matrix
