import hashlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from artloom.llm import queries, token_pairs
from artloom.llm.token_alignment import (
    align_tokens,
    count_links,
    parse_groups,
    compute_link_agreement,
    find_shared_boundaries,
)
from artloom.llm.token_pairs import PairEncoder, TokenizerPair, TokenBatch
from artloom.llm.tokenization import tokenizer_file
from tests.compare import assert_rows, get_data_folder, read_table_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)

TOKENIZER_FILES = [tokenizer_file(name) for name in queries.ALIGNED_TOKENIZERS]
TOKENIZER_PAIR = TokenizerPair.from_files(*TOKENIZER_FILES)
ENCODER = PairEncoder(TOKENIZER_PAIR)
A = Tokenizer.from_file(TOKENIZER_FILES[0])
B = SentencePieceProcessor(model_file=TOKENIZER_FILES[1])
A.encode_special_tokens = True
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZé.,' \n\r\t1\x00\x1c\x85\xa0 ▁漢🙂", "  ", "'s", "the", "<s>", "<|endoftext|>"]
)


def whole_encodings(text: str | None) -> tuple[list[int], list[int]]:
    """Encode the full text with both tokenizers. Only the SentencePiece space marker (U+2581) does not round-trip."""
    if not text or "▁" in text:
        return [], []
    return A.encode(f" {text}", add_special_tokens=False).ids, B.encode(text)


def get_aligned_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    ids_a, ids_b = whole_encodings(text)
    byte_lengths_b = (
        1 if B.is_byte(i) else len(B.id_to_piece(i).replace("▁", " ").encode())
        for i in ids_b
    )
    byte_lengths = (len(A.id_to_token(i)) for i in ids_a), byte_lengths_b
    index_a, index_b = (
        {end: count for count, end in enumerate(accumulate(lengths, initial=0))}
        for lengths in byte_lengths
    )
    shared_boundaries = sorted(index_a.keys() & index_b.keys())
    return [
        (ids_a[index_a[start] : index_a[end]], ids_b[index_b[start] : index_b[end]])
        for start, end in pairwise(shared_boundaries)
    ]


def expected_alignments(docs: list[tuple]) -> list[tuple]:
    doc_groups = [get_aligned_groups(text) for _, text in docs]
    max_counts = Counter()
    rows = []
    link_counts = Counter((a[-1], b[-1]) for groups in doc_groups for a, b in groups)
    for (_, id_b), count in link_counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for (doc_id, _), groups in zip(docs, doc_groups):
        link_stats = [(link_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        text = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        metrics = (
            len(link_stats),
            sum(count == max_count for count, max_count in link_stats),
            sum(count for count, _ in link_stats),
        )
        rows.append((doc_id, *token_counts, len(groups), text, *metrics))
    return rows


def encode_to_lists(encoder: PairEncoder, texts: list) -> list[tuple]:
    batches = encoder.encode(pa.array(texts, pa.string()))
    return list(
        zip(
            *(
                [
                    batch.ids[start:end].tolist()
                    for start, end in pairwise(batch.offsets)
                ]
                for batch in batches
            )
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text(),
            st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join),
        ),
        max_size=4,
    )
)
def test_cached_segments_match_full_text_encoding(texts):
    assert encode_to_lists(ENCODER, texts) == list(map(whole_encodings, texts))


def test_small_or_disabled_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(token_pairs, "CACHE_SLOTS", 64)
    monkeypatch.setattr(token_pairs, "CACHED_IDS", 2000)
    encoder = PairEncoder(TOKENIZER_PAIR)
    texts = [*EDGE_CASE_TEXTS[:-1], *(prose(seed, 300) for seed in range(10))]
    assert encoder.remembers_words
    assert [encode_to_lists(encoder, [text])[0] for text in texts] == list(
        map(whole_encodings, texts)
    )
    encoder.remembers_words = False
    assert encode_to_lists(encoder, texts) == list(map(whole_encodings, texts))


@settings(deadline=None, database=None)
@given(st.sets(st.integers(1, 99)), st.sets(st.integers(1, 99)))
def test_shared_boundaries_match_set_intersection(boundaries_a, boundaries_b):
    end_offsets = (
        np.array([*sorted(boundaries), 100])
        for boundaries in (boundaries_a, boundaries_b)
    )
    a, b = (TokenBatch(ends, ends, np.array([0, len(ends)])) for ends in end_offsets)
    last_a, last_b = find_shared_boundaries(a, b)
    assert (
        a.ends[last_a].tolist()
        == b.ends[last_b].tolist()
        == [*sorted(boundaries_a & boundaries_b), 100]
    )


def test_million_tokens_without_shared_boundary_form_one_group():
    end_offsets = (
        np.append(np.arange(start, 2_000_000, 2), 2_000_000) for start in (1, 2)
    )
    a, b = (TokenBatch(ends, ends, np.array([0, len(ends)])) for ends in end_offsets)
    assert [indices.tolist() for indices in find_shared_boundaries(a, b)] == [
        [len(a.ids) - 1],
        [len(b.ids) - 1],
    ]


def test_edge_cases_match_brute_force(table):
    docs = [
        *EDGE_CASE_DOCS,
        *EDGE_CASE_DOCS[3:5],
        (None, "no id"),
        (1, "a▁b"),
        (2, " "),
        (3, "<s> </s> <unk> <0x41>"),
    ]
    input_df = with_conflicting_columns(
        table(DOCS_SCHEMA, docs), "links", "groups", "n_best"
    ).repartition(3)
    aligned_df = align_tokens(input_df, TOKENIZER_PAIR, ["doc_id", "links", "n_best"])
    assert_rows(
        compute_link_agreement(aligned_df, count_links(aligned_df)),
        expected_alignments(docs),
    )


def test_parses_groups_and_marks_all_tied_links_as_best(table):
    aligned_df = align_tokens(
        table(DOCS_SCHEMA, [(1, "Tokenization 2024"), (2, None)]), TOKENIZER_PAIR
    )
    parsed_groups = [
        [tuple(group) for group in row[0]]
        for row in aligned_df.select(parse_groups()).collect()
    ]
    assert parsed_groups == [get_aligned_groups("Tokenization 2024"), []]
    links_df = table(
        "links array<bigint>",
        [([1 << 32 | 9, 2 << 32 | 9] * 2 + [3 << 32 | 9],), (None,)],
    )
    assert_rows(
        count_links(links_df), [(1, 9, 2, True), (2, 9, 2, True), (3, 9, 1, False)]
    )
    assert_rows(
        compute_link_agreement(links_df, count_links(links_df).filter("id_a > 1")),
        [(5, 2, 5), (0, 0, 0)],
    )


def test_empty_input(table):
    aligned_df = align_tokens(table(DOCS_SCHEMA, []), TOKENIZER_PAIR)
    assert compute_link_agreement(aligned_df, count_links(aligned_df)).isEmpty()


def test_aligned_tokens(spark):
    folder = get_data_folder("sf0.001")
    expected = expected_alignments(
        [(row["doc_id"], row["text"]) for row in read_table_rows(folder, "documents")]
    )
    expected_with_digests = [
        (*row[:4], *row[5:], row[4] and hashlib.sha256(row[4].encode()).hexdigest())
        for row in expected
    ]
    assert_rows(queries.aligned_tokens(spark, folder), expected_with_digests)
