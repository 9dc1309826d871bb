"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from artloom.llm.tokenization import tokenizer_file


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(
    text: str | None, name: str = "word_bpe_49k.json", end_id: int = 1
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(docs: Iterable[tuple], capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(chunk), zlib.crc32(pack_ids(chunk)))
        for doc_id, text in docs
        for ids in [token_ids(text)]
        for start in range(0, len(ids), capacity)
        for chunk in [ids[start : start + capacity]]
    ]


def links_and_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    adjacency = {node: set() for node in ids}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    components = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root
                stack.extend(adjacency[node])
    return {
        node: (len(neighbours), components[node])
        for node, neighbours in adjacency.items()
    }


def jaccard_join(docs: Iterable[tuple], width: int, threshold: str) -> list[tuple]:
    shingles, min_similarity = {}, Fraction(threshold)
    for doc_id, text in docs:
        tokens = words(text)
        shingles[doc_id] = {
            " ".join(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    def are_similar(a: set, b: set) -> bool:
        if (
            not a
            or min(len(a), len(b)) * min_similarity.denominator
            < max(len(a), len(b)) * min_similarity.numerator
        ):
            return False
        intersection_size = len(a & b)
        return intersection_size >= min_similarity * (
            len(a) + len(b) - intersection_size
        )

    node_stats = links_and_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if are_similar(*map(shingles.get, pair))
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), component, degree)
        for doc_id, (degree, component) in node_stats.items()
    ]


def find_embedding_links(
    rows: list[tuple], threshold: float
) -> dict[int, tuple[int, int]]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(
        np.triu((vectors @ vectors.T >= threshold) & (labels[:, None] == labels), 1)
    )
    return links_and_components(ids.tolist(), zip(ids[a].tolist(), ids[b].tolist()))


def compute_contamination(
    docs: Iterable[tuple], items: Iterable[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Return each document's id, word count, matched word count, and sorted ids of matching benchmark items."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = words(text, pattern)
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + ngram_size])].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = words(text, pattern)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if (
                    ngram := tuple(tokens[start : start + length])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


def unigram_scores(
    training_texts: Iterable[str | None], docs: Iterable[tuple]
) -> list[tuple]:
    """Return each document's id, token count, in-vocabulary token count, and add-one smoothed log10 probability."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    denominator = counts.total() + len(counts) + 1
    results = []
    for doc_id, text in docs:
        frequencies = np.array([counts[token] for token in [*words(text), None]])
        results.append(
            (
                doc_id,
                len(frequencies),
                int((frequencies > 0).sum()),
                float(np.log10((frequencies + 1) / denominator).sum()),
            )
        )
    return results


def kneser_ney_probability(
    counts: Counter, token: object, backoff_prob: float
) -> float:
    """Return the Kneser-Ney probability with a discount of 0.9 and a prior of 30. Singletons also back off."""
    discounted_count = counts[token] - 0.9 if counts[token] >= 2 else 0
    discounted_total = sum(n - 0.9 for n in counts.values() if n >= 2)
    return backoff_prob + (discounted_count - discounted_total * backoff_prob) / (
        counts.total() + 30
    )


def trigram_scores(
    training_texts: Iterable[str | None], texts: Iterable[str | None]
) -> list[float]:
    """Return the log10 probability of each text under an exact word-level trigram model."""

    def get_trigrams(text: str | None) -> Iterable[tuple]:
        tokens = [None, None, *words(text), None]
        return zip(tokens, tokens[1:], tokens[2:])

    unigram_counts = Counter()
    continuation_counts = defaultdict(Counter)
    trigram_counts = defaultdict(Counter)
    for (prev2, prev1, token), n in Counter(
        trigram for text in training_texts for trigram in get_trigrams(text)
    ).items():
        unigram_counts[token] += n
        continuation_counts[prev1][token] += 1
        trigram_counts[prev2, prev1][token] = n
    denominator = unigram_counts.total() + len(unigram_counts) + 1

    @cache
    def compute_probability(
        prev2: str | None, prev1: str | None, token: str | None
    ) -> float:
        bigram_prob = kneser_ney_probability(
            continuation_counts[prev1], token, (unigram_counts[token] + 1) / denominator
        )
        return kneser_ney_probability(trigram_counts[prev2, prev1], token, bigram_prob)

    return [
        float(
            np.log10(
                [compute_probability(*trigram) for trigram in get_trigrams(text)]
            ).sum()
        )
        for text in texts
    ]
