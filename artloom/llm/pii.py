"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce overlapping candidate spans. Strict rules accept the unambiguous ones. Boosted trees
classify the rest by format and context, such as obfuscated addresses, national phone numbers and adjacent numbers.
The trees are compiled to SQL, so a corpus is processed in one scan by built-in functions, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.llm.boosted_trees import BoostedTrees
from artloom.llm.pii_candidates import (
    KINDS,
    pii_candidates_sql,
    features,
    is_rule_validated,
    let,
    running,
)
from artloom.sources.tables import materialize

MARGIN_BINS, BINS_PER_UNIT = 48, 4
UNREACHABLE_THRESHOLD = 2.0
_BLOCK_SIZE = 256
_KIND_NAMES_EXPR = f"array({', '.join(map(repr, KINDS))})"
_FEATURES_EXPR = f"array({', '.join(features('span').values())})"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, the calibrated probability per margin bin, and the probability threshold per PII kind."""

    trees: BoostedTrees
    probabilities: tuple[float, ...]
    thresholds: tuple[float, ...]


def train_pii_model(
    labelled_df: DataFrame, sample_rows: int = 20_000, recall_weight: float = 2.0
) -> PiiModel:
    """Train on rows of ``text`` and ground-truth ``spans``, each with a ``kind``, a ``start`` and an ``end``.

    A candidate is positive if it exactly matches a labelled span. The trees are fitted on at most ``sample_rows``
    candidates, sampled by hash from two thirds of the texts. All candidates in the held-out third are used to calibrate
    the margin by isotonic regression and to pick each kind's threshold by maximum F-beta, with beta ``recall_weight``.

    Null text has no candidates, null spans make all candidates negative, and rows are not deduplicated. A kind with no
    positive held-out candidate, as with empty input, is detected by the rules alone. Other columns are ignored.
    """
    is_exact_match = f"own.kind = {_KIND_NAMES_EXPR}[span.kind] AND own.start = span.start AND own.end = span.end"
    example = f"""named_struct(
        'kind', span.kind, 'features', {_FEATURES_EXPR}, 'label', int(coalesce(exists(spans, own -> {is_exact_match}), false)),
        'draw', xxhash64(span.start, span.generator, span.value))"""
    candidates = (
        f"inline_outer(transform({pii_candidates_sql('text')}, span -> {example}))"
    )
    examples = labelled_df.select("text", "spans").selectExpr(
        "pmod(xxhash64(text), 3) = 0 AS held_out", candidates
    )
    examples = materialize(examples.filter("kind IS NOT NULL"), "pii-examples")

    sample = (
        examples.filter("NOT held_out")
        .orderBy("draw", "features", "label")
        .limit(sample_rows)
    )
    rows = [
        row[0] for row in sample.selectExpr("array_append(features, label)").collect()
    ]
    train_data = np.array(rows, np.int64).reshape(-1, len(features("span")) + 1)
    trees = BoostedTrees.fit(train_data[:, :-1], train_data[:, -1])

    binned = (
        examples.filter("held_out")
        .groupBy("kind", F.expr(_margin_bin_expr(trees, "features")), "label")
        .count()
    )
    counts = np.zeros((len(KINDS), MARGIN_BINS, 2))
    for kind, margin_bin, label, count in binned.collect():
        counts[kind, margin_bin, label] = count
    probabilities = fit_isotonic_rates(
        counts[..., 1].sum(axis=0), counts.sum(axis=(0, 2))
    )
    thresholds = (
        _find_best_threshold(kind_counts, probabilities, recall_weight)
        for kind_counts in counts
    )
    return PiiModel(trees, tuple(probabilities.tolist()), tuple(thresholds))


def find_pii(
    docs: DataFrame, model: PiiModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep_cols`` and the PII ``spans`` in its ``text``, sorted by kind and then by start.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), a ``probability``, and
    ``by_rule``. Rule-validated spans are always included, with probability 1. Any other candidate is included if it
    meets its kind's threshold and no other selected span contains it. Ties go to rule spans, then higher probability.

    Null or empty text has no spans, and long text is not truncated. Each input row produces one output row, including
    duplicates and null ids. Other columns are ignored; a ``spans`` column in ``keep_cols`` is replaced.
    """
    probability = f"{_double_array_expr(model.probabilities)}[{_margin_bin_expr(model.trees, _FEATURES_EXPR)}]"
    # Sorted by these fields, a span comes after every span that contains it or takes precedence over it.
    scored = f"""named_struct(
        'start', span.start, 'negative_end', -span.end, 'is_added', NOT certain,
        'negative_probability', -if(certain, 1D, {probability}), 'kind', span.kind)"""
    scored = f"transform({pii_candidates_sql('text')}, span -> {let('certain', is_rule_validated('span'), scored)})"
    is_selected = f"NOT one.is_added OR -one.negative_probability >= {_double_array_expr(model.thresholds)}[one.kind]"
    selected = f"sort_array(filter({scored}, one -> {is_selected}))"
    running_max_ends = running(
        "transform(chosen, one -> -one.negative_end)", "greatest({}, {})"
    )
    outermost = "filter(chosen, (one, at) -> NOT one.is_added OR -one.negative_end > coalesce(get(reach, at - 1), 0))"
    outermost = let("chosen", selected, let("reach", running_max_ends, outermost))
    by_kind = f"sort_array(transform({outermost}, one -> named_struct('kind', one.kind, 'span', one))).span"
    spans = f"""transform({by_kind}, one -> named_struct(
        'kind', {_KIND_NAMES_EXPR}[one.kind], 'start', one.start, 'end', -one.negative_end,
        'probability', -one.negative_probability, 'by_rule', NOT one.is_added))"""
    keep_cols = [f"`{name}`" for name in keep_cols if name.lower() != "spans"]
    # Emit the spans through explode so they are computed once, however often downstream expressions reference them.
    return docs.select(*dict.fromkeys([*keep_cols, "`text`"])).selectExpr(
        *keep_cols, f"explode(array({spans})) AS spans"
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the ``spans`` from ``find_pii`` and replace each in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans produce one placeholder. Null text stays null, and all other columns but ``spans`` are unchanged.
    """
    # Indexing by code point scans from the start of the string, so split the text into short blocks first.
    blocks = f"regexp_extract_all(text, '(?s).{{1,{_BLOCK_SIZE}}}+', 0)"

    def slice_text(start: str, end: str) -> str:
        block_slice = f"slice(blocks, int({start} DIV {_BLOCK_SIZE}) + 1, int(({end} - {start}) DIV {_BLOCK_SIZE}) + 2)"
        return f"substring(array_join({block_slice}, ''), {start} % {_BLOCK_SIZE} + 1, {end} - {start})"

    segment = f"if(one.start < done, '', concat({slice_text('done', 'one.start')}, '[', upper(one.kind), ']'))"
    segments = f"transform(ordered, (one, at) -> {let('done', 'coalesce(get(reach, at - 1), 0)', segment)})"
    redacted = f"concat(array_join({segments}, ''), substring(text, element_at(reach, -1) + 1))"
    redacted = let(
        "blocks",
        blocks,
        let("reach", running("ordered.end", "greatest({}, {})"), redacted),
    )
    ordered = "sort_array(transform(spans, one -> named_struct('start', one.start, 'end', one.end, 'kind', one.kind)))"
    text = F.expr(f"if(size(spans) = 0, text, {let('ordered', ordered, redacted)})")
    return find_pii(docs, model, docs.columns).withColumn("text", text)


def fit_isotonic_rates(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``positives / totals`` by pooling adjacent violators.

    An empty bin is merged into the previous pool.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, totals, np.ones(len(positives))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_positives, pool_totals, pool_sizes = np.array(pools).T
    return np.repeat(
        pool_positives / np.maximum(pool_totals, 1), pool_sizes.astype(int)
    )


def _find_best_threshold(
    counts: np.ndarray, probabilities: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the highest F-beta score. Ties go to the threshold closest to 0.5."""
    thresholds = np.unique(probabilities[probabilities > 0])
    thresholds = thresholds[np.argsort(abs(thresholds - 0.5), kind="stable")]
    false_positives, true_positives = (
        (probabilities >= thresholds[:, None]) @ counts
    ).T
    scores = true_positives / np.maximum(
        true_positives + false_positives + recall_weight**2 * counts[:, 1].sum(), 1
    )
    return float(thresholds[scores.argmax()]) if scores.any() else UNREACHABLE_THRESHOLD


def _margin_bin_expr(trees: BoostedTrees, feature_vector: str) -> str:
    margin = trees.sql([f"traits[{index}]" for index in range(len(features("span")))])
    bin_index = f"int(floor({margin} * {BINS_PER_UNIT})) + {MARGIN_BINS // 2}"
    return let(
        "traits", feature_vector, f"greatest(0, least({bin_index}, {MARGIN_BINS - 1}))"
    )


def _double_array_expr(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"
