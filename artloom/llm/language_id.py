"""Language identification with bit-sliced Bloom filters over byte n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are interleaved with one
bit per language in each slot, so ANDing an n-gram's slots gives the bitmask of all languages that contain it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from artloom.llm.arrays import (
    accumulate_counts,
    to_binary_array,
    count_unique,
    mix64,
    lengths_to_offsets,
)
from artloom.llm.store import create_folder, get_cached_arrays, write_arrays
from artloom.llm.texts import (
    BYTE_MASKS,
    LETTERS,
    SPACE,
    map_text_column,
    sliding_uint64_view,
    concat_text_bytes,
    iter_text_chunks,
)
from artloom.operators.ranking import with_row_number
from artloom.operators.skew import prepare_build_side, skew_join
from artloom.operators.tasks import map_batches
from artloom.sources.scratch import new_scratch_path
from artloom.sources.tables import materialize, ensure_parallelism

UNDETERMINED = "und"
NGRAM_SIZES = (3, 5)
NUM_HASHES = 2
MAX_BUFFERED_NGRAMS = 1 << 21
CHUNK_BYTES = 1 << 18
PLANE_BATCH_SIZE = 16

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, stored in ``folder`` as one file (a *plane*) per eight languages.

    Languages are ordered by descending amount of training text. Tasks memory-map the planes and score them one at a
    time, so any number of languages is supported.
    """

    folder: str
    planes: int

    @property
    def languages(self) -> list[str]:
        return [
            name
            for plane in range(self.planes)
            for name in _decode_language_names(self._plane(plane))
        ]

    @property
    def false_positive_rates(self) -> np.ndarray:
        return np.concatenate(
            [self._plane(plane)["false_positive_rates"] for plane in range(self.planes)]
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains, corrected for false positives."""
        return np.hstack(
            [match_rates for _, match_rates in self.shares_by_plane(texts)]
        )

    def shares_by_plane(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each plane's language names and the corresponding columns of ``shares``.

        With false positive rate f and true match rate s, the observed hit rate is s + (1 - s) f, which is solved for s.
        """
        for plane_indices in batched(range(self.planes), PLANE_BATCH_SIZE):
            planes = list(map(self._plane, plane_indices))
            hits = np.zeros((len(planes), len(texts), 8))
            totals = np.zeros((len(texts), 1))
            for ngrams, counts in _extract_ngrams(texts):
                slots, row_offsets = _hash_to_slots(
                    ngrams, len(planes[0]["masks"])
                ), np.repeat(np.arange(len(texts)) << 8, counts)
                totals[:, 0] += counts
                for plane_hits, plane in zip(hits, planes):
                    masks = reduce(
                        np.bitwise_and, (plane["masks"][slot] for slot in slots)
                    )
                    plane_hits += (
                        np.bincount(
                            row_offsets + masks, minlength=len(texts) << 8
                        ).reshape(-1, 256)
                        @ _BYTE_TO_BITS
                    )
            for plane_hits, plane in zip(hits, planes):
                fp_rates = plane["false_positive_rates"]
                hit_rates = plane_hits[:, : len(fp_rates)] / np.maximum(totals, 1)
                yield _decode_language_names(plane), np.clip(
                    (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
                )

    def _plane(self, index: int) -> dict[str, np.ndarray]:
        return get_cached_arrays(self.folder, _plane_filename(index))


def train_language_filters(
    docs: DataFrame,
    slot_bits: int = 22,
    min_rate: float = 1e-6,
    max_rate_ratio: float = 4.0,
) -> LanguageFilters:
    """Train Bloom filters on the ``text`` of all rows with a non-null ``lang`` and write them to the shared folder.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_rate``,
    unless another language uses it more than ``max_rate_ratio`` times as often. This exclusion is needed because
    quotations and boilerplate put every common n-gram into every large corpus. Each filter takes ``2 ** slot_bits``
    bits. Languages with the same amount of text are ordered by label.

    Texts are never truncated, and duplicate rows are counted each time. Null or empty texts are ignored, and a label
    with only such texts gets no filter. Empty input produces no filters. Other columns are ignored.
    """
    labelled = ensure_parallelism(
        docs.filter("lang IS NOT NULL").select(F.col("lang").cast("string"), "text")
    )
    counts = map_batches(labelled, _count_ngrams, "lang string, gram bigint, n bigint")
    counts = materialize(
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams"
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = with_row_number(totals, [F.desc("total"), "lang"], "number")
    languages = prepare_build_side(
        languages.selectExpr(
            "lang", "total", "(number - 1) DIV 8 plane", "int(number - 1) % 8 bit"
        )
    )
    rates = skew_join(counts, languages, "lang").withColumn(
        "rate", F.col("n") / F.col("total")
    )
    rate_threshold = F.greatest(
        F.lit(min_rate), F.max("rate").over(Window.partitionBy("gram")) / max_rate_ratio
    )
    selected_ngrams = (
        rates.withColumn("floor", rate_threshold)
        .filter("rate >= floor")
        .select("gram", "plane", "bit")
    )
    folder = create_folder(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "language-filters")
    )
    num_slots = 1 << slot_bits

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _hash_to_slots(
                batch["gram"].to_numpy().view(np.uint64), num_slots
            ):
                yield batch.drop_columns("gram").append_column("slot", pa.array(slots))

    def write_plane(
        key: tuple, plane_words: pa.Table, plane_languages: pa.Table
    ) -> pa.Table:
        words = np.zeros(num_slots // 8, "<i8")
        names = [
            name.encode() for name in plane_languages.sort_by("bit")["lang"].to_pylist()
        ]
        words[plane_words["word"].to_numpy()] = plane_words["bits"].to_numpy()
        fill_ratios = (
            np.bincount(words.view(np.uint8), minlength=256) @ _BYTE_TO_BITS / num_slots
        )
        arrays = {
            "masks": words.view(np.uint8),
            "false_positive_rates": fill_ratios[: len(names)] ** NUM_HASHES,
        }
        arrays |= {
            "names": np.frombuffer(b"".join(names), np.uint8),
            "name_offsets": lengths_to_offsets(list(map(len, names))),
        }
        write_arrays(folder, _plane_filename(key[0].as_py()), arrays)
        return pa.table({"plane": [key[0]]})

    # Pack eight slots into each 64-bit word, so a plane's task receives at most num_slots / 8 rows.
    slots = map_batches(
        selected_ngrams, hash_ngrams, "plane bigint, bit int, slot bigint"
    )
    words = slots.groupBy("plane", F.expr("slot >> 3 AS word"))
    words = words.agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 7) * 8 + bit)) AS bits")
    ).groupBy("plane")
    planes = words.cogroup(languages.toDF(*languages.columns).groupBy("plane"))
    return LanguageFilters(
        folder, planes.applyInArrow(write_plane, "plane bigint").count()
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's language from its full ``text``, without a shuffle.

    Returns the ``keep`` columns, ``lang_pred`` and ``score`` for every input row. ``lang_pred`` is the language with
    the highest corrected n-gram match rate, and ``score`` is that rate. Ties go to the language with more training
    text, then to the smaller label. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    no filters were trained. Empty input returns no rows. Other columns are ignored; a ``keep`` column with the same
    name as an output column is overwritten.
    """

    def predict(texts: pa.Array) -> list:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.full(len(texts), -1.0)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        for names, match_rates in filters.shares_by_plane(texts):
            is_better = has_letter & (match_rates.max(axis=1) > scores)
            predictions[is_better], scores[is_better] = names[
                match_rates[is_better].argmax(axis=1)
            ], match_rates[is_better].max(axis=1)
        return [pa.array(predictions, pa.string()), np.maximum(scores, 0)]

    return map_text_column(
        docs, predict, "lang_pred string, score double", keep, CHUNK_BYTES
    )


def _plane_filename(index: int) -> str:
    return f"plane-{index:06d}.arrow"


def _decode_language_names(plane: dict[str, np.ndarray]) -> np.ndarray:
    return (
        to_binary_array(plane["names"], plane["name_offsets"])
        .cast(pa.string())
        .to_numpy(zero_copy_only=False)
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the lowercased n-grams within each word, including its two boundaries, and the n-gram count per text.

    Results are yielded in chunks to keep the arrays small regardless of text length.
    """
    data, offsets = concat_text_bytes(pc.utf8_lower(texts), LETTERS)
    for chunk_start, ngram_size in product(
        range(0, len(data) - 7, 2 * CHUNK_BYTES), NGRAM_SIZES
    ):
        chunk = data[chunk_start : chunk_start + 2 * CHUNK_BYTES + 7]
        windows, is_letter = sliding_uint64_view(chunk), chunk != SPACE
        interior_masks = (
            is_letter[i : i + len(windows)] for i in range(1, ngram_size - 1)
        )
        starts = np.flatnonzero(reduce(np.logical_and, interior_masks))
        yield windows[starts] & BYTE_MASKS[ngram_size], np.diff(
            np.searchsorted(starts, offsets - chunk_start)
        )


def _hash_to_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return [
        (hashes >> (64 // NUM_HASHES * i)) & (num_slots - 1) for i in range(NUM_HASHES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts before the shuffle. Each key packs the label id above the n-gram."""
    label_to_id: dict[str, int] = {}
    shift = 8 * max(NGRAM_SIZES)

    def iter_partial_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_text_chunks(batches):
            label_ids = np.array(
                [
                    label_to_id.setdefault(lang, len(label_to_id))
                    for lang in chunk["lang"].to_pylist()
                ],
                np.uint64,
            )
            for ngrams, counts in _extract_ngrams(chunk["text"]):
                yield count_unique(ngrams | np.repeat(label_ids << shift, counts))

    for keys, counts in accumulate_counts(iter_partial_counts(), MAX_BUFFERED_NGRAMS):
        ngrams = (keys & BYTE_MASKS[max(NGRAM_SIZES)]).view(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.array(list(label_to_id)).take(keys >> shift),
                "gram": ngrams,
                "n": counts,
            }
        )
