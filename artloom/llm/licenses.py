"""Detect each file's licence from its own notice, or inherit it from the nearest licence file in the directory tree."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.llm.arrays import (
    count_unique,
    lengths_to_offsets,
    lengths_to_row_indices,
    runs,
    spans,
)
from artloom.llm.gathering import sum_partition_counters
from artloom.llm.license_templates import QUALIFIERS, PROPRIETARY_LICENSE, TEMPLATES
from artloom.llm.texts import ALPHANUMERIC, Words, map_text_column, iter_text_chunks
from artloom.operators.skew import skew_join
from artloom.sources.tables import materialize, ensure_parallelism

UNKNOWN_LICENSE = "NOASSERTION"
_LICENSE_FAMILY_PATTERN = "(?i:mit|bsd|apache|[al]?gpl|mpl|isc|lesser)"
# Matches names such as LICENSE, COPYING.LESSER, LICENSE-2.0.txt, LICENSE.MIT and MIT-LICENSE, but not license.py.
LICENSE_FILE_PATTERN = (
    rf"(^|/)((?i:(un)?licen[cs]e|copying)|[^/]+[-_.]LICEN[CS]E|{_LICENSE_FAMILY_PATTERN}[^/]*[-_.](?i:licen[cs]e))([-_\d][^/.]*)?"
    rf"(\.([A-Z]{{3}}|\d|{_LICENSE_FAMILY_PATTERN})[^/.]*)*(?i:\.(txt|md|rst))?$"
)
# The LGPL adds permissions on top of the GPL, so it ships as a separate file next to the GPL text.
LESSER_SUFFIX_PATTERN = r"(?i)[-_.](lesser|lib)(\.[^/.]*)?$"
# Captures the licence declared by an SPDX tag, which may be a compound expression.
SPDX_TAG_PATTERN = (
    r"SPDX-License-Identifier:[ \t(]*(?P<stated>[\w.+-]*\w(?:[+) ]+(?:AND|OR|WITH)\b)?)"
)
# Maximum word count of a short template, which does little more than name its licence.
NAMING_WORDS = 16
TERM_BITS = 18
TERMS = 1 << TERM_BITS
PASSAGE_BATCH_SIZE = 4096
WINDOW_BATCH_WORDS = 1 << 18


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``path``, ``license``, ``score``, ``origin`` and ``license_path`` for each file.

    Each passage (a line, a paragraph or the whole ``text``) becomes a sparse TF-IDF vector, using document frequencies
    from all files. A passage matches the (licence, text) template with the highest cosine similarity, reported as
    ``score``, if that is at least ``threshold``. Among several matches, the one covering the most template text is
    chosen, so a full notice takes precedence over an "All rights reserved" line above it. ``origin`` is then
    ``header``, or ``license_file`` for a file named like ``LICENSE`` or ``COPYING``. Any other file has the origin
    ``inherited`` and the licence of ``license_path``, the best-scoring licence file in the nearest enclosing directory
    that has one. An unmatched licence file is ``NOASSERTION`` and still overrides those in parent directories. If none
    of this applies, the four columns are null.

    A notice may not align with passage boundaries, so each template is also compared with every sliding window of the
    same word count. The best of each run of consecutive windows that reach ``threshold`` is a match, unless it is more
    similar to another template. Because a window can end anywhere, it must contain every word of the licence name that
    appears in the template.

    Cosine similarity is insensitive to a single word that distinguishes two licences. A text is therefore also
    ``NOASSERTION`` if it resembles a short notice but gives another name or version, or if its SPDX tag does not
    declare the matched licence. Any other notice or a recognised licence file overrides a bare "All rights reserved".
    ``COPYING.LESSER`` takes precedence over other licence files in the same directory.

    Null or blank texts match nothing, and long texts are not truncated. A file with a null path cannot inherit a
    licence. Ties go to the earlier template, passage and path. The output has one row per input row, so empty input
    gives empty output. Other columns are ignored; a ``keep`` column named like a result column is replaced.
    """
    keep = [
        name
        for name in keep
        if name.lower() not in ("path", "license", "score", "origin", "license_path")
    ]
    files = ensure_parallelism(
        files.select(
            F.struct(*(f"`{name}`" for name in [*keep, "path"])).alias("file"), "text"
        )
    )
    template_words = Words.of(
        pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC
    )
    vocabulary = pd.Index(count_unique(template_words.hashes())[0])

    def count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        doc_freqs = np.zeros(TERMS + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"], ALPHANUMERIC)
            _, terms, _ = _count_terms(
                lengths_to_row_indices(words.counts), _terms(words, vocabulary)
            )
            doc_freqs += np.bincount(terms, minlength=TERMS + 1)
            doc_freqs[TERMS] += len(chunk)
        return doc_freqs

    doc_freqs = sum_partition_counters(
        files.select("text"), count_document_frequencies, TERMS + 1
    )
    license_names = [name for name, _ in templates]
    idf = 1 + np.log((1 + doc_freqs[TERMS]) / (1 + doc_freqs[:TERMS]))
    broadcast_matcher = files.sparkSession.sparkContext.broadcast(
        _Matcher.of(license_names, template_words, vocabulary, idf)
    )

    def match_licenses(texts: pa.Array) -> list[pa.Array]:
        template_ids, scores = broadcast_matcher.value.match(texts, threshold)
        licenses = pa.array([*license_names, UNKNOWN_LICENSE]).take(
            pa.array(template_ids, mask=template_ids < 0)
        )
        licenses = pc.if_else(
            _has_conflicting_spdx_tag(texts, licenses), UNKNOWN_LICENSE, licenses
        )
        return [
            licenses,
            pc.if_else(pc.not_equal(licenses, UNKNOWN_LICENSE), scores, None),
        ]

    return _inherit_directory_licenses(
        materialize(
            map_text_column(
                files, match_licenses, "license string, score double", ["file"]
            ),
            "license-matches",
        )
    )


def _has_conflicting_spdx_tag(texts: pa.Array, licenses: pa.Array) -> pa.Array:
    declared = pc.struct_field(pc.extract_regex(texts, SPDX_TAG_PATTERN), "stated")
    normalized = pc.ascii_lower(
        pc.replace_substring_regex(declared, "-(only|or-later)$", "")
    )
    return pc.not_equal(normalized, pc.ascii_lower(licenses.fill_null(""))).fill_null(
        False
    )


def _inherit_directory_licenses(matches: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest enclosing directory that has a licence file.

    Only distinct directories are joined to their ancestors, so that join does not grow with the files per directory.
    """
    files = matches.withColumns(
        {
            "directory": F.expr(
                "array_remove(split(regexp_extract(file.path, '(?s)^(.*)/', 1), '/'), '')"
            ),
            "is_license_file": F.coalesce(
                F.col("file.path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
            ),
        }
    )
    files = files.withColumn(
        "license",
        F.coalesce("license", F.when(F.col("is_license_file"), UNKNOWN_LICENSE)),
    )
    sort_keys = ~F.col("file.path").rlike(LESSER_SUFFIX_PATTERN), -F.coalesce(
        "score", F.lit(0)
    )
    best_license = F.min(F.struct(*sort_keys, "file.path", "license", "score")).alias(
        "granted"
    )
    directory_licenses = (
        files.where("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(best_license)
    )
    ancestors = files.select("directory").distinct()
    ancestors = ancestors.withColumn(
        "depth", F.expr("explode(sequence(0, array_size(directory)))")
    )
    ancestors = ancestors.withColumn("ancestor", F.expr("slice(directory, 1, depth)"))
    nearest_licenses = skew_join(ancestors, directory_licenses, "ancestor").groupBy(
        "directory"
    )
    nearest_licenses = nearest_licenses.agg(
        F.max_by("granted", "depth").alias("granted")
    )
    is_overridden = f"license = '{PROPRIETARY_LICENSE}' AND NOT is_license_file AND granted.license != '{UNKNOWN_LICENSE}'"
    files = skew_join(files, nearest_licenses, "directory", "left").withColumn(
        "license", F.expr(f"if({is_overridden}, NULL, license)")
    )
    return files.selectExpr(
        "file.*",
        "coalesce(license, granted.license) AS license",
        "if(license IS NULL, granted.score, score) AS score",
        """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'header'
            WHEN granted IS NOT NULL THEN 'inherited' END AS origin""",
        "if(license IS NULL, granted.path, file.path) AS license_path",
    )


def _terms(words: Words, vocabulary: pd.Index) -> np.ndarray:
    """Map words to term ids. Template words get dedicated ids; all other words are hashed into the remaining ids."""
    hashes = words.hashes()
    vocab_ids = vocabulary.get_indexer(hashes)
    return np.where(
        vocab_ids >= 0,
        vocab_ids,
        len(vocabulary) + ((hashes >> 32) * (TERMS - len(vocabulary)) >> 32).view("i8"),
    )


def _count_terms(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = count_unique(rows << TERM_BITS | terms)
    return keys >> TERM_BITS, keys & (TERMS - 1), counts


def _compute_tfidf_vectors(
    rows: np.ndarray, terms: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the rows, terms and weights of the L2-normalised sparse TF-IDF vectors, plus their original norms."""
    rows, terms, counts = _count_terms(rows, terms)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[terms]
    norms = np.sqrt(np.bincount(rows, weights**2))
    return rows, terms, weights / norms[rows], norms


class _SlidingWindows:
    """All windows of ``width`` words, indexed by start position. Rolling sums update as words enter and leave."""

    def __init__(self, terms: np.ndarray, width: int, idf: np.ndarray) -> None:
        self.terms, self.width = terms, width
        keys = np.sort(terms << 32 | np.arange(len(terms)))
        positions = keys & 0xFFFFFFFF
        ranks = np.arange(len(keys))
        # Each word's term frequency in the window ending at that word, and in the window starting at it.
        term_freqs = np.empty((2, len(keys)), np.int32)
        term_freqs[0, positions] = (
            ranks + 1 - np.searchsorted(keys, keys - width, "right")
        )
        term_freqs[1, positions] = np.searchsorted(keys, keys + width) - ranks
        sublinear_tf = np.append(0, 1 + np.log(np.arange(1, width + 1)))
        term_idf = idf[terms]
        self.steps = np.diff(sublinear_tf, prepend=0)[term_freqs] * term_idf
        self.lengths = np.sqrt(
            self._sums(*(np.diff(sublinear_tf**2, prepend=0)[term_freqs] * term_idf**2))
        )

    def cosines(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return each window's cosine similarity to ``unit_vector``, whose last weight covers all higher term ids."""
        return (
            self._sums(*(self.steps * unit_vector.take(self.terms, mode="clip")))
            / self.lengths
        )

    def hold(self, term: int) -> np.ndarray:
        is_term = (self.terms == term).astype(np.int8)
        return self._sums(is_term, is_term) > 0

    def _sums(self, entering: np.ndarray, leaving: np.ndarray) -> np.ndarray:
        deltas = entering.copy()
        deltas[self.width :] -= leaving[: -self.width]
        return np.cumsum(deltas)[self.width - 1 :]


class _LicenseMatch(NamedTuple):
    row: int
    template: int
    cosine: float
    is_misnamed: bool


@dataclass(frozen=True)
class _Matcher:
    """Inverted index of the template vectors. Postings for term ``t`` span ``offsets[t]`` to ``offsets[t + 1]``.

    For each template, ``lengths`` holds the vector norm, ``widths`` the word count, ``naming`` the terms of the licence
    name, and ``is_reservation`` whether it is a proprietary notice. ``telling`` holds the terms that distinguish
    licence names, and ``own_telling`` the subset that occurs in each short template.
    """

    vocabulary: pd.Index
    idf: np.ndarray
    offsets: np.ndarray
    templates: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    widths: np.ndarray
    naming: list[np.ndarray]
    is_reservation: list[bool]
    telling: frozenset[int]
    own_telling: list[frozenset[int]]

    @classmethod
    def of(
        cls,
        license_names: Sequence[str],
        template_words: Words,
        vocabulary: pd.Index,
        idf: np.ndarray,
    ) -> "_Matcher":
        rows, terms, weights, norms = _compute_tfidf_vectors(
            lengths_to_row_indices(template_words.counts),
            _terms(template_words, vocabulary),
            idf,
        )
        tokenized_names = Words.of(
            pc.replace_substring_regex(
                pa.array(license_names, pa.string()), r"\b\d+\b", ""
            ),
            ALPHANUMERIC,
        )
        tokenized_names = np.split(
            _terms(tokenized_names, vocabulary), tokenized_names.offsets[1:-1]
        )
        name_terms = [
            np.intersect1d(name_tokens, terms[rows == row])
            for row, name_tokens in enumerate(tokenized_names)
        ]
        order = np.argsort(terms, kind="stable")
        offsets = lengths_to_offsets(np.bincount(terms))
        qualifiers = _terms(Words.of(pa.array([QUALIFIERS]), ALPHANUMERIC), vocabulary)
        keywords = frozenset(np.concatenate([qualifiers, *name_terms]).tolist())
        is_short = template_words.counts[rows] <= NAMING_WORDS
        template_keywords = [
            keywords.intersection(terms[is_short & (rows == row)].tolist())
            for row in range(len(license_names))
        ]
        template_fields = (
            norms,
            template_words.counts,
            name_terms,
            [name == PROPRIETARY_LICENSE for name in license_names],
        )
        return cls(
            vocabulary,
            idf,
            offsets,
            rows[order],
            weights[order],
            *template_fields,
            keywords,
            template_keywords,
        )

    def match(self, texts: pa.Array, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the best template's index and cosine similarity for each text.

        The index is -1 if nothing matches, and one past the last template if the licence name or version differs.
        """
        best_templates = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        best_priorities = {}
        for text_id, template, cosine, is_misnamed in self._all_matches(
            texts, threshold
        ):
            priority = (
                not self.is_reservation[template],
                not is_misnamed,
                cosine * self.lengths[template],
            )
            if priority > best_priorities.get(text_id, ()):
                best_templates[text_id] = len(self.widths) if is_misnamed else template
                scores[text_id], best_priorities[text_id] = cosine, priority
        return best_templates, np.minimum(scores, 1)

    def _all_matches(
        self, texts: pa.Array, threshold: float
    ) -> Iterator[_LicenseMatch]:
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        words = Words.of(lines.flatten(), ALPHANUMERIC)
        line_to_text = lengths_to_row_indices(lines.value_lengths().to_numpy())
        terms = _terms(words, self.vocabulary)
        line_to_paragraph = np.cumsum(words.counts == 0) + line_to_text
        for line_to_passage in (
            np.arange(len(line_to_text)),
            line_to_paragraph,
            line_to_text,
        ):
            for match in self._matches(
                np.repeat(line_to_passage, words.counts), terms, threshold
            ):
                yield match._replace(
                    row=line_to_text[np.searchsorted(line_to_passage, match.row)]
                )

        word_to_text = np.repeat(line_to_text, words.counts)
        for template, starts in self._best_windows(word_to_text, terms, threshold):
            for batch_starts in np.array_split(
                starts, 1 + len(starts) * self.widths[template] // WINDOW_BATCH_WORDS
            ):
                widths = np.full(len(batch_starts), self.widths[template])
                for match in self._matches(
                    lengths_to_row_indices(widths),
                    terms[spans(batch_starts, widths)],
                    threshold,
                ):
                    if match.template == template:
                        yield match._replace(row=word_to_text[batch_starts[match.row]])

    def _best_windows(
        self, text_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each template, yield the start of the best window in each run of windows that reach ``threshold``."""
        word_counts = np.bincount(text_ids)
        is_candidate = np.zeros((len(word_counts), len(self.widths)), bool)
        offsets = lengths_to_offsets(word_counts)
        # A window's cosine is at most the norm of the template vector restricted to the terms in the text.
        in_vocabulary = terms < len(self.vocabulary)
        rows, present_terms, _ = _count_terms(
            text_ids[in_vocabulary], terms[in_vocabulary]
        )
        for batch_rows, squared_bounds in self._products(
            rows, present_terms, np.ones(len(rows)), self.weights**2
        ):
            is_candidate[batch_rows] = (
                (squared_bounds >= threshold**2 - 1e-9)
                & (word_counts[batch_rows, None] > self.widths)
                & (self.widths > 0)
            )

        posting_terms = lengths_to_row_indices(np.diff(self.offsets))
        for width in np.unique(self.widths[is_candidate.any(axis=0)]):
            is_width_candidate = is_candidate & (self.widths == width)
            candidate_texts = np.flatnonzero(is_width_candidate.any(axis=1))
            positions = spans(offsets[candidate_texts], word_counts[candidate_texts])
            windows = _SlidingWindows(terms[positions], width, self.idf)
            in_one_text = (
                text_ids[positions[: len(positions) - width + 1]]
                == text_ids[positions[width - 1 :]]
            )
            for template in np.flatnonzero(is_width_candidate.any(axis=0)):
                in_template = self.templates == template
                cosines = windows.cosines(
                    np.bincount(
                        posting_terms[in_template],
                        self.weights[in_template],
                        len(self.vocabulary) + 1,
                    )
                )
                is_match = in_one_text & (cosines >= threshold)
                for term in self.naming[template] if is_match.any() else ():
                    is_match &= windows.hold(term)
                if len(starts := np.flatnonzero(is_match)):
                    run_ids = starts - np.arange(len(starts))
                    yield template, positions[
                        starts[
                            np.lexsort((-cosines[starts], run_ids))[runs(run_ids)[0]]
                        ]
                    ]

    def _matches(
        self, rows: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[_LicenseMatch]:
        rows, terms, weights, _ = _compute_tfidf_vectors(rows, terms, self.idf)
        # A vector's cosine is at most its norm restricted to the template vocabulary.
        in_vocabulary = terms < len(self.vocabulary)
        is_candidate = (
            in_vocabulary
            & (
                np.bincount(rows, weights**2 * in_vocabulary) >= threshold**2 - 1e-9
            )[rows]
        )
        for batch_rows, cosines in self._products(
            rows[is_candidate], terms[is_candidate], weights[is_candidate], self.weights
        ):
            is_match = cosines.max(axis=1) >= threshold
            for row, row_cosines in zip(batch_rows[is_match], cosines[is_match]):
                expected_keywords = self.own_telling[row_cosines.argmax()]
                row_terms = terms[slice(*np.searchsorted(rows, [row, row + 1]))]
                is_misnamed = (
                    bool(expected_keywords)
                    and self.telling.intersection(row_terms.tolist())
                    != expected_keywords
                )
                yield _LicenseMatch(
                    row, row_cosines.argmax(), row_cosines.max(), is_misnamed
                )

    def _products(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        posting_weights: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of rows and their dot products with all templates, as weighted by ``posting_weights``."""
        row_starts, row_sizes = runs(rows)
        for start in range(0, len(row_starts), PASSAGE_BATCH_SIZE):
            batch = slice(start, start + PASSAGE_BATCH_SIZE)
            entry_indices = spans(row_starts[batch], row_sizes[batch])
            posting_counts = np.diff(self.offsets)[terms[entry_indices]]
            posting_indices = spans(self.offsets[terms[entry_indices]], posting_counts)
            pair_ids = (
                np.repeat(lengths_to_row_indices(row_sizes[batch]), posting_counts)
                * len(self.widths)
                + self.templates[posting_indices]
            )
            products = (
                np.repeat(weights[entry_indices], posting_counts)
                * posting_weights[posting_indices]
            )
            dot_products = np.bincount(
                pair_ids, products, len(row_sizes[batch]) * len(self.widths)
            )
            yield rows[row_starts[batch]], dot_products.reshape(
                len(row_sizes[batch]), -1
            )
