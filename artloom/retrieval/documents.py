"""Document preprocessing: Markdown conversion, chunking and passage deduplication."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.functions.text import WHITESPACE, strip
from artloom.operators.tasks import Loader, apply_model, flat_map_rows

# Maximum chunk length and maximum overlap with the previous chunk, in code points.
CHUNK_SIZE = 1500
CHUNK_OVERLAP = 32
# Separators to split on, from coarsest to finest: paragraphs, lines, words, characters.
SEPARATORS = ("\n\n", "\n", " ", "")

# Takes a raw document, as text or bytes, and returns Markdown.
Converter = Callable[[str | bytes], str]


def convert_documents(
    documents: DataFrame, load_converter: Loader[Converter], column: str
) -> DataFrame:
    """Replace the raw ``column`` with ``status``, ``markdown`` and ``error``. Failures are isolated per document."""
    keep = documents.drop(column).columns
    converted = apply_model(
        documents, load_converter, [column], "markdown string", keep
    )
    return converted.select(*keep, "status", "markdown", "error")


def chunk_documents(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Explode ``text`` into one row per chunk, with a zero-based ``chunk_idx`` and the chunk as ``text``. No shuffle."""
    if not 0 <= overlap < size:
        raise ValueError(
            "The overlap must be at least 0 and smaller than the chunk size."
        )
    return flat_map_rows(
        documents.filter("text IS NOT NULL"),
        lambda text: enumerate(split_text(text, size, overlap)),
        ["text"],
        "chunk_idx int, text string",
        keep=documents.drop("text").columns,
    )


def split_text(
    text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> list[str]:
    """Split text into stripped, non-empty chunks of at most ``size`` code points, using the coarsest separator possible.

    Each chunk repeats as many whole trailing segments of the previous chunk as fit in ``overlap``, which is often none.
    """
    stripped = (
        span.strip(WHITESPACE) for span in _iter_chunks(text, SEPARATORS, size, overlap)
    )
    return [chunk for chunk in stripped if chunk]


def _iter_chunks(
    text: str, separators: Sequence[str], size: int, overlap: int
) -> Iterator[str]:
    """Yield chunks by sliding a window over the candidate split offsets. The window starts at ``offsets[first_idx]``."""
    if len(text) < size:
        yield text
        return
    separator, *finer_separators = separators
    if separator:
        offsets = [
            0,
            *(match.start() for match in re.finditer(re.escape(separator), text)),
            len(text),
        ]
    else:
        offsets = range(len(text) + 1)
    first_idx = 0
    for segment_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
        if finer_separators and end - start >= size:
            yield text[offsets[first_idx] : start]
            yield from _iter_chunks(text[start:end], finer_separators, size, overlap)
            first_idx = segment_idx + 1
        elif end - offsets[first_idx] > size:
            yield text[offsets[first_idx] : start]
            first_idx = bisect_left(
                offsets, max(start - overlap, end - size), first_idx, segment_idx
            )
    yield text[offsets[first_idx] :]


def deduplicate_texts(passages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row per distinct stripped text, with the ``order_by`` columns of its first occurrence, the stripped
    ``text`` and the number of ``copies``. Null and blank texts are dropped.

    Partial aggregation merges duplicates before the shuffle, so boilerplate shared by every document causes no skew.
    """
    stripped = passages.select(*order_by, strip("text").alias("text"))
    # min() over a numeric column runs as a hash aggregate; over a struct it needs a sort aggregate, which sorts the texts.
    min_key = (
        F.struct(F.min(*order_by).alias(*order_by))
        if len(order_by) == 1
        else F.min(F.struct(*order_by))
    )
    deduplicated = stripped.groupBy("text").agg(
        min_key.alias("first"), F.expr("count_if(text != '') AS copies")
    )
    return deduplicated.filter("copies > 0").select("first.*", "text", "copies")
