"""Detect record boundaries in parallel in large CSV files whose quoted fields may contain newlines.

A line starts inside a quoted field if an odd number of quotes precede it. A task does not know its initial quote
parity, so it tracks relative parity and computes results for both cases. A prefix sum over the splits then resolves
the parity. Single-line records are neither shuffled nor sorted; only multiline records are grouped and reassembled.
"""

import csv
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from artloom.operators.skew import prepare_build_side
from artloom.operators.tasks import map_batches
from artloom.sources.tables import materialize
from artloom.sources.text_files import MAX_BROADCAST_SPLITS

_QUOTED_PATTERN = r'(?:[^"]|"")*'
# A quoted field, or a field that does not start with a quote.
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"|(?:[^",\r][^,\r]*)?)'
# Valid line patterns, keyed by (starts inside a quoted field, ends inside a quoted field).
_LINE_PATTERNS = {
    (False, False): rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\r?\z",
    (False, True): rf'\A(?:{_FIELD_PATTERN},)*"{_QUOTED_PATTERN}\z',
    (True, False): rf'\A{_QUOTED_PATTERN}"(?:,{_FIELD_PATTERN})*\r?\z',
    (
        True,
        True,
    ): rf'\A{_QUOTED_PATTERN}(?:",(?:{_FIELD_PATTERN},)*"{_QUOTED_PATTERN})?\z',
}
# UTF-8 bytes of U+0000 and U+FFFF, which the CSV parser reserves for internal use.
_RESERVED_PATTERN = r"\x00|\xEF\xBF\xBF"

_QUOTE_STATE_SCHEMA = (
    "is_odd boolean, is_flipped boolean, flipped bigint, unflipped bigint, "
    "fits_outside boolean, fits_inside boolean, has_return boolean"
)


def split_records(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame | None:
    """Return each non-header record's raw text as ``value``, with its ``file`` and record ``number`` in that file.

    Every line is validated against the CSV grammar, which guarantees the same records as a sequential read. Returns
    None on an invalid line (e.g. a stray quote), a mismatched ``header`` or mixed line endings. The lines are
    materialized because a second scan might use different split boundaries.
    """
    meta_cols = "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    lines = materialize(
        _with_quote_state(
            spark.read.text(path, lineSep="\n").selectExpr("value", *meta_cols)
        ),
        "lines",
    )
    splits = prepare_build_side(_summarize_splits(lines), MAX_BROADCAST_SPLITS)
    lines = lines.join(splits, ["file", "split"]).selectExpr(
        "*",
        "is_flipped != is_inverted AS begins_inside",
        "(is_flipped != is_inverted) != is_odd AS ends_inside",
        "if(is_inverted, flipped, unflipped) + shift AS number",
    )
    headers = (
        lines.filter("split = 0 AND number = 1 AND NOT begins_inside")
        .select("value")
        .distinct()
        .take(2)
    )
    headers = [text for (text,) in headers]
    if (
        len(headers) != 1
        or "\r" in headers[0][:-1]
        or next(csv.reader(headers)) != list(header)
    ):
        return None

    uses_crlf = headers[0].endswith("\r")
    is_malformed = F.expr(
        "stays_open OR NOT if(begins_inside, fits_inside, fits_outside)"
    )
    if lines.filter(
        is_malformed | (F.expr("has_return AND NOT ends_inside") & (not uses_crlf))
    ).count():
        return None
    if uses_crlf:
        strip_cr_sql = (
            "substring(binary(value), 1, octet_length(value) - int(has_return))"
        )
        lines = lines.withColumn("value", F.expr(f"string({strip_cr_sql})"))

    is_multiline = F.expr("begins_inside OR ends_inside")
    text = F.array_join(
        F.expr(
            "sort_array(collect_list((split, flipped + unflipped AS place, value))).value"
        ),
        "\n",
    )
    merged = (
        lines.filter(is_multiline).groupBy("file", "number").agg(text.alias("value"))
    )
    return (
        lines.filter(~is_multiline & (F.col("value") != ""))
        .select(merged.columns)
        .union(merged)
        .filter("number > 1")
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add quote parity and validity columns to each line, relative to the start of its partition.

    ``is_odd`` is the parity of the line's own quotes, and ``is_flipped`` that of the preceding quotes in the partition.
    ``flipped`` and ``unflipped`` are running counts of lines in each state; one of the two counts record starts.
    """
    schema = StructType(
        [*lines.schema, *StructType.fromDDL(_QUOTE_STATE_SCHEMA)]
    ).toNullable()
    names = schema.names

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_offset = odd_offset = flipped_offset = 0
        for batch in filter(len, batches):
            texts = batch["value"].cast(pa.large_binary())
            is_odd = pc.count_substring(texts, '"').to_numpy() % 2 == 1
            odd_counts = odd_offset + is_odd.cumsum()
            is_flipped = (odd_counts - is_odd) % 2 == 1
            flipped_counts = flipped_offset + is_flipped.cumsum()
            unflipped_counts = (
                line_offset + np.arange(1, len(batch) + 1) - flipped_counts
            )
            no_reserved_chars = ~_matches(texts, _RESERVED_PATTERN)
            valid_masks = [
                no_reserved_chars & _matches_grammar(texts, is_odd, inside)
                for inside in (False, True)
            ]
            state_cols = [
                is_odd,
                is_flipped,
                flipped_counts,
                unflipped_counts,
                *valid_masks,
                pc.ends_with(texts, "\r"),
            ]
            yield pa.record_batch([*batch.columns, *state_cols], names=names)
            line_offset = line_offset + len(batch)
            odd_offset = odd_counts[-1]
            flipped_offset = flipped_counts[-1]

    return map_batches(lines, annotate_batches, schema)


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute, per split, whether flipped lines start its records (``is_inverted``), the offset from the running count
    to the record number in the file (``shift``), and whether the file has an unclosed quote (``stays_open``).
    """
    aggregations = {
        "odd": "count_if(is_odd)",
        "begins_flipped": "min_by(is_flipped, flipped + unflipped)",
        "beginnings": "array(count_if(NOT is_flipped), count_if(is_flipped))",
        "lasts": "array(max(unflipped), max(flipped))",
    }
    splits = lines.groupBy("file", "split").agg(
        *(F.expr(expr).alias(name) for name, expr in aggregations.items())
    )
    window = "OVER (PARTITION BY file ORDER BY split)"
    splits = splits.withColumn(
        "is_inverted", F.expr(f"((sum(odd) {window} - odd) % 2 = 1) != begins_flipped")
    )
    return splits.selectExpr(
        "file",
        "split",
        "is_inverted",
        f"sum(beginnings[int(is_inverted)]) {window} - lasts[int(is_inverted)] AS shift",
        "sum(odd) OVER (PARTITION BY file) % 2 = 1 AS stays_open",
    )


def _matches_grammar(
    texts: pa.Array, is_odd: np.ndarray, begins_inside: bool
) -> np.ndarray:
    is_valid = _matches(texts, _LINE_PATTERNS[begins_inside, begins_inside])
    is_valid[is_odd] = _matches(
        texts.filter(is_odd), _LINE_PATTERNS[begins_inside, not begins_inside]
    )
    return is_valid


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(
        zero_copy_only=False, writable=True
    )
