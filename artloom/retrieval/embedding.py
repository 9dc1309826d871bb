"""Text embedding with a caller-supplied encoder."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, FloatType, StructType

from artloom.operators.tasks import Loader, map_batches, per_worker, to_python_list

ENCODER_BATCH_SIZE = 256

# Takes a list of texts and returns one vector per text, all of the same dimension.
Encoder = Callable[[Sequence[str]], np.ndarray | Sequence[Sequence[float]]]


def embed_texts(
    df: DataFrame,
    load_encoder: Loader[Encoder],
    keep: Sequence[str] | None = None,
    batch_size: int = ENCODER_BATCH_SIZE,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) and an ``embedding`` of the full ``text``, null if the text is null.

    The encoder receives up to ``batch_size`` texts per call, unchanged and without a prefix. Encoder exceptions fail
    the job, because a collection with missing embeddings would silently produce wrong answers.
    """
    keep, get_encoder = list(df.columns if keep is None else keep), per_worker(
        load_encoder
    )

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].drop_null()
            vector_batches = [
                get_encoder()(to_python_list(texts.slice(start, batch_size)))
                for start in range(0, len(texts), batch_size)
            ]
            vectors = (
                np.vstack(vector_batches).astype(np.float32)
                if vector_batches
                else np.zeros((0, 0), np.float32)
            )
            if len(vectors) != len(texts):
                raise ValueError(
                    f"The encoder returned {len(vectors)} vectors for {len(texts)} texts."
                )
            end_offsets = (
                np.cumsum(batch["text"].is_valid().to_numpy(zero_copy_only=False))
                * vectors.shape[1]
            )
            offsets = np.append(0, end_offsets).astype(np.int32)
            embeddings = pa.ListArray.from_arrays(
                offsets, vectors.ravel(), mask=batch["text"].is_null()
            )
            yield batch.select(keep).append_column("embedding", embeddings)

    schema = StructType([df.schema[name] for name in keep]).add(
        "embedding", ArrayType(FloatType())
    )
    return map_batches(
        df.select(*dict.fromkeys([*keep, "text"])), embed_batches, schema
    )


def filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose ``embedding`` has exactly ``dimensions`` values, all non-null and finite."""
    # array_contains returns null if the array has a null element and no match, so those rows are dropped too.
    return vectors.filter(
        f"""
        size(embedding) = {dimensions} AND NOT array_contains(embedding, float('nan'))
        AND array_min(embedding) > float('-inf') AND array_max(embedding) < float('inf')"""
    )
