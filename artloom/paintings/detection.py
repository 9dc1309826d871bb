"""Run a user-supplied object detector over a table of images."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from numbers import Integral

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.media.pixels import cut
from artloom.media.ppm import PPM, ImageCodec
from artloom.operators.skew import skew_join
from artloom.operators.tasks import (
    Loader,
    attempt,
    try_call_batch,
    flat_map_row_batches,
    per_worker,
    status_from_error,
)

PERSON = "person"
BOX_COLUMNS = ("x1", "y1", "x2", "y2")

# Takes an image and returns (class, confidence, x1, y1, x2, y2) for each object; the class is a name or an id.
Detector = Callable[
    [np.ndarray], Iterable[tuple[str | int, float, float, float, float, float]]
]

DETECTOR_RESULT_SCHEMA = (
    "error string, boxes bigint, box_idx int, class_id bigint, class_name string, ordinal int, confidence double, "
    "x1 double, y1 double, x2 double, y2 double, content binary"
)
_NULL_BOX = (None,) * 10


def run_detector(
    paintings: DataFrame,
    load_detector: Loader[Detector],
    include_crops: bool = False,
    codec: ImageCodec = PPM,
    classes: Sequence[str] = (),
    passthrough_columns: Sequence[str] = ("image_id", "filename"),
) -> DataFrame:
    """Return one row per detected box, or one row with a null ``box_idx`` for an image that has no boxes or fails.

    With ``include_crops``, each non-empty box has its crop in ``content``. Cropping while the image is already decoded
    avoids a second read of the archive and a shuffle. No confidence threshold is applied. ``classes`` is the detector's
    vocabulary in id order; class names missing from it get a null ``class_id``.
    """
    get_detector = per_worker(load_detector)
    id_to_name = dict(enumerate(classes))
    name_to_id = {name: class_id for class_id, name in reversed(id_to_name.items())}

    def build_box_rows(
        image: np.ndarray, detections: Iterable[tuple]
    ) -> Iterator[tuple]:
        counts = Counter()
        for box_idx, (label, confidence, x1, y1, x2, y2) in enumerate(detections):
            is_id = isinstance(label, Integral)
            class_id, class_name = (
                (int(label), id_to_name[label])
                if is_id
                else (name_to_id.get(label), str(label))
            )
            counts[class_name] += 1
            crop = cut(image, x1, y1, x2, y2)
            encoded = codec.encode(crop) if include_crops and crop.size else None
            yield box_idx, class_id, class_name, counts[class_name], *map(
                float, (confidence, x1, y1, x2, y2)
            ), encoded

    def detect_batch(batch: Sequence[tuple]) -> Iterator[list[tuple]]:
        decoded = [attempt(codec.decode, content) for (content,) in batch]
        results = iter(
            try_call_batch(
                get_detector(), [(image,) for image, error in decoded if not error]
            )
        )
        for image, error in decoded:
            detections, error = (None, error) if error else next(results)
            boxes, error = (
                (None, error)
                if error
                else attempt(list, build_box_rows(image, detections))
            )
            yield (
                [(None, len(boxes), *box) for box in boxes]
                if boxes
                else [(error, 0, *_NULL_BOX)]
            )

    return flat_map_row_batches(
        paintings,
        detect_batch,
        ["content"],
        DETECTOR_RESULT_SCHEMA,
        passthrough_columns,
    )


def select_boxes(results: DataFrame, key: str = "image_id") -> DataFrame:
    boxes = results.filter("box_idx IS NOT NULL")
    return boxes.select(
        key, "box_idx", "class_id", "class_name", "confidence", *BOX_COLUMNS
    )


def with_class_ids(boxes: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each box's ``class_id`` from the detector's vocabulary; null for unknown classes."""
    class_ids = classes.groupBy("class_name").agg(F.min("class_id").alias("class_id"))
    labelled = skew_join(boxes.drop("class_id"), class_ids, "class_name", "left")
    return labelled.select(
        "image_id", "box_idx", "class_name", "class_id", "confidence", *BOX_COLUMNS
    )


def get_image_status(
    results: DataFrame, passthrough_columns: Sequence[str] = ("image_id",)
) -> DataFrame:
    """Return one status row per image, to distinguish failures from images with no detections."""
    first_rows = results.filter("coalesce(box_idx, 0) = 0")
    return first_rows.select(
        *passthrough_columns, status_from_error().alias("status"), "boxes", "error"
    )


def deduplicate_boxes(detections: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct boxes with the given columns. Retrying a painting produces duplicate rows."""
    return detections.select("image_id", "box_idx", *columns).distinct()


def boxes_over_limit(detections: DataFrame, limit: int) -> DataFrame:
    """Return the boxes beyond each image's first ``limit``. An empty result means that no image is oversized.

    ``box_idx`` is unique within an image, so this bounds the boxes per image without an aggregation or a shuffle;
    Parquet statistics usually resolve the filter without a scan.
    """
    return detections.filter(f"box_idx >= {limit} OR box_idx <= {-limit}")
