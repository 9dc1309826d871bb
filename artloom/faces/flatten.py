"""Flatten nested face model output from one row per person crop to one row per face."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# The labels that the face model scores.
EMOTIONS = ("angry", "disgust", "fear", "happy", "sad", "surprise", "neutral")
MAN, WOMAN = "Man", "Woman"

FACE_COLUMNS = {
    "emotion": "face.dominant_emotion",
    "emotion_confidence": "try_element_at(face.emotion, face.dominant_emotion)",
    "gender": "face.dominant_gender",
    "gender_confidence": "try_element_at(face.gender, face.dominant_gender)",
    "age": "int(face.age)",
    **{
        f"emotion_{emotion}": f"try_element_at(face.emotion, '{emotion}')"
        for emotion in EMOTIONS
    },
}
_ALL_COLUMNS = {**FACE_COLUMNS, "region": "face.region", "box_idx": "box_idx"}


def flatten_faces(
    results: DataFrame,
    columns: Iterable[str] = FACE_COLUMNS,
    keys: Sequence[str] = ("crop_id", "image_id"),
) -> DataFrame:
    """Return one row per face with the crop's ``keys``, a 1-based ``face_id`` and the requested ``columns``.

    ``columns`` may include any of ``FACE_COLUMNS``, ``region`` and ``box_idx``. Ages are truncated to whole years, and
    each confidence is the score of the dominant label. Crops without faces produce no rows.

    Spark reads every field of an exploded struct unless only one is used, so the required fields are zipped first to
    allow nested column pruning. An age report, for example, then never reads the score maps.
    """
    expressions = {name: _ALL_COLUMNS[name] for name in columns}
    fields = sorted(set(re.findall(r"\bface\.(\w+)", " ".join(expressions.values()))))
    passthrough_columns = dict.fromkeys([*keys, "box_idx"])
    field_arrays = results.selectExpr(
        *passthrough_columns, *(f"faces.{field} AS {field}" for field in fields)
    )
    faces = field_arrays.selectExpr(
        *passthrough_columns,
        f"posexplode(arrays_zip({', '.join(fields)})) AS (at, face)",
    )
    return faces.selectExpr(
        keys[0],
        "at + 1 AS face_id",
        *keys[1:],
        *(f"{expr} AS {name}" for name, expr in expressions.items()),
    )
