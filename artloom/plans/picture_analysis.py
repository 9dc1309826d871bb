"""Image analysis job: detect and crop objects, analyse faces in person crops, and summarise each painting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.faces.analysis import (
    FaceModel,
    extract_face_crops,
    face_results,
    with_faces,
)
from artloom.faces.flatten import WOMAN, flatten_faces
from artloom.media.ppm import PPM, ImageCodec
from artloom.operators.tasks import Loader
from artloom.paintings.authors import restrict_to_sample
from artloom.paintings.crops import crop_name
from artloom.paintings.detection import (
    Detector,
    select_boxes,
    get_image_status,
    run_detector,
)
from artloom.paintings.features import DETECTOR_CLASSES, class_count_matrix
from artloom.paintings.findings import (
    IMAGES_PER_BATCH,
    DetectorResultsTable,
    content_digest,
)
from artloom.sources.runs import Run
from artloom.sources.tables import (
    register_job_parameters,
    content_fingerprint,
    materialize,
    run_concurrently,
)


@dataclass(frozen=True)
class ImageModels:
    """Detector and face model loaders, the detector's class names in id order, and the image codec."""

    load_detector: Loader[Detector]
    load_face_model: Loader[FaceModel]
    classes: Sequence[str] = DETECTOR_CLASSES
    codec: ImageCodec = PPM

    def findings(self, images: DataFrame, key: str, run: Run) -> DataFrame:
        """Run both models and return rows for a ``DetectorResultsTable``.

        Crops pass from the detector to the face model without being stored or shuffled.
        """
        passthrough_cols = [key, "filename", "digest"]
        boxes = run_detector(
            images, self.load_detector, True, self.codec, self.classes, passthrough_cols
        )
        model_results = with_faces(boxes, self.load_face_model, self.codec)
        return model_results.withColumns(
            {"name": crop_name(), "analyzed_in": F.lit(run.number)}
        )


def analyze_images(
    archive: DataFrame,
    output_folder: str,
    load_detector: Loader[Detector],
    load_face_model: Loader[FaceModel],
    classes: Sequence[str] = DETECTOR_CLASSES,
    sample_size: int | None = None,
    store_face_crops: bool = False,
    codec: ImageCodec = PPM,
    instalment_pictures: int = IMAGES_PER_BATCH,
) -> DataFrame:
    """Incrementally analyse a ``paintings`` table, or a sample of it, and sync ``output_folder`` to match that input.

    Returns each painting's status, counts and ``analyzed_in`` run number. Inference runs only on new or changed images,
    so the same call handles an initial run, a resumed run and an updated archive. Failures are stored like any other
    result. A folder written with different classes is rejected; changing models also requires a new folder.
    ``classes`` lists the detector's class names in id order.

    Output tables:

    ``crops``         results of both models with the crops, partitioned by batch and class; source of the other tables
    ``detections``    one row per bounding box
    ``face_results``  the face model's output for each person crop
    ``faces``         one row per face, partitioned by gender and emotion
    ``face_crops``    face images, partitioned by gender and emotion; maintained once any run has requested them
    ``paintings``     painting metadata with status and per-class counts
    """
    spark = archive.sparkSession
    paintings = restrict_to_sample(archive, sample_size)
    register_job_parameters(spark, output_folder, classes=list(classes))
    metadata = materialize(
        paintings.withColumn("digest", content_digest()).drop("content"), "descriptions"
    )
    with Run.on(spark, output_folder, content_fingerprint(metadata)) as run:
        results_table = DetectorResultsTable(
            spark, f"{output_folder}/crops", instalment_pictures=instalment_pictures
        )
        models = ImageModels(load_detector, load_face_model, classes, codec)
        images = paintings.select("image_id", "filename", "content")
        results_table.update(
            images, metadata, partial(models.findings, key="image_id", run=run)
        )

        model_results = results_table.read()
        partition_cols = ["gender", "emotion"]
        boxes = select_boxes(model_results)
        face_output = face_results(model_results)
        status = get_image_status(model_results, ["image_id", "analyzed_in"]).drop(
            "boxes"
        )
        class_counts = class_count_matrix(
            metadata.drop("digest").join(status, "image_id"), boxes, classes
        )
        writes = [
            partial(run.publish, class_counts, "paintings"),
            partial(run.publish, face_output, "face_results"),
            partial(
                run.publish,
                flatten_faces(face_output).hint("rebalance", *partition_cols),
                "faces",
                partition_cols,
            ),
            partial(run.publish, boxes, "detections"),
        ]
        if store_face_crops or run.has("face_crops"):
            face_crops = extract_face_crops(face_output, boxes, paintings, codec=codec)
            writes.append(
                partial(run.publish, face_crops, "face_crops", partition_cols)
            )
        return _summarize_results(*run_concurrently(spark, *writes)[:2])


def _summarize_results(paintings: DataFrame, face_output: DataFrame) -> DataFrame:
    person_counts = face_output.groupBy("image_id").agg(F.count("*").alias("persons"))
    face_stats = flatten_faces(face_output, ["emotion", "gender", "age"]).groupBy(
        "image_id"
    )
    face_stats = face_stats.agg(
        F.expr("count(*) AS faces"),
        F.expr(f"count_if(gender = '{WOMAN}') AS women"),
        F.expr("count_if(emotion = 'happy') AS happy"),
        F.expr("avg(age) AS mean_age"),
    )
    metadata = paintings.selectExpr(
        "image_id", "eng_author", "status", "total_objects AS objects", "analyzed_in"
    )
    joined = metadata.join(person_counts, "image_id", "left").join(
        face_stats, "image_id", "left"
    )
    summary = joined.fillna(0, ["persons", "faces", "women", "happy"])
    return summary.select(*summary.drop("analyzed_in").columns, "analyzed_in")
