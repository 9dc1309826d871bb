"""Naive DuckDB SQL reference implementations of the face queries, over views named after the input tables."""

from artloom.faces.flatten import EMOTIONS
from artloom.paintings.sql import CLAMPED_BOXES, IMAGE_FEATURES, digest_byte, region_md5

_UNNESTED_FACES = """(
    SELECT crop_id, image_id, box_idx, generate_subscripts(faces, 1)::INT AS face_id, unnest(faces) AS face
    FROM face_results)"""

_EMOTION_SCORE_COLUMNS = ", ".join(
    f"face.emotion['{emotion}'] AS emotion_{emotion}" for emotion in EMOTIONS
)
FLATTEN_FACES = f"""
    SELECT crop_id, face_id, image_id,
           face.dominant_emotion AS emotion, face.emotion[face.dominant_emotion] AS emotion_confidence,
           face.dominant_gender AS gender, face.gender[face.dominant_gender] AS gender_confidence,
           trunc(face.age)::INT AS age, {_EMOTION_SCORE_COLUMNS}
    FROM {_UNNESTED_FACES}"""

_FACES = f"({FLATTEN_FACES})"
_GENDERED_AGES = f"(SELECT gender, age FROM {_FACES} WHERE gender IN ('Man', 'Woman') AND age IS NOT NULL)"
_AGE_BAND_VALUES = """(VALUES (0, '0-18', 1, 18), (1, '19-30', 19, 30), (2, '31-45', 31, 45), (3, '46-60', 46, 60),
                    (4, '60+', 61, 100)) bands(band_idx, band, youngest, oldest)"""

GENDER_SPLIT = """
    count(*) AS faces, count(*) FILTER (gender = 'Man') AS men, count(*) FILTER (gender = 'Woman') AS women,
    100 * men / nullif(count(*), 0) AS men_pct, 100 * women / nullif(count(*), 0) AS women_pct, avg(age) AS mean_age"""


def _build_histogram_sql(column: str, bins: int, group_expr: str = "'all'") -> str:
    return f"""(
        WITH observed AS (
            SELECT {group_expr} AS g, {column}::DOUBLE AS v FROM {_FACES} WHERE v IS NOT NULL AND g IS NOT NULL),
        ranges AS (
            SELECT g, if(min(v) = max(v), min(v) - 0.5, min(v)) AS lo, if(min(v) = max(v), max(v) + 0.5, max(v)) AS hi,
                   avg(v) AS mean, median(v) AS median
            FROM observed GROUP BY g),
        edges AS (
            SELECT g, mean, median, i::INT AS bin, lo + i * ((hi - lo) / {bins}) AS lower_edge,
                   if(i + 1 = {bins}, hi, lo + (i + 1) * ((hi - lo) / {bins})) AS upper_edge
            FROM ranges, range({bins}) numbers(i))
        SELECT edges.*, count(v) AS faces
        FROM edges
        LEFT JOIN observed ON observed.g = edges.g AND v >= lower_edge AND (v < upper_edge OR bin + 1 = {bins})
        GROUP BY ALL)"""


ANALYZE_FACES = f"""
    WITH crops AS (
        SELECT image_id, box_idx, {region_md5("l", "t", "r", "b")} AS c
        FROM {CLAMPED_BOXES} WHERE class_name = 'person'),
    numbered AS (SELECT *, range(1, coalesce({digest_byte("c", "0")} % 3, 0) + 1) AS found FROM crops)
    SELECT image_id, box_idx, if(c IS NULL, 'failed', 'ok') AS status,
           list_transform(found, lambda j: {digest_byte("c", "j")} % 100) AS ages,
           list_transform(found, lambda j: if({digest_byte("c", "j + 2")} % 2 = 1, 'Woman', 'Man')) AS genders,
           list_transform(found, lambda j: if({digest_byte("c", "j + 4")} % 2 = 1, 'happy', 'neutral')) AS emotions
    FROM numbered"""

EXTRACT_FACE_CROPS = f"""
    WITH placed AS (
        SELECT *, lower(face.dominant_gender) AS sex,
               greatest(l + face.region.x - 10, l) AS fl, least(l + face.region.x + face.region.w + 10, r) AS fr,
               greatest(t + face.region.y - 10, t) AS ft, least(t + face.region.y + face.region.h + 10, b) AS fb
        FROM {_UNNESTED_FACES} JOIN {CLAMPED_BOXES} USING (image_id, box_idx)
        WHERE face.region.x + face.region.y + face.region.w + face.region.h IS NOT NULL),
    hashed AS (SELECT *, {region_md5("fl", "ft", "fr", "fb")} AS pixel_md5 FROM placed)
    SELECT crop_id, face_id, sex || '/' || face.dominant_emotion AS folder,
           crop_id || '_face' || face_id || '_' || sex || '_age' || trunc(face.age)::INT || '_'
                   || face.dominant_emotion || '.jpg' AS name,
           fr - fl AS width, fb - ft AS height, pixel_md5
    FROM hashed WHERE pixel_md5 IS NOT NULL AND name IS NOT NULL"""

FACE_BATCH_SUMMARY = f"""
    SELECT (SELECT count(*) FROM face_results) AS crops,
           (SELECT count(*) FROM face_results WHERE len(faces) > 0) AS crops_with_faces,
           {GENDER_SPLIT}, min(age) AS min_age, max(age) AS max_age
    FROM {_FACES}"""

EMOTION_DISTRIBUTION = f"""
    SELECT emotion, count(*) AS faces, 100 * count(*) / sum(count(*)) OVER () AS pct,
           (row_number() OVER (ORDER BY count(*) DESC, emotion))::INT AS rank, left(emotion, 4) AS short_label,
           CASE emotion WHEN 'happy' THEN '😊' WHEN 'sad' THEN '😢' WHEN 'angry' THEN '😠' WHEN 'surprise' THEN '😲'
                        WHEN 'fear' THEN '😨' WHEN 'disgust' THEN '🤢' WHEN 'neutral' THEN '😐' ELSE '😶' END
               || ' ' || upper(left(emotion, 1)) || lower(substr(emotion, 2)) AS label
    FROM {_FACES} WHERE emotion IS NOT NULL GROUP BY emotion"""

GENDER_DISTRIBUTION = f"""
    SELECT gender, count(*) AS faces, 100 * count(*) / sum(count(*)) OVER () AS pct
    FROM {_FACES} WHERE gender IS NOT NULL GROUP BY gender"""

TOP_EMOTIONS = f"""
    SELECT rank, emotion, faces, 100 * faces / sum(faces) OVER () AS pct
    FROM ({EMOTION_DISTRIBUTION}) WHERE rank <= 3"""

EMOTION_GENDER_COUNTS = f"""
    WITH used AS (SELECT emotion, gender FROM {_FACES} WHERE emotion IS NOT NULL AND gender IS NOT NULL)
    SELECT used.emotion, bar.gender, count(*) FILTER (used.gender = bar.gender) AS faces,
           count(*) FILTER (used.gender < bar.gender) AS stack_offset
    FROM used, (SELECT DISTINCT gender FROM used) bar GROUP BY ALL"""

CONFIDENCE_HISTOGRAM = f"""
    SELECT bin, lower_edge, upper_edge, faces, mean AS mean_confidence FROM {_build_histogram_sql("emotion_confidence", 15)}"""

AGE_HISTOGRAM = f"""
    SELECT bin, lower_edge, upper_edge, faces, mean AS mean_age, median AS median_age FROM {_build_histogram_sql("age", 20)}"""

AGE_HISTOGRAM_BY_GENDER = f"""
    SELECT g AS gender, bin, lower_edge, upper_edge, faces FROM {_build_histogram_sql("age", 15, "gender")}"""

FACES_PER_CROP = """
    SELECT n::INT AS n_faces, count(crop_id) AS crops
    FROM (SELECT unnest(range(1, max(len(faces)) + 1)) AS n FROM face_results)
    LEFT JOIN face_results ON len(faces) = n GROUP BY n"""

AGE_BOX_STATS = f"""
    WITH boxes AS (
        SELECT gender, count(*) AS faces, avg(age) AS mean_age,
               quantile_cont(age, 0.25) AS q1, median(age) AS median_age,
               quantile_cont(age, 0.75) AS q3, list(age) AS ages
        FROM {_GENDERED_AGES} GROUP BY gender),
    whiskers AS (
        SELECT *, least(q1, list_min(list_filter(ages, lambda a: a >= q1 - 1.5 * (q3 - q1)))) AS whisker_low,
               greatest(q3, list_max(list_filter(ages, lambda a: a <= q3 + 1.5 * (q3 - q1)))) AS whisker_high
        FROM boxes)
    SELECT * EXCLUDE ages, len(list_filter(ages, lambda a: a < whisker_low OR a > whisker_high)) AS outliers,
           median_age - 1.57 * (q3 - q1) / sqrt(faces) AS notch_low,
           median_age + 1.57 * (q3 - q1) / sqrt(faces) AS notch_high
    FROM whiskers"""

AGE_DENSITY = f"""
    WITH grid AS (
        SELECT gender, i::INT AS point, min(age) + i * (max(age) - min(age)) / 99 AS x, avg(age) AS mean_age,
               median(age) AS median_age, nullif(stddev_samp(age), 0) * pow(count(*), -0.2) AS s
        FROM {_GENDERED_AGES}, range(100) numbers(i) GROUP BY gender, i)
    SELECT gender, point, x AS age, avg(exp(-pow((x - a.age) / s, 2) / 2) / (s * sqrt(2 * pi()))) AS density,
           mean_age, median_age
    FROM grid JOIN {_GENDERED_AGES} a USING (gender) GROUP BY ALL"""

AGE_BANDS = f"""
    SELECT band_idx, band, count(age) AS faces FROM {_AGE_BAND_VALUES} LEFT JOIN {_FACES} ON age BETWEEN youngest AND oldest
    GROUP BY ALL"""

EMOTION_BY_AGE_BAND = f"""
    WITH cells AS (
        SELECT band, emotion, count(*) FILTER (age BETWEEN youngest AND oldest) AS faces
        FROM {_AGE_BAND_VALUES}, {_FACES} WHERE emotion IS NOT NULL AND age BETWEEN 1 AND 100 GROUP BY ALL)
    SELECT *, 100 * faces / nullif(sum(faces) OVER (PARTITION BY band), 0) AS pct FROM cells"""

MEAN_AGE_MATRIX = f"""
    SELECT emotion, avg(age) AS mean_age, (row_number() OVER (ORDER BY avg(age) DESC, emotion))::INT AS rank,
           avg(age) FILTER (gender = 'Man') AS man_mean_age, avg(age) FILTER (gender = 'Woman') AS woman_mean_age
    FROM {_FACES} WHERE emotion IS NOT NULL AND age IS NOT NULL GROUP BY emotion"""

AGE_CONFIDENCE_POINTS = f"""
    SELECT crop_id, face_id, emotion, age, emotion_confidence FROM {_FACES}
    WHERE emotion IS NOT NULL AND age IS NOT NULL AND emotion_confidence IS NOT NULL"""

FACES_BY_AUTHOR = f"""
    WITH painted AS (
        SELECT f.*, eng_author, count(emotion) OVER (PARTITION BY eng_author, emotion) AS frequency
        FROM {_FACES} f JOIN paintings USING (image_id) WHERE eng_author IS NOT NULL)
    SELECT eng_author AS author, count(DISTINCT image_id) AS paintings, count(*) AS faces,
           100 * count(*) FILTER (gender = 'Woman') / count(*) AS women_pct, avg(age) AS mean_age,
           first(emotion ORDER BY frequency DESC, emotion) AS top_emotion
    FROM painted GROUP BY eng_author"""

EMOTION_BY_OBJECT = f"""
    WITH marked AS (
        SELECT c.class_name, emotion,
               EXISTS (FROM detections d WHERE d.image_id = f.image_id AND d.class_name = c.class_name) AS beside
        FROM detector_classes c LEFT JOIN {_FACES} f ON emotion IS NOT NULL WHERE c.class_name != 'person')
    SELECT class_name, count(emotion) FILTER (beside) AS faces_with,
           count(emotion) FILTER (NOT beside) AS faces_without,
           100 * avg((emotion = 'happy')::INT) FILTER (beside) AS happy_pct_with,
           100 * avg((emotion = 'happy')::INT) FILTER (NOT beside) AS happy_pct_without
    FROM marked GROUP BY class_name"""

SCENE_SETTINGS = f"""
    WITH scenes AS (
        SELECT list_has_any(classes, ['chair', 'couch', 'bed', 'dining table', 'book']) AS inside,
               list_has_any(classes, ['boat', 'car', 'bicycle', 'bench']) AS outside,
               image_id, persons, count(face_id) AS found, count(*) FILTER (emotion = 'happy') AS happy
        FROM ({IMAGE_FEATURES}) LEFT JOIN {_FACES} USING (image_id) GROUP BY ALL)
    SELECT if(inside, if(outside, 'mixed', 'indoor'), if(outside, 'outdoor', 'unknown')) AS setting,
           count(*) AS paintings, avg(persons) AS mean_people, sum(found)::BIGINT AS faces,
           100 * sum(happy) / nullif(sum(found), 0) AS happy_pct
    FROM scenes GROUP BY 1"""
