"""Naive DuckDB SQL reference queries for the end-to-end jobs, run over views named after the input tables."""

from artloom.catalog.sql import FETCHABLE_IMAGES, pictures
from artloom.faces.sql import ANALYZE_FACES, FLATTEN_FACES, GENDER_SPLIT, TOP_EMOTIONS
from artloom.paintings.sql import STANDIN_BOXES


def fetch_status_sql(digit: str = "1") -> str:
    """Return a SQL expression for the status of fetching ``url`` from the stub image server."""
    return f"CASE substr(md5(url), {digit}, 1) WHEN '0' THEN 'FAILURE' WHEN '1' THEN 'ERROR' ELSE 'SUCCESS' END"


FETCH_IMAGES = f"""
    SELECT uuid, filename, url, {fetch_status_sql()} AS status,
           CASE status WHEN 'SUCCESS' THEN 200 WHEN 'FAILURE' THEN 404 END AS http_code,
           printf(CASE status WHEN 'SUCCESS' THEN 'SUCCESS: %s | URL: %s'
                              WHEN 'FAILURE' THEN 'FAILURE (HTTP 404): %s | URL: %s'
                              ELSE 'ERROR: %s | URL: %s | Exception: timed out' END, filename, url) AS log_line
    FROM {FETCHABLE_IMAGES}"""

REPEAT_DOWNLOAD_SESSION = f"""
    WITH logged AS (
        SELECT uuid, s, {fetch_status_sql("s")} AS status
        FROM {FETCHABLE_IMAGES} JOIN art_objects USING (objectid)
        JOIN (VALUES (1, 'Painting'), (1, 'Print'), (2, 'Print'), (2, 'Drawing')) sessions(s, classification)
             USING (classification))
    SELECT uuid, count(*) AS attempts, arg_max(status, s) AS last_status,
           (max(s) FILTER (status = 'SUCCESS'))::VARCHAR AS stored_body,
           bool_or(s = 2 AND status = 'SUCCESS') AS in_manifest
    FROM logged GROUP BY uuid"""

ANALYZE_COLLECTION = f"""
    WITH detections AS {STANDIN_BOXES},
    found AS (
        SELECT image_id, count(*) AS objects, count(status) AS persons, flatten(list(ages)) AS ages,
               flatten(list(genders)) || flatten(list(emotions)) AS labels
        FROM detections LEFT JOIN ({ANALYZE_FACES}) USING (image_id, box_idx) GROUP BY image_id)
    SELECT image_id, eng_author, if(pixels IS NULL, 'failed', 'ok') AS status, coalesce(objects, 0) AS objects,
           coalesce(persons, 0) AS persons, coalesce(len(ages), 0) AS faces,
           coalesce(len(list_filter(labels, lambda label: label = 'Woman')), 0) AS women,
           coalesce(len(list_filter(labels, lambda label: label = 'happy')), 0) AS happy, list_avg(ages) AS mean_age
    FROM {pictures("paintings")} LEFT JOIN found USING (image_id)"""

FACE_DASHBOARD = f"""
    SELECT {GENDER_SPLIT}, avg(emotion_confidence) AS mean_confidence,
           (SELECT emotion FROM ({TOP_EMOTIONS}) WHERE rank = 1) AS top_emotion
    FROM ({FLATTEN_FACES})"""

INVENTORY_OBJECTS = f"""
    WITH digests AS (
        SELECT image_id, [('0x' || md5(content)[2 * i + 1:2 * i + 2])::INT FOR i IN range(8)] AS b
        FROM {pictures("paintings")} WHERE pixels IS NOT NULL),
    found AS (
        SELECT image_id, class_id, count(*) AS n
        FROM (SELECT image_id, unnest([x * x // 840 FOR x IN b[2:b[1] % 8 + 1]]) AS class_id FROM digests) GROUP BY ALL)
    SELECT class_id, if(class_id = 0, 'person', 'kind ' || class_id) AS class_name,
           coalesce(sum(n), 0)::BIGINT AS boxes, count(n) AS paintings,
           100 * count(n) / nullif((SELECT count(*) FROM paintings), 0) AS pct, coalesce(max(n), 0) AS max_per_painting,
           (row_number() OVER (ORDER BY boxes DESC, class_id))::INT AS rank
    FROM range(80) classes(class_id) LEFT JOIN found USING (class_id) GROUP BY class_id"""
