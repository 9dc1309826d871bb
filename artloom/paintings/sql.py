"""Naive DuckDB SQL reference implementations of the painting queries, over views named after the input tables."""

from artloom.catalog.sql import pictures
from artloom.paintings.features import DETECTOR_CLASSES


def digest_byte(digest: str, index: str) -> str:
    """Return SQL for the unsigned byte at zero-based ``index`` of a hexadecimal digest."""
    return f"('0x' || substr({digest}, 2 * ({index}) + 1, 2))::INT"


def region_md5(left: str, top: str, right: str, bottom: str) -> str:
    """Return SQL for the MD5 of a rectangular region of ``pixels``; null if the region is empty."""
    row = f"hex(pixels[3 * (y * width + {left}) + 1 : 3 * (y * width + {right})])"
    rows = f"list_transform(range({top}, {bottom}), lambda y: {row})"
    has_area = f"pixels IS NOT NULL AND {right} > {left} AND {bottom} > {top}"
    return f"if({has_area}, md5(unhex(array_to_string({rows}, ''))), NULL)"


BOXES = "(SELECT DISTINCT * FROM detections)"

CLAMPED_BOXES = f"""(
    SELECT *, least(greatest(trunc(x1), 0), width)::INT AS l, least(greatest(trunc(y1), 0), height)::INT AS t,
           least(greatest(trunc(x2), 0), width)::INT AS r, least(greatest(trunc(y2), 0), height)::INT AS b
    FROM {BOXES} JOIN {pictures("paintings")} USING (image_id))"""

IMAGE_FEATURES = f"""
    SELECT image_id, eng_author, count(*) FILTER (class_name = 'person') AS persons, count(box_idx) AS boxes,
           list_sort(list_distinct(list(class_name))) AS classes
    FROM paintings LEFT JOIN {BOXES} USING (image_id) GROUP BY image_id, eng_author"""

AUTHOR_COUNTS = r"""
    WITH counted AS (
        SELECT eng_author AS author, count(*) AS paintings, regexp_extract_all(eng_author, '[^\t-\r\x85\pZ]+') AS words
        FROM paintings WHERE eng_author IS NOT NULL GROUP BY 1)
    SELECT author, paintings, row_number() OVER (ORDER BY paintings DESC, author) AS rank,
           if(len(words) > 2, words[-1], author) AS short_name
    FROM counted"""

TOP_AUTHORS = f"SELECT author, paintings, rank::INT AS author_rank FROM ({AUTHOR_COUNTS}) WHERE rank <= 5"

_TOP_AUTHOR_FEATURES = f"""(
    SELECT author, persons, boxes, classes FROM ({IMAGE_FEATURES}) JOIN ({TOP_AUTHORS}) ON author = eng_author)"""

SAMPLE_PAINTINGS = """
    WITH drawn AS (
        SELECT image_id, (row_number() OVER (ORDER BY md5('42:' || image_id), image_id))::INT AS sample_rank,
               filename, eng_author
        FROM paintings QUALIFY sample_rank <= 250)
    SELECT *, if(eng_author IS NULL, NULL, count(*) OVER (PARTITION BY eng_author)) AS author_paintings FROM drawn"""

STANDIN_BOXES = f"""(
    SELECT image_id, (i - 1)::INT AS box_idx, if({digest_byte("digest", "i")} % 2 = 0, 'person', 'horse') AS class_name,
           {digest_byte("digest", "i + 3")} / 255 AS confidence, floor((i - 1) * width / n) AS x1, 0::DOUBLE AS y1,
           floor(i * width / n) AS x2, height::DOUBLE AS y2
    FROM (SELECT *, md5(content) AS digest, {digest_byte("digest", "0")} % 4 AS n FROM {pictures("paintings")})
    JOIN range(1, 4) numbers(i) ON i <= n WHERE pixels IS NOT NULL)"""

DETECT_OBJECTS = (
    f"SELECT * FROM {STANDIN_BOXES} LEFT JOIN detector_classes USING (class_name)"
)

NUMBER_DETECTIONS = f"""
    SELECT image_id, box_idx, class_name,
           (row_number() OVER (PARTITION BY image_id, class_name ORDER BY box_idx))::INT AS ordinal
    FROM {BOXES}"""

EXTRACT_CROPS = rf"""
    WITH crops AS (
        SELECT *, {region_md5("l", "t", "r", "b")} AS pixel_md5 FROM {CLAMPED_BOXES} WHERE pixels IS NOT NULL)
    SELECT image_id, box_idx, class_name, ordinal, greatest(r - l, 0) AS width, greatest(b - t, 0) AS height, pixel_md5,
           printf('%s_%s_%d_conf%.2f.jpg', regexp_replace(split_part(filename, '/', -1), '\.[^.]*$', ''),
                  class_name, ordinal, confidence) AS name
    FROM crops JOIN ({NUMBER_DETECTIONS}) USING (image_id, box_idx, class_name)"""

CLASS_COUNTS = f"SELECT image_id, class_id, class_name, count(*) AS boxes FROM {BOXES} GROUP BY ALL"

_COUNT_PER_CLASS = ", ".join(
    f"count(*) FILTER (class_name = '{name}') AS {name.replace(' ', '_')}"
    for name in DETECTOR_CLASSES
)
CLASS_COUNT_MATRIX = f"""
    SELECT image_id, eng_author, {_COUNT_PER_CLASS}, person > 0 AS is_person_on_image, count(box_idx) AS total_objects
    FROM paintings LEFT JOIN {BOXES} USING (image_id) GROUP BY image_id, eng_author"""

PEOPLE_BY_AUTHOR = f"""
    SELECT author, count(*) AS paintings, count(*) FILTER (persons > 0) AS portraits,
           count(*) FILTER (persons = 0) AS landscapes, 100 * portraits / count(*) AS peopled_pct,
           coalesce(avg(persons) FILTER (persons > 0), 0) AS mean_people,
           coalesce(max(persons) FILTER (persons > 0), 0) AS max_people
    FROM {_TOP_AUTHOR_FEATURES} GROUP BY author"""

OBJECT_COOCCURRENCE = f"""
    SELECT author, class_name, count(*) FILTER (list_contains(classes, class_name)) AS paintings,
           100 * avg(list_contains(classes, class_name)::INT) AS pct
    FROM {_TOP_AUTHOR_FEATURES}, detector_classes WHERE persons > 0 AND class_name != 'person' GROUP BY author, class_name"""

TOP_OBJECTS_PER_AUTHOR = f"""
    SELECT author, (row_number() OVER (PARTITION BY author ORDER BY paintings DESC, class_id))::INT AS rank,
           class_name, paintings, pct
    FROM ({OBJECT_COOCCURRENCE}) JOIN detector_classes USING (class_name) QUALIFY rank <= 5"""

CATEGORY_HITS = f"""
    SELECT author,
           sum(len(list_intersect(classes, ['bird', 'dog', 'horse', 'cat', 'cow', 'sheep', 'bear'])))::BIGINT AS nature,
           sum(len(list_intersect(classes, ['chair', 'couch', 'bed', 'dining table', 'book'])))::BIGINT AS indoor,
           sum(len(list_intersect(classes, ['boat', 'car', 'bicycle', 'bench'])))::BIGINT AS outdoor
    FROM {_TOP_AUTHOR_FEATURES} GROUP BY author"""

COMPLEXITY_BY_AUTHOR = f"""
    SELECT author, coalesce(avg(boxes) FILTER (persons > 0), 0) AS mean_objects,
           coalesce(max(boxes) FILTER (persons > 0), 0) AS max_objects,
           count(*) FILTER (persons > 0 AND boxes <= 3) AS simple,
           count(*) FILTER (persons > 0 AND boxes BETWEEN 4 AND 7) AS medium,
           count(*) FILTER (persons > 0 AND boxes >= 8) AS complex
    FROM {_TOP_AUTHOR_FEATURES} GROUP BY author"""

ANIMAL_MATRIX = f"""
    SELECT animal, author, count(*) FILTER (persons > 0 AND list_contains(classes, animal)) AS paintings,
           coalesce(100 * avg(list_contains(classes, animal)::INT) FILTER (persons > 0), 0) AS pct
    FROM {_TOP_AUTHOR_FEATURES}, unnest(['horse', 'dog', 'bird', 'cat', 'cow', 'sheep']) animals(animal) GROUP BY animal, author"""

STYLE_PROFILE = f"""
    SELECT eng_author AS author, count(*) AS paintings,
           100 * count(*) FILTER (persons > 0) / count(*) AS portrait_pct,
           100 * count(*) FILTER (persons > 2) / count(*) AS multi_figure_pct,
           100 * count(*) FILTER (list_has_any(classes, ['horse', 'dog', 'bird'])) / count(*) AS animals_pct,
           100 * count(*) FILTER (list_has_any(classes, ['chair', 'dining table', 'book'])) / count(*) AS interior_pct,
           100 * count(*) FILTER (list_has_any(classes, ['boat', 'car', 'bicycle'])) / count(*) AS transport_pct,
           avg(boxes) AS complexity
    FROM ({IMAGE_FEATURES}) WHERE eng_author IS NOT NULL GROUP BY eng_author"""

PEOPLE_WITH_OBJECTS = f"""
    WITH persons AS (SELECT * FROM {BOXES} WHERE class_name = 'person'),
    held AS (
        SELECT DISTINCT p.image_id, p.box_idx, o.class_name FROM persons p JOIN detections o USING (image_id)
        WHERE (o.x1 + o.x2) / 2 BETWEEN p.x1 AND p.x2 AND (o.y1 + o.y2) / 2 BETWEEN p.y1 AND p.y2)
    SELECT class_name, count(box_idx) AS people, 100 * count(box_idx) / (SELECT nullif(count(*), 0) FROM persons) AS pct
    FROM detector_classes LEFT JOIN held USING (class_name) WHERE class_name != 'person' GROUP BY class_name"""

OVERLAPPING_PERSON_GROUPS = f"""
    WITH RECURSIVE persons AS (SELECT *, (x2 - x1) * (y2 - y1) AS area FROM {BOXES} WHERE class_name = 'person'),
    pairs AS (
        SELECT image_id, a.box_idx, b.box_idx AS other, least(a.x2, b.x2) - greatest(a.x1, b.x1) AS w,
               least(a.y2, b.y2) - greatest(a.y1, b.y1) AS h
        FROM persons a JOIN persons b USING (image_id) WHERE w > 0 AND h > 0 AND w * h > (a.area + b.area - w * h) / 2),
    reached(image_id, origin, box_idx) AS (
        SELECT image_id, box_idx, box_idx FROM persons
        UNION SELECT image_id, origin, other FROM reached JOIN pairs USING (image_id, box_idx)),
    grouped AS (SELECT image_id, box_idx, min(origin) AS group_idx, count(*) AS group_size FROM reached GROUP BY ALL)
    SELECT image_id, box_idx, group_idx, group_size,
           row_number() OVER (PARTITION BY image_id, group_idx ORDER BY confidence DESC, box_idx) = 1 AS keep
    FROM grouped JOIN persons USING (image_id, box_idx)"""
