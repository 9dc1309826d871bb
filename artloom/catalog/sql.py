"""Naive DuckDB SQL reference implementations of the catalog queries, over views named after the input tables."""


def pictures(table: str) -> str:
    """Build a subquery that adds ``width``, ``height`` and ``pixels`` to ``table``, null unless the PPM is complete."""
    header_regex = "'^50360A((?:3[0-9])+)20((?:3[0-9])+)0A3235350A'"
    return f"""(
        WITH parsed AS (
            SELECT *, try_cast(decode(unhex(regexp_extract(hex(content[1:40]), {header_regex}, 1))) AS INT) AS w,
                   try_cast(decode(unhex(regexp_extract(hex(content[1:40]), {header_regex}, 2))) AS INT) AS h,
                   content[length(regexp_extract(hex(content[1:40]), {header_regex})) // 2 + 1:] AS rest,
                   w > 0 AND h > 0 AND octet_length(rest) = 3::BIGINT * w * h AS whole
            FROM {table})
        SELECT * EXCLUDE (w, h, rest, whole), if(whole, w, NULL) AS width, if(whole, h, NULL) AS height,
               if(whole, rest, NULL) AS pixels
        FROM parsed)"""


FETCHABLE_IMAGES = """(
    SELECT DISTINCT uuid, uuid || '.jpg' AS filename, iiifurl || '/full/full/360/default.jpg' AS url,
           depictstmsobjectid AS objectid
    FROM published_images WHERE iiifurl IS NOT NULL)"""

_STUDY_SUBCLASSIFICATIONS = (
    "('Drawing', 'Work Print', 'Contact Sheet', 'Archival', 'Printmaking Matrices')"
)
_FINISHED_PAINTINGS = f"""(
    SELECT objectid FROM art_objects
    WHERE classification = 'Painting' AND (subclassification IS NULL OR subclassification NOT IN {_STUDY_SUBCLASSIFICATIONS}))"""
_FEATURED_ARTISTS = "(SELECT * FROM constituents WHERE regexp_matches(preferreddisplayname, 'quelv[oa]r|zostrané', 'i'))"
_FEATURED_WORKS = f"""(
    SELECT DISTINCT objectid FROM objects_constituents JOIN {_FEATURED_ARTISTS} USING (constituentid)
    WHERE roletype = 'artist' AND objectid IS NOT NULL)"""

ENTRIES = """(
    SELECT i.uuid, c.preferreddisplayname AS name, o.title, o.displaydate, f.modified_at
    FROM (SELECT DISTINCT * FROM published_images) i
    JOIN image_files f ON f.path = i.uuid || '.jpg'
    JOIN art_objects o ON o.objectid = i.depictstmsobjectid
    JOIN objects_constituents l ON l.objectid = o.objectid AND l.roletype = 'artist'
    JOIN constituents c ON c.constituentid = l.constituentid)"""

IMAGES_BY_CLASSIFICATION = (
    f"SELECT * FROM {FETCHABLE_IMAGES} WHERE objectid IN {_FINISHED_PAINTINGS}"
)

IMAGES_BY_ARTISTS = (
    f"SELECT * FROM {FETCHABLE_IMAGES} WHERE objectid IN {_FEATURED_WORKS}"
)

ARTIST_CREDITS = """
    SELECT objectid, string_agg(preferreddisplayname, ', ' ORDER BY link_order) AS artist, count(*) AS n_names
    FROM objects_constituents JOIN constituents USING (constituentid)
    WHERE roletype = 'artist' AND objectid IS NOT NULL AND preferreddisplayname IS NOT NULL
    GROUP BY objectid"""

DOWNLOAD_PLAN = f"""
    SELECT uuid, filename, artist, title, displaydate AS date, classification, medium, url
    FROM {FETCHABLE_IMAGES} JOIN art_objects USING (objectid) LEFT JOIN ({ARTIST_CREDITS}) USING (objectid)
    WHERE objectid IN {_FINISHED_PAINTINGS} AND objectid IN {_FEATURED_WORKS}"""

SELECTION_FUNNEL = f"""
    SELECT 'images_fetchable' AS stage, count(*) AS n FROM {FETCHABLE_IMAGES}
    UNION ALL SELECT 'objects_allowed', count(*) FROM art_objects WHERE classification = 'Painting'
    UNION ALL SELECT 'objects_excluded', count(*) FROM art_objects
              WHERE classification = 'Painting' AND subclassification IN {_STUDY_SUBCLASSIFICATIONS}
    UNION ALL SELECT 'objects_left', count(*) FROM {_FINISHED_PAINTINGS}
    UNION ALL SELECT 'images_left', count(*) FROM ({IMAGES_BY_CLASSIFICATION})
    UNION ALL SELECT 'artists_matched', count(*) FROM {_FEATURED_ARTISTS}
    UNION ALL SELECT 'artist_objects', count(*) FROM {_FEATURED_WORKS}
    UNION ALL SELECT 'images_final', count(*) FROM ({IMAGES_BY_CLASSIFICATION}) WHERE objectid IN {_FEATURED_WORKS}"""

MATCHED_ARTIST_NAMES = f"SELECT preferreddisplayname AS name, count(*) AS constituents FROM {_FEATURED_ARTISTS} GROUP BY 1"

WORKS_COUNT = """
    SELECT constituentid, count(*) AS works_count FROM objects_constituents
    WHERE roletype = 'artist' AND constituentid IS NOT NULL GROUP BY 1"""

ARTIST_CIRCLES = """
    WITH RECURSIVE credits AS (
        SELECT DISTINCT objectid, constituentid FROM objects_constituents
        WHERE roletype = 'artist' AND objectid IS NOT NULL AND constituentid IS NOT NULL),
    colleagues AS (
        SELECT DISTINCT a.constituentid AS one, b.constituentid AS other
        FROM credits a JOIN credits b USING (objectid)),
    reached(origin, member) AS (
        SELECT one, one FROM colleagues GROUP BY one HAVING one = min(other)
        UNION SELECT origin, other FROM reached JOIN colleagues ON one = member AND other > origin)
    SELECT member AS constituentid, min(origin) AS circle_id, count(*) OVER (PARTITION BY min(origin)) AS circle_size
    FROM reached GROUP BY member"""

DOWNLOADED_IMAGES = """
    SELECT DISTINCT o.*, f.path AS filename, i.uuid, f.modified_at
    FROM published_images i JOIN image_files f ON f.path = i.uuid || '.jpg'
    JOIN art_objects o ON o.objectid = i.depictstmsobjectid"""

IMAGES_PER_ARTIST = f"SELECT name, count(*) AS images FROM {ENTRIES} WHERE name IS NOT NULL GROUP BY name"

WORKS_BY_ARTIST = f"""
    SELECT name, row_number() OVER (PARTITION BY name ORDER BY uuid) AS line_no,
           upper(replace(name, 'ß', 'SS')) AS heading,
           uuid || '.jpg - ' || coalesce(title, '?') || ' (' || coalesce(displaydate, '?') || ')' AS line
    FROM {ENTRIES} WHERE name IS NOT NULL"""

ARTIST_IMAGE_LISTS = f"""
    SELECT replace(replace(name, ' ', '_'), ',', '') || '_images.txt' AS list_name, uuid || '.jpg' AS filename,
           count(*) AS times
    FROM {ENTRIES} WHERE name IS NOT NULL GROUP BY ALL"""

CATALOG_AUDIT = """
    WITH images AS (SELECT DISTINCT * FROM published_images),
    credits AS (SELECT * FROM objects_constituents WHERE roletype = 'artist')
    SELECT 'image_repeated' AS defect, count(*) - count(DISTINCT uuid) AS n FROM published_images
    UNION ALL SELECT 'image_without_url', count(*) FROM images WHERE iiifurl IS NULL
    UNION ALL SELECT 'image_without_object', count(*) FROM images ANTI JOIN art_objects ON objectid = depictstmsobjectid
    UNION ALL SELECT 'link_without_object', count(*) FROM objects_constituents ANTI JOIN art_objects USING (objectid)
    UNION ALL SELECT 'link_without_constituent', count(*)
              FROM objects_constituents ANTI JOIN constituents USING (constituentid)
    UNION ALL SELECT 'artist_link_repeated', count(*) - count(DISTINCT (objectid, constituentid))
              FROM credits WHERE objectid IS NOT NULL AND constituentid IS NOT NULL
    UNION ALL SELECT 'object_without_artist', count(*)
              FROM art_objects ANTI JOIN (FROM credits JOIN constituents USING (constituentid)) USING (objectid)
    UNION ALL SELECT 'artist_not_flagged', count(*)
              FROM constituents SEMI JOIN credits USING (constituentid) WHERE artistofngaobject IS DISTINCT FROM 1
    UNION ALL SELECT 'file_without_image', count(*)
              FROM image_files ANTI JOIN images ON path = uuid || '.jpg' WHERE ends_with(path, '.jpg')"""

FILE_STATES = f"""(
    SELECT i.*, octet_length(content) AS size,
           CASE WHEN pixels IS NOT NULL THEN 'complete' WHEN path IS NOT NULL THEN 'broken' ELSE 'missing' END AS found
    FROM {FETCHABLE_IMAGES} i LEFT JOIN {pictures("image_files")} ON path = filename)"""

DOWNLOAD_COVERAGE = f"""
    SELECT coalesce(classification, 'Unknown') AS classification, count(*) AS images,
           count(*) FILTER (found = 'complete') AS complete, count(*) FILTER (found = 'broken') AS broken,
           count(*) FILTER (found = 'missing') AS missing, 100 * complete / images AS complete_pct,
           sum(if(found = 'complete', size, 0))::BIGINT AS complete_bytes
    FROM {FILE_STATES} LEFT JOIN art_objects USING (objectid) GROUP BY 1"""

EXACT_CATALOG_COUNTS = """
    SELECT coalesce(classification, 'Unknown') AS classification, count(*) AS links,
           count(DISTINCT constituentid) AS artists, count(DISTINCT objectid) AS works
    FROM objects_constituents JOIN art_objects USING (objectid)
    WHERE roletype = 'artist' AND constituentid IS NOT NULL GROUP BY 1"""
