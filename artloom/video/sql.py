"""Naive DuckDB SQL reference implementations of the video queries, run on views named after the input tables."""

PLAN_FRAMES = """
    WITH stepped AS (SELECT *, greatest(1, floor(coalesce(average_fps, 30) / 15))::BIGINT AS step FROM videos)
    SELECT video_id, (i * step)::INT AS frame_idx, i::INT AS ordinal, step::INT AS step
    FROM (SELECT video_id, step, unnest(range(coalesce(num_frames, 300) // step)) AS i FROM stepped)"""

STYLE_JOBS = f"""
    SELECT video_id, pos, positive, negative, least(count(frame_idx), 120)::INT AS planned_frames
    FROM videos LEFT JOIN ({PLAN_FRAMES}) USING (video_id),
         (VALUES (0, 'atmosphere', 'blured'), (1, 'noir', 'distorted')) pairs(pos, positive, negative)
    GROUP BY ALL"""

RESIZE_GEOMETRY = """
    SELECT video_id, height, width, trunc(height * (512 / width))::INT // 8 * 8 AS new_height, 512 AS new_width
    FROM videos WHERE new_height > 0"""

_READABLE_FRAMES = f"""(
    SELECT video_id, frame_idx, frames[frame_idx + 1] AS data FROM ({PLAN_FRAMES}) JOIN videos USING (video_id)
    WHERE octet_length(data) = height * width * channels * if(dtype = 'uint8', 1, 4))"""

EXTRACT_FRAMES = f"""
    SELECT video_id, frame_idx, (row_number() OVER (PARTITION BY video_id ORDER BY frame_idx) - 1)::INT AS position,
           octet_length(data) AS n_bytes, md5(data) AS frame_md5
    FROM {_READABLE_FRAMES}"""

ASSEMBLE_CLIPS = f"""
    SELECT video_id, count(*) AS n_frames, 15 AS fps, count(*) / 15 AS duration_s, count(*) >= 75 AS long_enough,
           md5(unhex(string_agg(hex(data), '' ORDER BY frame_idx))) AS clip_md5
    FROM {_READABLE_FRAMES} GROUP BY video_id"""
