"""Explicit schemas for the input tables. No types are inferred, and curator-entered dates remain free text."""

FACE_SCHEMA = (
    "struct<dominant_emotion: string, emotion: map<string, double>, dominant_gender: string, "
    "gender: map<string, double>, age: double, region: struct<x: int, y: int, w: int, h: int>>"
)

PAINTING_DESCRIPTIONS_SCHEMA = (
    "image_id bigint, filename string, ru_title string, ru_author string, gpt_description string, "
    "eng_title string, eng_author string"
)

SCHEMAS = {
    "published_images": "uuid string, iiifurl string, depictstmsobjectid bigint",
    "art_objects": (
        "objectid bigint, title string, displaydate string, classification string, subclassification string, "
        "medium string"
    ),
    "constituents": (
        "constituentid bigint, preferreddisplayname string, displaydate string, nationality string, "
        "artistofngaobject int"
    ),
    "objects_constituents": "objectid bigint, constituentid bigint, roletype string, link_order bigint",
    "image_files": "path string, modified_at timestamp, content binary",
    "paintings": f"{PAINTING_DESCRIPTIONS_SCHEMA}, content binary",
    "detector_classes": "class_id bigint, class_name string",
    "detections": (
        "image_id bigint, box_idx int, class_id bigint, class_name string, confidence double, "
        "x1 double, y1 double, x2 double, y2 double, detected_at timestamp"
    ),
    "face_results": f"crop_id bigint, image_id bigint, box_idx int, faces array<{FACE_SCHEMA}>",
    "articles": "doc_id bigint, source string, added_at timestamp, text string",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "chat_messages": "conv_id bigint, turn bigint, sent_at timestamp, received_at timestamp, text string",
    "video_files": "video_id bigint, content binary",
    "videos": (
        "video_id bigint, num_frames int, average_fps double, width int, height int, channels int, "
        "layout string, dtype string, frames array<binary>"
    ),
}
