"""Small input tables covering edge cases. All names, chat turns and corrupt files are synthetic test data."""

import random
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from artloom.sources.schemas import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "N/A",
    "None",
    "n.d.",
    "a,b",
    'say "hi"',
    "two\nlines",
    "dos\r\nline",
    "back\\",
    '\\"',
    " padded ",
    "#hash",
    "{braces}",
    "%s",
    "Жёлтый 😊",
]
NAMES = [
    "Quelvor, Anzeth",
    "Zostrané, Ilvok",
    "Quelvor, Anzeth",
    "Quelvor Anzeth",
    "QUELVAR, x",
    "ZOSTRANÉ",
    "Groß, Eck",
    "Zostrane\N{COMBINING ACUTE ACCENT}, Ilvok",
    "../up/and/out",
    None,
    "N/A",
    "",
    'The "Elder"\nof Nowhere',
]
CLASSES = [
    "person",
    "horse",
    "dog",
    "bird",
    "chair",
    "dining table",
    "boat",
    "cat",
    "kite",
]


def make_timestamp(days: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days)


def ppm(width: int, height: int, seed: int = 0) -> bytes:
    return b"P6\n%d %d\n255\n" % (width, height) + random.Random(seed).randbytes(
        width * height * 3
    )


CORRUPT_IMAGES = [
    None,
    b"",
    ppm(4, 4)[:-1],
    ppm(4, 4) + b"\n",
    b"P6\n0 4\n255\n",
    b"P6\n4 4\n65535\n" + bytes(48),
    b"\xff\xd8\xff\xd9",
    b"P6\n999999999 999999999\n255\n",
]


def to_arrow(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write(folder: Path, empty: bool = False) -> None:
    rng = random.Random(7)
    tables = (
        _make_catalog_tables(rng)
        | _make_archive_tables(rng)
        | _make_text_tables(rng)
        | _make_chat_tables(rng)
        | {"videos": _make_video_rows()}
    )
    tables["video_files"] = _make_video_file_rows()
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            to_arrow(name, [] if empty else rows), folder / f"{name}.parquet"
        )


def _make_catalog_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    object_ids = [None, 99, *range(16)]
    classifications = ["Painting"] * 6 + [
        "Print",
        "Print",
        "Drawing",
        "painting",
        "Unknown",
        "NA",
        None,
    ]
    url_templates = ["https://images.example.org/{}"] * 8 + [
        "no scheme/{}/",
        "two\nlines/{}",
        "",
        "NA",
        None,
    ]
    images = [
        (f"u{n:02}", template and template.format(n), choice(object_ids))
        for n in range(60)
        for template in [choice(url_templates)]
    ]
    files = [
        (f"u{n:02}.jpg", ppm(choice([1, 5, 600]), choice([1, 7]), n))
        for n in range(0, 30)
    ]
    files += [
        (f"u{30 + n}.jpg", content) for n, content in enumerate(CORRUPT_IMAGES * 2)
    ]
    unmatched_filenames = [
        "u50.JPG",
        "u51.jpg.tmp",
        "u52 [copy] (1).jpg",
        "_a.jpg",
        ".b.jpg",
        "50%25 {x}*.jpg",
        "a:b.jpg.jpg",
        ".jpg",
    ]
    files += [(name, ppm(2, 2)) for name in unmatched_filenames]
    return {
        "published_images": images + images[:5] * 3,
        "art_objects": [
            (
                n,
                EDGE_CASE_TEXTS[-n],
                choice(EDGE_CASE_TEXTS),
                choice(classifications),
                choice([None, "Oil", "N/A", "Archival"]),
                EDGE_CASE_TEXTS[n],
            )
            for n in range(16)
        ],
        "constituents": [
            (
                n,
                name,
                choice(EDGE_CASE_TEXTS),
                choice(EDGE_CASE_TEXTS),
                choice([1, 1, 1, 0, 2, None]),
            )
            for n, name in enumerate(NAMES)
        ],
        "objects_constituents": [
            (
                choice(object_ids),
                choice([None, 77, 0, 1, *range(len(NAMES))]),
                choice(["artist"] * 5 + ["Artist", "donor", None]),
                -n,
            )
            for n in range(70)
        ]
        + [
            (200, 80, "artist", 1),
            (201, 81, "artist", 2),
            (201, 82, "artist", 3),
            (201, 82, "artist", 4),
        ],
        "image_files": [
            (name, make_timestamp(rng.uniform(0, 80)), content)
            for name, content in files
        ],
    }


def _make_archive_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    authors = [
        "Ann Roe",
        "ann roe",
        "",
        None,
        f"Bo{NBSP}van  Poe ",
        "Cy de Poe",
        "😊",
        "\N{FULLWIDTH TILDE}",
        "O'Hara",
    ]
    filename_templates = ["a/b.c/{}.v2.jpg", "same.jpg", "bare{}", "folder/{}."]
    contents = [
        ppm(choice([1, 2, 9, 30]), choice([1, 8, 25]), n) for n in range(46)
    ] + CORRUPT_IMAGES
    paintings = [
        (
            n,
            choice(filename_templates).format(n),
            *(choice(EDGE_CASE_TEXTS) for _ in range(4)),
            authors[n % len(authors)],
            content,
        )
        for n, content in enumerate(contents)
    ]
    boxes = []
    for image_id in range(56):
        person_labels = [] if image_id % len(authors) == 0 else ["person"] * 9
        for box_idx in rng.sample(
            [0, 1, 2, 3, 4, 5, 6, 7, 255, 256, 70_000], choice([0, 1, 3, 4, 7, 8, 11])
        ):
            x = choice([-3.5, -0.5, 0.0, 1.5, 2.0, 40.0])
            y = choice([-0.5, 0.0, 1.0])
            class_name = choice(person_labels + CLASSES[1:-1] + ["Dog"])
            corners = (
                x,
                y,
                x + choice([-2.0, 0.0, 0.25, 6.0, 6.0, 8.0, 12.0, 50.0]),
                y + choice([0.0, 6.0, 6.0, 7.0, 12.0]),
            )
            confidence = choice([0.0, 0.005, 0.125, 0.285, 0.615, 0.625, 0.995, 1.0])
            boxes.append(
                (
                    image_id,
                    box_idx,
                    choice([1, 2]),
                    class_name,
                    confidence,
                    *corners,
                    make_timestamp(rng.uniform(0, 80)),
                )
            )

    def make_face() -> tuple:
        emotion_scores = choice(
            [
                None,
                {},
                *[
                    {
                        "happy": rng.uniform(0, 100),
                        "sad": 50.0,
                        "fear": None,
                        "Calm Mood": 3.0,
                    }
                ]
                * 6,
            ]
        )
        region = choice(
            [
                None,
                (1, None, 2, 2),
                (-30, 0, 5, 5),
                (11, 2, 3, 3),
                (0, 0, 4, 4),
                (12, 12, 90, 90),
                (3, 1, 0, 0),
            ]
        )
        age = choice(
            [
                None,
                0.0,
                0.9,
                1.0,
                18.9,
                19.0,
                30.5,
                31.0,
                31.5,
                33.0,
                35.0,
                61.0,
                100.9,
                101.0,
                150.0,
            ]
        )
        emotion = choice(
            [None, "happy", "happy", "sad", "sad", "fear", "Calm Mood", ""]
        )
        gender = choice([None, "Man", "Man", "Woman", "Woman", "man"])
        return (
            emotion,
            emotion_scores,
            gender,
            choice([None, {"Man": 60.0}]),
            age,
            region,
        )

    person_box_keys = [box[:2] for box in boxes if box[3] == "person"] + [(999, 0)]
    face_lists = (
        choice(
            [None, *([make_face() for _ in range(size)] for size in (0, 1, 1, 2, 5))]
        )
        for _ in person_box_keys
    )
    return {
        "paintings": paintings,
        "detector_classes": [
            (len(CLASSES) - n, class_name) for n, class_name in enumerate(CLASSES)
        ],
        "detections": boxes + boxes[::7] * 2,
        "face_results": [
            (n, *box_key, faces)
            for n, (box_key, faces) in enumerate(zip(person_box_keys, face_lists))
        ],
    }


def _make_text_tables(rng: random.Random) -> dict[str, list]:
    def make_text(num_words: int) -> str:
        separators = [" "] * 120 + ["\n", "\n\n", "\r\n", "\n\n\n", NBSP]
        return "".join(
            "".join(rng.choices("abcdeXYZё😊", k=rng.randint(1, 9)))
            + rng.choice(separators)
            for _ in range(num_words)
        )

    duplicate_text = make_text(500)
    texts = [
        *(
            None,
            "",
            f" \n{NBSP}",
            "x" * 4000,
            "y" * 1500,
            "z" * 1499,
            "12345",
            "ab",
            "ba",
            f"{NBSP}ab\n",
            "AB",
        ),
        *(
            duplicate_text,
            duplicate_text,
            duplicate_text + "\n\nAn edit.",
            make_text(900),
            f"{make_text(20)} {'w' * 1600} {make_text(20)}",
        ),
    ]
    random_vectors = (
        np.random.default_rng(0).normal(size=(24, 64)).astype(np.float32).tolist()
    )
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *(
            [1.0] * 63 + [invalid_value]
            for invalid_value in (None, float("nan"), float("-inf"))
        ),
    ]
    html_snippets = [
        None,
        "",
        "<title></title>",
        "<TITLE>x</TITLE>",
        "</title><title>open",
        "<title>a\n</title><title>b</title>",
    ]
    return {
        "articles": [
            (n, f"source-{n % 6}", make_timestamp(rng.choice([3, 20, 59, 70])), text)
            for n, text in enumerate(texts * 2)
        ],
        "documents": list(enumerate(texts)),
        "pages": [
            (n, rng.choice([None, "https://example.org"]), html)
            for n, html in enumerate(html_snippets)
        ],
        "embeddings": list(
            enumerate(
                random_vectors[:3] * 3
                + [random_vectors[0]] * 9
                + random_vectors
                + invalid_vectors
                + [[0.0] * 64]
            )
        ),
    }


def _make_chat_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    commands = [
        "/start",
        "/start now",
        "/start@bot",
        "/start\nnow",
        f"/start{NBSP}",
        "/Start",
        "/started",
        " /start",
        "/help",
    ]
    delays = [
        timedelta(seconds=seconds) for seconds in (0, 1, 60, 60.000001, 3_600, 300_000)
    ]
    messages = [
        (
            conv_id,
            turn,
            sent_at,
            sent_at + choice(delays),
            choice(commands + EDGE_CASE_TEXTS),
        )
        for conv_id, num_turns in enumerate([1, 2, 5, 5, 8, 12])
        for turn in range(num_turns)
        for sent_at in [make_timestamp(turn // 2 * 0.5)]
    ]
    turns = [
        (
            choice(range(4)),
            choice([None, -1, 0, 1, 2, 5]),
            choice([None, "user", "user", "User", "assistant"]),
            choice(EDGE_CASE_TEXTS),
        )
        for _ in range(60)
    ]
    return {
        "chat_messages": messages + messages[::4],
        "conversations": turns + turns[::5],
    }


def _make_video_rows() -> list[tuple]:
    rng = np.random.default_rng(0)

    def make_video(
        declared_frames: int | None,
        fps: float | None,
        shape: tuple,
        layout: str,
        scale: float | None,
        stored_frames: int,
    ) -> tuple:
        values = rng.random((stored_frames, int(np.prod(shape))))
        frames = (
            (values * 256).astype(np.uint8)
            if scale is None
            else (values * scale).astype("<f4")
        )
        content = [
            {2: None, 4: frame.tobytes()[:-1]}.get(n, frame.tobytes())
            for n, frame in enumerate(frames)
        ]
        return declared_frames, fps, *shape, layout, frames.dtype.name, content

    videos = [
        make_video(7, 29.97, (7, 5, 3), "CHW", None, 7),
        make_video(9, 30.0, (6, 4, 4), "HWC", 1, 12),
        make_video(None, None, (9, 3, 1), "CHW", 255, 9),
        make_video(2, 0.0, (49, 49, 4), "CHW", None, 2),
        make_video(140, 15.0, (64, 1, 1), "HWC", None, 130),
        make_video(3, 24.0, (140, 2, 3), "HWC", None, 3),
        make_video(2, -5.0, (1, 1, 3), "HWC", None, 2),
        make_video(2, 25.0, (700, 12, 3), "CHW", 1, 2),
        make_video(1, 30.0, (3, 3, 3), "CHW", None, 1),
        make_video(-4, 1e12, (3, 3, 3), "CHW", None, 0),
        (5, 15.0, 2, 2, 3, "HWC", "uint8", None),
    ]
    return [(n, *row) for n, row in enumerate(videos)]


def _make_video_file_rows() -> list[tuple]:
    def make_video_file(
        width: int, height: int, declared_frames: int, frame_rate: int, *payloads: bytes
    ) -> bytes:
        records = b"".join(
            struct.pack("<I", len(payload)) + payload for payload in payloads
        )
        return (
            b"RLV1"
            + struct.pack("<4i", width, height, declared_frames, frame_rate)
            + records
        )

    valid_frame = bytes([4, 250, 0, 9, 2, 1, 2, 3])
    solid_frame = bytes([6, 7, 8, 9])
    corrupt_frames = [
        b"",
        valid_frame[:-1],
        valid_frame + solid_frame,
        bytes(4) + valid_frame,
    ]
    files = [
        *(
            None,
            b"",
            b"RLV1",
            b"RIFF" + bytes(40),
            make_video_file(0, 2, 1, 15_000, valid_frame),
            make_video_file(3, 2, 0, 15_000, valid_frame),
        ),
        make_video_file(
            3, 2, 9, 29_970, valid_frame, *corrupt_frames, solid_frame, solid_frame
        ),
        make_video_file(2, 3, -1, -1, *[valid_frame, solid_frame] * 160),
        make_video_file(3, 2, 5, 30_000, *[valid_frame] * 9),
        make_video_file(3, 2, 2**31 - 1, 0, valid_frame, solid_frame, valid_frame)[:-2],
        make_video_file(3, 2, 4, 15_000, *corrupt_frames),
        make_video_file(200, 1, 1, 15_000, bytes([200, 1, 1, 1])),
    ]
    return list(enumerate(files))
