"""Brute-force reference implementations for results that SQL cannot express. They share no code with the library."""

import hashlib
import math
import re
import string
import struct
from collections.abc import Iterator

import numpy as np


def md5(data: bytes | str) -> str:
    return hashlib.md5(data.encode() if isinstance(data, str) else data).hexdigest()


def chunks(
    text: str | None,
    size: int = 1500,
    overlap: int = 32,
    separators: tuple = ("\n\n", "\n", " ", ""),
) -> list[str]:
    if text is None:
        return []
    level = next(
        level for level, separator in enumerate(separators) if separator in text
    )
    if separators[level]:
        head, *rest = text.split(separators[level])
        splits = [head] + [separators[level] + part for part in rest]
    else:
        splits = list(text)
    result, buffer = [], []
    for split in splits:
        if len(split) >= size:
            result += [
                "".join(buffer),
                *chunks(split, size, overlap, separators[level + 1 :]),
            ]
            buffer = []
            continue
        if len("".join(buffer) + split) > size:
            result.append("".join(buffer))
            while len("".join(buffer)) > overlap or len("".join(buffer) + split) > size:
                buffer.pop(0)
        buffer.append(split)
    return [chunk.strip() for chunk in [*result, "".join(buffer)] if chunk.strip()]


def embedding(text: str) -> list[float]:
    counts = [
        text.count(letter) + text.count(letter.upper())
        for letter in string.ascii_lowercase
    ]
    return [float(1000 * count // sum(counts)) if count else 0.0 for count in counts]


def deduplicate_chunks(articles: list[dict]) -> dict[str, tuple[int, int]]:
    """Map each distinct chunk text to the doc_id and chunk_idx of its first occurrence."""
    first_occurrences = {}
    for article in sorted(articles, key=lambda article: article["doc_id"]):
        for chunk_idx, text in enumerate(chunks(article["text"])):
            first_occurrences.setdefault(text, (article["doc_id"], chunk_idx))
    return first_occurrences


class Library:
    """Reproduces the stub assistant's answers using exhaustive nearest-neighbour search over all chunks."""

    def __init__(self, articles: list[dict]):
        self.texts = list(deduplicate_chunks(articles))
        self.vectors = np.array([embedding(text) for text in self.texts]).reshape(
            -1, 26
        )

    def answer(self, history: str, question: str) -> tuple[str, list[str], str]:
        rewritten_query = f"{history[-60:]} {question}"
        distances = ((self.vectors - embedding(rewritten_query)) ** 2).sum(axis=1)
        top_chunks = [
            self.texts[row] for row in np.argsort(distances, kind="stable")[:3]
        ]
        return (
            rewritten_query,
            top_chunks,
            md5("\n\n".join(top_chunks) + "\n" + question),
        )

    def replies(self, messages: list[tuple]) -> Iterator[tuple]:
        """Yield the bot's outbox rows for (conv_id, turn, sent_at, received_at, text) messages."""
        conversations = {}
        for conv_id, turn, _, _, text in sorted(
            set(messages), key=lambda message: (message[3], message[1])
        ):
            if text is not None and re.match(r"/start(\Z|[\s@])", text):
                yield conv_id, turn, None, None, "Hello"
            elif text is not None:
                history = "\n".join(
                    f"\nRole: {role}\n Content: {content}"
                    for role, content in conversations.setdefault(conv_id, [])
                )
                rewritten_query, _, reply = self.answer(history, text)
                conversations[conv_id] += [("human", text), ("assistant", reply)]
                yield conv_id, turn, len(history), rewritten_query, reply


def decode_image(content: bytes | None) -> np.ndarray | None:
    match = re.fullmatch(rb"P6\n(\d+) (\d+)\n255\n(.+)", content or b"", re.DOTALL)
    if match and len(match[3]) == 3 * int(match[1]) * int(match[2]):
        return np.frombuffer(match[3], np.uint8).reshape(
            int(match[2]), int(match[1]), 3
        )
    return None


def resize_bilinear(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with bilinear interpolation, using integer weights to stay exact until the final division."""

    def compute_weights(old_size: int, new_size: int) -> np.ndarray:
        centres = np.clip(
            (2 * np.arange(new_size) + 1) * old_size - new_size,
            0,
            2 * new_size * (old_size - 1),
        )
        return np.maximum(
            2 * new_size
            - np.abs(centres[:, None] - 2 * new_size * np.arange(old_size)),
            0,
        ).astype(float)

    row_weights = compute_weights(image.shape[0], height)
    column_weights = compute_weights(image.shape[1], width)
    planes = [
        row_weights @ image[..., channel] @ column_weights.T
        for channel in range(image.shape[2])
    ]
    return np.stack(planes, axis=2) / (4 * height * width)


def sample_frames(
    video: dict, limit: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index and 8-bit image of each readable planned frame."""
    fps = video["average_fps"]
    num_frames = video["num_frames"]
    step = max(1, math.floor((30 if fps is None else fps) / 15))
    frames_by_index = dict(enumerate(video["frames"] or []))
    sizes = {"H": video["height"], "W": video["width"], "C": video["channels"]}
    for ordinal in range((300 if num_frames is None else num_frames) // step)[:limit]:
        data = frames_by_index.get(ordinal * step) or b""
        if len(data) == math.prod(sizes.values()) * np.dtype(video["dtype"]).itemsize:
            pixels = np.frombuffer(data, video["dtype"]).reshape(
                [sizes[axis] for axis in video["layout"]]
            )
            if video["dtype"] == "float32" and pixels.max() <= 1:
                pixels = pixels * np.float32(255)
            yield ordinal * step, np.einsum(f"{video['layout']}->HWC", pixels)[
                ..., :3
            ].astype(np.uint8)


def prepare_frames(
    video: dict, limit: int | None = None
) -> list[tuple[int, np.ndarray]]:
    height = int(video["height"] * (512 / video["width"])) // 8 * 8
    return [
        (index, np.rint(resize_bilinear(frame, height, 512)))
        for index, frame in sample_frames(video, limit)
        if height
    ]


def decode_frames(content: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index and image of each decodable planned frame in a run-length encoded video."""
    if len(content or b"") < 20 or content[:4] != b"RLV1":
        return
    (width, height, num_frames, frame_rate), offset, index = (
        struct.unpack("<4i", content[4:20]),
        20,
        0,
    )
    step = max(1, (30_000 if frame_rate < 0 else frame_rate) // 15_000)
    while offset + 4 <= len(content) and width > 0 < height:
        (size,) = struct.unpack_from("<I", content, offset)
        payload = content[offset + 4 : offset + 4 + size]
        is_planned = (
            index % step == 0
            and index // step < (300 if num_frames < 0 else num_frames) // step
        )
        if (
            is_planned
            and len(payload) == size
            and size % 4 == 0
            and all(payload[::4])
            and sum(payload[::4]) == width * height
        ):
            pixels = b"".join(
                payload[run + 1 : run + 4] * payload[run] for run in range(0, size, 4)
            )
            yield index, np.frombuffer(pixels, np.uint8).reshape(height, width, 3)
        offset, index = offset + 4 + size, index + 1


def canny(frame: np.ndarray) -> np.ndarray:
    height, width, _ = frame.shape
    padded = np.pad(frame.astype(int), ((1, 1), (1, 1), (0, 0)), mode="edge")
    windows = np.lib.stride_tricks.sliding_window_view(padded, (3, 3), axis=(0, 1))
    sobel = np.array([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]])
    all_gx, all_gy = (
        (windows * kernel).sum(axis=(3, 4)).tolist() for kernel in (sobel, sobel.T)
    )
    magnitude, direction = {}, {}
    for y, x in np.ndindex(height, width):
        gx, gy = max(
            zip(all_gx[y][x], all_gy[y][x]),
            key=lambda pair: abs(pair[0]) + abs(pair[1]),
        )
        magnitude[y, x] = abs(gx) + abs(gy)
        direction[y, x] = [(0, 1), (1, 1), (1, 0), (1, -1)][
            math.floor(math.atan2(gy, gx) / (math.pi / 4) + 0.5) % 4
        ]
    candidates = set()
    for (y, x), (dy, dx) in direction.items():
        current = magnitude[y, x]
        after = magnitude.get((y + dy, x + dx), 0)
        before = magnitude.get((y - dy, x - dx), 0)
        if (
            current > 100
            and current > before
            and (current > after or (current == after and 0 in (dy, dx)))
        ):
            candidates.add((y, x))
    edges = np.zeros((height, width), np.uint8)
    stack = [pixel for pixel in candidates if magnitude[pixel] > 200]
    while stack:
        y, x = stack.pop()
        if (y, x) in candidates and not edges[y, x]:
            edges[y, x] = 255
            stack += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return edges
