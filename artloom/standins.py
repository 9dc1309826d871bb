"""Deterministic stubs for the network and the models, for dry runs without a GPU, weights or credentials.

Each function is a loader with the same interface as the real implementation. Outputs are derived from hashes and
letter counts: they exercise a job, including its failure paths, but are not meaningful predictions.
"""

import hashlib
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

from artloom.media.ppm import encode_ppm

GREY_IMAGE = encode_ppm(np.full((8, 8, 3), 128, np.uint8))
NUMBERED_CLASSES = ("person", *(f"kind {class_id}" for class_id in range(1, 80)))


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def image_server(digit: int = 1, body: bytes = GREY_IMAGE) -> Callable:
    """Stub fetcher keyed on the ``digit``-th hex digit of the URL's MD5: 0 is HTTP 404, 1 a timeout, else ``body``."""

    def fetch(url: str, timeout: float) -> tuple[int, bytes | None]:
        outcome = _md5(url)[digit - 1]
        if outcome == "1":
            raise TimeoutError("timed out")
        return (404, None) if outcome == "0" else (200, body)

    return fetch


def echo_server(session_id: int) -> Callable:
    """Stub fetcher that fails like ``image_server`` and otherwise echoes the session ID and the URL."""
    return lambda url, timeout: image_server(body=f"{session_id}:{url}".encode())(
        url, timeout
    )


def detector() -> Callable:
    """Stub detector that yields up to three side-by-side person or horse bounding boxes."""

    def detect(image: np.ndarray) -> Iterator[tuple]:
        height, width, _ = image.shape
        digest = hashlib.md5(encode_ppm(image)).digest()
        count = digest[0] % 4
        for box in range(1, count + 1):
            class_name = "horse" if digest[box] % 2 else "person"
            yield class_name, digest[box + 3] / 255, (
                box - 1
            ) * width // count, 0, box * width // count, height

    return detect


def numbering_detector() -> Callable:
    """Stub detector that yields up to seven full-image bounding boxes with class IDs from ``NUMBERED_CLASSES``."""

    def detect(image: np.ndarray) -> Iterator[tuple]:
        digest = hashlib.md5(encode_ppm(image)).digest()
        for byte in digest[1 : 1 + digest[0] % 8]:
            yield byte * byte // 840, 1.0, 0, 0, image.shape[1], image.shape[0]

    return detect


def face_model() -> Callable:
    """Stub face model that yields up to two faces, each covering the entire crop."""

    def analyze(crop: np.ndarray) -> Iterator[dict]:
        digest = hashlib.md5(crop.tobytes()).digest()
        for face in range(1, digest[0] % 3 + 1):
            gender = "Woman" if digest[face + 2] % 2 else "Man"
            emotion = "happy" if digest[face + 4] % 2 else "neutral"
            yield {
                "dominant_emotion": emotion,
                "emotion": {emotion: 100.0},
                "dominant_gender": gender,
                "gender": {gender: 100.0},
                "age": digest[face] % 100,
                "region": {"x": 0, "y": 0, "w": crop.shape[1], "h": crop.shape[0]},
            }

    return analyze


def title_converter() -> Callable:
    """Stub converter that renders a page's title as a Markdown heading and fails on one page in sixteen."""

    def convert(html: str | None) -> str:
        title, closing_tag, _ = (
            (html or "").partition("<title>")[2].partition("</title>")
        )
        if not closing_tag:
            raise ValueError("the document has no title")
        if _md5(html).startswith("0"):
            raise ValueError("the document cannot be parsed")
        return f"# {title}"

    return convert


def letter_encoder() -> Callable:
    """Stub encoder that embeds a text as the relative frequencies of the letters a to z, in integer thousandths."""

    def encode(texts: Sequence[str]) -> np.ndarray:
        counts = np.array(
            [
                np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
                for text in texts
            ]
        )
        letter_counts = (
            counts[:, ord("a") : ord("z") + 1] + counts[:, ord("A") : ord("Z") + 1]
        )
        return (
            1000
            * letter_counts
            // np.maximum(letter_counts.sum(axis=1, keepdims=True), 1)
        )

    return encode


def language_model() -> Callable:
    """Stub language model that completes a prompt with its hash and fails on one prompt in sixteen."""

    def complete(prompt: str) -> str:
        digest = _md5(prompt)
        if digest.startswith("0"):
            raise RuntimeError("the model is unavailable")
        return f"q:{digest}"

    return complete


def rewriter() -> Callable:
    """Stub query rewriter that builds a standalone question by prepending the end of the chat history."""
    return lambda history, question: f"{history[-60:]} {question}"


def responder() -> Callable:
    """Stub responder that returns a hash of its inputs, so any change in context or history changes the answer."""
    return lambda context, question: _md5(f"{context}\n{question}")


def unchanged_control() -> Callable:
    """Stub preprocessor that uses the unmodified frame as the control image."""
    return lambda image: image


def style_model() -> Callable:
    """Stub style model that adds the seed and the prompt length to every pixel value, modulo 256."""
    return lambda control, prompt, negative_prompt, seed, settings: control + np.uint8(
        (seed + len(prompt)) % 256
    )


def inverting_control() -> Callable:
    """Stub preprocessor that uses the inverted frame as the control image."""
    return np.invert


def brightening_model() -> Callable:
    """Stub style model that adds the prompt length to every pixel value, clipping at 255."""

    def generate(
        control: np.ndarray,
        prompt: str,
        negative_prompt: str,
        seed: int,
        settings: tuple,
    ) -> np.ndarray:
        offset = min(len(prompt), 255)
        return np.minimum(control, 255 - offset) + np.uint8(offset)

    return generate


def run_length_decoder() -> Callable:
    """Stub decoder for the minimal run-length encoded video format used in place of MP4."""
    return _RunLengthVideo


class _RunLengthVideo(Sequence):
    """Run-length encoded video: a header, then length-prefixed frames of (count, red, green, blue) runs."""

    _HEADER = struct.Struct("<4siiii")

    def __init__(self, content: bytes):
        magic, width, height, n_frames, rate = self._HEADER.unpack_from(content)
        if magic != b"RLV1" or min(width, height) <= 0:
            raise ValueError("not a run-length video")
        self.num_frames = None if n_frames < 0 else n_frames
        self.average_fps = None if rate < 0 else rate / 1000
        self._shape, self._bodies, remaining = (
            (height, width, 3),
            [],
            memoryview(content)[self._HEADER.size :],
        )
        while len(remaining) >= (end := 4 + int.from_bytes(remaining[:4], "little")):
            self._bodies.append(remaining[4:end])
            remaining = remaining[end:]

    def __len__(self) -> int:
        return len(self._bodies)

    def __getitem__(self, index: int) -> np.ndarray:
        runs = np.frombuffer(self._bodies[index], np.uint8).reshape(-1, 4)
        if not runs[:, 0].all() or runs[:, 0].sum() != self._shape[0] * self._shape[1]:
            raise ValueError("the runs do not fill the frame")
        return runs[:, 1:].repeat(runs[:, 0], axis=0).reshape(self._shape)


def concatenating_encoder() -> Callable:
    """Stub clip encoder that concatenates the raw bytes of the frames."""

    def encode(frames: Iterable[np.ndarray], fps: float) -> bytes:
        return b"".join(frame.tobytes() for frame in frames)

    return encode
