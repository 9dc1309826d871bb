"""A binary PPM codec that needs no imaging library, and the codec interface for other image formats."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

HEADER_PATTERN = r"\AP6\n([1-9][0-9]{0,8}) ([1-9][0-9]{0,8})\n255\n"
MAX_HEADER_BYTES = 27

_HEADER_RE = re.compile(HEADER_PATTERN.encode())


class ImageCodec(NamedTuple):
    """Converts between file content and a height x width x 3 uint8 array. ``decode`` raises on invalid content."""

    decode: Callable[[bytes | None], np.ndarray]
    encode: Callable[[np.ndarray], bytes]


def decode_ppm(content: bytes | None) -> np.ndarray:
    header = _HEADER_RE.match(content or b"")
    if header is None:
        raise ValueError("not a binary PPM picture")
    width, height = map(int, header.groups())
    if len(content) != header.end() + height * width * 3:
        raise ValueError(f"the content does not hold exactly {width} x {height} pixels")
    return np.frombuffer(content, np.uint8, offset=header.end()).reshape(
        height, width, 3
    )


def encode_ppm(picture: np.ndarray) -> bytes:
    height, width, _ = picture.shape
    return b"P6\n%d %d\n255\n" % (width, height) + picture.tobytes()


PPM = ImageCodec(decode_ppm, encode_ppm)
