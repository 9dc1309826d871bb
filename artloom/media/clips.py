"""A lossless clip format for machines without a video codec: a header followed by independently compressed frames."""

import struct
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

_CLIP_HEADER = struct.Struct("<4sd")
_FRAME_HEADER = struct.Struct("<IIII")
_MAGIC = b"CLIP"


def encode_clip(frames: Iterable[np.ndarray], fps: float) -> bytes:
    """Encode 8-bit frames as a clip, holding only one uncompressed frame in memory at a time."""
    codec = pa.Codec("zstd", compression_level=1)
    parts = [_CLIP_HEADER.pack(_MAGIC, fps)]
    for frame in frames:
        row_deltas = np.empty(frame.shape, np.uint8)
        row_deltas[0] = frame[0]
        np.subtract(frame[1:], frame[:-1], out=row_deltas[1:])
        compressed = codec.compress(row_deltas, asbytes=True)
        parts += [_FRAME_HEADER.pack(*frame.shape, len(compressed)), compressed]
    return b"".join(parts)


def join_clips(clips: Iterable[bytes], fps: float) -> bytes:
    """Concatenate ``clips`` into a single clip without decoding their frames."""
    return b"".join(
        [
            _CLIP_HEADER.pack(_MAGIC, fps),
            *(memoryview(clip)[_CLIP_HEADER.size :] for clip in clips),
        ]
    )


class ClipReader(Sequence):
    """A sequence of the frames in an encoded clip, decoded lazily on access."""

    def __init__(self, content: bytes):
        magic, self.fps = _CLIP_HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("not an encoded clip")
        self._frames = []
        remaining = memoryview(content)[_CLIP_HEADER.size :]
        while len(remaining) >= _FRAME_HEADER.size:
            *shape, size = _FRAME_HEADER.unpack_from(remaining)
            self._frames.append((shape, remaining[_FRAME_HEADER.size :][:size]))
            remaining = remaining[_FRAME_HEADER.size + size :]
        self.num_frames, self.average_fps = len(self._frames), self.fps

    def __len__(self) -> int:
        return len(self._frames)

    def __getitem__(self, index: int) -> np.ndarray:
        shape, compressed = self._frames[index]
        row_deltas = np.frombuffer(
            pa.decompress(compressed, int(np.prod(shape)), "zstd"), np.uint8
        )
        return row_deltas.reshape(shape).cumsum(axis=0, dtype=np.uint8)
