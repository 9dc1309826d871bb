"""Canny (1986) edge detection, used to condition a restyling model on the outlines of a frame."""

import numpy as np

from artloom.operators.components import local_connected_components

_TAN_22_5 = np.sqrt(2) - 1


def detect_edges(
    picture: np.ndarray, low_threshold: int = 100, high_threshold: int = 200
) -> np.ndarray:
    """Return a uint8 edge map with 255 on edges and 0 elsewhere. No blur is applied first.

    Edges are local gradient maxima above ``high_threshold``, plus those above ``low_threshold`` connected to them.
    """
    height, width, _ = picture.shape
    gx, gy = _max_channel_gradients(picture)

    # Zero-pad and flatten so that each neighbour is at a constant index offset.
    stride = width + 2
    magnitude = np.zeros((height + 2, stride), np.int16)
    magnitude[1:-1, 1:-1] = np.abs(gx) + np.abs(gy)
    is_candidate = magnitude[1:-1, 1:-1] > low_threshold
    magnitude = magnitude.ravel()
    idx = np.flatnonzero(magnitude > low_threshold)
    gx = gx[is_candidate]
    gy = gy[is_candidate]

    horizontal = np.abs(gy) < _TAN_22_5 * np.abs(gx)
    vertical = np.abs(gx) < _TAN_22_5 * np.abs(gy)
    step = np.where(
        horizontal,
        1,
        np.where(
            vertical, stride, np.where((gx > 0) == (gy > 0), stride + 1, stride - 1)
        ),
    )
    tie_break = horizontal | vertical
    maxima = idx[
        (magnitude[idx] > magnitude[idx - step])
        & (magnitude[idx] + tie_break > magnitude[idx + step])
    ]

    node_ids = np.full(magnitude.size, -1)
    node_ids[maxima] = np.arange(len(maxima))
    neighbours = node_ids[maxima[:, None] + [1, stride - 1, stride, stride + 1]]
    labels = local_connected_components(
        len(maxima), np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]
    )
    is_edge = np.zeros(len(maxima), bool)
    is_edge[labels[magnitude[maxima] > high_threshold]] = True

    edges = np.zeros(magnitude.size, np.uint8)
    edges[maxima[is_edge[labels]]] = 255
    return edges.reshape(-1, stride)[1:-1, 1:-1].copy()


def edge_picture(picture: np.ndarray) -> np.ndarray:
    """Return the edge map as a three-channel image, the input format that models expect."""
    return np.repeat(detect_edges(picture)[..., None], 3, axis=2)


def _max_channel_gradients(picture: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each pixel's 3x3 Sobel gradient in the channel with the largest magnitude, using replicate padding."""
    height, width, _ = picture.shape
    planes = picture.transpose(2, 0, 1).astype(np.int16)
    planes = planes.take(np.arange(-1, height + 1), 1, mode="clip").take(
        np.arange(-1, width + 1), 2, mode="clip"
    )
    dx = planes[:, :, 2:] - planes[:, :, :-2]
    dy = planes[:, 2:] - planes[:, :-2]
    gx = dx[:, :-2] + 2 * dx[:, 1:-1] + dx[:, 2:]
    gy = dy[:, :, :-2] + 2 * dy[:, :, 1:-1] + dy[:, :, 2:]
    channel = (np.abs(gx) + np.abs(gy)).argmax(axis=0)
    return channel.choose(gx), channel.choose(gy)
