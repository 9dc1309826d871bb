"""Tests for column expressions and the helpers that process a single image, clip or text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from artloom.functions.text import fill_template, matches_any
from artloom.media.clips import ClipReader, encode_clip
from artloom.media.edges import detect_edges
from artloom.retrieval.documents import split_text
from tests import brute_force
from tests.compare import assert_rows

SHAPES = st.tuples(st.integers(1, 9), st.integers(1, 9), st.sampled_from([1, 3]))
IMAGES = arrays(
    np.uint8,
    SHAPES,
    elements=st.sampled_from([0, 20, 30, 40, 60, 255]),
    fill=st.nothing(),
)
thorough_settings = settings(max_examples=200, deadline=None, database=None)


@pytest.mark.parametrize(
    ("patterns", "literal", "expected"),
    [
        (["ROE", "ё"], False, ["Roe, Ann", "Ёж (a.k.a. \\E)"]),
        (["Roe, Anna"], False, []),
        (["[rp]oe"], True, []),
        (["(a.k.a. \\E)"], True, ["Ёж (a.k.a. \\E)"]),
        ([], False, ["Roe, Ann", "Poe, Anna", "Ёж (a.k.a. \\E)", None]),
    ],
)
def test_name_patterns(table, patterns, literal, expected):
    names = table(
        "name string", [("Roe, Ann",), ("Poe, Anna",), ("Ёж (a.k.a. \\E)",), (None,)]
    )
    assert_rows(
        names.filter(matches_any("name", patterns, literal)),
        [(name,) for name in expected],
    )


def test_template_values_are_inserted_literally(table):
    df = table("a string, b string", [("{b}", "%s")])
    assert_rows(df.select(fill_template("{{x}} {a} and {b}")), [("{x} {b} and %s",)])


def test_chunks_overlap_on_word_boundaries():
    assert split_text("aa bb cc dd", size=6, overlap=3) == ["aa bb", "bb cc", "cc dd"]


@settings(thorough_settings, max_examples=1000)
@given(st.text("ab \n😊", max_size=120), st.integers(2, 15), st.integers(0, 14))
def test_chunking_matches_brute_force_reference(text, size, overlap):
    chunks = split_text(text, size, overlap % size)
    assert chunks == brute_force.chunks(text, size, overlap % size)
    assert all(0 < len(chunk) <= size for chunk in chunks)
    assert "".join("".join(split_text(text, size, 0)).split()) == "".join(text.split())


@thorough_settings
@given(IMAGES)
def test_edge_map_matches_brute_force_canny(image):
    assert np.array_equal(detect_edges(image), brute_force.canny(image))


@thorough_settings
@given(st.lists(IMAGES, max_size=3))
def test_clip_encoding_round_trips(frames):
    clip = ClipReader(encode_clip(iter(frames), 15))
    assert clip.fps == 15
    assert [frame.tolist() for frame in clip] == [frame.tolist() for frame in frames]
