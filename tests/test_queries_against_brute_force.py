"""Tests for queries with no SQL equivalent, using brute-force results, error bounds or holdout accuracy."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from artloom.catalog import queries as catalog
from artloom.catalog.sql import EXACT_CATALOG_COUNTS
from artloom.faces import queries as faces
from artloom.faces.sql import FLATTEN_FACES
from artloom.paintings import queries as paintings
from artloom.paintings.sql import TOP_AUTHORS
from artloom.plans import queries as jobs
from artloom.retrieval import queries as retrieval
from artloom.retrieval.sql import RETRIEVE_NEAREST
from artloom.video import queries as video
from tests import brute_force
from tests.compare import (
    assert_rows,
    get_data_folder,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)
from tests.odd_tables import make_timestamp


def count_boxes(folder: str) -> dict[int, np.ndarray]:
    boxes = {
        (row["image_id"], row["box_idx"], row["class_name"])
        for row in read_table_rows(folder, "detections")
    }
    classes = sorted({class_name for _, _, class_name in boxes})
    counts = defaultdict(lambda: np.zeros(len(classes)))
    for image_id, _, class_name in boxes:
        counts[image_id][classes.index(class_name)] += 1
    return counts


def test_chunk_articles(spark, folder):
    expected = [
        (article["doc_id"], *chunk)
        for article in read_table_rows(folder, "articles")
        for chunk in enumerate(brute_force.chunks(article["text"]))
    ]
    assert_rows(retrieval.chunk_articles(spark, folder), expected)


def test_build_knowledge_base(spark, folder):
    unique_chunks = brute_force.deduplicate_chunks(read_table_rows(folder, "articles"))
    expected = [
        (f"{doc}:{index}", doc, index, text, brute_force.embedding(text))
        for text, (doc, index) in unique_chunks.items()
    ]
    assert_rows(jobs.build_knowledge_base(spark, folder), expected)


def test_extend_knowledge_base(spark, folder):
    expected = {}
    for load_no in (1, 2):
        batch = [
            row
            for row in read_table_rows(folder, "articles")
            if (row["added_at"] < make_timestamp(59)) == (load_no == 1)
        ]
        for text, (doc, index) in brute_force.deduplicate_chunks(batch).items():
            expected.setdefault(
                text, (f"{doc}:{index}", load_no, text, brute_force.embedding(text))
            )
    assert_rows(jobs.extend_knowledge_base(spark, folder), expected.values())


def test_answer_questions(spark, folder):
    knowledge_base = brute_force.Library(read_table_rows(folder, "articles"))
    expected = [
        (conv_id, turn, question, *knowledge_base.answer(history, question))
        for conv_id, turn, question, history in collect_sorted_rows(
            retrieval.chat_history(spark, folder)
        )
    ]
    assert_rows(jobs.answer_questions(spark, folder), expected)


def test_approx_nearest_meets_minimum_recall(spark, folder):
    exact = run_sql(folder, RETRIEVE_NEAREST).to_pylist()
    kth_distances = {
        row["query_id"]: row["distance"]
        for row in sorted(exact, key=lambda row: row["rank"])
    }
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table_rows(folder, "embeddings")
    }
    actual = collect_sorted_rows(retrieval.approx_nearest(spark, folder))

    assert [row[:2] for row in actual] == sorted(
        (row["query_id"], row["rank"]) for row in exact
    )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert len(
        {(query, vec_id) for query, _, vec_id, _ in actual if query != vec_id}
    ) == len(actual)
    for query, _, vec_id, distance in actual:
        assert distance == pytest.approx(
            np.square(np.subtract(vectors[query], vectors[vec_id])).sum()
        )
    assert sum(
        distance <= kth_distances[query] + 1e-9 for query, _, _, distance in actual
    ) >= 0.8 * len(actual)


def test_approx_catalog_counts_are_within_five_percent(spark, folder):
    exact = sorted(
        tuple(row.values()) for row in run_sql(folder, EXACT_CATALOG_COUNTS).to_pylist()
    )
    for estimate, expected in zip(
        collect_sorted_rows(catalog.approx_catalog_counts(spark, folder)),
        exact,
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_confidence_quantiles_are_within_one_percent_rank_error(spark, folder):
    values = defaultdict(list)
    for face in run_sql(
        folder, f"FROM ({FLATTEN_FACES}) WHERE emotion_confidence IS NOT NULL"
    ).to_pylist():
        values[face["emotion"]].append(face["emotion_confidence"])
    actual = collect_sorted_rows(faces.approx_confidence_quantiles(spark, folder))

    assert [row[:3] for row in actual] == [
        (e, p, len(values[e])) for e in sorted(values) for p in (5, 25, 50, 75, 95)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for emotion, percentile, count, confidence in actual:
        ranks = np.flatnonzero(np.sort(values[emotion]) == confidence) + 1
        assert np.abs(ranks - count * percentile / 100).min() <= 0.01 * count + 1


def test_cluster_compositions_converges(spark, folder):
    painting_ids = {row["image_id"] for row in read_table_rows(folder, "paintings")}
    counts = {
        image_id: vector
        for image_id, vector in sorted(count_boxes(folder).items())
        if image_id in painting_ids
    }
    actual = collect_sorted_rows(paintings.cluster_compositions(spark, folder))
    assert [row[:2] for row in actual] == [
        (image_id, vector.sum()) for image_id, vector in counts.items()
    ]
    if not actual:
        return

    proportions = np.array([vector / vector.sum() for vector in counts.values()])
    clusters = np.array([row[2] for row in actual])
    assert set(clusters) == set(range(8))
    assert len(set(zip(map(tuple, proportions), clusters))) == len(
        set(map(tuple, proportions))
    )
    centroids = np.array(
        [proportions[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.square(proportions[:, None] - centroids).sum(axis=2)
    assigned_distances = distances[np.arange(len(actual)), clusters]
    assert [row[3] for row in actual] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95


def evaluate_holdout(spark, folder: str) -> tuple[int, int, int]:
    """Validate holdout predictions and return (total, model correct, nearest-centroid baseline correct) counts."""
    top_authors = run_sql(folder, TOP_AUTHORS)["author"].to_pylist()
    counts = count_boxes(folder)
    holdout, training = [], defaultdict(list)
    for painting in read_table_rows(folder, "paintings"):
        if (
            painting["eng_author"] in top_authors
            and brute_force.md5(painting["filename"])[0] in "0123"
        ):
            holdout.append((painting["image_id"], painting["eng_author"]))
        elif painting["eng_author"] in top_authors:
            training[painting["eng_author"]].append(counts[painting["image_id"]])
    actual = collect_sorted_rows(jobs.attribute_authors(spark, folder))

    assert [row[:2] for row in actual] == sorted(holdout)
    assert all(
        predicted in top_authors and 0 <= probability <= 1
        for _, _, predicted, probability in actual
    )
    assert len({(*counts[row[0]], row[2]) for row in actual}) == len(
        {tuple(counts[row[0]]) for row in actual}
    )
    centroids = {
        author: np.mean(vectors, axis=0) for author, vectors in training.items()
    }
    baseline_correct = sum(
        min(centroids, key=lambda name: np.square(centroids[name] - counts[n]).sum())
        == author
        for n, author in holdout
    )
    return len(actual), sum(row[1] == row[2] for row in actual), baseline_correct


def test_attribute_authors_covers_holdout_set(spark, folder):
    evaluate_holdout(spark, folder)


def test_attribute_authors_is_as_accurate_as_nearest_centroid_baseline(spark):
    total, correct, baseline_correct = evaluate_holdout(spark, get_data_folder("sf0.1"))
    assert total >= 500
    assert correct >= baseline_correct - 0.02 * total


def test_prepare_training_set(spark, folder):
    selection_sql = """
        SELECT uuid, min(preferreddisplayname) AS artist, content
        FROM published_images JOIN image_files ON path = uuid || '.jpg'
        JOIN art_objects ON objectid = depictstmsobjectid
        JOIN objects_constituents USING (objectid) JOIN constituents USING (constituentid)
        WHERE classification = 'Painting' AND roletype = 'artist'
          AND preferreddisplayname IN ('Quelvor, Anzeth', 'Zostrané, Ilvok')
        GROUP BY ALL"""
    expected = []
    for image in run_sql(folder, selection_sql).to_pylist():
        pixels = brute_force.decode_image(image["content"])
        stats = ["unreadable"] + [None] * 6
        if pixels is not None:
            scaled = brute_force.resize_bilinear(pixels, 512, 512) / 255
            stats = [
                "ok",
                pixels.shape[1],
                pixels.shape[0],
                *scaled.mean(axis=(0, 1)),
                scaled[:256, :256].mean(),
            ]
        expected.append((image["uuid"], image["artist"], *stats))
    assert_rows(jobs.prepare_training_set(spark, folder), expected)


def test_prepare_frames(spark, folder):
    expected = [
        (
            clip["video_id"],
            index,
            512,
            *frame.shape[::2],
            frame.mean(),
            frame.std(),
            frame[: len(frame) // 2, :256, 0].mean(),
        )
        for clip in read_table_rows(folder, "videos")
        for index, frame in brute_force.prepare_frames(clip)
    ]
    assert_rows(video.prepare_frames(spark, folder), expected)


def test_frame_edge_maps(spark, folder):
    expected = [
        (
            clip["video_id"],
            index,
            np.count_nonzero(edges),
            brute_force.md5(edges.tobytes()),
        )
        for clip in read_table_rows(folder, "videos")
        for index, frame in brute_force.sample_frames(clip)
        for edges in [brute_force.canny(frame)]
    ]
    assert_rows(video.frame_edge_maps(spark, folder), expected)


def test_stylize_frames(spark, folder):
    expected = [
        (
            clip["video_id"],
            pos,
            index,
            seed,
            brute_force.md5(
                bytes((value + seed + len(prompt)) % 256 for value in pixels)
            ),
        )
        for clip in read_table_rows(folder, "videos")
        for seed, (index, frame) in enumerate(brute_force.sample_frames(clip), start=42)
        for pixels in [frame.tobytes()]
        for pos, prompt in enumerate(["atmosphere", "noir"])
    ]
    assert_rows(video.stylize_frames(spark, folder), expected)


def test_restyle_videos(spark, folder):
    expected = []
    for clip in read_table_rows(folder, "videos"):
        frames = [frame for _, frame in brute_force.prepare_frames(clip, limit=120)]
        for pos, prompt in enumerate(["atmosphere", "noir"]):
            stats = ("error", 0, None, None, None, None)
            if frames:
                mean = np.mean(
                    [
                        ((frame.astype(int) + 42 + len(prompt)) % 256).mean()
                        for frame in frames
                    ]
                )
                stats = ("ok", len(frames), len(frames) / 15, 512, len(frames[0]), mean)
            expected.append((clip["video_id"], pos, *stats))
    clips_df = jobs.restyle_videos(spark, folder)
    assert_rows(clips_df.drop("name"), expected)

    name_rows = collect_sorted_rows(clips_df, "pos", "status", "name")
    assert (
        max(Counter(name for _, _, name in name_rows if name).values(), default=1) == 1
    )
    for pos, status, name in name_rows:
        assert (name is None) == (status == "error")
        assert name is None or (
            name.startswith(["atmosphere_blured_", "noir_distorted_"][pos])
            and name.endswith(".mp4")
        )


def test_decode_frames(spark, folder):
    expected = [
        (
            file["video_id"],
            index,
            position,
            frame.shape[1],
            frame.shape[0],
            brute_force.md5(frame.tobytes()),
        )
        for file in read_table_rows(folder, "video_files")
        for position, (index, frame) in enumerate(
            brute_force.decode_frames(file["content"])
        )
    ]
    assert_rows(video.decode_frames(spark, folder), expected)


def test_restyle_video_files(spark, folder):
    expected = []
    for file in read_table_rows(folder, "video_files"):
        frames = [
            np.rint(brute_force.resize_bilinear(frame, height, 256))
            for _, frame in brute_force.decode_frames(file["content"])
            if (height := int(frame.shape[0] * (260 / frame.shape[1])) // 8 * 8)
        ]
        for pos, (prefix, brightness_offset) in enumerate(
            [("warm_hazy", 18), ("ink_bent", 35)]
        ):
            stats = ("error", 0, None, None, None, None, None)
            if frames:
                mean = np.mean(
                    [
                        np.minimum(255 - frame + brightness_offset, 255).mean()
                        for frame in frames
                    ]
                )
                name = f"{prefix}_{file['video_id']}-{pos}.mp4"
                stats = (
                    "ok",
                    len(frames),
                    len(frames) / 15,
                    256,
                    len(frames[0]),
                    mean,
                    name,
                )
            expected.append((file["video_id"], pos, *stats))
    assert_rows(jobs.restyle_video_files(spark, folder), expected)


def test_index_knowledge_base_meets_minimum_recall(spark, folder):
    texts = list(brute_force.deduplicate_chunks(read_table_rows(folder, "articles")))
    vectors = np.array([brute_force.embedding(text) for text in texts])
    questions = {
        (row["conv_id"], row["turn"]): row["text"]
        for row in read_table_rows(folder, "chat_messages")
    }
    questions = {
        key: text
        for key, text in questions.items()
        if text is not None and not re.match(r"/start(\Z|[\s@])", text)
    }
    actual, true_positives = defaultdict(list), 0
    for conv_id, turn, rank, _, text, distance in collect_sorted_rows(
        jobs.index_knowledge_base(spark, folder)
    ):
        actual[conv_id, turn].append((rank, text, distance))

    assert set(actual) == set(questions)
    assert len({(questions[key], *hits) for key, hits in actual.items()}) == len(
        set(questions.values())
    )
    for key, hits in actual.items():
        exact_distances = dict(
            zip(
                texts,
                np.square(vectors - brute_force.embedding(questions[key])).sum(axis=1),
            )
        )
        ranks, passages, distances = zip(*hits)
        assert ranks == (1, 2, 3, 4, 5) and len(set(passages)) == 5
        assert (
            list(distances)
            == [exact_distances[text] for text in passages]
            == sorted(distances)
        )
        true_positives += sum(
            distance <= sorted(exact_distances.values())[4] for distance in distances
        )
    assert true_positives >= 0.9 * 5 * len(questions)


def test_lookup_passages_distances_are_within_error_bound(spark, folder):
    chunks = brute_force.deduplicate_chunks(read_table_rows(folder, "articles"))
    vectors = np.array([brute_force.embedding(text) for text in chunks]).reshape(-1, 26)
    actual = defaultdict(list)
    for lookup_no, question, *hit in collect_sorted_rows(
        jobs.lookup_passages(spark, folder)
    ):
        actual[lookup_no, question].append(hit)
    assert list(actual) == list(
        enumerate(jobs.SAMPLE_QUESTIONS if chunks else (), start=1)
    )
    for (_, question), hits in actual.items():
        exact_distances = dict(
            zip(
                chunks, np.square(vectors - brute_force.embedding(question)).sum(axis=1)
            )
        )
        ranked = sorted(
            (exact_distances[text], chunks[text], text)
            for text in {text for _, _, text, _ in hits}
        )
        assert hits == [
            [rank, "%d:%d" % key, text, dist]
            for rank, (dist, key, text) in enumerate(ranked, start=1)
        ]
        assert len(hits) == 5 and all(
            hit[-1] <= 1.25 * best
            for hit, best in zip(hits, sorted(exact_distances.values()))
        )
