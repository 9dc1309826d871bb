import random

import numpy as np
import pyarrow as pa
import pytest

from artloom.llm.recurrent import backward, forward, init_weights
from artloom.llm.texts import ALPHANUMERIC, Words
from artloom.llm.toxicity import score_toxicity, train_toxicity_model
from artloom.llm.window_classifier import WindowClassifier
from tests.compare import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words that stand for insults.
INSULTS = ["grobblewart", "snarfle", "blighthog", "dunderpuff"]


def insulting(seed: int, words: int) -> str:
    draw = random.Random(seed)
    text = prose(seed, words).split()
    for insult in draw.choices(INSULTS, k=2):
        text.insert(draw.randrange(len(text)), insult)
    return " ".join(text)


def make_prose_with_words(seed: int, words: int, extra: list[str]) -> str:
    """Prose with the ``extra`` words at even distances."""
    text = prose(seed, words).split()
    for number, word in enumerate(extra):
        text[(seed + number * words // len(extra)) % words] = word
    return " ".join(text)


def fit_classifier(clean: list[str], toxic: list[str]) -> WindowClassifier:
    return WindowClassifier.fit(
        pa.array(clean + toxic), np.arange(len(clean + toxic)) >= len(clean)
    )


def test_gradients_equal_finite_differences_and_padding_changes_nothing():
    generator = np.random.default_rng(0)
    weights = {
        name: generator.normal(0, 0.5, old.shape)
        for name, old in init_weights(3, 2, generator).items()
    }
    inputs = generator.standard_normal((5, 3, 4))
    present = np.arange(5)[:, None] < np.array([5, 3, 1, 0])
    run = forward(weights, inputs, present, remember=True)
    emphasis = generator.standard_normal(4)
    gradients, d_inputs = backward(weights, run, emphasis)
    for values, claimed in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for place in np.ndindex(values.shape):
            values[place] += 1e-7
            slope = (
                (forward(weights, inputs, present).logits - run.logits)
                @ emphasis
                / 1e-7
            )
            values[place] -= 1e-7
            assert claimed[place] == pytest.approx(slope, abs=1e-5)
    assert forward(weights, inputs[:3], present[:3]).logits[1] == pytest.approx(
        run.logits[1]
    )


def test_unseen_texts_are_judged_by_their_worst_window(table):
    training = [
        (doc_id, (prose if doc_id % 4 else insulting)(doc_id, 40 + doc_id))
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(250)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (1000, 1),
    ]
    examples = with_conflicting_columns(
        table(DOCS_SCHEMA, training + training[:5] + EDGE_CASE_DOCS), "toxic", "draw"
    )
    model = train_toxicity_model(examples, table(LABELS_SCHEMA, labels))

    clean = [
        *((doc_id, prose(doc_id, 200)) for doc_id in range(300, 350)),
        *EDGE_CASE_DOCS,
    ]
    toxic = [(doc_id, insulting(doc_id, 200)) for doc_id in range(400, 450)]
    toxic += [
        toxic[0],
        (None, "You GROBBLEWARTS!"),
        (500, f"{prose(1, 60_000)} snarfle blighthog"),
    ]
    given = with_conflicting_columns(table(DOCS_SCHEMA, clean + toxic), "score")
    scores = score_toxicity(given, model, keep=["doc_id", "score"])
    assert_rows(
        scores.select("doc_id", "predicted"),
        [(doc[0], 0) for doc in clean] + [(doc[0], 1) for doc in toxic],
    )
    assert scores.filter(
        "NOT score BETWEEN 0 AND 1 OR doc_id = 500 AND worst_window < 59950"
    ).isEmpty()


def test_a_word_that_is_harmless_once_is_toxic_when_it_recurs():
    def texts(seeds: range, times: int) -> list[str]:
        return [make_prose_with_words(seed, 300, ["snarfle"] * times) for seed in seeds]

    model = fit_classifier(
        texts(range(200), 0) + texts(range(200, 210), 1), texts(range(300, 360), 4)
    )
    assert (model.score(pa.array(texts(range(400, 420), 1)))[0] < 0.5).all()
    assert (model.score(pa.array(texts(range(420, 440), 4)))[0] >= 0.5).all()
    assert (
        model.score(pa.array([make_prose_with_words(500, 60_000, ["snarfle"] * 40)]))[0]
        >= 0.5
    )


def test_three_texts_teach_a_stem_that_they_hold_in_many_forms():
    def inflected(seed: int) -> str:
        return make_prose_with_words(
            seed, 200, [f"grobble{ending}" for ending in prose(seed, 5).split()]
        )

    clean = [prose(seed, 200) for seed in range(60)] + [
        make_prose_with_words(seed, 200, ["grobble"]) for seed in (60, 61)
    ]
    model = fit_classifier(clean, [inflected(seed) for seed in range(100, 103)])
    assert (
        model.score(pa.array([inflected(seed) for seed in range(200, 220)]))[0] >= 0.5
    ).all()
    assert (
        model.score(pa.array([prose(seed, 200) for seed in range(300, 320)]))[0] < 0.5
    ).all()


@pytest.mark.parametrize("seed", range(3))
def test_words_that_meet_insults_by_chance_do_not_condemn_a_long_text(seed):
    texts = [prose(number, 150) for number in range(120)] + [
        insulting(number, 100) for number in range(300, 350)
    ]
    model = WindowClassifier.fit(pa.array(texts), np.arange(len(texts)) >= 120, seed)
    assert model.score(pa.array([prose(903, 30_000)]))[0] < 0.05


def test_scores_equal_a_plain_network_over_every_window():
    def vector(word: str) -> np.ndarray:
        spaced = f" {word} ".encode()
        grams = [
            int.from_bytes(spaced[at : at + 5], "little")
            for at in range(len(spaced) - 4)
        ]
        keys = Words.of(pa.array([word]), ALPHANUMERIC).hashes().tolist(), grams
        found = [
            [t.keys.get_loc(key) for key in own if key in t.keys]
            for t, own in zip(model.tables, keys)
        ]
        return np.concatenate(
            [
                table.vectors[:, columns].sum(axis=1)
                for table, columns in zip(model.tables, found)
            ]
        )

    def states(words: list[str], way: int) -> list[np.ndarray]:
        history = [np.zeros(weights["recurrent"].shape[2])]
        for word in words:
            driven = np.split(
                weights["input"][way] @ vector(word) + weights["bias"][way, :, 0], 3
            )
            recalled = np.split(weights["recurrent"][way] @ history[-1], 3)
            reset, update = (
                1 / (1 + np.exp(-driven[gate] - recalled[gate])) for gate in (0, 1)
            )
            history.append(
                (1 - update) * history[-1]
                + update * np.tanh(driven[2] + reset * recalled[2])
            )
        return history[1:]

    def logit(words: list[str]) -> float:
        both = np.hstack([states(words, 0), states(words[::-1], 1)[::-1]])
        return (
            np.average(
                both @ weights["output"], weights=np.exp(both @ weights["attention"])
            )
            + weights["offset"][0]
        )

    def scored(words: list[str]) -> float:
        logits = {
            start: logit(words[start : start + 32])
            for start in range(0, max(len(words) - 8, 1), 24)
        }
        worst = max(logits, key=logits.get)
        suspect = sum(
            max(np.tanh(value / 2), 0)
            for start, value in logits.items()
            if abs(start - worst) >= 32
        )
        support = [1, np.log1p(suspect), np.log1p(20 * suspect / len(logits))]
        return 1 / (1 + np.exp(-logits[worst] - model.pooling @ support))

    model = fit_classifier(
        [prose(seed, 60) for seed in range(60)],
        [insulting(seed, 60) for seed in range(100, 130)],
    )
    weights = model.weights
    texts = [
        make(200 + n, n)
        for make in (prose, insulting)
        for n in (1, 32, 33, 56, 57, 300)
    ]
    assert model.score(pa.array(texts))[0] == pytest.approx(
        [scored(text.split()) for text in texts], abs=1e-4
    )
    tied = " ".join(["ka"] * 48 + (["ka"] * 16 + ["grobblewart"] + ["ka"] * 31) * 3)
    assert model.score(pa.array([tied]))[1] == 48


def test_empty_tables(table):
    model = train_toxicity_model(table(DOCS_SCHEMA, []), table(LABELS_SCHEMA, []))
    assert (
        score_toxicity(table(DOCS_SCHEMA, [(1, "snarfle")]), model).first().predicted
        == 0
    )
    assert score_toxicity(table(DOCS_SCHEMA, []), model).isEmpty()
