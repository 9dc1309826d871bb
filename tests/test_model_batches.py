"""Tests that inference through ``batch`` matches per-row inference and isolates errors to the failing row."""

from collections.abc import Callable
from dataclasses import dataclass
from artloom.operators.tasks import try_call_in_batches
from artloom.sources.tables import read_table
from artloom.video.clips import lossless_encoder
from artloom.video.sampling import extract_frames
from artloom.video.styling import Stylist, pair_prompts, restyle_clips, stylize_frames


@dataclass(frozen=True)
class BatchSizeReporter:
    """Stub model that passes the batch size to ``answer`` as its first argument."""

    answer: Callable

    def __call__(self, *args):
        return self.answer(1, *args)

    def batch(self, *columns):
        return [self.answer(len(columns[0]), *args) for args in zip(*columns)]


def test_errors_stay_aligned_with_input_rows():
    inputs = [
        ((1,), None),
        (None, "unreadable"),
        ((2,), None),
        ((0,), None),
        ((4,), None),
    ]
    outcomes = list(
        try_call_in_batches(
            BatchSizeReporter(lambda batch_size, x: (batch_size, 4 // x)),
            inputs,
            list,
            rows=3,
        )
    )
    assert [result for result, _ in outcomes] == [[2, 4], None, [2, 2], None, [1, 1]]
    assert outcomes[1][1] == "unreadable" and "zero" in outcomes[3][1]


def test_style_model_receives_frames_in_batches(spark, folders):
    def load_batched_model():
        def record_and_stylize(batch_size, *args):
            batching_counter.add(batch_size - 1)
            return stylize(*args)

        return BatchSizeReporter(record_and_stylize)

    def stylize(control, positive, negative, seed, settings):
        return control // 2 + len(positive) + seed % 50

    frames = extract_frames(read_table(spark, folders["odd"], "videos"))
    prompt_pairs = pair_prompts(["oil", "pastel"], ["blur", "noise"])
    batching_counter = spark.sparkContext.accumulator(0)
    for restyle in (
        stylize_frames,
        lambda *args: restyle_clips(*args, lossless_encoder, width=16),
    ):
        count_before = batching_counter.value
        unbatched, batched = (
            sorted(
                map(
                    repr,
                    restyle(
                        frames,
                        prompt_pairs,
                        Stylist(load_model, fixed_seed=False, batch_frames=3),
                    ).collect(),
                )
            )
            for load_model in (lambda: stylize, load_batched_model)
        )
        assert (
            unbatched and unbatched == batched and batching_counter.value > count_before
        )
