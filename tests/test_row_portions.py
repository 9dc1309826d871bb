"""Tests that a task limits how many rows it materializes as Python objects at once."""

from artloom.operators.tasks import flat_map_rows


def test_large_batch_is_converted_in_chunks(spark):
    def track_peak_memory(content: bytes) -> list[tuple]:
        import tracemalloc

        if content.startswith(b"first"):
            tracemalloc.start()
        peak_bytes = tracemalloc.get_traced_memory()[1]
        if content.startswith(b"last"):
            tracemalloc.stop()
        return [(peak_bytes, bytes(400))]

    content_expr = "binary(rpad(CASE id WHEN 0 THEN 'first' WHEN 8999 THEN 'last' ELSE 'other' END, 400, '.')) AS content"
    input_df = spark.range(9000, numPartitions=1).selectExpr(content_expr)
    peaks_df = flat_map_rows(
        input_df, track_peak_memory, ["content"], "peak bigint, result binary", []
    )
    assert 0 < peaks_df.selectExpr("max(peak)").first()[0] < 2_000_000
