"""Exact histograms, box plot statistics and kernel density estimates.

All functions take *weighted values*: the grouping columns, a non-null ``value`` and its ``weight``, the number of
observations. For a low-cardinality column, such as whole years, ``value_counts`` reduces any amount of data to a few
rows per group in one pass. ``box_plot_stats`` and ``kernel_density`` expect that aggregation; ``histogram`` does not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from artloom.operators.summaries import with_group_stats

# Tukey's maximum whisker length and the median's 95% notch half-width (McGill, Tukey and Larsen, 1978), in IQRs.
WHISKER_IQR_FACTOR = 1.5
NOTCH_WIDTH = 1.57


def with_default_weight(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column of 1 unless ``df`` already has one."""
    return df if "weight" in df.columns else df.withColumn("weight", F.lit(1))


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return weighted values with one row per group and distinct value, dropping null values and null group keys."""
    non_null = df.dropna(subset=[*by, column]).withColumnRenamed(column, "value")
    return (
        with_default_weight(non_null)
        .groupBy(*by, "value")
        .agg(F.sum("weight").alias("weight"))
    )


def observation_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return weighted values with one row per observation, for continuous columns that aggregation would not shrink."""
    return df.dropna(subset=[*by, column]).select(
        *by, F.col(column).alias("value"), F.lit(1).alias("weight")
    )


def mean() -> Column:
    return F.expr("sum(double(value) * weight) / sum(weight)")


def median() -> Column:
    return F.expr("percentile(value, 0.5, weight)")


def histogram(
    values: DataFrame, bins: int, by: Sequence[str] = (), **group_aggs: Column
) -> DataFrame:
    """Return ``bin``, ``lower_edge``, ``upper_edge`` and ``n`` for equal-width bins over each group's range.

    Bins include their lower edge, and the last also includes its upper edge. A constant group spans its value plus
    and minus 0.5. Empty bins are kept. ``group_aggs`` are extra per-group aggregates, repeated on each bin's row.
    """
    # Referencing the weights on both sides lets Spark count the values once and reuse the result for the range.
    low, high = (f"{agg}(value) FILTER (WHERE weight > 0)" for agg in ("min", "max"))
    padding = f"if({low} = {high}, 0.5D, 0D)"
    with_range = with_group_stats(
        values,
        by,
        F.expr(f"{low} - {padding} AS low"),
        F.expr(f"{high} + {padding} AS high"),
    )

    def edge_expr(index: int | str) -> str:
        return f"low + {index} * ((high - low) / {bins})"

    tail_counts = ", ".join(
        f"sum(if(value >= {edge_expr(index)}, weight, 0))" for index in range(bins)
    )
    totals = with_range.groupBy(*by, "low", "high").agg(
        F.expr(f"array({tail_counts}, 0) AS from_edge"),
        *(agg.alias(name) for name, agg in group_aggs.items()),
    )
    return totals.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        *by,
        "bin",
        f"{edge_expr('bin')} AS lower_edge",
        f"if(bin = {bins - 1}, high, {edge_expr('(bin + 1)')}) AS upper_edge",
        "from_edge[bin] - from_edge[bin + 1] AS n",
        *group_aggs,
    )


def box_plot_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean``, linearly interpolated quartiles, whiskers, outlier count and notch for each group."""
    quartiles = F.expr("percentile(value, array(0.25, 0.5, 0.75), weight)").over(
        Window.partitionBy(*by)
    )
    margin = f"{WHISKER_IQR_FACTOR}D * (q[2] - q[0])"
    flagged = counts.withColumn("q", quartiles).selectExpr(
        "*",
        "q[0] AS q1",
        "q[1] AS median",
        "q[2] AS q3",
        f"value BETWEEN q[0] - {margin} AND q[2] + {margin} AS usual",
    )
    return flagged.groupBy(*by, "q1", "median", "q3").agg(
        F.expr("sum(weight) AS n"),
        mean().alias("mean"),
        F.expr("least(q1, min(value) FILTER (WHERE usual)) AS whisker_low"),
        F.expr("greatest(q3, max(value) FILTER (WHERE usual)) AS whisker_high"),
        F.expr("sum(if(usual, 0, weight)) AS outliers"),
        F.expr(f"median - {NOTCH_WIDTH}D * (q3 - q1) / sqrt(sum(weight)) AS notch_low"),
        F.expr(
            f"median + {NOTCH_WIDTH}D * (q3 - q1) / sqrt(sum(weight)) AS notch_high"
        ),
    )


def kernel_density(counts: DataFrame, num_points: int, by: Sequence[str]) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` at the ``position`` of each ``point`` in each group.

    Rows also include the group's ``mean`` and ``median``. Points are evenly spaced from the minimum to the maximum
    value. The bandwidth follows Scott's rule, and the density is null for a group with zero variance.
    """
    window = Window.partitionBy(*by)
    total_weight = F.sum("weight").over(window)
    with_stats = counts.withColumns(
        {
            "n": total_weight,
            "mean": F.expr("sum(double(value) * weight)").over(window) / total_weight,
            "median": median().over(window),
            "low": F.min("value").over(window),
            "high": F.max("value").over(window),
        }
    ).withColumn("squares", F.expr("sum(weight * pow(value - mean, 2))").over(window))
    kernels = with_stats.selectExpr(
        "*",
        "if(high > low, sqrt(squares / (n - 1)) * pow(n, -0.2D), NULL) AS bandwidth",
        f"explode(sequence(0, {num_points - 1})) AS point",
    ).selectExpr(
        "*", f"low + point * double(high - low) / {max(num_points - 1, 1)} AS position"
    )
    kernel_expr = "exp(-0.5D * pow((position - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    return kernels.groupBy(*by, "point", "position", "mean", "median").agg(
        F.expr(f"sum(weight * {kernel_expr}) / sum(weight) AS density")
    )
