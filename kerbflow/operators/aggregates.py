"""Aggregations that combine rows map-side, before the shuffle, to keep hot keys cheap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import as_column, tumbling_window
from kerbflow.operators.timeline import Timeline, running_sum
from kerbflow.session import materialize


def category_indicators(
    column: Column | str, categories: Sequence[str]
) -> dict[str, Column]:
    """Return one 0/1 indicator per category, for use with :func:`windowed_sums`. Strings must match exactly."""
    return {
        name: as_column(column).eqNullSafe(name).cast("long") for name in categories
    }


def windowed_sums(
    df: DataFrame,
    time_col: str,
    measures: Mapping[str, Column],
    window_duration: str = "1 hour",
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum each measure per tumbling window (``window_start``) and group, on a batch or streaming DataFrame."""
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    totals = df.groupBy(tumbling_window(time_col, window_duration), *by).agg(*sums)
    return totals.select(F.col("window.start").alias("window_start"), *by, *measures)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key. Nulls rank lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their 1-based rank in ``rank_col``.

    For ``n`` up to 1000, Spark applies the limit in every task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def exact_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``count``, ``mean``, ``max`` and exact percentiles of an integer column for each group.

    Percentile p is the smallest value with at least p% of the group at or below it. It is computed
    from a cumulative histogram, because Spark's built-in exact percentile holds a whole group in one task.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("_rows").alias("count"))
    totals = totals.select(F.struct(*keys).alias("_group"), "count")
    cumulative = (
        Timeline.of(histogram, keys, [value_col])
        .add(_reached=running_sum("_rows"))
        .rows
    )
    with_totals = cumulative.join(totals, F.struct(*keys) == F.col("_group"))
    weighted_value = F.col(value_col).cast("decimal(19,0)") * F.col("_rows")
    percentile_exprs = [
        F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("count") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return with_totals.groupBy(*keys, "count").agg(
        (F.sum(weighted_value).cast("double") / F.col("count")).alias("mean"),
        F.max(value_col).alias("max"),
        *percentile_exprs,
    )
