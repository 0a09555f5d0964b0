"""Exact rank bands, such as quintiles, without a single-partition sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.ordered import RunningSum, compute_window_measures

_VALUES_PER_SLICE = 65_536


def with_rank_bands(rows: DataFrame, num_bands: int, **measures: Column) -> DataFrame:
    """Add a column for each integer measure with the row's band, from 1 to ``num_bands``.

    The band is ``1 + floor(num_bands * p)``, where ``p`` is the fraction of rows with a smaller
    value, so ties share a band. Individual rows are never ranked: each band's lower bound comes from
    a histogram, and only those bounds are collected. ``rows`` is read several times.
    """
    row_count = rows.count()
    values = F.array(*[measure.cast("bigint") for measure in measures.values()])
    histogram = (
        rows.select(F.posexplode(values).alias("measure", "value"))
        .groupBy("measure", "value")
        .agg(F.count("*").alias("rows"))
    )
    cumulative_counts = compute_window_measures(
        histogram,
        key="measure",
        order=["value"],
        slice_by=F.floor(F.col("value") / _VALUES_PER_SLICE),
        measures={"rows_so_far": RunningSum("rows")},
    )
    band = F.expr(f"1 + {num_bands} * (rows_so_far - rows) DIV {max(row_count, 1)}")
    lower_bounds = cumulative_counts.groupBy("measure", band.alias("band")).agg(
        F.min("value").alias("start")
    )
    lower_bounds = sorted(lower_bounds.collect())

    def assign_band(measure_index: int, value: Column) -> Column:
        band_expr = F.lit(None)
        for row in lower_bounds:
            if row.measure == measure_index:
                band_expr = F.when(value >= row.start, row.band).otherwise(band_expr)
        return band_expr.cast("bigint")

    return rows.withColumns(
        {
            name: assign_band(index, value)
            for index, (name, value) in enumerate(measures.items())
        }
    )
