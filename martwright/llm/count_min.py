"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) stored as a DataFrame.

A broadcast sketch has a fixed size and saturates as the corpus grows. This sketch can be sized to
the corpus because no node holds all of it: each partition emits only its non-zero cells, Spark
sums them, and each partition gets back those of its cells that reach the threshold.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import mix64


@dataclass(frozen=True)
class CountMinConfig:
    """Sketch dimensions: ``depth`` rows of ``width`` cells. These must match to merge sketches."""

    width: int
    depth: int = 2

    def sketch(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count a partition's keys and return the non-zero cells with their counts."""
        return np.unique(self._cells(keys), return_counts=True)

    @staticmethod
    def cells_reaching(cells_df: DataFrame, min_count: int) -> DataFrame:
        """Sum ``count`` per ``cell`` and keep the rows whose cell total is at least ``min_count``.

        Hot keys do not cause skew, since each cell has at most one row per partition.
        """
        merged_df = cells_df.withColumn(
            "count", F.sum("count").over(Window.partitionBy("cell"))
        )
        return merged_df.filter(F.col("count") >= min_count).drop("count")

    def may_reach(self, keys: np.ndarray, frequent_cells: np.ndarray) -> np.ndarray:
        """Return a mask of keys whose cells all reach the threshold, with no false negatives."""
        return np.isin(self._cells(keys), frequent_cells).all(axis=0)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        columns = [
            mix64(keys, row) % np.uint64(self.width) for row in range(self.depth)
        ]
        return (
            np.array(columns).astype(np.int64)
            + self.width * np.arange(self.depth)[:, None]
        )
