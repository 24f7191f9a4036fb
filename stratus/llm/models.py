"""Train a small numpy model on all partitions at once and average the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.shingles import in_slices


def train_by_partition(rows: DataFrame, start: np.ndarray, fit: Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]) -> np.ndarray:
    """Let `fit` train a copy of the parameters `start` on each partition; return their mean.

    `fit` changes the float32 vector in place and returns how much it has learned from, which
    is the copy's weight in the mean. Every row takes part. The mean is taken by parameter in
    a shuffle, so the driver receives one vector, however many partitions there are.
    """
    context = rows.sparkSession.sparkContext
    shared = context.broadcast(start.astype(np.float32))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value.copy()
        weight = fit(model, in_slices(batches))
        if weight:
            yield pa.RecordBatch.from_pydict(weighted(model, weight))

    return mean_model(rows.mapInArrow(train, "weight double, model array<float>"), start)


def weighted(model: np.ndarray, weight: int) -> dict[str, pa.Array]:
    """A trained copy as the row that `mean_model` takes; changes `model`."""
    model *= np.float32(weight)
    return {"weight": pa.array([float(weight)]), "model": pa.array([model], pa.list_(pa.float32()))}


def mean_model(copies: DataFrame, start: np.ndarray) -> np.ndarray:
    """The weighted mean of all copies, or `start` if there are none."""
    values = copies.select("weight", F.posexplode("model").alias("at", "value"))
    mean = values.groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas()
    result = start.astype(np.float32)
    result[mean["at"].to_numpy()] = mean["value"].to_numpy()
    return result


def with_scores(rows: DataFrame, columns: str, score: Callable[[pa.Array], dict[str, pa.Array]], text_col: str = "text") -> DataFrame:
    """Replace the text column by the columns that `score` makes of it, a batch at a time."""
    kept = [f for f in rows.schema.fields if f.name != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text_col):
            yield pa.RecordBatch.from_pydict({f.name: batch[f.name] for f in kept} | score(batch[text_col]))

    return rows.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), columns]))
