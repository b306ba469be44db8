"""Replay a stored table through a stream in batches, to backfill or test the stream's output."""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.storage import files
from tallyhouse.streaming.sink import catch_up

NUM_REPLAY_BATCHES = 3


def split_into_batches(
    rows: DataFrame, order: Column, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``rows`` into ``num_batches`` similarly sized ranges of the non-null numeric column ``order``.

    Rows with the same ``order`` value stay in the same batch.
    """
    position = order.cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = rows.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    bounds = [-math.inf, *(quantiles or [math.inf] * (num_batches - 1)), math.inf]
    return [
        rows.filter((position > low) & (position <= high))
        for low, high in pairwise(bounds)
    ]


class Replay:
    """A table that is written to the landing ``folder`` in batches and read back as ``stream``."""

    def __init__(self, rows: DataFrame, order: Column, folder: str):
        if files.exists(rows.sparkSession, folder):
            raise FileExistsError(
                f"{folder} holds an earlier replay, whose rows would count twice"
            )
        self._parts = split_into_batches(rows, order)
        self._folder = folder
        files.make_folder(rows.sparkSession, folder)
        self.stream = rows.sparkSession.readStream.schema(rows.schema).parquet(folder)

    def deliver(self, batch_index: int) -> None:
        self._parts[batch_index].write.parquet(
            self._folder, mode="append", compression="zstd"
        )


def run_replay(writer: DataStreamWriter, *inputs: Replay) -> None:
    """Replay the inputs one batch at a time, restarting the stream from its checkpoint for each batch."""
    for batch_index in range(NUM_REPLAY_BATCHES):
        for replay in inputs:
            replay.deliver(batch_index)
        catch_up(writer)
