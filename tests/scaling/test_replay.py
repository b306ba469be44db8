from pyspark.sql import functions as F

from tallyhouse.streaming.replay import NUM_REPLAY_BATCHES, Replay
from tests.test_data_moved import ROWS


def test_replay_batches_are_compressed(spark, tmp_path):
    df = spark.range(ROWS).withColumn("text", F.sha2(F.col("id").cast("string"), 512))
    replay = Replay(df, F.col("id"), str(landing_dir := tmp_path / "landing"))
    for batch_index in range(NUM_REPLAY_BATCHES):
        replay.deliver(batch_index)
    assert spark.read.parquet(str(landing_dir)).count() == ROWS
    assert (
        sum(file.stat().st_size for file in landing_dir.glob("*.parquet")) < 90 * ROWS
    )
