"""K-means clustering over an array column."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 7

_MIN_BLOCKS = 4
_ROWS_PER_BLOCK = 250_000


def get_block_count(row_count: int) -> int:
    """Return the number of training partitions.

    Random initialisation depends on this number, so it is derived from the data size rather than the cluster size.
    """
    return _MIN_BLOCKS + row_count // _ROWS_PER_BLOCK


def assign_clusters(
    df: DataFrame, key_col: str, features_col: str, k: int, output_col: str
) -> DataFrame:
    """Replace ``features_col`` with ``output_col``, a cluster id from 0 to ``k - 1``.

    Fewer clusters are used if there are fewer than ``k`` distinct points. Rows are repartitioned and sorted by
    the unique ``key_col`` before fitting, so the result does not depend on the input partitioning or order.
    """
    if not (row_count := df.count()):
        return df.withColumn(output_col, F.lit(0)).drop(features_col)
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        featuresCol=features_col,
        predictionCol=output_col,
        k=k,
        tol=0.01,
        seed=SEED,
        solver="row",
    )
    vectors = df.withColumn(features_col, array_to_vector(F.col(features_col)))
    model = kmeans.fit(
        vectors.repartition(get_block_count(row_count), key_col).sortWithinPartitions(
            key_col
        )
    )
    return model.transform(vectors).drop(features_col)
