"""A blocked Bloom filter stored as a table, so it never has to fit on one machine.

Each value sets five bits in one 64-bit word, so building is an aggregation and probing is an equi-join on
the word index. At five values per word, the filter uses 3.2 bytes per value and has a false positive
rate below 1%.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.storage.table_store import TableStore

_BITS_PER_VALUE = 5
_VALUES_PER_WORD = 5
_MIN_WORDS = 1 << 14


class BloomTable:
    """A Bloom filter persisted as a table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root, {"words": "word bigint, bits bigint"})

    def build(self, df: DataFrame, column: str) -> None:
        """Build and store a filter from the values of ``column``, replacing any existing filter."""
        num_words = _MIN_WORDS + df.count() // _VALUES_PER_WORD
        words = df.groupBy(_word(column, num_words).alias("word")).agg(
            F.bit_or(_bits(column)).alias("bits")
        )
        transaction = self._store.begin()
        transaction.replace("words", words)
        transaction.commit(size=num_words)

    def screen(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false when the value is definitely not in the filter."""
        commit = self._store.head()
        words = self._store.read("words", commit).toDF("_word", "_bits")
        all_bits_set = F.zeroifnull("_bits").bitwiseAND(_bits(column)) == _bits(column)
        joined = df.join(
            words, _word(column, commit.state["size"]) == F.col("_word"), "left"
        )
        return joined.withColumn(output_col, all_bits_set).drop("_word", "_bits")


def _word(column: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_words))


def _bits(column: str) -> Column:
    """Return the value's bitmask, taking each bit position from six bits of a second, independent hash."""
    hash_value = F.xxhash64(column, F.lit(1))
    mask = F.lit(0).cast("bigint")
    for index in range(_BITS_PER_VALUE):
        position = F.shiftright(hash_value, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    return mask
