"""Near-duplicate document detection with SimHash fingerprints.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import KEY, attach, select_keyed_bytes, unique_column_name
from tallyhouse.llm.covering import group_by_hamming_distance
from tallyhouse.llm.tasks import map_values, materialize_in_small_batches
from tallyhouse.operators.lookups import skew_join
from tallyhouse.storage.scratch import materialize

_SEED = 42
_COUNT_BATCH_SIZE = 1 << 14


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes, including duplicates.

    ASCII letters are lower-cased first. A text shorter than ``shingle_words`` forms a single shingle, and a text with
    no words returns 0.
    """
    words = data.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _COUNT_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _COUNT_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    output: str = "simhash",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Adds a struct column with the ``fingerprint``, the group's smallest id (``component_id``), the group ``size``,
    whether this document is the group's representative (``leads``), and the number of ``rows`` with its id and text.

    Null and empty texts have fingerprint 0 and are grouped normally; long texts are not truncated. A row with a null id
    is grouped too, but is the representative only if all ids in its group are null, in which case ``component_id`` is
    null. Ties between texts with the same id are broken by hash. Duplicate rows count once and get the same result.
    Empty input returns an empty result. Other columns are preserved.
    """
    groups_df = materialize_in_small_batches(
        documents.sparkSession,
        lambda: _find_groups(documents, shingle_words, max_distance),
    )
    return attach(
        documents,
        groups_df,
        F.struct("fingerprint", "component_id", "size", "leads", "rows"),
        output,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping a single copy of each ``group_near_duplicates`` group's representative row."""
    temp_col = unique_column_name(documents, "simhash")
    grouped_df = group_near_duplicates(documents, shingle_words, max_distance, temp_col)
    leaders_df = grouped_df.filter(F.col(temp_col)["leads"])
    is_repeated = F.col(temp_col)["rows"] > 1
    # Only exact duplicates need a second shuffle.
    return (
        leaders_df.filter(~is_repeated)
        .union(leaders_df.filter(is_repeated).dropDuplicates([temp_col]))
        .drop(temp_col)
    )


def _find_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhash = map_values(
        partial(fingerprint, shingle_words=shingle_words), "bigint", "data"
    ).alias("fingerprint")
    hashes_df = select_keyed_bytes(documents).select(*KEY, simhash)
    members_df = materialize(
        hashes_df.groupBy(*hashes_df.columns).agg(F.count("*").alias("rows"))
    )
    members_df = materialize(
        skew_join(
            members_df,
            group_by_hamming_distance(members_df, max_distance),
            ["fingerprint"],
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *KEY)
    groups_df = members_df.groupBy("group").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("size")
    )
    return skew_join(members_df, groups_df, ["group"]).select(
        *KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "size",
        (sort_key == F.col("leader")).alias("leads"),
        "rows",
    )
