"""Near-duplicate detection with MinHash. Unlike SimHash, it tolerates edits to several percent of the words.

See Broder, "On the Resemblance and Containment of Documents" (1997).
"""

from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import text_bytes
from tallyhouse.llm.tasks import map_values
from tallyhouse.operators.components import group_by_shared_keys
from tallyhouse.storage.scratch import materialize

_SHINGLE_WORDS = 3
# Two texts collide in at least one LSH band with probability 99% at Jaccard similarity 0.7, and 0.2% at 0.1.
_BANDS, _BAND_HASHES = 16, 4
_MULTIPLIERS = np.array(
    [xxh64_intdigest(b"", seed) | 1 for seed in range(_BANDS * _BAND_HASHES)], np.uint64
)


def compute_band_keys(words: Sequence[str]) -> list[int]:
    """Return one signed key per LSH band, or no keys for empty input. Very short texts form a single shingle."""
    if not words:
        return []
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(_SHINGLE_WORDS, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(str.encode, map(" ".join, shingles))), np.uint64
    )
    bands = (
        (multipliers * hashes).min(axis=1)
        for multipliers in _MULTIPLIERS.reshape(_BANDS, _BAND_HASHES, 1)
    )
    return [xxh64_intdigest(band.tobytes()) - (1 << 63) for band in bands]


def find_near_duplicate_groups(
    df: DataFrame, id_col: str, tokenize: Callable[[bytes], Sequence[str]]
) -> DataFrame:
    """Return each id whose ``text`` has a near-duplicate, with its connected component's smallest id as ``group``."""
    keys = map_values(
        lambda data: compute_band_keys(tokenize(data)), "array<bigint>", text_bytes()
    )
    bands_df = materialize(df.select(id_col, keys.alias("keys"))).select(
        id_col, F.explode("keys").alias("key")
    )
    return group_by_shared_keys(bands_df, id_col, "key").select(id_col, "group")
