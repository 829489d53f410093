"""Find the k-th smallest key of a DataFrame without sorting it, using multi-pivot quickselect (Hoare 1961).

Each iteration samples a few keys as pivots and counts exactly how many keys are less than, equal to and greater
than each one. Either a pivot is the target key, or the search narrows to the keys between two adjacent pivots.
No rows are shuffled, and only pivots and counts are collected to the driver.
"""

from bisect import bisect_left
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from haulmap.runtime.scratch import materialize

# Each iteration retains about 2 / N_PIVOTS of the keys.
N_PIVOTS = 24


def kth_key(
    df: DataFrame,
    key: Column,
    k: int,
    n_rows: int,
    n_pivots: int = N_PIVOTS,
    seed: int = 0,
) -> Column:
    """Return the ``k``-th smallest (1-based) value of the struct ``key`` in the ``n_rows`` rows of ``df`` as a literal.

    Duplicate keys are counted individually, and null fields sort first. ``seed`` affects only pivot selection,
    not the result.

    Raises:
        ValueError: if ``k`` is not between 1 and ``n_rows``.
    """
    if not 1 <= k <= n_rows:
        raise ValueError(f"there is no key number {k} among {n_rows}")
    keys = df.select(key.alias("key"))
    key_col = col("key")
    for sample_seed in count(seed):
        if not (pivots := _sample_pivots(keys, n_rows, n_pivots, sample_seed)):
            n_rows = keys.count()
            if k > n_rows:
                raise ValueError("the table has fewer rows than stated")
            continue
        counts = keys.agg(
            *(
                count_if(condition)
                for pivot in pivots
                for condition in (key_col < pivot, key_col == pivot)
            )
        ).first()
        lt_counts = counts[::2]
        le_counts = [less + equal for less, equal in zip(counts[::2], counts[1::2])]
        upper_idx = bisect_left(le_counts, k)
        if upper_idx < len(pivots):
            if lt_counts[upper_idx] < k:
                return pivots[upper_idx]
            keys = keys.where(key_col < pivots[upper_idx])
            n_rows = lt_counts[upper_idx]
        if upper_idx:
            keys = keys.where(key_col > pivots[upper_idx - 1])
            n_rows = n_rows - le_counts[upper_idx - 1]
            k = k - le_counts[upper_idx - 1]
        keys = materialize(keys)


def _sample_pivots(
    keys: DataFrame, n_keys: int, n_pivots: int, seed: int
) -> list[Column]:
    """Sample up to ``n_pivots`` keys and return them in ascending order."""
    sampled = (
        keys.sample(min(1.0, 2 * n_pivots / n_keys), seed)
        .orderBy(xxhash64("key", lit(seed)))
        .limit(n_pivots)
    )
    sorted_pivots = sampled.agg(sort_array(collect_list("key"))).first()[0]
    return [
        _struct_literal(pivot, keys.schema["key"].dataType) for pivot in sorted_pivots
    ]


def _struct_literal(key: Row, schema: StructType) -> Column:
    return struct(
        *(
            lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(key, schema)
        )
    )
