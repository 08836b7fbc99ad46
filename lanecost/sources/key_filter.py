"""Semi-join or anti-join a large table against a batch of keys without shuffling the whole table.

Once a batch is too large to broadcast, a plain join shuffles every row of the table. A Bloom filter
of the batch has a fixed size, so it can always be broadcast, and only the rows that pass it are joined.
Inner and outer joins are used because Spark would push a semi-join or anti-join below the filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lanecost.functions.columns import (
    with_derived_columns,
    comma_separated,
    named_columns,
)

# Bloom filter size in 64-bit words. The false positive rate is about 5% at five million keys.
_FILTER_WORDS = 2**19


def split_by_keys(
    df: DataFrame, batch_df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter of the batch's keys."""
    cast_exprs = [
        f"try_cast({name} AS {df.schema[name].dataType.simpleString()})"
        for name in key_columns
    ]
    key_hash = f"xxhash64({comma_separated(cast_exprs)})"
    word_index = f"pmod({key_hash}, {_FILTER_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_df = batch_df.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bit_mask})")
    )
    probed_df = with_derived_columns(df, _word=word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    might_match = f"(~_bits & ({bit_mask})) <=> 0"
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        f"NOT ({might_match})"
    ).select(*df.columns)


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys_df``, which must contain only key columns and no duplicates."""
    return (
        split_by_keys(df, keys_df, keys_df.columns)[0]
        .join(keys_df, keys_df.columns)
        .select(*df.columns)
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is not in ``keys_df``, which must contain only key columns. Scans ``df`` twice."""
    candidates_df, unmatched_df = split_by_keys(df, keys_df, keys_df.columns)
    false_positives_df = candidates_df.join(
        with_derived_columns(keys_df, _listed="true"), keys_df.columns, "left"
    ).filter("_listed IS NULL")
    return unmatched_df.union(false_positives_df.select(*df.columns))
