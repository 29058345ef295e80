"""Helpers for joining views to lookup tables without shuffling the views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

BROADCAST_LIMIT_BYTES = 64 * 2**20

_WORD_BYTES = 8

# Maximum rows in a Bloom filter, at two 64-bit words each, so that it fits the broadcast limit.
_BLOOM_FILTER_ROWS = BROADCAST_LIMIT_BYTES // (2 * _WORD_BYTES)
_BLOOM_FILTER_BITS_PER_KEY = 4


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(_WORD_BYTES),
        )
    if isinstance(data_type, StringType | BinaryType):
        return _WORD_BYTES + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, AtomicType):
        return F.lit(_WORD_BYTES)
    raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")


def estimate_row_bytes(lookup: DataFrame) -> Column:
    """Estimate the size in bytes of a row with the lookup's columns, for checking against the broadcast limit."""
    return _estimate_value_bytes(F.struct(*lookup.columns), lookup.schema)


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES, size: int | None = None
) -> DataFrame:
    """Estimate a lookup table's size and add a broadcast hint if it fits the limit.

    A larger table gets a sort-merge join hint, which lets adaptive execution split skewed partitions.
    Without a hint, Spark would use the on-disk size, which can be a severe underestimate for compressed data.
    Callers that have already summed ``estimate_row_bytes`` can pass the total as ``size`` to skip the scan.
    """
    if size is None:
        size = lookup.agg(F.sum(estimate_row_bytes(lookup))).first()[0] or 0
    return F.broadcast(lookup) if size <= limit_bytes else lookup.hint("merge")


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    The keys are broadcast as a bounded-size Bloom filter: each sets four bits in one 64-bit word. The false positive
    rate is about 1 in 2,000 for ten million keys and rises as the filter fills, so follow this with an exact join.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_ROWS))
    bitmask = F.lit(0).cast("long")
    for i in range(_BLOOM_FILTER_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (F.col("filter_word") == word_index) & (
        F.col("filter_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
