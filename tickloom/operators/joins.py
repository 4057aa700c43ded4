"""Null-safe joins and lookup joins that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tickloom.functions.numbers import sum_or_zero
from tickloom.workspace import unique_name

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 1_000
SALTS = 256
_WORD_BYTES = 8
_ROW_BYTES = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    # Use plain equality where it is equivalent, so Spark can apply dynamic partition pruning.
    nullable_columns = {field.name for field in right.schema if field.nullable}
    conditions = [
        (
            col(key).eqNullSafe(col(alias))
            if key in nullable_columns
            else col(key) == col(alias)
        )
        for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(lambda a, b: a & b, conditions), how
    )
    return joined.drop(*aliases.values())


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table with a lookup table that has few rows per key.

    The lookup's size is estimated unless ``lookup_bytes`` is given. Lookups of at most
    ``BROADCAST_BYTES`` are broadcast; larger ones use a shuffle join with salted hot keys. The
    lookup is read more than once, so checkpoint it first if it is expensive to compute.
    """
    if lookup_bytes is None:
        lookup_bytes = estimate_size_bytes(lookup)
    if lookup_bytes <= BROADCAST_BYTES:
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return _salted_join(facts, lookup, keys, how)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` in a hash table, using actual string and collection lengths."""
    return rows.agg(total_bytes(rows)).first()[0]


def total_bytes(rows: DataFrame) -> Column:
    """Return the :func:`estimate_size_bytes` aggregate, for use alongside other aggregates."""
    sizes = (
        _estimate_value_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    return sum_or_zero(sum(sizes, lit(_ROW_BYTES).cast("long")))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        field_sizes = (
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
        return sum(field_sizes, lit(2 * _WORD_BYTES))
    if isinstance(kind, MapType):
        return _estimate_value_bytes(
            map_keys(value), ArrayType(kind.keyType)
        ) + _estimate_value_bytes(map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        data_bytes = aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
    elif isinstance(kind, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    else:
        return lit(_WORD_BYTES)
    return coalesce(data_bytes, lit(0)) + 2 * _WORD_BYTES


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each of the ``HOT_KEYS`` most frequent keys salted across ``SALTS`` tasks.

    An approximate top-k sketch finds the hot keys without shuffling the keys; no other key can
    account for much more than ``1 / HOT_KEYS`` of the rows. The salt comes from the input partition
    id rather than a row hash, so duplicate rows are distributed too.
    """
    key_hash = xxhash64(*(col(name).cast(facts.schema[name].dataType) for name in keys))
    top_keys = call_function(
        "approx_top_k", key_hash, lit(HOT_KEYS), lit(10 * HOT_KEYS)
    )
    # Skip keys with fewer fact rows than salts: replicating their lookup rows would only add work.
    hot_hashes = [
        hash_value
        for hash_value, count in facts.agg(top_keys).first()[0]
        if count >= SALTS
    ]
    num_salts = when(key_hash.isin(hot_hashes), SALTS).otherwise(1)
    salt_column = unique_name("_salt")
    salted_facts = facts.withColumn(salt_column, spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted_facts, replicated_lookup, [*keys, salt_column], how
    ).drop(salt_column)
