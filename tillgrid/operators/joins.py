"""Lookup joins that handle data skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from tillgrid.functions.numbers import sum_columns, net_sum, null_to_zero
from tillgrid.session import shuffle_partitions
from tillgrid.workspace import checkpoint, materialize

BROADCAST_LIMIT_SETTING = "spark.tillgrid.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_WORD_BYTES = 8
# Salts can collide when hashed to partitions. Using several per partition evens out the load.
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table to join to a much larger one, and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def measure(cls, table: DataFrame) -> Lookup:
        """Estimate the table's size. This evaluates it, so use ``keep`` for expensive tables."""
        return cls(
            table, table.agg(_total_bytes(table)).first()[0] <= _broadcast_limit(table)
        )

    @classmethod
    def keep(cls, table: DataFrame) -> Lookup:
        """Checkpoint the table and estimate its size in the same pass."""
        observation = Observation()
        checkpointed = checkpoint(
            table.observe(observation, _total_bytes(table).alias("bytes"))
        )
        if "bytes" not in observation.get:
            return cls.measure(checkpointed)
        return cls(checkpointed, observation.get["bytes"] <= _broadcast_limit(table))

    def hinted(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small. Use for joins without skew."""
        return F.broadcast(self.table) if self.is_small else self.table

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        row_id: Sequence[str] = (),
    ) -> DataFrame:
        """Join the table to ``df``, using a broadcast join if it is small, else ``salted_join``."""
        if self.is_small:
            return df.join(self.hinted(), list(keys), how)
        return salted_join(df, self.table, keys, how, row_id)


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Join ``table`` to ``df``, picking a strategy by size. ``how`` is ``inner`` or a left join."""
    return Lookup.measure(table).join_to(df, keys, how, row_id)


def join_lookups(df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Left-join several tables to ``df``. ``lookups`` maps each join key to its table.

    Hot keys and salts are all derived from the input ``df``, so no join is recomputed to find them,
    and one join's partitioning cannot skew the next.
    """
    if not all(lookup.is_small for lookup in lookups.values()):
        df = _with_salt_seed(df, row_id=())
    joined = df
    for key, lookup in lookups.items():
        if lookup.is_small:
            joined = lookup.join_to(joined, [key])
        else:
            joined = _join_on_salt(
                joined, lookup.table, [key], _find_hot_keys(df, [key]), "left"
            )
    return joined.drop("_seed")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Shuffle-join ``table`` to ``df``, salting each hot key in proportion to its row count.

    Only the rows of ``table`` that match a hot key are replicated. If ``row_id`` lists columns that
    identify a row, the salt comes from their hash and ``df`` is read twice. Otherwise it comes from
    the row's position, which spreads even identical rows within a partition.
    """
    df = _with_salt_seed(df, row_id)
    return _join_on_salt(df, table, keys, _find_hot_keys(df, keys), how).drop("_seed")


def _with_salt_seed(df: DataFrame, row_id: Sequence[str]) -> DataFrame:
    if row_id:
        return df.withColumn("_seed", F.xxhash64(*row_id))
    # Materialize the generated ids, since a retried task may see its rows in a different order.
    return materialize(
        df.withColumn("_seed", F.monotonically_increasing_id()), "numbered"
    )


def _join_on_salt(
    df: DataFrame, table: DataFrame, keys: Sequence[str], hot_keys: DataFrame, how: str
) -> DataFrame:
    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        # There are at most as many hot keys as shuffle partitions, which bounds this broadcast.
        joined = side.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot_key"), "left"
        )
        return joined.select(*side.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = with_salt(df, F.pmod("_seed", num_salts).cast("int"))
    replicated = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the salt count for each key, including null, larger than an average partition."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_partition = counts.agg(F.sum("_rows")).scalar() / shuffle_partitions(
        df.sparkSession
    )
    num_salts = F.ceil(F.col("_rows") / rows_per_partition * _SALTS_PER_PARTITION).cast(
        "int"
    )
    hot_keys = counts.filter(F.col("_rows") > rows_per_partition)
    return checkpoint(
        hot_keys.select(F.struct(*keys).alias("_hot_key"), num_salts.alias("_salts"))
    )


def _broadcast_limit(table: DataFrame) -> int:
    setting = table.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    return DEFAULT_BROADCAST_LIMIT if setting is None else int(setting)


def _total_bytes(table: DataFrame) -> Column:
    sizes = [
        size
        for field in table.schema
        for size in _size_components(field.name, field.dataType)
    ]
    fixed_bytes = sum(size for size in sizes if isinstance(size, int)) + _WORD_BYTES
    variable_bytes = sum_columns(size for size in sizes if isinstance(size, Column))
    return net_sum(variable_bytes + fixed_bytes)


def _size_components(column: str, data_type: DataType) -> Iterator[int | Column]:
    """Yield byte estimates for a value's fixed-width word and any variable-length data."""
    yield _WORD_BYTES
    if isinstance(data_type, StringType | BinaryType):
        yield null_to_zero(F.octet_length(column))
    elif isinstance(data_type, DecimalType):
        yield 2 * _WORD_BYTES
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _size_components(f"{column}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType | MapType):
        yield null_to_zero(F.octet_length(F.to_json(column))) * _WORD_BYTES
