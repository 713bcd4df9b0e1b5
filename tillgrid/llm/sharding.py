"""Weighted rendezvous hashing of record keys to shards.

Each key is assigned to the shard with the highest score. A score depends only on the key and on
that shard's ID and weight. Adding a shard or increasing its weight therefore moves records only
into that shard, and removing a shard reassigns only its own records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.errors import InvalidRunError
from tillgrid.llm import corpus
from tillgrid.operators.joins import Lookup
from tillgrid.session import shuffle_partitions

Weights = Mapping[int, float]

_FRACTION_BITS = 52
# Lanes (hash ranges within a shard) are hash-partitioned and can collide. Using several per
# partition reduces skew.
_LANES_PER_PARTITION = 16


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: Weights, seed: int = 0) -> Column:
    """Return the shard ID for ``key``. Keys are distributed in proportion to the shard weights."""
    if not weights or not all(weight > 0 for weight in weights.values()):
        raise InvalidRunError(
            "sharding needs at least one shard, and only positive weights"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        key_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), key, shard), 64 - _FRACTION_BITS
        )
        score = -weight / F.ln((key_hash + 0.5) / 2.0**_FRACTION_BITS)
        return F.struct(score.alias("score"), shard.alias("shard"))

    shard_scores = F.zip_with(
        F.lit(list(weights)), F.lit(list(map(float, weights.values()))), score_shard
    )
    return F.array_max(shard_scores)["shard"]


def assign_shards(
    docs_df: DataFrame, weights: Weights, key: Column | None = None, seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    ``key`` is the stable record key and defaults to ``doc_id``. Slots are ordered by a seeded hash
    of ``doc_id``, which randomizes the row order within each shard. To avoid numbering an entire
    shard or hot key in one task, the hash space is split into ranges (lanes), each offset by the
    cumulative size of the preceding lanes. The number of lanes does not affect the result.

    Text does not affect the assignment, and null is a valid key. Rows with the same key go to the
    same shard. If they also have the same ID, they get adjacent slots in unspecified order.
    Existing ``shard`` and ``slot`` columns are overwritten. Empty input produces empty output.
    """
    key = corpus.doc_id() if key is None else key
    shard = rendezvous_shard(key, weights, seed)
    lanes_per_shard = (
        _LANES_PER_PARTITION * shuffle_partitions(docs_df.sparkSession) // len(weights)
    )
    sort_hash = F.xxhash64(F.lit(seed), corpus.doc_id())
    sharded_df = docs_df.select(
        F.struct("*").alias("row"),
        shard.alias("shard"),
        F.shiftright(sort_hash, 64 - max(lanes_per_shard.bit_length(), 1)).alias(
            "lane"
        ),
        sort_hash.alias("draw"),
        corpus.doc_id(),
    )
    lane_sizes_df = sharded_df.groupBy("shard", "lane").count()
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offset_lookup = Lookup.keep(
        lane_sizes_df.select("shard", "lane", lane_offset.alias("start"))
    )

    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("draw", "doc_id")
    )
    # If there are too many lanes to broadcast, the join reuses the window's partitioning.
    numbered_df = sharded_df.withColumn("place", row_number).join(
        offset_lookup.hinted(), ["shard", "lane"]
    )
    row = F.col("row").withField("shard", F.col("shard"))
    row = row.withField("slot", F.col("start") + F.col("place") - 1)
    return numbered_df.select(row.alias("row")).select("row.*")
