"""Duplicate shop detection by fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, SHOP
from tillgrid.functions.names import match_text
from tillgrid.functions.numbers import null_to_zero
from tillgrid.operators.components import connected_components
from tillgrid.workspace import checkpoint


def group_duplicate_shops(shops: DataFrame) -> DataFrame:
    """Assign each shop a ``group_id``: the smallest shop id among its transitive name matches."""
    roots = connected_components(find_similar_shop_pairs(shops)).withColumnRenamed(
        "node", SHOP
    )
    return shops.join(roots, SHOP, "left").select(
        SHOP, F.coalesce("root", SHOP).alias("group_id")
    )


def with_merge_stats(groups: DataFrame, sales: DataFrame) -> DataFrame:
    """Add each group's size, and the number of months in which several of its shops have sales."""
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    active_months = sales.select(SHOP, BLOCK).distinct().join(groups, SHOP)
    overlap_counts = (
        active_months.groupBy("group_id", BLOCK)
        .agg(F.count("*").alias("shops"))
        .groupBy("group_id")
        .agg(F.count_if(F.col("shops") > 1).cast("int").alias("shared_blocks"))
    )
    return (
        groups.join(sizes, "group_id")
        .join(overlap_counts, "group_id", "left")
        .select(
            SHOP,
            "group_id",
            "group_size",
            null_to_zero("shared_blocks").alias("shared_blocks"),
        )
    )


def find_similar_shop_pairs(shops: DataFrame) -> DataFrame:
    """Return enough pairs of shop ids to connect all shops with similar names.

    Only letters and digits are considered. Two names are similar if their edit distance is at most
    1, or if one is a prefix of the other and at least two thirds of its length.

    Blocking keys that only similar names share avoid pairwise comparisons. Each shop is paired with
    one representative per key, so even a large group of duplicates produces few pairs.
    """
    names = shops.select(SHOP, match_text(F.col("shop_name")).alias("text"))
    keys = checkpoint(_build_blocking_keys(names.filter(F.col("text") != "")))
    representatives = (
        keys.filter("owned").groupBy("key").agg(F.min(SHOP).alias("owner"))
    )
    return keys.join(representatives, "key").select(SHOP, "owner")


def _build_blocking_keys(names: DataFrame) -> DataFrame:
    """Generate the blocking keys for each name.

    Index keys (``owned``) are the full name and its single-wildcard variants. Probe-only keys are
    its single-character deletions and its prefixes of at least two thirds of its length.
    """
    text = F.col("text")
    pos = F.col("at")
    length = F.length("text")
    prefix = F.left(text, pos - 1)
    suffix = F.right(text, length - pos)

    def make_key(variant: Column, is_index_key: Column) -> Column:
        return F.struct(F.sha2(variant, 256).alias("key"), is_index_key.alias("owned"))

    keys = F.array(
        make_key(F.concat(prefix, F.lit("?"), suffix), F.lit(True)),
        make_key(F.concat(prefix, suffix), F.lit(False)),
        make_key(F.when(pos * 3 >= length * 2, F.left(text, pos)), pos == length),
    )
    positions = names.withColumn("at", F.explode(F.sequence(F.lit(1), length)))
    return positions.select(SHOP, F.inline(keys)).filter(F.col("key").isNotNull())
