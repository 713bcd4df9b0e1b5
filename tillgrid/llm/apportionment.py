"""Sainte-Lague apportionment whose cost scales with the number of parties rather than seats.

Seats go to the highest quotients: votes divided by 1, 3, 5, ... This is equivalent to rounding each
party's quota for some nearby house size, and rounding changes a quota by at most half a seat. A
slightly smaller house therefore gives a lower bound on a party's seats, a slightly larger one gives
an upper bound, and only the few quotients between the bounds need to be ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.numbers import net_sum
from tillgrid.operators.ordering import with_running_totals
from tillgrid.operators.partitioning import repartition_by_keys

_SEATS_PER_ROW = 4096


def sainte_lague(parties: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Allocate ``seats`` to each party ``rank`` in each ``house``, an index into ``sizes``.

    ``parties`` is a materialized table with a unique ``rank``, ``votes`` and ``most``, the party's
    seat cap. Ties go to the lower rank. A party with no seats in a house has no row for it, and
    seats beyond the parties' total capacity stay unallocated.
    """
    parties = parties.filter((F.col("votes") > 0) & (F.col("most") > 0))
    num_parties, votes, capacity = parties.agg(
        F.count("*"), net_sum("votes"), net_sum("most")
    ).first()
    houses = F.posexplode(
        F.lit([min(size, capacity) for size in sizes]).cast("array<bigint>")
    )
    party_houses = parties.select(
        "rank", "votes", "most", houses.alias("house", "size")
    )

    def round_quota(extra_seats: int) -> Column:
        quota = F.try_divide("votes", F.lit(votes)) * (
            F.col("size") + float(extra_seats)
        )
        return F.floor(F.least(quota + 0.5, "most"))

    # Capped parties can't take their share of the extra seats, so the margin may need to grow.
    margin = num_parties
    by_house = party_houses.groupBy("house", "size")
    while (
        by_house.agg(F.sum(round_quota(margin)).alias("filled"))
        .filter("filled < size")
        .count()
    ):
        margin *= 2

    party_houses = party_houses.withColumn(
        "first", F.greatest(round_quota(-num_parties), F.lit(1))
    )
    quotients = explode_seats(
        party_houses, F.col("first"), F.least(round_quota(margin) + 1, "most")
    )
    # A party's first quotient also accounts for the guaranteed seats before it.
    seats = (
        F.when(F.col("seat") == F.col("first"), F.col("seat"))
        .otherwise(1)
        .alias("seats")
    )
    quotients = quotients.select(
        "house", "size", "rank", seats, seat_priority_order("votes").alias("order")
    )
    ranked = with_running_totals(quotients, F.col("order"), ["seats"], ["house"])
    allocated = ranked.filter(F.col("seats_through") <= F.col("size"))
    return allocated.groupBy("house", "rank").agg(F.sum("seats").alias("seats"))


def seat_priority_order(votes_col: str) -> Column:
    """Return the allocation sort key for a 1-based ``seat``: descending quotient, then ``rank``."""
    return F.struct(
        (-F.col(votes_col) / (2 * F.col("seat") - 1)).alias("quotient"), "rank"
    )


def explode_seats(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Emit one row per ``seat`` from ``first`` to ``last``, splitting long ranges across tasks."""
    chunk_starts = F.explode(F.sequence(first, last, F.lit(_SEATS_PER_ROW)))
    chunks = repartition_by_keys(
        df.withColumn("_start", chunk_starts), "rank", "_start"
    )
    seats = F.sequence("_start", F.least(F.col("_start") + _SEATS_PER_ROW - 1, last))
    return chunks.withColumn("seat", F.explode(seats)).drop("_start")
