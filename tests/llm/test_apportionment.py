import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.sample_tables import make_dataframe
from tillgrid.llm.apportionment import sainte_lague

RNG = random.Random(0)
# Each case lists (votes, seat cap) per party.
APPORTIONMENT_CASES = {
    "uneven": [(RNG.paretovariate(0.7), RNG.randint(1, 90)) for _ in range(30)],
    "ties": [(votes, 200) for votes in (3.0, 1.0, 3.0, 9.0, 1.0, 15.0)],
    "the largest fills up": [(5000.0, 40), *[(1.0 + i % 3, 9) for i in range(20)]],
}


def apportion(spark, parties, sizes):
    rows = [(rank, *party) for rank, party in enumerate(parties)]
    seats_df = sainte_lague(
        make_dataframe(spark, "rank bigint, votes double, most bigint", rows), sizes
    )
    return {(row.house, row.rank): row.seats for row in seats_df.collect()}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "parties", APPORTIONMENT_CASES.values(), ids=APPORTIONMENT_CASES
)
def test_seats_match_sequential_allocation(spark, parties):
    sizes = [0, 1, 2, 2, 7, 33, 64, 199, 200]
    votes, seat_caps = (dict(enumerate(column)) for column in zip(*parties))
    winners = brute_force.allocate_sainte_lague(votes, max(sizes), seat_caps)
    expected = Counter(
        (house, rank) for house, size in enumerate(sizes) for rank in winners[:size]
    )
    assert apportion(spark, parties, sizes) == expected


def test_allocates_trillions_of_seats_without_enumeration(spark):
    unit = 10**12
    seats = apportion(
        spark, [(votes, 9 * unit) for votes in (2.0, 5.0, 1.0)], [8 * unit + 1]
    )
    assert seats == {(0, 0): 2 * unit, (0, 1): 5 * unit + 1, (0, 2): unit}


def test_seats_stay_unallocated_when_no_party_is_eligible(spark):
    assert apportion(spark, [(1.0, 3), (0.0, 9), (None, 9), (4.0, 0)], [10]) == {
        (0, 0): 3
    }
    assert apportion(spark, [], [10]) == {}
