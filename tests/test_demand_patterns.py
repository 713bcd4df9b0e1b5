"""Test ABC/XYZ classification and stockout detection against hand-computed results."""

from tests.comparison import to_sorted_tuples
from tests.sample_tables import make_dataframe, make_sale
from tillgrid.profiling.demand_patterns import detect_stockouts, classify_abc_xyz
from tillgrid.timeline import Timeline


def test_classifies_items_by_revenue_and_demand_variability(spark):
    units_by_item = {
        1: [20, 20, 20, 20],
        2: [None, None, 15, None],
        3: [5, None, None, None],
        4: [-9],
    }
    sales = [
        make_sale(block, item=item, count=count)
        for item, counts in units_by_item.items()
        for block, count in enumerate(counts)
        if count
    ]
    assert to_sorted_tuples(
        classify_abc_xyz(
            make_dataframe(spark, "daily_sales", sales), Timeline(months=4)
        )
    ) == [
        (1, 800, "A", 0, "X"),
        (2, 150, "B", 1, "Y"),
        (3, 50, "C", 75**0.5 / 5, "Z"),
        (4, -90, "C", None, "Z"),
    ]


def test_stockout_requires_unlikely_sales_gap_in_open_shop(spark):
    # Both shops are closed in block 2, and shop 2 also in blocks 1 and 3. Item 2 is slow-moving.
    sales = [
        make_sale(block, shop, count=4 + block) for block in (0, 4) for shop in (1, 2)
    ]
    sales += [
        make_sale(0, item=2),
        make_sale(4, item=2),
        make_sale(1, item=3),
        make_sale(3, item=1, count=-1),
    ]
    assert to_sorted_tuples(
        detect_stockouts(make_dataframe(spark, "daily_sales", sales))
    ) == [(1, 1, 0, 4, 2, 8)]
