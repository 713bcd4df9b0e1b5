"""Test the general-purpose operators against plain Python results and hand-written cases."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import settings
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparison import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_sorted_tuples,
)
from tests.sample_tables import make_dataframe, make_sale, write_tables
from tillgrid.operators.base_prices import base_prices
from tillgrid.operators.cleaning import merge_shops, trim_outliers
from tillgrid.operators.components import connected_components
from tillgrid.operators.duplicates import find_similar_shop_pairs
from tillgrid.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookups,
    salted_join,
)
from tillgrid.operators.lags import with_group_mean, with_lags
from tillgrid.operators.narrowing import narrow
from tillgrid.operators.nulls import fill_sentinels, count_nulls_per_column, zero_fill
from tillgrid.operators.ordering import sort_rows, with_row_number
from tillgrid.operators.queries import (
    approx_outlier_trim,
    duplicate_shop_groups,
    narrow_ids,
)
from tillgrid.plans.enrich_job import enrich_sales
from tillgrid.profiling.distributions import Distributions
from tillgrid.sources.tables import read_inputs, read_sales


def test_lookup_size_is_measured_in_bytes_not_rows(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "1000"})
    assert Lookup.measure(
        make_dataframe(spark, "shops", [(1, "short"), (2, None)])
    ).is_small
    assert not Lookup.measure(
        make_dataframe(spark, "shops", [(1, "long" * 500)])
    ).is_small


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = make_dataframe(
        spark, "key int", [(key,) for key in [7] * 50 + [None] * 50 + [1, 2, 3]]
    )
    right = make_dataframe(
        spark, "key int, label string", [(7, "a"), (7, "b"), (2, "c"), (None, "d")]
    )
    assert_same_rows(
        salted_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partitions", [1, 32])
def test_salted_joins_spread_identical_hot_key_rows_across_partitions(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": "32"})
    key = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))
    df = spark.range(6400, numPartitions=partitions).select(
        *[key.alias(name) for name in "abc"]
    )
    lookups = {name: Lookup.measure(spark.range(6400).toDF(name)) for name in "abc"}
    for joined in (
        salted_join(df, lookups["a"].table, ["a"]),
        join_lookups(df, lookups),
    ):
        partition_sizes = joined.groupBy(F.spark_partition_id()).count()
        total_rows, max_partition_rows = partition_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
        assert total_rows == 6400 and max_partition_rows < total_rows / 6


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_can_use_row_id_as_salt(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(6400, numPartitions=1).withColumn("key", F.lit(7))
    joined = salted_join(
        df, make_dataframe(spark, "key int", [(7,)]), ["key"], "inner", row_id=["id"]
    )
    partition_sizes = joined.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 6400 and max_partition_rows < total_rows / 6


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_follow_global_order_with_nulls_last(spark):
    ordered = [*range(-100, 100), None]
    shuffled = random.Random(0).sample(ordered, len(ordered))
    df = make_dataframe(spark, "value int", [(value,) for value in shuffled])
    assert [row.value for row in sort_rows(df, ["value"]).collect()] == ordered
    numbered = to_sorted_tuples(with_row_number(df, ["value"], "place"), "place")
    assert numbered == [
        (value, row_number) for row_number, value in enumerate(ordered, start=1)
    ]


def test_box_plot_whiskers_include_value_on_iqr_fence(spark):
    prices = ["-5", "0.1", "0.1", "0.2", "0.2", "0.3", "0.3", "0.6", "0.600001"]
    sales = make_dataframe(
        spark, "daily_sales", [make_sale(price=price) for price in prices]
    )
    stats = Distributions(sales, ["item_price"]).box_plots(["item_price"])
    assert to_sorted_tuples(stats) == [("item_price", 0.1, 0.2, 0.3, 0.1, 0.6, 1, 1)]


def test_filter_on_enriched_sales_is_pushed_down_to_scan(
    spark, small_chain_dir, capsys
):
    enrich_sales(read_inputs(spark, small_chain_dir)).filter(
        "item_cnt_day = 2"
    ).explain("formatted")
    assert "EqualTo(item_cnt_day,2.0)" in capsys.readouterr().out


def test_count_cutoff_is_computed_after_price_filter(spark):
    amounts = [("-1", 1), ("10", 1), ("20", 2), ("30", 3), ("40", -1), ("1000", 9)]
    sales = make_dataframe(
        spark, "daily_sales", [make_sale(price=p, count=c) for p, c in amounts]
    )
    assert to_sorted_tuples(
        trim_outliers(sales).select("item_price", "item_cnt_day")
    ) == [(10, 1), (20, 2)]


def test_shop_id_mapping_is_not_transitive(spark):
    shops = make_dataframe(spark, "shop_id bigint", [(1,), (2,), (9,)])
    assert to_sorted_tuples(merge_shops(shops, {1: 2, 2: 3})) == [(2,), (3,), (9,)]
    assert to_sorted_tuples(merge_shops(shops, {})) == [(1,), (2,), (9,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_downcast_raises_on_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    shops = make_dataframe(spark, "shop_id bigint", [(-128,), (200,)])
    narrowed = narrow(shops, {"shop_id": "smallint"})
    assert (narrowed.dtypes, to_sorted_tuples(narrowed)) == (
        [("shop_id", "smallint")],
        [(-128,), (200,)],
    )
    with pytest.raises(SparkRuntimeException, match="shop_id 200 does not fit tinyint"):
        narrow(shops, {"shop_id": "tinyint"}).collect()


def test_lag_is_null_for_missing_month(spark):
    df = make_dataframe(
        spark,
        "date_block_num int, key int, v double",
        [(0, 1, 5), (1, 1, 6), (3, 1, 7)],
    )
    lagged = with_lags(df, "v", [1, 2], ["key"]).drop("key", "v")
    assert to_sorted_tuples(lagged) == [(0, None, None), (1, 5, None), (3, None, 6)]


def test_group_mean_is_null_for_null_key(spark):
    df = make_dataframe(
        spark, "key int, v double", [(1, 1), (1, 2), (1, None), (None, 9)]
    )
    means = to_sorted_tuples(with_group_mean(df, ["key"], "v"))
    assert means == [(None, 9, None), (1, None, 1.5), (1, 1, 1.5), (1, 2, 1.5)]


def test_null_fills_affect_only_selected_columns(spark):
    df = make_dataframe(
        spark, "a_lagged_1 double, gap int, other int", [(None, None, None), (2, 3, 4)]
    )
    filled = fill_sentinels(zero_fill(df), {"gap": -1})
    assert (filled.dtypes, to_sorted_tuples(filled)) == (
        df.dtypes,
        [(0, -1, None), (2, 3, 4)],
    )
    assert dict(to_sorted_tuples(count_nulls_per_column(filled))) == {
        "a_lagged_1": 0,
        "gap": 0,
        "other": 1,
    }


def test_connected_components_handles_long_randomly_ordered_chains(spark):
    nodes = random.Random(0).sample(range(1000), 120)
    chains = [nodes[:100], nodes[100:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    roots = dict(
        to_sorted_tuples(
            connected_components(make_dataframe(spark, "a bigint, b bigint", edges))
        )
    )
    assert roots == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


def test_blocking_keys_find_same_groups_as_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(1)
    names = ["".join(rng.choices("abЖ1𝐀 ", k=rng.randint(1, 9))) for _ in range(120)]
    data_dir = write_tables(tmp_path, {"shops": enumerate(names)})
    groups = duplicate_shop_groups(spark, data_dir)
    assert_matches_sql_definition(groups, data_dir, "duplicate_shop_groups")
    assert len(Counter(row.group_size for row in groups.collect())) > 2


def test_duplicate_names_do_not_produce_quadratic_pair_count(spark):
    shops = make_dataframe(spark, "shops", [(shop, "Ash Lane") for shop in range(300)])
    assert find_similar_shop_pairs(shops).distinct().count() <= 300


@pytest.mark.parametrize("max_prices_in_row", [8, 10_000])
def test_base_prices_match_sql_regardless_of_max_prices_in_row(
    spark, tmp_path, max_prices_in_row
):
    long_tail = [
        make_sale(item=1, price=Decimal(3**power) / 100) for power in range(14)
    ]
    at_iqr_fence = [
        make_sale(item=2, price=price) for price in ["0.1", "0.1", "0.2", "0.3", "0.6"]
    ]
    near_constant = [make_sale(item=3, price="5")] * 9 + [
        make_sale(item=3, price="5.000001")
    ]
    sales = [*long_tail, *at_iqr_fence, *near_constant, make_sale(item=4, price="0")]
    data_dir = write_tables(tmp_path, {"daily_sales": sales})
    prices = base_prices(read_sales(spark, data_dir), max_prices_in_row)
    assert_matches_sql_definition(prices, data_dir, "item_price_outlier_rounds")
    trim_rounds = dict(to_sorted_tuples(prices.select("item_id", "trim_rounds")))
    assert trim_rounds[1] > 2 and (trim_rounds[2], trim_rounds[3]) == (0, 1)


def test_trimmed_sales_output_matches_report(spark, tiny_dir, shared_dir):
    report = approx_outlier_trim(spark, tiny_dir).collect()
    _, _, price_cutoff, count_cutoff, _ = report[0]
    predicate = f"0 < item_price AND item_price < {price_cutoff} AND 0 < item_cnt_day"
    expected = read_sales(spark, tiny_dir).filter(
        f"{predicate} AND item_cnt_day < {count_cutoff}"
    )
    written = spark.read.parquet(f"{shared_dir}/trim-*/trimmed_sales")
    assert_same_rows(written, expected)
    assert written.count() == sum(month.kept_rows for month in report) > 0


def test_downcast_sales_are_written_losslessly(spark, awkward_dir, shared_dir):
    types = dict(
        narrow_ids(spark, awkward_dir).select("column_name", "stored_type").collect()
    )
    written = spark.read.parquet(f"{shared_dir}/narrow-*/*")
    sales = read_sales(spark, awkward_dir)
    assert types["shop_id"] == "smallint" and types.items() <= set(written.dtypes)
    assert_same_rows(written.to(sales.schema), sales)
