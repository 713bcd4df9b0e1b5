from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import documents, normalize_rows, make_edge_case_rows
from tillgrid.errors import InvalidRunError
from tillgrid.llm.sharding import assign_shards, uniform_shard_weights, rendezvous_shard


def collect_shard_assignments(spark, *layouts):
    shard_columns = [rendezvous_shard(F.col("id"), weights) for weights in layouts]
    return spark.range(12_000).select(*shard_columns).collect()


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for (shard,) in collect_shard_assignments(spark, {3: 1.0, 7: 2.0, 8: 3.0})
    )
    assert counts == pytest.approx({3: 2000, 7: 4000, 8: 6000}, rel=0.06)


def test_changing_one_shard_moves_records_only_to_or_from_it(spark):
    base_weights = uniform_shard_weights(11)
    assignments = collect_shard_assignments(
        spark,
        base_weights,
        uniform_shard_weights(12),
        uniform_shard_weights(10),
        base_weights | {4: 2.0},
    )
    assert {
        after_add for before, after_add, *_ in assignments if after_add != before
    } == {11}
    assert sum(
        after_add != before for before, after_add, *_ in assignments
    ) == pytest.approx(1000, rel=0.1)
    assert {
        before for before, _, after_remove, _ in assignments if after_remove != before
    } == {10}
    assert {
        after_reweight
        for before, *_, after_reweight in assignments
        if after_reweight != before
    } == {4}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    rows = [*make_edge_case_rows(), *((i, "copy") for i in range(300))]
    docs = documents(spark, rows).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(docs, uniform_shard_weights(5))
    assert sharded_df.columns == [*docs.columns, "slot"]
    assert normalize_rows(sharded_df.select("doc_id", "text")) == normalize_rows(rows)
    assignments = normalize_rows(sharded_df.select("doc_id", "shard", "slot"))
    assert brute_force.has_contiguous_slots(row[1:] for row in assignments)
    assert len({row[:2] for row in assignments}) == len({doc_id for doc_id, _ in rows})

    configure({"spark.sql.shuffle.partitions": "17"})
    resharded_df = assign_shards(docs.repartition(2), uniform_shard_weights(5))
    assert normalize_rows(resharded_df.select("doc_id", "shard", "slot")) == assignments


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_maps_to_one_shard_without_partition_skew(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    docs = documents(spark, [(i, "copy") for i in range(2000)])
    sharded_df = assign_shards(docs, uniform_shard_weights(4), key=F.col("text"))
    rows = sharded_df.select("shard", "slot", F.spark_partition_id()).collect()
    assert len({row.shard for row in rows}) == 1 and brute_force.has_contiguous_slots(
        row[:2] for row in rows
    )
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 400


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), uniform_shard_weights(3)).count() == 0


@pytest.mark.parametrize("weights", [{}, {0: 1.0, 1: 0.0}])
def test_rejects_invalid_shard_weights(spark, weights):
    with pytest.raises(InvalidRunError):
        assign_shards(documents(spark, []), weights)
