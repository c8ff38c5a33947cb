"""Tests for sharding by vector bin packing. The texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from knockwatch.llm import queries, sharding
from tests.builders import frame, sort_rows, rows_of
from tests.llm.builders import DOCS_SCHEMA, make_docs_df, add_colliding_columns


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def compute_shard_skew(assignments, column):
    loads = assignments.assign(n_rows=1).groupby("shard")[column].sum()
    return (loads.max() - loads.min()) / loads.mean()


def test_every_row_gets_one_slot(spark, data_dir, documents):
    report = queries.balanced_shards(spark, data_dir)
    texts = [(doc_id, text.encode()) for doc_id, text in documents]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert rows_of(report, "doc_id", "size", "text_crc32") == sort_rows(expected)
    assignments = report.toPandas()
    assert_contiguous_slots(assignments)
    assert assignments.shard.between(0, 15).all()
    assert (assignments.groupby("text_crc32").shard.nunique() == 1).all()


def test_assigns_demands_by_dot_product_with_residual_capacity():
    residual = np.array([[1.0, 0.1], [0.1, 1.0], [0.6, 0.6]])
    demands = np.array([[0.1, 0.1], [0.0, 0.5], [0.9, 0.0]])
    assert sharding.place_by_dot_product(demands, residual, np.ones(2)).tolist() == [
        2,
        1,
        0,
    ]


def make_uncorrelated_size_rows():
    rng = random.Random(6)
    return [
        (
            doc_id,
            str(doc_id).ljust(int(rng.lognormvariate(4, 1))),
            int(rng.lognormvariate(3, 1.2)),
        )
        for doc_id in range(9000)
    ]


def test_balances_uncorrelated_dimensions_across_shards(spark):
    docs = frame(spark, make_uncorrelated_size_rows(), f"{DOCS_SCHEMA}, tokens int")
    assignments = sharding.assign_shards(docs, 4, F.col("tokens")).toPandas()
    assert compute_shard_skew(assignments, "size") < 0.01
    assert (
        max(
            compute_shard_skew(assignments, "n_tokens"),
            compute_shard_skew(assignments, "n_rows"),
        )
        < 0.05
    )


def test_colocates_short_duplicates_without_byte_skew(spark):
    rows = [*make_uncorrelated_size_rows(), *[(None, "a large group", 5)] * 800]
    assignments = sharding.assign_shards(
        frame(spark, rows, f"{DOCS_SCHEMA}, tokens int"), 4
    ).toPandas()
    assert assignments[assignments.text == "a large group"].shard.nunique() == 1
    assert compute_shard_skew(assignments, "size") < 0.01


def test_splits_oversized_group_across_shards(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(2000)] + [
        (7, "the same row")
    ] * 1000
    assignments = sharding.assign_shards(make_docs_df(spark, rows), 8).toPandas()
    assert len(assignments) == 3000 and compute_shard_skew(assignments, "size") < 0.01
    assert_contiguous_slots(assignments)


def test_writes_shards_in_slot_order_regardless_of_partitioning(spark, tmp_path):
    docs = add_colliding_columns(
        make_docs_df(spark, [(doc_id, "x" * doc_id) for doc_id in range(90)]), "shard"
    )
    sharded = sharding.assign_shards(docs, 3)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards").to_pandas()
    assert (written.groupby("shard", observed=True).cumcount() == written.slot).all()
    assert (written["row"] == "row").all()
    repartitioned_rows = rows_of(
        sharding.assign_shards(docs.repartition(3), 3), "doc_id", "shard", "slot"
    )
    assert repartitioned_rows == sorted(
        zip(written.doc_id, written.shard, written.slot)
    )
