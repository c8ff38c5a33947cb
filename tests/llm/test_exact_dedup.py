"""Tests for streaming exact deduplication. The texts are synthetic."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from knockwatch.llm import queries, queries_sql
from knockwatch.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.builders import arrow_table, rows_of
from tests.comparison import assert_same_table
from tests.llm.builders import (
    DOCS_SCHEMA,
    run_reference_sql,
    make_docs_df,
    add_colliding_columns,
    check_and_drop_colliding_columns,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def deliver(spark, tmp_path):
    input_dir = tmp_path / "in box 100%"
    input_dir.mkdir()

    def write_input_file(*rows):
        file_number = len(list(input_dir.iterdir())) + 1
        pq.write_table(
            arrow_table(rows, DOCS_SCHEMA), input_dir / f"part {file_number}.parquet"
        )
        os.utime(input_dir / f"part {file_number}.parquet", (file_number, file_number))
        return str(input_dir)

    return write_input_file


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    expected = run_reference_sql(queries_sql.EXACT_COPY_GROUPS, data_dir)
    assert_same_table(queries.exact_copy_groups(spark, data_dir).toArrow(), expected)


def test_recovers_state_from_checkpoint_after_crash(spark, deliver, tmp_path):
    class FailingDeduplicator(ExactDeduplicator):
        def _absorb(self, batch_df, batch_id):
            super()._absorb(batch_df, batch_id)
            raise RuntimeError("planned crash")

    state_dir = str(tmp_path / "state")
    with pytest.raises(StreamingQueryException, match="planned crash"):
        FailingDeduplicator(spark, state_dir).drain(deliver((5, "a b"), (6, "other")))
    resumed = ExactDeduplicator(spark, state_dir).drain(
        deliver((9, "a\t b"), (1, "ab"))
    )
    assert rows_of(resumed.arrivals(), "doc_id", "origin_id") == [
        (1, 5),
        (5, 5),
        (6, 6),
        (9, 5),
    ]
    expected = [(1, 9, 3, False), (5, 9, 3, False), (6, 6, 1, True), (9, 9, 3, True)]
    assert rows_of(resumed.verdicts(), *DEDUP_RESULT_COLUMNS) == expected
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "state/_checkpoint/offsets/1").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, deliver, tmp_path):
    def hash_by_first_letter(text):
        return F.left(text, F.lit(1)).cast("binary")

    deliver((1, "apple"), (2, "avocado"))
    input_dir = deliver((3, "apple"), (4, "avocado"), (5, "apricot"))
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path / "state"), hash_by_first_letter
    ).drain(input_dir, 1)
    expected = [
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 1, 2, False),
        (4, 2, 2, False),
        (5, 5, 1, True),
    ]
    assert rows_of(deduplicator.verdicts(), *DEDUP_RESULT_COLUMNS) == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "a\nb"),
        (None, "a\vb"),
        (4, "a b"),
        (5, None),
        *[(7, "c")] * 50,
    ]
    deduplicated = drop_exact_duplicates(
        add_colliding_columns(make_docs_df(spark, rows), "kept")
    )
    assert check_and_drop_colliding_columns(deduplicated, "kept") == [
        (2, "a\nb"),
        (4, "a b"),
        (5, None),
        (7, "c"),
    ]
