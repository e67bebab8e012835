"""Tests for the training operators, using small networks."""

import time
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from newsdesk import files
from newsdesk.cluster import create_local_df
from newsdesk.kernels.network import Network
from newsdesk.operators import summation
from newsdesk.operators.iteration import latest_table, create_iteration_session

NETWORK = Network("cnn", n_tokens=12, embed_dim=4, hidden=6, n_classes=3, max_length=9)
N_ROWS = 101


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    ids = rng.integers(4, 12, (N_ROWS, 9))
    labels = rng.integers(3, size=N_ROWS)
    ids[:, 1] = labels + 1
    ids[np.arange(9) >= rng.integers(10, size=(N_ROWS, 1))] = 0
    return list(zip(range(N_ROWS), ids.tolist(), labels.tolist()))


@pytest.fixture(scope="module")
def examples(spark, rows):
    return create_local_df(spark, rows, "row_id long, token_ids array<int>, label int")


def collect_shard_batches(section):
    """Return each shard's batches in processing order."""
    examples_by_shard = defaultdict(list)
    for row in sorted(section.rows.collect(), key=lambda row: row.turn):
        examples_by_shard[row.shard].append((row.token_ids, row.label))
    return [
        [shard[n : n + 8] for n in range(0, len(shard), 8)]
        for shard in examples_by_shard.values()
    ]


@pytest.mark.parametrize("inbox_bytes", [2**27, 4_000])
def test_sums_are_independent_of_aggregation_strategy(spark, monkeypatch, inbox_bytes):
    monkeypatch.setattr(summation, "MAX_INBOX_BYTES", inbox_bytes)

    def compute_partial_sums(shared, batches):
        total = sum(batch["id"].to_numpy().sum() for batch in batches)
        return {"scaled": shared * np.float32(total), "tasks": np.ones(1)}

    shared = np.arange(1001, dtype=np.float32)
    sums = summation.sum_over_tasks(
        spark.range(0, 100, 1, 9), 5, shared, compute_partial_sums, shared.nbytes
    )
    assert sums["scaled"].tolist() == (shared * 4950).tolist()
    assert sums["scaled"].dtype == np.float32
    assert sums["tasks"].tolist() == [5]


def test_iteration_keeps_only_latest_table_and_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        local_dirs = (Path(local_dir.getPath()) for local_dir in manager.localDirs())
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    initial_conf = spark.conf.getAll
    initial_shuffle_files = list_shuffle_files()
    session = create_iteration_session(spark)
    with latest_table() as materialize:
        first_df = materialize(session.range(10).repartition(2))
        first_paths = first_df.inputFiles()
        second_df = materialize(first_df.repartition(3))
        assert len(second_df.collect()) == 10
        assert not any(files.exists(spark, path) for path in first_paths)
    assert not any(files.exists(spark, path) for path in second_df.inputFiles())
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_shuffle_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_shuffle_files
    assert spark.conf.getAll == initial_conf
