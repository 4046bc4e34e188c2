"""Test that a job cleans up its own intermediate results and nothing else."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support.tables import content, line
from tillhouse.concurrency import run_concurrently
from tillhouse.scratch import materialize, releasing_stashes, stash
from tillhouse.sources.deliveries import DeliveryTable
from tillhouse.sources.schemas import EXPORT_FILES


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scope_deletes_only_its_own_scratch_files(spark):
    unscoped_df = stash(spark.range(3))
    thread_dfs = []
    with releasing_stashes(spark):
        outer_df = stash(unscoped_df)
        with releasing_stashes(spark):
            run_concurrently(spark, [lambda: thread_dfs.append(stash(outer_df))] * 2)
            materialized_df = materialize(thread_dfs[0])
        assert [get_input_dir(df).exists() for df in (outer_df, *thread_dfs)] == [
            True,
            False,
            False,
        ]
    assert not get_input_dir(outer_df).exists()
    assert unscoped_df.count() == materialized_df.count() == 3
    assert get_input_dir(stash(unscoped_df)).parent == get_input_dir(unscoped_df).parent


def test_scope_deletes_scratch_files_on_error(spark):
    with pytest.raises(KeyError), releasing_stashes(spark):
        scratch_dir = get_input_dir(stash(spark.range(3)))
        raise KeyError
    assert not scratch_dir.parent.exists()
