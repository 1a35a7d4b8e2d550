"""Stored stages: what is reused, what is made anew, and which files jobs leave."""

from __future__ import annotations

import glob
import os

import pytest
from coldrank.sources.store import fingerprint, load, materialize, run_stage


def test_a_stage_that_stopped_after_any_write_is_built_anew(spark, scratch_dir):
    for stop in range(4):
        folder, writes = os.path.join(scratch_dir, f"stage{stop}"), []

        def build(last):
            for i in range(3):
                if i == last:
                    raise InterruptedError
                materialize(spark.range(len(writes) + i), os.path.join(folder, f"t{i}"), force=True)
            writes.append(last)

        if stop < 3:
            with pytest.raises(InterruptedError):
                run_stage(spark, folder, "a", lambda: build(stop))
        assert run_stage(spark, folder, "a", lambda: build(None))
        assert not run_stage(spark, folder, "a", lambda: build(None)) and len(writes) == 1
        with pytest.raises(InterruptedError):
            run_stage(spark, folder, "b", lambda: build(2))
        # the outputs of "a" are half replaced, so they no longer count
        assert run_stage(spark, folder, "a", lambda: build(None))
        assert [load(spark, os.path.join(folder, f"t{i}")).count() for i in range(3)] == [1, 2, 3]


def test_fingerprint_follows_files_and_settings(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.range(3).write.parquet(path)
    first = fingerprint(spark, [path], 1)
    assert first == fingerprint(spark, [path], 1) != fingerprint(spark, [path], 2)
    spark.range(4).write.mode("append").parquet(path)
    assert fingerprint(spark, [path], 1) != first
