"""Tests for scoped session settings and concurrent actions."""

import time

import pytest

from taplake.session import run_concurrently, session_defaults, session_settings

CHOSEN = "spark.sql.shuffle.partitions"
UNSET = "spark.sql.files.maxRecordsPerFile"


def test_defaults_do_not_override_user_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "512"
    with session_defaults(spark, {CHOSEN: "3", UNSET: "5"}):
        assert (spark.conf.get(CHOSEN), spark.conf.get(UNSET)) == ("8", "5")


def test_settings_are_restored_after_failure(spark):
    with pytest.raises(KeyError), session_settings(spark, {CHOSEN: "3", UNSET: "5"}):
        raise KeyError
    assert (spark.conf.get(CHOSEN), spark.conf.get(UNSET, None)) == ("8", None)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []

    def slow_action():
        time.sleep(0.2)
        results.append(spark.range(3).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert results == [3]
