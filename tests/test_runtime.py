"""Tests for temporary Spark session config defaults."""

import pytest

from crosswave.runtime import temporary_default_setting
from crosswave.sinks.files import MAX_OPEN_FILES_KEY


def test_temporary_default_is_unset_when_outermost_context_exits(spark):
    with pytest.raises(ZeroDivisionError), temporary_default_setting(
        spark, MAX_OPEN_FILES_KEY, 5
    ):
        with temporary_default_setting(spark, MAX_OPEN_FILES_KEY, 5):
            pass
        assert spark.conf.get(MAX_OPEN_FILES_KEY) == "5"
        raise ZeroDivisionError
    assert spark.conf.get(MAX_OPEN_FILES_KEY, None) is None


def test_temporary_default_does_not_override_session_config(spark):
    spark.conf.set(MAX_OPEN_FILES_KEY, 2)
    try:
        with temporary_default_setting(spark, MAX_OPEN_FILES_KEY, 5):
            assert spark.conf.get(MAX_OPEN_FILES_KEY) == "2"
        assert spark.conf.get(MAX_OPEN_FILES_KEY) == "2"
    finally:
        spark.conf.unset(MAX_OPEN_FILES_KEY)
