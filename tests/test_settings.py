"""Tests for temporarily applying default Spark session settings."""

import pytest

from scorebook.settings import default_setting

CONF_KEY = "spark.sql.files.maxRecordsPerFile"


def test_default_stays_set_until_last_context_exits(spark):
    first_context = default_setting(spark, CONF_KEY, "7")
    second_context = default_setting(spark, CONF_KEY, "7")
    first_context.__enter__()
    with pytest.raises(KeyError), second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(CONF_KEY) == "7"
        raise KeyError
    assert spark.conf.get(CONF_KEY, None) is None


def test_default_does_not_override_explicit_session_value(spark):
    session = spark.newSession()
    session.conf.set(CONF_KEY, "3")
    with default_setting(session, CONF_KEY, "7"):
        assert session.conf.get(CONF_KEY) == "3"
    assert session.conf.get(CONF_KEY) == "3"
