from __future__ import annotations

from leadline.llm import tasks


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    first = tasks._shuffle_cleanup(spark)
    second = tasks._shuffle_cleanup(spark)
    original_value = spark.conf.get(tasks._SHUFFLE_CLEANUP_CONF)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(tasks._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(tasks._SHUFFLE_CLEANUP_CONF) == original_value
