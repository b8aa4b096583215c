"""Tests for context managers that temporarily override Spark session settings."""

from demarc.workspace import cap_size_setting, setting


def test_overlapping_contexts_restore_original_setting(spark):
    key = "demarc.test.setting"
    first = setting(spark, key, "first")
    second = setting(spark, key, "second")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "second"
    assert spark.conf.get(key, None) is None


def test_cap_size_setting_only_lowers_value(spark):
    key = "spark.sql.files.openCostInBytes"
    with setting(spark, key, "2k"):
        for max_bytes, expected in ((1024, "1024"), (4096, "2048")):
            with cap_size_setting(spark, key, max_bytes):
                assert spark.conf.get(key) == expected
        assert spark.conf.get(key) == "2k"
