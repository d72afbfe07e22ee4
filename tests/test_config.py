"""Shared folders come from the session."""

from saleslake.config import RECOMMENDED_SETTINGS, run_dir, shared_dir


def test_shared_dir_follows_the_session(spark):
    folder = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert folder == configured.rstrip("/")
    else:
        assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_each_run_gets_its_own_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))


def test_recommended_settings_keep_adaptive_execution_and_no_ui():
    assert RECOMMENDED_SETTINGS["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_SETTINGS["spark.ui.enabled"] == "false"
