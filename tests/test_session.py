"""The shared checkpoint folder comes from the session's setting."""

from geotrips.session import checkpoint_root, workspace


def test_checkpoint_root_follows_the_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert checkpoint_root(spark) == root


def test_workspaces_are_fresh_folders_under_the_root(spark):
    a, b = workspace(spark, "job"), workspace(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark) + "/geotrips/job-")
