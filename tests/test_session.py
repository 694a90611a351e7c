"""Session settings: the shared checkpoint folder comes from the session, and cluster settings
scale with the cluster."""

from cohortlens.session import cluster_conf, ensure_checkpoint_dir, shared_folder


def test_checkpoint_folder_comes_from_the_session(spark, scratch):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.startswith(scratch)
    assert ensure_checkpoint_dir(spark) == configured
    assert spark.conf.get("spark.checkpoint.dir") == configured
    assert shared_folder(spark, "a", "b") == f"{configured}/a/b"


def test_cluster_settings_scale_with_cores():
    small, large = cluster_conf(64), cluster_conf(8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 2000
    assert int(large["spark.sql.shuffle.partitions"]) == 24000
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert "RocksDB" in large["spark.sql.streaming.stateStore.providerClass"]
