from fleetlens.session import recommended_conf


def test_partitions_follow_input_volume():
    conf = recommended_conf(input_gb=1024, target_partition_mb=256, cores=64)
    assert conf["spark.sql.shuffle.partitions"] == "4096"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert recommended_conf(input_gb=0.001, cores=8)["spark.sql.shuffle.partitions"] == "8"
