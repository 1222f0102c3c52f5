"""Work-folder resolution and session settings."""

from scrutin import session


def test_shared_root_comes_from_the_session(spark):
    root = session.shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = session.fresh_folder(spark, "job"), session.fresh_folder(spark, "job")
    assert a != b and a.startswith(root + "/job-")


def test_local_fallback_registers_a_checkpoint_dir(spark, monkeypatch):
    conf = spark.conf
    original = conf.get

    def without_setting(key, default=None):
        return default if key == "spark.checkpoint.dir" else original(key, default)

    monkeypatch.setattr(type(conf), "get", lambda self, key, default=None: without_setting(key, default))
    root = session.shared_root(spark)
    assert root == spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def test_ensure_utc(spark):
    session.ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_bounded_runs_restore_session_settings(spark, sf_small):
    from scrutin.plans import counting

    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.streaming.noDataMicroBatches.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        counts = {r.error_reason: r.rejected_count for r in counting.running_rejections_by_reason(spark, sf_small).collect()}
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
        assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == before["spark.sql.streaming.noDataMicroBatches.enabled"]
        assert sum(counts.values()) > 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before["spark.sql.shuffle.partitions"])
