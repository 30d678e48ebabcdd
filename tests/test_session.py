from nightload.session import checkpoint_dir, work_dir


def test_work_dirs_live_under_the_session_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "load"), work_dir(spark, "load")
    assert a != b and a.startswith(root.rstrip("/") + "/nightload-load-")
