import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from viewrank.plans import topics, users
from viewrank.sources.schemas import  USER_UPDATES
from viewrank.sources.tables import read_table
from viewrank.streaming import decode_stream, kept_table, user_table


def _land(spark, df, folder, parts, order_col):
    """Write `df` as `parts` files under `folder`, split by ranges of `order_col`; return the file folders."""
    pdf = df.toPandas().sort_values(order_col).reset_index(drop=True)
    n = len(pdf)
    chunks = [pdf.iloc[i * n // parts : (i + 1) * n // parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part-{i}"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_registered_decode_stream(spark, odd):
    assert spark_rows(decode_stream.decode_topic_stream(spark, odd)) == spark_rows(
        topics.decode_pageview_records(spark, odd))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_users_merge_and_stream_equal_latest(spark, request, which):
    base = request.getfixturevalue(which)
    want = spark_rows(users.users_latest(spark, base))
    assert spark_rows(user_table.users_merge(spark, base)) == want
    assert spark_rows(user_table.users_latest_stream(spark, base)) == want


def test_merge_batches_and_reruns_do_not_change_result(spark, odd, tmp_path):
    updates = read_table(spark, odd, "user_updates")
    want = spark_rows(users.users_latest(spark, odd))
    for batches in (1, 3, 7):
        root = str(tmp_path / f"b{batches}")
        assert spark_rows(user_table.merge_in_batches(spark, updates, root, batches)) == want
        before = kept_table.bucket_versions(spark, root)
        assert spark_rows(user_table.merge_in_batches(spark, updates, root, batches)) == want
        assert kept_table.bucket_versions(spark, root) == before


def test_small_batch_leaves_other_buckets_alone(spark, odd, tmp_path):
    updates, root = read_table(spark, odd, "user_updates"), str(tmp_path / "table")
    user_table.apply_changes(spark, root, updates, 0)
    before = kept_table.bucket_versions(spark, root)
    one = updates.where(F.col("gender").isNotNull()).limit(1).withColumn("offset", F.lit(10**9)).withColumn("gender", F.lit("changed"))
    user_table.apply_changes(spark, root, one, 1)
    after = kept_table.bucket_versions(spark, root)
    assert len(before) > 1 and sum(after[bucket] != before[bucket] for bucket in before) == 1
    assert user_table.users(spark, root).where("gender = 'changed'").count() == 1


def test_merge_order_does_not_matter(spark, odd, tmp_path):
    """Newer changes applied before older ones still leave the newest change in place."""
    updates = read_table(spark, odd, "user_updates")
    root = str(tmp_path / "rev")
    hi = updates.agg(F.max("offset")).first()[0]
    user_table.apply_changes(spark, root, updates.where(F.col("offset") > hi // 2), 0)
    user_table.apply_changes(spark, root, updates.where(F.col("offset") <= hi // 2), 1)
    assert spark_rows(user_table.users(spark, root)) == spark_rows(users.users_latest(spark, odd))


def test_users_stream_restarts(spark, odd, tmp_path):
    landing, root, cp = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "cp")
    staged = _land(spark, read_table(spark, odd, "user_updates"), str(tmp_path / "staged"), 3, "offset")
    for i, path in enumerate(staged):
        shutil.copytree(path, f"{landing}/batch-{i}")
        stream = spark.readStream.schema(USER_UPDATES).option("recursiveFileLookup", "true").parquet(landing)
        user_table.start_users_stream(spark, stream, root, cp).awaitTermination()
    assert spark_rows(user_table.users(spark, root)) == spark_rows(users.users_latest(spark, odd))


def test_merge_resumes_after_a_stop_at_any_batch(spark, odd, tmp_path, monkeypatch):
    """A stop before a batch's commit leaves its buckets written but unused."""
    updates = read_table(spark, odd, "user_updates")
    want = spark_rows(users.users_latest(spark, odd))
    write = kept_table.storage.write_version
    for stop in range(3):
        root, writes = str(tmp_path / f"stop{stop}"), []

        def failing(rows, path, version):
            if len(writes) == stop:
                raise RuntimeError("stopped")
            writes.append(version)
            write(rows, path, version)

        monkeypatch.setattr(kept_table.storage, "write_version", failing)
        with pytest.raises(RuntimeError):
            user_table.merge_in_batches(spark, updates, root, 3)
        monkeypatch.setattr(kept_table.storage, "write_version", write)
        assert spark_rows(user_table.merge_in_batches(spark, updates, root, 3)) == want
