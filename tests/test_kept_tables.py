import shutil

import pytest
from pyspark.sql import functions as F

from tests.brute_views import decode_framed, decode_json_view
from tests.compare import spark_rows
from viewrank.sources.tables import read_table
from viewrank.streaming import kept_table
from viewrank.streaming.producer_feed import recover_set_aside_views
from viewrank.streaming.ranking_table import OUTPUT_RECORD, compact, compact_rankings


def _last_rankings(records):
    schemas, last, out = {41: OUTPUT_RECORD.schema}, {}, set()
    decoded = [(r["batch_id"], r["key"], r["rank"], decode_framed(bytes(r["value"]), schemas)) for r in records]
    for batch, key, _, found in decoded:
        if found:
            last[key] = max(batch, last.get(key, batch))
    for batch, key, rank, found in decoded:
        if found and batch == last[key]:
            out.add((key, rank, *found[1].values(), batch))
    return sorted(out)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_last_ranking_per_key_stays(spark, request, which):
    base = request.getfixturevalue(which)
    want = _last_rankings(read_table(spark, base, "ranking_log").collect())
    assert want and sorted(spark_rows(compact_rankings(spark, base))) == want


def test_compaction_goes_on_after_a_stop(spark, small, tmp_path):
    """The second run finds half of the newest batch merged; the number of folders to read stays that of the buckets."""
    log, root = read_table(spark, small, "ranking_log"), str(tmp_path)
    middle = log.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    compact(spark, log.where((F.col("batch_id") < middle) | ((F.col("batch_id") == middle) & (F.col("rank") % 2 == 0))), root, runs=3)
    found = compact(spark, log, root, runs=5)
    assert sorted(spark_rows(found)) == _last_rankings(log.collect())
    assert len({path.rsplit("/", 1)[0] for path in found.inputFiles()}) <= kept_table.BUCKETS
    assert len(kept_table.versions(spark, root)) > 5


def test_number_of_buckets_is_kept_with_the_table(spark, tmp_path):
    rows = spark.range(100).select("id", F.lit(1).alias("n"))
    for version, buckets in ((0, 3), (1, 50)):
        kept_table.merge(spark, str(tmp_path), rows, "id", lambda r: r.groupBy("id").agg(F.sum("n").cast("int").alias("n")), version, buckets)
    found = kept_table.current_rows(spark, str(tmp_path), "id long, n int")
    assert found.where("n = 2").count() == 100 and len({p.rsplit("/", 1)[0] for p in found.inputFiles()}) == 3


def _producer_views(records, schemas):
    out = []
    for r in records:
        framed = decode_framed(bytes(r["value"]), {k: v["schema"] for k, v in schemas.items()})
        schema_id, found = framed or (None, decode_json_view(bytes(r["value"])))
        if found is not None:
            aside = schema_id is None or schemas[schema_id]["registered_at"] > r["timestamp"]
            fields = [found.get(n) for n in ("pageview_id", "view_time", "user_id", "page_id", "referrer")]
            out.append((r["partition"], r["offset"], *fields, schema_id, aside))
    return sorted(out)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_set_aside_views_are_recovered(spark, request, which):
    base = request.getfixturevalue(which)
    schemas = {r["schema_id"]: r for r in read_table(spark, base, "schema_log").collect()}
    want = _producer_views(read_table(spark, base, "producer_log").collect(), schemas)
    found = recover_set_aside_views(spark, base)
    rows = found.select("partition", "offset", "pageview_id", "view_time", "user_id", "page_id", "referrer", "schema_id", "set_aside")
    assert want and sorted(map(tuple, rows.collect())) == want
