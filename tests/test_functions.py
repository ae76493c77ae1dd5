import datetime as dt
from viewrank.sources.schemas import VIEWS
from viewrank.sources.tables import read_events, read_table


def test_read_events_round_trips_json_and_parquet(spark, small, tmp_path):
    views = read_table(spark, small, "pageviews")
    views.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(str(tmp_path / "json"))
    views.write.parquet(str(tmp_path / "parquet"))
    for fmt in ("json", "parquet"):
        back = read_events(spark, str(tmp_path / fmt), VIEWS, fmt)
        assert back.exceptAll(views).count() == 0 and views.exceptAll(back).count() == 0
    stream = read_events(spark, str(tmp_path / "parquet"), VIEWS, streaming=True, max_files_per_trigger=1)
    assert stream.isStreaming
