"""Rain windows kept while records stream in."""

from __future__ import annotations

import datetime as dt

from isobar.sources.messages import stream_messages
from isobar.streaming import monitors
from tests.helpers import records


def test_windows_follow_revisions_and_are_aggregated_by_spark_itself(spark, tmp_path):
    # Made-up nowcasts of two minutes in one window and one in the next; a later record revises the first minute.
    start = 1775433600
    body = '{"lat": 1, "lon": 2, "minutely": [%s]}'
    minute = lambda at, rate: f'{{"dt": {start + at}, "precipitation": {rate}}}'
    first = body % ", ".join([minute(0, 3), minute(60, 1), minute(600, 4)])
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/rain"
    rows = []
    for offset, text in ((1, first), (2, body % minute(0, 2)), (0, body % minute(600, 0))):
        at = [dt.datetime(2026, 4, 6, offset)]
        records(spark, [text], start_offset=offset, times=at).coalesce(1).write.mode("append").parquet(landing)
        monitors.start_rain_windows(stream_messages(spark, landing, 1), root, f"{tmp_path}/checkpoint").awaitTermination()
        rows.append(sorted((r.window_start.minute, r.n_minutes, r.max_precip, r.mean_precip) for r in monitors.rain_alerts(spark, root).collect()))
    assert rows == [[(0, 2, 3.0, 2.0), (10, 1, 4.0, 4.0)], [(10, 1, 4.0, 4.0)], [(10, 1, 4.0, 4.0)]]
    minutes = spark.createDataFrame([], "lat double, lon double, timestamp timestamp_ntz, precipitation double")
    # A call of Python for every window takes hours on a large feed.
    assert "Pandas" not in monitors.rain_windows(minutes)._jdf.queryExecution().toString()
