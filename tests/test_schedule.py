"""Scheduled polls: which are due, and that a restart neither skips nor repeats any."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from isobar.plans.acquisition import start_scheduled_publishing
from isobar.schemas import RECORD_ID
from isobar.sources.messages import read_messages
from isobar.sources.schedule import due_polls

times = st.integers(0, 5000)


@given(st.integers(1, 700), times, st.lists(times, min_size=2, max_size=6))
def test_every_poll_lies_between_two_offsets(interval, origin, cuts):
    cuts.sort()
    found = [n for a, b in zip(cuts, cuts[1:]) for n in due_polls(interval, origin, a, b)]
    assert found == [n for n in range(6000) if cuts[0] <= origin + n * interval < cuts[-1]]


def answer(url, place_id, number, attempt, timeout, due):
    """A made-up service that fails at first, and always for one place."""
    if attempt < 3 or place_id == 3:
        raise TimeoutError
    return 500 if place_id == 2 else 200, f"{url} {number} {due}"


def test_polls_are_published_once_over_restarts(spark, tmp_path):
    places = [(1, "XX:1", "a", 7), (2, "XX:2", "b", 60), (3, "XX:3", "c", 5)]
    spark.createDataFrame(places, "place_id long, key_text string, url string, interval_s int").write.parquet(f"{tmp_path}/places")
    for until in (1000, 1000, 1031, 1200):
        start_scheduled_publishing(
            spark, f"{tmp_path}/places", answer, "topic", f"{tmp_path}/checkpoint", folder=f"{tmp_path}/topic", origin=900, first=900, until=until, slice_s=50
        ).awaitTermination()
    found = read_messages(spark, f"{tmp_path}/topic")
    assert found.select(*RECORD_ID).distinct().count() == found.count()
    told = sorted((bytes(r.key).decode(), bytes(r.value).decode()) for r in found.collect())
    want = [(key, f"{url} {n} {900 + n * s}") for place, key, url, s in places if place < 3 for n in range(-(-300 // s))]
    assert told == sorted(want)
