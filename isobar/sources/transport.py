"""Fetch forecast bodies through an injected transport, on the executors.

A transport is a callable ``(url, place_id, round, attempt, timeout)`` that
returns ``(status, body)`` or raises ``TimeoutError``. A scheduled poll also
passes ``due``, the time it is due in epoch seconds. The credential is
added by the transport at send time, so it never enters a plan, a URL column
or a stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[..., tuple[int, str]]

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


class HttpTransport:
    """HTTPS GET with a per-request timeout; appends the credential when sending."""

    def __init__(self, api_key: str, key_param: str = "appid"):
        self._api_key = api_key
        self._key_param = key_param

    def __call__(self, url: str, place_id: int, round_: int, attempt: int, timeout: float, due: int | None = None) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        full = f"{url}&{self._key_param}={self._api_key}"
        try:
            with urllib.request.urlopen(full, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError) as err:  # no connection counts as a timeout
            raise TimeoutError(str(err)) from err

    def __repr__(self) -> str:
        return "HttpTransport(<credential hidden>)"


def fetch_one(transport: Transport, url: str, place_id: int, round_: int, max_attempts: int, timeout: float):
    """One request with bounded retries: a timeout is retried, a status never."""
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = transport(url, place_id, round_, attempt, timeout)
            return status, attempt, body
        except TimeoutError:
            continue
    return None, max_attempts, None


def fetch(
    requests: DataFrame,
    transport: Transport,
    concurrency: int,
    max_attempts: int = 3,
    timeout: float = 10.0,
) -> DataFrame:
    """Fetch one body per row of ``requests`` (place_id, round, url).

    Rows are spread over ``concurrency`` partitions and each task sends its
    requests one after another, so at most ``concurrency`` requests are in
    flight across the cluster.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for place_id, round_, url in zip(pdf["place_id"], pdf["round"], pdf["url"]):
                status, attempts, body = fetch_one(transport, url, int(place_id), int(round_), max_attempts, timeout)
                out.append((int(place_id), int(round_), status, attempts, body))
            frame = pd.DataFrame(out, columns=["place_id", "round", "status", "attempts", "body"])
            yield frame.astype({"status": "Int32", "attempts": "int32", "round": "int32"})

    return requests.select("place_id", "round", "url").repartition(concurrency).mapInPandas(run, FETCH_SCHEMA)
