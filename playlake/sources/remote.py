"""Remote API calls made from executors.

Keys (listener ids, track ids) are spread over ``partitions`` tasks; each
task calls the transport for its keys with a small thread pool, so the
number of requests in flight is ``partitions * threads``.  Every call gives
a row - status, body and error - and a failed request never fails the task.
Spark may retry a task, so callers checkpoint the responses before using
them twice.  Credentials stay inside the transport and never reach a column.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code from this module runs in Python workers; ship it by value so workers
# need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Seconds to wait for one response.
DEFAULT_TIMEOUT = 10.0

# A transport takes (key, params, timeout) and returns (status, body, error).
Transport = Callable[[str, dict, float], tuple[int | None, str | None, str | None]]

RESPONSE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class HttpTransport:
    """GET ``url_template.format(key=...)`` with query ``params``.

    ``auth`` returns the Authorization header value when called, so a token
    can be refreshed on the executor instead of being shipped in the plan.
    """

    def __init__(self, url_template: str, auth: Callable[[], str] | None = None):
        self.url_template = url_template
        self.auth = auth

    def __call__(self, key: str, params: dict, timeout: float):
        url = self.url_template.format(key=urllib.parse.quote(str(key), safe=""))
        if params:
            url = f"{url}?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(url)
        if self.auth is not None:
            request.add_header("Authorization", self.auth())
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, body, f"{exc.code} {exc.reason}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"


def _call_all(transport: Transport, params: dict, timeout: float, threads: int):
    def call(key: str):
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body, error = transport(key, params, timeout)
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        return key, started, status, body, error

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                results = list(pool.map(call, batch["key"].astype(str).tolist()))
                frame = pd.DataFrame(results, columns=["key", "requested_at", "http_status", "body", "error"])
                frame["http_status"] = frame["http_status"].astype("Int32")
                yield frame

    return run


def fetch(
    keys: DataFrame,
    key_col: str,
    transport: Transport,
    params: dict | None = None,
    partitions: int = 8,
    threads: int = 4,
    timeout: float = DEFAULT_TIMEOUT,
) -> DataFrame:
    """One request per distinct key; returns ``key, requested_at,
    http_status, body, error`` per request."""
    distinct = keys.select(F.col(key_col).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()
    spread = distinct.repartition(partitions)
    return spread.mapInPandas(_call_all(transport, dict(params or {}), timeout, threads), RESPONSE)
