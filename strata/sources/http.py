"""HTTP GET of a table of requests, in parallel on the executors.

A request row has ``endpoint`` and ``query`` (URL query text).  A query value
written as ``ENVsecret`` is replaced inside the task by the environment
variable that ``secrets`` names for that parameter, so secrets never enter a
plan, a row or a log; a missing variable fails the task.  Responses keep the
query as given (with the placeholder), the status (NULL on timeout), the body
and the fetch time.  The number of partitions bounds the concurrency.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

SECRET_PLACEHOLDER = "ENVsecret"
RESPONSE_SCHEMA = "endpoint string, query string, status int, body string, fetched_at timestamp_ntz"

# A transport takes a full URL and a timeout and returns (status, body);
# (None, None) means the request timed out.
Transport = Callable[[str, float], tuple]


def urllib_transport(url: str, timeout: float) -> tuple:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (TimeoutError, urllib.error.URLError):
        return None, None


def fill_secrets(query: str, secrets: dict[str, str]) -> str:
    """Replace placeholder values by environment variables (inside a task only)."""
    pairs = urllib.parse.parse_qsl(query, keep_blank_values=True)
    out = []
    for key, value in pairs:
        if value == SECRET_PLACEHOLDER:
            var = secrets.get(key)
            secret = os.environ.get(var) if var else None
            if not secret:
                raise RuntimeError(f"secret for parameter '{key}' is not set")
            value = secret
        out.append((key, value))
    return urllib.parse.urlencode(out, safe=",")


def fetch_requests(
    requests: DataFrame,
    secrets: dict[str, str] | None = None,
    transport: Transport | None = None,
    timeout: float = 30.0,
    retries: int = 2,
    partitions: int | None = None,
) -> DataFrame:
    """GET every request row; one response row each."""
    secrets = dict(secrets or {})
    send = transport or urllib_transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for endpoint, query in zip(batch["endpoint"], batch["query"]):
                full = fill_secrets(query or "", secrets)
                url = f"{endpoint}?{full}" if full else endpoint
                status, body = None, None
                for attempt in range(retries + 1):
                    status, body = send(url, timeout)
                    if status is not None and status < 500 and status != 429:
                        break
                    if attempt < retries:
                        time.sleep(min(2**attempt, 10))
                out.append((endpoint, query, status, body, dt.datetime.now(dt.UTC).replace(tzinfo=None)))
            frame = pd.DataFrame(out, columns=["endpoint", "query", "status", "body", "fetched_at"])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    src = requests.select("endpoint", "query")
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(run, RESPONSE_SCHEMA)
