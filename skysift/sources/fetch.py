"""Fetching files by address with retries, inside Spark tasks.

Each task fetches the addresses of its partition one by one: up to
`attempts` tries with the given waits between them and a timeout per
try. An address that does not exist fails at once (retrying cannot
help); other errors are retried. Every address ends with a status row,
so one failure never stops the batch. The partition count bounds how
many fetches run at the same time.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_DDL = "address string, status string, attempts int, length long, content binary, error string"


class NotFound(Exception):
    """The address names nothing; retrying will not help."""


def default_opener(address: str, timeout: float) -> bytes:
    """Read `address` (a local path, file:, http: or https: URL)."""
    if address.startswith("file:") or "://" not in address:
        path = address[5:] if address.startswith("file:") else address
        while path.startswith("//"):
            path = path[1:]
        try:
            with open(path, "rb") as fh:
                return fh.read()
        except FileNotFoundError as exc:
            raise NotFound(str(exc)) from exc
    try:
        with urllib.request.urlopen(address, timeout=timeout) as resp:
            return resp.read()
    except urllib.error.HTTPError as exc:
        if exc.code in (404, 410):
            raise NotFound(str(exc)) from exc
        raise


def fetch_one(address: str, opener: Callable[[str, float], bytes], attempts: int, waits: tuple[float, ...],
              timeout: float, sleep: Callable[[float], None] = time.sleep) -> tuple:
    """(status, attempts used, content, error) for one address."""
    error = None
    for k in range(1, attempts + 1):
        try:
            return "ok", k, opener(address, timeout), None
        except NotFound as exc:
            return "missing", k, None, str(exc)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if k < attempts:
                sleep(waits[min(k - 1, len(waits) - 1)])
    return "failed", attempts, None, error


def fetch(addresses: DataFrame, attempts: int = 3, waits: tuple[float, ...] = (5.0, 10.0), timeout: float = 60.0,
          opener: Callable[[str, float], bytes] = default_opener, address_col: str = "address",
          parallelism: int = 64) -> DataFrame:
    """One status row (and the content when fetched) per distinct address.

    `parallelism` is the number of tasks, each fetching one address at a
    time. It is explicit because address rows are tiny: partitions sized
    by their bytes would put them all into one task.
    """
    distinct = addresses.select(F.col(address_col).alias("address")).distinct().repartition(parallelism)

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for addr in pdf["address"]:
                status, used, content, err = fetch_one(addr, opener, attempts, waits, timeout)
                out.append((addr, status, used, None if content is None else len(content), content, err))
            yield pd.DataFrame(out, columns=["address", "status", "attempts", "length", "content", "error"])

    return distinct.mapInPandas(part, FETCH_DDL)
