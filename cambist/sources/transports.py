"""Transports that fetch responses for URLs.

A transport takes a DataFrame of distinct ``url`` values and returns ``url, http_status,
elapsed_ms, body``. A URL without a response has either no row or a null status. A transport
may also report error details in ``error_text`` and flag timeouts in ``timed_out``.
"""

import time
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[DataFrame], DataFrame]

_ATTEMPTS_SCHEMA = "url string, elapsed_ms int, http_status int, body string, error_text string, timed_out boolean"


def recorded_transport(responses: DataFrame) -> Transport:
    """Return a transport that serves one recorded response per URL, for replays and tests."""
    return lambda urls: responses.join(urls, "url", "left_semi")


def http_transport(
    connections: int = 16, timeout_s: float = 30, open_url: Callable = urlopen
) -> Transport:
    """GET each URL from the executors, at most ``connections`` at a time, without retries.

    Override ``open_url`` to add headers, credentials or a proxy. URLs come from input data, so
    any with a scheme other than HTTP or HTTPS are skipped.
    """

    # Nested so that Spark serializes them by value and executors don't need this package.
    def fetch_url(url: str) -> tuple:
        try:
            with open_url(url, timeout=timeout_s) as response:
                body = response.read().decode("utf-8-sig", errors="replace")
                return response.status, body, None, False
        except HTTPError as error:
            return error.code, None, str(error), False
        except (OSError, HTTPException, ValueError) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            return None, None, f"{type(error).__name__}: {error}", timed_out

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for url in (url for batch in batches for url in batch["url"]):
            start_time = time.monotonic()
            result = fetch_url(url)
            yield pd.DataFrame(
                [(url, int((time.monotonic() - start_time) * 1000), *result)]
            )

    def transport(urls: DataFrame) -> DataFrame:
        http_urls = urls.where(F.col("url").rlike("(?i)^https?://"))
        return http_urls.repartition(connections, "url").mapInPandas(
            fetch_partition, _ATTEMPTS_SCHEMA
        )

    return transport
