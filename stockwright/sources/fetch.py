"""Fetching one vendor payload per symbol, in parallel, with bounded retries.

The universe is spread over tasks and each task fetches its symbols with a
``transport``: a function from URL to (status, headers, body). A 429 reply
waits for its ``Retry-After`` (capped) and tries again; other failures
retry with a short backoff; every symbol gets at most ``max_attempts``
requests and ends up as one row with its last status, so a failing symbol
never stops the others. The default transport serves ``http(s)://`` and
``file://`` URLs (a folder URL reads the files inside it, in name order).

Payloads can be larger than a task's memory. The body of a reply is either a
string or an open text file, and a long one becomes several rows.
"""

from __future__ import annotations

import codecs
import io
import os
import shutil
import sys
import tempfile
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from email.utils import parsedate_to_datetime
from typing import TextIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions import url_for

Transport = Callable[[str], tuple[int, dict, str | TextIO]]

FETCH_SCHEMA = "symbol string, url string, status int, attempts int, body string, part int"
PART_CHARS = 4 << 20

# The task function and its helpers travel to the executors by value, so
# they run where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _copy(source: TextIO, body: TextIO) -> None:
    shutil.copyfileobj(source, body, 1 << 20)


def default_transport(url: str, timeout: float = 30.0) -> tuple[int, dict, str | TextIO]:
    """A body of more than ``PART_CHARS`` bytes is kept in a temporary file, which goes when it is closed."""
    parsed = urllib.parse.urlparse(url)
    body = tempfile.SpooledTemporaryFile(PART_CHARS, "w+", encoding="utf-8", newline="")
    if parsed.scheme == "file":
        path = urllib.parse.unquote(parsed.path)
        if not os.path.exists(path):
            return 404, {}, ""
        names = [path]
        if os.path.isdir(path):
            names = [os.path.join(path, n) for n in sorted(os.listdir(path)) if not n.startswith((".", "_"))]
        for n in names:
            with open(n, encoding="utf-8") as fh:
                _copy(fh, body)
        body.seek(0)
        return 200, {}, body
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            _copy(codecs.getreader("utf-8")(resp), body)
            if resp.length:
                raise ConnectionError(f"{resp.length} bytes of the reply are missing")
            body.seek(0)
            return resp.status, dict(resp.headers), body
    except urllib.error.HTTPError as err:
        return err.code, dict(err.headers or {}), ""


def parts(body: str | TextIO | None) -> Iterator[str | None]:
    """The text of a body in pieces of ``PART_CHARS`` characters; one piece where there is none."""
    if body is None:
        yield None
        return
    with io.StringIO(body, newline="") if isinstance(body, str) else body as text:
        yield text.read(PART_CHARS)
        while piece := text.read(PART_CHARS):
            yield piece


def retry_after(value: str | None) -> float:
    """Seconds to wait for a Retry-After header, which holds seconds or a date; 1 when it holds neither."""
    try:
        return max(0.0, float(value))
    except (TypeError, ValueError):
        pass
    try:
        return max(0.0, parsedate_to_datetime(value).timestamp() - time.time())
    except (TypeError, ValueError):
        return 1.0


def fetch_one(url: str, transport: Transport, max_attempts: int, max_wait: float,
              sleep: Callable[[float], None] = time.sleep, max_limited: int = 100) -> tuple[int, int, str | TextIO | None]:
    """(status, attempts, body) of one URL under the retry rules.

    A rate limit (429) is waited out in full, up to ``max_limited`` times, and uses up none of the
    ``max_attempts`` for other failures, whose waits grow up to ``max_wait``."""
    failed = limited = 0
    while True:
        attempt = failed + limited + 1
        try:
            status, headers, text = transport(url)
        except OSError:
            status, headers, text = -1, {}, None
        if status == 200:
            return status, attempt, text
        if status == 404:
            return status, attempt, None
        if status == 429:
            limited += 1
            delay = retry_after(headers.get("Retry-After") or headers.get("retry-after"))
        else:
            failed += 1
            delay = min(2.0 ** (failed - 1), max_wait)
        if failed == max_attempts or limited > max_limited:
            return status, attempt, None
        sleep(delay)


def fetch_payloads(universe: DataFrame, url_template: str, transport: Transport | None = None,
                   tasks: int | None = None, max_attempts: int = 5, max_wait: float = 60.0) -> DataFrame:
    """(symbol, url, status, attempts, body, part): one row per symbol of
    ``universe``. ``url_template`` holds a ``{symbol}`` slot, filled with the
    URL-encoded symbol. ``tasks`` spreads the symbols over that many tasks.
    A body of more than ``PART_CHARS`` characters continues in further rows, numbered by ``part`` from 0."""
    fetch = transport or default_transport
    urls = universe.select("symbol", url_for(url_template, F.col("symbol")).alias("url"))
    if tasks:
        urls = urls.repartition(tasks, "symbol")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["symbol", "url", "status", "attempts", "body", "part"]
        for b in batches:
            out, size = [], 0
            for s, u in zip(b["symbol"], b["url"]):
                status, attempts, body = fetch_one(u, fetch, max_attempts, max_wait)
                for i, text in enumerate(parts(body)):
                    out.append((s, u, status, attempts, text, i))
                    size += len(text or "")
                    if size >= PART_CHARS:
                        yield pd.DataFrame(out, columns=columns)
                        out, size = [], 0
            yield pd.DataFrame(out, columns=columns)

    return urls.mapInPandas(run, FETCH_SCHEMA)
