"""Fetch URLs in bulk, over HTTP or from recorded responses.

A *fetcher* takes a DataFrame with a ``url`` column, which may contain duplicates, and returns at most one row of
`RESPONSE_COLUMNS` per URL. A missing row or a null status means that no response was received.
"""

import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.operators.grouping import union_extracts
from airledger.operators.joins import fits_broadcast, lazy_salted_join
from airledger.session import checkpoint
from airledger.sources.store import Table

RESPONSE_COLUMNS = ("url", "http_status", "content_type", "body")

# Only complete responses are used. Status 206 indicates a truncated file and counts as a failure.
SUCCEEDED = "http_status <=> 200"

Fetcher = Callable[[DataFrame], DataFrame]

# Low enough to avoid overloading a single site. A crawl over many sites can use one connection per cluster core.
CONNECTIONS = 8

_WORTH_RETRYING = (None, 429, 500, 502, 503, 504)
_PASSING_FAILURE = f"(http_status IS NULL OR http_status IN {_WORTH_RETRYING[1:]})"
_URL_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"


class HttpResponse(NamedTuple):
    """An HTTP response. The default values mean that no response was received."""

    http_status: int | None = None
    content_type: str | None = None
    content: bytes | None = None
    charset: str = "utf-8"

    def text(self) -> str | None:
        """Decode the content as text, falling back to UTF-8 if the charset is unknown."""
        if self.content is None:
            return None
        try:
            return self.content.decode(self.charset, errors="replace")
        except LookupError:
            return self.content.decode(errors="replace")


class HttpSession:
    """An HTTP client that keeps cookies and retries transient failures. It never raises for a bad URL."""

    def __init__(self, timeout: float = 60, attempts: int = 3, pause: float = 1):
        self.timeout = timeout
        self.attempts = attempts
        self.pause = pause
        self.opener = urllib.request.build_opener(urllib.request.HTTPCookieProcessor())

    def send(self, url: str, form: Mapping[str, str] | None = None) -> HttpResponse:
        """GET a URL, or POST a form to it. Links come from untrusted pages, so only HTTP(S) URLs are followed."""
        if not url.lower().startswith(("http://", "https://")):
            return HttpResponse()
        response = self._send_once(url, form)
        for retry in range(self.attempts - 1):
            if response.http_status not in _WORTH_RETRYING:
                break
            time.sleep(self.pause * 2**retry)
            response = self._send_once(url, form)
        return response

    def _send_once(self, url: str, form: Mapping[str, str] | None) -> HttpResponse:
        data = None if form is None else urllib.parse.urlencode(form).encode()
        try:
            with self.opener.open(
                urllib.parse.quote(url, _URL_CHARACTERS), data, self.timeout
            ) as response:
                charset = response.headers.get_content_charset("utf-8")
                return HttpResponse(
                    response.status,
                    response.headers.get_content_type(),
                    response.read(),
                    charset,
                )
        except urllib.error.HTTPError as error:
            return HttpResponse(error.code)
        except (OSError, HTTPException, ValueError):
            return HttpResponse()


@dataclass(frozen=True)
class Web:
    """Sends live HTTP requests from the executors, using at most ``connections`` concurrent connections."""

    connections: int = CONNECTIONS
    open_session: Callable[[], HttpSession] = HttpSession

    def pages(self, urls_df: DataFrame) -> DataFrame:
        """Fetch each distinct URL and return responses with text bodies."""
        return self._get(urls_df, HttpResponse.text, "string")

    def files(self, urls_df: DataFrame) -> DataFrame:
        """Fetch each distinct URL and return responses with binary bodies."""
        return self._get(urls_df, lambda response: response.content, "binary")

    def _get(
        self,
        urls_df: DataFrame,
        body: Callable[[HttpResponse], str | bytes | None],
        body_type: str,
    ) -> DataFrame:
        def fetch_url(session: HttpSession, request: dict) -> dict:
            response = session.send(request["url"])
            return {**request, **response._asdict(), "body": body(response)}

        schema = f"url string, http_status int, content_type string, body {body_type}"
        return self.exchange(urls_df.select("url").distinct(), fetch_url, schema)

    def exchange(
        self,
        requests_df: DataFrame,
        send_request: Callable[[HttpSession, dict], dict],
        schema: str,
    ) -> DataFrame:
        """Map each request row to a response row. The result is checkpointed, so reusing it resends no requests."""
        response_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(response_schema)
        open_session = self.open_session

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            session = open_session()
            for batch in batches:
                for request in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        [send_request(session, request)], arrow_schema
                    )

        return checkpoint(
            requests_df.repartition(self.connections).mapInArrow(
                fetch_partition, response_schema
            )
        )


def recorded(responses_df: DataFrame) -> Fetcher:
    """Return a fetcher that looks up recorded responses by exact URL match."""

    def look_up(urls_df: DataFrame) -> DataFrame:
        requested_df = urls_df.select("url")
        requested_df = (
            broadcast(requested_df)
            if fits_broadcast(requested_df)
            else requested_df.distinct()
        )
        return responses_df.select(*RESPONSE_COLUMNS).join(
            requested_df, "url", "left_semi"
        )

    return look_up


def with_http_status(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Add each request's ``http_status``. The join may be skewed, as all of a portal's stations can share a ``url``."""
    joined_df = lazy_salted_join(
        requests_df, responses_df.select("url", "http_status"), ["url"], "left"
    )
    return joined_df.select(*requests_df.columns, "http_status")


class CachingFetcher:
    """A fetcher that caches every result, including failures, and never refetches a cached URL.

    Uncached URLs are fetched in batches of about ``urls_per_write``, so an interruption loses at most one batch.
    With ``retry``, transient failures such as a timeout or status 503 are returned but not cached, so the
    next run retries them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: Fetcher,
        urls_per_write: int = 1_000_000,
        retry: bool = False,
    ):
        self.table = Table(spark, path)
        self.source = source
        self.urls_per_write = urls_per_write
        self.is_final = f"NOT {_PASSING_FAILURE}" if retry else "true"

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        uncached_df = urls_df.select("url").distinct()
        cache_exists = self.table.exists()
        if cache_exists:
            uncached_df = uncached_df.join(
                self.table.read().where(self.is_final).select("url"), "url", "left_anti"
            )
        uncached_df = checkpoint(uncached_df)
        num_batches = max(
            math.ceil(uncached_df.count() / self.urls_per_write),
            0 if cache_exists else 1,
        )
        transient_failure_dfs = []
        for batch_index in range(num_batches):
            batch_df = uncached_df.where(
                f"pmod(xxhash64(url), {num_batches}) = {batch_index}"
            )
            responses_df = batch_df.join(self.source(batch_df), "url", "left")
            self.table.append(responses_df.where(self.is_final))
            transient_failure_dfs.append(responses_df.where(f"NOT {self.is_final}"))
        return recorded(
            union_extracts(
                [self.table.read().where(self.is_final), *transient_failure_dfs]
            )
        )(urls_df)

    def inventory(self) -> DataFrame:
        """Return every cached URL with its status and the size and SHA-256 digest of its body."""
        return self.table.read().selectExpr(
            "url",
            "http_status",
            "bigint(octet_length(body)) AS body_bytes",
            "sha2(body, 256) AS body_sha256",
        )
