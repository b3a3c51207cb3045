"""Tests for crawling and CSV reading. All sites and responses are stubbed, so no network requests are made."""

import io
import random
import re
import string
import urllib.error
from email.message import Message
from types import SimpleNamespace
from urllib.response import addinfourl

import pytest
from airledger.networks import QLD
from airledger.sources import web
from airledger.sources.tables import read_table
from tests.support import assert_rows_equal, make_dataframe


@pytest.mark.parametrize(
    ("retry", "later"), [(True, [200, 200, 404]), (False, [503, None, 404])]
)
def test_cache_refetches_transient_failures_only_when_retry_is_enabled(
    spark, output, retry, later
):
    schema = "url string, http_status int, content_type string, body string"
    urls = ["busy", "down", "gone"]
    for statuses, expected in (
        ([503, None, 404], [503, None, 404]),
        ([200, 200, 200], later),
    ):
        recorded_df = make_dataframe(
            spark,
            schema,
            [(url, status, None, None) for url, status in zip(urls, statuses)],
        )
        responses = web.CachingFetcher(
            spark, output, web.recorded(recorded_df), retry=retry
        )(recorded_df.select("url"))
        assert_rows_equal(responses.select("url", "http_status"), zip(urls, expected))


def make_stub_session(*outcomes):
    """Return a stub session that replays the given statuses or exceptions in order, and its request log."""
    session = web.HttpSession(pause=0)
    pending = list(outcomes)
    sent_requests = []

    def open_url(url, data, timeout):
        sent_requests.append((url, data))
        outcome = pending.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        headers = Message()
        headers["Content-Type"] = "text/csv; charset=latin-1"
        if outcome >= 400:
            raise urllib.error.HTTPError(url, outcome, "refused", headers, None)
        return addinfourl(io.BytesIO("µg".encode("latin-1")), headers, url, outcome)

    session.opener = SimpleNamespace(open=open_url)
    return session, sent_requests


def test_retries_transient_failures_and_reports_permanent_failures():
    session, sent_requests = make_stub_session(503, TimeoutError(), 200)
    response = session.send("https://a.example/x y?q=1", {"Start date": "01/01/2019"})
    assert (response.http_status, response.content_type, response.text()) == (
        200,
        "text/csv",
        "µg",
    )
    assert (
        sent_requests
        == [("https://a.example/x%20y?q=1", b"Start+date=01%2F01%2F2019")] * 3
    )
    assert make_stub_session(404)[0].send("https://a.example").http_status == 404
    assert (
        make_stub_session(OSError(), OSError(), OSError())[0].send("https://a.example")
        == web.HttpResponse()
    )


def test_links_to_local_files_are_not_followed():
    session, sent_requests = make_stub_session()
    assert (
        session.send("file:///etc/hostname")
        == session.send("relative/link")
        == web.HttpResponse()
    )
    assert not sent_requests


def test_live_fetcher_requests_each_url_once_across_actions(spark, tmp_path):
    log = tmp_path / "requests.log"

    class LoggingSession:
        def send(self, url, form=None):
            with log.open("a") as file:
                file.write(f"{url}\n")
            return (
                web.HttpResponse(200, "text/html", url.encode())
                if url != "down"
                else web.HttpResponse()
            )

    responses = web.Web(2, LoggingSession).pages(
        make_dataframe(spark, "url string", [("a",), ("a",), ("down",)])
    )
    for _ in range(2):
        assert_rows_equal(
            responses, [("a", 200, "text/html", "a"), ("down", None, None, None)]
        )
    assert sorted(log.read_text().split()) == ["a", "down"]


@pytest.fixture
def csv_folder(tmp_path):
    folder = tmp_path / "downloads"
    folder.mkdir()
    (folder / "a b.csv").write_text(
        "Date,Time,PM10 (ug/m^3),PM2.5 (ug/m^3)\n1/1/2019,0:00,10,4\n"
    )
    (folder / "c.csv").write_text(
        'PM2.5 (ug/m^3),Notes,Time,Date,PM10 (ug/m^3)\r\n5,"x, ""y""",1:00,2/1/2019,n/a\r\n'
    )
    (folder / "d.csv").write_bytes(b"Date,\xff\n1/1/2019,1\n")
    (folder / "notes.txt").write_text("Date,Time\n1/1/2019,0:00\n")
    return folder
