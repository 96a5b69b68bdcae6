"""Paginated REST extraction: cursor chains, their rules, and their records.

A chain starts at one URL; each 200 page holds `{"data": [...], "next": url}`
and a missing, null or empty `next` ends it. The rules: the start must be
HTTPS; every `next` keeps the start's scheme, host and port (relative links
fail); a repeated URL is a cycle; 3xx answers are never followed; 429, 500,
502, 503 and 504 are retried, four attempts in all; at most 100 pages are
read, and a `next` still outstanding then fails the chain. A failed chain
yields no records.

Two ways in:
  * captured answers (one row per request) are resolved in Spark: the
    answer that counts per URL, the page envelopes and their records; only
    the pointer walk itself, one small group of URLs per chain, runs in a
    grouped pandas function;
  * `extract_orders` follows many chains in parallel against a live service,
    each inside the task that holds its start URL.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import parse_qs, urlparse

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from histlake.sources import records as R

RETRYABLE = (429, 500, 502, 503, 504)
ATTEMPTS = 4
PAGE_LIMIT = 100
PAGES_AT_ONCE = 100  # captured pages whose records a worker holds parsed
REQUEST_TIMEOUT = 30

OK = "ok"
NOT_HTTPS = "not_https"
CROSS_ORIGIN = "cross_origin"
CYCLE = "cycle"
REDIRECT = "redirect"
RETRIES_EXHAUSTED = "retries_exhausted"
HTTP_ERROR = "http_error"
DATA_NOT_ARRAY = "data_not_array"
PAGE_LIMIT_REACHED = "page_limit"


def origin(url: str) -> tuple:
    """Scheme, host and port; a malformed URL has an origin that equals no other."""
    try:
        p = urlparse(url)
    except ValueError:
        return ("", url, None)
    default = {"https": 443, "http": 80}.get(p.scheme)
    try:
        port = p.port or default
    except ValueError:
        port = None
    return (p.scheme.lower(), (p.hostname or "").lower(), port)


def batch_of(url: str | None) -> str | None:
    """The `batch` query parameter of a start URL."""
    if url is None:
        return None
    values = parse_qs(urlparse(url).query).get("batch")
    return values[0] if values else None


@dataclass
class Page:
    kind: str  # ok, redirect, retries_exhausted, http_error or data_not_array
    next: str | None = None
    records: int = 0


@dataclass
class Walk:
    status: str
    reason: str | None
    pages: list[str]
    records: int


def walk(start: str, fetch: Callable[[str], Page | None], page_limit: int = PAGE_LIMIT, allow_local: bool = False) -> Walk:
    """Follow one chain from `start`; `fetch` resolves a URL's answer after retries."""
    pages: list[str] = []
    records = 0

    def fail(reason: str) -> Walk:
        return Walk("failed", reason, pages, records)

    scheme, host, _ = origin(start)
    if scheme != "https" and not (allow_local and host in ("localhost", "127.0.0.1")):
        return fail(NOT_HTTPS)
    home = origin(start)
    seen: set[str] = set()
    url = start
    while True:
        if origin(url) != home:
            return fail(CROSS_ORIGIN)
        if url in seen:
            return fail(CYCLE)
        seen.add(url)
        page = fetch(url)
        if page is None:
            return fail(HTTP_ERROR)
        if page.kind != OK:
            return fail(page.kind)
        pages.append(url)
        records += page.records
        if not page.next:
            return Walk(OK, None, pages, records)
        if len(pages) >= page_limit:
            return fail(PAGE_LIMIT_REACHED)
        url = page.next


def answer_kind(status: int | None) -> str:
    if status is None:
        return RETRIES_EXHAUSTED
    if 300 <= status < 400:
        return REDIRECT
    if status != 200:
        return HTTP_ERROR
    return OK


# ---------------------------------------------------------------- captured answers


@pandas_udf(R.ENVELOPE_TYPE)
def parse_envelope(bodies: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    return R.parsed_in_pieces(bodies, R.envelope, ("data_is_array", "next", "records"), size=PAGES_AT_ONCE)


def answers(pages: DataFrame) -> DataFrame:
    """The answer that counts for each (chain_id, url), with its parsed page.

    Attempts of a URL are its rows in seq order; the first of the first four
    that is not retryable counts. Output: chain_id, url, start, kind, next,
    n_records, records (array of order records with their missing keys).
    """
    w = Window.partitionBy("chain_id", "url").orderBy("seq")
    tried = pages.withColumn("_attempt", F.row_number().over(w)).filter(F.col("_attempt") <= ATTEMPTS)
    first = (
        tried.filter(~F.col("status").isin(*RETRYABLE))
        .groupBy("chain_id", "url")
        .agg(F.min_by(F.struct("status", "body"), "_attempt").alias("_a"))
    )
    urls = tried.select("chain_id", "url").distinct()
    starts = pages.groupBy("chain_id").agg(F.min_by("url", "seq").alias("start"))
    status = F.col("_a.status")
    kind = (
        F.when(status.isNull(), F.lit(RETRIES_EXHAUSTED))
        .when((status >= 300) & (status < 400), F.lit(REDIRECT))
        .when(status != 200, F.lit(HTTP_ERROR))
        .otherwise(F.lit(OK))
    )
    resolved = urls.join(first, ["chain_id", "url"], "left").withColumn("_kind", kind)
    parsed = resolved.withColumn(
        "_env", F.when(F.col("_kind") == OK, parse_envelope(F.col("_a.body")))
    )
    final_kind = F.when((F.col("_kind") == OK) & ~F.coalesce(F.col("_env.data_is_array"), F.lit(False)), F.lit(DATA_NOT_ARRAY)).otherwise(
        F.col("_kind")
    )
    return parsed.join(starts, "chain_id").select(
        "chain_id",
        "url",
        "start",
        final_kind.alias("kind"),
        F.col("_env.next").alias("next"),
        F.coalesce(F.size("_env.records"), F.lit(0)).alias("n_records"),
        F.col("_env.records").alias("records"),
    )


WALK_SCHEMA = "chain_id string, status string, reason string, pages bigint, records bigint, walked array<string>"


def _walk_group(rows: pd.DataFrame) -> pd.DataFrame:
    table = {
        r.url: Page(r.kind, r.next if isinstance(r.next, str) else None, int(r.n_records)) for r in rows.itertuples()
    }
    start = rows["start"].iloc[0]
    result = walk(start, table.get)
    return pd.DataFrame(
        [
            {
                "chain_id": rows["chain_id"].iloc[0],
                "status": result.status,
                "reason": result.reason,
                "pages": len(result.pages),
                "records": result.records,
                "walked": result.pages,
            }
        ]
    )


def chains(answered: DataFrame) -> DataFrame:
    """Outcome per chain: status, reason, pages, records, and the walked URLs in order.

    Each group holds one chain's distinct URLs (no bodies), the sequential
    part of following a cursor; everything else stays in Spark.
    """
    compact = answered.select("chain_id", "url", "start", "kind", "next", "n_records")
    return compact.groupBy("chain_id").applyInPandas(_walk_group, WALK_SCHEMA)


def chain_records(answered: DataFrame, walked: DataFrame) -> DataFrame:
    """Records of successful chains: chain_id, batch_id, page_no, record_no, fields, missing."""
    pages = walked.filter(F.col("status") == OK).select(
        "chain_id", F.posexplode("walked").alias("_page", "url")
    )
    starts = answered.select("chain_id", "start").distinct()
    batch = batch_param(F.col("start"))
    return (
        pages.join(answered.select("chain_id", "url", "records"), ["chain_id", "url"])
        .join(starts, "chain_id")
        .select(
            "chain_id",
            batch.alias("batch_id"),
            (F.col("_page") + 1).cast("bigint").alias("page_no"),
            F.posexplode("records").alias("_rec", "_r"),
        )
        .select(
            "chain_id",
            "batch_id",
            "page_no",
            (F.col("_rec") + 1).cast("bigint").alias("record_no"),
            *[F.col(f"_r.{f}").alias(f) for f in R.ORDER_FIELDS],
            F.col("_r.missing").alias("missing"),
        )
    )


def batch_param(url: F.Column) -> F.Column:
    """The `batch` query parameter of a URL (null when absent), as a Spark expression."""
    value = F.regexp_extract(url, r"[?&]batch=([^&#]*)", 1)
    return F.when(value != "", value)


# ---------------------------------------------------------------- live service


class HttpTransport:
    """GET with an optional bearer token; redirects are returned, never followed."""

    def __init__(self, token: str | None = None, timeout: int = REQUEST_TIMEOUT):
        self.token = token
        self.timeout = timeout

    def get(self, url: str) -> tuple[int, dict, str]:
        class NoRedirect(urllib.request.HTTPRedirectHandler):
            def redirect_request(self, *args, **kwargs):
                return None

        opener = urllib.request.build_opener(NoRedirect)
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {self.token}"} if self.token else {})
        try:
            with opener.open(req, timeout=self.timeout) as resp:
                return resp.status, dict(resp.headers), resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, dict(e.headers or {}), ""


def fetch_with_retry(transport, url: str, sleep: Callable[[float], None] = time.sleep) -> tuple[Page, list]:
    """One URL's answer after up to four attempts, waiting Retry-After or 1, 2, 4 seconds."""
    for attempt in range(ATTEMPTS):
        status, headers, body = transport.get(url)
        if status not in RETRYABLE:
            break
        if attempt == ATTEMPTS - 1:
            return Page(RETRIES_EXHAUSTED), []
        wait = headers.get("Retry-After")
        try:
            delay = float(wait) if wait is not None else 2.0**attempt
        except ValueError:
            delay = 2.0**attempt
        sleep(max(1.0, delay))
    kind = answer_kind(status)
    if kind != OK:
        return Page(kind), []
    env = R.envelope(body)
    if not env["data_is_array"]:
        return Page(DATA_NOT_ARRAY), []
    return Page(OK, env["next"], len(env["records"])), env["records"]


class CapturedTransport:
    """Replays recorded answers of one chain: a URL's n-th request gets its n-th recorded answer."""

    def __init__(self, answers: Iterable[dict]):
        self.answers: dict[str, list] = {}
        for row in sorted(answers, key=lambda r: r["seq"]):
            self.answers.setdefault(row["url"], []).append(row)
        self.asked: dict[str, int] = {}

    def get(self, url: str) -> tuple[int, dict, str]:
        n = self.asked.get(url, 0)
        self.asked[url] = n + 1
        rows = self.answers.get(url, [])
        if n >= len(rows):
            return 404, {}, ""
        r = rows[n]
        headers = {"Retry-After": r["retry_after"]} if r["retry_after"] is not None else {}
        return r["status"], headers, r["body"] or ""


def chain_rows(chain_id: str, start: str, transport, sleep: Callable[[float], None], allow_local: bool) -> Iterator[tuple]:
    """The records of one chain with page and record numbers, or one row with the reason it failed."""
    pages: list[list] = []

    def fetch(url: str) -> Page:
        page, records = fetch_with_retry(transport, url, sleep)
        if page.kind == OK:
            pages.append(records)
        return page

    result = walk(start, fetch, allow_local=allow_local)
    if result.status != OK:
        yield (chain_id, result.status, result.reason, None, None, *([None] * len(R.ORDER_FIELDS)))
        return
    for page_no, records in enumerate(pages, start=1):
        for record_no, r in enumerate(records, start=1):
            yield (chain_id, OK, None, page_no, record_no, *[r[f] for f in R.ORDER_FIELDS])


NUMBERS = ("page_no", "record_no")
EXTRACT_COLUMNS = ("chain_id", "status", "reason", *NUMBERS, *R.ORDER_FIELDS)


def extract_orders(starts: DataFrame, token: str | None = None, allow_local: bool = False) -> DataFrame:
    """Orders of many cursor chains, each walked inside a task: chain_id, status, reason, page_no, record_no and the fields.

    `starts` has chain_id and start, the first URL; its partitions are walked in
    parallel, so no list of chains is ever gathered in one place. A failed chain gives
    only its status row. `token` is sent as bearer token; `allow_local` permits plain HTTP
    to localhost. A column answers (seq, url, status, retry_after, body) replays recorded
    answers instead of calling the service.
    """
    recorded = "answers" in starts.columns
    kind = pa.schema([(c, pa.int64() if c in NUMBERS else pa.string()) for c in EXTRACT_COLUMNS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chain in batch.to_pylist():
                transport, sleep = (CapturedTransport(chain["answers"]), lambda _: None) if recorded else (HttpTransport(token), time.sleep)
                rows = chain_rows(chain["chain_id"], chain["start"], transport, sleep, allow_local)
                yield pa.RecordBatch.from_pylist([dict(zip(EXTRACT_COLUMNS, r)) for r in rows], kind)

    return starts.mapInArrow(run, ", ".join(f"{c} {'bigint' if c in NUMBERS else 'string'}" for c in EXTRACT_COLUMNS))
