"""Collect run and job listings from the CI service and land them as pages.

A listing is one request's runs or one run's jobs.  The service gives it in
pages, each saying whether another follows.  Tasks walk the pages of their own
listings, call again where a reply fails, and stop a listing at a page that they
can't get; that page becomes a row with its error.  Pages are landed as text and
parsed in the JVM later.

A *service* is a function of (listing, page, attempt) that returns a ``Reply``, or
None when it has no more to say: ``HttpService`` calls a REST API, ``recorded``
replays replies recorded earlier.
"""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cimeter.schemas import JOB_STRUCT, RUN_STRUCT
from cimeter.session import read_landed
from cimeter.sources.requests import collection_windows

PAGE_SIZE = 100
ATTEMPTS = 5
# Listings whose pages are landed together; what a stopped collection has to call again at most.
LISTINGS_PER_ROUND = 50_000
# What names a listing; the first two columns tell it from all others.
RUN_LISTING = ["request_id", "repo", "status", "snapshot", "since", "until"]
JOB_LISTING = ["repo", "run_id"]


class Reply(NamedTuple):
    """HTTP status (None: no answer came), whether a further page exists, and the body."""

    status: int | None
    more: bool | None
    body: str | None


Service = Callable[[dict, int, int], Reply | None]


class HttpService:
    """The listing calls of a REST API with bearer-token authentication.

    The token stays in this object; nothing secret enters a DataFrame.
    """

    def __init__(self, base_url: str, token: str, timeout: float = 30.0):
        self.base_url, self.token, self.timeout = base_url.rstrip("/"), token, timeout

    def url(self, listing: dict, page: int) -> str:
        params = {"per_page": PAGE_SIZE, "page": page}
        path = f"repos/{listing['repo']}/actions/runs"
        if "run_id" in listing:
            path += f"/{listing['run_id']}/jobs"
        else:
            # The service includes both bounds, and the window ends before its second one.
            params |= {"status": listing["status"], "created": f"{listing['since']}..{listing['until']}"}
        return f"{self.base_url}/{path}?{urllib.parse.urlencode(params)}"

    def __call__(self, listing: dict, page: int, attempt: int) -> Reply:
        time.sleep(2 ** attempt - 1)
        asked = urllib.request.Request(self.url(listing, page), headers={
            "Authorization": f"Bearer {self.token}", "Accept": "application/json"})
        try:
            with urllib.request.urlopen(asked, timeout=self.timeout) as answer:
                return Reply(answer.status, 'rel="next"' in (answer.headers.get("Link") or ""), answer.read().decode())
        except urllib.error.HTTPError as refused:
            return Reply(refused.code, None, None)
        except (OSError, UnicodeDecodeError):
            return Reply(None, None, None)


def recorded(listing: dict, page: int, attempt: int) -> Reply | None:
    """The replies in the listing's own column ``replies``, in the order in which they were recorded."""
    of_page = [r for r in listing["replies"] or [] if r["page"] == page]
    return Reply(*(of_page[attempt][c] for c in Reply._fields)) if attempt < len(of_page) else None


def with_replies(listings: DataFrame, replies: DataFrame, keys: list[str]) -> DataFrame:
    """``listings`` with the recorded replies of each, for ``recorded``.  A listing has a few pages, so they fit a row."""
    reply = F.struct("reply_id", "page", F.col("http_status").alias("status"), "more", "body")
    own = replies.groupBy(*keys).agg(F.array_sort(F.collect_list(reply)).alias("replies"))
    return listings.join(own, keys, "left")


def reply_error(reply: Reply, listed: str) -> str | None:
    """What is wrong with a reply that should hold the list ``listed``: no_answer, http_<status> or bad_body."""
    if reply.status is None:
        return "no_answer"
    if reply.status != 200:
        return f"http_{reply.status}"
    try:
        return None if isinstance(json.loads(reply.body)[listed], list) else "bad_body"
    except (ValueError, KeyError, TypeError):
        return "bad_body"


def listing_pages(service: Service, listing: dict, listed: str, attempts: int = ATTEMPTS,
                  wait: Callable[[], None] = lambda: None) -> Iterator[tuple[int, str | None, str | None]]:
    """(page, body, error) of each page of a listing, up to the last or the first that can't be had."""
    for page in count(1):
        reply, error = None, "no_reply"
        for attempt in range(attempts):
            wait()
            answer = service(listing, page, attempt)
            if answer is None:
                break
            reply, error = answer, reply_error(answer, listed)
            if error is None:
                break
        yield page, None if error else reply.body, error
        if error or not reply.more:
            return


def fetch_pages(listings: DataFrame, service: Service, keys: list[str], listed: str, tasks: int = 4,
                attempts: int = ATTEMPTS, calls_per_hour: int | None = None) -> DataFrame:
    """The pages of all listings: ``keys``, page, body and error.

    ``tasks`` bounds how many calls run at once.  ``calls_per_hour`` is the budget
    of all tasks together, of which each spends an equal share evenly.
    """
    schema = T.StructType([listings.schema[k] for k in keys]).add("page", "integer").add("body", "string").add("error", "string")
    pause = 3600 * tasks / calls_per_hour if calls_per_hour else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = float("-inf")

        def wait() -> None:
            nonlocal last
            time.sleep(max(0.0, last + pause - time.monotonic()))
            last = time.monotonic()

        for batch in batches:
            arrow = pa.schema([batch.schema.field(k) for k in keys] + [("page", pa.int32()), ("body", pa.string()), ("error", pa.string())])
            found = []
            for listing in batch.to_pylist():
                own = {k: listing[k] for k in keys}
                found += [{**own, "page": page, "body": body, "error": error}
                          for page, body, error in listing_pages(service, listing, listed, attempts, wait)]
                if len(found) >= PAGE_SIZE:
                    yield pa.RecordBatch.from_pylist(found, arrow)
                    found = []
            yield pa.RecordBatch.from_pylist(found, arrow)

    return listings.repartition(tasks, *keys).mapInArrow(run, schema)


def land_pages(listings: DataFrame, path: str, service: Service, keys: list[str], listed: str, **options) -> DataFrame:
    """``fetch_pages`` stored at ``path``, round by round; returns the stored pages.

    Listings that ``path`` already holds are not called again, so a collection
    that stopped goes on where its last finished round ended.
    """
    spark = listings.sparkSession
    rounds = 1 + listings.count() // LISTINGS_PER_ROUND
    schema = None
    for i in range(rounds):
        now = listings.filter(F.pmod(F.xxhash64(*keys), F.lit(rounds)) == i)
        schema = schema or fetch_pages(now, service, keys, listed, **options).schema
        landed = read_landed(spark, path, schema).select(*keys[:2]).distinct()
        fetch_pages(now.join(landed, keys[:2], "left_anti"), service, keys, listed, **options).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def run_requests(requests: DataFrame) -> DataFrame:
    """The run listings that valid requests ask for.

    A request without any date means the day on which it was made.
    """
    made = F.coalesce(F.to_date("requested_at"), F.current_date())
    iso = {c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(c) for c in ("since", "until")}
    return collection_windows(requests, made).filter("valid").select(*[iso.get(c, F.col(c)) for c in RUN_LISTING])


def land_run_pages(requests: DataFrame, path: str, service: Service, replies: DataFrame | None = None, **options) -> DataFrame:
    """Run listing pages of all valid requests (see ``RUN_LISTING``), landed at ``path``."""
    listings = run_requests(requests)
    if replies is not None:
        listings = with_replies(listings, replies, ["request_id"])
    return land_pages(listings, path, service, RUN_LISTING, "workflow_runs", **options)


def land_job_pages(run_pages: DataFrame, path: str, service: Service, replies: DataFrame | None = None, **options) -> DataFrame:
    """Job listing pages of every run that landed run pages list, each called for once, landed at ``path``."""
    listed = parse_run_pages(run_pages).select("repo", F.explode("workflow_runs.id").alias("run_id"))
    listings = listed.filter(F.col("run_id").isNotNull()).distinct()
    if replies is not None:
        listings = with_replies(listings, replies, JOB_LISTING)
    return land_pages(listings, path, service, JOB_LISTING, "jobs", **options)


def parse_run_pages(landed: DataFrame) -> DataFrame:
    """Good run pages in the layout that the ingest operators read, the request's id being the page's."""
    body = F.from_json("body", T.StructType([T.StructField("workflow_runs", T.ArrayType(RUN_STRUCT))]))
    return landed.filter(F.col("error").isNull()).select(
        F.col("request_id").alias("page_id"), "repo", F.col("status").alias("request_status"), "since", "until", "page",
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.coalesce(body["workflow_runs"], F.array()).alias("workflow_runs"))


def parse_job_pages(landed: DataFrame) -> DataFrame:
    """Good job pages in the layout that the ingest operators read."""
    body = F.from_json("body", T.StructType([T.StructField("jobs", T.ArrayType(JOB_STRUCT))]))
    return landed.filter(F.col("error").isNull()).select(
        F.col("run_id").alias("page_id"), "repo", "run_id", "page", F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.coalesce(body["jobs"], F.array()).alias("jobs"))


def failed_pages(*landed: DataFrame) -> DataFrame:
    """The pages that could not be had, with what names their listing, to be collected again."""
    failed = [pages.filter(F.col("error").isNotNull()).drop("body") for pages in landed]
    both = failed[0]
    for more in failed[1:]:
        both = both.unionByName(more, allowMissingColumns=True)
    return both
