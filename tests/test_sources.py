"""Export files and REST chains."""

import json

import pandas as pd
from histlake.sources import rest as REST


def pages(table):
    return lambda url: table.get(url)


H = "https://api.test/v1/o"


def test_walk_rules():
    ok = REST.Page(REST.OK, None, 2)
    assert REST.walk(H, pages({H: ok})).status == "ok"
    assert REST.walk("http://api.test/v1/o", pages({})).reason == "not_https"
    assert REST.walk(H, pages({H: REST.Page(REST.OK, "/v1/o?p=2", 1)})).reason == "cross_origin"
    assert REST.walk(H, pages({H: REST.Page(REST.OK, "https://other.test/x", 1)})).reason == "cross_origin"
    assert REST.walk(H, pages({H: REST.Page(REST.OK, H, 1)})).reason == "cycle"
    assert REST.walk(H, pages({H: REST.Page(REST.REDIRECT)})).reason == "redirect"
    chain = {f"{H}?p={i}": REST.Page(REST.OK, f"{H}?p={i + 1}", 1) for i in range(200)}
    capped = REST.walk(f"{H}?p=0", pages(chain))
    assert capped.reason == "page_limit" and len(capped.pages) == 100


class Scripted:
    def __init__(self, answers):
        self.answers = list(answers)

    def get(self, url):
        return self.answers.pop(0)


def test_retry_then_success_and_exhaustion():
    body = json.dumps({"data": [{"order_id": "O1"}], "next": None})
    waits = []
    page, recs = REST.fetch_with_retry(Scripted([(429, {"Retry-After": "3"}, ""), (200, {}, body)]), H, waits.append)
    assert page.kind == "ok" and len(recs) == 1 and waits == [3.0]
    page, _ = REST.fetch_with_retry(Scripted([(503, {}, "")] * 4), H, waits.append)
    assert page.kind == "retries_exhausted" and waits[1:] == [1.0, 2.0, 4.0]
    page, _ = REST.fetch_with_retry(Scripted([(302, {}, "")]), H, waits.append)
    assert page.kind == "redirect"


def test_captured_answers_in_spark(spark):
    def body(recs, nxt):
        return json.dumps({"data": recs, "next": nxt})

    rows = [
        (1, "c1", 1, f"{H}?batch=b1", 503, None, None),
        (2, "c1", 2, f"{H}?batch=b1", 200, None, body([{"order_id": "O1"}], f"{H}?p=2")),
        (3, "c1", 3, f"{H}?p=2", 200, None, body([{"order_id": "O2"}, {"order_id": "O3"}], None)),
        (4, "c2", 1, f"{H}?batch=b1&s=2", 429, "1", None),
        (5, "c2", 2, f"{H}?batch=b1&s=2", 429, "1", None),
        (6, "c2", 3, f"{H}?batch=b1&s=2", 429, "1", None),
        (7, "c2", 4, f"{H}?batch=b1&s=2", 429, "1", None),
    ]
    df = spark.createDataFrame(rows, "capture_id bigint, chain_id string, seq int, url string, status int, retry_after string, body string")
    answered = REST.answers(df)
    walked = {r.chain_id: r for r in REST.chains(answered).collect()}
    assert (walked["c1"].status, walked["c1"].pages, walked["c1"].records) == ("ok", 2, 3)
    assert walked["c2"].reason == "retries_exhausted"
    recs = REST.chain_records(answered, REST.chains(answered)).collect()
    assert sorted((r.page_no, r.record_no, r.order_id, r.batch_id) for r in recs) == [(1, 1, "O1", "b1"), (2, 1, "O2", "b1"), (2, 2, "O3", "b1")]
