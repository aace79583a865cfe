"""Stored-response parsing on invented payloads, including malformed ones."""

import json

from pyspark.sql import functions as F

from strata.plans.catalog import catalog_from, clean_catalog_from
from strata.plans.comments import hot_comments_from, latest_replies
from strata.plans.video import ranked_videos
from strata.sources.payloads import REPLY_BODY, catalog_outcome, with_envelope

TS = "2024-01-01 00:00:00"


def reply_body(n, code=0):
    replies = [{"rpid": i, "ctime": 1700000000 + i * 3600, "like": i, "rcount": 0, "member": {"uname": f"u{i}"},
                "content": {"message": f"m{i}"}} for i in range(n)]
    return json.dumps({"code": code, "message": "0", "data": {"replies": replies}})


def test_envelope_outcomes(spark):
    bodies = ['{"code": 0, "data": {"replies": []}}', "<html>gateway timeout</html>", '{"message": "x"}',
              '{"code": -352}', "", '{"code": 0, "data": {"replies": null}}']
    df = spark.createDataFrame([(1, TS, b) for b in bodies], "oid long, fetched_at string, body string")
    out = [r.outcome for r in with_envelope(df, REPLY_BODY).collect()]
    assert out == ["accepted", "not_json", "missing_code", "code_-352", "not_json", "accepted"]


def test_catalog_outcomes(spark):
    df = spark.createDataFrame([("[]",), ('{"error": "rate limited"}',), ("nope",)], "body string")
    assert [r[0] for r in df.select(catalog_outcome("body")).collect()] == ["accepted", "not_array", "not_json"]


def test_reply_rows_per_envelope(spark):
    # Made-up responses: a failed code, a missing code, null replies and twelve replies.
    rows = [(1, TS, reply_body(3, code=12002)), (2, TS, '{"message": "m", "data": {"replies": []}}'),
            (3, TS, '{"code": 0, "data": {"replies": null}}'), (4, TS, reply_body(12))]
    payloads = spark.createDataFrame(rows, "oid long, fetched_at string, body string") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    ids = spark.createDataFrame([(f"BV{i}", i) for i in range(1, 5)], "bvid string, aid long")
    vids = spark.createDataFrame([(f"BV{i}",) for i in range(1, 5)], "bvid string")
    got = hot_comments_from(vids, ids, latest_replies(payloads))
    counts = {r.bvid: r["count"] for r in got.groupBy("bvid").count().collect()}
    assert counts == {"BV4": 10}
    assert sorted(r.reply_pos for r in got.collect()) == list(range(10))


def test_latest_reply_response_wins_even_if_empty(spark):
    rows = [(7, "2024-01-01 00:00:00", reply_body(5)), (7, "2024-02-01 00:00:00", '{"code": 0, "data": {"replies": null}}'),
            (8, "2024-03-01 00:00:00", reply_body(2)), (8, "2024-01-01 00:00:00", reply_body(4))]
    payloads = spark.createDataFrame(rows, "oid long, fetched_at string, body string") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    ids = spark.createDataFrame([("a", 7), ("b", 8)], "bvid string, aid long")
    vids = spark.createDataFrame([("a",), ("b",)], "bvid string")
    got = hot_comments_from(vids, ids, latest_replies(payloads)).collect()
    assert sorted((r.bvid, r.reply_pos) for r in got) == [("b", 0), ("b", 1)]


def test_ranking_dedupe_and_missing_fields(spark):
    item = {"bvid": "BV1", "title": "  t  ", "tname": None, "owner": None, "stat": {"view": 10, "like": 1}}
    old = json.dumps({"code": 0, "data": {"list": [dict(item, stat={"view": 5})]}})
    new = json.dumps({"code": 0, "data": {"list": [item, {"title": "no id"}]}})
    rows = [(1, "2024-01-01 00:00:00", "all", old), (2, "2024-02-01 00:00:00", "all", new),
            (2, "2024-02-01 00:00:00", "all", new), (3, "2024-03-01 00:00:00", "all", '{"code": -352}')]
    df = spark.createDataFrame(rows, "snapshot_id long, fetched_at string, board string, body string") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = ranked_videos(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.view, r.like, r.reply, r.up, r.tname, r.title) == (10, 1, None, None, None, "  t  ")


def test_catalog_entries(spark):
    entries = [
        {"id": "org/a-7B", "modelId": "", "pipeline_tag": "text-generation", "downloads": None,
         "tags": ["transformers", "License:MIT", "arxiv:1", "size:large"]},
        {"id": "", "modelId": None, "pipeline_tag": "x", "downloads": 5},
        {"modelId": "org/b", "pipeline_tag": "text-generation", "downloads": 9, "likes": 2, "library_name": "",
         "tags": ["mit", "350M"]},
    ]
    rows = [(1, "text-generation", "2024-01-01 00:00:00", json.dumps(entries)),
            (2, "text-generation", "2024-01-02 00:00:00", '{"error": "rate limited"}')]
    df = spark.createDataFrame(rows, "fetch_id long, direction string, fetched_at string, body string") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    cat = {r.model: r for r in catalog_from(df).collect()}
    assert set(cat) == {"org/a-7B", "org/b"}
    a, b = cat["org/a-7B"], cat["org/b"]
    assert (a.downloads, a.likes, a.library, a.licence, a.arxiv) == (0, 0, "transformers", "License:MIT", True)
    assert (b.library, b.licence, b.tags, b.arxiv) == ("mit", "mit", "mit|350M", False)
    clean = {r.model: r for r in clean_catalog_from(catalog_from(df)).collect()}
    assert clean["org/a-7B"].size_label == "large" and clean["org/a-7B"].param_b == 7.0
    assert abs(clean["org/b"].param_b - 35.0) < 1e-9 and clean["org/b"].size_label == "unknown"


def test_unexpected_types_cost_only_themselves(spark):
    # Made-up responses with values of the wrong type, and with text after the JSON.
    body = ('{"code": 0, "message": {}, "data": {"list": [{"bvid": "a", "duration": "12:34", "pubdate": 5, "stat": {"view": "?", "like": 3}}, '
            '7, {"bvid": "b", "owner": "me", "duration": 9}]}}')
    rows = [(1, "2024-01-01 00:00:00", "all", body), (2, "2024-02-01 00:00:00", "all", body.replace('"a"', '"c"') + " x")]
    df = spark.createDataFrame(rows, "snapshot_id long, fetched_at string, board string, body string")
    got = {r.bvid: (r.duration, r.pubdate, r.view, r.like, r.up) for r in ranked_videos(df).collect()}
    assert got == {"a": (None, 5, None, 3, None), "b": (9, None, None, None, None)}
    ends = spark.createDataFrame([('{"code": 0, "data": 5}',), ('{"code": 0} {}',), ("[1]",), ('{"code": 0, "data": [1]}',)], "body string")
    assert [r.outcome for r in with_envelope(ends, REPLY_BODY).collect()] == ["accepted", "not_json", "not_json", "accepted"]
    fetch = spark.createDataFrame([(1, "t", "2024-01-01", '["oops", {"modelId": "e", "likes": "many", "tags": ["x"]}, null, [1]]')],
                                  "fetch_id long, direction string, fetched_at string, body string")
    assert [(r.model, r.likes, r.tags) for r in catalog_from(fetch).collect()] == [("e", 0, "x")]
