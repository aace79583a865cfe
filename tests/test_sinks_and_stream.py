"""Round trips of the sinks and restarts of the streaming ingestion."""

import os

import pyarrow.parquet as pq

from strata.plans.bulletins import read_stored_text
from strata.plans.comments import hot_comments
from strata.sources.sinks import scan_csv, sink_csv, sink_text_by_key, store_texts
from strata.sources.tables import read_table
from strata.streaming.hot_comments import run_hot_comment_stream
from tests.conftest import rows


def test_csv_round_trip_keeps_awkward_fields(spark, tmp_path):
    data = [("a,b", ' "q" ', "line1\nline2", 1), ("  pad  ", "", None, 2), ("x", "y", "z", None)]
    df = spark.createDataFrame(data, "s1 string, s2 string, s3 string, task int")
    path = str(tmp_path / "csv")
    sink_csv(df, path, partition_by=["task"])
    back = scan_csv(spark, path, "s1 string, s2 string, s3 string, task int")
    assert rows(back) == rows(df)


def test_stored_texts_byte_for_byte(spark, tmp_path):
    texts = [(1, "全角　空格\t与制表符 ", "c"), (2, "", "c"), (3, "😂" * 3, None)]
    df = spark.createDataFrame(texts, "bulletin_id long, text string, city string")
    path = str(tmp_path / "texts")
    store_texts(df, path, "bulletin_id", "text", extra=["city"])
    for key, text, _ in texts:
        assert read_stored_text(spark, path, key) == text


def test_text_by_key_writes_one_folder_per_key(spark, tmp_path):
    lines = [("北京", "第一行"), ("北京", "second line"), ("上海", "  padded  "), ("上海", "")]
    df = spark.createDataFrame(lines, "city string, text string")
    path = tmp_path / "by_city"
    sink_text_by_key(df, str(path), "city", "text")
    assert sorted(p.name for p in path.iterdir() if p.is_dir()) == sorted({"city=北京", "city=上海"})
    back = spark.read.text(str(path))
    assert rows(back, "city", "value") == rows(df, "city", "text")


def test_stream_restart_matches_batch(spark, sf001, tmp_path):
    src = tmp_path / "replies"
    src.mkdir()
    table = pq.read_table(os.path.join(sf001, "reply_payloads.parquet"))
    # Deliver the responses in reverse time order, in three files, so older responses arrive later.
    table = table.sort_by([("fetched_at", "descending")])
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    state = str(tmp_path / "state")
    pq.write_table(parts[0], str(src / "part-0.parquet"))
    first = run_hot_comment_stream(spark, sf001, str(src), state, files_per_trigger=1)
    assert first.count() >= 0
    for i, part in enumerate(parts[1:], start=1):
        pq.write_table(part, str(src / f"part-{i}.parquet"))
    final = run_hot_comment_stream(spark, sf001, str(src), state, files_per_trigger=1)
    expected = hot_comments(spark, sf001)
    assert rows(final) == rows(expected)
    again = run_hot_comment_stream(spark, sf001, str(src), state, files_per_trigger=1)
    assert rows(again) == rows(expected)
