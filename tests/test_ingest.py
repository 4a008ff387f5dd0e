"""Ingestion: links, lookups, pages, broker records and snapshot publishing."""

from __future__ import annotations
from chatpulse.sources import pages, videos
from chatpulse.sources.tables import read_table
from tests.conftest import data_dir

LINK_CASES = [
    ("  abc123 ", "abc123"),
    ("https://www.youtube.com/watch?v=abc123&t=5", "abc123"),
    ("https://www.youtube.com/watch?v=&v=abc123", "abc123"),
    ("https://youtube.com/live/abc123?si=x", "abc123"),
    ("https://youtube.com/shorts/abc123", "abc123"),
    ("https://youtu.be/abc123?t=5", "abc123"),
    ("https://youtube.com/embed/abc123", "https://youtube.com/embed/abc123"),
    ("youtube.com/watch?v=abc123", "youtube.com/watch?v=abc123"),
    ("https://m.youtube.com/watch?v=a%2Bb+c", "a+b c"),
    ("https://www.YouTube.com/watch?v=abc", "https://www.YouTube.com/watch?v=abc"),
    ("https://example.com/watch?v=abc", "https://example.com/watch?v=abc"),
    ("", ""),
    (None, None),
]


def test_resolve_video_ids(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINK_CASES)],
                               "link_id int, link string")
    got = [r["video_id"] for r in videos.resolve_video_ids(df).orderBy("link_id").collect()]
    assert got == [want for _, want in LINK_CASES]


def test_active_chat_statuses(spark):
    bodies = [
        "not json",
        '{"items": []}',
        '{"items": [{"id": "v"}]}',
        '{"items": [{"liveStreamingDetails": {"activeLiveChatId": ""}}]}',
        '{"items": [{"liveStreamingDetails": {"activeLiveChatId": "chat1"}}, {}]}',
    ]
    df = spark.createDataFrame([(i, "v", None, b) for i, b in enumerate(bodies)],
                               "request_id bigint, video_id string, fetched_at timestamp, "
                               "body string")
    got = [(r["status"], r["live_chat_id"])
           for r in videos.active_chats(df).orderBy("request_id").collect()]
    assert got == [("bad_response", None), ("not_found", None), ("no_active_chat", None),
                   ("no_active_chat", None), ("active", "chat1")]


def test_page_records_one_per_item(spark):
    stored = read_table(spark, data_dir("odd"), "chat_pages")
    recs = pages.page_records(stored)
    assert recs.count() == recs.select("message_id").distinct().count()
    flat = pages.flatten_chat_pages(stored).select("message_id").distinct()
    assert recs.count() == flat.count()
