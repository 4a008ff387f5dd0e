"""Stored chat-list API responses to chat messages and broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.columns import is_json_object
from chatpulse.schemas import CHAT_PAGE_BODY
from chatpulse.sources.wire import encode_chat

PLATFORM = "youtube"


def flatten_chat_pages(pages: DataFrame) -> DataFrame:
    """One chat row per usable page item.

    An item is usable when it has `id`, `snippet` and `authorDetails`; a
    missing display name or text is NULL.  Unparseable bodies and empty pages
    give no rows; a page fetched twice gives its items twice.  `posexplode`
    keeps the item position, and the whole job is one narrow stage.
    """
    body = F.from_json(F.col("body"), CHAT_PAGE_BODY)
    items = (pages.where(is_json_object(F.col("body")))
             .select("page_id", "video_id", "fetched_at",
                     F.posexplode(body["items"]).alias("item_pos", "item")))
    usable = (F.col("item.id").isNotNull() & F.col("item.snippet").isNotNull()
              & F.col("item.authorDetails").isNotNull())
    return items.where(usable).select(
        "page_id", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.id").alias("message_id"), "video_id", "fetched_at",
        F.col("item.authorDetails.displayName").alias("author"),
        F.col("item.snippet.displayMessage").alias("message"),
        F.lit(PLATFORM).alias("platform"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body does not parse as a JSON object."""
    return pages.where(~is_json_object(F.col("body"))).select(
        "page_id", "video_id", "fetched_at", "body")


def page_records(pages: DataFrame) -> DataFrame:
    """Broker-ready records, one per distinct chat item id.

    A re-polled page repeats its items; the copy from the smallest page id is
    kept.  The dedup is one shuffle on the item id, which is unique per
    message, so a busy video spreads evenly.
    """
    flat = flatten_chat_pages(pages)
    first = Window.partitionBy("message_id").orderBy("page_id", "item_pos")
    unique = flat.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    return encode_chat(unique, time_col="fetched_at", id_col="message_id") \
        .select("message_id", "key", "value")


#: Tasks over which the chat of one video is dealt when it goes out to its topics.
VIDEO_SPREAD = 16


def chat_for_topics(pages: DataFrame, followed: DataFrame) -> DataFrame:
    """Chat messages of the followed videos, once for each topic that follows.

    `followed` has (topic, video_id). Of a message's copies, on repeated pages
    or on several videos of a topic, the one from the smallest page stays, then
    the first on it. A busy video's messages are dealt over several tasks, and
    its topics are repeated there.
    """
    place = F.struct("page_id", "item_pos")
    item = F.struct("page_id", "item_pos", "video_id", "author", "message", F.col("fetched_at").alias("timestamp"), "platform")
    share = F.pmod(F.xxhash64("message_id"), F.lit(VIDEO_SPREAD))
    chat = (flatten_chat_pages(pages).groupBy("video_id", "message_id").agg(F.min_by(item, place).alias("item"))
            .withColumn("share", share))
    topics = followed.withColumn("share", F.explode(F.expr(f"sequence(0L, {VIDEO_SPREAD - 1}L)")))
    return (chat.join(topics, ["video_id", "share"]).groupBy("topic", "message_id").agg(
        F.min_by("item", F.struct("item.page_id", "item.item_pos")).alias("item"))
        .select("topic", "message_id", "item.*").drop("page_id", "item_pos"))


# --- The same results as DuckDB SQL, for tests ----------------------------

def _item(path: str) -> str:
    return f"json_extract(body, '$.items[' || i || ']{path}')"


FLATTEN_CHAT_PAGES_SQL = f"""
WITH g AS (
  SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM chat_pages
), p AS (
  SELECT * FROM g WHERE json_type(body) = 'OBJECT'
), i AS (
  SELECT p.*, i FROM p, range(CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT)) t(i)
)
SELECT page_id, CAST(i AS INTEGER) AS item_pos,
       json_extract_string(body, '$.items[' || i || '].id') AS message_id, video_id,
       timezone('UTC', fetched_at) AS fetched_at,
       json_extract_string(body, '$.items[' || i || '].authorDetails.displayName') AS author,
       json_extract_string(body, '$.items[' || i || '].snippet.displayMessage') AS message,
       'youtube' AS platform
FROM i
WHERE coalesce(json_type({_item('.id')}), 'NULL') <> 'NULL'
  AND coalesce(json_type({_item('.snippet')}), 'NULL') <> 'NULL'
  AND coalesce(json_type({_item('.authorDetails')}), 'NULL') <> 'NULL'
"""


def _follow_links_sql() -> str:
    """Items for each topic whose active links (a table `followed`) lead to the page's video."""
    return f"""
SELECT topic, message_id, video_id, author, message, fetched_at, platform FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, message_id ORDER BY page_id, item_pos) AS copy
  FROM ({FLATTEN_CHAT_PAGES_SQL}) JOIN (SELECT DISTINCT topic, video_id FROM followed) USING (video_id))
WHERE copy = 1
"""


FOLLOWED_CHAT_SQL = _follow_links_sql()
