"""Submitted video links and stored video lookups.

`resolve_video_ids` reproduces the link rules of the ingestion side with
column expressions (regex URL split, higher-order functions over the query
string), so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.columns import is_json_object
from chatpulse.schemas import VIDEO_RESPONSE_BODY

# Generic URL split: optional scheme, optional //netloc, path, ?query, #fragment.
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_NETLOC = r"^//([^/?#]*)"


def _strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _decode_query_part(c: Column) -> Column:
    # '+' is a space, then percent-decoding; an invalid escape keeps the text.
    return F.coalesce(F.try_url_decode(c), F.regexp_replace(c, r"\+", " "))


def _split_url(link: Column) -> dict[str, Column]:
    """Scheme-relative pieces of a trimmed link: netloc, path and query."""
    text = F.regexp_replace(_strip_space(link), r"[\t\r\n]", "")
    has_scheme = F.regexp_like(text, F.lit(_SCHEME))
    rest = F.when(has_scheme, F.regexp_replace(text, _SCHEME, "")).otherwise(text)
    netloc = F.when(rest.startswith("//"), F.regexp_extract(rest, _NETLOC, 1)).otherwise(F.lit(""))
    after = F.when(rest.startswith("//"), F.regexp_replace(rest, _NETLOC, "")).otherwise(rest)
    no_fragment = F.regexp_replace(after, r"#.*$", "")
    path = F.regexp_extract(no_fragment, r"^([^?]*)", 1)
    query = F.when(no_fragment.contains("?"), F.regexp_extract(no_fragment, r"^[^?]*\?(.*)$", 1))
    return {"netloc": netloc, "path": path, "query": query}


def video_id_of(link: Column) -> Column:
    """Canonical video id of one link or bare id (see module notes)."""
    parts = _split_url(link)
    netloc, path, query = parts["netloc"], parts["path"], parts["query"]
    pairs = F.split(F.coalesce(query, F.lit("")), "&")
    named = F.transform(pairs, lambda p: F.struct(
        _decode_query_part(F.substring_index(p, "=", 1)).alias("name"),
        F.when(p.contains("="), F.regexp_extract(p, r"^[^=]*=(.*)$", 1)).alias("raw")))
    v_values = F.filter(named, lambda s: (s["name"] == "v") & s["raw"].isNotNull()
                        & (F.length(s["raw"]) > 0))
    first_v = _decode_query_part(F.get(v_values, 0)["raw"])
    segments = F.split(path, "/")
    live_or_short = (F.size(segments) >= 3) & F.get(segments, 1).isin("live", "shorts")
    from_youtube = (F.when(F.size(v_values) > 0, first_v)
                    .when(live_or_short, F.get(segments, 2))
                    .otherwise(link))
    from_short_host = F.regexp_replace(path, r"^/+", "")
    return (F.when(link.isNull(), F.lit(None).cast("string"))
            .when(~link.contains("/"), _strip_space(link))
            .when(netloc.contains("youtube.com"), from_youtube)
            .when(netloc.contains("youtu.be"), from_short_host)
            .otherwise(link))


def resolve_video_ids(links: DataFrame, link_col: str = "link") -> DataFrame:
    """Each submitted link with its canonical video id."""
    return links.withColumn("video_id", video_id_of(F.col(link_col)))


def active_chats(responses: DataFrame) -> DataFrame:
    """Live chat id per stored video lookup, or why there is none.

    Status: `bad_response` (body not a JSON object), `not_found` (no items),
    `no_active_chat` (first item lacks a non-empty chat id) or `active`.
    """
    body = F.from_json(F.col("body"), VIDEO_RESPONSE_BODY)
    first = F.get(body["items"], 0)
    chat_id = first["liveStreamingDetails"]["activeLiveChatId"]
    ok = is_json_object(F.col("body"))
    status = (F.when(~ok, F.lit("bad_response"))
              .when(F.coalesce(F.size(body["items"]), F.lit(-1)) <= 0, F.lit("not_found"))
              .when(F.coalesce(F.length(chat_id), F.lit(0)) == 0, F.lit("no_active_chat"))
              .otherwise(F.lit("active")))
    return responses.select("request_id", "video_id", "fetched_at", status.alias("status"),
                            F.when(status == "active", chat_id).alias("live_chat_id"))


def latest_lookup(statuses: DataFrame) -> DataFrame:
    """Latest lookup per requested video id (latest fetch, then larger request id).

    `max_by` combines partially map-side, so a video asked for many times
    still costs one row per map task.
    """
    newest = F.max_by(F.struct("request_id", "status", "live_chat_id"),
                      F.struct("fetched_at", "request_id"))
    return statuses.where(F.col("video_id").isNotNull()).groupBy("video_id") \
        .agg(newest.alias("r")).select("video_id", "r.*")


def link_chat_status(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Each submitted link, its video id and the latest lookup's chat status.

    The lookup side is reduced to one row per video before the join, so the
    join is many-to-one; Spark picks broadcast or sort-merge from its size.
    """
    resolved = resolve_video_ids(links)
    lookups = latest_lookup(active_chats(responses))
    joined = resolved.join(lookups, on="video_id", how="left")
    return joined.select(
        "link_id", "topic", "video_id", "request_id",
        F.coalesce(F.col("status"), F.lit("never_checked")).alias("status"),
        "live_chat_id")


def followed_videos(links: DataFrame, responses: DataFrame) -> DataFrame:
    """(topic, video_id), once each, of the links that lead to an active live chat."""
    return link_chat_status(links, responses).where("status = 'active'").select("topic", "video_id").distinct()


# --- The same results as DuckDB SQL, for tests ----------------------------

ACTIVE_CHATS_SQL = """
WITH g AS (
  SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM video_responses
), r AS (
  SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS ok,
         json_extract_string(body, '$.items[0].liveStreamingDetails.activeLiveChatId') AS chat
  FROM g
), s AS (
  SELECT request_id, video_id, timezone('UTC', fetched_at) AS fetched_at, chat,
         CASE WHEN NOT ok THEN 'bad_response'
              WHEN coalesce(json_array_length(body, '$.items'), 0) = 0 THEN 'not_found'
              WHEN coalesce(length(chat), 0) = 0 THEN 'no_active_chat'
              ELSE 'active' END AS status
  FROM r)
SELECT request_id, video_id, fetched_at, status,
       CASE WHEN status = 'active' THEN chat END AS live_chat_id
FROM s
"""
