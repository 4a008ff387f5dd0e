"""Declared schemas of the stored tables, the wire format and the outputs.

Schemas are DDL strings so they read the same in code, docs and SQL.
"""

from __future__ import annotations

# Broker record layout (the Kafka source's columns).
CHAT_WIRE = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
             "timestamp TIMESTAMP, timestampType INT")

# JSON value of one broker record, as the ingestion side writes it.
WIRE_MESSAGE = ("message_id STRING, id STRING, video_id STRING, author STRING, "
                "message STRING, timestamp STRING, platform STRING")

# Enriched chat history: chat columns, three model labels, topic, ingest time.
CHAT_HISTORY = ("id STRING, video_id STRING, author STRING, message STRING, "
                "timestamp TIMESTAMP, platform STRING, emotion STRING, toxicity STRING, "
                "interaction_type STRING, topic STRING, ingested_at TIMESTAMP")

CHAT_PAGES = ("page_id BIGINT, video_id STRING, live_chat_id STRING, fetched_at TIMESTAMP, "
              "page_token STRING, body STRING")

VIDEO_RESPONSES = "request_id BIGINT, video_id STRING, fetched_at TIMESTAMP, body STRING"

VIDEO_LINKS = "link_id BIGINT, topic STRING, submitted_at TIMESTAMP, link STRING"

SIGNAL_SNAPSHOTS = ("poll_id BIGINT, topic STRING, store_key STRING, polled_at TIMESTAMP, "
                    "value STRING")

LABELED_MESSAGES = ("row_no BIGINT, message STRING, emotion STRING, toxicity STRING, "
                    "interaction_type STRING")

SENTIMENT_CORPUS = "row_no BIGINT, Data STRING, Class STRING"

EMOTION_CORPUS = "row_no BIGINT, Sentence STRING, Emotion STRING, dataset STRING, type STRING"

MODEL_OUTPUTS = ("output_id BIGINT, model STRING, row_no BIGINT, true_label STRING, "
                 "logits ARRAY<DOUBLE>, input_ids ARRAY<BIGINT>, attention_mask ARRAY<BIGINT>, "
                 "token_vectors ARRAY<ARRAY<FLOAT>>")

MODEL_LABELS = "model STRING, class_index INT, label STRING"

LEXICON_ENTRIES = ("entry_id BIGINT, lexicon STRING, priority INT, term STRING, "
                   "replacement STRING")

TABLES = {
    "chat_wire": CHAT_WIRE,
    "chat_history": CHAT_HISTORY,
    "chat_pages": CHAT_PAGES,
    "video_responses": VIDEO_RESPONSES,
    "video_links": VIDEO_LINKS,
    "signal_snapshots": SIGNAL_SNAPSHOTS,
    "labeled_messages": LABELED_MESSAGES,
    "sentiment_corpus": SENTIMENT_CORPUS,
    "emotion_corpus": EMOTION_CORPUS,
    "model_outputs": MODEL_OUTPUTS,
    "model_labels": MODEL_LABELS,
    "lexicon_entries": LEXICON_ENTRIES,
}

# Chat-list API page body and video-lookup body, as far as the jobs read them.
CHAT_PAGE_BODY = ("items ARRAY<STRUCT<id: STRING, snippet: STRUCT<displayMessage: STRING, "
                  "publishedAt: STRING>, authorDetails: STRUCT<displayName: STRING>>>, "
                  "nextPageToken STRING, pollingIntervalMillis BIGINT")

VIDEO_RESPONSE_BODY = ("items ARRAY<STRUCT<id: STRING, liveStreamingDetails: "
                       "STRUCT<activeLiveChatId: STRING>>>")

# Column order of the message history table.
HISTORY_COLUMNS = ("id", "video_id", "author", "message", "timestamp", "platform",
                   "emotion", "toxicity", "interaction_type")

LABEL_COLUMNS = ("emotion", "toxicity", "interaction_type")

# Label each model falls back to when it yields nothing for a row.
FALLBACK_LABELS = {"toxicity": "unknown", "emotion": "neutral", "interaction_type": "other"}
