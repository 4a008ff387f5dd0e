"""Corpus preparation: deduplicate, filter, cap, reshape, split and encode.

"First" and "last" always mean by an explicit order column (`row_no`, the
file order), never by scan order, so results do not depend on partitioning.
Deduplication uses aggregates with map-side partial combining, so a message
repeated in a third of the corpus costs one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRAY_EMOTION = "viewer_request"
CORPUS_CAP = 13_000
LABEL_COLUMNS = ("emotion", "toxicity", "interaction_type")


def first_row_per(df: DataFrame, keys: Sequence[str], order_col: str = "row_no") -> DataFrame:
    """One row per distinct `keys` (NULL is one value): the smallest `order_col`."""
    others = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*others), F.col(order_col)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, "_first.*")


def dedup_messages(corpus: DataFrame, key: str = "message") -> DataFrame:
    """Keep the first row (smallest row_no) of each raw message text."""
    return first_row_per(corpus, [key]).select(*corpus.columns)


def drop_mislabeled(corpus: DataFrame, col: str = "emotion",
                    values: Sequence[str] = (STRAY_EMOTION,)) -> DataFrame:
    """Drop rows whose label is a stray value from another task; NULL stays."""
    cond = F.lit(True)
    for v in values:
        cond = cond & ~F.col(col).eqNullSafe(F.lit(v))
    return corpus.where(cond)


def take_rows(corpus: DataFrame, n: int = CORPUS_CAP, order_col: str = "row_no",
              last: bool = False) -> DataFrame:
    """The first (or last) `n` rows by `order_col`, planned as a top-k."""
    order = F.col(order_col).desc() if last else F.col(order_col).asc()
    return corpus.orderBy(order).limit(n)


def dedup_rows(df: DataFrame, cols: Sequence[str], order_col: str = "row_no") -> DataFrame:
    """One row per distinct value of `cols` (NULL equals NULL), with its
    smallest `order_col`."""
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col)).select(order_col, *cols)


def to_text_label(chat: DataFrame, sentiment: DataFrame, emotion: DataFrame) -> DataFrame:
    """The three corpus layouts as `(dataset, row_no, text, label)`.

    The chat corpus keeps its emotion label only, then rows equal in text and
    label collapse to their first row.  Values are copied unchanged.
    """
    s = sentiment.select(F.lit("sentiment").alias("dataset"), "row_no",
                         F.col("Data").alias("text"), F.col("Class").alias("label"))
    e = emotion.select(F.lit("emotion").alias("dataset"), "row_no",
                       F.col("Sentence").alias("text"), F.col("Emotion").alias("label"))
    c = dedup_rows(chat.select("row_no", F.col("message").alias("text"),
                               F.col("emotion").alias("label")), ["text", "label"])
    c = c.select(F.lit("chat").alias("dataset"), "row_no", "text", "label")
    return s.unionByName(e).unionByName(c)


def label_distribution(corpus: DataFrame, cols: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Counts of each non-NULL value of each label column, ranked within the
    column, with the corpus row total.

    One unpivot and one aggregate; the row total is the sum of a column's
    counts including its NULL group, so no second pass over the data.
    """
    long = corpus.select(*cols).unpivot([], list(cols), "label_column", "value")
    counts = long.groupBy("label_column", "value").agg(F.count(F.lit(1)).alias("count"))
    per_col = Window.partitionBy("label_column")
    ranked = counts.withColumn("total_rows", F.sum("count").over(per_col)) \
        .where(F.col("value").isNotNull())
    rank = F.rank().over(per_col.orderBy(F.col("count").desc()))
    return ranked.select("label_column", "value", "count", rank.cast("int").alias("rank"),
                         F.col("total_rows").cast("bigint").alias("total_rows"))


def split_of(id_col: str | Column, seed: int = 42, test_share: float = 0.2) -> Column:
    """'test' or 'train' from a hash of seed and id: reproducible, independent
    of partitioning, and about `test_share` test rows."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    bucket = F.pmod(F.xxhash64(F.lit(seed), c), F.lit(1_000_000))
    return F.when(bucket < int(test_share * 1_000_000), F.lit("test")).otherwise(F.lit("train"))


def split_train_test(df: DataFrame, id_col: str = "row_no", seed: int = 42,
                     test_share: float = 0.2) -> DataFrame:
    """Unstratified train/test split by a seeded hash of the id."""
    return df.withColumn("split", split_of(id_col, seed, test_share))


def encode_labels(corpus: DataFrame, label_col: str = "label") -> DataFrame:
    """Attach 0-based ids of a vocabulary fitted on all rows' labels.

    The vocabulary is the distinct non-NULL labels in code-point order (the
    binary string order).  It has one row per class, so ranking it in one
    partition is cheap; the join back is many-to-one and Spark sizes it.
    """
    vocab = corpus.select(F.col(label_col).alias("_label")).where(F.col("_label").isNotNull()) \
        .distinct()
    whole = Window.partitionBy()
    vocab = vocab.select(
        "_label",
        (F.row_number().over(whole.orderBy("_label")) - 1).cast("int").alias("label_id"),
        F.count(F.lit(1)).over(whole).cast("int").alias("_size"))
    joined = corpus.join(vocab.drop("_size"), corpus[label_col] == vocab["_label"], "left") \
        .drop("_label")
    # Attach the vocabulary length, a one-row scalar, through a broadcast
    # equi-join on a constant key.
    size = vocab.agg(F.max("_size").alias("vocab_size")).withColumn("_one", F.lit(1))
    return joined.withColumn("_one", F.lit(1)).join(F.broadcast(size), "_one", "left") \
        .drop("_one")


def prepare_training_corpus(corpus: DataFrame, cap: int = CORPUS_CAP, seed: int = 42,
                            test_share: float = 0.2) -> DataFrame:
    """First row per message, stray labels dropped, capped, reduced to
    `(text, label)`, deduplicated and split: `row_no, text, label, split`."""
    first = dedup_messages(corpus)
    kept = take_rows(drop_mislabeled(first), cap)
    pairs = kept.select("row_no", F.col("message").alias("text"), F.col("emotion").alias("label"))
    unique = dedup_rows(pairs, ["text", "label"])
    return split_train_test(unique, "row_no", seed, test_share) \
        .select("row_no", "text", "label", "split")


def dedup_cleaned_text(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per cleaned text: its first row and how many rows share it."""
    others = [c for c in corpus.columns if c != text_col]
    return corpus.groupBy(text_col).agg(
        F.min_by(F.struct(*others), F.col("row_no")).alias("_first"),
        F.count(F.lit(1)).alias("group_size"),
    ).select("_first.row_no", text_col, *[f"_first.{c}" for c in others if c != "row_no"],
             "group_size")


# --- The same results as DuckDB SQL, for tests ----------------------------

READ_LABELED_CORPUS_SQL = """
SELECT row_no, message, emotion, toxicity, interaction_type FROM labeled_messages
"""

DEDUP_MESSAGES_SQL = """
SELECT row_no, message, emotion, toxicity, interaction_type FROM (
  SELECT *, row_number() OVER (PARTITION BY message ORDER BY row_no) AS rn
  FROM labeled_messages) WHERE rn = 1
"""

DROP_MISLABELED_SQL = """
SELECT row_no, message, emotion, toxicity, interaction_type FROM labeled_messages
WHERE emotion IS DISTINCT FROM 'viewer_request'
"""

TAKE_ROWS_SQL = """
SELECT row_no, message, emotion, toxicity, interaction_type FROM labeled_messages
ORDER BY row_no LIMIT 13000
"""

DEDUP_ROWS_SQL = """
SELECT min(row_no) AS row_no, "Data", "Class" FROM sentiment_corpus GROUP BY "Data", "Class"
"""

TO_TEXT_LABEL_SQL = """
SELECT 'sentiment' AS dataset, row_no, "Data" AS text, "Class" AS label FROM sentiment_corpus
UNION ALL
SELECT 'emotion', row_no, "Sentence", "Emotion" FROM emotion_corpus
UNION ALL
SELECT 'chat', min(row_no), message, emotion FROM labeled_messages GROUP BY message, emotion
"""

LABEL_DISTRIBUTION_SQL = """
WITH l AS (
  SELECT 'emotion' AS label_column, emotion AS value FROM labeled_messages
  UNION ALL SELECT 'toxicity', toxicity FROM labeled_messages
  UNION ALL SELECT 'interaction_type', interaction_type FROM labeled_messages
), c AS (SELECT label_column, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT label_column, value, count,
       CAST(rank() OVER (PARTITION BY label_column ORDER BY count DESC) AS INTEGER) AS rank,
       (SELECT count(*) FROM labeled_messages) AS total_rows
FROM c
"""

_PREPARED_BEFORE_SPLIT_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message ORDER BY row_no) AS rn
                 FROM labeled_messages) WHERE rn = 1
), kept AS (
  SELECT * FROM first WHERE emotion IS DISTINCT FROM 'viewer_request' ORDER BY row_no LIMIT 13000
)
SELECT min(row_no) AS row_no, message AS text, emotion AS label FROM kept GROUP BY message, emotion
"""

# The split itself is a seeded hash and is not restated; these rows are the
# corpus before it.
PREPARED_CORPUS_ROWS_SQL = _PREPARED_BEFORE_SPLIT_SQL
