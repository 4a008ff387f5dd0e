"""Scoring stored model outputs: probabilities, top labels, metrics and loss.

Model outputs are large (one row per scored message); the label vocabulary
is one row per model and class.  Joins against the vocabulary are many-to-one
and AQE broadcasts the vocabulary side after measuring it.  Metrics are
computed from a confusion table of size models x labels^2, never from
collected predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.columns import normalize_label
from chatpulse.functions.model_math import argmax, focal_loss, log_prob_at, softmax
from chatpulse.schemas import FALLBACK_LABELS


def class_counts(labels: DataFrame) -> DataFrame:
    """Number of classes per model."""
    return labels.groupBy("model").agg(F.count(F.lit(1)).alias("n_classes"))


def with_usable_logits(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Outputs with `usable`: logits present and of the model's class count."""
    joined = outputs.join(class_counts(labels), "model", "left")
    usable = F.col("logits").isNotNull() & (F.size("logits") == F.col("n_classes"))
    return joined.withColumn("usable", F.coalesce(usable, F.lit(False)))


def class_probabilities(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Softmax of each output's logits in the model's class order."""
    scored = with_usable_logits(outputs.select("output_id", "model", "logits"), labels)
    return scored.select("output_id", "model",
                         F.when(F.col("usable"), softmax(F.col("logits"))).alias("probs"))


def top_label(outputs: DataFrame, labels: DataFrame, *keep: str) -> DataFrame:
    """Most probable class, its label and its softmax confidence, with the columns `keep`."""
    scored = with_usable_logits(outputs.select("output_id", "model", "logits", *keep), labels)
    idx = F.when(F.col("usable"), argmax(F.col("logits")))
    conf = F.when(F.col("usable"), F.exp(log_prob_at(F.col("logits"), argmax(F.col("logits")))))
    picked = scored.select("output_id", "model", idx.alias("class_index"), conf.alias("confidence"), *keep)
    named = picked.join(labels.select("model", "class_index", "label"),
                        ["model", "class_index"], "left")
    return named.select("output_id", "model", "class_index", "label", "confidence", *keep)


#: The model behind each label column of a message.
LABEL_MODELS = {"toxicity": "toxicity_v1", "emotion": "emotion_v1", "interaction_type": "interaction_v1"}


def _message_texts(messages: DataFrame) -> DataFrame:
    """(row_no, message), once per row_no; stored repeats are copies."""
    return messages.groupBy("row_no").agg(F.first("message").alias("message"))


def label_from_outputs(outputs: DataFrame, labels: DataFrame, messages: DataFrame,
                       on_error: str = "fallback") -> DataFrame:
    """One row per scored message with the newest label of each model.

    A model whose newest output gives no label has failed: the message gets its
    fallback label and `inference_failed`, or, with `on_error="fail"`, the job
    fails. A model without an output for the message gives a null label.
    """
    newest = F.max_by("logits", "output_id").alias("logits")
    latest = outputs.groupBy("row_no", "model").agg(F.max("output_id").alias("output_id"), newest)
    label = normalize_label("label")
    if on_error == "fail":
        scored = F.col("model").isin(*LABEL_MODELS.values())
        label = F.when(scored & label.isNull(), F.raise_error(F.format_string(
            "model %s gave no label in output %s", "model", "output_id")).cast("string")).otherwise(label)
    named = top_label(latest, labels, "row_no").select("row_no", "model", label.alias("label"))
    found = named.groupBy("row_no").agg(*(
        F.max(F.when(F.col("model") == model, F.struct(F.col("label")))).alias(column)
        for column, model in LABEL_MODELS.items()))
    failed = [F.col(column).isNotNull() & F.col(column)["label"].isNull() for column in LABEL_MODELS]
    chosen = [F.when(fail, F.lit(FALLBACK_LABELS[column])).otherwise(F.col(column)["label"]).alias(column)
              for column, fail in zip(LABEL_MODELS, failed)]
    return found.join(_message_texts(messages), "row_no", "left").select(
        "row_no", "message", *chosen, (failed[0] | failed[1] | failed[2]).alias("inference_failed"))


def misclassified_messages(outputs: DataFrame, labels: DataFrame, messages: DataFrame) -> DataFrame:
    """Every stored prediction that differs from the true label, with the message and its confidence."""
    truth = normalize_label("true_label")
    wrong = (top_label(outputs, labels, "row_no", "true_label")
             .where(truth.isNotNull() & F.col("label").isNotNull() & (truth != F.col("label"))))
    return wrong.join(_message_texts(messages), "row_no", "left").select(
        "output_id", "model", "row_no", "message", truth.alias("truth"), F.col("label").alias("prediction"), "confidence")


def decode_labels(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Predicted index (argmax of any-length logits) mapped to its label name."""
    picked = outputs.select("output_id", "model", argmax(F.col("logits")).alias("class_index"))
    named = picked.join(labels.select("model", "class_index", "label"),
                        ["model", "class_index"], "left")
    return named.select("output_id", "model", "class_index", "label")


def prediction_pairs(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """(model, truth, prediction) per output; truth trimmed and lower-cased."""
    scored = with_usable_logits(outputs.select("output_id", "model", "true_label", "logits"), labels)
    picked = scored.where("usable").select(
        "output_id", "model", normalize_label("true_label").alias("truth"),
        argmax(F.col("logits")).alias("class_index"))
    pairs = picked.join(labels.select("model", "class_index", F.col("label").alias("prediction")),
                        ["model", "class_index"]).select("output_id", "model", "truth", "prediction")
    return pairs.where(F.col("truth").isNotNull() & F.col("prediction").isNotNull())


def confusion_counts(pairs: DataFrame) -> DataFrame:
    """Count of each (model, truth, prediction)."""
    return pairs.groupBy("model", "truth", "prediction").agg(F.count(F.lit(1)).alias("count"))


def per_label_counts(confusion: DataFrame) -> DataFrame:
    """Per model and label: true positives, predicted count and true count."""
    as_truth = confusion.select("model", F.col("truth").alias("label"),
                                F.when(F.col("truth") == F.col("prediction"), F.col("count"))
                                .otherwise(0).alias("tp"),
                                F.lit(0).cast("bigint").alias("predicted"),
                                F.col("count").alias("support"))
    as_pred = confusion.select("model", F.col("prediction").alias("label"),
                               F.lit(0).cast("bigint").alias("tp"),
                               F.col("count").alias("predicted"),
                               F.lit(0).cast("bigint").alias("support"))
    return as_truth.unionByName(as_pred).groupBy("model", "label").agg(
        F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"),
        F.sum("support").alias("support"))


def _with_f1(counts: DataFrame) -> DataFrame:
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return counts.withColumn("precision", p.cast("double")).withColumn(
        "recall", r.cast("double")).withColumn("f1", f1)


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Per model: pairs, accuracy, macro F1 over labels seen, weighted F1."""
    per_label = _with_f1(per_label_counts(confusion))
    return per_label.groupBy("model").agg(
        F.sum("support").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"),
    ).select("model", F.col("n").cast("bigint").alias("n"), "accuracy", "f1_macro",
             "f1_weighted")


def class_report(confusion: DataFrame, labels: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support for every vocabulary label, seen or not."""
    per_label = per_label_counts(confusion)
    vocab = labels.select("model", "class_index", "label").dropDuplicates(["model", "class_index"])
    full = vocab.join(per_label, ["model", "label"], "left").fillna(
        0, subset=["tp", "predicted", "support"])
    return _with_f1(full).select("model", "class_index", "label", "precision", "recall", "f1",
                                 F.col("support").cast("bigint").alias("support"))


def prediction_loss(outputs: DataFrame, labels: DataFrame, alpha: float = 0.2,
                    gamma: float = 2.0) -> DataFrame:
    """Focal loss of the true class per model: usable rows, mean and sum."""
    scored = with_usable_logits(
        outputs.select("output_id", "model", "logits",
                       normalize_label("true_label").alias("truth")), labels)
    vocab = labels.select("model", F.col("label").alias("truth"),
                          F.col("class_index").alias("truth_index")) \
        .dropDuplicates(["model", "truth"])
    rows = scored.where("usable AND truth IS NOT NULL").join(vocab, ["model", "truth"])
    loss = focal_loss(log_prob_at(F.col("logits"), F.col("truth_index")), alpha, gamma)
    return rows.select("model", loss.alias("loss")).groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("loss").alias("loss_mean"),
        F.sum("loss").alias("loss_sum"))


# --- The same results as DuckDB SQL, for tests ----------------------------

_SCORED_SQL = """
WITH k AS (SELECT model, count(*) AS n_classes FROM model_labels GROUP BY model),
o AS (
  SELECT o.*, o.logits IS NOT NULL AND len(o.logits) = k.n_classes AS usable
  FROM model_outputs o LEFT JOIN k USING (model)
)
"""

CLASS_PROBABILITIES_SQL = _SCORED_SQL + """
SELECT output_id, model,
       CASE WHEN coalesce(usable, false) THEN list_transform(logits,
         lambda x: exp(x - list_max(logits)) / list_sum(list_transform(logits,
              lambda y: exp(y - list_max(logits))))) END AS probs
FROM o
"""

TOP_LABEL_SQL = _SCORED_SQL + """, t AS (
  SELECT output_id, model,
         CASE WHEN coalesce(usable, false)
              THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS class_index,
         CASE WHEN coalesce(usable, false) THEN 1.0 / list_sum(list_transform(logits,
              lambda y: exp(y - list_max(logits)))) END AS confidence
  FROM o)
SELECT t.output_id, t.model, t.class_index, l.label, t.confidence
FROM t LEFT JOIN model_labels l ON l.model = t.model AND l.class_index = t.class_index
"""

DECODE_LABELS_SQL = """
WITH t AS (SELECT output_id, model,
                  CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS class_index
           FROM model_outputs)
SELECT t.output_id, t.model, t.class_index, l.label
FROM t LEFT JOIN model_labels l ON l.model = t.model AND l.class_index = t.class_index
"""

_NORM_TRUTH = "lower(regexp_replace(true_label, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))"

CONFUSION_COUNTS_SQL = f"""
WITH top AS ({TOP_LABEL_SQL}),
p AS (SELECT o.model, {_NORM_TRUTH} AS truth, top.label AS prediction
      FROM model_outputs o JOIN top USING (output_id))
SELECT model, truth, prediction, count(*) AS count FROM p
WHERE truth IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
"""

_PER_LABEL_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}), pl AS (
  SELECT model, label, sum(tp) AS tp, sum(predicted) AS predicted, sum(support) AS support FROM (
    SELECT model, truth AS label, CASE WHEN truth = prediction THEN count ELSE 0 END AS tp,
           0 AS predicted, count AS support FROM c
    UNION ALL
    SELECT model, prediction, 0, count, 0 FROM c) GROUP BY ALL
), f AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM pl
), g AS (
  SELECT *, CASE WHEN precision + recall > 0
                 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM f)
"""

CLASSIFICATION_METRICS_SQL = _PER_LABEL_SQL + """
SELECT model, CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS accuracy,
       avg(f1) AS f1_macro, sum(f1 * support) / sum(support) AS f1_weighted
FROM g GROUP BY model
"""

CLASS_REPORT_SQL = _PER_LABEL_SQL + """
SELECT v.model, v.class_index, v.label, coalesce(g.precision, 0) AS precision,
       coalesce(g.recall, 0) AS recall, coalesce(g.f1, 0) AS f1,
       CAST(coalesce(g.support, 0) AS BIGINT) AS support
FROM model_labels v LEFT JOIN g ON g.model = v.model AND g.label = v.label
"""

PREDICTION_LOSS_SQL = _SCORED_SQL + f""", t AS (
  SELECT o.model, o.logits, l.class_index AS ti
  FROM o JOIN model_labels l ON l.model = o.model AND l.label = {_NORM_TRUTH}
  WHERE coalesce(o.usable, false)
), p AS (
  SELECT model, logits[ti + 1] - list_max(logits)
         - ln(list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS log_p FROM t)
SELECT model, count(*) AS n, avg(0.2 * pow(1 - exp(log_p), 2) * -log_p) AS loss_mean,
       sum(0.2 * pow(1 - exp(log_p), 2) * -log_p) AS loss_sum
FROM p GROUP BY model
"""

EMBED_MESSAGES_SQL = """
SELECT output_id, model,
  list_transform(range(1, CAST(len(token_vectors[1]) AS BIGINT) + 1), lambda j: CAST(list_sum(list_transform(range(1, CAST(len(token_vectors) AS BIGINT) + 1),
         lambda i: token_vectors[i][j] * coalesce(attention_mask[i], 0)))
         / greatest(coalesce(list_sum(attention_mask), 0), 1e-9) AS FLOAT)) AS embedding
FROM model_outputs
"""

LABEL_FROM_OUTPUTS_SQL = f"""
WITH top AS ({TOP_LABEL_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY row_no, model ORDER BY output_id DESC) AS place FROM model_outputs),
n AS (SELECT o.row_no, o.model, lower(trim(top.label, E' \\t\\n')) AS label FROM o JOIN top USING (output_id) WHERE place = 1),
m AS (SELECT row_no, any_value(message) AS message FROM labeled_messages GROUP BY row_no)
SELECT row_no, message,
       max(coalesce(label, 'unknown')) FILTER (model = 'toxicity_v1'), max(coalesce(label, 'neutral')) FILTER (model = 'emotion_v1'),
       max(coalesce(label, 'other')) FILTER (model = 'interaction_v1'),
       coalesce(bool_or(label IS NULL) FILTER (model IN ('toxicity_v1', 'emotion_v1', 'interaction_v1')), false)
FROM n LEFT JOIN m USING (row_no) GROUP BY row_no, message
"""

MISCLASSIFIED_MESSAGES_SQL = f"""
WITH top AS ({TOP_LABEL_SQL}), m AS (SELECT row_no, any_value(message) AS message FROM labeled_messages GROUP BY row_no),
o AS (SELECT *, lower(trim(true_label, E' \\t\\n')) AS truth FROM model_outputs)
SELECT o.output_id, o.model, o.row_no, m.message, truth, top.label, top.confidence
FROM o JOIN top USING (output_id) LEFT JOIN m ON m.row_no = o.row_no WHERE truth <> top.label
"""
