"""Text classifiers trained and applied with MLlib.

Training runs on executors through MLlib's distributed optimisers (L-BFGS
over `treeAggregate`), so the corpus is never collected; only the fitted
coefficients (classes x features) live on the driver.  Text features are
hashed term frequencies of the cleaned tokens (the four tags count as
tokens), optionally IDF-weighted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from chatpulse.operators.evaluation import classification_metrics, confusion_counts


@dataclass(frozen=True)
class ClassifierSpec:
    """A classifier over hashed token counts; the knobs that matter.

    `model` is "logreg" (multinomial logistic regression, L-BFGS for up to
    `max_iter` passes; the default penalty did best on a held-out part of the
    training split) or "naive_bayes" (multinomial, one distributed pass).
    """

    name: str = "hashed_logreg"
    model: str = "logreg"
    num_features: int = 1 << 16
    use_idf: bool = False
    max_iter: int = 50
    reg_param: float = 0.1
    elastic_net: float = 0.0
    smoothing: float = 1.0
    balance_classes: bool = False


def _tokens_stage(text_col: str) -> RegexTokenizer:
    # Cleaned text is single-space separated; tags such as <LAUGH> stay whole.
    return RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=" ", gaps=True,
                          toLowercase=False)


def class_weights(train: DataFrame, label_col: str = "label") -> DataFrame:
    """Per-row weight n / (k * n_label), so every class weighs the same in total."""
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.agg(F.sum("_n").alias("_total"), F.count(F.lit(1)).alias("_k")) \
        .withColumn("_one", F.lit(1))
    weights = counts.withColumn("_one", F.lit(1)).join(totals, "_one") \
        .select(label_col, (F.col("_total") / (F.col("_k") * F.col("_n"))).alias("_weight"))
    return train.join(weights, label_col, "left")


def build_pipeline(spec: ClassifierSpec, text_col: str = "text", label_col: str = "label",
                   vocabulary: Sequence[str] | None = None) -> Pipeline:
    """Tokens -> hashed counts -> (IDF) -> classifier.

    Classes are the labels of `vocabulary`, or else those of the training rows.
    """
    if vocabulary is None:
        indexer = StringIndexer(inputCol=label_col, outputCol="_label_idx", stringOrderType="alphabetAsc",
                                handleInvalid="skip")
    else:
        indexer = StringIndexerModel.from_labels(sorted(vocabulary), inputCol=label_col, outputCol="_label_idx",
                                                 handleInvalid="skip")
    stages = [
        indexer,
        _tokens_stage(text_col),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=spec.num_features),
    ]
    features = "_tf"
    if spec.use_idf:
        stages.append(IDF(inputCol="_tf", outputCol="_tfidf"))
        features = "_tfidf"
    common = dict(featuresCol=features, labelCol="_label_idx", predictionCol="_pred_idx",
                  probabilityCol="_probability", rawPredictionCol="_logits")
    if spec.model == "naive_bayes":
        clf = NaiveBayes(modelType="multinomial", smoothing=spec.smoothing, **common)
    elif spec.model == "logreg":
        clf = LogisticRegression(family="multinomial", maxIter=spec.max_iter,
                                 regParam=spec.reg_param, elasticNetParam=spec.elastic_net,
                                 **common)
    else:
        raise ValueError(f"unknown classifier {spec.model!r}")
    if spec.balance_classes:
        clf.setWeightCol("_weight")
    stages.append(clf)
    return Pipeline(stages=stages)


def fit_classifier(train: DataFrame, spec: ClassifierSpec = ClassifierSpec(),
                   text_col: str = "text", label_col: str = "label",
                   vocabulary: Sequence[str] | None = None) -> PipelineModel:
    """Fit on rows with a label; `balance_classes` adds per-class weights."""
    rows = train.where(F.col(label_col).isNotNull())
    if spec.balance_classes:
        rows = class_weights(rows, label_col)
    return build_pipeline(spec, text_col, label_col, vocabulary).fit(rows)


def model_labels(model: PipelineModel) -> list[str]:
    """The label vocabulary of a fitted pipeline, in class-index order."""
    return list(model.stages[0].labels)


def predict(model: PipelineModel, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Add the predicted label, its probability and the raw logits.

    The label indexer (stage 0) is only needed for fitting and is skipped, so
    rows without a label, or with a label unseen in training, are scored too.
    """
    scored = PipelineModel(model.stages[1:]).transform(df)
    names = IndexToString(inputCol="_pred_idx", outputCol=prediction_col,
                          labels=model_labels(model))
    probs = vector_to_array(F.col("_probability"))
    out = names.transform(scored).withColumn(
        "probability", F.get(probs, F.col("_pred_idx").cast("int"))).withColumn(
        "logits", vector_to_array(F.col("_logits")))
    drop = [c for c in out.columns if c.startswith("_")]
    return out.drop(*drop)


@dataclass(frozen=True)
class MLlibScorer:
    """A fitted classifier as a scorer of message text (see `operators.scoring`)."""

    column: str
    model: PipelineModel

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        prepared = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
        stages = self.model.stages[1:]
        tokens = stages[0].copy({stages[0].inputCol: "_text"})
        applied = PipelineModel([tokens, *stages[1:]]).transform(prepared)
        names = IndexToString(inputCol="_pred_idx", outputCol=self.column,
                              labels=model_labels(self.model))
        out = names.transform(applied)
        return out.drop(*[c for c in out.columns if c.startswith("_")])


def train_and_predict(corpus: DataFrame, spec: ClassifierSpec = ClassifierSpec(),
                      model_path: str | None = None) -> DataFrame:
    """Fit on the train split, save the model if asked, predict the test split:
    `row_no, label, prediction, probability`.

    The label vocabulary, a few words, comes from both splits.
    """
    train = corpus.where(F.col("split") == "train")
    test = corpus.where((F.col("split") == "test") & F.col("label").isNotNull())
    labels = [r["label"] for r in corpus.where("label is not null").select("label").distinct().collect()]
    model = fit_classifier(train, spec, vocabulary=labels)
    if model_path:
        model.save(model_path)
    return predict(model, test).select("row_no", "label", "prediction", "probability")


def compare_models(corpus: DataFrame, specs: Sequence[ClassifierSpec],
                   dataset: str) -> DataFrame:
    """Train and score each spec on one split; one report row per spec with
    accuracy and F1 as percentages rounded to 2 decimals."""
    train = corpus.where(F.col("split") == "train").persist()
    test = corpus.where((F.col("split") == "test") & F.col("label").isNotNull()).persist()
    reports = []
    for spec in specs:
        scored = predict(fit_classifier(train, spec), test)
        pairs = scored.select(F.lit(spec.name).alias("model"), F.col("label").alias("truth"),
                              "prediction")
        metrics = classification_metrics(confusion_counts(pairs))
        reports.append(metrics.select(
            F.lit(dataset).alias("Dataset"), F.col("model").alias("Model"),
            F.round(F.col("accuracy") * 100, 2).alias("Accuracy"),
            F.round(F.col("f1_macro") * 100, 2).alias("F1-Macro"),
            F.round(F.col("f1_weighted") * 100, 2).alias("F1-Weighted")))
    return combine_reports(*reports)


def combine_reports(*reports: DataFrame) -> DataFrame:
    """Stack per-dataset reports, keeping duplicates."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _as_vector(df: DataFrame, features_col: str) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql.types import ArrayType

    if isinstance(df.schema[features_col].dataType, ArrayType):
        return df.withColumn("_features", array_to_vector(F.col(features_col)))
    return df.withColumn("_features", F.col(features_col))


def fit_vector_head(train: DataFrame, features_col: str, label_col: str,
                    model: str = "naive_bayes", max_iter: int = 50,
                    reg_param: float = 0.01) -> PipelineModel:
    """A classifier head over a vector (or array) feature column.

    "naive_bayes" (multinomial, one pass; features must be non-negative, as
    pooled counts are) or "logreg" (multinomial logistic regression).
    """
    rows = _as_vector(train.where(F.col(label_col).isNotNull()), features_col)
    common = dict(featuresCol="_features", labelCol="_label_idx", predictionCol="_pred_idx",
                  probabilityCol="_probability", rawPredictionCol="_logits")
    if model == "naive_bayes":
        head = NaiveBayes(modelType="multinomial", **common)
    elif model == "logreg":
        head = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param,
                                  **common)
    else:
        raise ValueError(f"unknown head {model!r}")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="_label_idx", stringOrderType="alphabetAsc"),
        head,
    ])
    return pipeline.fit(rows)


def apply_vector_head(model: PipelineModel, df: DataFrame, features_col: str,
                      prediction_col: str) -> DataFrame:
    """Label, its probability and the logits from a fitted vector head."""
    lr = model.stages[-1]
    scored = lr.transform(_as_vector(df, features_col))
    names = IndexToString(inputCol="_pred_idx", outputCol=prediction_col,
                          labels=list(model.stages[0].labels))
    out = names.transform(scored).withColumn(
        f"{prediction_col}_probability",
        F.get(vector_to_array(F.col("_probability")), F.col("_pred_idx").cast("int"))
    ).withColumn(f"{prediction_col}_logits", vector_to_array(F.col("_logits")))
    return out.drop(*[c for c in out.columns if c.startswith("_")])
