"""Model inference on executors: tokenisation, encoders and ONNX models.

Python runs only where a native library is needed (a subword tokenizer, the
ONNX runtime), always in Arrow-batched iterator pandas UDFs: the model or
tokenizer is loaded once per Python worker and reused across batches.  Model
files are shipped with `SparkContext.addFile`, so executors read a local copy.

The hashed-token encoder is native: each token maps to a hashed one-hot
vector, and mean pooling of those vectors is computed by MLlib's feature
hashing and L1 normalisation.  It stands in for a learned encoder when none
is supplied.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from chatpulse.functions.text import TAGS

TOKENS_SCHEMA = "input_ids array<bigint>, attention_mask array<bigint>"

_WORKER_CACHE: dict[tuple, object] = {}


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a local file to every executor; returns the name to look up there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _local(name_or_path: str) -> str:
    if os.path.exists(name_or_path):
        return name_or_path
    return SparkFiles.get(name_or_path)


# --- subword tokenisation -------------------------------------------------

def _load_tokenizer(file_name: str, extra_tokens: tuple[str, ...]):
    key = ("tokenizer", file_name, extra_tokens)
    if key not in _WORKER_CACHE:
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(_local(file_name))
        tok.encode_special_tokens = False
        if extra_tokens:
            tok.add_special_tokens(list(extra_tokens))
        _WORKER_CACHE[key] = tok
    return _WORKER_CACHE[key]


def tokenize(text: Column, tokenizer_file: str, max_len: int | None = None, pad_id: int = 0,
             pad_to_max: bool = True, extra_tokens: Sequence[str] = TAGS) -> Column:
    """Token ids and attention mask per text from a `tokenizers` JSON file.

    Each of `extra_tokens` (the four tags by default) is one token.  By default
    every token is returned, without padding.  A model with a fixed input size
    sets `max_len`, which cuts longer texts and, with `pad_to_max`, pads shorter ones.
    """
    extras = tuple(extra_tokens)

    @pandas_udf(TOKENS_SCHEMA)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tok = _load_tokenizer(tokenizer_file, extras)
        for texts in batches:
            encoded = tok.encode_batch([t if isinstance(t, str) else "" for t in texts],
                                       add_special_tokens=False)
            ids = [e.ids[:max_len] for e in encoded]
            width = max_len if pad_to_max and max_len else 0
            yield pd.DataFrame({
                "input_ids": [i + [pad_id] * (width - len(i)) for i in ids],
                "attention_mask": [[1] * len(i) + [0] * (width - len(i)) for i in ids],
            })

    return encode(text)


# --- native hashed encoder -------------------------------------------------

def hashed_mean_encoder(df: DataFrame, text_col: str, out_col: str,
                        dim: int = 256) -> DataFrame:
    """Sentence vectors: the mean of one-hot hashed token vectors.

    Each space-separated token maps to one of `dim` buckets; mean pooling of
    those one-hot vectors over the tokens is the L1-normalised bucket count,
    so MLlib's `HashingTF` and `Normalizer` compute it natively.  No tokens
    gives the zero vector.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer

    stages = Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="_enc_tokens", pattern=" ",
                       toLowercase=False),
        HashingTF(inputCol="_enc_tokens", outputCol="_enc_counts", numFeatures=dim),
        Normalizer(inputCol="_enc_counts", outputCol=out_col, p=1.0),
    ])
    prepared = df.withColumn("_enc_text", F.coalesce(F.col(text_col), F.lit("")))
    stages.getStages()[0].setInputCol("_enc_text")
    encoded = stages.fit(prepared).transform(prepared)
    return encoded.drop("_enc_text", "_enc_tokens", "_enc_counts")


# --- ONNX models -----------------------------------------------------------

def _load_session(model_file: str):
    key = ("onnx", model_file)
    if key not in _WORKER_CACHE:
        import onnxruntime as ort

        opts = ort.SessionOptions()
        opts.intra_op_num_threads = 1  # one inference thread per task slot
        _WORKER_CACHE[key] = ort.InferenceSession(_local(model_file), opts,
                                                  providers=["CPUExecutionProvider"])
    return _WORKER_CACHE[key]


def _as_matrix(output, n_classes: int | None = None) -> np.ndarray:
    """A model's class scores as a float matrix (tensor or list-of-maps output)."""
    if isinstance(output, list) and output and isinstance(output[0], dict):
        keys = sorted(output[0].keys())
        return np.array([[row[k] for k in keys] for row in output], dtype=np.float64)
    return np.asarray(output, dtype=np.float64).reshape(len(output), -1)


@dataclass(frozen=True)
class OnnxModel:
    """An ONNX model shipped to executors.

    `inputs` names the model inputs fed from array columns, in order;
    `output` picks the output holding class scores (index or name).
    """

    file_name: str
    inputs: tuple[str, ...]
    output: int | str = 0
    dtype: str = "float32"
    batch_size: int = 256

    def _run(self, session, wanted: str, chunk: pd.DataFrame) -> list:
        # Feed only the inputs the model declares (an exported model may take
        # ids without a mask, for example).
        declared = {i.name for i in session.get_inputs()}
        feeds = {name: np.stack([np.asarray(v, dtype=self.dtype) for v in chunk[col]])
                 for name, col in zip(self.inputs, chunk.columns) if name in declared}
        return list(_as_matrix(session.run([wanted], feeds)[0], None))

    def scores(self, *cols: Column) -> Column:
        """Class scores per row as array<double>; NULL when inference fails."""
        spec = self

        @pandas_udf("array<double>")
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            session = _load_session(spec.file_name)
            names = [o.name for o in session.get_outputs()]
            wanted = spec.output if isinstance(spec.output, str) else names[spec.output]
            for frame in batches:
                out: list = []
                for start in range(0, len(frame), spec.batch_size):
                    chunk = frame.iloc[start:start + spec.batch_size]
                    try:
                        out.extend(spec._run(session, wanted, chunk))
                    except Exception:  # retry row by row; a failing row scores NULL
                        for i in range(len(chunk)):
                            try:
                                out.extend(spec._run(session, wanted, chunk.iloc[i:i + 1]))
                            except Exception:
                                out.append(None)
                yield pd.Series([None if r is None else list(map(float, r)) for r in out])

        return run(F.struct(*[c.alias(f"input_{i}") for i, c in enumerate(cols)]))


def label_from_scores(scores: Column, labels: Sequence[str]) -> Column:
    """Name of the highest score (lowest index on ties); NULL for NULL scores."""
    idx = F.array_position(scores, F.array_max(scores)) - 1
    names = F.array(*[F.lit(x) for x in labels])
    return F.when(scores.isNotNull(), F.get(names, idx.cast("int")))


@dataclass(frozen=True)
class OnnxScorer:
    """Scorer over ONNX models: text features -> class scores -> label."""

    column: str
    model: OnnxModel
    labels: tuple[str, ...]
    features: Callable[[Column], Sequence[Column]]

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        inputs = self.features(F.col(text_col))
        return df.withColumn(self.column,
                             label_from_scores(self.model.scores(*inputs), self.labels))
