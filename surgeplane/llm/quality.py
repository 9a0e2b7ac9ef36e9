"""Quality scores from attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is
encoded, gated attention learns which passages decide the label, and the
attention-weighted passage representation is scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeplane.llm.tables import read_corpus

PASSAGE_BYTES = 400
#: Labelled documents that a model is fitted on, on average; more are left out.
TRAINING_DOCUMENTS = 5_000
THRESHOLD = 0.3

_HIDDEN, _EPOCHS, _STEP = 12, 300, 0.02


def _byte_classes() -> np.ndarray:
    """Class of each byte: white space, lower case, upper case, digit, sentence
    mark, other mark, table bar, and non-ASCII."""
    classes = np.full(256, 5, np.int64)
    for members, number in (
        (b" \t\n\v\f\r", 0), (bytes(range(97, 123)), 1), (bytes(range(65, 91)), 2), (b"0123456789", 3),
        (b".,;:?'\"()-", 4), (b"|", 6), (bytes(range(128, 256)), 7),
    ):
        classes[list(members)] = number
    return classes


_CLASS = _byte_classes()
_PAIRS = 64
FEATURES = _PAIRS + 1


def encode_passages(text: str | None) -> np.ndarray:
    """One row per passage of the whole text: the shares of neighbouring byte
    classes, and the share of distinct words."""
    data = (text or "").encode("utf-8", "replace")
    count = max(1, -(-len(data) // PASSAGE_BYTES))
    out = np.zeros((count, FEATURES), np.float32)
    if len(data) > 1:
        classes = _CLASS[np.frombuffer(data, np.uint8)]
        passage = np.arange(len(data) - 1) // PASSAGE_BYTES
        pairs = np.bincount(passage * _PAIRS + classes[:-1] * 8 + classes[1:], minlength=count * _PAIRS)
        pairs = pairs.reshape(-1, _PAIRS)[:count].astype(np.float32)
        out[:, :_PAIRS] = pairs / np.maximum(pairs.sum(1, keepdims=True), 1)
    for i in range(count):
        words = data[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES].split()
        out[i, _PAIRS] = len(set(words)) / len(words) if words else 1.0
    return out


class AttentionModel:
    """Gated attention over passages, with all parameters in one dict."""

    def __init__(self, params: dict[str, np.ndarray]):
        self.params = params

    @classmethod
    def start(cls, seed: int = 7) -> AttentionModel:
        draw = np.random.default_rng(seed).normal
        shape = {"encode": (FEATURES, _HIDDEN), "value": (_HIDDEN, _HIDDEN), "gate": (_HIDDEN, _HIDDEN),
                 "attend": (_HIDDEN,), "score": (_HIDDEN,)}
        params = {k: draw(0, 1 / np.sqrt(s[0]), s) for k, s in shape.items()}
        return cls(params | {"encode_bias": np.zeros(_HIDDEN), "bias": np.zeros(1), "mean": np.zeros(FEATURES), "scale": np.ones(FEATURES)})

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts``: the first row of each document in ``passages``."""
        p, sizes = self.params, np.diff(np.append(starts, len(passages)))
        inputs = (passages - p["mean"]) / p["scale"]
        hidden = np.tanh(inputs @ p["encode"] + p["encode_bias"])
        value, gate = np.tanh(hidden @ p["value"]), 1 / (1 + np.exp(-hidden @ p["gate"]))
        raw = (value * gate) @ p["attend"]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        pooled = np.add.reduceat(weight[:, None] * hidden, starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ p["score"] + p["bias"][0], -30, 30)))
        return {"inputs": inputs, "hidden": hidden, "value": value, "gate": gate, "weight": weight,
                "pooled": pooled, "score": score, "sizes": sizes}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        p, s = self.params, self.forward(passages, starts)
        error = (s["score"] - labels) / len(labels)
        of_passage = np.repeat(error, s["sizes"])
        credit = s["hidden"] @ p["score"]
        mean_credit = np.repeat(s["pooled"] @ p["score"], s["sizes"])
        raw = of_passage * s["weight"] * (credit - mean_credit)
        value = raw[:, None] * p["attend"] * s["gate"] * (1 - s["value"] ** 2)
        gate = raw[:, None] * p["attend"] * s["value"] * s["gate"] * (1 - s["gate"])
        hidden = (of_passage * s["weight"])[:, None] * p["score"] + value @ p["value"].T + gate @ p["gate"].T
        inner = hidden * (1 - s["hidden"] ** 2)
        return {"encode": s["inputs"].T @ inner, "encode_bias": inner.sum(0), "value": s["hidden"].T @ value,
                "gate": s["hidden"].T @ gate, "attend": (s["value"] * s["gate"]).T @ raw,
                "score": s["pooled"].T @ error, "bias": np.array([error.sum()])}

    def fit(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Full-batch Adam, with a small pull of the weights towards zero."""
        self.params["mean"], self.params["scale"] = passages.mean(0), passages.std(0) + 0.01
        first = {k: 0.0 for k in self.params}
        second = dict(first)
        for step in range(1, _EPOCHS + 1):
            for name, grad in self.gradients(passages, starts, labels).items():
                grad = grad + 1e-4 * self.params[name]
                first[name] = 0.9 * first[name] + 0.1 * grad
                second[name] = 0.999 * second[name] + 0.001 * grad**2
                size = np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
                self.params[name] = self.params[name] - _STEP * first[name] / (1 - 0.9**step) / size
        return self


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> dict[str, np.ndarray] | None:
    """Fits the model on labelled documents outside the held-out fifth.

    About ``training_documents`` of them are used, chosen by a hash of the id;
    each gives all its passages.  The fit runs in one task, whose input that
    number bounds.  Labels that are null are ignored and a repeated label counts
    once.  Without documents of both labels there is no model (None).
    """
    usable = (
        labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("quality").cast("double").alias("__quality"))
    )
    share = training_documents / max(1, usable.count())
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("__model", F.lit(0))

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        bags = [encode_passages(t) for t in table["text"]]
        quality = table["__quality"].to_numpy()
        if len(set(quality)) < 2:
            return pd.DataFrame([], columns=["name", "shape", "values"], dtype=object)
        starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
        model = AttentionModel.start().fit(np.concatenate(bags).astype(np.float64), starts, quality)
        return pd.DataFrame(
            [(k, list(v.shape), v.ravel().tolist()) for k, v in model.params.items()], columns=["name", "shape", "values"]
        )

    fitted = rows.groupBy("__model").applyInPandas(fit, "name string, shape array<int>, values array<double>").collect()
    return {r["name"]: np.array(r["values"]).reshape(r["shape"]) for r in fitted} or None


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def with_quality(docs: DataFrame, model: dict[str, np.ndarray] | None, score: str = "quality_score") -> DataFrame:
    """Adds the score of every whole text, 0 to 1.  Null and empty texts are
    one passage without characters.  Without a model every score is 0.5."""
    if model is None:
        return docs.withColumn(score, F.lit(0.5))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        fitted, out, bags, rows = AttentionModel(model), [], [], 0
        for i, text in enumerate(texts):
            bags.append(encode_passages(text.as_py()))
            rows += len(bags[-1])
            if rows >= 20_000 or i == len(texts) - 1:
                starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
                out.append(fitted.forward(np.concatenate(bags), starts)["score"])
                bags, rows = [], 0
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    # Otherwise a later filter on the score would run the model a second time.
    return docs.withColumn(score, scores.asNondeterministic()("text"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches ``threshold``, with their columns."""
    scored = with_quality(docs, fit_quality_model(docs, labels), "__score")
    return scored.filter(F.col("__score") >= threshold).select(*docs.columns)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels table."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_corpus(spark, tables_dir, "labels"))
    return with_quality(docs, model, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
