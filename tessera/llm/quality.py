"""Document quality by attention over passages.

Labels exist per document, but what makes a document good or bad may sit in a
few passages.  Every passage of the whole text is encoded; gated attention
weights, learned from the document labels alone, say how much each passage
counts, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes in a passage; the last one of a text may be shorter.
PASSAGE = 1024
GRAM_BUCKETS = 128

#: Classes of bytes: other, space, line break, lower case, upper case, digit, sentence mark, exclamation, symbol, non-ASCII.
CLASSES = 10
BYTE_CLASS = np.array([9 if i > 127 else 1 if i in b" \t" else 2 if i in b"\r\n" else 3 if 97 <= i <= 122 else 4 if 65 <= i <= 90
                       else 5 if 48 <= i <= 57 else 6 if i in b".,;:?'\"-()" else 7 if i == 33 else 8 if i > 32 else 0
                       for i in range(256)], dtype=np.int64)
FEATURES = CLASSES * CLASSES + GRAM_BUCKETS + 2


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and how many each text has (at least one).

    Features are the shares of neighbouring byte classes, the shares of hashed
    four-byte sequences, and how concentrated and how varied the latter are.
    """
    rows, counts = [], []
    for text in texts:
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        n = max(1, -(-len(data) // PASSAGE))
        counts.append(n)
        row = np.zeros((n, FEATURES), dtype=np.float32)
        if len(data) > 3:
            passage = np.arange(len(data) - 3) // PASSAGE
            kind = BYTE_CLASS[data]
            pairs = np.bincount(passage * CLASSES**2 + kind[:-3] * CLASSES + kind[1:-2], minlength=n * CLASSES**2)
            wide = data.astype(np.uint32)
            grams = (wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24) * np.uint32(0x9E3779B1) >> np.uint32(22)
            fine = np.bincount(passage * 1024 + grams, minlength=n * 1024).reshape(n, 1024)
            size = np.maximum(1, np.bincount(passage, minlength=n))[:, None]
            row[:, :CLASSES**2] = np.sqrt(pairs.reshape(n, -1) / size)
            row[:, CLASSES**2:-2] = np.sqrt(fine.reshape(n, GRAM_BUCKETS, -1).sum(axis=2) / size)
            row[:, -2] = np.log1p((fine.astype(np.float64)**2).sum(axis=1) / size[:, 0]) / 4
            row[:, -1] = (fine > 0).sum(axis=1) / np.minimum(size[:, 0], 1024)
        rows.append(row)
    return np.concatenate(rows) if rows else np.zeros((0, FEATURES), np.float32), np.array(counts, dtype=np.int64)


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and classifier, as arrays by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, hidden: int, gate: int, seed: int) -> AttentionModel:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0]**-0.5, shape)
        return cls({"encode": draw(FEATURES, hidden), "encode_bias": np.zeros(hidden), "value": draw(hidden, gate), "gate": draw(hidden, gate),
                    "attend": draw(gate), "classify": draw(hidden), "bias": np.zeros(1)})

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        starts = np.cumsum(counts) - counts
        bag = np.repeat(np.arange(len(counts)), counts)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logits = (value * gate) @ w["attend"]
        e = np.exp(logits - np.maximum.reduceat(logits, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ w["classify"] + w["bias"], -30, 30)))
        return {"starts": starts, "bag": bag, "h": h, "value": value, "gate": gate, "a": a, "z": z, "score": score}

    def gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w, f = self.weights, self.forward(x, counts)
        error = (f["score"] - labels) / len(labels)
        dz = error[:, None] * w["classify"]
        pull = (f["h"] * dz[f["bag"]]).sum(axis=1)
        dlogit = f["a"] * (pull - np.add.reduceat(f["a"] * pull, f["starts"])[f["bag"]])
        dvalue = dlogit[:, None] * w["attend"] * f["gate"] * (1 - f["value"]**2)
        dgate = dlogit[:, None] * w["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
        dh = f["a"][:, None] * dz[f["bag"]] + dvalue @ w["value"].T + dgate @ w["gate"].T
        dh *= 1 - f["h"]**2
        return {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "value": f["h"].T @ dvalue, "gate": f["h"].T @ dgate,
                "attend": (f["value"] * f["gate"]).T @ dlogit, "classify": f["z"].T @ error, "bias": error.sum(keepdims=True)}


def fit(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 3e-3,
        decay: float = 1e-4, hidden: int = 32, gate: int = 16, seed: int = 7) -> AttentionModel:
    """Fit by Adam with weight decay; without any document the model is left untrained."""
    model, rng = AttentionModel.fresh(hidden, gate, seed), np.random.default_rng(seed)
    mean, spread = {k: np.zeros_like(v) for k, v in model.weights.items()}, {k: np.zeros_like(v) for k, v in model.weights.items()}
    starts, step = np.cumsum(counts) - counts, 0
    for epoch in range(epochs):
        order = rng.permutation(len(counts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in chosen])
            step += 1
            for name, slope in model.gradients(x[rows], counts[chosen], labels[chosen]).items():
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.001 * (slope**2 - spread[name])
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.999**step)) + 1e-8)
                model.weights[name] -= rate * (1 - epoch / epochs) * (change + decay * model.weights[name])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 8_000) -> AttentionModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Rows without an id or label are left out; a document labelled more than once
    takes the mean.  Only the sample's passage features reach the driver.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.avg(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([encode_passages([text])[0].tobytes() for text in texts.to_pylist()], pa.binary())

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", features("text").alias("x")).toPandas().sort_values(["doc_id", "x"]))
    passages = [np.frombuffer(x, dtype=np.float32).reshape(-1, FEATURES) for x in rows["x"]]
    x = np.concatenate(passages) if passages else np.zeros((0, FEATURES), np.float32)
    return fit(x, np.array([len(p) for p in passages], dtype=np.int64), rows["label"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: how likely each whole text is labelled 1.

    Null and empty texts are scored as one passage without content.  Other
    columns pass through; a column already named ``score`` is replaced.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        bodies, out = texts.to_pylist(), []
        for at in range(0, len(bodies), 256):
            out.append(model.forward(*encode_passages(bodies[at:at + 256]))["score"])
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    rest = [F.col(f"`{name}`") for name in docs.columns if name.lower() != "score"]
    return docs.select(*rest, score.asNondeterministic()(F.col(text)).alias("score"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
