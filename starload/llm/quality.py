"""Text quality as a generalised additive model with pairwise interactions.

Each document becomes a few shape features: shares of upper-case letters,
digits, symbols and repeated words, word lengths and the like. The model is a
sum of lookup tables, one per feature and one per chosen pair of features.
Training cycles through the features and adds to each table, by a small step, a
shallow tree fitted to what the sum still gets wrong; pairs that explain most
of the rest are then boosted in the same way. Scoring bins the features and
adds up table entries, for a whole batch of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starload.llm.tables import id_text, with_id_type
from starload.llm.training_rows import held_out, training_documents

FEATURES = (
    "upper_share", "digit_share", "space_share", "symbol_share", "mark_share", "bar_share", "bang_share", "line_share",
    "non_ascii_share", "log_length", "word_length", "distinct_words", "repeated_next", "late_symbols", "sentence_marks",
)
_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, np.frombuffer(b"#$%&*+/<=>@[]^_`{|}~\\", dtype=np.uint8))
_GROUPS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),
        _SYMBOLS,
        np.isin(_BYTES, np.frombuffer(b".,;:!?'\"()-", dtype=np.uint8)),
        _BYTES == ord("|"),
        _BYTES == ord("!"),
        _BYTES == 10,
        _BYTES >= 128,
    ],
    axis=1,
).astype(float)


def text_features(text: str | None) -> list[float]:
    """The values of FEATURES; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, dtype=np.uint8)
    n = max(1, len(raw))
    shares = np.bincount(raw, minlength=256) @ _GROUPS / n
    words = data.split()
    count = max(1, len(words))
    half = raw[len(raw) // 2 :]
    return [
        *shares,
        np.log1p(len(raw)),
        (n - shares[2] * n) / count,
        len(set(words)) / count**0.85,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        float(_SYMBOLS[half].mean()) if len(half) else 0.0,
        (data.count(b". ") + data.count(b".\n")) / count,
    ]


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """A regression tree over ordered bins: the step of each bin's leaf."""
    g, h = gradient.cumsum(), weight.cumsum()
    total = g[-1] ** 2 / (h[-1] + smooth)
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (h[:-1] + smooth) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + smooth) - total
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > 1e-9:
            return np.concatenate([_leaves(gradient[:cut], weight[:cut], depth - 1, smooth), _leaves(gradient[cut:], weight[cut:], depth - 1, smooth)])
    return np.full(len(g), g[-1] / (h[-1] + smooth))


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    """A tree over a grid of two features: one cut by rows, then each side by columns."""
    g, h = gradient.sum(1).cumsum()[:-1], weight.sum(1).cumsum()[:-1]
    gain = g**2 / (h + smooth) + (gradient.sum() - g) ** 2 / (weight.sum() - h + smooth) if len(g) else np.zeros(0)
    cut = int(gain.argmax()) + 1 if len(gain) else len(gradient)
    parts = [(gradient[a:b], weight[a:b]) for a, b in ((0, cut), (cut, len(gradient))) if b > a]
    return np.concatenate([np.tile(_leaves(x.sum(0), w.sum(0), 1, smooth), (len(x), 1)) for x, w in parts])


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``edges`` holds each feature's cut points."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, most_bins: int = 32, cycles: int = 120, pairs: int = 8, step: float = 0.15, smooth: float = 5.0
) -> AdditiveModel:
    """Fit by cyclic boosting. Without both labels the score is one constant."""
    width = features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, most_bins + 1)[1:-1])) if len(labels) else np.zeros(0) for i in range(width)]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        rows, columns = len(model.tables[i]), len(model.tables[j])
        return np.bincount(bins[:, i] * columns + bins[:, j], values, rows * columns).reshape(rows, columns)

    for _ in range(cycles):
        for i, table in enumerate(model.tables):
            g, h = residual()
            change = step * _leaves(np.bincount(bins[:, i], g, len(table)), np.bincount(bins[:, i], h, len(table)), 2, smooth)
            table += change
            total += change[bins[:, i]]
    g, h = residual()

    def explained(pair: tuple[int, int]) -> float:
        a, w = grid(*pair, g), grid(*pair, h)
        leaves = _pair_leaves(a, w, smooth)
        return float((a * leaves).sum())

    chosen = sorted(combinations(range(width), 2), key=explained, reverse=True)[:pairs]
    model.pairs = {pair: np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]]))) for pair in chosen}
    for _ in range(cycles // 4):
        for (i, j), table in model.pairs.items():
            g, h = residual()
            change = step * _pair_leaves(grid(i, j, g), grid(i, j, h), smooth)
            table += change
            total += change[bins[:, i], bins[:, j]]
    return model


def _feature_rows(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))


def train_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> AdditiveModel:
    """Fit on at most ``most_rows`` labelled documents of each class."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(_feature_rows(batch["text"]), columns=list(FEATURES))
            out["label"] = batch["label"].to_numpy()
            yield out

    schema = ", ".join(f"{f} double" for f in FEATURES) + ", label int"
    rows = training_documents(docs, labels, "quality", most_rows).mapInPandas(features, schema).toPandas().sort_values([*FEATURES, "label"])
    return fit_additive_model(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most_rows: int = 10_000) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability of good quality from the whole text alone,
    ``predicted`` is 1 from ``threshold`` on. Labels of held-out documents are
    not learned from. Null texts count as empty. With no labels, or labels of one kind, all
    documents get the same score. Other columns are not read.
    """
    model = train_quality_model(docs, labels, most_rows)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value = model.score(_feature_rows(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": value, "predicted": (value >= threshold).astype("int32")})

    scored = docs.select(id_text("doc_id"), "text", held_out().alias("held_out")).mapInPandas(score, "doc_id string, held_out boolean, score double, predicted int")
    return with_id_type(scored, "doc_id", docs)
