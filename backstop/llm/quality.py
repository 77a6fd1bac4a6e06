"""Document quality as a generalised additive model with pairwise interactions.

The log-odds of good quality are a sum of one lookup table per text feature and
one per chosen pair of features.  The tables are learned by cyclic boosting:
each round visits every feature in turn and adds a shallow tree fitted to the
current residuals, which over binned values is a step function on the bins.
Scoring a document is then a handful of bin lookups and additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.llm.staging import column, utf8

FEATURES = (
    "log_bytes", "word_length", "upper_share", "digit_share", "symbol_share", "stop_share",
    "distinct_words", "longest_word", "line_repeats", "word_repeats", "sentence_words", "line_words",
)
# Labelled rows the model is fitted on; of more, those with the smallest hash of
# their id count.  The fit runs on one machine, so this bounds its memory.
FIT_ROWS = 100_000

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'\"-:;?()")
_STOPS = b".,?"


def text_features(text: bytes) -> tuple[float, ...]:
    """The features of one text, in the order of ``FEATURES``; all 0 for a blank one."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(text)
    lines = [x for x in text.split(b"\n") if x]
    stops = size - len(text.translate(None, _STOPS))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return (
        math.log1p(size),
        (size - n) / n,
        (size - len(text.translate(None, _UPPER))) / size,
        (size - len(text.translate(None, _DIGITS))) / size,
        (size - len(text.translate(None, _SYMBOLS))) / size,
        stops / n,
        len(set(words)) / n ** 0.85,
        math.log1p(max(map(len, words))),
        1 - len(set(lines)) / len(lines),
        repeats / n,
        math.log1p(n / (stops + 1)),
        math.log1p(n / len(lines)),
    )


def feature_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, features``: one array of ``FEATURES`` per input row, null texts as empty."""
    schema = T.StructType([docs.schema[id_col], T.StructField("features", T.ArrayType(T.DoubleType(), False))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t) for t in utf8(batch, text_col)]
            yield pa.RecordBatch.from_arrays([column(batch, id_col), pa.array(rows, pa.list_(pa.float64()))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(measure, schema)


@dataclass
class AdditiveModel:
    """Bin edges by feature and log-odds tables by feature and by pair of features."""

    base: float
    edges: list[np.ndarray]
    single: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.single):
            total += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[i], x[:, i], "right"), np.searchsorted(self.pair_edges[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.array([])


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """Step function over bins with at most ``leaves`` steps, split greedily by gain."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + smooth)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = max(
            ((gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)), default=(0, 0)
        )
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    steps = [(g[b] - g[a]) / (h[b] - h[a] + smooth) for a, b in zip(cuts, cuts[1:])]
    return np.repeat(steps, np.diff(cuts))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 32, leaves: int = 3,
        n_pairs: int = 6, pair_bins: int = 8, smooth: float = 5.0) -> AdditiveModel:
    """Boost the single tables cyclically, then the pairs that explain most of
    what is left.  Without rows, or with one label only, every score is the
    smoothed share of good labels."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(math.log(share / (1 - share)), [], [], [], {})
    columns = range(x.shape[1])
    model.edges = [_edges(x[:, j], bins) for j in columns]
    model.pair_edges = [_edges(x[:, j], pair_bins) for j in columns]
    model.single = [np.zeros(len(e) + 1) for e in model.edges]
    if len(y) == 0 or y.min() == y.max():
        return model
    at = [np.searchsorted(model.edges[j], x[:, j], "right") for j in columns]
    logit = np.full(len(y), model.base)

    def boost(index: np.ndarray, size: int, tree) -> np.ndarray:
        p = 1 / (1 + np.exp(-logit))
        step = rate * tree(np.bincount(index, y - p, size), np.bincount(index, p * (1 - p), size))
        logit[:] += step[index]
        return step

    for _ in range(rounds):
        for j in columns:
            model.single[j] += boost(at[j], len(model.single[j]), lambda g, h: _shallow_tree(g, h, leaves, smooth))

    wide = [np.searchsorted(model.pair_edges[j], x[:, j], "right") for j in columns]
    cells = {(i, j): (wide[i] * (len(model.pair_edges[j]) + 1) + wide[j]) for i, j in combinations(columns, 2)}
    shapes = {(i, j): (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1) for i, j in cells}
    p = 1 / (1 + np.exp(-logit))
    explained = {
        k: float((np.bincount(c, y - p) ** 2 / (np.bincount(c, p * (1 - p)) + smooth)).sum()) for k, c in cells.items()
    }
    chosen = sorted(explained, key=lambda k: (-explained[k], k))[:n_pairs]
    model.pairs = {k: np.zeros(shapes[k]) for k in chosen}
    for _ in range(rounds // 3):
        for k in chosen:
            step = boost(cells[k], model.pairs[k].size, lambda g, h: g / (h + smooth))
            model.pairs[k] += step.reshape(shapes[k])
    return model


def held_out(id_col: str = "doc_id"):
    """True for the fifth of the ids that no model is fitted on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def fit_on(features: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
           fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on the labelled rows outside the held-out fifth, at most ``fit_rows`` of them."""
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(id_col)).select(id_col, F.col(label_col).cast("double").alias("y"))
    rows = features.join(known, id_col).select("features", "y", F.xxhash64(id_col).alias("at"), id_col)
    sample = rows.orderBy("at", id_col).limit(fit_rows).toPandas()
    x = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, sample["y"].to_numpy(float))


def score(features: DataFrame, model: AdditiveModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col, score`` of every row of a feature table."""
    shared = features.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([features.schema[id_col], T.StructField("score", T.DoubleType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = column(batch, "features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([column(batch, id_col), pa.array(shared.value.scores(x))], names=schema.names)

    return features.select(id_col, "features").mapInArrow(add_up, schema)


def keep_scored(docs: DataFrame, model: AdditiveModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``; columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_features(t) for t in utf8(batch, text_col)], float).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(shared.value.scores(x) >= least))

    return docs.mapInArrow(keep, docs.schema)
