"""A document quality classifier: histogram gradient-boosted trees over document statistics.

Trees are fitted on binned statistics of a bounded labelled sample and stored as
flat arrays, which numpy walks for all documents of a slice at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import map_arrow, prefix_hash, share_of, slices, span_hash, utf8, words

TRAIN_ROWS = 20_000  # labelled documents used for fitting, about
TREES, DEPTH, BINS = 60, 4, 64
RATE, LEAST_WEIGHT, SHRINK = 0.2, 2.0, 1.0
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789", "stop": b".,;:?", "loud": b"!",
            "symbol": b"#*$%&|<>{}[]=~^\\_@+/", "quote": b"\"'()-", "line": b"\n", "wide": bytes(range(128, 256))}
STATISTICS = ["bytes", "words", "word_length", *_CLASSES, "distinct_words", "repeated_next", "commonest_word", "distinct_lines", "short_words", "long_words"]


def statistics(column) -> np.ndarray:
    """One row of statistics for each text; empty texts have zeros."""
    data, at = utf8(column)
    n = len(at) - 1
    size = np.diff(at)
    start, end, first = words(data, at)
    count = np.diff(first)
    row = np.repeat(np.arange(n), count)
    prefix = prefix_hash(data)
    value = span_hash(prefix, start, end)
    per = lambda x, by: x / np.maximum(by, 1)
    total = lambda flag: np.concatenate([[0], np.cumsum(flag)])
    out = [np.log1p(size), np.log1p(count), per(np.bincount(row, end - start, n), count)]
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        out.append(per(np.diff(total(table[data])[at]), size))
    again = np.zeros(len(value), bool)
    again[1:] = (value[1:] == value[:-1]) & (row[1:] == row[:-1])
    distinct, most = np.zeros(n), np.zeros(n)
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if b > a:
            own = np.sort(value[a:b])
            cuts = np.flatnonzero(own[1:] != own[:-1])
            distinct[k] = len(cuts) + 1
            most[k] = np.diff(cuts, prepend=-1, append=b - a - 1).max()
    line_end = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, at[1:][size > 0]]))
    line_start = np.concatenate([[0], line_end[:-1]]) if len(line_end) else line_end
    line_row = np.searchsorted(at, line_start, "right") - 1
    line = np.unique(np.stack([line_row.astype(np.uint64), span_hash(prefix, line_start, np.where(data[line_end - 1] == 10, line_end - 1, line_end))]), axis=1)[0].astype(np.int64) if len(line_end) else line_end
    length = end - start
    out += [per(distinct, count), per(np.bincount(row, again, n), count), per(most, count), per(np.bincount(line, minlength=n), np.bincount(line_row, minlength=n)),
            per(np.bincount(row, length <= 3, n), count), per(np.bincount(row, length > 14, n), count)]
    return np.stack(out, 1).astype(np.float32)


def fit_trees(x: np.ndarray, y: np.ndarray) -> dict:
    """Boost depth-``DEPTH`` trees for the logistic loss; each is a full binary tree in flat arrays."""
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    inner = (1 << DEPTH) - 1
    model = {"base": base, "feature": np.zeros((TREES, inner), np.int64), "cut": np.full((TREES, inner), np.inf, np.float32), "leaf": np.zeros((TREES, inner + 1))}
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], 1)  # bin b holds values up to cut b
    features = x.shape[1]
    slot = binned + np.arange(features) * BINS
    score = np.full(len(y), base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            width, offset = 1 << depth, (1 << depth) - 1
            place = (slot + (node * features * BINS)[:, None]).ravel()
            sums = [np.bincount(place, np.repeat(v, features), width * features * BINS).reshape(width, features, BINS).cumsum(2) for v in (slope, weight)]
            gain = sum((s**2 / (w + SHRINK)) * ((w >= LEAST_WEIGHT) | (w == w[..., -1:])) for s, w in ((sums[0], sums[1]), (sums[0][..., -1:] - sums[0], sums[1][..., -1:] - sums[1])))
            allowed = (sums[1] >= LEAST_WEIGHT) & (sums[1][..., -1:] - sums[1] >= LEAST_WEIGHT)
            gain = np.where(allowed, gain - sums[0][..., -1:]**2 / (sums[1][..., -1:] + SHRINK), -1).reshape(width, -1)
            best = gain.argmax(1)
            feature, bin_ = best // BINS, best % BINS
            for k in range(width):
                if gain[k, best[k]] > 1e-6:
                    model["feature"][tree, offset + k] = feature[k]
                    model["cut"][tree, offset + k] = cuts[feature[k]][bin_[k]]
            cut = model["cut"][tree, offset + node]
            node = node * 2 + (x[np.arange(len(y)), model["feature"][tree, offset + node]] > cut)
        top, bottom = np.bincount(node, slope, inner + 1), np.bincount(node, weight, inner + 1)
        model["leaf"][tree] = RATE * top / (bottom + SHRINK)
        score += model["leaf"][tree][node]
    return model


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    score, row = np.full(len(x), model["base"]), np.arange(len(x))
    inner = model["feature"].shape[1]
    for feature, cut, leaf in zip(model["feature"], model["cut"], model["leaf"], strict=True):
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < inner:  # all rows are at the same depth
            node = 2 * node + 1 + (x[row, feature[node]] > cut[node])
        score += leaf[node - inner]
    return 1 / (1 + np.exp(-score))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> dict:
    """Fit the classifier on about ``TRAIN_ROWS`` documents that ``labels`` marks 0 or 1.

    Repeated labels of a document count by their mean. The statistics of the sample
    are computed on the executors; the driver fits the trees on those few numbers.
    """
    marks = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg((F.avg(label_col) >= 0.5).cast("double").alias("label"))
    sample = share_of(marks, None, TRAIN_ROWS, "id")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id")

    def start():
        def step(batch):
            for part in slices(batch, "text"):
                yield {"id": part.column("id"), "label": part.column("label"), "x": list(statistics(part.column("text")))}
        return step

    table = map_arrow(rows, start, "id bigint, label double, x array<float>").toPandas().sort_values("id", kind="stable")
    return fit_trees(np.array(table["x"].tolist(), np.float32).reshape(-1, len(STATISTICS)), table["label"].to_numpy())


def score(docs: DataFrame, model: dict, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``, the probability that a document's whole text has label 1.

    All columns stay; one that is called ``name`` is replaced. Null texts count as
    empty, and empty texts get a score as well.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(name)
    schema = type(kept.schema)(list(kept.schema.fields)).add(name, "double")

    def start():
        def step(batch):
            for part in slices(batch, text_col):
                yield {c: part.column(c) for c in part.schema.names} | {name: predict(shared.value, statistics(part.column(text_col)))}
        return step

    return map_arrow(kept, start, schema)
