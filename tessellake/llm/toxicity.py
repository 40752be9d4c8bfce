"""Toxicity classifier: logistic regression on hashed word n-grams, trained by FTRL-proximal.

Features are the distinct words, word pairs and pairs with one word between of
a text, as 32-bit hashes.  The beginnings of longer words count too, so that an
insult is known whatever its ending.  Each coordinate has its own learning rate, and the
L1 term keeps weights at zero until several texts speak for them, so what is
left is a short list that fits any task.  Training reads a bounded sample of
the labelled rows; scoring reads all texts, whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.llm.folds import held_out
from tessellake.llm.texts import FOLDED_VALUES, IS_PUNCTUATION, find_words, mix, span_hashes, text_chunks
from tessellake.session import ship_package
from tessellake.sources.tables import read_table

#: Most labelled rows that training reads (an expected number: rows are picked by a hash of their id).
TRAINING_ROWS = 16_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1
THRESHOLD = 0.7
#: Lengths in bytes of the word beginnings that count as features.
STEMS = (4, 5, 6)
_HASH_BITS = np.uint64(32)


def feature_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature and owner of each word, word stem, adjacent pair, and pair with one word between."""
    words = find_words(data, offsets, between=IS_PUNCTUATION)
    h, owner = words.hashes, words.owners()
    features, owners = [h], [owner]
    for length in STEMS:
        longer = np.flatnonzero(words.ends - words.starts > length)
        starts = words.starts[longer]
        features.append(mix(span_hashes(FOLDED_VALUES[data], starts, starts + length) + np.uint64(7)))
        owners.append(owner[longer])
    for gap, salt in ((1, 3), (2, 5)):
        same = np.flatnonzero(owner[:-gap] == owner[gap:]) if len(owner) > gap else np.zeros(0, dtype=np.int64)
        features.append(mix(h[same] * np.uint64(salt) + h[same + gap]))
        owners.append(owner[same])
    return np.concatenate(features) >> _HASH_BITS, np.concatenate(owners)


def train_ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on texts given as arrays of distinct 32-bit features.  Returns the features with weight, their weights, and the bias."""
    # A text moves a feature by less than one in each epoch, so features of fewer texts can't get past L1.
    least = int(L1 // epochs) + 1
    shared = np.zeros(1 << 24, dtype=np.uint16)  # texts by the top bits of a feature; a collision only keeps more
    for e in examples:
        at = e >> np.uint32(8)
        shared[at] = np.minimum(shared[at], 60_000) + 1
    examples = [e[shared[e >> np.uint32(8)] >= least] for e in examples]
    names = np.unique(np.concatenate([*examples, np.zeros(0, dtype=np.uint32)]))
    parts = [np.searchsorted(names, e).astype(np.uint32) for e in examples]
    z, n = np.zeros(len(names)), np.zeros(len(names))
    z0 = n0 = 0.0

    def weight(z, n, l1):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(parts)):
            at = parts[i]
            zi, ni = z[at], n[at]
            w, w0 = weight(zi, ni, L1), float(weight(z0, n0, 0.0))
            g = 1 / (1 + np.exp(-np.clip(w.sum() + w0, -35, 35))) - labels[i]
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * w
            n[at] = ni + g * g
            z0 += g - (np.sqrt(n0 + g * g) - np.sqrt(n0)) / ALPHA * w0
            n0 += g * g
    w = weight(z, n, L1)
    return names[w != 0], w[w != 0], float(weight(z0, n0, 0.0))


def fit_toxicity(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights learned from about ``training_rows`` rows of ``labels``, or all if there are fewer.

    Rows without an id, text or label are left out.  An id counts once, with its
    highest label and the first of its texts in byte order.  Without any labelled text
    the model has no weights and scores everything one half.
    """
    ship_package(df.sparkSession)
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col)).cast("double").alias("label"))
    share = min(1.0, training_rows / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .filter(F.col("text").isNotNull()).join(F.broadcast(picked), "id") \
        .groupBy("id").agg(F.max("label").alias("label"), F.min("text").alias("text")).select("label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                found, owner = feature_hashes(data, offsets)
                keys = np.unique(np.stack([owner.astype(np.uint64), found], axis=1), axis=0) if len(found) else \
                    np.zeros((0, 2), dtype=np.uint64)
                bounds = np.searchsorted(keys[:, 0], np.arange(last - first + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(first, last - first),
                     pa.array([keys[a:b, 1].astype(np.uint32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                              pa.binary())], ["label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, truth = [], []
        for batch in batches:
            truth += batch.column("label").to_pylist()
            examples += [np.frombuffer(x, dtype=np.uint32) for x in batch.column("features").to_pylist()]
        names, weights, bias = train_ftrl(examples, np.array(truth))
        yield pa.RecordBatch.from_arrays([pa.array([names.astype(np.int64)], pa.list_(pa.int64())),
                                          pa.array([weights], pa.list_(pa.float64())), pa.array([bias])],
                                         ["names", "weights", "bias"])

    model = rows.mapInArrow(features, "label double, features binary") \
        .repartition(1).sortWithinPartitions(F.xxhash64("features")) \
        .mapInArrow(fit, "names array<long>, weights array<double>, bias double").collect()
    if not model:
        return np.zeros(0, dtype=np.uint64), np.zeros(0), 0.0
    return np.array(model[0].names, dtype=np.uint64), np.array(model[0].weights), model[0].bias


def score_texts(data: np.ndarray, offsets: np.ndarray, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """Probability of toxicity for each text."""
    names, weights, bias = model
    total = np.full(len(offsets) - 1, bias)
    if len(names):
        likely = np.zeros(1 << 20, dtype=bool)
        likely[(names >> np.uint64(12)).astype(np.int64)] = True
        found, owner = feature_hashes(data, offsets)
        some = np.flatnonzero(likely[(found >> np.uint64(12)).astype(np.int64)])
        found, owner = found[some], owner[some]
        at = np.minimum(np.searchsorted(names, found), len(names) - 1)
        hit = names[at] == found
        pairs = np.unique(owner[hit] * len(names) + at[hit])
        total += np.bincount(pairs // len(names), weights[pairs % len(names)], minlength=len(total))
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score_toxicity(df: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text_col: str = "text",
                   out: str = "score") -> DataFrame:
    """The table with a toxicity score between 0 and 1 as its last column, in place of one with that name; null text counts as empty."""
    spark = df.sparkSession
    df = df.drop(out)
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(at)):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score_texts(data, offsets, shared.value))],
                                                 [*part.schema.names, out])

    return df.mapInArrow(run, df.select("*", F.lit(0.0).alias(out)).schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of them."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).filter(~held_out("doc_id", folds=3, fold=1))
    model = fit_toxicity(documents, labels)
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id", folds=3, fold=1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def remove_toxic(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 threshold: float = THRESHOLD) -> DataFrame:
    """Keep the rows that score below ``threshold`` with a model learned from ``labels``, with all their columns.

    Empty and null texts stay unless the labels make the empty text toxic.
    """
    held = "toxicity score"
    while held in df.columns:
        held += " "
    return score_toxicity(df, fit_toxicity(df, labels, id_col, text_col), text_col, held) \
        .filter(F.col(held) < threshold).drop(held)
