"""A document quality classifier: regularised quadratic discriminant analysis.

Each text is reduced to a few transformed statistics. Each label gets a Gaussian
over them whose covariance is shrunk towards the pooled one; the score is the
posterior of label 1 from the difference of the two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.hashing import SPACED, split_words, text_chunks
from reviewlens.llm.storage import stored

# Share of the pooled covariance in each label's covariance.
SHRINKAGE = 0.1
# Added to every variance, so that constant statistics do no harm.
RIDGE = 1e-3
# Scores from here on are predicted as label 1.
KEEP_FROM = 0.3
FOLDS = 5

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
# Byte classes that are counted per text.
BYTE_CLASSES = {
    "upper": bytes(range(65, 91)),
    "letters": _LETTERS,
    "digits": bytes(range(48, 58)),
    "sentence_marks": b".,;:?'\"()-",
    "other_marks": bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:?'\"()-"),
    "lines": b"\n",
}
N_FEATURES = len(BYTE_CLASSES) + 5


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (whole + 1.0))


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of transformed statistics per UTF-8 text; an empty text has a row too."""
    sizes = np.array([len(t) for t in texts], np.int64)
    histograms = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]).reshape(-1, 256)
    counts = {name: histograms[:, list(members)].sum(1) for name, members in BYTE_CLASSES.items()}
    words = split_words(texts, SPACED)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), n_words)
    # Distinct words and the most frequent word of each text, from one sort of text number and word hash.
    key = np.sort((owner.astype(np.uint64) << np.uint64(42)) | (words.hashes >> np.uint64(22)))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    text = (key[new] >> np.uint64(42)).astype(np.int64)
    runs = np.diff(np.append(np.flatnonzero(new), len(key)))
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, text, runs)
    distinct = np.bincount(text, minlength=len(texts))
    same = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][same], minlength=len(texts))
    letters = counts["letters"]
    return np.column_stack([
        _log_share(counts["upper"], letters), _log_share(letters, sizes), _log_share(counts["digits"], sizes),
        _log_share(counts["sentence_marks"], sizes), _log_share(counts["other_marks"], sizes),
        _log_share(counts["lines"], n_words), np.log1p(n_words), np.log((sizes + 1.0) / (n_words + 1.0)),
        # Long texts repeat words more, so the number of distinct words is set against a power of the length.
        np.log(distinct + 1.0) - 0.8 * np.log1p(n_words), _log_share(top, n_words), _log_share(repeats, n_words)])


@dataclass
class Discriminant:
    """Means, inverted Cholesky factors, log-determinants and log-priors of labels 0 and 1.

    ``constant`` is the score of every text when the labels don't hold both classes.
    """

    means: list[np.ndarray]
    whiten: list[np.ndarray]
    offsets: list[float]
    constant: float | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of label 1 for each row."""
        if self.constant is not None:
            return np.full(len(x), self.constant)
        log_density = [offset - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(1)
                       for mean, whiten, offset in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit_discriminant(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE,
                     ridge: float = RIDGE) -> Discriminant:
    """Fit from each label's (rows, sum of x, sum of x x')."""
    rows = {label: moments[label][0] if label in moments else 0 for label in (0, 1)}
    total = sum(rows.values())
    if not all(rows.values()):
        return Discriminant([], [], [], (rows[1] + 1) / (total + 2))
    means = {label: moments[label][1] / rows[label] for label in rows}
    scatter = {label: moments[label][2] - rows[label] * np.outer(means[label], means[label]) for label in rows}
    pooled = (scatter[0] + scatter[1]) / total
    model = Discriminant([], [], [])
    for label in (0, 1):
        covariance = (1 - shrinkage) * scatter[label] / rows[label] + shrinkage * pooled + ridge * np.eye(len(pooled))
        factor = np.linalg.cholesky(covariance)
        model.means.append(means[label])
        model.whiten.append(np.linalg.inv(factor))
        model.offsets.append(float(np.log(rows[label] / total) - np.log(np.diag(factor)).sum()))
    return model


def fold(doc_id: Column, folds: int = FOLDS) -> Column:
    """Fold of a document; fold 0 is held out from training."""
    return F.crc32(doc_id.cast("string")) % folds


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for _, texts in text_chunks(batch) for row in text_statistics(texts)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                         ["doc_id", "features"])


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of its whole text."""
    return documents.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, features array<double>")


def train_quality(statistics: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on every labelled document outside fold 0.

    Only one row of sums per label reaches the driver. Labels other than 0 and
    1, null ones and those of unknown documents are left out.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & (fold(F.col("doc_id")) != 0))
             .select("doc_id", F.col("quality").cast("int").alias("quality")))
    x = [F.col("features")[i] for i in range(N_FEATURES)]
    pairs = [(i, j) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]
    sums = (statistics.join(known, "doc_id").groupBy("quality")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in x]).alias("sums"),
                 F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")))
    moments = {}
    for row in sums.collect():
        products = np.zeros((N_FEATURES, N_FEATURES))
        for (i, j), value in zip(pairs, row.products):
            products[i, j] = products[j, i] = value
        moments[row.quality] = (row.n, np.array(row.sums), products)
    return fit_discriminant(moments)


def score_quality(documents: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from ``keep_from`` on).

    Null and empty texts are scored like any other. An empty document table
    gives no rows; without labels of both classes all scores are equal.
    """
    statistics = stored(document_statistics(documents))
    model = train_quality(statistics, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("features").to_pylist(), float).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    scores = statistics.mapInArrow(score, "doc_id long, score double")
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= keep_from).cast("int").alias("predicted"))


def keep_good_documents(documents: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that the classifier does not reject, with all their columns."""
    model = train_quality(document_statistics(documents), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text_statistics(texts)) for _, texts in text_chunks(batch)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= keep_from))
    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/labels.parquet"))
