"""Compression-based quality classifier: text compresses better with a dictionary trained on similar text.

One zstandard dictionary is trained on good text and one on bad. A document's *margin* is the difference between
its two compressed sizes per byte of text. Platt scaling (Platt, 1999), fitted on held-out labelled documents,
converts the margin into the probability that the document is good. A compressor mostly uses its dictionary near
the start of its input, so texts are compressed in chunks to make all of a long text contribute to the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, broadcast, col, exp, lit, pmod, xxhash64

from episeries.llm.execution import map_batches, materialize_if_needed
from episeries.llm.expressions import null_to_empty
from episeries.llm.kernels import Batches, iter_chunks
from episeries.llm.tables import select_by_name
from episeries.operators.columns import union_all
from episeries.runtime.files import Folder
from episeries.runtime.workspace import materialize

TEXT_CHUNK_BYTES = 2048
DICTIONARY_BYTES = 112 * 1024
_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Two compression dictionaries, and the logistic calibration parameters that map a margin to a probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_rows: int = 4000
    ) -> CompressionClassifier:
        """Train on the documents that have a label in ``labels`` (``doc_id``, ``quality`` 1 or 0).

        Two thirds are used to train the dictionaries and the rest for calibration. The split is by text hash, so
        duplicates never leak across it. Each dictionary is trained on at most ``sample_rows`` full texts, which are
        collected to the driver, and calibration uses at most as many margins. Lower it if texts are very long.

        Null labels and labels with a null id are ignored. An id with multiple labels is resolved by majority vote,
        and dropped on a tie. With no labels every score is 0.5; with only one class, every score favours that class.
        """
        texts = select_by_name(docs, "doc_id", "text").withColumn(
            "text", null_to_empty("text")
        )
        sample = texts.join(broadcast(_sample_labels(labels, sample_rows)), "doc_id")
        sample = materialize(
            sample.withColumn("lot", xxhash64("text")), "labelled-sample"
        )

        is_holdout = pmod("lot", lit(3)) == 0
        good = _train_dictionary(
            sample.filter(~is_holdout & col("is_good")), sample_rows
        )
        bad = _train_dictionary(
            sample.filter(~is_holdout & ~col("is_good")), sample_rows
        )
        holdout = sample.filter(is_holdout & col("is_fair")).select(
            "lot", "is_good", "text"
        )
        calibration_data = (
            cls(good, bad)
            ._with_margins(holdout)
            .orderBy("lot", "is_good")
            .limit(sample_rows)
            .toArrow()
        )
        return cls(
            good,
            bad,
            *fit_logistic(
                calibration_data["margin"].to_numpy(),
                calibration_data["is_good"].to_numpy(),
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``margin`` and ``score``, the probability of being good.

        The score depends only on the full text, so ids may be null or duplicated. A null or empty text has
        margin 0. Other columns are ignored, and empty input gives an empty result.
        """
        return self.with_scores(
            materialize_if_needed(select_by_name(docs, "doc_id", "text"))
        )

    def with_scores(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``margin`` and ``score``."""
        margins = self._with_margins(texts)
        return margins.withColumn(
            "score", 1 / (1 + exp(-(self.slope * col("margin") + self.intercept)))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        folder.create("good.dictionary", self.good)
        folder.create("bad.dictionary", self.bad)
        folder.create_json(
            "curve.json", {"slope": self.slope, "intercept": self.intercept}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CompressionClassifier:
        folder = Folder(spark, path)
        return cls(
            folder.read("good.dictionary"),
            folder.read("bad.dictionary"),
            **folder.read_json("curve.json"),
        )

    def _with_margins(self, texts: DataFrame) -> DataFrame:
        schema = f"{texts.drop('text').schema.toDDL()}, margin double"
        return map_batches(
            texts, _compute_margins, schema, good=self.good, bad=self.bad
        )


def fit_logistic(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps them finite for separable classes."""
    if not len(margins):
        return 0.0, 0.0
    n_good = is_good.sum()
    n_bad = (~is_good).sum()
    scale = max(margins.std(), 1e-6)
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack(
        [(margins - margins.mean()) / scale, np.ones(len(margins))]
    )

    def log_loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(2)
    for _ in range(30):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probabilities - targets))
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(weights[0] / scale), float(
        weights[1] - weights[0] * margins.mean() / scale
    )


def _sample_labels(labels: DataFrame, sample_rows: int) -> DataFrame:
    """Sample at most ``7 * sample_rows`` labelled ids.

    Combines one sample per class with a uniform sample (``is_fair``) that preserves the class distribution.
    """
    valid_labels = select_by_name(labels, "doc_id", "quality").filter(
        "doc_id is not null and quality in (0, 1)"
    )
    majority_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("share"))
        .filter("share != 0.5")
    )
    majority_labels = materialize(
        majority_labels.select("doc_id", (col("share") > 0.5).alias("is_good")),
        "labels",
    )
    samples = (
        majority_labels.filter(predicate)
        .orderBy(xxhash64("doc_id"))
        .limit(size)
        .withColumn("is_fair", lit(predicate == "true"))
        for predicate, size in (
            ("is_good", 2 * sample_rows),
            ("not is_good", 2 * sample_rows),
            ("true", 3 * sample_rows),
        )
    )
    return (
        union_all(samples)
        .groupBy("doc_id", "is_good")
        .agg(bool_or("is_fair").alias("is_fair"))
    )


def _train_dictionary(sample: DataFrame, sample_rows: int) -> bytes:
    """Train a zstandard dictionary on the distinct chunks of at most ``sample_rows`` texts."""
    training_data = (
        sample.select("lot", col("text").cast("binary"))
        .orderBy("lot")
        .limit(sample_rows)
        .toArrow()
    )
    chunks = list(
        dict.fromkeys(
            chunk
            for text in training_data["text"].to_pylist()
            for chunk in _split_into_chunks(text)
        )
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train on, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)[:DICTIONARY_BYTES]


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + TEXT_CHUNK_BYTES]
        for start in range(0, len(text), TEXT_CHUNK_BYTES)
    ]


def _compute_margins(
    batches: Batches, good: bytes, bad: bytes
) -> Iterator[pa.RecordBatch]:
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in (good, bad)
    ]

    def compute_margin(text: bytes) -> float:
        chunks = _split_into_chunks(text)
        good_size, bad_size = (
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        )
        return (bad_size - good_size) / len(text) if text else 0.0

    for batch in iter_chunks(batches):
        texts = batch["text"].fill_null("").cast(pa.large_binary()).to_pylist()
        yield batch.drop_columns("text").append_column(
            "margin", pa.array(map(compute_margin, texts), pa.float64())
        )
