"""Text quality, judged by which labelled texts compress a document better.

zstandard compresses text well when it resembles the dictionary it was given.  One
dictionary is built from good labelled texts and one from bad ones.  The difference of
the two compressed sizes, relative to the text's length, tells which kind a text
resembles, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts are compressed in blocks of so many bytes, so that the dictionary counts throughout.
BLOCK = 2048
DICTIONARY_BYTES = 400_000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve over their size difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def scorer(self):
        """A function from a text to the probability that it is good."""
        good, bad = (zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                                              write_dict_id=False, write_content_size=False) for d in (self.good, self.bad))

        def score(text: str | None) -> float:
            x = self.slope * _difference(text, good, bad) + self.offset
            return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))

        return score


def _difference(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """By how much of the text's length the good dictionary compresses it better; 0 for an empty text."""
    data = (text or "").encode("utf-8", "replace")
    blocks = [data[k:k + BLOCK] for k in range(0, len(data), BLOCK)]
    return sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks) / max(1, len(data))


def _some(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of each label, chosen by hash."""
    draw = F.xxhash64(F.lit(7), "id")
    return labels.filter("label = 0").orderBy(draw, "id").limit(rows).union(
        labels.filter("label = 1").orderBy(draw, "id").limit(rows))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = 4000, sample_blocks: int = 2500) -> QualityModel:
    """Fit the model on labelled documents (label 1: good, 0: bad).

    The fit uses a bounded sample: ``sample_rows`` rows of each label for the
    dictionaries, from which ``sample_blocks`` blocks of text are drawn, and as many other
    rows for the logistic curve.  Rows with a NULL id or label are left out.  Where a label has
    no text at all, the model falls back on the labels' shares.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter(
        "id is not null and label in (0, 1)").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fold = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(4))

    blocks = (texts.join(F.broadcast(_some(labels.filter(fold > 0), sample_rows)), "id")
              .select("id", "label", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))))
    draw = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id", "pos"), "id", "pos"))
    drawn = blocks.withColumn("draw", draw).filter(F.col("draw") <= sample_blocks).select("label", "col").collect()
    good, bad = (_dictionary(sorted(r["col"].encode("utf-8", "replace") for r in drawn if r["label"] == label))
                 for label in (1, 0))

    rest = texts.join(F.broadcast(_some(labels.filter(fold == 0), sample_rows)), "id")
    raw = score_quality(rest, QualityModel(good, bad), "text").select("label", "score").collect()
    p = np.clip([r["score"] for r in raw], 1e-12, 1 - 1e-12)
    # the sample evens out the labels; weights restore their true shares
    shares = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    label = np.array([r["label"] for r in raw])
    weight = np.where(label == 1, shares.get(1, 0) / max(1, (label == 1).sum()), shares.get(0, 0) / max(1, (label == 0).sum()))
    if not (good and bad and set(label) == {0, 1}):
        return QualityModel(b"", b"", 0.0, float(np.log((shares.get(1, 0) + 1) / (shares.get(0, 0) + 1))))
    return QualityModel(good, bad, *_logistic(np.log(p / (1 - p)), label, weight / weight.sum()))


def _dictionary(blocks: list[bytes]) -> bytes:
    """A dictionary of the blocks' most useful passages, or of the blocks themselves if they are few."""
    if sum(map(len, blocks)) <= DICTIONARY_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()


def _logistic(x: np.ndarray, label: np.ndarray, weight: np.ndarray, ridge: float = 1e-7) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one feature, by Newton's method."""
    spread = x.std() or 1.0
    design, fit = np.stack([x / spread, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -50, 50)))
        slope = design.T @ (weight * (label - p)) - ridge * fit
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fit += step * min(1.0, 2 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return float(fit[0] / spread), float(fit[1])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the whole text is good.

    NULL and empty texts get the score of a text that neither dictionary compresses better.
    A column named ``score`` is replaced; all others, and repeated rows, stay as they are.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for batch in texts:
            yield batch.map(one, na_action=None).astype("float64")

    return docs.withColumn("score", score(F.col(text_col)))


def held_out(id_col: str) -> Column:
    """Whether a row belongs to the fifth of ids that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))
