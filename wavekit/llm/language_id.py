"""Telling a text's language with a convolutional network over its bytes.

Filters of several widths slide over windows of the text; each filter's
highest response goes into a softmax over the languages.  A text's windows
vote with their probabilities.  The network is trained here, in numpy, on a
bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.llm.words import raw_text, slices
from wavekit.session import checkpoint_dir, ship_package

#: Bytes per window; filter widths, and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: The training sample: documents per language, and windows of each at most.
SAMPLE_DOCS, SAMPLE_WINDOWS = 400, 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def windows(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into windows, the last of each filled up with zeros, and each window's row."""
    sizes = np.diff(rows)
    count = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    at = (rows[row] + start)[:, None] + np.arange(WINDOW)
    padded = np.append(_LOWER[data], np.zeros(1, np.uint8))
    return padded[np.where(at < rows[row + 1][:, None], at, len(data))], row


class ByteNetwork:
    """Filters as tables of byte weights, followed by a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _responses(self, x: np.ndarray, w: int) -> np.ndarray:
        n = x.shape[1] - w + 1
        return sum(self.filters[w][j][x[:, j : j + n]] for j in range(w))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.out + self.bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.05) -> ByteNetwork:
        """Adagrad on cross-entropy; only each filter's best place learns."""
        rng = np.random.default_rng(5)
        squares = {w: np.full_like(f, 1e-3) for w, f in self.filters.items()}
        out_squares, bias_squares = np.full_like(self.out, 1e-3), np.full_like(self.bias, 1e-3)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                pick = order[at : at + batch]
                part, row = x[pick], np.arange(len(pick))
                found = [self._responses(part, w) for w in WIDTHS]
                place = [f.argmax(axis=1) for f in found]
                pooled = np.concatenate([f.max(axis=1) for f in found], axis=1)
                error = self._softmax(pooled)
                error[row, y[pick]] -= 1
                error /= len(pick)
                back = (error @ self.out.T) * (pooled > 0)
                for value, square, step in (
                    (self.out, out_squares, np.maximum(pooled, 0).T @ error), (self.bias, bias_squares, error.sum(axis=0))):
                    square += step**2
                    value -= rate * step / np.sqrt(square)
                for k, w in enumerate(WIDTHS):
                    own = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(w):
                        step = np.zeros_like(self.filters[w][j])
                        np.add.at(step, (part[row[:, None], place[k] + j], np.arange(FILTERS)), own)
                        squares[w][j] += step**2
                        self.filters[w][j] -= rate * step / np.sqrt(squares[w][j])
        return self

    def faster(self) -> ByteNetwork:
        """Add up the weights of neighbouring bytes once, so that they are read together."""
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(-1, FILTERS)
        two, three, four = (self.filters[w] for w in (2, 3, 4))
        self.pairs = pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1]), pair(four[2], four[3])
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Each window's probability of each language."""
        both = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        two, three, left, right = self.pairs
        pooled = [
            two[both].max(axis=1), (three[both[:, :-1]] + self.filters[3][2][x[:, 2:]]).max(axis=1),
            (left[both[:, :-2]] + right[both[:, 2:]]).max(axis=1),
        ]
        return self._softmax(np.concatenate(pooled, axis=1))


def _some_windows(batches):
    for part in slices(batches):
        x, row = windows(*raw_text(part.column("text")))
        keep = []
        for a, b in zip(np.searchsorted(row, np.arange(part.num_rows)), np.searchsorted(row, np.arange(part.num_rows), "right")):
            keep.append(np.unique(np.linspace(a, b - 1, min(b - a, SAMPLE_WINDOWS)).astype(int)))
        keep = np.concatenate(keep) if keep else np.zeros(0, int)
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id").take(pa.array(row[keep])), part.column("lang").take(pa.array(row[keep])),
            pa.array([w.tobytes() for w in x[keep]], pa.binary()),
        ], ["doc_id", "lang", "window"])


def learn(labelled: DataFrame) -> ByteNetwork | None:
    """Train on a sample of (doc_id, text, lang); None without any labelled text.

    The sample holds SAMPLE_DOCS documents of each language, picked by a hash
    of their id, and up to SAMPLE_WINDOWS windows of each, spread over its text.
    """
    labelled = labelled.where("lang is not null and text is not null")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang").withColumn("turn", turn).where(F.col("turn") <= SAMPLE_DOCS)
    texts = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    sample = sorted(
        (r["lang"], r["doc_id"], bytes(r["window"]))
        for r in texts.select("doc_id", "text", "lang").mapInArrow(_some_windows, "doc_id long, lang string, window binary").collect()
    )
    if not sample:
        return None
    languages = sorted({lang for lang, _, _ in sample})
    x = np.frombuffer(b"".join(w for _, _, w in sample), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork(languages).train(x, np.array([languages.index(lang) for lang, _, _ in sample])).faster()


def _predict(network):
    def run(batches):
        net = network.value
        for part in slices(batches, size=1 << 19):
            x, row = windows(*raw_text(part.column("text")))
            votes = np.zeros((part.num_rows, len(net.languages)))
            for at in range(0, len(x), 1024):
                np.add.at(votes, row[at : at + 1024], net.predict(x[at : at + 1024]))
            votes /= np.maximum(np.bincount(row, minlength=part.num_rows), 1)[:, None]
            best = votes.argmax(axis=1)
            letters = part.column("letters").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([net.languages[b] if ok else "und" for b, ok in zip(best, letters)], pa.string()),
                pa.array(np.where(letters, np.clip(votes.max(axis=1), 0, 1), 0.0)),
            ], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Predict each document's language: doc_id, lang_pred, score (0 to 1).

    ``docs`` needs doc_id, text and lang; other columns are ignored.  Only rows
    for which ``learn_from`` holds, with a language, teach the network; a
    prediction sees nothing but the text.  Texts that are null or have no letter
    are ``und`` with score 0, and so is all text when there is nothing to learn from.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    network = learn(docs.where(learn_from))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        _predict(spark.sparkContext.broadcast(network)), "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned without the third of them that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
