"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; the strongest response of each filter in a window feeds a softmax over
the languages.  The network is trained in numpy on a bounded sample of labelled
texts and then reads every text whole, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from consentlake.sources.tables import table_path

#: Bytes in a window.
LENGTH = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Labelled texts of each language to learn from; one window of each is used.
SAMPLE = 2500
EPOCHS = 6
UNDETERMINED = "und"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Zero-padded windows of all texts, and the number of windows of each."""
    counts = np.array([-(-len(t) // LENGTH) for t in texts], np.int64)
    out, at = np.zeros((int(counts.sum()), LENGTH), np.uint8), 0
    flat = out.reshape(-1)
    for text, count in zip(texts, counts.tolist()):
        flat[at : at + len(text)] = np.frombuffer(text, np.uint8)
        at += count * LENGTH
    return out, counts


class Network:
    """Filters as tables of a weight for each byte at each place, so a convolution is a sum of look-ups."""

    def __init__(self, languages: list[str], seed: int = 0):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {f"filter{w}": draw.normal(0, 0.1, (w, 256, FILTERS)) for w in WIDTHS}
        self.weights |= {
            "bias": np.zeros(len(WIDTHS) * FILTERS),
            "out": draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))),
            "prior": np.zeros(len(languages)),
        }

    def train(self, x: np.ndarray, y: np.ndarray, seed: int = 0, batch: int = 64, rate: float = 0.01) -> None:
        """Adam steps of falling size on the cross-entropy; a filter learns only where its response was strongest."""
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, EPOCHS * -(-len(x) // batch)
        for _ in range(EPOCHS):
            order = draw.permutation(len(x))
            for start in range(0, len(x), batch):
                rows = order[start : start + batch]
                step += 1
                for k, g in self.gradients(x[rows], y[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(x)
        best, places = [], []
        for width in WIDTHS:
            span = LENGTH - width + 1
            response = sum(w[f"filter{width}"][i][x[:, i : i + span]] for i in range(width))
            places.append(response.argmax(1))
            best.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        raw = np.concatenate(best, 1) + w["bias"]
        pooled = np.maximum(raw, 0)
        error = softmax(pooled @ w["out"] + w["prior"])
        error[np.arange(n), y] -= 1
        error /= n
        back = (error @ w["out"].T) * (raw > 0)
        grads = {"out": pooled.T @ error, "prior": error.sum(0), "bias": back.sum(0)}
        for k, width in enumerate(WIDTHS):
            grads[f"filter{width}"] = g = np.zeros_like(w[f"filter{width}"])
            for i in range(width):
                byte = x[np.arange(n)[:, None], places[k] + i]
                np.add.at(g[i], (byte, np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
        return grads

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to each pair of bytes, as their first two and their last two places."""
        near = np.zeros((256, 256, len(WIDTHS) * FILTERS), np.float32)
        far = np.zeros_like(near)
        for k, width in enumerate(WIDTHS):
            for i in range(width):
                table = (near, far)[i // 2][:, :, k * FILTERS : (k + 1) * FILTERS]
                weight = self.weights[f"filter{width}"][i]
                table += weight[:, None] if i % 2 == 0 else weight[None]
        return near.reshape(1 << 16, -1), far.reshape(1 << 16, -1)

    def log_odds(self, x: np.ndarray, tables: tuple[np.ndarray, np.ndarray], chunk: int = 256) -> np.ndarray:
        """Log-probability of each language for each window."""
        near, far = tables
        out = np.empty((len(x), len(self.languages)))
        for start in range(0, len(x), chunk):
            part = np.pad(x[start : start + chunk].astype(np.uint16), ((0, 0), (0, 1)))
            pairs = part[:, :-1] << 8 | part[:, 1:]
            response = near[pairs[:, :-2]]
            response += far[pairs[:, 2:]]
            pooled = np.maximum(response.max(1) + self.weights["bias"], 0)
            out[start : start + chunk] = np.log(softmax(pooled @ self.weights["out"] + self.weights["prior"]) + 1e-9)
        return out

    def predict(self, texts: list[bytes], tables: tuple[np.ndarray, np.ndarray]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each non-empty text: the mean of its windows, weighted by their bytes."""
        x, counts = windows(texts)
        ends = np.cumsum(counts)
        filled = np.full(len(x), float(LENGTH))
        filled[ends - 1] = [(len(t) - 1) % LENGTH + 1 for t in texts]
        weighted = self.log_odds(x, tables) * filled[:, None]
        mean = np.add.reduceat(weighted, ends - counts) / np.array([len(t) for t in texts])[:, None]
        odds = softmax(mean)
        best = odds.argmax(1)
        return [self.languages[i] for i in best], odds[np.arange(len(best)), best]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def training_sample(labelled: DataFrame, sample: int = SAMPLE) -> list[tuple[str, str]]:
    """Up to ``sample`` texts of each language, as one piece of a text each, taken at a place drawn by its hash.

    ``labelled`` has doc_id, text and lang; rows without text or lang teach nothing.
    """
    piece = F.substring("text", 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - LENGTH, F.lit(1))).cast("int"), F.lit(LENGTH))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "lang"), "doc_id"))
    rows = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "lang", piece.alias("piece"))
        .withColumn("nth", nth)
        .where(F.col("nth") <= sample)
    )
    return sorted((row.lang, row.piece) for row in rows.select("lang", "piece").collect())


def fit_network(rows: list[tuple[str, str]]) -> Network | None:
    """Trains on (language, piece of text) rows; None without rows."""
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    x = np.zeros((len(rows), LENGTH), np.uint8)
    for row, (_, piece) in zip(x, rows):
        data = piece.encode()[:LENGTH]
        row[: len(data)] = np.frombuffer(data, np.uint8)
    network = Network(languages)
    network.train(x, np.array([languages.index(lang) for lang, _ in rows]))
    return network


def language_of(network: Network | None, spark: SparkSession) -> Column:
    """Column with the language of ``text`` and its probability.

    A NULL text, and one without any letter, is undetermined with probability 0,
    as is every text if there was nothing to learn from.
    """
    model = spark.sparkContext.broadcast({"weights": network and network.weights, "languages": network and network.languages})

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = model.value
        learnt = Network(known["languages"])
        learnt.weights = known["weights"]
        tables = learnt.tables()
        for texts in batches:
            data = [text.as_py().encode() for text in texts]
            langs, scores = learnt.predict(data, tables) if data else ([], [])
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return nothing
    lettered = F.col("text").rlike(r"\p{L}")
    # A condition on the result must not make Spark run the network twice.
    predict = predict.asNondeterministic()
    # Texts without letters go through as a blank, so that no branch of the condition is skipped or run twice.
    return F.when(F.coalesce(lettered, F.lit(False)), predict(F.when(lettered, F.col("text")).otherwise(" "))).otherwise(nothing)


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language, with a fixed quarter of the documents held out from training."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = fit_network(training_sample(documents.where(~held_out)))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(network, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
