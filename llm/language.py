"""Language identification with string kernels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm import ridge
from llm.memory import give_back

#: Six-bit symbols: 0 between words, a to z, and the bytes of other letters.
SYMBOLS = bytes(b - 96 if 97 <= b <= 122 else 32 + b % 32 if b >= 128 else 0 for b in range(256))
#: Codes of n-grams of one, two and three symbols follow each other.
SIZES = (64, 64**2, 64**3)
UNKNOWN = "und"
BATCH = 512


@dataclass(frozen=True)
class Model:
    """Landmark texts as presence vectors, and the classifier on their kernel values."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray | None = None

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Nyström features of unit length, from a batch's kernel values with the landmarks."""
        seen, found = np.zeros(sum(SIZES), bool), []
        for k in range(0, len(texts), BATCH):
            part = texts[k : k + BATCH]
            present = np.zeros((len(part), len(self.grams)), np.float32)
            for row, text in enumerate(part):
                codes = spectrum(text)
                for c in codes:
                    seen[c] = True
                present[row] = seen[self.grams]
                for c in codes:
                    seen[c] = False
            features = present @ self.landmarks @ self.whitening
            found.append(features / np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-12))
        return np.concatenate(found).astype(np.float64)


def spectrum(text: str | None) -> list[np.ndarray]:
    """Codes of the n-grams of a whole text, case aside."""
    s = np.frombuffer((text or "").lower().encode().translate(SYMBOLS), np.uint8).astype(np.int32)
    pairs = s[:-1] << 6 | s[1:]
    return [s, pairs + SIZES[0], (pairs[:-1] << 6 | s[2:]) + (SIZES[0] + SIZES[1])]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _spectra(rows: DataFrame) -> DataFrame:
    """The distinct n-grams of each text: lang, h, grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([np.unique(np.concatenate(spectrum(t))) for t in batch.column(2).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), codes], names=["lang", "h", "grams"])

    return rows.select("lang", "h", "text").mapInArrow(run, "lang string, h double, grams array<int>")


def train(labelled: DataFrame, sample: int = 20_000, per_language: int = 24, penalty: float = 1e-4, least: int = 500) -> Model | None:
    """Fit on `labelled` (key, lang, text); None if no row has a language and a letter.

    A hash of the key draws about `sample` rows for the regression and `per_language`
    landmarks of each language. A language that would get fewer than `least` rows of the
    sample gets about that many, or all it has; every row weighs as many as it stands for.
    Kernel ridge regression of each language against the rest is solved in the space that
    the landmarks span.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", "text", (F.pmod(F.xxhash64("key"), F.lit(2**40)) / 2**40).alias("h"))
    found = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("h").alias("first")).collect()
    counts, first = {r.lang: r.n for r in found}, {r.lang: r["first"] for r in found}
    if not counts:
        return None
    languages = sorted(counts)

    def drawn(rates: dict[str, float]) -> DataFrame:
        chosen = F.lit(False)
        for lang, rate in rates.items():  # copies share a hash, so that one may have to stand for all
            chosen |= (F.col("lang") == lang) & (F.col("h") <= max(rate, first[lang]))
        return rows.where(chosen)

    found = []
    near = drawn({lang: 3 * per_language / n for lang, n in counts.items()}).dropDuplicates(["lang", "h"])
    by_language = sorted(_spectra(near).collect(), key=lambda r: (r.lang, r.h))
    for lang in languages:
        found += [np.array(r.grams) for r in by_language if r.lang == lang][:per_language]
    grams = np.unique(np.concatenate(found))
    landmarks = np.stack([np.isin(grams, f) / np.sqrt(len(f)) for f in found], axis=1)
    values, vectors = np.linalg.eigh(landmarks.T @ landmarks)
    strong = values > 1e-6 * values[-1]
    whitening = vectors[:, strong] / np.sqrt(values[strong])
    model = Model(languages, grams, landmarks.astype(np.float32), whitening.astype(np.float32))
    total = sum(counts.values())
    rates = {lang: min(1.0, max(sample / total, least / n)) for lang, n in counts.items()}
    scales = np.array([rates[lang] ** -0.5 for lang in languages])  # products square them

    def columns(batch: pa.RecordBatch) -> np.ndarray:
        truth = np.array(batch.column(0).to_pylist())[:, None] == np.array(languages)
        return np.hstack([model.features(batch.column(1).to_pylist()), truth]) * (truth @ scales)[:, None]

    gram = ridge.products(drawn(rates).select("lang", "text"), columns)
    if gram is None:
        return None
    return replace(model, weights=ridge.solve(gram, len(languages), penalty))


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents, from their whole texts alone.

    A null text or one without a letter is `und` with score 0, and so is every text if there
    is no model. Columns of these names are replaced; rows are kept as they are.
    """
    kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.pandas_udf(kind)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        give_back()
        texts = [t if model and has_letter(t) else None for t in texts]
        named, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = np.array([i for i, t in enumerate(texts) if t is not None], int)
        if known.size:
            values = np.clip(model.features([texts[i] for i in known]) @ model.weights, 1e-9, None)
            named[known] = np.array(model.languages, object)[values.argmax(1)]
            scores[known] = values.max(1) / values.sum(1)
        return pd.DataFrame({"lang_pred": named, "score": scores})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    # so marked, it runs once a text even where a filter on the language follows
    once = predicted.asNondeterministic()
    found = docs.select(F.struct(*kept).alias("doc"), once("text").alias("found"))
    return found.select("doc.*", "found.*")
