"""Language identification in two steps: the family first, then the language.

One linear classifier tells language families apart.  Within a family, a linear
support vector machine for every pair of languages votes, which leaves each of
them with the few features that tell two close relatives apart.  Features are the
frequencies of hashed three-byte sequences of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.operators.rows import rows_where
from driverlens.session import materialize

# Language families by ISO 639-1 code; a language outside them is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
FEATURES = 4_096
SAMPLE_PER_LANGUAGE = 500
_NO_LETTER = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def family_of(lang: str) -> str:
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences: a vector of length 1."""
    b = np.frombuffer(b" " + text.encode().translate(_NO_LETTER) + b" ", np.uint8).astype(np.uint32)
    triples = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    count = np.bincount(triples, minlength=FEATURES)
    return np.sqrt(count / max(1, len(triples))).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the family classifier and, by pair of languages, of the machines."""

    families: list[str]
    family_weights: np.ndarray
    family_bias: np.ndarray
    members: dict[str, list[str]]
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        x = features(text)
        z = self.family_weights @ x + self.family_bias
        share = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
        best = int(share.argmax())
        votes = dict.fromkeys(self.members[self.families[best]], 0.0)
        for pair in combinations(votes, 2):
            weights, bias = self.pairs[pair]
            yes = 1 / (1 + np.exp(-2 * (weights @ x + bias)))  # for the second of the pair
            for lang, p in zip(pair, (1 - yes, yes), strict=True):
                votes[lang] += p
        lang = max(votes, key=votes.get)
        return lang, float(share[best] * (votes[lang] / (len(votes) - 1) if len(votes) > 1 else 1))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the classifiers on about ``per_language`` rows of ``labelled`` (``text``, ``lang``) per language.

    Each language's rows are picked at random at the rate that its count gives.
    Rows with a null language or without a letter teach nothing.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    rates = {r["lang"]: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    rate = F.create_map(*(F.lit(x) for pair in {"": 0.0, **rates}.items() for x in pair))[F.col("lang")]
    chosen = labelled.where(F.rand(42) < rate)

    @F.arrow_udf("array<float>")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) if has_letter(t) else None for t in texts.to_pylist()], pa.list_(pa.float32()))

    rows = materialize(rows_where(chosen.select("lang", vectors("text").alias("x")), F.col("x").isNotNull()))
    langs = sorted(r[0] for r in rows.select("lang").distinct().collect())
    families = sorted({family_of(lang) for lang in langs})
    members = {f: [lang for lang in langs if family_of(lang) == f] for f in families}
    rows = rows.select("lang", array_to_vector("x").alias("features")).cache()
    weights, bias = np.zeros((len(families), FEATURES)), np.zeros(len(families))
    if len(families) > 1:
        number = F.create_map(*(F.lit(x) for lang in langs for x in (lang, float(families.index(family_of(lang))))))
        fit = LogisticRegression(family="multinomial", maxIter=30, regParam=1e-4, standardization=False)
        model = fit.fit(rows.withColumn("label", number[F.col("lang")]))
        weights, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    pairs = {}
    for a, b in (pair for m in members.values() for pair in combinations(m, 2)):
        two = rows.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == b).cast("double"))
        machine = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(two)
        pairs[a, b] = machine.coefficients.toArray(), machine.intercept
    rows.unpersist()
    return LanguageModel(families, weights, bias, members, pairs)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0, and so is every
    text if the model has learned no language.  Repeated rows are each answered.
    Other columns stay, except earlier ones named like the added ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = (shared.value.predict(text.as_py()) for text in texts)  # one text in memory at a time
        lang, score = zip(*found, strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")
