"""Identify the languages of a text as a mixture.

Every language is a distribution over hashed character trigrams, learnt from
a bounded sample of labelled texts. A document's language shares are found by
expectation-maximisation over its trigram likelihoods; languages join the set
one by one while the gain in likelihood outweighs a penalty for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

BINS = 1 << 15
SAMPLE = 600
ROUNDS = 8
PENALTY = 6.0
UNKNOWN = "und"


def trigrams(text: str) -> np.ndarray:
    """Bins of all trigrams of the lower-cased text, with a space at either end."""
    signs = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = signs[:-2] * np.uint32(0x9E3779B1) ^ signs[1:-1] * np.uint32(0x85EBCA77) ^ signs[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)


def shares(weights: np.ndarray, likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares of the languages (rows of ``likelihood``) and the log-likelihood they reach."""
    mix = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(ROUNDS if len(mix) > 1 else 0):
        joint = mix @ likelihood
        mix = mix * (likelihood @ (weights / joint)) / weights.sum()
    return mix, float(weights @ np.log(mix @ likelihood))


def identify(text: str, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chosen languages (rows of ``model``), largest share first, and their shares."""
    counts = np.bincount(trigrams(text), minlength=BINS)
    seen = np.flatnonzero(counts)
    weights, likelihood = counts[seen].astype(np.float64), model[:, seen]
    every, _ = shares(weights, likelihood)
    order = np.argsort(-every, kind="stable")
    chosen, mix = order[:1], np.ones(1)
    _, best = shares(weights, likelihood[chosen])
    for n in range(2, len(order) + 1):
        more, reached = shares(weights, likelihood[order[:n]])
        if reached - best < PENALTY * np.log(weights.sum() + 1):
            break
        chosen, mix, best = order[:n], more, reached
    rank = np.argsort(-mix, kind="stable")
    return chosen[rank], mix[rank]


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Language names and their trigram distributions, from at most ``sample`` whole texts of each language.

    The sample is chosen by a hash of the text and copies count once. Null texts and labels are left out.
    """

    def profile(texts: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.bincount(trigrams(t), minlength=BINS) for t in texts["text"])
        return pd.DataFrame({"lang": [texts["lang"].iloc[0]], "counts": [counts.astype("<i8").tobytes()]})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("place")).dropna()
    place = F.dense_rank().over(Window.partitionBy("lang").orderBy("place"))
    chosen = rows.withColumn("n", place).where(F.col("n") <= sample).dropDuplicates(["lang", "n"]).select("lang", "text")
    found = sorted(chosen.groupBy("lang").applyInPandas(profile, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(x.counts, "<i8") for x in found], np.float64).reshape(-1, BINS) + 0.1
    return [x.lang for x in found], counts / counts.sum(axis=1, keepdims=True)


def predict_languages(
    documents: DataFrame, names: list[str], model: np.ndarray, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, ``score`` and ``languages``.

    ``languages`` lists the chosen languages with their shares of the text,
    ``lang_pred`` is the first of them and ``score`` its share. A text that is
    null or has no letters gets ``und``, score 0 and no languages, and so does
    every text if no language was learnt.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    found = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(len(keep)):
                text = value.as_py()
                if names and text and any(map(str.isalpha, text)):
                    chosen, mix = identify(text, shared.value)
                    rows.append([{"lang": names[i], "share": min(1.0, float(s))} for i, s in zip(chosen, mix)])
                else:
                    rows.append([])
            columns = [pa.array([r[0]["lang"] if r else UNKNOWN for r in rows], pa.string())]
            columns += [pa.array([r[0]["share"] if r else 0.0 for r in rows], pa.float64()), pa.array(rows, found)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], [*keep, "lang_pred", "score", "languages"])

    rows = documents.select(*keep, F.col(text).alias("text to read"))
    schema = StructType(list(documents.select(*keep).schema.fields))
    schema = schema.add("lang_pred", "string").add("score", "double")
    language = StructType().add("lang", "string").add("share", "double")
    return rows.mapInArrow(predict, schema.add("languages", ArrayType(language)))
