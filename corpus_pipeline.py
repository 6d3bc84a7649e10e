"""From raw documents to token files, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of input tables. All but the last return documents with the same
columns; what a stage returns is written and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import languages, leaks, mixing, near_copies, queries
from isobar.llm.storage import stored
from isobar.llm.words import word_count


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language is found, or all with letters if no label tells of any language."""
    names, model = languages.learn_languages(docs)
    if not names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = languages.predict_languages(rows, names, model, keep=("row",))
    return found.where(F.col("lang_pred") != languages.UNKNOWN).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_copies.without_near_copies(docs, width=4, most_bits=4)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.without_leaks(docs, queries.table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Half as many words again as there are, dealt to the sources by weight; documents may be left out, cut or repeated."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    mixed = mixing.mixed_text(mixing.mix_sources(sized, queries.WEIGHTS, share=1.5, most=2.0))
    now = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return mixed.select(*[now.get(c, F.col("row").getField(c).alias(c)) for c in docs.columns])


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return where each document lies."""
    return queries.token_places(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark", unseen_benchmark),
    ("mixing", mixed_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
