"""The corpus pipeline over a small table with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.conftest import folder
from tests.llm.test_operators import ODD, documents, made_up


def test_stages_keep_clean_documents_and_columns(spark):
    path = folder("sf0.01")
    item = spark.read.parquet(f"{path}/benchmark.parquet").first().text
    own = made_up(20, 20)
    docs = documents(spark, [*own, own[3], own[4] + " " + item, *ODD])
    sizes = []
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        sizes.append({r.doc_id for r in docs.select("doc_id").collect()})
    language, copies, benchmark, _ = sizes
    assert language >= {*range(22)} and not language & {22, 23, 24, 25}
    assert copies >= {*range(20)} and 20 not in copies
    assert benchmark == copies - {21}
    last = pipeline.STAGES[-1][1](spark, docs, path)
    assert last.count() == docs.count()


def test_unlabelled_texts_with_letters_stay(spark):
    docs = documents(spark, [*made_up(21, 5), *ODD]).withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(5)} | {5 + i for i, t in enumerate(ODD) if any(map(str.isalpha, t or ""))}


def test_mixing_takes_more_words_than_there_are(spark):
    texts = made_up(22, 60)
    mixed = pipeline.mixed_sources(spark, documents(spark, texts), "").collect()
    assert sum(len(r.text.split()) for r in mixed) > 1.4 * sum(len(t.split()) for t in texts)
