"""The operators applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import (
    alignment,
    chat,
    chunks,
    languages,
    leaks,
    mixing,
    near_copies,
    near_vectors,
    repair,
    repeats,
    text_prints,
    token_files,
    url_rules,
)
from isobar.llm.storage import stored
from isobar.llm.words import word_count

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
WEIGHTS = (3, 1, 2)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back where each lies and what it holds."""
    return token_places(table(spark, folder, "documents"))


def token_places(documents: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    written = token_files.write_token_files(documents, vocabulary())
    read = token_files.read_documents(spark, written)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes."""
    sizes = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(stored(sizes, "sizes"), WEIGHTS, share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format every conversation and report what the formatted text reads back as."""
    formatted = chat.render(chat.final_messages(chat.turn_events(turns)))
    back = chat.read_back(formatted)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, learnt from two thirds of the documents and told for all."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    names, model = languages.learn_languages(documents.where(~held_out).select("text", "lang"))
    found = languages.predict_languages(documents.select("doc_id", "text"), names, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = near_copies.near_copies(table(spark, folder, "documents"), width=4, most_bits=4)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or with few edits."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def edit_likeness(edited: DataFrame) -> DataFrame:
    """How alike every text is to its edited form and to the next text, by fingerprint.

    ``edited`` has ``doc_id``, ``text``, ``edited`` and ``next_id``, the document that follows.
    """
    facts = edited.select(
        "doc_id", "next_id", "text", "edited", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    texts = {"fingerprint": "text", "edited_fingerprint": "edited"}
    prints = stored(text_prints.add_prints(facts, texts, ["doc_id", "next_id", "n_chars", "edited_sha256"]), "prints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    near = lambda other: text_prints.likeness(F.col("fingerprint"), F.col(other))
    return prints.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        near("edited_fingerprint").alias("near_edited"),
        near("next_fingerprint").alias("near_next"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    found = repeats.remove_repeats(table(spark, folder, "documents"), length=400)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return found.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with another place of the corpus."""
    return chunks.shared_passages(table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near copies among all embeddings of equal label."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"), least=0.93)


def repaired_chats(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text of every conversation; those of ``conversations`` without turns are sound."""
    audits = stored(repair.audit_turns(turns), "audits")
    found = audits.join(repair.digests(repair.repair_turns(turns, audits)), "conv_id", "left")
    every = conversations.select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    text = F.coalesce("sha256", F.sha2(F.lit(""), 256))
    return every.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), text.alias("repaired_sha256"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        model = file.read()
    facts, pairs = alignment.align_texts(table(spark, folder, "documents"), vocabulary(), model)
    found = alignment.with_link_counts(facts, pairs, alignment.piece_count(model))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
