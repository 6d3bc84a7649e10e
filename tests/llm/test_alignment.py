"""Alignment of two tokenizers against a plain walk over both lists of tokens."""

from __future__ import annotations

import os
from bisect import bisect
from collections import Counter
from hashlib import sha256
from operator import itemgetter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from isobar.llm import alignment, queries
from isobar.llm.token_files import byte_letters
from tests.llm.test_operators import ODD, documents, made_up

#: Made-up texts with long stretches without spaces, odd white space, a sign that one tokenizer can't spell, special tokens.
LONG = ["x" * 3000 + " " + "é" * 900 + " 12  3\n\n a　b " * 20, "a " * 900 + "▁ b", " \n\t " * 300, "日本語テキスト" * 90 + " <|endoftext|> <s> <0x41>" * 20]
#: Where a token ends.
STOP = itemgetter(2)


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECES), "rb") as file:
        return file.read()


def walk(texts: list[str | None], vocabulary: str, model: bytes) -> list[tuple]:
    plain, pieces = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
    plain.encode_special_tokens = True
    letters = {chr(letter): b for b, letter in byte_letters().items()}
    counts: Counter = Counter()
    aligned = []
    for text in texts:
        source = (" " + text).encode() if text else b""
        a = plain.encode(source.decode(), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        spans = []
        for ids, spell in ((a, lambda i: bytes(letters[c] for c in plain.id_to_token(i))), (b, lambda i: alignment.piece_bytes(pieces.id_to_piece(i), pieces.is_byte(i)))):
            at, found = 0, []
            for i in ids:
                found.append((i, at, at + len(spell(i))))
                at = found[-1][2]
            spans.append(found)
            if b"".join(map(spell, ids)) != source:
                source = None
        if not source:
            aligned.append((0, 0, 0, [], ""))
            continue
        groups, links = [], []
        ends = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        for start, end in zip([0, *ends], ends):
            inside = [found[bisect(found, start, key=STOP) : bisect(found, end, key=STOP)] for found in spans]
            groups.append("|".join(",".join(str(s[0]) for s in tokens) for tokens in inside))
            links += [(x[0], y[0]) for x in inside[0] for y in inside[1] if x[1] < y[2] and y[1] < x[2]]
        counts.update(links)
        aligned.append((len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, b_id), n in counts.items():
        best[b_id] = max(best[b_id], n)
    return [(*n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest) for *n, links, digest in aligned]


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 40, 700])
def test_texts_whole_and_in_chunks_equal_the_walk(spark, model, chunk):
    texts = ODD + LONG + made_up(6, 25)
    facts, pairs = alignment.align_texts(documents(spark, texts), queries.vocabulary(), model, chunk=chunk)
    found = alignment.with_link_counts(facts, pairs, alignment.piece_count(model)).orderBy("doc_id").collect()
    told = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found]
    assert told == walk(texts, queries.vocabulary(), model)


def test_composing_fragments_is_associative(model):
    aligner = alignment.Aligner(queries.vocabulary(), model)
    parts = []
    for text, offset, start, stop in alignment.chunks(" " + LONG[3] + made_up(8, 1)[0], 60):
        a, b, _, _ = aligner.encode([text])
        parts.append(aligner.fragment(*[alignment.Tokens(t.ids, t.ends + offset).part(start, stop) for t in (a, b)]))
    for x, y, z in zip(parts, parts[1:], parts[2:]):
        left, right = aligner.compose(aligner.compose(x, y), z), aligner.compose(x, aligner.compose(y, z))
        assert (left.text, left.groups, sorted(left.pairs)) == (right.text, right.groups, sorted(right.pairs))
        assert [alignment.pack(f) for f in (left.head, left.tail)] == [alignment.pack(f) for f in (right.head, right.tail)]


def test_rows_that_share_an_id_stay_apart(spark, model):
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    facts, _ = alignment.align_texts(rows, queries.vocabulary(), model)
    assert sorted((r.doc_id or 0, r.n_groups) for r in facts.collect()) == [(0, 1), (1, 2), (1, 2)]


def test_no_texts(spark, model):
    facts, pairs = alignment.align_texts(spark.createDataFrame([], "doc_id long, text string"), queries.vocabulary(), model)
    assert alignment.with_link_counts(facts, pairs, alignment.piece_count(model)).collect() == []
