"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import tokenizers
import xxhash

from isobar.llm import chat, chunks, components, languages, leaks, mixing, near_copies, queries, repeats, text_prints, token_files, url_rules
from tests.conftest import folder

#: Made-up texts: none, empty, no letters, one word, odd white space, signs beyond ASCII, a long run, control strings.
ODD = [None, "", "  \n\t ", "!!! 123 ...", "word", " a  b c \n\n d", "日本語 テスト 🎉 é ü", "x" * 5000, "<|endoftext|> I'm </s>[INST]"]


def made_up(seed: int, n: int) -> list[str]:
    """Made-up texts of frequent and rare words."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgh", k=pick.randrange(2, 9))) for _ in range(400)]
    return [" ".join(pick.choices(words, k=pick.randrange(1, 300))) for _ in range(n)]


def documents(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint int, best string"
    )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary()


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], list(range(0, 70000, 7))])
def test_any_slice_of_packed_ids(ids):
    packed = token_files.pack(np.array(ids, np.uint32))
    levels = token_files.Levels(packed["low"], packed["more"], packed["ranks"])
    pick = random.Random(1)
    for _ in range(50):
        a, b = sorted(pick.randrange(len(ids) + 1) for _ in range(2))
        assert levels.take(a, b).tolist() == ids[a:b]


def test_token_files_hold_what_the_tokenizer_gives(spark, vocabulary):
    texts = ODD + made_up(1, 40) + ["a <|endoftext|> b<|endoftext|><|endoftext|>\n c", "<|endoftext| >"]
    plain = tokenizers.Tokenizer.from_str(vocabulary)
    want = [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    written = token_files.write_token_files(documents(spark, texts), vocabulary)
    rows = sorted(token_files.read_documents(spark, written).collect())
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    line = [x for ids in want for x in ids]
    found = token_files.read_tokens(spark, written, 5, 900).orderBy("start").collect()
    assert [x for r in found for x in r.ids] == line[5:900]


def test_encoder_cuts_as_the_tokenizer_does(vocabulary):
    """Made-up strings of white space, control characters, signs and letters in any order."""
    parts = [" ", " ", "\n", "\t", "\r", "\0", "\x1c", "\x85", "\u3000", "'s", "'", ".", ",", "_", "a", "The", "é", "中文", "12", "²", "👍", "<|endoftext|>"]
    plain, encoder, pick = tokenizers.Tokenizer.from_str(vocabulary), token_files.TextEncoder(vocabulary, special=True), random.Random(20)
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_frequent_words_stay_known_when_the_memory_is_full(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "MEMO_ENTRIES", 20)
    encoder, asked = token_files.TextEncoder(vocabulary), Counter()
    tokenize = encoder.known.tokenize
    encoder.known.tokenize = lambda letters: asked.update([letters]) or tokenize(letters)
    for i in range(200):
        encoder.encode(f"x often {chr(97 + i % 26)}{chr(97 + i // 26)}q")
    assert asked["Ġoften"] == 1 and len(encoder.known) + len(encoder.known.older) <= 20


def test_leaks_are_found_with_edits_and_clean_texts_are_left(spark):
    items = [" ".join(t.split()[:30]) for t in made_up(2, 6) if len(t) > 200]
    clean = made_up(3, 30)
    edited = items[0][:50] + "#" + items[0][52:]
    texts = [*clean, clean[0] + " " + items[0] + " " + clean[1], items[1].upper().replace(" ", "\n"), f"{clean[2]} {edited} {clean[3]}", *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "short")], "item_id long, text string")
    frame = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r.edits for r in leaks.find_leaks(frame, benchmark).collect()}
    assert found == {(30, 0): 0, (31, 1): 0, (32, 0): 2}
    assert {r.doc_id for r in leaks.without_leaks(frame, benchmark).collect()} == set(range(len(texts))) - {30, 31, 32}
    assert leaks.find_leaks(frame, benchmark.limit(0)).count() == 0
    assert leaks.find_leaks(frame.limit(0), benchmark).count() == 0
    word = spark.createDataFrame([(1, "Word"), (2, " "), (3, "wor")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(frame, word).collect()] == [(texts.index("word"), 1)]


def fewest_edits(item: str, text: str) -> int:
    """Edits between ``item`` and the part of ``text`` that is most like it, by the whole table of distances."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("part", [1 << 20, 150])
def test_leaks_are_those_that_plain_edit_distance_finds(monkeypatch, part):
    monkeypatch.setattr(leaks, "TEXT_CHARS", part)
    pick = random.Random(part)
    line = lambda n: "".join(pick.choices("abcde ", k=n)).strip() or "a"
    items = [line(n) for n in [1, 2, 3, 5, 7, 8, 9, 10, 12, 15, 19, 20, 23, 29, 30, 31, 32, 33, 39, 40, 41, 60, 75, 75]]
    texts = ["", "a", *items]
    for _ in range(150):
        some = list(pick.choice(items))
        for _ in range(pick.randrange(len(some) // 8 + 2)):
            at = pick.randrange(len(some) + 1)
            some[at : at + pick.randrange(2)] = pick.choice(["", "a", "x"])
        texts.append(line(pick.randrange(1, 300)) + " " + "".join(some) + pick.choice(["", " ", "b"]) + line(pick.randrange(1, 200)))
    expected = set()
    for (n, text), (i, item) in product(enumerate(texts), enumerate(items)):
        if len(item) < 8:
            edits = 0 if re.search(rf"(?<!\w){re.escape(item)}(?!\w)", text) else 1
        else:
            edits = fewest_edits(item, text)
        if edits <= len(item) // 10:
            expected.add((n, i, edits))
    found = leaks.find_items(texts, leaks.Block.of([*enumerate(items)], 0.1))
    assert len(found) == len({*found}) and {*found} == expected
    assert {e for *_, e in expected} >= {0, 1, 2, 3, 4}


def test_url_rules_by_trying_every_rule(spark):
    pick = random.Random(4)
    hosts = ["net", "Example.NET", "a.example.net", "xexample.net", "example.com", "w.w.example.com", "org", "b.org:80", ""]
    paths = ["", "/", "/en/", "/en", "/de/x?q=/en/", "/fr/#a", "?x=/de/", "//en/"]
    urls = [f"{pick.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths] + [None, "", "example.net/en/"]
    rules = [*queries.RULES, ("example.com", "/de", "allow"), (None, "/", "block"), ("a.example.net", "", "allow")]

    def judge(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups() if url and "://" in url else ("", "")
        host = host.lower()
        fits = [
            (len(h + p), len(h), v, h + p)
            for h, p, v in rules
            if h and (host == h or host.endswith(f".{h}")) and path.startswith(p)
        ]
        return (host, path, max(fits)[3] if fits else None, max(fits)[2] if fits else "allow")

    pages = spark.createDataFrame([(i, u, "x", 5) for i, u in enumerate(urls)], "page_id long, url string, best string, rule int")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, table).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_index_triples_lie_in_all_sets_of_four():
    triples = [set(t) for t in near_copies.index_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_by_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 8)
    texts = made_up(5, 25) + ODD
    texts += [t.replace(t.split()[-1], "z", 1) for t in texts[:25] for _ in range(2)] + texts[:4]
    prints = [plain_print(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    found = near_copies.near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == dict(enumerate(zip(prints, group)))
    kept = near_copies.without_near_copies(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = [t for t in made_up(21, 20) if len(t) > 400][:3]
    rows = [(1, a, 0), (1, b, 1), (1, b, 2), (2, a, 3), (None, a, 4), (None, c, 5), (None, c, 6), (0, None, 7), (None, None, 8)]
    kept = near_copies.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, id int")).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept if r.text) == sorted([("1", a), ("1", b), ("None", c)])
    assert [r.id for r in kept if r.text is None] == [7]


def test_tiles_of_a_crowded_entry_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 16)
    prints = [(1 << a | 1 << b,) for a, b in combinations(range(20), 2)] + [(0x7FFF << 40,)]
    links = near_copies.near_links(spark.createDataFrame(prints, "fingerprint long"), 4)
    joined = components.connected_components(links).collect()
    assert len(joined) == 190 and {r.component for r in joined} == {3}


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900}


@pytest.mark.parametrize("length", [12, 40])
def test_repeated_strings_by_counting_all(spark, length, monkeypatch):
    monkeypatch.setattr(repeats, "TILE", 5)
    pick = random.Random(6)
    parts = ["".join(pick.choices("abc", k=k)) for k in (5, 20, 30, 60, 90)]
    texts = ["".join(pick.choices(parts, k=pick.randrange(6))) for _ in range(30)] + ["a" * 90, "é" * 30, *ODD]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    want = {}
    for n, t in enumerate(raw):
        gone = {i + k for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for k in range(length)}
        want[n] = (len(t), bytes(c for i, c in enumerate(t) if i not in gone))
    found = repeats.remove_repeats(documents(spark, texts), length).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == want


def test_shared_passages_are_found_after_insertions(spark):
    own = made_up(7, 40)
    passage = " ".join(made_up(8, 40)[3].split() * 2)[:700]
    texts = [*own, own[0] + passage + own[1], own[2] + " and " + passage[:350] + " more " + passage[350:], *ODD]
    found = chunks.shared_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in found} >= {40, 41}
    assert {r.first_doc_id for r in found if r.doc_id == 41} <= {0, 1, 2, 40, 41}
    assert not chunks.shared_passages(documents(spark, made_up(9, 1))).count()


def test_gear_hashes_roll():
    """Each hash is the one before it, shifted, with the next byte added; what leaves the window is taken off."""
    signs = np.frombuffer("Made up: é, ü and more signs.".encode(), np.uint8)
    last, size = 0, chunks.GEAR_BYTES
    rolled = []
    for i, sign in enumerate(signs.tolist()):
        gone = int(chunks.GEAR[signs[i - size]]) << size if i >= size else 0
        last = (2 * last + int(chunks.GEAR[sign]) - gone) % 2**64
        rolled.append(last)
    assert chunks.gear_hashes(signs).tolist() == chunks.mixed(np.array(rolled[size - 1 :], np.uint64)).tolist()


def plain_passages(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    """All shared passages, by looking up every string of ``length`` bytes."""
    raw = [(t or "").encode() for _, t in rows]
    places = {}
    for n in sorted(range(len(rows)), key=lambda n: (rows[n][0] is not None, rows[n][0] or 0, n)):
        for i in range(len(raw[n]) - length + 1):
            places.setdefault(raw[n][i : i + length], []).append((n, i))
    found = []
    for n, t in enumerate(raw):
        runs = []
        for i in range(len(t) - length + 1):
            if len(seen := places[t[i : i + length]]) > 1:
                if not runs or i > runs[-1][1]:
                    runs.append([i, i, set(), set()])
                runs[-1][1] = i + length
                runs[-1][2].update(range(i, i + length) if seen[0] != (n, i) else ())
                runs[-1][3].add(rows[seen[0][0]][0])
        found += [(rows[n][0], a, b - a, len(gone), min(ids - {None}, default=None)) for a, b, gone, ids in runs]
    return sorted(found, key=str)


def test_shared_passages_to_the_byte(spark):
    own = made_up(14, 60)
    pick = random.Random(15)
    texts = [*own, *ODD, "é" * 90, "ab" * 300, "ab" * 70]
    for size in (119, 120, 121, 130, 150, 260, 400):
        for n in range(6):
            source = pick.choice([t for t in own if len(t) > size])
            at = pick.randrange(len(source) - size + 1)
            texts.append(f"{pick.choice(own)[:200]} <{source[at : at + size]}> {pick.choice(own)[:90]}")
    long = " ".join(made_up(17, 120))
    texts += [long, long[65_000:66_000]]
    for length in (120, 40):
        found = chunks.shared_passages(documents(spark, texts), length).collect()
        assert sorted((tuple(r) for r in found), key=str) == plain_passages([*enumerate(texts)], length)


def test_texts_are_shuffled_small(spark):
    """Texts reach the join with the places of their chunks in fewer bytes than they have."""
    texts = documents(spark, [t for t in made_up(17, 30) if len(t) > 600]).selectExpr("doc_id as row", "cast(text as binary) as text")
    kinds = texts.selectExpr("row as anchor", "row as digest", "1L as n", "row as doc_id", "row", "5L as start", "300L as size")
    found = chunks.with_bytes(kinds, texts)
    assert {r.row: bytes(r.part) for r in found.collect()} == {r.row: bytes(r.text)[5:305] for r in texts.collect()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.rindex("MapInArrow packed")


def test_rows_that_share_an_id_keep_their_passages(spark):
    own = [t for t in made_up(16, 30) if len(t) > 600][:6]
    rows = [(1, own[0]), (1, own[0]), (1, own[0]), (None, own[1]), (None, own[2]), (None, own[1][50:400]), (2, own[2][:300] + own[3]), (3, own[4])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted((tuple(r) for r in chunks.shared_passages(frame).collect()), key=str)
    assert found == plain_passages(rows, 120)
    assert sorted(r[3] for r in found if r[0] == 1) == [0, len(own[0]), len(own[0])]


def test_languages_of_held_out_texts_and_mixtures(spark):
    table = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet").where("text is not null and lang is not null")
    held_out = table.where("doc_id % 3 = 1")
    names, model = languages.learn_languages(table.where("doc_id % 3 <> 1"), sample=100)
    found = languages.predict_languages(held_out, names, model, keep=("doc_id", "lang")).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    texts = {r.lang: r.text for r in held_out.where("length(text) between 1500 and 3000").collect()}
    mixed = documents(spark, [texts["en"][:1000] + texts["de"][:600], *ODD])
    first, *odd = sorted(languages.predict_languages(mixed, names, model).collect())
    assert [x.lang for x in first.languages] == ["en", "de"] and 0.5 < first.score < 0.75
    assert [r.lang_pred == "und" for r in odd] == [not any(map(str.isalpha, t or "")) for t in ODD]
    assert {r.lang_pred for r in languages.predict_languages(mixed, [], model[:0]).collect()} == {"und"}


def test_languages_are_learnt_from_distinct_texts(spark):
    texts = made_up(18, 4)
    table = lambda rows: spark.createDataFrame([(t, "en") for t in rows], "text string, lang string")
    _, once = languages.learn_languages(table(texts), sample=4)
    _, often = languages.learn_languages(table([t for t in texts for _ in range(20)]), sample=4)
    assert np.array_equal(once, often)


def test_apportionment_by_dealing_seat_after_seat(spark):
    pick = random.Random(10)
    votes = [pick.randrange(1, 10 ** pick.randrange(1, 6)) for _ in range(12)] + [0]
    for seats in (0, 1, 7, 100, 1234):
        won = [0] * len(votes)
        for _ in range(seats):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
            won[best] += 1
        frame = spark.createDataFrame([(1, i, v, seats) for i, v in enumerate(votes)], "g int, party int, votes long, seats long")
        found = mixing.apportion(frame, ["g"], ["party"], "votes", "seats").collect()
        assert [r.quota for r in sorted(found, key=lambda r: r.party)] == won


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD", 3000)
    sizes = [(i, [None, "a", "b", "c", "d"][min(i % 7, 4)], i % 97 * 5) for i in range(600)] + [(1000, "e", 0), (1001, "e", None)]
    frame = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    rows = mixing.mix_sources(frame, (3, 1, 2), share=1.5).collect()
    assert len(rows) == len(sizes) and all(0 <= r.taken <= 2 * (r.size or 0) for r in rows)
    assert rows and sorted(rows, key=str) == sorted(mixing.mix_sources(frame, (3, 1, 2), share=1.5).collect(), key=str)
    total = sum(r.size or 0 for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= mixing.BLOCK * (1 + size / 3000)
    free = {s: t / w for s, w, (t, z) in [(s, w, targets[s]) for s, w in zip(["a", "b", "c", "d", "e", None], [3, 1, 2, 3, 1, 2])] if t < 2 * z - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))


def test_mixed_text_has_the_words_taken(spark):
    rows = [(1, "a b  c", 3, 4), (2, " \n x\ty ", 2, 1), (3, "q", 1, 0), (4, None, 0, 0)]
    mixed = mixing.mixed_text(spark.createDataFrame(rows, "doc_id long, text string, size long, taken long")).collect()
    assert sorted((r.doc_id, r.text) for r in mixed) == [(1, "a"), (1, "a b  c"), (2, "x")]


def test_prints_tell_edits_from_other_texts(spark):
    texts = [t for t in made_up(11, 40) if len(t.split()) > 60]
    pairs = [(i, t, t[: len(t) * 3 // 4] + u[: len(t) // 4], u) for i, (t, u) in enumerate(zip(texts, texts[1:]))]
    frame = spark.createDataFrame(pairs, "doc_id long, own string, edited string, other string")
    prints = text_prints.add_prints(frame, {"a": "own", "b": "edited", "c": "other", "d": "own"}, ["doc_id"])
    near = [text_prints.likeness(prints["a"], prints[x]).alias(x) for x in "bcd"]
    rows = prints.select(*near).collect()
    assert all(r.d == 1 and r.b > r.c for r in rows)


def test_all_prints_within_a_radius(spark):
    pick = random.Random(12)
    base = [pick.getrandbits(128) for _ in range(30)]
    near = [b ^ sum(1 << k for k in pick.sample(range(128), n % 6)) for n, b in enumerate(base)]
    frame = lambda x: spark.createDataFrame([(f"{v:032x}",) for v in x] + [(None,)], "fingerprint string")
    found = {(int(r.query, 16), int(r.found, 16), r.distance) for r in text_prints.prints_within(frame(base), frame(near), 3).collect()}
    assert found == {(a, b, (a ^ b).bit_count()) for a in base for b in near if (a ^ b).bit_count() <= 3}


def test_chat_log_is_replayed(spark):
    log = [  # a made-up log: streamed answer, edit, regeneration that drops what followed
        (1, 1, "message", 0, "user", "hi"),
        (1, 2, "delta", 1, "assistant", "he"),
        (1, 3, "delta", 1, "assistant", "llo"),
        (1, 4, "message", 2, "user", "old"),
        (1, 5, "regenerate", 1, "assistant", "he"),
        (1, 6, "delta", 1, None, "y"),
        (1, 7, "message", 2, "user", "new"),
        (1, 8, "edit", 0, None, "hi!"),
        (1, None, "message", 9, "user", "void"),
        (2, 1, "message", 0, None, None),
    ]
    frame = spark.createDataFrame(log, "conv_id long, seq long, kind string, message long, role string, text string")
    found = sorted(tuple(r) for r in chat.final_messages(frame).collect())
    assert found == [(1, 0, "user", "hi!"), (1, 1, "assistant", "hey"), (1, 2, "user", "new"), (2, 0, "", "")]


def test_formatted_chats_read_back(spark):
    pick = random.Random(13)
    signs = ["\\", "<", "|", "[", "INST]", "/s>", "<|end|>", "<|start|>", "</s>", "\n", "a", "é", "🎉", ""]
    texts = ["".join(pick.choices(signs, k=pick.randrange(8))) for _ in range(300)]  # made up of control strings
    turns = [(i // 5, i % 5, ["user", "assistant", "system", None][i % 4], t or None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = chat.read_back(chat.render(chat.final_messages(chat.turn_events(frame)))).collect()
    for row in back:
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss_text == "".join(t for r, t in own if r == "assistant")


def test_document_queries_give_one_row_each(spark):
    path = folder("odd")
    table = queries.table(spark, path, "documents")
    ids = sorted(r.doc_id for r in table.select("doc_id").collect())
    for query in (queries.document_tokens, queries.document_groups, queries.repeated_strings, queries.document_languages, queries.source_mix):
        assert sorted(r.doc_id for r in query(spark, path).select("doc_id").collect()) == ids, query.__name__


def test_empty_tables(spark, vocabulary):
    empty = documents(spark, ["a"]).limit(0)
    assert token_files.read_documents(spark, token_files.write_token_files(empty, vocabulary)).count() == 0
    assert near_copies.near_copies(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert chunks.shared_passages(empty).count() == 0
    assert mixing.mix_sources(empty.withColumn("size", empty["n_chars"]), (1,)).count() == 0
    names, model = languages.learn_languages(empty)
    assert names == [] and languages.predict_languages(empty, names, model).count() == 0
