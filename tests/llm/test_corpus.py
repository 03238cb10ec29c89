"""Corpus operators against brute force on small rows; all texts here are made up for the tests."""

from __future__ import annotations

import ipaddress
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from furrow.llm import lines, licences, mixing, near_duplicates, packing, passages, perplexity, surrogates, token_files, vectors
from furrow.llm.components import components
from furrow.llm.storage import new_folder, stored
from furrow.llm.tokens import WordEncoder

SCHEMA = "doc_id long, text string, lang string, source string, row string, hash string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdeiou", k=rng.randint(2, 7))) for _ in range(300)]


def prose(count: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=count))


def make_texts() -> list[str | None]:
    base = [prose(rng.randint(1, 160)) for _ in range(30)]
    near = [text.rsplit(" ", 2)[0] + " end" for text in base[:8] if " " in text]
    shared = prose(20)
    passages_shared = [f"{prose(30)} {shared} {prose(9)}" for _ in range(5)]
    odd = [None, "", " \n ", "one", base[0], base[0], "Ünï ćode x\t😀 " * 30, prose(4_000), "a b c d e"]
    return base + near + passages_shared + odd


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 3 else None, [None, "a", "b"][i % 3], "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def grouped(pairs, items) -> dict:
    """Number of links and smallest reachable item, by repeated passes over the pairs."""
    links, lowest = Counter(itertools.chain(*pairs)), {i: i for i in items}
    for _ in items:
        for a, b in pairs:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (links[i], lowest[i]) for i in items}


def test_passages_equal_brute_force(docs):
    first = {}
    for i, text in enumerate(TEXTS):
        for at in range(len(words(text)) - 12):
            first.setdefault(tuple(words(text)[at : at + 13]), i)
    for row in passages.remove_repeated_passages(docs).collect():
        text = words(TEXTS[row.doc_id])
        covered = {at + k for at in range(len(text) - 12) if first[tuple(text[at : at + 13])] < row.doc_id for k in range(13)}
        assert row.kept.encode() == b" ".join(word for at, word in enumerate(text) if at not in covered)
        assert (row.n_words, row.n_removed) == (len(text), len(covered))


@pytest.mark.parametrize("window", [5, 30])
def test_passages_of_other_lengths(docs, window):
    first = {}
    for i, text in enumerate(TEXTS):
        for at in range(len(words(text)) - window + 1):
            first.setdefault(tuple(words(text)[at : at + window]), i)
    for row in passages.remove_repeated_passages(docs, window).collect():
        text = words(TEXTS[row.doc_id])
        starts = [at for at in range(len(text) - window + 1) if first[tuple(text[at : at + window])] < row.doc_id]
        assert row.n_removed == len({at + k for at in starts for k in range(window)})


def test_a_text_that_shares_its_id_with_a_copy_stays(spark):
    copied, own = prose(40), prose(30)
    rows = [(1, copied), (2, copied), (2, own), (2, None), (None, copied), (3, own)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 40, 0), (1, 40, 0), (2, 0, 0), (2, 30, 0), (2, 40, 40), (3, 30, 30)]


def test_near_duplicates_equal_brute_force(docs):
    sets = {i: {tuple(words(t)[a : a + 5]) for a in range(max(1, len(words(t)) - 4))} for i, t in enumerate(TEXTS) if words(t)}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    expected = grouped(pairs, range(len(TEXTS)))
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_links, r.component_id) for r in found} == expected
    assert len(pairs) > 5


def test_large_groups_are_compared_in_blocks(spark):
    stem = prose(200)
    rows = [(i, f"{stem} last{i}") for i in range(900)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(899, 0)}


def test_banding_reaches_the_recall():
    bands, rows = near_duplicates.banding(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= near_duplicates.MOST_HASHES


def test_vectors_equal_brute_force(spark):
    random_vectors = np.random.default_rng(3).standard_normal((60, 16))
    near = random_vectors[:25] + 0.02 * np.random.default_rng(4).standard_normal((25, 16))
    data = [*random_vectors.tolist(), *near.tolist(), *(3 * random_vectors[:4]).tolist(), random_vectors[0].tolist()]
    labels = [i % 2 if i < 60 else (i - 60) % 2 for i in range(len(data))]
    data += [None, [0.0] * 16, [math.nan] * 16, [None] * 16, data[0]]
    labels += [0, 0, 0, 0, None]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(data[:90])}
    pairs = [(a, b) for a, b in itertools.combinations(unit, 2) if labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(data, labels))]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == grouped(pairs, range(len(data)))
    assert len(pairs) >= 25


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 201)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 101)}, 201: 200}


def test_lines_keep_the_first_of_repeated_runs(spark):
    rows = [
        (1, "a\nb\nc\nd", "x"), (2, "k\n a\nb \n\nc\nl", "y"), (3, "a\nb\nq", None), (4, None, "z"), (5, "", "z"),
        (6, "m\nm\nm\nm\nm", "z"), (7, "b\nc\nd\n", "z"),
    ]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines string")).collect()
    # In the sixth text the second run of three covers all lines but the first.
    assert {r.doc_id: r.text for r in found} == {1: "a\nb\nc\nd", 2: "k\nl", 3: "a\nb\nq", 4: None, 5: "", 6: "m", 7: ""}
    assert {r.doc_id: r.n_removed_lines for r in found} == {1: 0, 2: 3, 3: 0, 4: 0, 5: 0, 6: 4, 7: 3}


def test_mix_meets_its_targets(docs):
    found = mixing.mix(docs).collect()
    assert len(found) == len(TEXTS) and all(r["size"] == len(words(TEXTS[r.doc_id])) for r in found)
    total, weights = sum(r["size"] for r in found), {"a": 1, "b": 2, None: 3}
    sizes = {r.source: r.source_size for r in found}
    full: set = set()
    while True:  # share by weight, and share anew what lies above a limit
        left = total - sum(3 * sizes[s] for s in full)
        level = left / sum(w for s, w in weights.items() if s not in full)
        above = {s for s, w in weights.items() if s not in full and level * w > 3 * sizes[s]}
        if not above:
            break
        full |= above
    for source, weight in weights.items():
        of_source = [r for r in found if r.source == source]
        target = 3 * sizes[source] if source in full else level * weight
        assert of_source[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in of_source) - target) <= max(r["size"] for r in of_source)
        assert all(r.taken <= 3 * r["size"] for r in of_source)
    assert sorted(found) == sorted(mixing.mix(docs.repartition(5)).collect())


def test_token_files_round_trip(spark, docs):
    path, name = new_folder(spark, "test-tokens"), "word_bpe_49k.json"
    token_files.write_token_files(docs, path, definition(name), 1)
    files = token_files.read_token_files(spark, path)
    tokenizer, start = Tokenizer.from_str(definition(name)), 0
    found = token_files.with_start(token_files.token_digests(files), files).orderBy("doc_id").collect()
    for row, text in zip(found, TEXTS, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert files.where("doc_id = 7").count() == 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_have_the_ids_of_the_whole_text(name):
    parts = ["don't", "we'", "'s", "It's.", "Straße", "ÉTÉ", "e\u0301te\u0327", "İi", "ΣΑΣ", "Слово", "й", "и\u0306", "ŉ", "x2y", "10.5", "한", "\u1112\u1161", "ª", "😀"]
    between = [" ", " ", " ", "  ", "\n", ".\n", "\n\n", "\t", ", ", "...", "$$$ ", "-", "_", "'", "’", "\r\n", " \n", ". ", "!?\n", "\u0301", "\xa0"]
    draw = random.Random(3)
    texts = ["".join(draw.choice(draw.choice([parts, VOCABULARY])) + draw.choice(between) for _ in range(40)) for _ in range(600)]
    tokenizer = Tokenizer.from_str(definition(name))
    expected = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(WordEncoder(definition(name), most_words=500).encode(texts)) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_of_letters_are_not_normalized_and_split(name, monkeypatch):
    encoder, whole = WordEncoder(definition(name)), []
    plain = encoder.tokenizer

    class Recorded:
        def encode_batch_fast(self, texts, **options):
            whole.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "tokenizer", Recorded())
    list(encoder.encode([" ".join(f"{word.title()} {word}ß {word}éa" for word in VOCABULARY)]))
    # Only the first word, which has no space before it, takes the long way.
    assert "".join(whole) == VOCABULARY[0].title()


def test_packing_places_every_piece_once(docs):
    name = "byte_bpe_50k.json"
    pieces = stored(packing.document_pieces(docs, definition(name), 2, 64, with_ids=True), "test-pieces")
    placed = packing.pack(pieces, 64)
    tokenizer, rows = Tokenizer.from_str(definition(name)), placed.orderBy("doc_id", "piece").collect()
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert b"".join(r.ids for r in own) == ids and all(r.length == 64 for r in own[1:])
    ends: dict[int, int] = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.05 * sum(ends.values()) / 64 + 1
    assert {r.sequence_id: len(r.ids) // 4 for r in packing.packed_sequences(placed).collect()} == ends


def test_packing_weighs_all_patterns_of_many_lengths():
    found = packing._filling_patterns(np.arange(1, 1_024), 1_024)
    triples = {(1_024 - b - c, b, c) for c in range(1, 342) for b in range(c, (1_024 - c) // 2 + 1)}
    assert {tuple(row) for row in found.tolist() if row[2]} == triples and len(triples) == 87_381


def kneser_ney_by_hand(texts: list[str], order: int):
    """Interpolated modified Kneser-Ney by its textbook definition, with the same floors."""
    margin = " " * (order - 1)
    grams = Counter(t[i : i + order] for t in (margin + " ".join(x.split()) for x in texts) for i in range(len(t) - order + 1))
    levels = {order: grams}
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(gram[1:] for gram in levels[k + 1])

    def discount(k: int, n: int) -> float:
        seen = Counter(levels[k].values())
        c = min(n, 3)
        share = seen[1] / max(seen[1] + 2 * seen[2], 1)
        return min(max(0.1 * c, c - (c + 1) * share * (seen[c + 1] / seen[c] if seen[c] else 0)), n - 0.05)

    def p(gram: str) -> float:
        if not gram:
            return 1 / (len(levels[1]) + 1)
        after = {g: n for g, n in levels[len(gram)].items() if g[:-1] == gram[:-1]}
        total = sum(after.values())
        left = sum(discount(len(gram), n) for n in after.values()) / total
        return (after[gram] - discount(len(gram), after[gram])) / total + left * p(gram[1:])

    return grams, p


def test_perplexity_equals_the_textbook_model(spark):
    texts = ["the cat sat on the mat", "the dog sat", "a cat and a dog"]
    table = spark.createDataFrame([("en", text) for text in texts], "lang string, text string")
    model = perplexity.hash_arrays(perplexity.kneser_ney(perplexity.ngram_counts(table)))
    grams, p = kneser_ney_by_hand(texts, perplexity.ORDER)
    text = " " * (perplexity.ORDER - 1) + texts[0]
    scores = [math.log(p(text[i : i + perplexity.ORDER])) for i in range(len(texts[0]))]
    assert perplexity.log_perplexity(texts[0], "en", model) == pytest.approx(-sum(scores) / len(scores), rel=1e-4)
    assert perplexity.log_perplexity("xq zzw 中", "en", model) > perplexity.log_perplexity(texts[0], "en", model)


def test_quality_counts_and_verdicts(docs):
    for row in perplexity.quality(docs).collect():
        text = TEXTS[row.doc_id] or ""
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4))
        repeated = {i + k for i in range(len(tokens) - 4) if windows[tuple(tokens[i : i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(tokens), sum(map(len, tokens)), len(repeated))
        solid = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and row.n_dup_lines == len(solid) - len(set(solid))
        assert row.base_failed == (len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens))
        assert not (row.base_failed and row.kept)


def test_unseen_ngrams_stay_unseen_in_a_large_model(spark):
    grams = spark.range(3_000_000).selectExpr("4 AS `order`", "'zh' AS lang", "id AS gram", "-1D AS score", "CAST(NULL AS DOUBLE) AS backoff")
    hashes = perplexity.hash_arrays(grams)[4].hashes
    unseen = np.arange(3_000_000, 3_100_000, dtype="uint64")
    assert np.isin(perplexity._slots(unseen, "zh"), hashes).mean() < 0.01
    assert np.isin(perplexity._slots(unseen - np.uint64(100_000), "zh"), hashes).all()


def test_quality_rejects_junk_that_resembles_other_junk(spark):
    # Deliberately spoilt prose, made up for the test: each word ends in symbols or is cut by bars.
    def spoilt(text: str) -> str:
        return " ".join(word + rng.choice(("%%%", "***", "&&&", " |")) for word in text.split())

    texts = [prose(rng.randint(40, 300)) for _ in range(200)]
    texts += [spoilt(prose(rng.randint(40, 300))) for _ in range(20)]
    table = spark.createDataFrame([(i, "en", text) for i, text in enumerate(texts)], "doc_id long, lang string, text string")
    assert {row.doc_id for row in perplexity.quality(table).collect() if not row.kept} == set(range(200, 220))


def test_quality_rejects_strings_of_common_words(spark):
    # Made up for the test: few words make up most of the normal texts and all of the last ones.
    weights = [1 / (rank + 1) for rank in range(len(VOCABULARY))]
    texts = [" ".join(rng.choices(VOCABULARY, weights, k=rng.randint(150, 300))) for _ in range(200)]
    texts += [" ".join(rng.choices(VOCABULARY[:9], k=200)) for _ in range(3)]
    table = spark.createDataFrame([(i, "en", text) for i, text in enumerate(texts)], "doc_id long, lang string, text string")
    found = perplexity.quality(table).collect()
    assert not any(row.base_failed for row in found)
    assert {row.doc_id for row in found if not row.kept} == {200, 201, 202}


def test_characters_beyond_the_basic_plane_stay_apart():
    text = "a\N{GRINNING FACE}\N{PILE OF POO}\N{FIRE}\U00020000中"
    assert len(set(perplexity._codes(text).tolist())) == 7 and perplexity._codes(text).max() <= 0xFFFF


def test_surrogates_keep_format_and_coreference(spark):
    texts = [
        "Mail bob.t@x.com or bob.t@X.com, call +1 (386) 555-3733 or 386-555-3733.", "Dr. Anna Smith and Mr Smith",
        "card 4111 1111 1111 1111, order 4111111111111112, host 10.0.0.1", None, "", "no data here", "bob.t@x.com",
    ]
    table = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(table, "secret").collect()}
    first, second = re.findall(r"\S+@\S+\w", found[0].text)
    assert first == second == found[6].text != "bob.t@x.com"
    long, short = re.search(r"\+1 \((\d{3}) ?\) (\d{3}-\d{4}) or (\d{3}-\d{3}-\d{4})", found[0].text).group(1, 2), found[0].text[-13:-1]
    assert "-".join(long) == short != "386-555-3733"
    a, b = re.fullmatch(r"Dr\. \w+ (\w+) and Mr (\w+)", found[1].text).groups()
    assert a == b != "Smith"
    assert "4111111111111112" in found[2].text and "4111 1111" not in found[2].text and "10.0.0.1" not in found[2].text
    assert [found[i].text for i in (3, 4, 5)] == [None, "", "no data here"]


# Numbers, addresses and people in the next two tests are made up.
PERSONAL = [
    "+14155550123", "4155550123", "06 12 34 56 78", "06.12.34.56.78", "+49 30 12345678", "(415) 555-0199", "+44 (0)20 7946 0958",
    "2001:db8::1", "2001:DB8:0:0:0:0:0:7", "fe80::12:ab", "192.0.2.17", "078-05-1120", "a.b@example.org",
]


def test_personal_data_in_many_spellings_keeps_its_shape(spark):
    texts = [f"Reach {entity} today, or {entity}." for entity in PERSONAL]
    found = [r.text for r in replaced(spark, texts)]
    new = [re.fullmatch(r"Reach (.+) today, or (.+)\.", text).groups() for text in found]
    assert all(a == b != entity for (a, b), entity in zip(new, PERSONAL)), new
    assert len({re.sub(r"[^0-9a-z]", "", a) for a, _ in new}) == len(PERSONAL) - 1  # one number stands there twice

    for (a, _), entity in zip(new, PERSONAL):
        if ":" in entity:
            assert ipaddress.ip_address(a) and ("::" in a) == ("::" in entity)
        elif "192" not in entity:
            assert re.sub(r"\d", "9", re.sub("[a-z]", "x", a)) == re.sub(r"\d", "9", re.sub("[a-z]", "x", entity))


def test_names_after_titles_and_first_names(spark):
    texts = [
        "We met Olivia Brown. Yesterday Dr. Olivia Brown left.", "Frau Prof. Zelda Quist and John F. Quist", "Анна Петрова", "Mr BROWN",
    ]
    found = [r.text for r in replaced(spark, texts)]
    first, surname, again, same = re.fullmatch(r"We met (\w+) (\w+)\. Yesterday Dr\. (\w+) (\w+) left\.", found[0]).groups()
    assert (first, surname) == (again, same) and first in surrogates.FIRST_NAMES[0].split() and first != "Olivia" and surname != "Brown"
    zelda, quist, john, other = re.fullmatch(r"Frau Prof\. (\w+) (\w+) and (\w+) F\. (\w+)", found[1]).groups()
    assert quist == other != "Quist" and zelda != "Zelda" and john in surrogates.FIRST_NAMES[1].split()
    assert re.fullmatch("[А-Я][а-я]+ [А-Я][а-я]+", found[2]) and not {"Анна", "Петрова"} & set(found[2].split())
    assert found[3] == f"Mr {surname.upper()}"


def test_harmless_numbers_and_words_stay(spark):
    texts = [
        "On 01.02.2023 14 people came; 05/12/2023 10:30.", "std::vector, a::b, ::1 and 12:30:45", "0.123456789 or 3.14159265", "order 123456789012",
        "The Prime Minister spoke. New York is large.", "Anna came alone.", "00:1a:2b:3c:4d:5e", "1 000 000 and 2023-2024",
    ]
    assert [r.text for r in replaced(spark, texts)] == texts


def replaced(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return surrogates.replace_personal_data(table, "secret").orderBy("doc_id").collect()


def test_first_names_change_places():
    others = surrogates._other_first_names(surrogates.FIRST_NAMES, "k")
    assert sorted(others) == sorted(others.values()) == sorted(" ".join(surrogates.FIRST_NAMES).split())
    assert all(old != new for old, new in others.items())


def test_surrogates_stay_distinct(spark):
    names = spark.createDataFrame([("name", a + b) for a in "bcdfg" for b in "aeiou"], "kind string, canonical string")
    found = surrogates.distinct_surrogates(names, "k").collect()
    assert len({r.surrogate for r in found}) == 25 and not {r.surrogate for r in found} & {r.canonical for r in found}


def test_licences_come_from_notices_and_directories(spark):
    rows = [
        ("r/LICENSE", "Released under the MIT License."), ("r/a/x.py", "code\nmore code"), ("r/a/b/y.py", None),
        ("r/a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("r/a/b/c/z.py", ""), ("s/x.py", "a license for nothing at all"),
        ("r/own.py", "# Licensed under CC BY-NC 4.0.\ncode"),
    ]
    found = licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {
        "r/LICENSE": "MIT", "r/a/x.py": "MIT", "r/a/b/y.py": "Apache-2.0", "r/a/b/COPYING": "Apache-2.0",
        "r/a/b/c/z.py": "Apache-2.0", "s/x.py": None, "r/own.py": "CC-BY-NC-4.0",
    }


HEADER = "# Use of this source code is governed by a BSD-style license that can be"


@pytest.mark.parametrize("others", [10, 5_000])
def test_headers_keep_their_licence_in_large_tables(spark, others):
    rows = [("a/x.py", HEADER), ("b/x.py", "This file is licensed under the MIT License"), ("c/x.py", "// SPDX-License-Identifier: MIT")]
    # A notice with words that no template has, but most texts do.
    rows += [("d/x.py", "All that you find here was released under the MIT License by us")]
    rows += [(f"e/{i}.txt", "All that can be found here was used by us, and you find a source of it in this file") for i in range(others)]
    found = licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).where("licence IS NOT NULL").collect()
    assert {r.path: r.licence for r in found} == {"a/x.py": "BSD-3-Clause", "b/x.py": "MIT", "c/x.py": "MIT", "d/x.py": "MIT"}


def test_full_licences_and_wrapped_headers(spark):
    texts = {licence: text for licence, _, text in licences.full_texts()}
    rows = [(f"{licence}/LICENSE", text) for licence, text in texts.items()] + [(f"{licence}/src/x.c", "int x;") for licence in texts]
    gpl = "/*\n * This program is free software; you can redistribute it\n * and/or modify it under the terms of the GNU\n * General Public License as published by the Free\n * Software Foundation; either version 2 of the\n * License, or (at your option) any later version.\n */\nint x;"
    bsd = "".join(f"# {line}\n" for line in texts["BSD-3-Clause"].split("\n")) + "x = 1"
    rows += [("own/gpl.c", gpl), ("own/bsd.py", bsd), ("own/zlib.c", "// This file is licensed under the Zlib License")]
    found = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    expected = {f"{licence}/{name}": licence for licence in texts for name in ("LICENSE", "src/x.c")}
    assert found == expected | {"own/gpl.c": "GPL-2.0", "own/bsd.py": "BSD-3-Clause", "own/zlib.c": None}


def test_empty_tables_give_empty_results(spark, empty):
    assert passages.remove_repeated_passages(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert lines.remove_repeated_lines(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert perplexity.quality(empty).count() == 0
    assert surrogates.replace_personal_data(empty, "k").count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert packing.pack(stored(packing.document_pieces(empty, definition("byte_bpe_50k.json"), 2, 64), "none"), 64).count() == 0
