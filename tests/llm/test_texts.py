"""Text operators against brute-force versions and the tokenizers' own results."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from copurchase.llm import language, licences, packing, pieces, sharding, simhash, suffixes, windows


def _copies(seed, count=60, words=12):
    """Made-up texts with shared passages, copies and small edits."""
    draw = random.Random(seed)
    passage = [f"w{draw.randrange(40)}" for _ in range(words * 2)]
    texts = []
    for _ in range(count):
        own = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(1, 40))]
        texts.append(" ".join(own[:10] + passage[draw.randrange(words):] + own[10:] if draw.random() < 0.4 else own))
    return texts + texts[:10] + [t + " end" for t in texts[10:20]]


def test_windows_stay_in_their_first_document_only(documents, odd_texts):
    texts = _copies(1) + odd_texts
    ids = random.Random(2).sample(range(1000), len(texts))
    got = {r.doc_id: r for r in windows.remove_repeated_windows(documents(texts, ids), window=5).collect()}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in zip(ids, texts)}
    first = {}
    for i in sorted(ids):
        for k in range(len(split[i]) - 4):
            first.setdefault(tuple(split[i][k:k + 5]), i)
    for i, text in zip(ids, texts):
        gone = [False] * len(split[i])
        for k in range(len(gone) - 4):
            if first[tuple(split[i][k:k + 5])] < i:
                gone[k:k + 5] = [True] * 5
        row = got[i]
        assert (row.n_words, row.n_removed) == (len(gone), sum(gone))
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text or "") == [w for w, g in zip(split[i], gone) if not g]
        assert [k for a, n in row.removed for k in range(a, a + n)] == [k for k, g in enumerate(gone) if g]
        assert any(gone) or row.text == text
        assert row.row["print"] == "row"


@pytest.mark.parametrize("threshold", [2, 11, 30, 80])
def test_strings_that_occur_twice_go(documents, odd_texts, threshold):
    texts = [None, "", "abc", "ab" * 20, "x" + "hello wörld " * 2, "hello wörld hello", "zz hello wörld h", "unique text here",
             *_copies(5), *odd_texts]
    ids = [None, 7, 7, *range(len(texts) - 3)]
    found = suffixes.remove_repeated_strings(documents(texts, ids), threshold=threshold).collect()
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[k:k + threshold] for d in data for k in range(len(d) - threshold + 1))
    wanted = []
    for i, d in zip(ids, data):
        gone = [False] * len(d)
        for k in range(len(d) - threshold + 1):
            if starts[d[k:k + threshold]] > 1:
                gone[k:k + threshold] = [True] * threshold
        runs = [(m.start(), m.end() - m.start()) for m in re.finditer("1+", "".join("01"[g] for g in gone))]
        wanted.append((str(i), len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found) == sorted(wanted)


@pytest.mark.parametrize("searched", [0.01, 1.0])
def test_long_strings_that_occur_twice_go(documents, monkeypatch, searched):
    monkeypatch.setattr(suffixes, "SEARCHED", searched)
    draw = random.Random(11)
    prose = lambda size: "".join(draw.choice("abcdefgh é") for _ in range(size))
    shared = [prose(size) for size in (300, 395, 420, 900)]
    texts = [prose(draw.randrange(500)) + draw.choice(shared)[draw.randrange(60):] + prose(draw.randrange(500)) for _ in range(60)]
    texts += texts[:5] + [texts[5]] * 30 + ["x" * 399, "y" * 400, "z" * 401]
    data = [t.encode() for t in texts]
    starts = Counter(d[k:k + 400] for d in data for k in range(len(d) - 399))
    wanted = []
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            gone[k:k + 400] |= starts[d[k:k + 400]] > 1
        wanted.append((i, int(gone.sum()), bytes(np.frombuffer(d, np.uint8)[~gone])))
    found = suffixes.remove_repeated_strings(documents(texts)).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == wanted


def test_doubling_reaches_a_length_that_is_no_double(documents):
    rows = suffixes.remove_repeated_strings(documents(["1234567890abc", "x1234567890y", "1234567z"]), threshold=10).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == {0: b"abc", 1: b"xy", 2: b"1234567z"}


@pytest.mark.parametrize("limit", [simhash.GROUP_LIMIT, 3])
def test_near_duplicate_groups(documents, odd_texts, monkeypatch, limit):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    texts = _copies(3) + odd_texts + ["The same words here " * 30 + str(k) for k in range(30)]
    got = {r.doc_id: (r["print"], r.component_id) for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = np.array([got[i][0] for i in range(len(texts))], np.int64).view(np.uint64)
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 2):
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    assert [got[i][1] for i in range(len(texts))] == group


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_near_links_in_groups_of_any_size(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 20)
    draw = np.random.default_rng(max_bits)
    close = draw.integers(0, 1 << 9, 150) << draw.choice([0, 27, 55], 150)  # many share most of their bits
    prints = np.unique(np.concatenate([close, draw.integers(-1 << 63, 1 << 63, 50)]))
    table = spark.createDataFrame([(k, v) for k, v in enumerate(prints.tolist())], "id bigint, print bigint")
    group = list(range(len(prints)))
    join = lambda a, b: [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    for a, b in simhash.near_links(table, max_bits).collect():
        group = join(a, b)
    found, group = group, list(range(len(prints)))
    for a, b in zip(*np.nonzero(np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= max_bits)):
        group = join(a, b)
    assert found == group


def test_fingerprints_use_the_hash_of_the_sql_function(spark):
    shingle = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    assert simhash.fingerprint(b"A  b\tC") == shingle  # one shingle: its own hash
    assert simhash.fingerprint(b" \n") == 0


def test_gray_index_finds_all_near_values():
    values = np.random.default_rng(0).integers(0, 1 << 12, 500).astype(np.uint64)
    query, entry = simhash.GrayIndex(values).search(values, 2)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert set(zip(query.tolist(), entry.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_pieces_are_the_librarys_and_cover_the_text(documents, odd_texts, piece_model_path):
    encoded = pieces.encode_pieces(documents(odd_texts), piece_model_path)
    rows = {r.doc_id: r for r in encoded.join(pieces.decode_pieces(encoded, piece_model_path).drop("ids"), "doc_id").collect()}
    model = pieces.piece_encoder(piece_model_path).model
    for i, text in enumerate(odd_texts):
        ids = model.encode(text or "")
        assert rows[i].ids == [*ids, model.eos_id()] and rows[i].decoded == model.decode(ids)
        source, begin = (text or "").encode(), 0
        for k, end in zip(ids, rows[i].piece_ends):
            if not model.is_byte(k):  # the prefix has no source
                assert source[begin:end].decode().replace(" ", "▁") in (model.id_to_piece(k), model.id_to_piece(k)[1:])
            begin = end
        assert rows[i].piece_ends[-1] == len(source)


def test_packing_keeps_every_token_once(documents, odd_texts, word_tokenizer_path):
    texts = odd_texts + _copies(4)
    rows = packing.pack_documents(documents(texts), word_tokenizer_path, capacity=64).collect()
    library = packing.word_tokenizer(word_tokenizer_path).tokenizer
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        tokens = np.frombuffer(r.tokens, np.uint32).tolist()
        assert len(tokens) == r.length and r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += tokens
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_packing_leaves_less_than_one_sequence_empty():
    sizes = [random.Random(5).randrange(1, 5000) for _ in range(300)]
    pieces_of = packing.assign(sizes, 2048, packing.ATTENTION_SHARE)
    assert len({p[3] for p in pieces_of}) == -(-sum(sizes) // 2048)


def test_largest_shard_is_as_small_as_can_be(documents):
    texts = _copies(6) + ["long " * 40] * 3 + [None, ""]
    rows = sharding.shard_documents(documents(texts), shards=4).collect()
    sizes = Counter()
    for text in texts:
        sizes[hashlib.md5((text or "").encode()).hexdigest()] += len((text or "").encode()) + 1
    in_order = [sizes[k] for k in sorted(sizes)]

    def shards_for(capacity):
        count, held = 1, 0
        for size in in_order:
            count, held = (count + 1, size) if held + size > capacity else (count, held + size)
        return count

    total = Counter()
    for r in rows:
        total[r.shard] += r["size"]
    assert max(total.values()) == next(c for c in range(max(in_order), sum(in_order) + 1) if shards_for(c) <= 4)
    for shard in total:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.pmod("doc_id", F.lit(3)) == 1
    model = language.fit_languages(docs.where(~held))
    found = language.identify_languages(docs.where(held), model).where("row.lang IS NOT NULL AND lang_pred <> 'und'")
    assert found.agg(F.avg((F.col("row.lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(documents):
    docs = documents([None, "", "12 -- !", "hello there"])
    rows = language.identify_languages(docs, language.fit_languages(docs)).collect()
    assert {r.row.doc_id: r.lang_pred for r in rows} == {0: "und", 1: "und", 2: "und", 3: "en"}
    assert language.fit_languages(docs.limit(0)) is None


def test_training_rows_are_bounded_without_ids(documents, monkeypatch):
    sizes = []
    kernel = language.kernel
    monkeypatch.setattr(language, "kernel", lambda left, right: sizes.append(len(left)) or kernel(left, right))
    docs = documents([f"number {k} of many" for k in range(2000)] + ["the same again"] * 2000, [None] * 4000)
    assert language.fit_languages(docs, per_language=50, landmarks_per_language=5).languages == ["en"]
    assert max(sizes) == 50
    copies = documents(["the same again"] * 2000, [None] * 2000)
    assert language.fit_languages(copies, per_language=50).landmarks.shape[0] == 1


def test_licence_notices(documents):
    docs = documents(["Some text.\nReleased under the MIT License.", "You lost your driving license.", None, "",
                      "word " * 100 + "This work is licensed under the GNU General Public License, version 3. " + "word " * 100])
    rows = licences.find_licences(docs, licences.fit_licences(docs)).collect()
    assert {(r.doc_id, r.line, r.family) for r in rows} == {(0, 1, "MIT"), (4, 0, "GPL-3.0")}


def test_licence_notices_without_the_word_and_over_lines(documents):
    docs = documents(["Released under GPL-3.0.", "This work is licensed under Creative Commons Attribution 4.0 International.",
                      "/*\n * This library is free software; you can redistribute it and/or\n"
                      " * modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n"
                      " * version 2.1 of the License, or (at your option) any later version.\n */",
                      "Released\nunder\nthe\nApache\nLicense,\nVersion\n2.0.", "Released under the MIT\n\nLicense plates are sold here.",
                      "First line.\nReleased under the MIT License.\nLast line.", "Licensed under the Mozilla Public\nLicense, Version 2.0."])
    rows = licences.find_licences(docs, licences.fit_licences(docs)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in rows) == [
        (0, 0, "GPL-3.0"), (1, 0, "CC-BY"), (2, 2, "LGPL"), (3, 3, "Apache-2.0"), (5, 1, "MIT"), (6, 0, "MPL-2.0")]


def test_notices_of_several_licences(documents):
    docs = documents(["Licensed under either the MIT License or the Apache License, Version 2.0", "GNU Affero General Public License, version 3",
                      "Released under the GPL-2.0 license or the MPL-2.0 license.", "This work is licensed under CC BY-SA 4.0.",
                      "Licensed under the Apache License, Version 2.0.", "Licensed under the GNU General Public License, version 2 or version 3."])
    rows = licences.find_licences(docs, licences.fit_licences(docs)).collect()
    assert sorted((r.doc_id, r.family) for r in rows) == [
        (0, "Apache-2.0"), (0, "MIT"), (1, "AGPL-3.0"), (2, "GPL-2.0"), (2, "MPL-2.0"), (3, "CC-BY-SA"), (4, "Apache-2.0"),
        (5, "GPL-2.0"), (5, "GPL-3.0")]


def test_prose_about_licences_is_no_notice(documents):
    docs = documents(["The MIT License is shorter than the Apache License, Version 2.0, our teacher said.",
                      "This software is not released under the MIT License.", "The GNU General Public License, version 3 was published in 2007.",
                      "Licensed under the Eclipse Public License, version 2.0.", "ISC License",
                      "Some long text before it ends. Released under the MIT License. And some words after it."])
    rows = licences.find_licences(docs, licences.fit_licences(docs)).collect()
    assert sorted((r.doc_id, r.family) for r in rows) == [(3, "EPL-2.0"), (4, "ISC"), (5, "MIT")]


def test_texts_that_a_template_confirms_pass_the_prefilter():
    grams = lambda words: {tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)}
    draw = random.Random(7)
    for name in (name for names in licences.TEMPLATES.values() for name in names):
        words = re.findall(r"\w+", name.lower())
        for _ in range(5000):
            drop, cut = draw.random() * 0.6, draw.random() * 0.3
            text = [w for word in words for w in ([] if draw.random() < drop else [word]) + ["x"] * (draw.random() < cut)]
            if len(grams(words) & grams(text)) >= licences.CONFIRMED * len(grams(words)):
                assert re.search(licences.NAMING, " ".join(text)), text


def test_empty_tables_give_no_rows(documents, word_tokenizer_path, piece_model_path):
    none = documents([])
    for result in (windows.remove_repeated_windows(none), suffixes.remove_repeated_strings(none), simhash.near_duplicates(none),
                   sharding.shard_documents(none), language.identify_languages(none, None),
                   packing.pack_documents(none, word_tokenizer_path), pieces.encode_pieces(none, piece_model_path)):
        assert result.count() == 0
