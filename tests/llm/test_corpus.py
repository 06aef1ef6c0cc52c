"""The text operators on small made-up documents, compared with plain Python."""

import hashlib
import io
import random
import re
import tempfile
from itertools import product

import numpy as np
import pytest

from microdata.llm import leaks, licences, near_copies, quality, range_coder, repeats
from microdata.llm import segmentations, shards, token_files, url_rules
from microdata.llm.vocabularies import piece_file, piece_model, word_pair_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, anchor string, shard string, bits int"


def _texts():
    """Made-up texts: prose of random words, copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8))) for _ in range(900)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 200))) for _ in range(40)]
    near = prose[0].split()
    near[7] = "changed"
    passage = " ".join(rng.choices(vocabulary, k=40))
    odd = [None, "", " \t\n", "one", "four words are short", "Four WORDS are short", "a b " * 400, "x" * 70_000, "é\x85ü 日本語 \U0001f600"]
    return [*prose, prose[0], " ".join(near), passage + " " + prose[3], prose[4] + "\n" + passage, prose[5].upper(), *odd]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "a", "b", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in repeats.with_spans(docs, repeats.repeated_spans(docs)).collect()}
    cut = {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()}
    first = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone[k : k + 13] = [True] * 13
        assert (got[i].repeats is not None) == any(gone)
        assert WORD.findall(cut[i] or "") == [w for w, g in zip(words, gone) if not g]


def test_near_copies_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in near_copies.near_copies(docs).collect()}
    sets = []
    for text in texts:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = WORD.findall(lower)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, j in product(range(len(sets)), repeat=2):
        if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(sets))] == group


def test_a_family_of_near_copies_is_joined_by_fewer_links_than_members(spark):
    # Made-up registers and sets: 60 sets that are all near copies, 20 more that are alike but too far off.
    base = np.arange(100, dtype=np.uint64)
    sets = [np.r_[base[: 98 if i < 60 else 80], np.uint64(1000 + np.arange(2 if i < 60 else 20) + 20 * i)] for i in range(80)]
    equal = bytes(2 * near_copies.BANDS * near_copies.BAND_SIZE)
    stored = spark.createDataFrame([(i, s.astype(np.uint64).tobytes()) for i, s in enumerate(sets)], "doc_id long, shingles binary")
    for blocks in (1, 3):
        rest = spark.createDataFrame(
            [(7, 0, blocks, i, i, equal) for i in range(80)],
            "bucket long, band int, blocks int, doc_id long, component long, registers binary",
        )
        links = [(r.a, r.b) for r in near_copies._joining_links(rest, stored, 85).collect()]
        group = list(range(80))
        for a, b in links:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
        assert group == [0] * 60 + list(range(60, 80))
        assert len(links) < 60 * blocks * (blocks + 1) / 2


def test_leaks_survive_edits_case_and_punctuation(spark, docs, texts):
    items = [texts[1].upper().replace(" ", ", ", 5), " ".join(texts[2].split()[:30] + ["new"]), "no such words at all here", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in leaks.leaks(docs, benchmark).collect()}
    assert found == {(1, 0): 0, (2, 1): 1}
    assert leaks.without_leaks(docs, benchmark).count() == len(texts) - 2


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    texts = ["So: who wrote Hamlet? Nobody knows.", "who really wrote hamlet", "他说今天的天气非常好我们去公园吧。", "今天我们去学校"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "Who wrote Hamlet?"), (1, "今天的天气很常好我们去公园")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in leaks.leaks(docs, benchmark).collect()} == {(0, 0, 0), (2, 1, 1)}


def test_leaks_of_items_that_share_an_id(spark, docs, texts):
    benchmark = spark.createDataFrame([(7, texts[1]), (7, texts[2])], "item_id long, text string").coalesce(1)
    assert {(r.doc_id, r.item_id) for r in leaks.leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}


def test_edits_match_the_full_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(k, 12))] for k in (1, 0))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert leaks.fewest_edits(item, text)[0] == min(row)


def test_quality_counts_and_base_rules(docs, texts):
    for r in quality.judge(docs, piece_file()).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 900 else None
        assert (r.quality.n_words, r.quality.word_chars) == (len(words), sum(map(len, words)))
        if again is not None:
            assert r.quality.n_repeat_words == len(again)
            assert r.quality.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (r.quality.base_failed and r.quality.kept)


def test_token_files_give_back_every_id(spark, docs, texts):
    from tokenizers import Tokenizer

    folder = tempfile.mkdtemp(prefix="ids-") + "/out"
    token_files.write_ids(docs, folder, word_pair_file())
    got = {r.doc_id: r.ids for r in token_files.read_ids(spark, folder).collect()}
    tokenizer = Tokenizer.from_file(word_pair_file())
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


@pytest.mark.parametrize("n", [0, 1, 511, 5000])
def test_blocks_of_ids_notice_damage(n):
    ids = np.random.default_rng(n).integers(0, 900, n)
    out = io.BytesIO()
    range_coder.write_block(out, np.array([5]), np.array([n]), ids, 900)
    out.seek(0)
    assert (range_coder.read_block(out)[2] == ids).all()
    if n:
        damaged = bytearray(out.getvalue())
        damaged[-9] ^= 1
        with pytest.raises(ValueError):
            range_coder.read_block(io.BytesIO(bytes(damaged)))


def test_segmentations_are_distinct_and_decode(docs, texts):
    rows = segmentations.sampled_segmentations(docs, piece_file(), 3).collect()
    model = piece_model(piece_file())
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for r in rows:
        assert model.decode(r.ids) == (texts[r.doc_id] or "")


def test_segmentations_keep_white_space(spark):
    texts = ["a b\nc d\te", "  def f():\r\n\t    return {\r\n    }  ", "\n\n", " ", "a\u2581b \u2581", "日本 語\n\n\n ende\x0b\x0c\x00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = segmentations.sampled_segmentations(docs, piece_file(), 20).collect()
    model = piece_model(piece_file())
    assert {(r.doc_id, model.decode(r.ids)) for r in rows} == set(enumerate(texts))
    assert any(model.id_to_piece(i) == "▁▁▁▁" for r in rows for i in r.ids)


def test_pieces_are_sought_only_where_one_may_go_on(monkeypatch):
    pieces, sought = segmentations.Pieces(piece_file()), []
    find = pieces.find
    monkeypatch.setattr(pieces, "find", lambda hashes: sought.append(len(hashes)) or find(hashes))
    # A made-up word of random letters, far longer than any piece.
    word = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=4000))
    lattice = segmentations.Lattice([word.encode()], pieces)
    assert sum(sought) < 8 * len(word)
    model = piece_model(piece_file())
    ids = {model.id_to_piece(i): i for i in range(model.get_piece_size())}
    want = {(i, i + n, ids[word[i : i + n]]) for i in range(len(word)) for n in range(1, 30) if word[i : i + n] in ids and i + n <= len(word)}
    places = np.repeat(np.arange(len(word) + 1), np.diff(lattice.first))
    assert set(zip(places.tolist(), lattice.targets.tolist(), lattice.ids.tolist())) == want
    later = places[1:] == places[:-1]
    assert (lattice.logs[1:] <= lattice.logs[:-1])[later].all()


def test_document_segmentations_decode_to_their_texts(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = segmentations.document_segmentations(spark, str(tmp_path)).collect()
    digests = {(i, hashlib.md5((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}
    assert {(r.doc_id, r.decoded_md5) for r in rows} == digests


def test_shards_hold_every_row_within_the_limit(docs, texts):
    rows = shards.assign_shards(docs, 5_000).collect()
    size = {i: len((t or "").encode()) for i, t in enumerate(texts)}
    total = {}
    for r in rows:
        total[r.shard] = total.get(r.shard, 0) + size[r.doc_id]
    assert sorted(r.doc_id for r in rows) == sorted(size)
    names = [r.shard for r in rows]
    assert all(total[s] <= 5_000 or max(size[r.doc_id] for r in rows if r.shard == s) > 5_000 for s in set(names))


def test_url_rules(spark):
    urls = [None, "nothing", "http://A.Example.org/es/1?x", "http://example.org/en/12", "http://notexample.org/es/", "http://x.com", "http://bad.net/spam/1"]
    pages = spark.createDataFrame([*enumerate(urls), *[(100 + i, f"http://h{i}.net/{'spam' if i % 2 else 'fine'}/{i}") for i in range(40)]], "page_id long, url string")
    labels = spark.createDataFrame([(100 + i, bool(i % 2)) for i in range(40)], "page_id long, bad boolean")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labels).collect()}
    assert [got[i] for i in range(7)] == [
        ("", None, "allow"), ("", None, "allow"), ("a.example.org", "example.org/es/", "block"),
        ("example.org", "example.org/en/1", "block"), ("notexample.org", "org/", "allow"), ("x.com", None, "allow"), ("bad.net", None, "block"),
    ]


def test_licence_notices(spark):
    rows = ["Some text.\nReleased under the MIT License.", "Plain words about a release of water.", None, "Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert [r.licence for r in licences.licences(docs).orderBy("doc_id").collect()] == ["mit", None, None, "apache"]


def test_every_licence_of_a_document_is_returned(spark):
    text = "Licensed under the Apache License, Version 2.0.\nRain.\nReleased under the MIT License.\nReleased under the MIT License."
    row = licences.licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert {f.licence: f.n_notices for f in row.families} == {"apache": 1, "mit": 2}
    assert (row.licence, row.n_notices) == (row.families[0].licence, 3)


# Lines of standard notices, as they stand in wrapped file headers.
STANDARD_NOTICES = [
    ("bsd", "Redistribution and use in source and binary forms, with or without"),
    ("bsd", " * modification, are permitted provided that the following conditions are met:"),
    ("mpl", "/* This Source Code Form is subject to the terms of the Mozilla Public"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", '# of this software and associated documentation files (the "Software"), to deal'),
    ("apache", '   Licensed under the Apache License, Version 2.0 (the "License");'),
    ("apache", "# SPDX-License-Identifier: Apache-2.0"),
    ("gpl", "# it under the terms of the GNU General Public License as published by"),
    ("gpl", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
    ("lgpl", " * modify it under the terms of the GNU Lesser General Public"),
]
# Made-up lines in wordings that no template has, and lines without a notice.
OTHER_WORDINGS = [
    ("bsd", "This code is distributed under the 2-clause BSD license."),
    ("bsd", "// license that can be found in the LICENSE file. Governed by a BSD-style license"),
    ("mpl", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("mit", "This project is distributed under the MIT license, see LICENSE for details."),
    ("mit", "Licensed under the MIT license."),
    ("apache", "This package is available under the Apache License 2.0"),
    ("gpl", "This program is distributed under the GNU General Public License version 2."),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("agpl", "The server is licensed under the GNU Affero General Public License v3"),
    ("isc", "Permission to use, copy, modify, and distribute this software for any"),
    ("isc", "This module is distributed under the ISC license."),
    ("creative-commons", "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License"),
    ("creative-commons", "Except where otherwise noted, content on this site is licensed under a Creative Commons Attribution 3.0 License."),
    ("eclipse", "are made available under the terms of the Eclipse Public License v2.0"),
    ("boost", "Use, modification and distribution are subject to the Boost Software License, Version 1.0."),
    ("zlib", "This software is distributed under the zlib license."),
    ("unlicense", "This project is released into the public domain under the Unlicense."),
    (None, "The ministry granted permission to build a new bridge over the river."),
    (None, "He lost his driving license after the accident and had to take the bus."),
    (None, "Students at MIT built a small robot that walks on water."),
    (None, "The Apache helicopter was released under the cover of night."),
    (None, "SPDX-License-Identifier: LicenseRef-Proprietary"),
    (None, "The general public was free to use the park for any purpose."),
    (None, "All rights reserved."),
]


def test_standard_notices_and_other_wordings():
    model = licences.fit(["Rain fell on the hills.", "The market opens at nine and closes at noon.", "A short history of glass."])

    def right(lines):
        found = {i: model.classes[c] for i, c, _, _ in model.notices([text for _, text in lines])}
        return [found.get(i) == family for i, (family, _) in enumerate(lines)]

    assert all(right(STANDARD_NOTICES))
    assert np.mean(right(OTHER_WORDINGS)) >= 0.9


def test_empty_tables(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert repeats.without_repeats(nothing).count() == 0
    assert near_copies.near_copies(nothing).count() == 0
    assert leaks.leaks(nothing, benchmark).count() == 0
    assert quality.judge(nothing, piece_file()).count() == 0
    assert segmentations.sampled_segmentations(nothing, piece_file()).count() == 0
    assert shards.assign_shards(nothing).count() == 0
    assert licences.licences(nothing).count() == 0
