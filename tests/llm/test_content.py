"""Main text, personal data, licences, benchmark items and packing."""

import itertools
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import decontaminate, licenses, main_text, packing, personal_data
from pricewise.llm.labelled_pages import labelled_pages
from tests.llm.conftest import ODD_ROWS, SCHEMA, prose

PAGE = """<!doctype html><html><head><title>T</title><style>p{margin:0}</style><script>if (a<b) document.write("</p>")</script>
<body><nav><a href="/">Home</a> <a href="/a">About us</a></nav><div class="cookie-notice"><p>We use cookies.</p></div>
<article><h1>A &amp; B</h1><p><b>First&nbsp;part
 goes on.<br><p>Second <a href='x>y'>linked</a> part.<div class="ad">Buy now!</div><p>The end.</article>
<section id="comments"><div class="comment"><p>I like this article very much, thanks.</p></div></section>
<form><label>Mail</label></form><footer>&copy; Somebody</footer>"""


def test_labelling_is_the_best_of_all():
    model = main_text.train_block_model()
    page = "<nav><a>Home</a></nav><article><h1>A title</h1><p>One sentence of the article.</p><div>Ad</div></article><footer>© 2020</footer>"
    blocks = list(main_text.page_blocks(page))

    def score(labels):
        own = sum(model.weights.get(f, 0) for b, main in zip(blocks, labels) if main for f in main_text.block_features(b))
        return own + sum(model.steps[a][b] for a, b in zip(labels, labels[1:]))

    assert len(blocks) == 5
    best = max(itertools.product([False, True], repeat=len(blocks)), key=score)
    assert tuple(model.labels(blocks)) == best


def test_very_deep_pages():
    """Made-up pages whose elements are never closed, or closed without having been opened."""
    depth = 50_000
    blocks = list(main_text.page_blocks('<div class="side box">text' * depth))
    assert len(blocks) == depth and main_text.block_features(blocks[-1]) >= {"div", ".side", ".box", "in div"}
    assert len(main_text.train_block_model().labels(blocks)) == depth
    assert [b.text for b in main_text.page_blocks("<div>" * depth + "x</p>" * depth)] == ["x"] * depth
    listed = list(main_text.page_blocks("<ul><li>one<li>two<ul><li>three</ul>four</ul>"))
    assert ["li" in main_text.block_features(b) for b in listed] == [True] * 4


def test_main_text_of_pages(spark):
    model = main_text.train_block_model()
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<script>never ends"), (5, "<p"), (6, "<p>" * 20_000), (1, PAGE)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string").withColumn("text", F.lit("theirs"))
    found = [(r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(pages, model).collect()]
    expected = "A & B\nFirst part goes on.\nSecond linked part.\nThe end."
    assert found == [(1, expected, len(expected)), *((k, "", 0) for k in range(2, 7)), (1, expected, len(expected))]
    right = total = 0
    for parts in labelled_pages(100, seed=5):
        ends = np.cumsum([len(markup) for _, markup in parts])
        blocks = list(main_text.page_blocks("".join(markup for _, markup in parts)))
        truth = [parts[int(np.searchsorted(ends, b.start, "right"))][0] for b in blocks]
        right += sum(a == b for a, b in zip(model.labels(blocks), truth))
        total += len(blocks)
    assert right > 0.97 * total


def test_names_after_punctuation():
    # Invented names.
    for before in ("(", '"', "name:", "[", "see "):
        text = f"{before}Maria Garcia) wrote this"
        assert [text[a:b] for a, _, b in personal_data.candidates(text, [])] == ["Maria Garcia"]
    assert not list(personal_data.candidates("McMaria Garcia, Maria garcia and Maria", []))


def test_credentials_of_any_length():
    rng = random.Random(3)
    for size in (20, 200, 201, 342, 5_000):
        # Random characters in place of a real credential; the second one has its first digit late.
        token = "a1" + "".join(rng.choices("abcXYZ019_-", k=size - 2))
        for secret in (token, "b" * (size - 1) + "7"):
            text = f'token = "{secret}==" ok'
            assert [text[a:b] for a, _, b in personal_data.candidates(text, [])] == [secret + "=="]
    assert not list(personal_data.candidates("c" * 300_000 + " 1", []))


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, r"[0-9]([ -]?[0-9])+", 14, 19), (3, r"\+[0-9][ ().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_strict_personal_data_equals_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "@", "@b", ".", "1", "22", "+1", "255", ".3", " ", "-", "(", "é", "_", "4111111111111111", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert personal_data.strict_spans(text) == plain_spans(text)


def test_personal_data_of_documents(spark, rng):
    # Invented contact data and credentials.
    secret = "f0ddae3b09ae356cbefecdd3232fa5489bb400d6"
    texts = [f"é call +1 (286) 555-5136, token = \"{secret}\" ok", "card 4111 1111 1111 1111 now", "version 2020-10-11 of 1234567", "clean text"]
    rows = [(k, text, None, "a") for k, text in enumerate(texts * 20)] + ODD_ROWS
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("spans", F.lit("theirs"))
    found = personal_data.find_personal_data(docs, personal_data.train_span_classifier(docs)).collect()
    spans = [[(s.kind, (rows[k][1] or "")[s.start : s.stop], s.strict) for s in r.spans] for k, r in enumerate(found)]
    assert spans[0] == [("phone", "+1 (286) 555-5136", True), ("credential", secret, False)]
    assert spans[1] == [("card", "4111 1111 1111 1111", True)]
    assert not any(spans[2:4]) and not any(spans[80:])
    empty = personal_data.train_span_classifier(docs.limit(0))
    assert personal_data.find_personal_data(docs.limit(0), empty).count() == 0


def test_licences(spark):
    bsd = [licenses.CLAUSES[f"bsd-{part}"] for part in ("grant", "source", "binary", "endorsement")]
    texts = {
        "Some text. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "// SPDX-License-Identifier: MIT\ncode": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.\nMore. Released under the MIT License.": ["GPL-3.0", "MIT"],
        "\n* ".join(f"{part}." for part in bsd): ["BSD-3-Clause"],
        "\n* ".join(f"{part}." for part in bsd[:3]): ["BSD-2-Clause"],
        licenses.CLAUSES["gnu-redistribute-2"] + ".": ["GPL-2.0-or-later"],
        licenses.CLAUSES["gnu-redistribute-3"] + ".": ["GPL-3.0-or-later"],
        "A driving licence is needed. It was released yesterday.": [],
    }
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)] + ODD_ROWS, SCHEMA)
    found = [r.licences for r in licenses.scan_licences(docs).collect()]
    assert found == [*texts.values(), *([] for _ in ODD_ROWS)]
    assert all(re.search(licenses.MARKER, sentence) for sentence in licenses.known_sentences())


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// ", ";; "])
@pytest.mark.parametrize("width", [30, 72, 100])
def test_licence_texts_in_wrapped_comments(mark, width):
    known = licenses.with_starts(licenses.known_sentences())
    for names, licence in ((("mit-grant", "mit-notice"), "MIT"), (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause")):
        parts = ["Copyright (c) 2020 Somebody", *(licenses.CLAUSES[name] + "." for name in names), "No warranty."]
        text = "\n".join(mark + line for part in parts for line in textwrap.wrap(part, width))
        assert licenses.match_rules(licenses.licence_sentences(text, known)) == [licence]


APACHE = """Copyright 2020 Somebody

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software"""
FOUNDATION = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements.  See the NOTICE file distributed with
this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with
the License.  You may obtain a copy of the License at"""
LESSER = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_file_headers_and_titles_of_licence_texts():
    known = licenses.with_starts(licenses.known_sentences())
    texts = {
        APACHE: ["Apache-2.0"], APACHE[: APACHE.index("\nyou may")]: ["Apache-2.0"], FOUNDATION: ["Apache-2.0"], LESSER: ["LGPL-2.1-or-later"], MOZILLA: ["MPL-2.0"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
        "SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT", "Apache-2.0"],
        "      Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n  TERMS": ["Apache-2.0"],
        "   GNU GENERAL PUBLIC LICENSE\n    Version 2, June 1991\n\n Copyright\n\n" + licenses.CLAUSES["gnu-redistribute-2"] + ".": ["GPL-2.0"],
        "   GNU AFFERO GENERAL PUBLIC LICENSE\n    Version 3, 19 November 2007\n\n Copyright": ["AGPL-3.0"],
        "Mozilla Public License Version 2.0\n=======\n\n1. Definitions": ["MPL-2.0"],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE": ["CC0-1.0"],
        "Creative Commons Attribution-ShareAlike 4.0 International Public\nLicense\n\nBy exercising": ["CC-BY-SA-4.0"],
    }
    for text, licences in texts.items():
        for mark in ("", "# ", "// ", " * "):
            assert licenses.match_rules(licenses.licence_sentences(re.sub("(?m)^", mark, text), known)) == licences, (mark, text)


def least_edits(pattern, text):
    above = [0] * (len(text) + 1)
    for k, a in enumerate(pattern, 1):
        row = [k]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(2_000):
        pattern, text = (bytes(rng.choices(b"abc", k=rng.randint(least, 14))) for least in (1, 0))
        masks = {c: sum(1 << k for k, x in enumerate(pattern) if x == c) for c in set(pattern)}
        found = decontaminate.edit_distance_within((1 << len(pattern)) - 1, masks, len(pattern), text, 99)
        assert found == least_edits(pattern, text)


def test_benchmark_items_within_the_edit_budget(spark, rng):
    items = [(k, prose(rng, "en", rng.randint(15, 50)), "theirs") for k in range(30)] + [(90, None, ""), (91, "", ""), (92, "too short", "")]
    items.append(items[3])
    rows, expected = list(ODD_ROWS), {}
    for k in range(240):
        item, text, _ = items[k % 30]
        edits = rng.randint(0, 2 * int(len(text) * decontaminate.EDIT_RATE))
        text = list(text)
        for _ in range(edits):
            text[rng.randrange(len(text))] = rng.choice(["", "q", "zz"])
        rows.append((k, f"{prose(rng, 'en', 30)}\n{''.join(text).upper()}\t{prose(rng, 'en', 9)}", None, None))

    def plain(text):
        return "".join(c if c.isalnum() or not c.isascii() else " " for c in text.lower()).split()

    for k, text, *_ in rows[len(ODD_ROWS) :]:
        for item, wanted, _ in items[:30]:
            pattern = " ".join(plain(wanted)).encode()
            if item == k % 30 and (d := least_edits(pattern, " ".join(plain(text)).encode())) <= int(len(pattern) * decontaminate.EDIT_RATE):
                expected[k, item] = d
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string, doc_id string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == expected and 60 < len(expected) < 230
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(expected)
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_short_benchmark_items_are_found_word_for_word(spark, rng):
    items = [(1, "What is 2+2?"), (2, "水的化学式是什么？"), (3, "Où est-il ?"), (4, "?!"), (5, "what is 2 2"), (6, "เมืองหลวง"), (7, prose(rng, "en", 30)), (8, "राम")]
    texts = {
        "so: WHAT is\n2+2": {1, 5}, "what is 2+25": set(), "somewhat is 2+2": set(), "what is 2+3": set(), "“What is 2+2”": {1, 5},
        "问题：水的化学式是什么？答案": {2}, "请问水的化学式是什么？": {2}, "«où est-il»": {3}, "où est-ile": set(), "?!": set(),
        "ชื่อเมืองหลวงคือ": {6}, items[6][1] + " what is 2 2": {1, 5, 7}, "रामायण": set(), "वह राम है": {8}, "": set(), "what is 2": set(), "+2": set(),
    }
    docs = spark.createDataFrame([(k, text, None, None) for k, text in enumerate(texts)], SCHEMA).coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {k: set() for k in range(len(texts))}
    for r in decontaminate.contaminated(docs, benchmark).collect():
        assert r.distance == 0
        found[r.doc_id].add(r.item_id)
    assert found == dict(enumerate(texts.values()))
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {k for k, ids in found.items() if not ids}


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_best_fit_decreasing(capacity):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(300)]
    room, expected = [], []
    for k in sorted(range(300), key=lambda k: -lengths[k]):
        fits = [r for r in room if r >= lengths[k]]
        expected.append(min(fits, default=capacity))
        if fits:
            room.remove(min(fits))
        room.append(expected[-1] - lengths[k])
    found = packing.best_fit_decreasing(lengths, capacity)
    assert sorted(k for row in found for k in row) == list(range(300))
    assert sorted(capacity - sum(lengths[k] for k in row) for row in found) == sorted(room)


def test_packing_round_trip(spark, rng):
    rows = [(k, prose(rng, rng.choice(["en", "fr", "de"]), rng.randint(0, 300)), None, None) for k in range(120)] + ODD_ROWS
    vocabulary = packing.read_vocabulary()
    matrices = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary, sequence_length=128).collect()
    encoding, parts = packing.byte_pair_encoding(vocabulary), {}
    for matrix in map(lambda r: r.asDict(), matrices):
        positions, ends = np.frombuffer(matrix["position_ids"], np.int32), matrix["cumulative_lengths"]
        assert ends[0] == 0 and ends[-1] == matrix["n_sequences"] * 128 == len(positions)
        assert (positions == np.concatenate([np.arange(b - a) for a, b in zip(ends, ends[1:])])).all()
        for doc, offset, ids in packing.segments_of(matrix):
            parts.setdefault(doc, []).append((offset, ids))
    for doc, text, *_ in rows:
        if doc != 905:  # occurs twice
            ids = np.concatenate([ids for _, ids in sorted(parts[doc], key=lambda p: p[0])])
            assert ids[-1] == encoding.n_vocab and encoding.decode(ids[:-1].tolist()) == (text or "")
    assert sum(len(ids) for _, ids in parts[905]) == 2 * (len(encoding.encode_ordinary("word " * 30_000)) + 1)
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_packed_rows_are_stored_in_small_pages(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(6)], "doc_id bigint, text string").repartition(6, "doc_id")
    packed = packing.pack_documents(docs, packing.read_vocabulary(), sequence_length=1 << 19)  # 2 MB a matrix
    packed.coalesce(1).write.parquet(str(tmp_path / "packed"))
    file = next((tmp_path / "packed").glob("part-*.parquet"))
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(str(file)), spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    block = reader.getFooter().getBlocks().get(0)
    pages = {c.getPath().toDotString(): reader.readOffsetIndex(c).getPageCount() for c in block.getColumns()}
    reader.close()
    assert pages["position_ids"] == block.getRowCount() > 1


def test_common_short_notices():
    known = licenses.with_starts(licenses.known_sentences())
    texts = {
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.\nMore": ["MIT"],
        "License: MIT\nAuthor: somebody": ["MIT"],
        "Code is under the Apache 2.0 license": ["Apache-2.0"],
        "Please see the licence office. MIT is a school.": [],
    }
    assert {text: licenses.match_rules(licenses.licence_sentences(text, known)) for text in texts} == texts
    clauses = [licenses.CLAUSES[f"bsd-{part}"] + "." for part in ("grant", "source", "binary", "endorsement")]
    many = "\n".join(clauses).replace("the copyright holder", "the University of Somewhere, " * 20)
    assert licenses.match_rules(licenses.licence_sentences(many, known)) == ["BSD-3-Clause"]


def test_words_beside_a_span_count_where_no_labeler_votes(spark, rng):
    # Made-up numbers; "insurance" and "catalogue" are in no labeler's list.
    def number():
        return str(rng.randint(10**8, 10**9 - 1))

    texts = [f"insurance of member {number()} ok" for _ in range(60)] + [f"catalogue version {number()} ok" for _ in range(60)]
    model = personal_data.train_span_classifier(spark.createDataFrame([(t,) for t in texts], "text string"))
    unseen = [f"insurance {number()} ok", f"catalogue {number()} ok"]
    docs = spark.createDataFrame(list(enumerate(unseen)), "doc_id int, text string")
    assert {personal_data.votes(t, *next(personal_data.candidates(t, []))) for t in unseen} == {"4000000"}
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs, model).collect()}
    assert found == {0: ["number"], 1: []}


def test_personal_data_of_any_length_and_spelling():
    # Made-up names, numbers and addresses.
    whole = ["Hans Müller", "María García-Lorca", "John McDonald", "Jean O'Brien", "Anna van der Berg", "1 2 3 4 5 6 7 8 9 0 " * 4 + "1", "a" * 90 + " [at] " + "b" * 80 + " [dot] com"]
    for text in whole:
        assert [text[a:b] for a, _, b in personal_data.candidates(text, [])] == [text]
    assert not list(personal_data.candidates("JOHN SMITH met Maria here", []))


def test_short_items_allow_their_share_of_edits(spark):
    items = spark.createDataFrame([(1, "how many legs has a spider"), (2, "name the red planet"), (3, "two plus two")], "item_id bigint, text string")
    texts = ["So: how many leg has a spider?", "Name the rad planet.", "two plus twa", "how many arms has the spider", "two plus two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontaminate.contaminated(docs, items).collect()}
    assert found == {(0, 1, 1), (1, 2, 1), (4, 3, 0)}
