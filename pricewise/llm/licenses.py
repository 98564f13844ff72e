"""Licence scan: sentences first, then rules over their order.

Sentences are normalised and looked up among known licence sentences; each gives an identifier.
A licence is an ordered rule of identifiers, so the clauses of a full licence text count
together, and texts that share clauses (two- and three-clause BSD) are told apart.
"""

from __future__ import annotations

import itertools
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.batches import prepare_session

# Licences and the names by which notices call them.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
SUBJECTS = ["", *(f"{a} {b} is " for a in ("this", "the") for b in ("work", "software", "project", "code", "program", "document", "text", "file"))]
VERBS = ["licensed under", "released under", "distributed under", "available under", "published under"]
# GNU licences: family, version and date in the title of the full text.
GNU = {
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
# SPDX identifiers; the plain GNU ones are outdated but still in use.
SPDX = [*NAMES, "LGPL-2.1", *(f"{name}-{which}" for name in GNU for which in ("only", "or-later")), "ISC"]

# Sentences of full licence texts.
CLAUSES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-compliance": "You may not use this file except in compliance with the License",
    "gnu-redistribute-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gnu-redistribute-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
}
# Sentences of full licence texts and file headers that tell the licence by themselves.
TEXTS = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/",
        "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\")",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal"],
    **{name: [names[1].replace("License", "Public License")] for name, names in NAMES.items() if name.startswith("CC-")},
    **{name: [f"GNU {family} Public License Version {version}, {date}"] for name, (family, version, date) in GNU.items()},
}
_GNU_HEADER = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License {}"
_GNU_VERSIONS = {
    "or-later": "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version",
    "only": "version {} as published by the Free Software Foundation",
}
RULES = {
    ("mit-grant", "mit-notice"): "MIT",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("isc-grant",): "ISC",
    ("notice-Apache-2.0", "apache-compliance"): "Apache-2.0",
    ("gnu-redistribute-3",): "GPL-3.0-or-later",
    ("gnu-redistribute-2",): "GPL-2.0-or-later",
    **{(f"notice-{name}",): name for name in SPDX},
    **{(f"text-{name}",): name for name in TEXTS},
    # The full texts end with a model of the file header, which says nothing about later versions.
    ("text-GPL-2.0", "gnu-redistribute-2"): "GPL-2.0",
    ("text-GPL-3.0", "gnu-redistribute-3"): "GPL-3.0",
    **{(f"text-{name}", f"notice-{name}-or-later"): name for name in GNU},
}
MARKER = r"(?i)licen|released|distribut|available|published|permission|spdx|legal code"  # every known sentence has one of these
_BREAK = re.compile(r"\n\s*\n|(?<=[.:;!?])\s+|\n(?=\s*(?:[*\-#/;%]+|\(?[0-9a-z][.)])\s)|\n(?=[A-Z])")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+()-]+)*)")
_HOLDER = re.compile(r"(?is)\bneither\W+the\W+names?\W+of\b(?:(?!\bneither\b).)+?\bmay\W+be\W+used\b")
# What often follows the licence's name: "- see the LICENSE file for details".
_SEE_FILE = re.compile(r"(?i)[,;:(–—-]?[ \t]++(?<=\s)(?:please )?see (?:the )?[\[`*]*(?:file )?[\[`*]*(?:licen[cs]e|copying)\b[^\n]*")
_ITEM = re.compile(r"^\s*(?:[*\-#/;%]+\s+)?(?:\(?[0-9a-z][.)]\s+)?")


def normal(sentence: str) -> str:
    """Lower-case words and numbers with single spaces between them."""
    return " ".join(re.findall(r"[^\W_]+", _ITEM.sub("", sentence).lower()))


def known_sentences() -> dict[str, str]:
    """Normalised sentence -> identifier, for clauses and for all usual forms of a notice."""
    known = {}
    for licence, names in NAMES.items():
        for subject, verb, article, name in itertools.product(SUBJECTS, VERBS, ("", "the ", "a ", "the terms of the "), names):
            for defined in ("", ' (the "License")'):
                known[normal(f"{subject}{verb} {article}{name}{defined}")] = f"notice-{licence}"
        for name in names:
            known[normal(f"License: {name}")] = f"notice-{licence}"
            titled = name if "licen" in name.lower() else f"{name} license"
            for subject in (*SUBJECTS, "code is ", "source code is "):
                known.update({normal(f"{subject}{form}under the {titled}"): f"notice-{licence}" for form in ("", "licensed ", "released ")})
    for (licence, (family, version, _)), (which, form) in itertools.product(GNU.items(), _GNU_VERSIONS.items()):
        for subject in ("program", "library", "software", "file"):
            known[normal(_GNU_HEADER.format(subject, family, form.format(version)))] = f"notice-{licence}-{which}"
    known.update({normal(f"SPDX-License-Identifier: {name}"): f"notice-{name}" for name in SPDX})
    known.update({normal(text): f"text-{name}" for name, texts in TEXTS.items() for text in texts})
    known.update({normal(text): name for name, text in CLAUSES.items()})
    return known


def with_starts(known: dict[str, str]) -> dict[str, str | None]:
    """The known sentences, and with None whatever words they start with."""
    starts = {sentence[: gap.start()]: None for sentence in known for gap in re.finditer(" ", sentence)}
    return starts | known


def _single_tags(expression: re.Match) -> str:
    """One SPDX tag for each licence of an expression, with the outdated ``+`` written out."""
    names = re.findall(r"[\w.+-]+", re.sub(r"(GPL-[\d.]+)\+", r"\1-or-later", expression[1]))
    return "\n\n".join(["", *(f"SPDX-License-Identifier: {name}" for name in names), ""])


def licence_sentences(text: str, known: dict[str, str | None]) -> list[str]:
    """Identifiers of the known sentences of a text, in order.

    Colons and line breaks may cut a sentence into any number of parts; they are joined for as
    long as some known sentence starts that way, and the longest sentence counts.
    """
    text = _TAG.sub(_single_tags, text)
    text = _SEE_FILE.sub(".", text)
    text = _HOLDER.sub("Neither the name of the copyright holder nor the names of its contributors may be used", text)
    parts = [part for part in map(normal, _BREAK.split(text)) if part]
    found, k = [], 0
    while k < len(parts):
        joined, end, after, name = parts[k], k + 1, k + 1, None
        while joined in known:
            if known[joined]:
                after, name = end, known[joined]
            if end == len(parts):
                break
            joined, end = f"{joined} {parts[end]}", end + 1
        if name:
            found.append(name)
        k = after
    return found


def match_rules(sentences: list[str], rules: dict[tuple[str, ...], str] = RULES) -> list[str]:
    """Licences whose rule occurs in the identifier sequence; the longest rule wins at each place."""
    found, k, longest = [], 0, max(map(len, rules))
    while k < len(sentences):
        size = next((n for n in range(longest, 0, -1) if tuple(sentences[k : k + n]) in rules), 0)
        if size:
            found.append(rules[tuple(sentences[k : k + size])])
        k += size or 1
    return list(dict.fromkeys(found))


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, sentences, licences) of every document, both lists in text order.

    Whole texts are scanned; null and empty ones have empty lists.  Repeated rows give repeated
    rows; other columns are ignored.
    """
    prepare_session(docs.sparkSession)
    known = with_starts(known_sentences())

    @F.arrow_udf("array<string>")
    def sentences(texts: pa.Array) -> pa.Array:
        return pa.array([licence_sentences(t, known) if t else [] for t in texts.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("array<string>")
    def licences(found: pa.Array) -> pa.Array:
        return pa.array([match_rules(x) if x else [] for x in found.to_pylist()], pa.list_(pa.string()))

    candidate: Column = F.when(F.col("text").rlike(MARKER), F.col("text"))
    found = docs.select("doc_id", sentences(candidate).alias("sentences"))
    return found.select("doc_id", "sentences", licences("sentences").alias("licences"))
