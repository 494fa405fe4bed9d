from __future__ import annotations

import itertools
import re

from topiclinks.llm.license_rules import NAMES, TEXTS, signature_rules, table
from topiclinks.llm.license_scan import NOTICE, detections, scan_licenses, surviving

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Notices made up for the test.
NOTICES = {
    1: "Released under the MIT License.\nThe mit-license again, MIT LICENSE",
    2: "Licensed under the Apache License, Version 2.0 (the \"License\")",
    3: "This work is licensed under the GNU General Public License, version 3.",
    4: "Licensed under CC BY-NC 4.0.",
    5: "admit license, mit licenses; general public licence",
    6: "SPDX-License-Identifier: BSD-3-Clause",
    7: None,
    8: "",
    9: "émit license mit licenseé",
    10: "mit license " * 3000,
    11: "plain text",
}


def test_places_and_labels(spark):
    docs = spark.createDataFrame(list(NOTICES.items()) + [(1, NOTICES[1])], "doc_id long, text string")
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(NOTICES) + 1
    for r in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), NOTICES[r.doc_id] or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for i in range(len(w)) for p, label in PHRASES.items() if w[i:i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base) == (len(w), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in rows}
    assert labels[2] == "apache,apache-2.0"
    assert labels[3] == "gpl,gpl-3.0"
    assert labels[4] == "cc-by-nc"  # the shorter notice inside it is suppressed
    assert labels[6] == "bsd-3-clause"
    assert labels[11] == ""


def test_rules_compile_and_are_many():
    rules = signature_rules()
    assert len(rules) > 200
    for rule in rules:
        re.compile(rule[-1])


def spellings(pattern: str) -> list[str]:
    """All texts that a pattern of groups, choices, character classes and ``?`` fits."""
    def choice(at: int) -> tuple[list[str], int]:
        found, parts = [], []
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, parts, at = found + ["".join(p) for p in itertools.product(*parts)], [], at + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = choice(at + 3)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = [c for c in "0123456789abcdefghijklmnopqrstuvwxyz" if re.fullmatch(pattern[at:end + 1], c)], end
            else:
                part = [pattern[at]]
            at += 1
            if pattern[at:at + 1] == "?":
                part, at = [*part, ""], at + 1
            parts.append(part)
        return found + ["".join(p) for p in itertools.product(*parts)], at
    return choice(0)[0]


def test_every_spelling_holds_its_rules_word():
    for label, keyword, pattern in table(NAMES) + table(TEXTS.replace("...", "somebody")):
        for name in spellings(pattern):
            assert re.fullmatch(pattern, name)
            assert keyword in name.split(), (label, name)
            assert re.search(NOTICE, name), (label, name)


def test_other_names_of_licenses(spark):
    names = {"Expat License": "mit", "FreeBSD License": "bsd-2-clause", "0BSD": "0bsd", "Creative Commons Zero": "cc0-1.0", "Q Public License": "qpl-1.0",
             "LGPLv3": "lgpl-3.0", "LGPLv2.1": "lgpl-2.1", "AGPLv3": "agpl-3.0", "GPL2": "gpl-2.0", "GPLv3": "gpl-3.0", "GNU GPL v2.0": "gpl-2.0"}
    docs = spark.createDataFrame([(name, f"See the {name}.") for name in names], "doc_id string, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == names


def test_notices_with_other_characters_between_words(spark):
    # Notices made up for the test.
    notices = {"All rights\nreserved": "all-rights-reserved", "in the public\ndomain": "public-domain", "into the public-domain": "public-domain",
               "Creative\nCommons Attribution 4.0": "cc-by", "same  terms  as  Perl itself": "perl", "CC_BY_SA_4.0": "cc-by-sa"}
    docs = spark.createDataFrame([(text, text) for text in notices], "doc_id string, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == notices


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
"""
BSD_TEXT = """// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are met:
// 1. Redistributions of source code must retain the above copyright notice.
// 2. Redistributions in binary form must reproduce the above copyright notice in the
// documentation and/or other materials provided with the distribution.
"""


def test_texts_that_do_not_name_their_license(spark):
    # Excerpts of licences, with a made-up owner.
    texts = {
        MIT_TEXT: "mit",
        BSD_TEXT + "// THIS SOFTWARE IS PROVIDED BY THE AUTHOR": "bsd,bsd-2-clause",
        BSD_TEXT + """// 3. Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products
// derived from this software without specific prior written permission.""": "bsd,bsd-3-clause",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.""": "isc",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:""": "zlib",
        """# Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
# "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""": "apache-2.0",
        "We gave permission to use the software, free of charge, to every person.": "",
    }
    docs = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == texts


def test_names_inside_a_text_are_suppressed(spark):
    header = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation, either version 3 of the License."""
    docs = spark.createDataFrame([(f" {' '.join(re.findall('[a-z0-9]+', header.lower()))} ", 1)], "words string, row long")
    kept = surviving(detections(docs)).where("not phrase").collect()
    assert [(r.label, r.priority) for r in kept] == [("gpl-3.0", 4)]


def test_odd_documents(documents, no_documents):
    assert scan_licenses(documents).count() == documents.count()
    assert scan_licenses(no_documents).count() == 0
