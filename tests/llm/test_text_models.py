"""Language and quality models by their accuracy on rows that they never saw; licence scans against a slow search."""

import math
import os
import random
import re
import zlib

import pandas as pd
from pyspark.sql import functions as F

from luxgrid.llm import jobs, language, license_rules, licenses, quality
from luxgrid.llm.text import table


def held_out(frame, folds, fold):
    return frame.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % folds == fold)


def test_language_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.document_languages(spark, folder).toPandas()
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text").toPandas()
    both = got.merge(docs, on="doc_id")
    assert len(both) == len(docs) and (both.held_out == held_out(both, 4, 2)).all()
    test = both[both.held_out & both.lang.notna()]
    assert (test.lang_pred == test.lang).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_language_of_odd_texts(spark, odd_docs, no_docs):
    profiles = language.learn_profiles(odd_docs)
    got = odd_docs.select("text", language.identify(profiles).alias("x")).select("text", "x.*").collect()
    for r in got:
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.lang == "und") == (not lettered) and 0 <= r.score <= 1
    nothing = language.learn_profiles(no_docs)
    assert {r.x.lang for r in odd_docs.select(language.identify(nothing).alias("x")).collect()} == {"und"}


def auc(score, label):
    ranks = pd.Series(score).rank()
    good = label == 1
    return (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_quality_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = jobs.document_quality(spark, folder).toPandas()
    both = got.merge(table(spark, folder, "labels").toPandas(), on="doc_id")
    assert (got.held_out == held_out(got, 5, 0)).all() and (got.predicted == (got.score >= 0.3)).all()
    test = both[both.held_out & both.quality.notna()].reset_index()
    assert auc(test.score, test.quality) > 0.9
    assert (test.predicted == test.quality).mean() > 0.93


def test_quality_of_odd_texts(spark, odd_docs, no_docs):
    # made-up labels with nulls and a contradiction
    labels = spark.createDataFrame([(3, 1), (3, 0), (4, 0), (None, 1), (6, None), (13, 0)], "doc_id long, quality int")
    model = quality.train(odd_docs, labels)
    scores = [r.s for r in odd_docs.select(quality.quality_score(model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert quality.train(no_docs, labels).score("anything") == 0.5


def slow_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for label, phrase in (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")):
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted({x for _, x in found}))


def check_phrases(got, docs):
    expected = sorted(str((r.doc_id, *slow_phrases(r.text))) for r in docs.collect())
    assert sorted(str((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in got) == expected
    for r in got:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and (r.score > 0) == (r.labels != "")


def test_licenses_of_a_table(spark, folder):
    check_phrases(jobs.license_labels(spark, folder).collect(), table(spark, folder, "documents"))


def test_licenses_in_texts(spark, tmp_path):
    texts = [
        None, "", "Mit freundlichen Grüßen", "MIT License", "the-MIT\n\tLICENSE.mit license", "submit license", "mit licenses",
        "Licensed under the Apache License, Version 2.0", "GNU General Public License v3", "SPDX-License-Identifier: MIT License",
        "this is CC BY-NC 4.0 and that is under the Mozilla Public License 2.0", "a driving license", "É mit license É", "mit license " * 300,
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    docs = table(spark, str(tmp_path), "documents")
    got = sorted(jobs.license_labels(spark, str(tmp_path)).collect())
    check_phrases(got, docs)
    assert [r.labels for r in got[:13]] == ["", "", "", "mit", "mit", "", "", "apache,apache-2.0", "gpl,gpl-3.0", "mit", "cc-by-nc,mpl-2.0", "", "mit"]


MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal {} the Software without restriction"""
BSD_TERMS = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
# """
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
GNU_NOTICE = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or"
NOTICES = {
    "SPDX-License-Identifier: MIT": "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
    "SPDX-License-Identifier: ISC": "isc",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT": "gpl-2.0,mit",
    "SPDX-License-Identifier: MIT OR Apache-2.0 import json and ruby": "apache-2.0,mit",
    "Licensed under GPLv3": "gpl-3.0",
    "GPLv2+": "gpl-2.0",
    "MIT licensed": "mit",
    "License: MIT": "mit",
    "Released under the LGPL 2.1": "lgpl-2.1",
    "Released under the MIT": "mit",
    "It is AGPL": "agpl-3.0",
    "BSD-licensed": "bsd",
    "the Expat License": "mit",
    "0BSD": "0bsd",
    "Creative Commons Attribution 4.0": "cc-by",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    GNU_NOTICE.format("", "2"): "gpl,gpl-2.0",
    GNU_NOTICE.format("Lesser ", "2.1"): "gpl,lgpl-2.1",
    GNU_NOTICE.format("Affero ", "3"): "agpl-3.0,gpl",
    MIT_GRANT.format("in"): "mit",
    MIT_GRANT.format("with"): "ncsa",
    BSD_TERMS + "THIS SOFTWARE IS PROVIDED": "bsd-2-clause",
    BSD_TERMS + "3. Neither the name of the copyright holder": "bsd-3-clause",
    ISC_GRANT + ", provided that the above": "isc",
    ISC_GRANT + ". THE SOFTWARE IS PROVIDED": "0bsd",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "SPDX-License-Identifier: " + " OR ".join("ISC Zlib NCSA X11 MIT-0 0BSD Unlicense BSL-1.0 EPL-2.0 MPL-2.0 MIT".split()): "0bsd,bsl-1.0,epl-2.0,isc,mit,mit-0,mpl-2.0,ncsa,unlicense,x11,zlib",
    "SPDX-License-Identifier: LicenseRef-Own-1 AND ISC and so on, and Zlib": "isc",
    "This program is free software; you can redistribute it and/or modify it " + GNU_NOTICE.format("", "3") + " (at your option) any later version.": "gpl,gpl-3.0",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/": "apache-2.0",
    "available under the terms of the Eclipse Public License v. 2.0": "epl-2.0",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0": "epl-1.0",
    "The Software shall be used for Good, not Evil.": "json",
    "Open Government Licence v3.0": "ogl-uk-3.0",
    "Datenlizenz Deutschland - Namensnennung - Version 2.0": "dl-de-by-2.0",
    "released under the PolyForm Noncommercial License 1.0.0": "polyform-noncommercial-1.0.0",
    # no licences
    "a license mit dem Namen": "",
    "It was moved under ruby lamps, submitted with python": "",
}


def test_licenses_of_tags_notices_and_texts(spark, tmp_path):
    spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.labels for r in jobs.license_labels(spark, str(tmp_path)).collect()}
    assert {text: got[i] for i, text in enumerate(NOTICES)} == NOTICES


def test_every_signature_passes_the_gate_and_is_found_by_its_words():
    """The plainest text that a name's pattern takes holds the rule's keyword and passes the gate."""
    for label, keyword, pattern in license_rules.NAMES + license_rules.RARER_NAMES:
        plain = pattern.replace("[cs]", "c").replace("[^ ]+", "é").replace("\\w+", "x")
        while (shorter := re.sub(r"\(\?[:=!]([^()|]*)(?:\|[^()]*)?\)(\??)", lambda m: "" if m[2] or m[0][2] != ":" else m[1], plain)) != plain:
            plain = shorter
        plain = plain.split("|")[0].replace("?", "")
        assert f" {keyword}" in f" {plain}" and re.search(license_rules.GATE, plain), (label, plain)


def test_longer_detections_suppress_what_they_hold(spark):
    df = spark.createDataFrame([("It is licensed under the GNU Affero General Public License version 3.",)], "text string")
    row = licenses.scan_licenses(df.selectExpr("*", "1 as score")).first()
    assert [(d.first, d.last, d.label) for d in row.detections] == [(2, 11, "agpl-3.0")]
    assert [(d.first, d.label) for d in row.phrases] == [(7, "gpl")]


def test_texts_of_very_many_letters_are_encoded_alike_alone_and_together():
    texts = ["".join(chr(0x4E00 + (i * i * k) % 9000) for i in range(6000)) for k in (1, 7)] + ["plain words"]
    encoder = language.Encoder(64)
    together = encoder.encode(texts)
    assert all((encoder.encode([t])[0] == together[i]).all() for i, t in enumerate(texts))


def test_a_key_that_many_documents_share_is_one_training_example(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    once = spark.createDataFrame([(1, "a fine text"), (2, "bad bad")], "doc_id long, text string")
    often = once.union(spark.range(50).selectExpr("1L AS doc_id", "'a fine text' AS text"))
    assert (quality.train(once, labels).weights == quality.train(often, labels).weights).all()


def test_contained_detections_are_dropped(spark):
    """Texts with up to 400 made-up detections, against comparing all with all."""
    pick = random.Random(3)
    schema = f"array<{licenses.DETECTION}>"
    texts = []
    for i, n in enumerate([0, 1, 5, 30, 400] * 12):
        starts = [pick.randint(0, n) for _ in range(n)]
        texts.append((i, [(a, a + pick.randint(0, 6), pick.choice("xyz"), pick.randint(1, 4), 0.5) for a in starts]))
    kept = licenses._outermost(F.col("found"), F.array().cast(schema))
    got = {r["i"]: sorted(map(tuple, r["kept"])) for r in spark.createDataFrame(texts, f"i int, found {schema}").select("i", kept.alias("kept")).collect()}

    def within(a, b):
        return b[0] <= a[0] and b[1] >= a[1] and (b[1] - b[0] > a[1] - a[0] or b[3] < a[3])

    assert got == {i: sorted(a for a in found if not any(within(a, b) for b in found)) for i, found in texts}


def slow_profile(text, dimension):
    """The sum of a text's letter triples, one by one: each letter's vector is turned by its distance from the end."""
    line = re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} "))
    vector = lambda c: language.letter_vectors([ord(c)], dimension)[0].tolist()
    total = [0.0] * dimension
    for a, b, c in zip(line, line[1:], line[2:], strict=False):
        if b != " ":
            va, vb, vc = vector(a), vector(b), vector(c)
            for i in range(dimension):
                total[i] += va[i - 2] * vb[i - 1] * vc[i]
    return total


def test_encoded_texts_equal_sums_over_single_triples():
    texts = ["", "a", "Ab", "so, it -- goes 12 on", "Été ПРИВЕТ 中文字", "aaa aaa\n\taaa", "..."]
    got = language.Encoder(32).encode(texts)
    assert [v.tolist() for v in got] == [slow_profile(t, 32) for t in texts]


def slow_weights(examples, epochs):
    """Follow the regularised leader, one weight at a time."""
    z, n = {}, {}

    def weight(p):
        if abs(z.get(p, 0.0)) <= quality.L1:
            return 0.0
        return (math.copysign(quality.L1, z[p]) - z[p]) / ((quality.BETA + math.sqrt(n[p])) / quality.ALPHA + quality.L2)

    for _ in range(epochs):
        for places, values, label in examples:
            entries = [*zip(places, values, strict=True), (1 << quality.BITS, 1.0)]
            old = {p: weight(p) for p, _ in entries}
            error = 1 / (1 + math.exp(-sum(old[p] * v for p, v in entries))) - label
            for p, v in entries:
                g, before = error * v, n.get(p, 0.0)
                z[p] = z.get(p, 0.0) + g - (math.sqrt(before + g * g) - math.sqrt(before)) / quality.ALPHA * old[p]
                n[p] = before + g * g
    return {p: weight(p) for p in z if weight(p)}


def test_fitted_weights_equal_single_updates():
    texts = [("good clear words here", 1.0), ("buy buy now !!!", 0.0), ("", 1.0), ("clear words now", 1.0), ("buy !!! here", 0.0)] * 4
    examples = [(*map(lambda x: x.astype("float64" if x.dtype.kind == "f" else x.dtype), quality.features(t)), label) for t, label in texts]
    fitted = quality.follow_leader(examples, epochs=3)
    slow = slow_weights([(p.tolist(), v.tolist(), label) for p, v, label in examples], 3)
    assert sorted(slow) == fitted.nonzero()[0].tolist() and all(abs(fitted[p] - w) < 1e-5 for p, w in slow.items())
