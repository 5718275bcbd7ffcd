"""Operators' own interfaces, beyond what the queries use."""

import datetime as dt
import pickle
import random
import string
import time
from pathlib import Path

import numpy as np
import pytest

from riskloom.llm import licences
from riskloom.llm.components import components
from riskloom.llm.darts import cells, signatures
from riskloom.llm.decontamination import WindowIndex
from riskloom.llm.labelled import fitted, training_sample
from riskloom.llm.neardup import join_classes, near_duplicates
from riskloom.llm.quality import FactorisationMachine
from riskloom.llm.scratch import Scratch
from riskloom.llm.secrets import masked, with_secrets
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.topk import top_k
from riskloom.llm.warc import read_records, rebuild, write_archive
from riskloom.llm.words import mix


def test_signatures_agree_as_often_as_weighted_sets():
    elements = mix(np.arange(60, dtype=np.uint64))
    first, second = np.full(60, 3), np.where(np.arange(60) < 40, 3, 1)
    units = [cells(elements, w) for w in (first, second)]
    owners = np.repeat([0, 1], [len(u) for u in units])
    rows = signatures(np.concatenate(units), owners, 3, 4000)
    assert abs((rows[0] == rows[1]).mean() - second.sum() / first.sum()) < 0.03
    assert not rows[2].any()


def test_factorisation_machine_equals_sum_over_pairs():
    rng = np.random.default_rng(3)
    weights, vectors, x = rng.normal(size=5), rng.normal(size=(5, 3)), rng.normal(size=5)
    pairs = sum(vectors[i] @ vectors[j] * x[i] * x[j] for i in range(5) for j in range(i))
    margin, _ = FactorisationMachine(0.5, weights, vectors).margins(np.zeros(5, int), np.arange(5), x, 1)
    assert np.isclose(margin[0], 0.5 + weights @ x + pairs)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51)], "a bigint, b bigint")
    labels = dict(components(links, Scratch(spark, "test")).collect())
    assert labels == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50}


def test_separately_edited_copies_join_their_original(spark):
    rng = random.Random(11)
    original = [f"word{rng.randrange(10**6)}" for _ in range(300)]
    docs = []
    for i in range(200):
        words = list(original)
        for at in range(25, 300, 50) if i != 120 else ():
            words[at + rng.randrange(-20, 20)] = f"edit{i}"
        docs.append((i, " ".join(words)))
    classes = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert len(classes) == 200
    assert {r["class_id"] for r in classes} == {0}


def test_a_pair_that_no_neighbours_covered_is_compared(spark):
    members = spark.createDataFrame([(7, 0, 1), (7, 0, 2), (7, 0, 3)], "band bigint, place bigint, id bigint")
    sets = spark.createDataFrame([(1, list(range(10))), (2, list(range(20, 30))), (3, list(range(20, 31)))],
                                 "id bigint, shingles array<int>")
    tried = spark.createDataFrame([(1, 2), (1, 3)], "a bigint, b bigint")
    labels = join_classes(members, sets, tried, tried.limit(0), 0.8, Scratch(spark, "test"))
    assert dict(labels.collect()) == {2: 2, 3: 2}


def similar_pairs(texts, least):
    """All pairs of texts whose sets of five words have this Jaccard similarity."""
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    return [(i, j) for i in range(len(sets)) for j in range(i)
            if len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j])]


@pytest.mark.parametrize("every_pair", [False, True])
def test_similar_pairs_share_a_class(spark, every_pair):
    """Separately edited copies of many originals, which all share a long passage."""
    rng = random.Random(4)
    passage, texts = [f"common{i}" for i in range(150)], []
    for original in range(60):
        words = passage + [f"own{original}x{i}" for i in range(80)]
        for _ in range(rng.choice((1, 2, 12))):
            copy = list(words)
            for at in rng.sample(range(len(copy)), rng.choice((0, 1, 3, 5))):
                copy[at] = f"edit{rng.randrange(10**9)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    classes = {r["id"]: r["class_id"] for r in near_duplicates(docs, every_pair=every_pair).collect()}
    pairs = similar_pairs(texts, 0.8)
    assert len(pairs) > 300
    assert sum(classes[i] == classes[j] for i, j in pairs) >= (0.99 if every_pair else 0.95) * len(pairs)
    assert len(set(classes.values())) >= 60


@pytest.mark.parametrize("size, keys, others", [(20, 100, 400), (32, 10, 990), (40, 4, 1996)])
def test_random_keys_stand_out_among_ordinary_tokens(spark, size, keys, others):
    # Keys and identifiers are made up for this test.
    rng = random.Random(size)
    parts = "user account report monthly table index value parser config default python module".split()
    docs = [("key", "".join(rng.choices(string.ascii_letters + string.digits, k=size))) for _ in range(keys)]
    for i in range(others):
        name, join = rng.choice(parts), rng.choice("_/-")
        while len(name) < size:
            name += join + rng.choice(parts) if i % 3 else rng.choice(parts).title()
        docs.append(("other", name))
    docs += [("other", string.ascii_letters + string.digits), ("other", "-" * 80)]
    found = with_secrets(spark.createDataFrame(docs, "kind string, text string")).where("size(secrets) > 0")
    counts = {r["kind"]: r["count"] for r in found.groupBy("kind").count().collect()}
    assert counts["key"] >= 0.9 * keys
    assert counts.get("other", 0) <= 0.1 * counts["key"]


def test_very_long_tokens_and_very_many_secrets(spark):
    """Made-up secrets; the time of a scan follows the length of the text."""
    rng = random.Random(6)
    image = "".join(rng.choices(string.ascii_letters + string.digits, k=1_000_000))
    many = " é ".join(f"token=abc{i:06}, {'0123456789abcdef' * 2}" for i in range(50_000))
    docs = spark.createDataFrame([(1, image), (2, many), (3, "secret=token=abcdefg0123456789abcdef0123456789 x")],
                                 "doc_id int, text string")
    found = with_secrets(docs)
    started = time.monotonic()
    rows = {r["doc_id"]: r for r in found.withColumn("text", masked("text", "secrets")).collect()}
    assert time.monotonic() - started < 60
    assert [(x["start"], x["end"]) for x in rows[1]["secrets"]] == [(0, 1_000_000)] and rows[1]["text"] == "[SECRET]"
    assert len(rows[2]["secrets"]) == 100_000
    assert rows[2]["text"] == " é ".join(["[SECRET], [SECRET]"] * 50_000)
    assert rows[3]["text"] == "[SECRET] x"


def test_licence_notices_and_full_texts(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    full = [(path.stem, path.read_text()) for path in sorted(folder.glob("*.txt"))]
    notices = [
        ("GPL-3.0", "Frob is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation, either version 3 of "
                    "the License, or (at your option) any later version."),
        ("GPL-2.0", "This file is free software; you can redistribute it and/or modify\n * it under the terms of "
                    "the GNU General Public License as published by\n * the Free Software Foundation; either "
                    "version 2 of the License, or\n * (at your option) any later version."),
        ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of "
                     "the GNU Affero General Public License as published by the Free Software Foundation, either "
                     "version 3 of the License, or (at your option) any later version."),
        ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                         "permitted provided that the following conditions are met:\n * Redistributions of source "
                         "code must retain the above copyright notice, this list of conditions and the following "
                         "disclaimer.\n * Redistributions in binary form must reproduce the above copyright notice, "
                         "this list of conditions and the following disclaimer in the documentation and/or other "
                         "materials provided with the distribution.\n * Neither the name of Frob Inc. nor the names "
                         "of its contributors may be used to endorse or promote products derived from this software "
                         "without specific prior written permission.\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT "
                         "HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES")]
    docs = spark.createDataFrame(full + notices, "licence string, text string")
    for row in licences.with_licences(docs).collect():
        assert {found["licence"] for found in row["licences"]} == {row["licence"]}


def test_members_of_a_family_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
           "option) any later version.").format
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License.".format
    parts = {"-NC": "-NonCommercial", "-SA": "-ShareAlike", "-ND": "-NoDerivatives"}
    texts = [("GPL-1.0", gnu("file", "", "1")), ("GPL-2.0", gnu("library", "", "2")), ("GPL-3.0", gnu("tool", "", "3")),
             ("LGPL-2.0", gnu("library", "Library ", "2")), ("LGPL-2.1", gnu("library", "Lesser ", "2.1")),
             (None, gnu("program", "Affero ", "1")), (None, cc("-NonCommercial").replace("4.0", "3.0")),
             ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See file LICENSE_1_0.txt)"),
             ("Unlicense", "This is free and unencumbered software released into the public domain.")]
    for short in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND"):
        long = "".join(parts[f"-{p}"] for p in short.split("-")[1:])
        texts += [(f"CC-BY{short}-4.0", cc(long)), (f"CC-BY{short}-4.0", f"Some text. Licensed under CC BY{short} 4.0. More.")]
    found = licences.with_licences(spark.createDataFrame(texts, "licence string, text string")).collect()
    assert [[x["licence"] for x in r["licences"]] for r in found] == [[name] if name else [] for name, _ in texts]


def test_benchmark_index_is_less_than_ten_times_its_text():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**4)}" for _ in range(rng.choice((5, 400)))).encode() for _ in range(3000)]
    index = WindowIndex([str(i) for i in range(len(texts))], texts)
    assert len(pickle.dumps(index)) < 10 * sum(map(len, texts))


def test_token_cache_encodes_only_what_is_missing(spark, tmp_path):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "one two"), (2, "one two"), (3, None)], "doc_id int, text string")
    cache = str(tmp_path / "cache")
    first = sorted(count_tokens(docs, path, cache).collect())
    assert spark.read.parquet(cache).count() == 2
    more = docs.union(spark.createDataFrame([(4, "three")], docs.schema))
    assert sorted(count_tokens(more, path, cache).collect())[:3] == first
    assert spark.read.parquet(cache).count() == 3


def test_an_address_cannot_pass_for_a_record_type(spark, tmp_path):
    """Made-up addresses that hold header fields; one stored payload is damaged afterwards."""
    body, path = "<p>text</p>" * 20, str(tmp_path / "archive")
    pages = [(1, "https://site.example/\r\nWARC-Type: revisit", body), (2, "https://site.example/WARC-Type: revisit", body),
             (3, None, "short"), (3, None, "short")]
    write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path,
                  archived_at=dt.datetime(2024, 5, 6, 7, 8, 9))
    records = {r["id"]: bytes(r["record"]) for r in rebuild(spark, path).collect()}
    assert records[1].endswith(f"\r\n\r\n{body}\r\n\r\n".encode())
    assert records[2].endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n") and b"\r\nWARC-Profile: http" in records[2]
    assert all(b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in record for record in records.values())
    damaged = spark.read.parquet(f"{path}/payloads").selectExpr(
        "digest", "IF(length(payload) > 9, X'00', payload) AS payload").collect()
    spark.createDataFrame(damaged, "digest string, payload binary").write.mode("overwrite").parquet(f"{path}/payloads")
    assert {r["id"]: r["record"] is None for r in rebuild(spark, path).collect()} == {1: True, 2: False, 3: False}


def test_facts_are_read_from_the_rebuilt_records(spark, tmp_path):
    """One made-up header announces more bytes than follow it, so its payload isn't whole."""
    path, body = str(tmp_path / "archive"), "<p>text</p>" * 20
    pages = [(1, None, body), (2, None, body), (3, None, "short")]
    write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    cut = spark.read.parquet(f"{path}/records").selectExpr(
        "id", "digest", "binary(replace(string(header), 'Length: 220', 'Length: 221')) AS header").collect()
    assert {r["id"]: r["payload_bytes"] for r in read_records(spark, path).collect()} == {1: 220, 2: 220, 3: 5}
    spark.createDataFrame(cut, "id bigint, digest string, header binary").write.mode("overwrite").parquet(
        f"{path}/records")
    assert {r["id"]: r["payload_bytes"] for r in read_records(spark, path).collect()} == {1: None, 2: None, 3: 5}


def test_a_query_given_twice_gets_all_its_results_twice(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(10)], "vec_id bigint, vector array<bigint>")
    query = vectors.where("vec_id = 4")
    rows = top_k(vectors, query.union(query), k=3).collect()
    assert sorted(map(tuple, rows)) == sorted(2 * [(4, 1, 9, 37), (4, 2, 8, 33), (4, 3, 7, 29)])


def test_a_training_sample_is_bounded_in_rows_and_bytes(spark):
    """Long and repeated documents draw fewer rows; both labels stay."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', 200) AS text")
    labels = spark.range(3000).selectExpr("id AS doc_id", "int(id % 2) AS good")
    for table, rows, limit in ((docs, 100, 1 << 30), (docs, 3000, 50_000), (docs.union(docs), 3000, 50_000)):
        got = {r["label"]: r["count"] for r in training_sample(
            table, labels, "good", per_class=rows, class_bytes=limit).groupBy("label").count().collect()}
        assert set(got) == {0, 1} and all(n == 50 if limit == 50_000 else 50 < n < 160 for n in got.values())
    assert fitted(training_sample(docs.limit(0), labels, "good"), lambda texts, target: len(texts)) == 0
