"""Encoding, personal data, quality and languages against plain versions, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from vitrine.llm import byte_pairs, jobs, languages, personal_data, quality
from vitrine.sources.tables import read_table

ODD = [None, "", " ", "\n\n  a", "I'll say: 'tis 3,000.50€!!", "naïve 你好 🙂‍🙂 \x1c\x85 x", "a" * 3000, " " * 500 + "b", "word " * 60_000]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_pairs.read_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/{jobs.VOCABULARY}")


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, vocabulary, sf0001):
    texts = ODD + [r.text for r in read_table(spark, sf0001, "documents").select("text").collect()]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, decoded string")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary, bytes_col="again").collect()
    with open(f"{os.environ['TOKENIZER_DIR']}/README.md") as file:
        pattern = re.search(r'PATTERN = r"""(.*?)"""', file.read())[1]
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    assert len(found) == len(texts)
    for r in found:
        assert r.token_ids == plain.encode_ordinary(r.text or "") and bytes(r.again) == (r.text or "").encode() and r.decoded == "kept"


def test_perfect_hash_has_one_place_for_each_key():
    for n in (1, 2, 50, 4000):
        keys = [str(k).encode() for k in range(n)]
        assert sorted(byte_pairs.PerfectHash(keys).places(keys).tolist()) == list(range(n))


def test_many_texts_in_one_task_keep_their_ids(spark, vocabulary):
    docs = spark.range(0, 1200, 1, 1).selectExpr("id", "if(id % 7 = 0, null, concat('text ', id, repeat(' é', int(id % 5)))) AS text")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(found) == 1200 and all(bytes(r.decoded).decode() == (r.text or "") for r in found)


def test_decoding_refuses_unknown_ids(spark, vocabulary):
    with pytest.raises(Exception):
        byte_pairs.decode_ids(spark.createDataFrame([([10**6],)], "token_ids array<int>"), vocabulary).collect()


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, found):
        digits = [int(c) for c in re.sub("[^0-9]", "", found)]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_anchored_parsers_find_what_the_patterns_match():
    rng, anchors = random.Random(1), personal_data.anchors()
    bits = ["@", "@", ".", ".", "+", "1", "2", "30", "255", "0", " ", "-", "(", ")", "a", "b.c", "%", "é",
            "4111 1111 1111 1111", "x@y.z", "10.0.0.1", "+1 (555) 010-9999"]  # made up
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(16)))
        assert [s for s in personal_data.spans_of(text, anchors) if s[0] in PATTERNS] == plain_spans(text), text


def test_personal_data_adds_logins_and_accounts(spark):
    # made-up addresses and the published example of an IBAN
    texts = [None, "", "ftp://ann:secret1@host.example:21/x", "IBAN: DE89 3704 0044 0532 0130 00.", "IBAN DE88370400440532013000", "9" * 200_000]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, personal_data string")
    found = {r.doc_id: [tuple(s) for s in r.personal_data] for r in personal_data.find_personal_data(docs).collect()}
    assert found[0] == found[1] == found[4] == found[5] == []
    assert ("login", 0, 33) in found[2] and found[3] == [("account", 6, 33)]


def test_quality_of_held_out_documents(spark, sf001):
    scored = jobs.text_quality(spark, sf001)
    rows = scored.join(read_table(spark, sf001, "labels"), "doc_id").filter("held_out").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9
    assert scored.count() == read_table(spark, sf001, "documents").count()


def test_quality_without_labels_and_of_odd_texts(spark):
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(ODD)] + [(None, "x", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
    labels = spark.createDataFrame([(3, 1), (4, 1), (5, None), (6, 0), (7, 0), (None, 1)], "doc_id long, quality int")
    scores = [r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()]
    assert len(scores) == len(ODD) + 1 and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(docs.limit(0), model).collect() == []


def test_language_of_pages_follows_all_evidence(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = languages.fit_languages(docs)
    text = {r.lang: r.text for r in docs.groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text")).collect()}

    def page(k, url, declared, body):
        return k, url, f'<html lang="{declared}"><body><script>var x = 1;</script>{body}</body></html>', "clash"

    pages = [page(k, "https://a.example.de/x", "de-AT", text["de"]) for k in range(20)]
    pages += [page(100, "https://a.example.de/y", "en", text["de"]), page(101, "https://a.example.de/z", "", ""),
              (102, None, None, "clash"), (103, "nonsense", "", "clash"), page(104, "http://b.example.org/", "fr", text["fr"])]
    pages += pages[:1]
    found = languages.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string, lang string"), model).collect()
    assert len(found) == len(pages)
    lang = {r.page_id: r.lang for r in found}
    assert lang[0] == lang[100] == lang[101] == "de" and lang[104] == "fr"
    assert all(0 < r.probability <= 1 for r in found)
    empty = languages.fit_languages(docs.limit(0))
    assert {r.lang for r in languages.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string, lang string"), empty).collect()} == {None}


def test_visible_text_leaves_out_code_and_comments():
    assert languages.visible_text("<p>a&amp;b<!-- <p>no --><style>p{}</style><SCRIPT>var t='</p>'</SCRIPT> c").split() == ["a&b", "c"]


def test_visible_text_of_pages_that_leave_much_open():
    # each would take minutes if every opening were searched to the end of the page
    for mark in ("<script>", "<!--", "<style>", "<"):
        assert languages.visible_text("a" + mark * 300_000).startswith("a")
    assert languages.visible_text("a<script>b</script>c<script>d<!-- e > f").split() == ["a", "c", "d", "f"]
