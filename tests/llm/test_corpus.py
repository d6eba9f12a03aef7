"""Corpus operators against brute force, exact round trips and odd rows."""

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import main_text, quality, toxicity, vector_search, warc
from strata.llm.decontamination import contaminated
from strata.llm.licences import licence_notices
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack
from strata.llm.range_coder import decode, encode
from strata.llm.token_archive import read_tokens, write_tokens
from strata.llm.tokens import WordEncoder, tokenizer_file

WORDS = [f"w{k}" for k in range(400)]
DOCUMENTS = "doc_id long, text string, label string"


def texts(count, length, seed=0):
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(WORDS, length)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up rows: NULL, empty and blank texts, a repeated row, a very long text."""
    long = " ".join(texts(1, 60_000))
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one two", "a"), (5, "one two", "a"), (6, long, "a"), (7, long, "b")]
    return spark.createDataFrame([*rows, rows[3]], DOCUMENTS)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_near_duplicates_match_all_pairs(spark):
    draw, rows = np.random.default_rng(3), []
    for base in texts(12, 80):
        for copies in range(12):
            words = base.split()
            for at in draw.integers(0, 80, copies // 2):
                words[at] = "edited"
            rows.append((len(rows), " ".join(words)))
    shingles = [{tuple(t.split()[k : k + 3]) for k in range(78)} for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(shingles[a] & shingles[b])
            if 100 * both >= 85 * (len(shingles[a]) + len(shingles[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(odd_documents, 3).collect()}
    assert [found[k] for k in (1, 2, 3, 4, 5)] == [(0, 1), (0, 2), (0, 3), (1, 4), (1, 4)]
    assert found[6] == found[7] and found[7][1] == 6
    assert near_duplicates(no_documents).count() == 0


def test_packing_places_every_id_once(odd_documents, no_documents):
    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    rows = pack(odd_documents, tokenizer_file("byte_bpe_50k.json"), 256).orderBy("sequence_id", "offset").collect()
    expected = [x + (1).to_bytes(4, "little") for x in encoder.encode([r["text"] for r in odd_documents.collect()])]
    assert sum(r["length"] for r in rows) == sum(map(len, expected)) // 4
    whole = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        if r["doc_id"] != 4:
            whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + r["ids"]
    assert all(ids in expected for ids in whole.values()) and len(whole) == 6
    fill = {}
    for r in rows:
        assert fill.get(r["sequence_id"], 0) == r["offset"]
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n == 256 or n & (n - 1) == 0 for n in fill.values())
    assert pack(no_documents, tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_the_tokenizer(name):
    path = tokenizer_file(name)
    rows = ["", " ", " a  b", "a\n\nb c\n d ", "it's  don't\tgo", "<|endoftext|> x<|endoftext|>", "é ́x   y", *texts(20, 50)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(rows, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(path).encode(rows)] == expected


@pytest.mark.parametrize("count", [0, 1, 1024, 1025, 5000])
def test_range_coder_round_trip(count):
    for high in (2, 300, 1 << 17):
        ids = np.random.default_rng(count).integers(0, high, count)
        coded = encode(ids)
        assert (decode(*coded, count) == ids).all()
    if count:
        with pytest.raises(ValueError):
            decode(coded[0], coded[1], [s ^ 1 for s in coded[2]], count)


def test_token_archive_round_trip(spark, odd_documents, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    write_tokens(odd_documents, path, str(tmp_path / "tokens"))
    rows = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    texts_by_id = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    assert [r["doc_id"] for r in rows] == [1, 2, 3, 4, 4, 5, 6, 7]
    assert all(r["ids"] == WordEncoder(path).encode([texts_by_id[r["doc_id"]]])[0] + b"\1\0\0\0" for r in rows)
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(r["ids"]) // 4 for r in rows)])[:-1].tolist()


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 5)
    monkeypatch.setattr(vector_search, "SLICE", 60)
    x = np.random.default_rng(1).integers(-9, 9, (400, 6)).astype(float) / 9
    x[7:40] = x[7]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(1000, None), (1001, [float("nan")] * 6), (1002, [])]
    vectors = vector_search.whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.top_matches(vectors, "vec_id % 20 = 0").collect()
    y = np.floor(1024 * x).astype(int)
    expected = []
    for q in range(0, 400, 20):
        order = [k for k in np.lexsort((np.arange(400), -(y @ y[q]))) if k != q][:10]
        expected += [(q, n + 1, k, int(y[k] @ y[q])) for n, k in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


def test_archive_round_trip_and_global_order(spark, tmp_path):
    rows = [(5, "http://www.b.example/x", "same"), (2, "http://a.example/", "same"), (9, None, None), (7, "http://a.example/?q=1 2", ""), (1, "http://a.example/", "\r\n\r\nWARC/1.1 é")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    index = warc.merged_index(warc.read_archive(spark, str(tmp_path / "warc"))).collect()
    assert {r["page_id"]: (r["record_type"], r["refers_to"]) for r in index} == {
        1: ("response", None), 2: ("response", None), 5: ("revisit", 2), 7: ("response", None), 9: ("revisit", 7),
    }
    assert {r["page_id"]: r["payload_bytes"] for r in index} == {i: len((h or "").encode()) for i, _, h in rows}
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in index]
    assert keys == sorted(keys)


def test_main_text_of_a_page_and_repeated_branches(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class=box>Every page says this</div>"
        "<div class=text><h1>Title {0}</h1><p>One &amp; <b>two\n three</b><br>four {0}<p>five</div><div class='user-comments'><p>troll</div></body>"
    )
    rows = [(k, f"http://a.example/{k}", page.replace("{0}", str(k))) for k in range(6)] + [(9, None, None), (10, "x", "<p>alone")]
    found = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nOne & two three four 3\nfive" and found[9] == "" and found[10] == "alone"


def test_main_text_below_classes_that_speak_of_the_layout(spark):
    pages = [
        "<body class='no-sidebar'><article class='post comments-open'><p>text</article><div class='site-footer'>end</div>",
        "<body class='sidebar'><div class='content has-sidebar'><p>text</div><div class='user-comments'>troll</div>",
        "<html class='no-menu'><main class='with-nav'>text</main><div class='cookie-banner'>yes</div>",
    ]
    rows = [(k, None, page) for k, page in enumerate(pages)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in found] == ["text"] * 3


def test_main_text_below_texts_that_recur(spark):
    rows = [(k, "http://a.example/", f"<body>Skip to content<div class=page>Posted by admin<p>Text {k}</p></div></body>") for k in range(6)]
    rows += [(10 + k, "http://b.example/", f"<body><p>Menu</p><div>Article {max(0, k - 15)}</div></body>") for k in range(20)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {k: f"Text {k}" for k in range(6)} | {10 + k: f"Article {max(0, k - 15)}" for k in range(20)}
    assert {r["page_id"]: r["text"] for r in found} == expected


def test_main_text_without_parts_inside_articles(spark):
    """The pages are made up; every third article of the second site is a near copy."""
    parts = [
        "comment-list", "comments-area", "comments-section", "related-posts", "share-buttons", "ad-container", "ad-slot", "sidebar-right",
        "newsletter-signup", "widget-area", "nav-links",
    ]
    rows = [(k, None, f"<article><p>text</p><div class='{part}'><p>other</div></article>") for k, part in enumerate(parts)]
    rows += [(20, None, "<article><p>text<article class='comment-body'>troll</article></article>")]
    rows += [(21, None, "<article><p>I love it</p><3 you all, and this too"), (22, None, "<p>a < b<p>cut <a href='x")]
    own, copied = texts(40, 60, seed=12), texts(1, 60, seed=13)[0].split()
    rows += [(100 + k, "http://a.example/", f"<article><h1>{own[k].split()[0]} {k}</h1><p>{own[k]}</p><p class=more>Read on in our app</p></article>") for k in range(40)]
    near = [" ".join([*copied[:k], "edited", *copied[k + 1 :]]) for k in range(40)]
    rows += [(200 + k, "http://b.example/", f"<article><h1>One title</h1><p>{near[k]}</p></article>") for k in range(40)]
    deep = "".join(f"<div class=level{chr(97 + k % 26)}>" for k in range(60))
    rows += [(300 + k, "http://c.example/", f"{deep}<div><p>text {k}</div><section>Always here</section>") for k in range(6)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = dict.fromkeys([*range(len(parts)), 20], "text") | {21: "I love it\n<3 you all, and this too", 22: "a < b\ncut"}
    expected |= {100 + k: f"{own[k].split()[0]} {k}\n{own[k]}" for k in range(40)} | {200 + k: f"One title\n{near[k]}" for k in range(40)}
    expected |= {300 + k: f"text {k}" for k in range(6)}
    assert {r["page_id"]: r["text"] for r in found} == expected


def test_benchmark_passages_are_found(spark, no_documents):
    items = texts(30, 30, seed=5)
    clean = texts(60, 300, seed=6)
    changed = items[4].split()
    changed[3], changed[11] = "other", "words"
    held = [(100, clean[0] + " " + items[2].upper() + ". " + clean[1]), (101, " ".join(changed)), (102, None), (103, "")]
    documents = spark.createDataFrame([*enumerate(clean), *held], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(documents, benchmark).collect()} == {(100, 2), (101, 4)}
    assert contaminated(no_documents, benchmark).count() == 0


def test_long_benchmark_items_are_found(spark):
    items = [" ".join(f"v{w}" for w in np.random.default_rng(k).integers(0, 5000, n)) for k, n in enumerate([100, 160, 200, 400, 1500] * 4)]
    around = texts(40, 77, seed=8)
    edited = " ".join("edited" if k % 9 == 0 else w for k, w in enumerate(items[4].split()))
    rows = [*((k, f"{around[k]} {item} {around[k + 20]}") for k, item in enumerate(items)), (50, edited), (51, items[3][: len(items[3]) // 2])]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [*((k, k) for k in range(20)), (50, 4)]


def test_licence_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(1, f"{texts(1, 50)[0]}\n{notice}\nmore"), (2, texts(1, 80, 2)[0]), (3, None), (4, "Released under the MIT License."), (5, "the version of this work")]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(1, 1, "Apache"), (4, 0, "MIT")}


def test_licence_notices_wrapped_over_lines(spark):
    header = (
        "{0} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {1}General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    )
    mit = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated documentation"
    plain = texts(4, 9, seed=4)
    rows = [
        (1, header.format("This program", "")), (2, "\n".join([*plain, "", header.format("This library", "Lesser ")])), (3, mit),
        (4, " * Licensed under the Apache\n * License, Version 2.0\n * Released under the MIT License"), (5, "\n".join(plain)),
    ]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, 0, "GPL"), (2, 5, "LGPL"), (3, 0, "MIT"), (4, 0, "Apache"), (4, 2, "MIT")]
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == expected


#: Licences that the classifier never learnt.
UNSEEN = [
    "Zlib License", "ISC license", "Eclipse Public License", "Artistic License", "Ruby License", "Boost Software License",
    "SIL Open Font License", "Academic Free License", "European Union Public Licence", "Python Software Foundation License",
    "PostgreSQL License", "Microsoft Public License", "Vim License", "PHP License", "Open Software License", "Sleepycat License",
    "LaTeX Project Public License", "Common Development and Distribution License", "Business Source License", "Unicode License",
    "Server Side Public License", "GNU Free Documentation License", "GNU Library General Public License",
]


def test_licences_get_their_own_family_or_none(spark):
    plain = texts(300, 30, seed=9)
    named = {
        "GPL": ["GNU General Public License, version 2", "Licensed under the GPL"], "MIT": ["MIT License", "Licensed under the MIT license"],
        "BSD": ["BSD 3-Clause License", "BSD 2-Clause License"], "Apache": ["Apache License Version 2.0, January 2004", "Licensed under the Apache License 2.0"],
        "CC-BY": ["Licensed under CC BY 3.0"], "CC-BY-SA": ["Licensed under CC BY-SA 4.0"], "CC-BY-NC": ["Licensed under CC BY-NC 4.0"],
        "unknown": [
            "Licensed under CC BY-ND 4.0", "Licensed under CC BY-NC-SA 4.0", "This work is licensed under the GNU Affero General Public License, version 3",
            "Licensed under the Zlib License; parts are under the ISC license", *(f"Licensed under the {name}" for name in UNSEEN),
            *(f"Released under the {name}" for name in UNSEEN),
        ],
    }
    notices = [(family, notice) for family, group in named.items() for notice in group]
    rows = [(k, notice) for k, (_, notice) in enumerate(notices)] + [(1000 + k, text) for k, text in enumerate(plain)]
    found = {r["doc_id"]: r["family"] for r in licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wrong = [(notice, found.get(k)) for k, (family, notice) in enumerate(notices) if found.get(k) != family]
    assert not wrong and max(found) < 1000


@pytest.mark.parametrize(("score", "flag", "folds", "fold"), [(toxicity.score_toxicity, "toxic", 4, 2), (quality.score_quality, "quality", 5, 0)])
def test_filters_on_held_out_documents(spark, odd_documents, no_documents, score, flag, folds, fold):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    rows = score(documents, labels).join(labels, "doc_id").where("held_out").select("doc_id", "predicted", flag).collect()
    assert all(crc32(str(r["doc_id"]).encode()) % folds == fold for r in rows)
    assert np.mean([r["predicted"] == r[flag] for r in rows]) > 0.9
    assert score(odd_documents, labels).where(F.col("score").between(0, 1)).count() == odd_documents.count()
    assert score(no_documents, labels.limit(0)).count() == 0


def test_documents_predicted_toxic_are_dropped(odd_documents, monkeypatch):
    monkeypatch.setattr(toxicity, "toxicity_scorer", lambda *_: lambda batch: np.full(batch.num_rows, 0.4))
    assert toxicity.score_toxicity(odd_documents, None).where("predicted = 0").count() == 0
    assert toxicity.without_toxic(odd_documents, None).count() == 0


def test_texts_that_share_a_word_are_all_counted():
    """The texts and the telling word are made up."""
    names = ["".join(chr(97 + int(d)) for d in str(10_000 + k)) for k in range(400)]
    shared = min(names, key=lambda w: crc32(w.encode()))
    rows = [f"{shared} {name} {'zorgwump' if k % 4 == 0 else ''}" for k, name in enumerate(names)]
    model = toxicity.fit(pa.table({"text": rows, "label": [int(k % 4 == 0) for k in range(400)]}))[0]
    assert model.savings("zorgwump") > 0 == model.savings(shared)


def test_empty_batches_have_no_rates():
    assert toxicity.fit(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}))[2].tolist() == [0]
