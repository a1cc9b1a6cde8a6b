"""Operators on small rows built here, against brute force, exact round trips
or planted cases.  All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import (decontamination, fingerprints, jobs, language, licenses, near_duplicates,
                            page_text, passages, quality, sentencepiece, surrogates)
from ledgerline.llm.components import connected_components
from ledgerline.llm.neighbours import with_next_text


def _prose(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty texts, repeated rows and an extra column with a name the
    operators use themselves."""
    long = _prose(1, 300)
    return spark.createDataFrame(
        [(1, long, "a", "x", 9), (2, None, "a", "x", 9), (3, "", None, None, 9), (4, long, "b", "y", 9),
         (4, long, "b", "y", 9), (5, "!!!", "b", None, 9), (None, "one two", "a", "x", 9)],
        "doc_id long, text string, lang string, source string, component int")


def test_encoding_agrees_with_the_library(spark):
    import sentencepiece as library
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = library.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = ["", None, " ", "  two   spaces ", "naïve café\n\tтекст 日本 😀", "▁mark", "x" * 5000] + [
        "".join(rng.choice(" ▁\nabcdethinger.,01é日😀<>") for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in sentencepiece.encode_decode(docs, path).collect():
        ids = processor.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == ids
        assert row["decoded"] == processor.decode(ids)


def test_language_is_learned_and_texts_without_letters_are_undetermined(spark):
    known = {"aa": "kala mina talo suri", "bb": "stroph grinz blunt werk"}
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choices(known[lang].split(), k=30)), lang)
                                  for i, lang in enumerate(["aa", "bb"] * 20)], "doc_id int, text string, lang string")
    model = language.learn_languages(docs)
    asked = spark.createDataFrame([(1, "Mina kala!"), (2, "werk blunt"), (3, None), (4, "12 ..."), (5, ""),
                                   (6, "\u0301 \u0302\u0308")], "doc_id int, text string")
    found = {r["doc_id"]: r for r in language.identify_language(asked, model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["aa", "bb", "und", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_word_probability_sums_all_segmentations():
    import numpy as np
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.3, "▁a": 0.15, "ab": 0.25}
    hashes = np.array(sorted(language._hash(p) for p in pieces), np.uint64)
    probs = np.zeros((len(pieces) + 2, 1))
    for piece, p in pieces.items():
        probs[np.searchsorted(hashes, np.uint64(language._hash(piece)))] = p
    model = language.PieceModel(["x"], hashes, 2, probs)
    # ▁|a|b, ▁a|b and ▁|ab
    expected = 0.1 * 0.2 * 0.3 + 0.15 * 0.3 + 0.1 * 0.25
    assert language.word_scores(["ab"], model)[0, 0] == pytest.approx(np.log(expected))


def test_next_text_follows_by_id_and_wraps(spark):
    rows = [(i * 7 % 101, f"t{i * 7 % 101}") for i in range(101)]
    got = {r["doc_id"]: r["next_text"] for r in
           with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: f"t{(i + 1) % 101}" for i in range(101)}
    assert with_next_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_radius_search_finds_all(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    near = [b ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for b in base]
    prints = spark.createDataFrame([(f,) for f in base + near + base[:5]], "fingerprint long")
    got = {(r["fingerprint"], r["found"]): r["n_rows"]
           for r in fingerprints.search_radius(prints, prints).collect()}
    rows = Counter(base + near + base[:5])
    assert got == {(a, b): rows[b] for a in rows for b in rows if bin((a ^ b) & (2**64 - 1)).count("1") <= 3}


def test_equal_texts_have_equal_fingerprints(spark, odd_docs):
    got = fingerprints.fingerprint_texts(odd_docs, ["doc_id"]).collect()
    found = {r["doc_id"]: r["fingerprint"] for r in got}
    assert len(got) == 6 and found[1] == found[4] and found[2] == found[3]


def test_near_duplicates_agree_with_brute_force(spark):
    rng = random.Random(7)
    texts = {}
    for group in range(12):
        words = _prose(group, 60).split()
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(60)] = f"n{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(copy)
    texts |= {100: None, 101: "", 102: "Hi", 103: "hi", 104: "a b c"}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == component
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}


def test_heavily_edited_copies_do_not_meet_but_similar_sets_do(spark):
    rng = random.Random(11)
    base = _prose(40, 200, 5000).split()
    texts = {}
    for i in range(120):
        copy = base[:200 - rng.randrange(25)] if i % 2 else list(base)
        for _ in range(rng.randrange(4) if i < 20 else 13):
            copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    sets = {i: {tuple(t.split()[j:j + 4]) for j in range(len(t.split()) - 3)} for i, t in texts.items()}
    alike = {(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    nodes = docs.selectExpr("doc_id node", "doc_id component")
    got = {tuple(sorted(r)) for r in near_duplicates._rare_meetings(nodes, docs, 80).collect()}
    assert alike and alike <= got
    assert len([p for p in got if p[0] >= 20]) < 100 * 99 / 2 / 4


def test_corpus_stage_compares_five_words(spark):
    """With two edits in 90 words, 79 of 95 shingles of four words are common (83 %),
    but 76 of 96 of five words (79 %)."""
    words = [f"w{i}" for i in range(90)]
    edited = [f"n{i}" if i in (10, 50) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id int, text string")
    assert {r["component_id"] for r in near_duplicates.group_near_duplicates(docs).collect()} == {1}
    assert jobs.keep_one_of_each_group(spark, docs, "").count() == 2


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20], "a int, b int")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_passages_with_edits_are_found(spark):
    shared = _prose(20, 90, 5000).split()
    edited = list(shared)
    edited[30] = edited[61] = "changed"
    rows = [(1, _prose(21, 80, 5000) + " " + " ".join(shared)), (2, " ".join(edited) + " " + _prose(22, 70, 5000)),
            (3, _prose(23, 200, 5000)), (4, None), (5, "")]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [(r["doc_id"], r["source_id"], r["start_word"], r["n_words"], r["source_start"]) for r in got] == [
        (2, 1, 0, 90, 80)]


def test_no_repeated_run_is_missed(spark):
    """Against all common runs of 50 words, found by brute force.  Passages are put
    together from lines that also stand alone in earlier documents."""
    rng = random.Random(8)
    lines = [_prose(100 + i, rng.choice([14, 30, 45]), 9000) for i in range(24)]
    passages_of = [" ".join(rng.sample(lines, rng.choice([2, 4, 6]))) for _ in range(12)]
    texts = [f"{_prose(200 + i, 40, 9000)} {line} {_prose(300 + i, 30, 9000)}" for i, line in enumerate(lines)]
    texts += [" ".join(t for k in range(rng.choice([1, 2])) for t in (_prose(400 + 9 * i + k, 60, 9000), rng.choice(passages_of)))
              for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    covered = {i: set() for i in range(len(texts))}
    for r in passages.repeated_passages(docs).collect():
        assert r["source_id"] < r["doc_id"]
        covered[r["doc_id"]].update(range(r["start_word"], r["start_word"] + r["n_words"]))
    seen, runs = {}, 0
    for doc, text in enumerate(texts):
        words = text.split()
        windows = {i: " ".join(words[i:i + 50]) for i in range(len(words) - 49)}
        for i, w in windows.items():
            if seen.setdefault(w, doc) != doc:
                runs += 1
                assert covered[doc].issuperset(range(i, i + 50)), (doc, i)
    assert runs > 1000


def test_benchmark_hits(spark):
    item = " ".join(f"q{i}" for i in range(12))
    bench = spark.createDataFrame([(7, item), (8, "Tiny Item"), (9, None)], "item_id int, text string")
    docs = spark.createDataFrame([(1, f"start {item.upper()} end"), (2, "a tiny, item."), (3, None),
                                  (4, " ".join(item.split()[:9]))], "doc_id int, text string")
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.benchmark_hits(docs, bench).collect()}
    assert got == {1: (12, ["7"]), 2: (2, ["8"])}
    # Several broadcast tables give the same hits as one.
    blocks = decontamination.benchmark_hits(docs, bench, broadcast_windows=1)
    assert {r["doc_id"]: (r["n_hit"], r["items"]) for r in blocks.collect()} == got
    assert [r["doc_id"] for r in decontamination.remove_contaminated(docs, bench).orderBy("doc_id").collect()] == [3, 4]


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
           "associated documentation files (the \"Software\"), to deal.\n\nThe above copyright notice and this "
           "permission notice shall be included in all\ncopies or substantial portions of the Software.")
    docs = spark.createDataFrame(
        [(1, mit), (2, "Text\nLicensed under the Apache License, Version 2.0.\nmore"), (3, None), (4, "no terms"),
         (5, "This work is licensed under the GNU General Public License, version 3. SPDX-License-Identifier: MIT")],
        "doc_id int, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: ["GPL-3.0", "MIT"]}


def test_every_known_sentence_and_notice_has_a_cue(spark):
    verbs = ["licensed", "licenced", "released", "distributed", "published", "available",
             "redistribute it and or modify it"]
    known = [(p,) for _, p in licenses.SENTENCES] + [(f"{v} under the",) for v in verbs]
    known += [(t.replace(" ", "\n"),) for (t,) in known]
    assert spark.createDataFrame(known, "text string").where(f"not text rlike r'{licenses.CUE}'").collect() == []
    docs = spark.createDataFrame([(1, "Distributed under the GPL v3."), (2, "Released\nunder Apache 2.0."),
                                  (3, "Available under CC BY 4.0.")], "doc_id int, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: ["GPL-3.0"], 2: ["Apache-2.0"], 3: ["CC-BY-4.0"]}


def test_surrogates_are_consistent_and_keep_their_form(spark):
    # Made-up people, numbers and secrets.
    text = "Mrs. Anna Keller, anna.k@mail.example.com, 10.1.2.3; password=abc123xyz +1 (555) 555-0100"
    docs = spark.createDataFrame([(1, text, 5), (2, "10.1.2.3", 5), (3, None, 5), (4, "", 5)],
                                 "doc_id int, text string, n_entities int")
    got = {r["doc_id"]: r for r in surrogates.replace_entities(docs, "key").collect()}
    assert [got[i]["n_entities"] for i in (1, 2, 3, 4)] == [5, 1, 0, 0]
    assert not re.search(r"Keller|anna\.k@|10\.1\.2\.3|abc123xyz|555-0100", got[1]["text"])
    assert re.match(r"Mrs\. [A-Z][a-z]+na [A-Z][a-z]+, [a-z]{4}\.[a-z]@", got[1]["text"])
    assert got[2]["text"] in got[1]["text"] and got[3]["text"] is None


def test_later_mentions_and_international_numbers_are_replaced(spark):
    # Made-up people and numbers.
    numbers = ["+33 1 23 45 67 89", "+44 20 7946 0958", "+49 30 1234567", "+493012345678", "+1 (555) 555-0100"]
    docs = spark.createDataFrame(
        [(1, "Dr. Anna Weber came. Weber said Anna's Weberei is shut."), (2, "Weber without a title")]
        + [(i, f"Call {n} now") for i, n in enumerate(numbers, 3)], "doc_id int, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_entities(docs, "key").collect()}
    first, last = re.match(r"Dr\. (\w+) (\w+) came", got[1]["text"]).groups()
    assert got[1]["text"] == f"Dr. {first} {last} came. {last} said {first}'s Weberei is shut."
    assert {first, last}.isdisjoint({"Anna", "Weber"}) and got[1]["n_entities"] == 3
    assert got[2]["text"] == "Weber without a title"
    for i, number in enumerate(numbers, 3):
        new = got[i]["text"][5:-4]
        assert new != number and new[:2] == number[:2] and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)


def test_quality_keeps_good_texts(spark):
    rng = random.Random(9)
    good = [" ".join(rng.choices([f"plain{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], k=60))
            for _ in range(160)]
    rows = [(i, t if i % 4 else " ".join(w + "###" for w in t.split()[:5] * 12), "en", "s") for i, t in enumerate(good)]
    rows = [(i, t + " vileword" if i % 4 == 1 else t, *r) for i, t, *r in rows]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 1)) for i in range(120)],
                                   "doc_id int, quality int, toxic int")
    model = quality.fit_quality(docs, labels)
    got = {r["doc_id"]: r["kept"] for r in quality.score_quality(docs, model).collect()}
    assert got == {i: i % 4 > 1 for i in range(160)}


def test_toxic_words_are_whole_words_and_word_starts():
    find = quality.mark_finder(["vile", "vilest", "vim", "badd*", "baddest", "ab", "abc"])
    hits = {w: bool(find(f"so {w} it is")) for w in
            ["vile", "viles", "vilest", "vi", "vim", "evil vim", "badde", "xbadd", "bad", "ab", "abc", "abcd"]}
    assert [w for w, hit in hits.items() if hit] == ["vile", "vilest", "vim", "evil vim", "badde", "ab", "abc"]
    assert quality.mark_finder([])("vile") == set()


def test_rare_toxic_words_add_up(spark):
    """No word is in more than ten labelled documents."""
    rng = random.Random(13)
    vile = [f"{a}{b}rgh" for a in "bdfgk" for b in "aeio"]
    rows = [(i, " ".join([f"plain{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(40)]
                         + (rng.sample(vile, 4) if i % 8 == 1 else [])), "en", "s") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 8 == 1)) for i in range(240)],
                                   "doc_id int, quality int, toxic int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).where("doc_id >= 240").collect()
    toxic = {r["doc_id"] for r in scored if r["p_toxic"] >= 0.5}
    assert len([i for i in toxic if i % 8 == 1]) >= 18 and len([i for i in toxic if i % 8 != 1]) <= 2


def test_page_text_drops_templates_but_not_articles(spark):
    share = "<div><p>Follow our channel for more</p></div>"
    pages = [(i, f"https://h.example/{i}", f"<nav>Menu</nav><article><h1>Title {i}</h1><p>Body&nbsp;of {i} &amp; more"
              f"<p>Second  part {i}</p>{share}</article><div class='comments'>Nice</div>") for i in range(6)]
    pages += [(10, None, None), (11, "https://h.example/x", ""), (12, "https://other.example/", pages[0][2])]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(
        spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got[1] == "Title 1\nBody of 1 & more\nSecond part 1"
    assert got[10] == got[11] == ""
    # One page is no proof of a template.
    assert got[12].endswith("Follow our channel for more")


def test_quoted_and_copied_sections_are_no_template(spark):
    quoted = "<div><p>A table that some articles quote</p></div>"
    pages = [(i, f"https://big.example/{i}", f"<article><p>{_prose(i, 40, 5000)}</p>{quoted if i < 5 else ''}</article>")
             for i in range(60)]
    sections = "".join(f"<section><p>{_prose(100 + k, 40, 5000)}</p></section>" for k in range(4))
    pages += [(100 + i, f"https://copies.example/{i}", f"<article><p>Version {i}</p>{sections}</article>")
              for i in range(6)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(
        spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert all(got[i].endswith("that some articles quote") for i in range(5))
    assert all(len(got[100 + i].split("\n")) == 5 for i in range(6))


def test_odd_rows_pass_every_operator(spark, odd_docs):
    empty = odd_docs.limit(0)
    bench = spark.createDataFrame([(1, "one two")], "item_id int, text string")
    for docs, rows in ((odd_docs, 7), (empty, 0)):
        assert sentencepiece.encode_decode(docs).count() == rows
        assert near_duplicates.group_near_duplicates(docs).count() == rows
        assert licenses.scan_licenses(docs).count() == rows
        assert surrogates.replace_entities(docs, "k").count() == rows
        assert decontamination.remove_contaminated(docs, bench).count() == max(rows - 1, 0)
        assert passages.repeated_passages(docs).count() == (2 if rows else 0)


def test_surrogates_never_run_out(spark):
    # Made-up people and PINs: more of one form than there are surrogates of it.
    names = [f"Mr. {a}{b}" for a in "ABCDEFGHIJ" for b in "abcdefghi"]
    texts = [f"{n} called." for n in names] + [f"password: {i:04d}" for i in range(9990)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r["text"] for r in surrogates.replace_entities(docs, "k").collect()]
    assert len(set(found)) == len(texts)
    assert not set(found) & set(texts)


def test_articles_survive_misleading_wrappers():
    story = "<p>The story is told here at some length.</p>"
    for html in (f'<div class="has-sidebar"><main>{story}</main></div>', f'<div class="no-sidebar">{story}</div>',
                 f'<div class="search-engine-article">{story}</div>',
                 f'<form id="page"><input name="state"><div><h1></h1>{story}</div></form>'):
        assert page_text.read_page(html)[0] == ["The story is told here at some length."], html
    teaser = page_text.read_page(f"<article><p>Teaser</p></article><div>{story * 3}</div>")[0]
    assert len(teaser) == 4
    assert page_text.read_page(f'<div class="related-article">{story}</div><form>{story}</form><p>x</p>')[0] == ["x"]


def test_documents_that_share_an_id_are_judged_apart(spark):
    copy, other = _prose(5, 200), _prose(6, 200)
    docs = spark.createDataFrame([(1, copy), (2, copy), (2, other), (3, other + " end"), (4, None), (4, None), (5, "x"), (5, "x")],
                                 "doc_id int, text string")
    left = jobs.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r["text"] == copy for r in left if r["doc_id"] in (1, 2, 3)) == [False, True]
    assert sorted(r["doc_id"] for r in left if r["doc_id"] > 3) == [4, 5]
