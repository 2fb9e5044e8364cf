"""Each document operator on odd rows, on an empty table, and against a plain version of what it computes.

All texts are made up for the tests, as are toxic words, licence notices and pages.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from huddle.llm import fingerprints, jobs, language, licence_templates, licences, masked_lm, mixing, near_duplicates, page_text, pieces, quality, toxicity, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STEMS = {"xx": "bado keru limo suta nopi", "yy": "fjor grym skav tveb hrost"}


def prose(n: int, seed: int, kind: str = "xx") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(STEMS[kind].split(), k=r.randint(1, 3))) for _ in range(n))


LONG = prose(30_000, 1)
ODD = [
    (1, None, None, None, None), (2, "", "xx", "a", 0), (3, " \t\n", "xx", None, 3), (4, "!!! ???", "xx", "a", 7), (5, LONG, "xx", "a", len(LONG)),
    (6, prose(80, 2), "xx", "b", None), (6, prose(80, 2), "xx", "b", None), (7, prose(80, 2), None, "b", 0), (None, prose(90, 3, "yy"), "yy", "b", 0),
    (8, "one \U0001f600 two\0three é é", "yy", "c", 0), (9, prose(80, 2).upper() + "!", "xx", "c", 0), (6, prose(60, 4, "yy"), "yy", "c", 0),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows, with extra columns whose names the operators use themselves."""
    df = spark.createDataFrame(ODD, SCHEMA)
    clashing = ("n_words", "score", "kept", "copy", "position", "v", "same", "row_key", "once", "_key", "_side", "_place", "_task", "stratum", "task")
    return df.withColumns({c: F.lit("x") for c in clashing})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(2, 0, 0), (6, 1, 1), (6, 1, None), (7, None, 0), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def model():
    return jobs.piece_model()


def every_operator(docs, labels, model):
    return {
        "licences": licences.scan_licences(docs),
        "masked": masked_lm.score_documents(docs, masked_lm.train_model(docs, rounds=1)),
        "fingerprints": fingerprints.fingerprint_edits(docs),
        "pieces": jobs.piece_digests(docs, model),
        "quality": quality.apply_quality_rules(docs, labels),
        "language": language.identify_languages(docs, language.fit_languages(docs)),
        "duplicates": near_duplicates.duplicate_classes(docs),
        "toxicity": toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
    }


def test_odd_rows_give_one_result_each(odd, labels, model):
    found = {name: df.collect() for name, df in every_operator(odd, labels, model).items()}
    assert {name: len(rows) for name, rows in found.items()} == dict.fromkeys(found, len(ODD))
    by_id = {name: {r.doc_id: r for r in rows} for name, rows in found.items()}
    assert by_id["masked"][1].per_token is None and by_id["masked"][5].n_tokens == 30_000
    assert [by_id["language"][i].lang_pred for i in (1, 2, 4)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found["toxicity"] + found["language"])
    classes = by_id["duplicates"]
    assert classes[7].class_id == classes[9].class_id == 6 and classes[7].class_size == 4
    assert classes[1].class_id == classes[2].class_id == 1 and classes[3].class_id == 3 and classes[None].class_id is None
    assert sum(r.kept for r in found["duplicates"]) == 8


def test_an_empty_table_gives_an_empty_result(spark, odd, labels, model):
    for name, df in every_operator(odd.limit(0), labels.limit(0), model).items():
        assert df.count() == 0, name
    docs = odd.limit(0)
    assert mixing.mix_sources(docs, mixing.plan_mix(docs), "turn", "place").count() == 0
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_one_row_of_each_class_stays_with_its_columns(odd):
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns and kept.count() == 8


def test_near_copies_are_classed_as_by_comparing_all_pairs(spark):
    r, texts = random.Random(5), []
    for base in range(12):
        own = prose(120, 100 + base).split()
        for _ in range(8):
            copy = own.copy()
            for _ in range(r.choice([0, 1, 2, 8])):
                copy[r.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = [set(zip(*[t.split()[i:] for i in range(5)], strict=False)) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == dict(enumerate(group))


def test_every_copy_of_an_original_is_found_though_copies_differ(spark):
    """Copies are 0.82 like the original and 0.68 like each other, so only the original ties them together."""
    r, original = random.Random(8), prose(500, 60).split()
    texts = [" ".join(original)]
    for copy in range(1500):
        own = original.copy()
        for k, at in enumerate(r.sample(range(2, 498, 5), 10)):
            own[at] = f"edit{copy}x{k}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.class_size for r in near_duplicates.duplicate_classes(docs).collect()} == {1501}


def test_a_text_and_its_repetition_are_near_copies(spark):
    texts = [t for i in range(4) for t in (prose(300, 40 + i), " ".join([prose(300, 40 + i)] * 2))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == {i: i - i % 2 for i in range(8)}


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    r = np.random.default_rng(1)
    pool = r.integers(0, 2**63, 900).astype(np.uint64)
    x, y = r.integers(1, 4, 600), r.integers(1, 4, 600)
    one = near_duplicates.dart_signature(pool[:600], x, 2048)
    two = near_duplicates.dart_signature(pool[300:], y, 2048)
    a, b = np.zeros(900), np.zeros(900)
    a[:600], b[300:] = x, y
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_fingerprints_of_edited_texts(spark, odd):
    rows = sorted(((i, t or "") for i, t, *_ in ODD), key=lambda x: (x[0] is None, -(x[0] or 0), x[1]))
    want = []
    for (i, t), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        edited = t[: len(t) - len(t) // 3] + following[: len(t) // 3]
        want.append((i, len(t), hashlib.sha256(edited.encode()).hexdigest()))
    found = fingerprints.fingerprint_edits(odd).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in found), key=str) == sorted(want, key=str)
    marks = {}
    for r, t in ((r, r.n_chars) for r in found if r.doc_id == 6):
        marks.setdefault(t, set()).add(r.fingerprint)
    assert all(len(m) == 1 for m in marks.values())


def test_spans_and_common_extensions_equal_those_of_strings():
    r = random.Random(2)
    a, b = ("".join(r.choices("ab", k=400)) for _ in range(2))
    b = b[:50] + a[20:150] + b[50:]
    x, y = (fingerprints.PrefixHashes(words.codes(t)) for t in (a, b))
    assert x.common_extension(20, y, 50) >= 130
    for _ in range(500):
        i, j, n = r.randrange(380), r.randrange(380), r.randrange(1, 12)
        assert (x.span(i, i + n) == y.span(j, j + n)) == (a[i : i + n] == b[j : j + n])
        assert x.common_extension(i, y, j) == len(os.path.commonprefix([a[i:], b[j:]]))


@pytest.mark.parametrize("rules", ["own", "nmt_nfkc"])
def test_ids_are_the_librarys_and_spans_cover_the_text(model, rules):
    if rules != "own":
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec, other = proto.ModelProto(), proto.ModelProto()
        spec.ParseFromString(model)
        other.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
        spec.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
        spec.normalizer_spec.remove_extra_whitespaces = True
        model = spec.SerializeToString()
    encoder = pieces.PieceEncoder(model)
    for text in ["", " ", "  two  spaces ", "tab\tand\nline", "▁ mark", "ﬁ ① ½ ｱﾞ", "日本 \U0001f600", "a\0b", "é" * 500, *(t for _, t, *_ in ODD[5:] if t)]:
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == encoder.library.encode(text), text
        assert (starts[1:] == ends[:-1]).all() and (starts <= ends).all()
        if rules == "own":
            assert encoder.decode(ids) == encoder.library.decode(ids.tolist())
            assert (ends - starts).sum() == len(text.encode())


def test_quality_measures_equal_a_plain_count(spark, odd, labels):
    def plain(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 1000 else set()
        inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    more = ["a b c d e a b c d e f", "x\n x\nx\n\n\x1c\n\x1c", "# $ %\x85a\xa0b\x0bc", "a a a a a a a"]
    docs = odd.select("doc_id", "text", "lang").union(spark.createDataFrame([(i + 50, t, "xx") for i, t in enumerate(more)], "doc_id long, text string, lang string"))
    for r in docs.where("doc_id != 5").select("text", quality.measures(F.col("text")).alias("m")).collect():
        assert tuple(r.m)[:5] == plain(r.text), r.text


def test_bounds_are_exact():
    assert quality.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-6)
    assert quality.upper_bound(3, 3, 0.05) == 1.0


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    rows = [(i, prose(60, i), "xx") for i in range(1500)] + [(2000 + i, " ".join(w + "%%%" for w in prose(60, i).split()), "xx") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = spark.createDataFrame([(r[0], int(r[0] < 2000), 0) for r in rows], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.apply_quality_rules(docs, known).where("kept").collect()}
    assert kept <= set(range(1500)) and len(kept) >= 0.95 * 1500


def test_texts_without_words_meet_the_rules_of_several_languages(spark):
    rows = [(i, prose(60, i) if i % 1100 < 1000 else " ".join(w + "%%%" for w in prose(60, i).split()), "xx" if i < 1100 else "yy") for i in range(2200)]
    docs = spark.createDataFrame([*rows, (3000, None, "xx"), (3001, "", "yy"), (3002, " \n", None)], "doc_id long, text string, lang string")
    known = spark.createDataFrame([(i, int(i % 1100 < 1000)) for i, *_ in rows], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.apply_quality_rules(docs, known).collect()}
    assert all(found[i].base_failed and not found[i].kept and found[i].n_words == 0 for i in (3000, 3001, 3002))
    assert not any(found[i].kept for i in range(2200) if i % 1100 >= 1000)


def test_held_out_languages_and_toxic_words_are_recognised(spark):
    rows = [(i, prose(40, i, "xx" if i % 2 else "yy") + (" vrask" if i % 5 == 1 else ""), "xx" if i % 2 else "yy") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = spark.createDataFrame([(i, 1, int(i % 5 == 1)) for i, *_ in rows], "doc_id long, quality int, toxic int")
    unseen = {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    found = {r.doc_id: r for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert {i for i, r in found.items() if r.held_out} == unseen
    assert np.mean([found[i].lang_pred == ("xx" if i % 2 else "yy") for i in unseen]) > 0.99
    scores = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).collect()}
    assert np.mean([scores[i] == (i % 5 == 1) for i in unseen]) > 0.98


def test_training_predicts_every_word_once():
    numbers = np.array([len(w) for w in prose(500, 11).split()])
    places = [masked_lm.hidden_places(numbers, turn, 3) for turn in range(3)]
    assert all(len(p) > 100 for p in places) and sorted(np.concatenate(places).tolist()) == list(range(500))


def test_a_trained_model_prefers_the_order_of_its_corpus(spark):
    cycle = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join((cycle[i % 40 :] + cycle[: i % 40]) * 8)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = masked_lm.train_model(docs, rounds=4)
    mixed = spark.createDataFrame([(0, rows[0][1]), (1, " ".join(random.Random(0).sample(cycle * 8, 320)))], "doc_id long, text string")
    ordered, shuffled = (r.per_token for r in masked_lm.score_documents(mixed, model).orderBy("doc_id").collect())
    assert ordered > shuffled + 0.5


def plain_log_probabilities(network, around):
    """The log-probability of every number in one place, class by class."""
    h = np.tanh(network.hidden + sum(network.inputs[o][a] for o, a in enumerate(around))).astype(float)
    of_class = np.exp(network.classes @ h + network.class_bias)
    of_class /= of_class.sum()
    found = []
    for c, (low, high) in enumerate(itertools.pairwise(network.starts)):
        p = np.exp(network.places[low:high] @ h + network.place_bias[low:high])
        found.extend(np.log(of_class[c] * p / p.sum()))
    return np.array(found)


def test_scores_are_sums_of_conditional_probabilities(spark, monkeypatch):
    """Against a plain version, with words of all three kinds: own number, count at hand, count joined from the table."""
    monkeypatch.setattr(masked_lm, "OWN_NUMBER", 1 / 100)
    monkeypatch.setattr(masked_lm, "SENT_TO_TASKS", 1 / 1500)
    texts = [prose(120, i) + f" once{i} twice{i // 2} twice{i // 2}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = masked_lm.train_model(docs)
    v = model.vocabulary
    n = Counter(w for t in texts for w in t.split())
    total = sum(n.values())
    hashes = {w: words.word_hashes(w)[0] for w in n}
    slots = Counter()
    for w, k in n.items():
        if k < total / 100:
            slots[int(hashes[w]) >> 56] += k
    assert len(v.common) == sum(k >= total / 100 for k in n.values()) > 5 and len(v.known) > 5
    assert v.table.count() == sum(k < total / 1500 for k in n.values()) > 50

    def share(w):
        return 1.0 if n[w] >= total / 100 else n[w] / (slots[int(hashes[w]) >> 56] + 1)

    scored = {r.doc_id: r for r in masked_lm.score_documents(docs, model).collect()}
    for i in (0, 7, 59):
        each = texts[i].split()
        numbers = [0, 0, *v.numbers(np.array([hashes[w] for w in each]))[0].tolist(), 0, 0]
        expected = 0.0
        for k, w in enumerate(each):
            logs = plain_log_probabilities(model.network, [numbers[k], numbers[k + 1], numbers[k + 3], numbers[k + 4]])
            assert abs(np.exp(logs).sum() - 1) < 1e-6
            expected += logs[numbers[k + 2] - 1] + np.log(share(w))
        assert scored[i].n_tokens == len(each) and abs(scored[i].log_likelihood - expected) < 1e-3 * len(each)


def test_notices_are_matched_as_by_comparing_every_passage(spark):
    notices = ["Released under the MIT License.", "released under THE mit-license", "Licensed under CC BY 4.0", "This work is freely licensed under the GNU General Public License, version 3",
               "The license of this text", "Permission is hereby granted", "use it without version 4 0"]
    docs = spark.createDataFrame([(i, f"{prose(30, i)}.\n{n}\n{prose(30, i + 90)}") for i, n in enumerate(notices)], "doc_id long, text string")
    for r in licences.scan_licences(docs).collect():
        own = licences._pairs(notices[r.doc_id])
        dice = [(2 * len(own & licences._pairs(t)) / (len(own) + len(licences._pairs(t))), name) for name, t in licences.TEMPLATES]
        assert (r.licence, r.dice and round(r.dice, 6)) == ((max(dice)[1], round(max(dice)[0], 6)) if max(dice)[0] >= 0.8 else (None, None)), notices[r.doc_id]


def test_usual_notices_and_full_texts_get_their_licence(spark):
    texts = dict(licence_templates.TEXTS)
    cases = [
        ("MIT", "Licensed under the MIT License."), ("MIT", "This software is released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License 2.0."),
        ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."), ("BSD-3-Clause", "Some code.\n\n" + texts["BSD-3-Clause"] + prose(900, 9)),
        *((name, "Copyright (c) 2020 A. Nobody\n\n" + text) for name, text in texts.items()),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert [found[i].licence for i in range(len(cases))] == [name for name, _ in cases]
    whole = {i for i, r in found.items() if any(len(m.passage) > 0.9 * len(" ".join(licences._words(cases[i][1]))) for m in r.notices)}
    assert whole >= set(range(5, len(cases)))


def test_mix_meets_weights_and_budget(spark, odd):
    rows = [(i, f"{'w ' * (5 + i % 7)}", "big" if i % 10 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, entropy=1.0)
    mix = mixing.mix_sources(docs, plan).collect()
    used, weights = {}, {r.source: r.weight for r in plan.collect()}
    for r in mix:
        used[r.source] = used.get(r.source, 0) + len(r.text.split())
    total = sum(len(t.split()) for _, t, _ in rows)
    assert all(abs(used[s] - w * total) <= 12 for s, w in weights.items())
    assert max(r["copy"] for r in mix) <= 4 and all(0 <= r.position <= 1 for r in mix)
    early = [r for r in mix if r.position < 0.25]
    assert abs(np.mean([r.source == "small" for r in early]) - np.mean([r.source == "small" for r in mix])) < 0.05
    assert mixing.mix_sources(odd, mixing.plan_mix(odd), "turn", "place").select("doc_id").distinct().count() >= 5
    assert mixing.temperature_weights(np.array([97.0, 1, 1, 1]), entropy=1.0, repeats=4).max() == pytest.approx(0.88, abs=0.01)


def test_page_texts(spark):
    article = "<nav>menu</nav><article><h1>T &amp; x</h1><p>a\n b<br>c<div class='comments'>no</div><aside>no</aside><p>d</article><footer>f</footer>"
    plain = "<div>site</div><p>{}</p><div>imprint</div>"
    pages = [(1, "http://h/a/1", article), (2, "http://h/b/1", plain.format("one")), (3, "http://h/b/2", plain.format("two")), (4, None, None), (5, "http://g/", "<p>alone"), (5, "http://g/", "")]
    found = page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, "T & x\na b c\nd"), (2, "one"), (3, "two"), (4, ""), (5, ""), (5, "alone")]


def test_an_article_that_the_next_page_has_too_is_the_sites(spark):
    page = "<article><p>Read our offer</article><article><h1>{}</h1><p>Both say this.<p>{}</article>"
    pages = [(1, "http://h/a", page.format("one", "first")), (2, "http://h/b", page.format("two", "second")), (3, "http://i/a", page.format("one", "first"))]
    found = {r.page_id: (r.text, r.marked) for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: ("one\nBoth say this.\nfirst", True), 2: ("two\nBoth say this.\nsecond", True), 3: ("Read our offer\none\nBoth say this.\nfirst", True)}


def test_sections_of_an_article_stay_whatever_their_titles():
    page = ("<article><h2 id='social-history'>Social history</h2><p>a<section id='related-work'><h3 id='menu'>Menu</h3><p>b</section>"
            "<div class='notice-period'>c</div><div class='box related'>no</div><div id='comments'>no</div></article>")
    assert page_text.text_blocks(page) == (["Social history", "a", "Menu", "b", "c"], True)


def test_elements_end_where_html_ends_them():
    assert page_text.text_blocks("<article><p class='share'>Share<div>Body one</div><h2>Title</h2><p>text</article>") == (["Body one", "Title", "text"], True)
    lists = "<article><dl><dt class='notice'>x<dd>kept<dt>a<dd>b</dl><ul><li class=ad>no<li>one<ul><li>two</ul></ul>"
    table = "<table><tr><td class=ad>no<td>yes</div><tr class=menu><th>no<tbody><tr><td>i</table></article>"
    assert page_text.text_blocks(lists + table) == (["kept", "a", "b", "one", "two", "yes", "i"], True)


def test_boilerplate_inside_an_article_is_known_by_all_parts_of_its_name():
    names = ["comment-list", "social-share", "ad-slot", "adSlot", "related_posts", "main-menu", "box related"]
    page = "".join(f"<div class='{n}'>no</div>" for n in names) + "<div class='related-work'>a</div><div id='header-files'>b</div>"
    assert page_text.text_blocks(f"<main>{page}</main>") == (["a", "b"], True)


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>site</div><p>{}</p><p>{}</p><div>imprint</div>"
    long = "a long paragraph that both crawls of the page have in common " * 3
    pages = [(1, "http://h/a?x=1", page.format("one", long)), (2, "https://h/a?x=2", page.format("one", long)), (3, "http://h/b", page.format("two", "end")),
             (4, "http://i/a", page.format("same", "same")), (5, "http://i/a", page.format("same", "same")), (6, "http://j/", "<p>" + "very long " * 200_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({c: F.lit("x") for c in ("blocks", "marked", "lines", "_key")})
    found = {r.page_id: r.text for r in page_text.extract_pages(df).collect()}
    whole = f"site\none\n{long.strip()}\nimprint"
    assert found == {1: whole, 2: f"one\n{long.strip()}", 3: "two\nend", 4: "site\nsame\nsame\nimprint", 5: "site\nsame\nsame\nimprint", 6: ("very long " * 200_000).strip()}
    assert page_text.extract_pages(df.limit(0)).collect() == []


def test_unshared_lines_leave_a_longest_common_subsequence():
    r = random.Random(4)
    for _ in range(200):
        a, b = (r.choices("abcd", k=r.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(a) - len(page_text.unshared(a, b)) == best[-1][-1]
