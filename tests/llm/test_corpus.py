"""Corpus operators against plain-Python versions, on small built rows.

The texts are made up for the tests; they include nulls, empty texts, repeated
rows, rows without an id and columns whose names clash with internal ones.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import struct

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import (byte_bpe, exact_dedup, html_text, licenses, mixing, near_dedup, quality, substring_dedup,
                         token_counts, winnowing)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, size long"
WORD = re.compile(r"[^ \t-\r]+")


def sha(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(60)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 5, 40, 120]))) for _ in range(40)]
    out = {i: t for i, t in enumerate(base)}
    for i in range(40, 90):  # copies with a few words changed
        copy = rng.choice(base).split(" ")
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out[i] = " ".join(copy)
    out |= {90: None, 91: "", 92: " \t\n", 93: base[0].replace(" ", " \n"), 94: base[5].upper(), 95: "x" * 20_000, 96: "\0" * 70 + base[6]}
    return out


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}" if i != 7 else None, len(t or ""), "d", 1) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return frame(spark, texts.items()).cache()


def by_id(df, *columns):
    rows = df.collect()
    out = {r.doc_id: tuple(r[c] for c in columns) for r in rows}
    assert len(out) == len(rows)
    return out


def test_exact_groups(docs, texts):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[ \t-\r]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), sha(t)) for t, g in groups.items() for i in g}
    assert by_id(exact_dedup.exact_groups(docs), "keep_id", "group_size", "kept", "text_sha256") == want
    kept = exact_dedup.drop_repeats(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_later_copies_are_found_through_the_index(docs, texts, monkeypatch):
    whole = by_id(exact_dedup.exact_groups(docs), "keep_id", "group_size")
    monkeypatch.setattr(exact_dedup, "probe", lambda index, groups, buckets: groups.withColumns(
        {"earlier": F.lit(0).cast("long"), "known": F.lit(False)}))
    blind = by_id(exact_dedup.exact_groups(docs), "keep_id", "group_size")
    assert {i for i in whole if whole[i] != blind[i]} >= {93}  # a copy of text 0


def test_exact_dedup_keeps_one_of_repeated_rows(spark):
    rows = frame(spark, [(1, "a b"), (1, "a b"), (None, "a  b"), (None, "c"), (None, "c"), (2, "d"), (2, "e")])
    assert sorted(r.text for r in exact_dedup.drop_repeats(rows).collect()) == ["a b", "c", "d", "e"]


def test_perfect_hash_has_a_slot_for_each_digest_and_none_for_others():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    sizes, bits, slots = exact_dedup.build_hash(words[:3000])
    assert sorted(slots) == list(range(3000))
    assert (exact_dedup.find_slots(sizes, bits, words[:3000]) == slots).all()
    held = np.empty((3000, 4), np.uint64)
    held[slots] = words[:3000]
    found = exact_dedup.find_slots(sizes, bits, words[3000:])
    assert not ((found >= 0) & (held[found] == words[3000:]).all(axis=1)).any()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(docs, texts, percent):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    want = {i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert sum(not k for _, _, k in want.values()) > 10
    assert by_id(near_dedup.near_duplicates(docs, percent), "n_shingles", "component_id", "kept") == want
    if percent == near_dedup.PERCENT:
        assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()) == sorted(set(root.values()))


def prose(seed: int, n: int = 60) -> str:
    return " ".join("".join(random.Random(1000 * seed + k).choices("abcdefgh", k=6)) for k in range(n))


def test_near_copies_leave_other_rows_of_their_id_alone(spark):
    first, second = prose(1), prose(2)
    rows = [(1, first), (None, first + " x"), (None, prose(3)), (None, prose(4)), (5, second), (6, second + " y"), (6, prose(5))]
    kept = near_dedup.drop_near_duplicates(frame(spark, rows)).collect()
    assert sorted(r.text for r in kept) == sorted([first, second, prose(3), prose(4), prose(5)])


@pytest.mark.parametrize("shared", [None, 7])
def test_links_are_confirmed_on_the_text_of_the_set(spark, shared):
    text = prose(1)
    related = " ".join(text.split()[:50] + prose(2).split()[:10])  # similarity 0.7: a candidate, no near copy
    rows = frame(spark, [(1, text), (shared, text + " x"), (shared, text + " x"), (shared, related)])
    got = near_dedup.near_duplicates(rows).collect()
    assert sorted((r.n_shingles, r.component_id, r.kept) for r in got if r.n_shingles == 57) == [(57, 1, False)] * 2
    assert {(r.doc_id, r.component_id, r.kept) for r in got if r.n_shingles == 56} == {(1, 1, True), (shared, shared, True)}


def test_blocks_of_a_large_bucket_lose_no_link(docs, texts, monkeypatch):
    whole = by_id(near_dedup.near_duplicates(docs), "component_id")
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 2)
    assert by_id(near_dedup.near_duplicates(docs), "component_id") == whole


def test_edit_fingerprints(docs, texts):
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in winnowing.edit_fingerprints(docs).collect()}
    for i, following in zip(order, order[1:] + order[:1]):
        text, cut = texts[i] or "", len(texts[i] or "") // 3
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(text[: len(text) - cut] + (texts[following] or "")[:cut]))
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[90].fingerprint == got[91].fingerprint == ""
    prints = collections.defaultdict(set)
    for i, t in texts.items():
        prints[t or ""].add(got[i].fingerprint)
    assert all(len(p) == 1 for p in prints.values())


def test_edited_texts_have_the_entries_of_plain_winnowing(spark):
    """The edited text's entries are put together from those of its parts."""
    rng = random.Random(6)
    parts = ["a", "b", "é", " ", "\n ", "ab", "  ", "x" * 9, "\U0001f600"]
    rows = {i: "".join(rng.choices(parts, k=rng.choice([0, 1, 5, 9, 14, 22, 30, 60, 90, 300]))) for i in range(400)} | {400: None}
    order, got = sorted(rows, reverse=True), {r.doc_id: r for r in winnowing.edit_fingerprints(frame(spark, rows.items())).collect()}
    edited = {}
    for i, following in zip(order, order[1:] + order[:1]):
        text, cut = rows[i] or "", len(rows[i] or "") // 3
        edited[i] = text[: len(text) - cut] + (rows[following] or "")[:cut]
    plain = by_id(frame(spark, edited.items()).select("doc_id", winnowing.as_text(winnowing.entries(winnowing.clean("text"))).alias("f")), "f")
    assert {i: (r.edited_fingerprint,) for i, r in got.items()} == plain

    # And winnowing itself: of every 8 grams the least hash, the rightmost of equals.
    for i, r in got.items():
        marks = [int(e, 16) for e in r.fingerprint.split()]
        at = [(1 << 31) - 1 - (e & (1 << 31) - 1) for e in marks]
        n = max(0, len(re.sub(r"[ \t-\r]+", " ", rows[i] or "").strip(" ")) - 7) or int(bool((rows[i] or "").split()))
        assert at == sorted(set(at)) and all(0 <= p < n for p in at)
        assert all(any(w <= p < w + 8 for p in at) for w in range(max(n - 7, min(n, 1))))


def test_shared_passages_share_a_fingerprint_entry(spark):
    rng = random.Random(2)
    draw = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = "".join(rng.choices("abcdefgh", k=winnowing.GRAM + winnowing.WINDOW - 1))
    rows = spark.createDataFrame([(i, f"{draw(30)} {passage} {draw(i)}") for i in range(20)], "doc_id long, text string")
    marks = [{e >> 31 for e in r[0]} for r in rows.select(winnowing.entries(rows.text)).collect()]
    assert set.intersection(*marks)


def test_short_texts_and_texts_without_spaces_stay_like_their_edits(spark):
    short = [(3, "The river was cold and wide."), (2, "Nobody crossed it before the summer came."), (1, "春天的河水又冷又宽，夏天到来之前没有人渡过它。")]
    got = winnowing.edit_fingerprints(spark.createDataFrame(short, "doc_id long, text string")).collect()
    assert len(got) == 3 and all(0 < r.near_edited < 1 for r in got)


def test_repeated_strings(docs, texts):
    first, want = {}, {}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(raw):
        for p in range(len(raw[i]) - 49):
            first.setdefault(raw[i][p : p + 50], i)
    for i, b in raw.items():
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[i] = (len(b), sum(gone), runs, sha(bytes(c for c, g in zip(b, gone) if not g)))
    assert sum(w[1] for w in want.values()) > 1000
    assert by_id(substring_dedup.remove_repeats(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_suffix_order():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = rng.integers(1, 4, rng.integers(0, 40))
        assert substring_dedup.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_tokens_match_the_libraries(spark, docs, texts):
    extra = {200: "a<|endoftext|> b", 201: "\x1c x \x85y\xa0 z", 202: "  \n\n hi   there's we'll", 203: "é² ½ Ⅷ 🙂🙂", 204: "end  \t"}
    rows, known = docs.select("doc_id", "text").union(frame(spark, extra.items()).select("doc_id", "text")), texts | extra
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    n = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in known.items()}
    counts = token_counts.token_counts(rows, os.path.join(folder, "byte_bpe_50k.json"))
    assert by_id(counts, "n_bytes", "n_tokens", "over_limit") == {i: (len((t or "").encode()), n[i], n[i] > 512) for i, t in known.items()}

    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.parse_ranks(byte_bpe.read_ranks(path)), special_tokens={})
    ids = {i: library.encode_ordinary(t or "") for i, t in known.items()}
    want = {i: (len(v), sha(struct.pack(f"<{len(v)}I", *v)), sha(known[i] or "")) for i, v in ids.items()}
    assert by_id(byte_bpe.encode_and_decode(rows, path), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_sources_of_few_large_documents_meet_their_targets(spark):
    # Half of each source's 60 documents hold nearly all of its words.
    rows = [(60 * k + i, " ".join(["w"] * (10_000 if i % 2 else 10)), f"s{k}") for k in range(8) for i in range(60)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = plan.groupBy("doc.source").agg({"taken": "sum", "target": "max"}).collect()
    assert len(got) == 8 and all(abs(r["sum(taken)"] - r["max(target)"]) <= 5_000 for r in got)


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.choice([0, 5, 20, 60])), s) for i, s in enumerate(rng.choices(["a", "b", "c", None], [60, 25, 10, 5], k=3000))]
    got = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("doc.*", "size", "source_size", "target", "taken", "positions").collect()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        assert r.size == len((r.text or "").split()) and r.taken <= 3 * r.size and r.taken == r.size * len(r.positions)
        assert all(0 <= p <= 1 for p in r.positions)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    # Weights 5, 2, 1, 5 in order a, b, c, null; the capped sources' excess is shared again.
    weights, capped = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        level = rest / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s in weights if s not in capped and level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for s, w in weights.items():
        assert target[s] == pytest.approx(3 * sizes[s] if s in capped else level * w)
        assert abs(taken[s] - target[s]) <= 60


def test_words_taken_are_those_of_the_finished_mix(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(["w"] * rng.choice([0, 3, 9])), s) for i, s in enumerate(rng.choices(["a", "b", None], [80, 15, 5], k=300))]
    rows += [rows[0], rows[1], (None, "a row without an id", "b"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_words(docs).collect()
    assert collections.Counter(r.doc_id for r in got) == collections.Counter(r[0] for r in rows)
    taken, mixed = collections.Counter(), collections.Counter()
    for r in got:
        taken[r.doc_id] += r.taken
        assert r.taken == r.size * len(r.positions) and r.positions == sorted(r.positions)
    for r in mixing.mix(docs).collect():
        mixed[r.doc_id] += len((r.text or "").split())
    assert +taken == +mixed and 0 < len(+taken) < len(taken)


def test_quality_model_learns_and_scores_every_row(spark, docs):
    rng = random.Random(8)
    prose = lambda: " ".join(rng.choices(["the", "river", "was", "cold", "and", "wide"], k=60)).capitalize() + "."
    junk = lambda: " ".join(w.upper() + "!!" for w in rng.choices(["buy", "now", "cheap", "pills"], k=60))
    rows = [(i, junk() if i % 4 == 0 else prose()) for i in range(400)]
    data = frame(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit(data, labels)
    scored = quality.score(data, model).where("held_out").collect()
    assert scored and all(r.predicted == (r.doc_id % 4 != 0) for r in scored)
    assert quality.keep_good(data, model).count() == 300
    assert quality.score(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()


def test_pairwise_terms_by_sums_of_squares():
    rng = np.random.default_rng(0)
    model = {"bias": 0.3, "weights": rng.normal(size=quality.FEATURES), "factors": rng.normal(size=(quality.FEATURES, 3))}
    index, value = np.array([4, 9, 70, 200]), np.array([0.5, 1.0, -2.0, 0.1])
    pairs = sum(model["factors"][a] @ model["factors"][b] * x * y for (a, x), (b, y) in itertools.combinations(zip(index, value), 2))
    assert quality.margins(model, index, value, np.array([0, 4]))[0][0] == pytest.approx(0.3 + model["weights"][index] @ value + pairs)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><a href="/">Home</a></header>
<nav><ul><li><a href="/a">One</a></li></ul></nav><div class="cookie-notice"><p>We use cookies to improve this site for you.</p></div>
<article><h1>A  title &amp; more</h1><p>First <b>para</b>graph,<br>with a break.<p>Short.</p><script>var x = "</p>";</script>
<div class="ad">Buy the best pills of the whole town today.</div></article>
<section id="comments"><p>I think this article is a very good one, thank you.</p></section>
<form><p>Your name</p><input></form><footer>&copy; 2020 Example</footer>"""


def test_main_text(spark):
    rows = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "<p>Only a plain sentence stands here.")],
                                 "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract(rows).collect()}
    text = "A title & more\nFirst paragraph, with a break.\nShort."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), None: ("Only a plain sentence stands here.", 34)}


def test_page_inside_one_form_and_formulas():
    body = "<h1>The river</h1><p>The river was cold and wide in the spring of that year.</p><p>Nobody crossed it before the summer came.</p>"
    text = "The river\nThe river was cold and wide in the spring of that year.\nNobody crossed it before the summer came."
    search = "<div class='search'><label>Find</label><input name='q'><select><option>All</option></select><button>Go</button></div>"
    assert html_text.main_text(f"<body><form id='form1' method='post'>{search}<div>{body}</div></form></body>") == text
    assert html_text.main_text(f"<body><div>{body}</div><form><p>Your name</p><input><p>Your comment</p></form></body>") == text
    formula = ("<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>"
               "<annotation encoding='application/x-tex'>E=mc^2</annotation></semantics></math>")
    assert html_text.main_text(f"<article><p>It says {formula} for bodies at rest.</p></article>") == "It says E=mc2 for bodies at rest."


def test_minimum_cut():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randint(1, 7)
        gain = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.random()) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        cost = lambda keep: sum(-g for g, k in zip(gain, keep) if k) + sum(c for a, b, c in edges if keep[a] != keep[b])
        assert cost(html_text.content_side(gain, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


@pytest.mark.parametrize("wrap", ["content-sidebar-wrap", "sidebar-layout", "site-header-main"])
def test_articles_in_wrappers_named_after_the_layout(wrap):
    side = "<div class='sidebar'><p>Another page that you may want to read as well.</p></div>"
    page = f"<body><div class='{wrap}'><main><article><p>The river was cold and wide that year.</p></article></main>{side}</div></body>"
    assert html_text.main_text(page) == "The river was cold and wide that year."


def test_licenses(spark):
    notice = licenses.TEMPLATES[2][1]
    changed = notice.replace("charge,", "cost,")
    rows = spark.createDataFrame([(1, f"word word {notice} word"), (2, "Released under the MIT License."), (3, f"a b c {changed}"), (4, "under the MIT License"),
                                  (5, None), (6, "x. Licensed under the Apache License, Version 2.0. y")], "doc_id long, text string")
    got = by_id(licenses.license_scan(rows), "licenses", "matches")
    assert {i: v[0] for i, v in got.items()} == {1: ["MIT"], 2: ["MIT"], 3: ["MIT"], 4: [], 5: [], 6: ["Apache-2.0"]}
    assert [(m.first_word, m.containment) for m in got[1][1]] == [(2, 1.0)]


def test_sibling_licences_are_told_apart(spark):
    named = [(name, notice) for name, notice, *_ in licenses.TEMPLATES]
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as " \
             "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    named += [("GPL-2.0-or-later", header), (None, header.replace("version 2", "version 9")), (None, "Licensed under the Foo License, Version 2.0.")]
    rows = spark.createDataFrame([(i, f"some words {notice} and more") for i, (_, notice) in enumerate(named)], "doc_id long, text string")
    got = by_id(licenses.license_scan(rows), "licenses")
    assert {i: v[0] for i, v in got.items()} == {i: [name] if name else [] for i, (name, _) in enumerate(named)}


def test_notices_shorter_than_a_shingle(spark):
    rows = spark.createDataFrame([(1, "one two three four five six. All rights reserved. seven"), (2, "All rights reserved."), (3, "all rights are reserved."),
                                  (4, "rights reserved.")], "doc_id long, text string")
    got = by_id(licenses.license_scan(rows), "licenses", "matches")
    assert {i: v[0] for i, v in got.items()} == {1: ["All rights reserved"], 2: ["All rights reserved"], 3: [], 4: []}
    assert [(m.first_word, m.containment) for m in got[1][1]] == [(6, 1.0)]


def test_notices_in_comments_and_without_full_stop(spark):
    def comment(text, sign):
        words = text.split()
        return "\n".join(sign + " ".join(words[k : k + 8]) for k in range(0, len(words), 8))

    apache, gpl = licenses.TEMPLATES[4][1], licenses.TEMPLATES[6][1]
    rows = spark.createDataFrame([(1, comment(apache, "# ")), (2, "/*\n" + comment(gpl, " * ") + "\n */"), (3, "Licensed under the Apache License, Version 2.0"),
                                  (4, apache.replace('"', "\u201d")), (5, "# --\n# All rights reserved")], "doc_id long, text string")
    got = by_id(licenses.license_scan(rows), "licenses", "matches")
    assert {i: v[0] for i, v in got.items()} == {1: ["Apache-2.0"], 2: ["GPL-3.0-or-later"], 3: ["Apache-2.0"], 4: ["Apache-2.0"], 5: ["All rights reserved"]}
    assert all(m.containment == 1 for i in (1, 2, 3, 5) for m in got[i][1] if m.template in (3, 4, 6, 11) and (i, m.template) != (1, 3))
    assert got[5][1][0].first_word == 3


def test_stages_accept_empty_tables_and_keep_columns(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, str(tmp_path))
            assert (rows.count() == 0) == (out.count() == 0), name
            if name != "encode":
                assert out.columns == docs.columns, name
    empty = docs.limit(0)
    assert substring_dedup.remove_repeats(empty).count() == winnowing.edit_fingerprints(empty).count() == licenses.license_scan(empty).count() == 0
