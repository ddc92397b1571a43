"""Corpus operators against brute force on small made-up rows, with nulls, ties, repeats and empty tables."""

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from relata.llm import (
    components,
    decontaminate,
    exact_dedup,
    language,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    toxicity,
    url_filter,
)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, source string, row string, found string, key string"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Random words made up for the tests: copies, near copies, a long text, and odd rows."""
    draw = random.Random(4)
    words = [f"w{k}" for k in range(60)] + ["Éa", "é", "X1"]
    rows = [" ".join(draw.choices(words, k=draw.randint(3, 60))) + "." for _ in range(40)]
    long = " ".join(draw.choices(words, k=30_000))
    near = " ".join(f"n{k}" for k in range(100))
    rows += [rows[0], rows[0].upper(), rows[1], None, "", None, " ", "a", "a b", "É", "é", long, long + " end"]
    rows += [near, near + " x", near.replace("n50", "y"), near + " a b c d e f g h i j k l m n o p q r s t"]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last three columns clash with names the operators use.
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 4}", "r", "f", "k") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates_keep_the_largest_id(docs, texts, none):
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(k)
    got = exact_dedup.mark_duplicates(docs).select("row.doc_id", "row.found", "found.*").collect()
    assert len(got) == len(texts)
    for r in got:
        same = groups[lower(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(lower(texts[r.doc_id]).encode()).hexdigest()
    assert exact_dedup.mark_duplicates(none).count() == 0


def test_pipeline_keeps_one_row_of_repeated_ids_and_missing_ids(spark):
    rows = [(1, "a b"), (2, "A b"), (2, "a b"), (None, "c"), (None, "c"), (None, "d"), (3, "e"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, lower(r.text)) for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(2, "a b"), (None, "c"), (None, "d"), (3, "e"), (4, "")], key=str)


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts, none):
    sets, parent = [], list(range(len(texts)))
    for t in texts:
        w = SPACED.findall(lower(t))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    got = near_dedup.near_duplicate_components(docs)
    rows = got.drop("text_hash").collect()
    assert {tuple(r) for r in rows} == {(k, len(sets[k]), root(k), root(k) == k) for k in range(len(sets))}
    assert near_dedup.keep_representatives(docs, got).count() == len({root(k) for k in range(len(sets))})
    assert near_dedup.near_duplicate_components(none).count() == 0


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    words = [f"n{k}" for k in range(100)]
    # Two changed words leave 86 of 106 runs shared, three leave 81 of 111.
    texts = [" ".join("x" if k in changed else w for k, w in enumerate(words)) for changed in ((), (30, 60), (20, 50, 80))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs.where("doc_id < 2"), "").collect()} == {0}
    assert corpus_pipeline.drop_near_copies(spark, docs.where("doc_id != 1"), "").count() == 2


def test_estimated_similarity_is_close():
    draw = np.random.default_rng(1)
    words = [str(x) for x in draw.integers(0, 10**9, 1200)]
    pair = [" ".join(words[:1000]), " ".join(words[100:1100])]
    data = np.frombuffer("".join(pair).encode(), np.uint8)
    found = near_dedup.make_sketcher(1)(data, np.array([0, len(pair[0]), len(data)]))
    a, b = (np.frombuffer(r, np.uint8) for r in found["registers"])
    guess = near_dedup.likely_similarity(
        np.array([(a > b).sum()]), np.array([(a < b).sum()]), np.array([(a == b).sum()]), 1000.0, np.array([1000.0])
    )
    assert abs(guess[0] - 900 / 1100) < 0.08


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_estimates_lose_no_more_pairs_than_bands(threshold):
    # Registers as two sets of equal size have them, drawn for 20,000 pairs of 400 runs at the threshold.
    draw, pairs = np.random.default_rng(3), 20_000
    shape, own = (pairs, near_dedup.REGISTERS), 200 * (1 - threshold)
    both = draw.exponential(1 / (400 * threshold), shape)
    a, b = (
        np.floor(1 - np.log(np.minimum(both, draw.exponential(1 / own, shape))) / np.log(near_dedup.BASE)) for _ in "ab"
    )
    larger, equal, size = (a > b).sum(1), (a == b).sum(1), np.full(pairs, 400 * threshold + own)
    guess = near_dedup.likely_similarity(larger, near_dedup.REGISTERS - larger - equal, equal, size, size)
    least = threshold - near_dedup.MARGIN
    assert ((guess < least) | (equal < (least - 0.05) * near_dedup.REGISTERS)).sum() <= 1


@pytest.mark.parametrize("block", [10**6, 20])
def test_benchmark_spans_equal_a_search_word_by_word(spark, docs, texts, none, block):
    long = PLAIN.findall(lower(texts[51]))
    items = [(1, " ".join(long[100:140])), (2, " ".join(long[500:505])), (2, " ".join(long[500:505])), (3, None), (4, "")]
    items += [(5, " ".join(PLAIN.findall(lower(texts[2]))[:13])), (None, "a b")]
    windows = {}
    for item, text in items:
        w = PLAIN.findall(lower(text))
        for k in range(max(1, len(w) - 12) if w and item else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_benchmark_spans(docs, table, block_windows=block)
    for r in decontaminate.summarise_spans(found).select("row.doc_id", "found.*").collect():
        w, hit, held = PLAIN.findall(lower(texts[r.doc_id])), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if match := windows.get(tuple(w[k : k + size])):
                    held |= match
                    hit |= set(range(k, k + size))
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(w), len(hit), held)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert decontaminate.find_benchmark_spans(none, table).count() == 0


def test_mix_reaches_the_targets_and_repeats_itself(docs, texts, none):
    plan = mixing.plan_mix(docs, (3, 1, 2), 1.5)
    rows = plan.select("row.doc_id", "row.source", "found.*").collect()
    assert {r.doc_id: r.size for r in rows} == {k: len(SPACED.findall(t or "")) for k, t in enumerate(texts)}
    by_source = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(t <= 2 * s + 1e-6 for s, t in by_source.values())
    # Sources that are not at their most share by weight.
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    level = {t / (3, 1, 2)[k % 3] for k, s in enumerate(order) for n, t in [by_source[s]] if t < 2 * n - 1e-6}
    assert max(level) - min(level) < 1e-6
    assert all(r.copies in (int(r.target / r.source_size), int(r.target / r.source_size) + 1) for r in rows)
    again = plan.select("row.doc_id", "found.copies").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.copies) for r in rows}
    assert mixing.emit_mix(plan).count() == sum(r.copies for r in rows)
    assert mixing.plan_mix(none, (1,)).count() == 0


def test_mix_comes_near_the_target_of_small_sources_and_rows_without_ids(spark):
    draw = random.Random(3)
    rows = [(None if k % 2 else k, f"t{k} " * draw.randint(50, 150), f"s{k % 9}") for k in range(450)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), (3, 1, 2), 1.3)
    taken, targets = {}, {}
    for r in plan.select("row.source", "found.*").collect():
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 75 for s in targets)


def test_later_passages_go_and_first_ones_stay(spark, none):
    passage = "One is here. Two is there. Three is far. Four is near."
    rows = [(1, f"Start of it.\n{passage}\nEnd."), (2, f"Other one. {passage} Rest."), (3, None), (4, "x. y."), (None, passage)]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.removed_lines, r.text) for r in found.select("row.doc_id", "found.*").collect()}
    assert got == {1: (0, rows[0][1]), 2: (4, "Other one. Rest."), 3: (0, None), 4: (0, "x. y."), None: (0, passage)}
    assert line_dedup.remove_repeated_passages(none).count() == 0


def test_long_passages_go_wherever_they_begin_and_end(spark):
    # Made-up words; the passages have no sentence ends, or the stops of other scripts.
    def words(mark, n):
        return " ".join(f"{mark}{k}" for k in range(n))

    plain, short = words("p", 51), words("s", 50)
    hindi = " ".join(f"{words(m, 2)}।" for m in "xyz")
    chinese = "".join(chr(0x4E00 + 7 * k) for k in range(60))
    circle = " ".join([words("c", 3)] * 40)
    rows = [
        (1, f"{words('a', 9)} {plain} {words('b', 70)}. {short} end"),
        (2, f"Begins {plain} ends. {short} stays"),
        (3, f"{hindi} {chinese}"),
        (4, f"one। {hindi} two 前{chinese}后"),
        (5, circle),
        (6, f"{words('d', 80)} {words('b', 70)}."),
    ]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.text for r in found.select("row.doc_id", "found.text").collect()}
    assert got == {
        1: rows[0][1],
        2: f"Begins ends. {short} stays",
        3: rows[2][1],
        4: "one। two 前后",
        5: " ".join(circle.split()[:51]) + " ",
        6: f"{words('d', 80)} ",
    }


def test_repeated_runs_equal_a_search_word_by_word(spark):
    # Random words made up for the test, with passages of 40 to 90 words copied to random places.
    draw, rows = random.Random(6), []
    for k in range(60):
        own = [f"v{draw.randrange(500)}" for _ in range(draw.randint(20, 200))]
        for _ in range(2 if k else 0):
            other, at = draw.choice(rows)[1].split(), draw.randrange(len(own))
            begin = draw.randrange(len(other))
            own[at:at] = other[begin : begin + draw.randint(40, 90)]
        rows.append((k, " ".join(own)))
    first, left = {}, {}
    for k, text in rows:
        w = text.split()
        gone = set()
        for p in range(len(w) - 50):
            doc, place = first.setdefault(tuple(w[p : p + 51]), (k, p))
            if doc != k or p >= place + 51:
                gone |= set(range(p, p + 51))
        left[k] = [x for p, x in enumerate(w) if p not in gone]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.text.split() for r in found.select("row.doc_id", "found.text").collect()} == left


def test_licence_phrases_and_statements(spark, none):
    filler = " ".join(f"f{k}" for k in range(70))
    rows = [
        (1, f"{filler} Under the\nMIT License. {filler} under the mit license"),
        (2, "under mit the license"),
        (3, "This is licensed under the terms of the GNU General Public License, version 3"),
        (4, None),
        (5, "CC BY-NC 4.0"),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    phrases = {r.id: [(m.template, m.start) for m in r.matches or [] if m.template < 3] for r in found}
    assert phrases == {1: [(0, 70), (0, 144)], 2: [], 3: [], 4: [], 5: [(2, 0)]}
    templates = license_scan.PHRASES + license_scan.STATEMENTS
    assert {templates[m.template].label for r in found if r.id == 3 for m in r.matches} == {"gpl-3"}
    assert license_scan.scan_licenses(none).count() == 0


def test_statements_are_found_wherever_they_begin(spark):
    # The statement's words stand apart, so that it fills most of a block; made-up words are in between.
    words = license_scan.STATEMENTS[0].text.split()
    spread = " ".join(f"{w} z{k} y{k} x{k}" for k, w in enumerate(words[:-3])) + " " + " ".join(words[-3:])
    rows = [(k, " ".join(["a"] * k + [spread] + ["b"] * (k % 7 * 20))) for k in range(0, 140)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    got = {r.id: [(m.template, m.end) for m in r.matches or []] for r in found.collect()}
    wanted = len(license_scan.PHRASES)
    assert all([t for t, _ in got[k]] == [wanted] for k in got)


def test_statements_equal_a_search_of_every_block(spark):
    # Random texts made up for the test, of template words and others.
    template = license_scan.Template("t", "one two three four five six seven eight nine ten")
    draw, rows = random.Random(12), []
    for k in range(150):
        names = template.text.split() + [f"o{i}" for i in range(draw.choice([20, 60, 90]))]
        rows.append((k, " ".join(draw.choices(names, k=draw.randint(5, 260)))))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), [template])
    got = {r.id: max([m.share for m in r.matches or []], default=0) for r in found.collect()}
    wanted = {}
    for k, text in rows:
        words, asked = text.split(), set(template.text.split())
        most = max(len(asked & set(words[i : i + license_scan.BLOCK])) for i in range(len(words)))
        wanted[k] = most / 10 if most >= 8 else 0
    assert got == wanted and 0 < sum(w > 0 for w in wanted.values()) < len(rows)


def test_sibling_licences_are_told_apart(spark):
    work = "This work is licensed under a Creative Commons Attribution"
    gpl = "GNU General Public License"
    rows = [
        (f"licensed under the {gpl} version 2", {"gpl-2"}),
        (f"licensed under the {gpl}, version 3. Not version 2.", {"gpl-3"}),
        (f"Licensed under version 2 of the {gpl}", {"gpl-2"}),
        ("licensed under the GNU Lesser General Public License version 3", set()),
        (f"{work} 4.0 International License", {"cc-by"}),
        (f"{work}-NonCommercial 4.0 International License", {"cc-by-nc"}),
        (f"{work}-ShareAlike 3.0 International License", {"cc-by-sa"}),
        (f"{work}-NoDerivatives 4.0 International License", {"cc-by-nd"}),
        (f"{work}-NonCommercial-ShareAlike 4.0 International License", {"cc-by-nc-sa"}),
        (f"{work}-NonCommercial 4.0 International License. {'x ' * 90} {work} 4.0 International License", {"cc-by", "cc-by-nc"}),
    ]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)], "doc_id long, text string")
    templates = license_scan.PHRASES + license_scan.STATEMENTS
    got = {r.id: {templates[m.template].label for m in r.matches or []} for r in license_scan.scan_licenses(docs).collect()}
    assert got == {k: labels for k, (_, labels) in enumerate(rows)}


def test_aliases_share_decisions_and_allow_wins(spark):
    pages = [(1, "http://a.bad.org/x"), (2, "http://b.org/y"), (3, "http://c.org"), (4, None), (5, "HTTP://BAD.org/ok/1?q"), (6, "none")]
    links = [("http://a.bad.org/x", "http://b.org/y"), ("http://m.org", "http://c.org"), ("http://m.org", "http://bad.org/ok/"), ("http://m.org", "http://bad.org/no")]
    rules = [("bad.org", "/", "block"), ("bad.org", "/ok/", "allow")]
    judged = url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(links, "a string, b string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    )
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.select("row.page_id", "found.*").collect()}
    assert got == {
        1: ("a.bad.org", "/x", "bad.org/", "block"),
        2: ("b.org", "/y", None, "block"),
        3: ("c.org", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("bad.org", "/ok/1", "bad.org/ok/", "allow"),
        6: ("", "", None, "allow"),
    }


def test_components_of_a_path_and_no_edges(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 49), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == dict.fromkeys(range(31), 0) | {49: 49, 50: 49}
    assert components.connected_components(edges.where("a < 0")).count() == 0


def test_automaton_spells_exactly_the_substrings():
    text = [random.Random(2).randrange(3) for _ in range(60)]
    table = language.suffix_automaton(text, 3)
    held = {tuple(text[a:b]) for a in range(60) for b in range(a, 61)}
    for size in range(5):
        for k in range(3**size):
            word = tuple(k // 3**i % 3 for i in range(size))
            state = 0
            for symbol in word:
                state = table[state, symbol] if state >= 0 else -1
            assert (state >= 0) == (word in held)


def test_languages_quality_and_toxicity_are_learned(spark, none):
    # Two made-up languages; shouting marks low quality and one made-up word toxicity.
    draw, rows = random.Random(8), []
    for k in range(240):
        syllables = (["ba", "do", "mi"], ["krz", "upf", "ech"])[k % 2]
        words = ["".join(draw.choices(syllables, k=3)) for _ in range(40)]
        low, toxic = k % 5 == 0, k % 3 == 0
        if toxic:
            words[draw.randrange(40)] = "vilest"
        text = "!! ".join(words).upper() if low else " ".join(words)
        rows.append((k, text, "ab"[k % 2], 1 - int(low), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    known = docs.where("doc_id < 160")
    good = quality.score_quality(docs, quality.fit_quality(docs, known)).select("row.*", "found.score")
    bad = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).select("row.*", "found.*")
    named = language.identify_language(docs, language.fit_languages(known)).select("row.*", "found.*")
    assert all((r.score >= 0.5) == r.quality for r in good.where("doc_id >= 160").collect())
    for r in bad.where("doc_id >= 160").collect():
        assert (r.score >= 0.7) == r.toxic
        assert r.places == [k for k, w in enumerate(PLAIN.findall(r.text.lower())) if w == "vilest"]
    assert all(r[2] == r[5] for r in named.where("doc_id >= 160").collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -"), (4, "—")], "doc_id long, text string")
    model = language.fit_languages(known)
    assert {r.lang for r in language.identify_language(odd, model).select("found.lang").collect()} == {"und"}
    empty = quality.fit_quality(none, known.where("false"))
    assert {r[0] for r in quality.score_quality(odd, empty).select("found.score").collect()} == {0.5}


def made_up_family(count, shared, changed, seed=6):
    """Texts that have all but ``changed`` of their words in common, in places of their own."""
    draw = random.Random(seed)
    words = [f"n{k}" for k in range(shared)]
    return [" ".join(f"x{d}" if k in places else w for k, w in enumerate(words)) for d in range(count) for places in [set(draw.sample(range(shared), changed))]]


@pytest.mark.parametrize(("changed", "block"), [(1, 8), (2, 1000), (2, 8)])
def test_links_grow_with_the_members_of_a_group_not_their_pairs(spark, monkeypatch, changed, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts, written = made_up_family(60, 200, changed), []
    links = near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda *a: written.append(links(*a)) or written[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = near_dedup.near_duplicate_components(docs).collect()
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    parent = list(range(len(texts)))
    for _ in texts:  # spread the smallest id along all links
        for a in range(len(sets)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert {r.id: r.component_id for r in found} == dict(enumerate(parent))
    # Copies with two changed words are similar but not linked; 1,770 pairs look alike in each case.
    assert sum(w.count() for w in written) < 6 * len(texts)


def test_near_copies_leave_other_texts_under_the_same_id(spark):
    first, copy, other = made_up_family(1, 80, 0)[0], made_up_family(1, 80, 1)[0], "something else entirely that nobody copied"
    docs = spark.createDataFrame([(1, first), (2, copy), (2, other), (3, None), (3, None)], "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, first), (2, other), (3, None), (3, None)], key=str)
