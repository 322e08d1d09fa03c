"""The corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import (
    chat, exact_dedup, language_id, line_dedup, mixing, packing, quality_model, quality_rules, simhash, url_filter, word_model,
)
from storepulse.llm.queries import tokenizer_file
from storepulse.sources.sinks import Scratch

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, target string, kept string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
NOTICE = "This notice stands under every page of the site."


def _rows():
    """Made-up documents: copies, near copies, shared lines, nulls, a repeated row and a long text."""
    rng = np.random.default_rng(5)
    english, german = "the and of in thing ation water over under river stone".split(), "der und die ung keit schön über straße haus wald".split()
    write = lambda words, n: " ".join(rng.choice(words, n))
    rows = []
    for i in range(40):
        words, lang = (english, "en") if i % 2 else (german, "de")
        rows.append((i, write(words, 30 + i) + "\n" + (NOTICE if i % 3 == 0 else write(words, 9)), lang, f"s{i % 4}"))
    rows += [(40, rows[3][1].upper(), "en", "s0"), (41, rows[3][1] + " end", "en", "s0"), (42, None, "en", None), (43, "", None, "s1"),
             (44, " \t\n", "en", "s1"), (45, write(english, 9000), "en", "s2"), (46, "Ärger 123 İstanbul don't, U.S. naïve…!", None, None),
             rows[5], (None, "no number here at all", "en", "s3"), (47, "a b c d e f g h " * 30, "en", "s0")]
    return [(*r, len(r[1] or ""), "x", "y", "z") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(docs, nothing):
    groups = defaultdict(list)
    for doc, text, *_ in _rows():
        groups[_lower(text)].append(doc)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(_rows())
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (doc, max((d for d in ids if d is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for doc in ids)
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_chunks_follow_content():
    data = np.frombuffer(os.urandom(50_000), np.uint8)
    cuts = exact_dedup.cut_points(data, 8)
    moved = exact_dedup.cut_points(np.concatenate([data[:40], data]), 8)
    assert set(cuts[cuts > 32] + 40) <= set(moved)
    bounds = exact_dedup.chunk_bounds(0, 1000, [10, 300, 310], 64, 256)
    assert bounds == [256, 300, 556, 812, 1000]


def test_near_duplicates(docs, nothing):
    prints = {}
    rows = _rows()
    for doc, text, *_ in rows:
        words = WORDS.findall(_lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        import xxhash
        values = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))
    root = {p: p for p in prints.values()}
    for _ in root:
        for a, b in itertools.permutations(root, 2):
            if (a ^ b).bit_count() <= 2:
                root[a] = min(root[a], root[b])
    first = {}
    for doc, p in prints.items():
        if doc is not None:
            first[root[p]] = min(first.get(root[p], doc), doc)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert int(r.fingerprint, 16) == prints[r.doc_id] and r.component_id == first.get(root[prints[r.doc_id]])
    assert simhash.near_duplicates(nothing).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, *first.values()])


def test_one_row_of_each_group_stays(spark):
    """Made-up rows: 1 names two different texts, and two equal texts have no doc_id."""
    texts = ["the river runs under the old stone bridge", "nobody reads the paper on a monday", "seven boats left the harbour at noon"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0])],
                                 "doc_id bigint, text string")
    for kept in (simhash.drop_near_duplicates(docs), exact_dedup.drop_exact_duplicates(docs)):
        assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)]
    found = {r.node: r.root for r in simhash.smallest_reachable(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(50)}


def test_shared_lines(docs, nothing):
    holders = defaultdict(set)
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    for doc, text, *_ in _rows():
        if doc is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc)
    found = line_dedup.drop_shared_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    texts = dict(r[:2] for r in _rows())
    for r in found.collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if r.doc_id is None or len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r.doc_id]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_quality_measures(docs, nothing):
    texts = dict(r[:2] for r in _rows())
    found = quality_rules.quality_verdicts(docs).collect()
    assert len(found) == len(_rows())
    for r in found:
        text = texts[r.doc_id] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality_rules.quality_verdicts(nothing).count() == 0
    left = quality_rules.drop_low_quality(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(r.doc_id for r in found if r.kept)


def test_quality_limits_follow_the_group(spark):
    """Marks are usual in source ``code`` and odd in source ``news``."""
    plain = " ".join(f"w{i}" for i in range(30))
    marked = " ".join(f"<w{i}>" for i in range(30))
    rows = [(i, plain + f" {i}", "en", "news") for i in range(150)] + [(i, marked + f" {i}", "en", "code") for i in range(200, 350)]
    rows.append((999, marked, "en", "news"))
    found = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert [r.doc_id for r in found.filter("not kept").collect()] == [999]


def test_quality_limits_hold_in_a_source_with_much_junk(spark):
    """Made-up junk is 40 % of the only source; none of it may set the limit that it is judged by."""
    words = lambda i, end: " ".join(f"w{i}x{j}{end}" for j in range(30))
    rows = [(i, words(i, "###" if i % 5 < 2 else ""), "en", "web") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    clean = {i for i in range(300) if i % 5 >= 2}
    assert {r.doc_id for r in quality_rules.quality_verdicts(docs).filter("kept").collect()} == clean
    assert {r.doc_id for r in quality_rules.drop_low_quality(docs).collect()} == clean


def test_quality_model_finds_noise(spark, nothing):
    rng = np.random.default_rng(3)
    syllables = "ra to mi len sor ka du ve".split()
    clean = lambda: " ".join("".join(rng.choice(syllables, 3)) for _ in range(60))
    noise = lambda: "".join(rng.choice(list("XQ#%&!zjw79"), 400))
    rows = [(i, clean(), "en") for i in range(80)] + [(100 + i, noise(), "en") for i in range(5)] + [(200, None, None), (201, "ra", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    good = docs.filter("doc_id < 40").select("doc_id")
    kept = {r.doc_id: r.kept for r in quality_model.classify(docs, good).collect()}
    assert {d for d, k in kept.items() if not k} == {100, 101, 102, 103, 104, 200}
    assert quality_model.classify(nothing, good).count() == 0


def test_quality_model_reads_word_order(spark):
    """Made-up sentences follow a fixed order of words; the same words shuffled are not ordinary text."""
    rng = np.random.default_rng(4)
    slots = [[f"{a}{b}" for b in "rato mile sonk kard duve lipa".split()] for a in "ka mu ti so re".split()]
    write = lambda: [str(rng.choice(slot)) for _ in range(30) for slot in slots]
    rows = [(i, " ".join(write()), "en") for i in range(80)]
    rows += [(100 + i, " ".join(rng.permutation(write())), "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = quality_model.classify(docs, docs.filter("doc_id < 60").select("doc_id"))
    assert {r.doc_id for r in found.filter("kept").collect()} == set(range(80))


def test_word_scores_are_the_same_in_any_number_of_parts(spark):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice("ra to mi len sor ka du ve".split(), 30)), i % 2 + 1) for i in range(12)] + [(20, None, 1), (21, "new words", 2)]
    texts = spark.createDataFrame([*rows, rows[3]], "key bigint, text string, half bigint")
    spelling = lambda words: np.array([-2.0 * len(w) for w in words])
    with Scratch(spark, "parts") as scratch:
        values = word_model.word_values(texts.filter("key < 9"), quality_model.discounts, scratch)
        whole, dealt = ({r.key: (r.l0, r.l1, r.l2) for r in word_model.log_likelihoods(texts, spelling, values, parts).collect()} for parts in (1, 4))
    assert whole.keys() == dealt.keys() == {r[0] for r in rows}
    assert np.allclose([whole[k] for k in sorted(whole)], [dealt[k] for k in sorted(whole)], rtol=1e-9)


def test_model_probabilities_sum_to_one(spark):
    texts = spark.createDataFrame([("abcabcabd xyz",), ("hello there",), (None,)], "text string")
    table = np.exp(quality_model.log_probabilities(texts, 3)).reshape(-1, 64)
    assert np.allclose(table.sum(1), 1, atol=1e-3)


def test_mixture(docs, nothing):
    documents, pieces = mixing.mix(docs, block_words=64)
    taken = Counter()
    for r in pieces.collect():
        taken[r.row] += r.words
    rows = documents.collect()
    assert len(rows) == len(_rows())
    by_source = defaultdict(lambda: [0, 0.0, 0])
    for r in rows:
        assert 0 <= taken[r.row] <= 2 * r.size
        by_source[r.source][0] += taken[r.row]
        by_source[r.source][1:] = r.target, r.source_size
    total = sum(len(WORDS.findall(t or "")) for _, t, *_ in _rows())
    # By hand: weights in name order with null last, and what a full source leaves goes to the others.
    weight = dict(zip(["s0", "s1", "s2", "s3", None], [3, 1, 2, 3, 1]))
    full, left = set(), 1.5 * total
    while True:
        level = left / sum(w for s, w in weight.items() if s not in full)
        over = {s for s, w in weight.items() if s not in full and level * w > 2 * by_source[s][2]}
        if not over:
            break
        full |= over
        left = 1.5 * total - sum(2 * by_source[s][2] for s in full)
    for source, (words, target, size) in by_source.items():
        assert target == pytest.approx(2 * size if source in full else level * weight[source])
        assert abs(words - target) <= 1
    assert mixing.mix(nothing)[0].count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_mixed_documents_alternate(spark):
    """Sources that lie one after the other are interleaved, and no document stands next to its own repeat."""
    rows = [(i, f"w{i} " * 20, "abc"[i // 200]) for i in range(600)] + [(None, f"v{i} " * 20, "c") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = [(r.text, r.source) for r in mixing.mixed_documents(docs).collect()]
    documents, pieces = mixing.mix(docs)
    begun = pieces.filter("first_word = 0").groupBy("row").count().join(documents, "row")
    assert Counter(s for _, s in found) == Counter({r.source: r.n for r in begun.groupBy("source").agg(F.sum("count").alias("n")).collect()})
    places = defaultdict(list)
    for at, (text, _) in enumerate(found):
        places[text].append(at)
    assert max(map(len, places.values())) == 2
    assert min(p[1] - p[0] for p in places.values() if len(p) == 2) > 100
    whole = Counter(s for _, s in found)
    for start in range(0, len(found) - 60, 60):
        part = Counter(s for _, s in found[start:start + 60])
        assert all(abs(part[s] / 60 - whole[s] / len(found)) < 0.1 for s in "abc")


def test_schedule_is_even(spark):
    sizes = spark.createDataFrame([("a", 6000), ("b", 6000), ("c", 6000)], "source string, size bigint")
    slots = mixing.schedule(mixing.source_targets(sizes), 600).toPandas().sort_values("slot")
    assert sorted(slots[slots.source_no == 0]["rank"]) == list(range((slots.source_no == 0).sum()))
    share = (slots.source_no == 1).to_numpy().reshape(10, -1).mean(1)
    assert max(share) - min(share) < 0.06


def test_chat_keeps_only_whole_conversations(spark):
    """Made-up chat turns: 1 and 2 are snapshots of 3, and 4 repeats 3."""
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    rows = [(c, i, *turns[i]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for i in range(n)]
    rows += [(5, 0, "user", "hello"), (5, 0, "user", "hello"), (6, None, None, None), (None, 0, "user", "lost")]
    found = {r.conv_id: r for r in chat.render_conversations(spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in found.items()} == {3: (3, 2), 5: (1, 1), 6: (1, 1)}
    assert found[3].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                             "<|im_start|>user\nbye <| im_end |><|im_end|>\n")


def test_languages(docs, nothing):
    found = {r.doc_id: r for r in language_id.identify_languages(docs, docs.filter("doc_id < 20")).collect()}
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") for i in range(20, 40))
    assert found[42].lang_pred == found[43].lang_pred == found[44].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify_languages(docs, nothing).filter("lang_pred <> 'und'").count() == 0


def test_phrases_are_longest_matches():
    model = language_id.LanguageModel({"x": ["abcabd"], "y": ["dcba"]})
    def phrases(text, sample):
        n = 0
        while text:
            k = max((k for k in range(1, len(text) + 1) if text[:k] in sample), default=1)
            text, n = text[k:], n + 1
        return n
    texts = ["abcab", "dcbdcb", "bdabd", "q", "aqa"]
    assert model.phrases(texts)[0].tolist() == [[phrases(t, "abcabd"), phrases(t, "dcba")] for t in texts]


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = packing.pack(docs, tokenizer_file()).collect()
    have, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        have[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for doc, text, *_ in _rows():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        times = 2 if doc == 5 else 1
        assert b"".join(b for _, b in sorted(have[doc])[::times]) == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(nothing, tokenizer_file()).count() == 0


def test_short_texts_fill_their_sequences(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the of").alias("text")).coalesce(1)
    rows = packing.pack(docs, tokenizer_file()).collect()
    used = Counter()
    for r in rows:
        used[r.sequence_id] += r.length
    assert len(rows) == 3000 and max(used.values()) <= 2048
    assert len(used) == -(-sum(used.values()) // 2046)


def test_urls(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    urls = ["http://example.org/es/1", "https://a.Example.org/es/x?y", "http://org/", "http://myexample.org/es/", "http://b.com/de/2#t",
            "http://b.com/fr", "http://b.com", "nothing", None, "http://x.org"] + [f"http://h{i}.com/de/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = {r.page_id: r for r in url_filter.filter_urls(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(10)] == [
        ("example.org/es/", "block"), ("example.org/es/", "block"), ("org/", "allow"), ("org/", "allow"), ("com/de/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert all(found[i].rule == "com/de/" for i in range(10, 310))


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    levels = url_filter.build_cascade(universe, universe.filter("key % 7 = 0"))
    keys = universe.select("key", *[h.alias(n) for h, n in zip(url_filter.hashes(F.col("key")), ("one", "two"))]).toPandas()
    inside = url_filter.member(levels, keys["one"].to_numpy(), keys["two"].to_numpy())
    assert (inside == (keys["key"].astype(int) % 7 == 0)).all() and len(levels) > 1
