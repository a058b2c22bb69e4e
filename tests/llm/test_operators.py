"""Corpus operators against plain versions, on small rows that include odd ones.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import (
    license_scan,
    line_spread,
    near_duplicates,
    packing,
    phrase_index,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
    warc,
)
from tests.llm import plain

SCHEMA = "doc_id long, text string, source string, lang string, shard string, n_words string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefgh") + str(pick.randrange(60)) for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 200)
    chain = base.split()
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, base), (5, base), (5, base), (6, base.upper()),
        (7, " ".join(chain[:-6] + ["x", "y"])), (8, " ".join(chain[6:-6] + ["z"])),
        (9, "All rights reserved. CC-BY cc by\nCC by, General PUBLIC\nlicense"),
        (10, prose(2, 30_000)), (11, "one"), (12, "One"), (13, "é É ## a\x1cb  c \n\n c \n c "),
        (14, prose(3, 60) + " " + " ".join(chain[20:40])), (15, "a b c " * 40),
        (16, "This work is licensed under the GNU General Public License, version 3.\nrest"),
        (17, "<|endoftext|> x  \n y"), (None, prose(4, 20))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows; two columns carry names that operators also produce."""
    return spark.createDataFrame(
        [(i, t, None if n % 5 == 0 else f"s{n % 3}", "en", "own", "own")
         for n, (i, t) in enumerate(odd_texts())], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_licence_phrases_and_templates(docs, empty):
    found = license_scan.scan_licenses(docs)
    assert rows(found, "doc_id", "n_words", "n_base", "first_word", "last_word",
                F.array_join("base", ",")) == sorted(
        ((i, *plain.phrases(t)) for i, t in odd_texts()), key=repr)
    assert found.where("doc_id = 16").first().labels == ["gpl", "gpl-3.0"]
    assert license_scan.scan_licenses(empty).isEmpty()


def test_licence_notices_wrapped_over_lines(spark):
    notices = [(label, "\n * ".join(textwrap.wrap(f"{prose(1, 9)} {text}. {prose(2, 90)}", width)))
               for label, text in license_scan.TEMPLATES for width in (25, 70)]
    notices.append((None, f"Released\n{prose(3, 9)}\nunder the MIT License"))
    notices.append((None, f" {prose(3, 200)} ".join("Released under the MIT License".split())))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(notices)],
                                 "doc_id long, text string")
    found = {r.doc_id: set(r.labels) - {"gpl"} for r in license_scan.scan_licenses(docs).collect()}
    assert found == {i: {label} - {"gpl", None} | ({"cc-by"} if "cc-by" in str(label) else set())
                     for i, (label, _) in enumerate(notices)}


def test_quality_counts_and_order_of_rules(docs, empty):
    rules = quality_rules.plan([t and t.encode() for _, t in odd_texts()])
    found = quality_rules.judge(docs, rules)
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed") == sorted(
        ((i, *plain.quality(t)) for i, t in odd_texts()), key=repr)
    assert found.where("base_failed and kept").isEmpty()
    again = quality_rules.judge(docs, rules[::-1])
    assert rows(found, "doc_id", "kept") == rows(again, "doc_id", "kept")
    assert quality_rules.judge(empty, rules).isEmpty()


def test_cheap_rules_that_reject_much_come_first():
    ticks = iter([0, 1, 1, 11])
    slow, fast = (quality_rules.Rule(n, lambda s: s.n_words < 3) for n in ("slow", "fast"))
    assert quality_rules.plan([b"a"], [fast, slow], lambda: next(ticks)) == [fast, slow]


def test_near_duplicate_groups_match_all_pairs(docs, empty):
    known = [(i, t) for i, t in odd_texts() if i is not None]
    expected = {(i, *x) for i, x in plain.groups(known, 4).items()}
    found = near_duplicates.near_duplicates(docs, width=4)
    assert set(rows(found.where("doc_id is not null"), "doc_id", "n_shingles",
                    "component_id")) == expected
    assert near_duplicates.near_duplicates(empty).isEmpty()


def test_few_similar_pages_among_many_of_one_template(spark):
    template = prose(5, 34)
    texts = [f"{template} {prose(100 + i, 10 if i < 9000 else 2)}" for i in range(9003)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs)
    assert {r.doc_id: r.component_id for r in found.collect()} == {
        i: min(i, 9000) for i in range(9003)}


def test_signatures_estimate_similarity():
    pick = np.random.default_rng(5)
    errors = []
    for size in (10, 100, 2000):
        for _ in range(40):
            own = pick.integers(0, 2**63, 3 * size).astype(np.uint64)
            a, b = own[:2 * size], own[size:]
            same = near_duplicates.signature(a) == near_duplicates.signature(b)
            errors.append(same.mean() - 1 / 3)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.05


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100 + i, 100) for i in range(1, 30)] + [(129, 200)]
    found = near_duplicates.components(spark.createDataFrame(links, "a long, b long").repartition(7))
    assert {r.node: r.component for r in found.collect()} == {
        **{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 200: 100}


def test_contamination_matches_plain_search(docs, empty, spark):
    chain = prose(1, 200).split()
    items = [(1, " ".join(chain[20:40])), (2, "one"), (3, None), (4, ""), (1, "a b c a b c"),
             (None, "one"), (10, " ".join(chain[18:33]).upper())]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = phrase_index.contamination(docs, tests)
    assert rows(found, "doc_id", "n_words", "n_hit", F.size("items"),
                F.sha2(F.array_join("items", ","), 256), "contaminated") == sorted(
        plain.contamination(odd_texts(), [x for x in items if x[0] is not None]), key=repr)
    blocks = phrase_index.contamination(docs, tests, block_bytes=50)
    same = ["doc_id", "n_words", "n_hit", "items", "near_items", "contaminated"]
    assert rows(blocks, *same) == rows(found, *same)
    assert phrase_index.contamination(empty, tests, block_bytes=50).isEmpty()
    assert phrase_index.contamination(empty, tests).isEmpty()
    assert phrase_index.contamination(docs, tests.where("false")).where("n_hit > 0").isEmpty()


def test_curve_visits_neighbours(spark):
    cells = spark.range(4096).selectExpr("id & 15 x", "(id >> 4) & 15 y", "id >> 8 z")
    walk = cells.select("x", "y", "z", sharding.hilbert_index(
        [F.col(c).cast("int") for c in "xyz"], 4).alias("rank")).orderBy("rank").collect()
    assert [r.rank for r in walk] == list(range(4096))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1
               for a, b in zip(walk, walk[1:], strict=False))


def test_shards_hold_every_row_once(docs, empty):
    found = sharding.hilbert_shards(docs, 4).collect()
    assert sorted((r.doc_id, r.text, r.n_words) for r in found if r.text and r.doc_id) == sorted(
        (i, t, "own") for i, t in odd_texts() if t and i)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.hilbert_shards(empty).isEmpty()


def test_one_odd_value_does_not_hide_the_others(spark):
    sites = [""] + [f"https://site{i % 40:02}.example/page" for i in range(1599)] + [None] * 10
    docs = spark.createDataFrame([(s,) for s in sites], "source string").repartition(5)
    cuts = sharding.text_cuts(docs, "source", 8)
    assert len(cuts) == 7 and cuts == sorted(cuts)
    sizes = [sum(a <= (s or "") < b for s in sites)
             for a, b in zip(["", *cuts], [*cuts, "~"], strict=True)]
    assert max(sizes) - min(sizes) <= 80  # two sites


def test_shared_lines_stay_once(spark, empty):
    shared, own = prose(7, 60), prose(8, 20)
    docs = spark.createDataFrame(
        [(3, f"{shared}\n{own}", "a"), (1, f"short line\n{shared} ", "b"), (2, shared, "c"),
         (4, f"{own}x\nshort line", "a"), (4, f"{own}x\nshort line", "a"), (5, None, None)],
        "doc_id long, text string, source string")
    found = line_spread.remove_spread_lines(docs)
    assert rows(found, "doc_id", "text", "n_removed") == sorted([
        (1, f"short line\n{shared} ", 0), (2, "", 1), (3, own, 1), (4, f"{own}x\nshort line", 0),
        (4, f"{own}x\nshort line", 0), (5, None, 0)], key=repr)
    assert line_spread.remove_spread_lines(empty).isEmpty()


def test_packed_pieces_give_back_every_id(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, 64)
    texts, back, run = dict(odd_texts()), {}, []
    for p in pieces.orderBy("sequence_id", "offset").collect():
        assert p.sequence_id * 64 + p.offset == len(run) and len(p.ids) == 4 * p.length
        assert len(back.setdefault(p.doc_id, b"")) == 4 * p.start
        back[p.doc_id] += p.ids
        run += [0] * p.length
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path.replace("tiktoken", "json"))
    assert back == {i: np.array((tokenizer.encode(t, add_special_tokens=False).ids if t else [])
                                + [0], "<u4").tobytes() for i, t in texts.items() if i}
    assert packing.pack(empty, path).isEmpty()


def test_very_long_white_space_is_packed():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000):
        ids = np.frombuffer(packing.token_ids(text, vocabulary), "<u4")
        assert packing.encoding(vocabulary).decode(ids) == text


def test_trie_counts_match_separate_search():
    pick = random.Random(3)
    scores = {bytes([b]): -5.0 for b in b"abc "} | {
        "".join(pick.choices("abc ", k=n)).encode(): -pick.randrange(1, 9) * 1.0
        for n in (2, 3, 4) for _ in range(12)}
    trie = token_counts.ScoreTrie(scores)

    def best(word: bytes) -> tuple[float, int]:
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            table.append(max((table[i][0] + scores[word[i:end]], table[i][1] - 1)
                             for i in range(end) if word[i:end] in scores))
        return table[-1]

    for n in [1, 2, 5, 9, 70, 200] * 20:
        word = "".join(pick.choices("abc ", k=n)).encode()
        assert trie.count(word) == -best(word)[1]


def test_token_counts_of_odd_rows(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scores = token_counts.zipf_scores(path)

    def tokens(word: bytes) -> int:
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            table.append(max((table[i][0] + scores[word[i:end]], table[i][1] - 1)
                             for i in range(end) if word[i:end] in scores))
        return -table[-1][1]

    texts = [(i, [b" " + w for w in (t or "").encode().split()]) for i, t in odd_texts()]
    known = {w: tokens(w) for _, words in texts for w in words}
    assert rows(token_counts.count_tokens(docs, path), "doc_id", "n_pretokens", "n_tokens") == sorted(
        ((i, len(words), sum(known[w] for w in words)) for i, words in texts), key=repr)
    assert token_counts.count_tokens(empty, path).isEmpty()


def test_words_kept_beside_the_trie_are_bounded(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_HELD", 50_000)
    trie = token_counts.ScoreTrie({b"a": -1.0, b"b": -1.0})
    for i in range(300):
        assert trie.count(b"a" * 900 + f"{i:b}".encode().translate(bytes.maketrans(b"01", b"ab"))
                          ) == 900 + len(f"{i:b}")
    assert sum(map(len, trie.counts)) < 52_000


def test_texts_are_dropped_by_the_first_broken_rule(docs, empty):
    def never(stats):
        raise AssertionError("a later rule ran")

    short = quality_rules.Rule("short", lambda s: s.n_words < 10**9)
    assert quality_rules.without_broken(docs, [short, quality_rules.Rule("never", never)]).isEmpty()
    kept = quality_rules.without_broken(docs, quality_rules.RULES)
    judged = quality_rules.judge(docs, quality_rules.RULES).where("kept")
    assert kept.columns == docs.columns and rows(kept, "doc_id") == rows(judged, "doc_id")
    assert quality_rules.without_broken(empty, quality_rules.RULES).isEmpty()


def test_few_rows_pass_that_are_not_asked_for(spark):
    ids = spark.range(0, 100_000, 50)
    passed = {r.id for r in near_duplicates.likely(spark.range(100_000), "id", ids).collect()}
    assert passed >= set(range(0, 100_000, 50)) and len(passed) < 2100


def test_archives_give_back_every_page(spark):
    html = ["<p>x</p>", "<p>x</p>", None, "", "é" * 100_000, "WARC/1.1\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(3)
    found = warc.read_archives(warc.write_archives(pages, archive_rows=2)).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found) == [
        (0, "revisit", 1), (1, "response", None), (2, "revisit", 3), (3, "response", None),
        (4, "response", None), (5, "response", None)]
    assert {r.page_id: r.payload.decode() for r in found if r.payload is not None} == {
        i: html[i] or "" for i in (1, 3, 4, 5)}
    assert warc.read_archives(warc.write_archives(pages.where("false"))).isEmpty()


def test_archives_of_other_programs_are_read(spark, tmp_path):
    """The records are made up, in the form that crawlers write."""
    page = b"<p>made up</p>"
    answer = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a/\r\n"
        b"Content-Type: application/http; msgtype=response\r\nWARC-Block-Digest: sha256:00\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(answer), answer)]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    listed = spark.createDataFrame([(f"file://{tmp_path}/other.warc.gz",)], "path string")
    info, found = warc.read_archives(listed).collect()
    assert (info.record_type, info.payload_bytes, info.payload) == ("warcinfo", 3, None)
    assert (found.page_id, found.url, found.payload_bytes, bytes(found.payload)) == (
        None, "http://a/", len(page), page)
    assert found.payload_digest == warc.base32_sha1(hashlib.sha1(page).digest())


def test_written_records_have_what_the_format_demands(spark):
    pages = spark.createDataFrame([(1, "http://a/1", "x"), (2, "http://a/2", "x")],
                                  "page_id long, url string, html string").coalesce(1)
    path = warc.write_archives(pages).first().path
    store, inner = warc.file_system(path)
    with store.open_input_stream(inner, compression=None) as archive:
        heads = {h["warc-type"]: h for h, _ in warc.read_records(archive)}
    assert all({"warc-record-id", "warc-date", "content-length"} <= set(h) for h in heads.values())
    assert heads["revisit"]["warc-refers-to"] == heads["response"]["warc-record-id"]


def test_storage_is_never_taken_for_a_local_folder():
    for address in ("dbfs:/x", "wasbs://a@b/x"):
        with pytest.raises(ValueError, match="storage"):
            warc.file_system(address)
    assert warc.file_system("file:/tmp/x")[1] == warc.file_system("file:///tmp/x")[1] == "/tmp/x"


def test_damaged_archives_are_refused():
    block = b"text"
    good = warc.record_bytes({"WARC-Block-Digest": "sha1:" + warc.base32_sha1(b"\0" * 20)}, block)
    with pytest.raises(warc.DamagedArchive, match="digest"):
        list(warc.read_records(io.BytesIO(good)))
    good = warc.record_bytes({"WARC-Type": "resource"}, block)
    assert [b for _, b in warc.read_records(io.BytesIO(good + good))] == [block, block]
    for bad in (good[:-9], gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab\r\n\r\n"),
                zlib.compress(b"x")):
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_records(io.BytesIO(bad)))


def test_voters_outvote_wrong_labels():
    texts = [(prose(i, 40) + (" moron idiot stupid" if i % 4 == 0 else "")).encode() for i in range(400)]
    labels = [None if i % 3 == 0 else int(i % 4 == 0) for i in range(400)]
    labels[4], labels[5] = 0, 1  # wrong
    posterior, *_ = toxicity.weak_labels(texts, labels)
    assert [p > 0.5 for p in posterior] == [i % 4 == 0 for i in range(400)]


def test_toxicity_generalises_to_unlabelled_texts(spark, empty):
    pick = random.Random(1)
    insults = ["moron", "idiot", "grubelach", "grubelung"]  # two of them are in no lexicon
    texts = [(i, (prose(i, 40) + (f" {pick.choice(insults)} {pick.choice(insults)}"
                                  if i % 4 == 0 else "")).encode(), int(i % 4 == 0))
             for i in range(600)]
    model = toxicity.fit([t for _, t, _ in texts[:400]], [y for *_, y in texts[:400]])
    docs = spark.createDataFrame([(i, t.decode(), 9.0) for i, t, _ in texts[400:]]
                                 + [(-1, None, 9.0), (-2, "", 9.0)],
                                 "doc_id long, text string, score double")
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    right = [found[i].predicted == y for i, _, y in texts[400:]]
    assert np.mean(right) > 0.97
    assert found[-1].score == found[-2].score < 0.3
    assert toxicity.score(empty, toxicity.fit([], [])).isEmpty()
