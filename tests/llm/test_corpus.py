"""Corpus operators on small made-up texts, against direct computations."""

import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerguard.llm import (
    decontamination,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    sharding,
    token_files,
)

PROSE = "the quick brown fox jumps over a lazy dog while seven grey birds watch from an old stone wall near the river"
# Made-up rows: null and empty texts, copies, clashing column names, odd white space, and a long text.
ROWS = [
    (1, PROSE, "a"), (2, PROSE, "a"), (3, PROSE.replace("lazy", "sleepy"), "b"), (4, None, None), (5, "", "b"),
    (6, " \t\n ", "a"), (7, "One two  three\n\n four. ", "c"), (8, "word " * 30000, "a"), (9, "Été \U0001f600 it's 3,5 a,b.", None),
]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({"size": F.lit("x"), "key": F.lit(1), "part": F.lit(2), "words": F.lit(0)})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_shards_are_contiguous_and_even(spark, empty):
    rows = [(i, "x" * (i % 50)) for i in range(1000)] + [(7, "x" * 7), (None, None)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    assert len(placed) == len(rows)
    ordered = sorted(placed, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id or -1 for r in ordered] == sorted((i if i is not None else -1) or -1 for i, _ in rows)
    sizes = [sum(r["size"] for r in placed if r.shard == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 100
    assert all(r.text_crc32 == zlib.crc32(b"x" * (r["size"] - 1)) for r in placed)
    assert sharding.assign_shards(empty).count() == 0


def test_personal_data_spans(spark):
    # Made-up personal data: 4111... passes the Luhn check, GB82... the mod-97 one.
    text = "\U0001f600 mail a.b@c-d.example.org, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 or 4111 1111 1111 1112; " \
           "call +1 (202) 555-0147, iban GB82 WEST 1234 5698 7654 32; ssn 123-45-6789, part 123-45-6789"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "9" * 50000 + "@")], "doc_id long, text string"))
    spans = by_id(found)
    values = [(s.kind, s.value) for s in spans[1].spans]
    assert values[:6] == [("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                          ("phone", "+1 (202) 555-0147"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]
    assert all(text[s.start:s.end] == s.value for s in spans[1].spans)
    assert spans[2].spans == [] and spans[3].spans == []


def test_quality_measures_and_verdict(docs, empty):
    rows = by_id(quality.apply_quality_rules(docs, sample_fraction=0.5))
    assert rows[1].kept and not rows[4].kept and not rows[8].kept
    assert (rows[8].n_words, rows[8].n_repeat_words, rows[7].word_chars) == (30000, 30000, 17)
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.apply_quality_rules(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = by_id(near_duplicates.near_duplicate_groups(docs))
    prints = {i: near_duplicates.simhash(text.encode() if text else None) for i, text, _ in ROWS}
    group = {i: min(j for j in prints if (prints[i] ^ prints[j] & (1 << 64) - 1).bit_count() <= 3 or prints[i] == prints[j]) for i in prints}
    assert {i: r.fingerprint for i, r in rows.items()} == prints
    assert rows[2].component_id == 1 and rows[5].component_id == 4 and rows[6].component_id == 4
    assert all(rows[i].component_id <= group[i] for i in rows)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_one_row_of_each_group_stays(spark, docs, empty):
    # Copies with unique, repeated and null keys; each text must stay once.
    texts = {name: f"{PROSE} {name}" + " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
    rows = [(1, "a"), (2, "a"), (3, "b"), (3, "b"), (3, "a"), (None, "c"), (None, "c"), (None, "d"), (7, "d"), (8, "e"), (8, "e"), (8, "c")]
    table = spark.createDataFrame([(i, texts[name], name) for i, name in rows], SCHEMA)
    assert sorted(r.source for r in near_duplicates.without_near_duplicates(table).collect()) == list("abcde")
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and 2 not in by_id(kept) and 5 not in by_id(kept)
    assert near_duplicates.without_near_duplicates(empty).count() == 0


def test_masks_cover_every_three_bits():
    masks = near_duplicates.covering_masks(3)
    rng = np.random.default_rng(0)
    for _ in range(3000):
        bits = sum(1 << int(i) for i in rng.choice(64, 3, replace=False))
        assert any(mask & bits == 0 for mask in masks)


def test_crowded_buckets_lose_no_link(spark):
    # A path of fingerprints, each three bits from the one before it.
    prints = [0]
    for i in range(0, 60, 3):
        prints.append(prints[-1] | 7 << i)
    found = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3, limit=4)
    assert {(min(a, b), max(a, b)) for a, b in found.collect()} == set(zip(prints, prints[1:]))


def test_mix_meets_targets(spark, empty):
    rows = [(i, "w " * (i % 90), "abc"[i % 3] if i % 7 else None) for i in range(900)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=8, shards=5).collect()
    assert len(mix) == len(rows) and all(r.taken <= 3 * r["size"] and r.taken == sum(p.words for p in r.pieces) for r in mix)
    source = {i: name for i, _, name in rows}
    for name in set(source.values()):
        own = [r for r in mix if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    assert mixing.mix_sources(empty).count() == 0


def test_apportionment_gives_seats_one_by_one():
    targets, held = np.array([53.0, 24.0, 23.0, 0.5]), np.zeros(4, int)
    for seats in range(1, 60):
        held[np.argmax(targets / (2 * held + 1))] += 1
        assert mixing.apportion(targets, seats).tolist() == held.tolist()


def test_mixed_documents_repeat_and_cut(spark):
    docs = spark.createDataFrame([(1, " a  b\nc d", "s"), (2, "e", "s")], SCHEMA)
    mix = spark.createDataFrame([(1, 4, 6), (2, 1, 0)], "doc_id long, size long, taken long")
    assert sorted(r.text for r in mixing.mixed_documents(docs, mix).collect()) == [" a  b\nc d", "a  b\n"]


def test_licenses(spark, empty):
    mit = licenses.NOTICES["MIT"]
    rows = [(1, f"{PROSE} licensed under the GNU  General Public License, Version 3. {PROSE}"), (2, f"{PROSE}\n{mit.replace('charge', 'cost')}"),
            (3, "Licensed under CC BY-NC 4.0."), (4, None), (5, "Licensed under nothing at all")]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "GPL-3.0"), (2, "MIT"), (3, "CC-BY-NC-4.0")}
    assert licenses.find_licenses(empty).count() == 0


def test_benchmark_leaks(spark, docs, empty):
    item = "which small harbour town did the famous painter visit every summer before he moved north answer port amber"
    texts = [(1, f"{PROSE} {item.upper()} {PROSE}"), (2, f"{PROSE} {item.replace('famous', 'great').replace('small', 'tiny')} {PROSE}"), (3, PROSE), (4, None)]
    texts += [(i, " ".join(PROSE.split()[i % 9:])) for i in range(100, 300)]  # what makes the passage's words rare
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "  ")], "item_id long, text string")
    found = decontamination.find_benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 10)}
    assert decontamination.find_benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_benchmark_leaks(empty, benchmark).count() == 0


def test_copies_are_found_in_a_large_benchmark(spark):
    # 300 made-up passages take two latent spaces; each stands once, word for word, in a longer text.
    rng = np.random.default_rng(9)
    words = np.array([f"w{i}" for i in range(3000)])
    odds = 1 / np.arange(1, 3001)

    def prose(length):
        return " ".join(rng.choice(words, length, p=odds / odds.sum()))

    passages = [prose(int(rng.integers(15, 60))) for _ in range(300)]
    texts = [f"{prose(60)} {passage} {prose(60)}" for passage in passages] + [prose(150) for _ in range(50)]
    table = spark.createDataFrame([(i if i % 2 else None, text) for i, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_leaks(table, benchmark).collect()}
    assert sum((i, i) in found for i in range(1, 300, 2)) >= 0.99 * 150
    kept = decontamination.without_benchmark_leaks(table, benchmark)
    assert kept.columns == table.columns and 50 <= kept.count() <= 53


def test_model_scores(spark, docs, empty):
    rows = by_id(language_model.score_texts(docs))
    assert rows[4].n_tokens == 1 and rows[8].n_tokens == 30001 and all(r.score < 0 for r in rows.values())
    # Held-out texts of a small made-up language are likelier under pairs of words than word by word.
    rng = np.random.default_rng(1)
    texts = [(i, " ".join(f"w{(start + k) % 40}" for k in range(30))) for i, start in enumerate(rng.integers(0, 40, 400))]
    scored = language_model.score_texts(spark.createDataFrame(texts, "doc_id int, text string")).where("held_out")
    base, model = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert model > 0.5 * base
    assert language_model.score_texts(empty).count() == 0


def test_token_files_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows, start = by_id(token_files.token_digest(token_files.write_token_shards(docs, path, end_id=2))), 0
    for key, text, _ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (rows[key].start, rows[key].n_tokens, rows[key].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.token_digest(token_files.write_token_shards(empty, path, end_id=2)).count() == 0


def test_special_tokens_spelled_out(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["a b <|endoftext|> c", "<|endoftext|>", "a<|endoftext|>b c d"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(token_files.token_digest(token_files.write_token_shards(table, path, end_id=2)))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert 50256 in ids and (rows[i].n_tokens, rows[i].ids_crc32) == (len(ids), zlib.crc32(ids))


def test_wavelet_matrix_lookups():
    numbers = np.random.default_rng(2).integers(0, 50, 3000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.build(numbers, 6)
    assert (matrix.numbers() == numbers).all()
    for n in range(0, 50, 7):
        places = np.flatnonzero(numbers == n)
        assert matrix.count(n) == len(places) and matrix.count(n, 1001) == (numbers[:1001] == n).sum()
        assert matrix.find(n, 3) == places[3] and matrix.access(int(places[3])) == n


def test_page_text(spark):
    def page(i):
        return (i, f"https://a.example/{i}", f"<html><head><title>T</title></head><body><div>Site name</div><nav>Menu {i}</nav><article><h1>Head {i}</h1>"
                f"<p>Same\n line &amp; all<p>Own <b>text</b>{i}<div class='comments'>Nice {i}</div></article><div>Part {i} of the frame</div></body></html>")
    plain = [(20, None, None), (21, "b", ""), (22, "https://b.example", "<div><div>Body of a page &lt;x</div><script>1</script></div><p")]
    rows = {r.page_id: r.text for r in page_text.extract_main_text(
        spark.createDataFrame([page(i) for i in range(8)] + plain, "page_id long, url string, html string")).collect()}
    assert rows[3] == "Head 3\nSame line & all\nOwn text3"
    assert (rows[20], rows[21], rows[22]) == ("", "", "Body of a page <x")
    assert not re.search("Menu|Nice|frame", "".join(rows.values()))


ARTICLE = "<section><h2 id='related-work'>Related work</h2><p>A first sentence with a <span class='social'>marked</span> word.</section>" \
          "<div>A second part of the article.</div>"
ARTICLE_TEXT = "Related work\nA first sentence with a marked word.\nA second part of the article."


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{}<div class='sidebar'>Side</div></body>", "<article class='social'>{}</article><div>Foot</div>",
    "<div class='content with-nav'>{}</div><div class='ad-box'>Buy</div>", "<body><form action='/'>{}</form><nav>Menu</nav></body>",
    "<script>" + "var a = 1; " * 50 + "</script><div class='widget'>{}</div>",
])
def test_frames_around_an_article_keep_it(page):
    assert page_text.main_text(page.format(ARTICLE), set()) in (ARTICLE_TEXT, ARTICLE_TEXT + "\nFoot")


def test_copies_of_a_page_are_no_template(spark):
    pages = [(i, f"https://a.example/?from={i}", f"<body><div>{PROSE}</div><ul><li>One</ul><section>Two</section></body>") for i in range(8)]
    pages += [(i, f"https://b.example/{i}", f"<body><p>Page {i} {PROSE}<ul><li>One</ul></body>") for i in range(10, 18)]
    rows = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.text for r in rows if r.page_id < 10} == {f"{PROSE}\nOne\nTwo"}
    assert {r.text for r in rows if r.page_id >= 10} == {f"Page {i} {PROSE}" for i in range(10, 18)}


def test_broken_pages_take_seconds():
    start = time.process_time()
    for page in ("<div>a" * 150_000, "<div>" * 100_000 + "</p></div>" * 50_000 + "b", "<p>c" * 200_000 + "</div>" * 100_000):
        assert page_text.main_text(page, set()) and page_text.subtree_hashes(page)
    assert time.process_time() - start < 60
