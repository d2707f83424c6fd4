"""Operators against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from wavelore.llm.components import connected_components
from wavelore.llm.decontamination import contaminated_passages, without_contamination
from wavelore.llm.edit_match import best_end
from wavelore.llm.gray_index import GrayIndex
from wavelore.llm.minhash import fingerprint_sql, likeness_sql, with_next
from wavelore.llm.packing import TermIndex, fill_windows
from wavelore.llm.privacy import revealing_terms, sanitised, with_personal_data
from wavelore.llm.sharding import shard_documents, write_shards
from wavelore.llm.simhash import near_fingerprints, simhash
from wavelore.llm.tokens import WordEncoder
from wavelore.llm.toxicity import maximal_segments
from wavelore.llm.url_rules import filter_urls


def test_simhash_counts_shingle_bits():
    text = "A b  c\td É f\na b c"
    words = ["a", "b", "c", "d", "É", "f", "a", "b", "c"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(7)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert simhash(text) % (1 << 64) == expected
    assert simhash(None) == simhash(" \n") == 0


def test_gray_index_finds_all_near_pairs():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres ^ np.uint64(1 << int(b)) for b in rng.integers(0, 64, 12)]))
    buckets = codes % np.uint64(3)
    found = {tuple(sorted((int(a), int(b)))) for x, y in GrayIndex(buckets, codes).pairs(2, 50) for a, b in zip(x, y)}
    near = lambda i, j: buckets[i] == buckets[j] and int(codes[i] ^ codes[j]).bit_count() <= 2
    assert found == {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes)) if near(i, j)}


@pytest.mark.parametrize("max_bucket", [50, 2048])
def test_divided_buckets_lose_no_link(spark, max_bucket):
    rng = random.Random(2)
    codes = {(c ^ 1 << rng.randrange(63)) ^ 1 << rng.randrange(63) for c in [7, 7 << 40] for _ in range(60)}
    links = near_fingerprints(spark.createDataFrame([(c,) for c in codes], "code long"), 3, max_bucket)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    group = {c: c for c in codes}
    for _ in codes:
        group = {c: min(group[d] for d in codes if (c ^ d).bit_count() <= 3) for c in codes}
    assert {c: found.get(c, c) for c in codes} == group


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(50)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(50)}


def test_edit_distance_matches_the_full_table():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(low, 15))) for low in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a):
            following = [i + 1]
            for j, y in enumerate(b):
                following.append(min(row[j] + (x != y), row[j + 1] + 1, following[j] + 1))
            row = following
        assert best_end(a, b) == (min(row), row.index(min(row)))


def test_benchmark_passages_are_found_with_edits(spark):
    item = "Which of these rivers flows through the largest number of capital cities in Europe today"
    edited = item.replace("rivers", "rivrs").replace("today", "todax").upper()
    texts = [f"before  {item}\nafter", f"x {edited} y", item[:60], "nothing of the kind"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated_passages(documents, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(0, 5, 0), (1, 5, 2)}
    assert {(r["start"], r["end"]) for r in found if r["doc_id"] == 0} == {(7, 7 + len(item))}


def test_maximal_segments_follow_their_definition():
    rng = random.Random(4)

    def split(scores, low, high):
        """The best run, then the same on each side of it."""
        runs = [(sum(scores[a:b]), -(b - a), -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        best = max(runs, default=(0,))
        if best[0] <= 0:
            return []
        return split(scores, low, best[3]) + [(best[3], best[4] - 1, best[0])] + split(scores, best[4], high)

    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, -3.0, 2.25, 0.5]) + rng.random() / 1000 for _ in range(rng.randint(0, 12))]
        found = maximal_segments(enumerate(scores), 1.0)
        expected = split(scores, 0, len(scores))
        assert [f[:2] for f in found] == [e[:2] for e in expected]


def test_packing_keeps_every_token_once():
    rng = np.random.default_rng(5)
    documents = [rng.integers(0, 50, n) for n in [1, 5, 300, 40, 7, 64, 64, 1000, 3]]
    pieces = list(fill_windows(documents, 64))
    for d, ids in enumerate(documents):
        own = sorted((start, length) for owner, start, length, _, _ in pieces if owner == d)
        assert [s for s, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(n for _, n in own) == len(ids)
    filled = {}
    for _, _, length, window, offset in pieces:
        assert offset == filled.get(window, 0)
        filled[window] = offset + length
    assert set(list(filled.values())[:-1]) == {64}


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 17)) for i in range(6000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() < 1.03 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    texts = dict(rows)
    assert all(zlib.crc32(texts[r.doc_id].encode()) == r.text_crc32 for r in placed.itertuples())


def test_fingerprints_estimate_overlap(spark):
    words = [f"w{i}" for i in range(1200)]
    pairs = [(k, " ".join(words[:1000]), " ".join(words[k : 1000 + k])) for k in (0, 50, 200, 1000)]
    frame = spark.createDataFrame(pairs, "k int, a string, b string")
    packed = frame.selectExpr("k", f"{fingerprint_sql('a')} AS a", f"{fingerprint_sql('b')} AS b")
    found = {r["k"]: r["s"] for r in packed.selectExpr("k", f"{likeness_sql('a', 'b')} AS s").collect()}
    for k, estimate in found.items():
        same = max(0, 996 - k)
        assert abs(estimate - same / (2 * 996 - same)) < 0.12
    assert found[0] == 1.0


def test_next_document_wraps_around(spark):
    frame = spark.createDataFrame([(i * 7 % 501, f"t{i * 7 % 501}") for i in range(501)], "doc_id long, text string")
    found = {r["doc_id"]: r["next_text"] for r in with_next(frame, ["text"]).collect()}
    assert found == {i: f"t{(i + 1) % 501}" for i in range(501)}


def test_personal_data_positions(spark):
    texts = [
        "é😀 mail a@b.co%c@d.com or x@y@z.org",
        "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4",
        "card 4111-1111 1111 1111 and 4111111111111112 call +1 (375) 555-4393",
        None,
    ]  # made-up addresses and numbers
    found = with_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r["doc_id"]: [(x["kind"], texts[r["doc_id"]][x["start"] : x["end"]]) for x in r["found"]] for r in found}
    assert spans[0] == [("email", "a@b.co"), ("email", "%c@d.com"), ("email", "y@z.org")]
    assert spans[1] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "0001.2.3.4")]
    assert spans[2] == [("card", "4111-1111 1111 1111"), ("phone", "+1 (375) 555-4393")]
    assert spans[3] == []


def test_terms_beside_one_address_alone_are_removed(spark):
    fillers = [f"plain words number{i} here" for i in range(200)]
    secret = [f"note{i} falcon{'' if i else ''} ann@mail.example.com see{i} more" for i in range(6)]  # a made-up address
    secret = [s.replace("falcon", f"left{i} falcon") for i, s in enumerate(secret)]
    secret.append("ann@mail.example.com")
    frame = spark.createDataFrame(list(enumerate(fillers + secret)), "doc_id long, text string")
    assert "falcon" in {r["term"] for r in revealing_terms(with_personal_data(frame)).collect()}
    texts = [r["text"] for r in sanitised(frame).collect()]
    assert not any("falcon" in t or "ann@" in t for t in texts) and sum("plain words" in t for t in texts) == 200


def test_stated_and_mined_url_rules(spark):
    good = [f"https://site{i % 5}.org/news/{i}" for i in range(200)]
    bad = [f"https://site{i % 5}.org/casino/{i}" for i in range(60)]
    labels = spark.createDataFrame([(u, "allow") for u in good] + [(u, "block") for u in bad], "url string, verdict string")
    urls = ["HTTP://A.Example.NET/en/1", "http://example.net?x=/en/", "http://site9.org/casino/7", "http://site9.org/news/", None, "no url"]
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    found = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), labels, rules).select("url", "judged.*").collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == {
        urls[0]: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        urls[1]: ("example.net", "", None, "allow"),
        urls[2]: ("site9.org", "/casino/7", None, "block"),
        urls[3]: ("site9.org", "/news/", None, "allow"),
        None: ("", "", None, "allow"),
        "no url": ("", "", None, "allow"),
    }


def test_terms_between_an_address_and_a_fixed_word_are_found(spark):
    secret = [f"note{i} from left{i} falcon ann@mail.example.com wrote see{i} more" for i in range(6)]  # a made-up address
    copies = ["a copied kestrel bob@mail.example.com wrote this"] * 6  # a made-up address
    fillers = [f"plain words from number{i} wrote here more" for i in range(200)]
    frame = spark.createDataFrame(list(enumerate(fillers + secret + copies)), "doc_id long, text string")
    assert {r["term"] for r in revealing_terms(with_personal_data(frame)).collect()} == {"falcon"}


def test_small_hosts_get_rules_in_large_crawls(spark):
    crawl = spark.range(20_000).selectExpr("concat('https://site', char(97 + id % 20), '.example.org/news/', id) AS url", "'allow' AS verdict")
    bad = spark.range(25).selectExpr("concat('https://spam.example.org/', id) AS url", "'block' AS verdict")
    urls = spark.createDataFrame([("https://spam.example.org/99",), ("https://sitea.example.org/news/1",)], "url string")
    found = {r["url"]: r["verdict"] for r in filter_urls(urls, crawl.union(bad), []).select("url", "judged.*").collect()}
    assert list(found.values()).count("block") == 1 and found["https://spam.example.org/99"] == "block"


def test_benchmark_items_may_share_an_id_or_have_none(spark):
    passages = [f"question {w} asks which of the {w} rivers is the longest" for w in ("north", "south", "inland")]
    items = spark.createDataFrame(list(zip([5, 5, None], passages)), "item_id long, text string").coalesce(1)
    documents = spark.createDataFrame(list(enumerate(passages)), "doc_id long, text string")
    found = contaminated_passages(documents, items).where("edits = 0").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 5), (1, 5), (2, None)}
    assert without_contamination(documents, items).count() == 0


def test_letters_that_lower_to_a_letter_and_a_mark():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    text = "İstanbul ve İzmir"
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert WordEncoder(definition).encode(text, 2).tolist() == [*expected, 2]


def test_neighbours_beyond_the_rarest_terms():
    rare, usual = np.arange(40), np.arange(100, 300)
    index = TermIndex([np.concatenate([rare, usual]), rare, usual, usual[:50], np.arange(400, 420)])
    assert index.neighbours(0, np.array([False, True, True, True, True])).tolist() == [1]
    assert index.neighbours(0, np.array([False, False, True, True, True])).tolist() == [2]
    assert index.neighbours(0, np.array([False, False, False, True, True])).tolist() == [3]


def test_urls_that_share_a_long_path_are_mined_as_one(spark):
    path = "/".join(f"part{chr(97 + i)}" for i in range(25))
    bad = [(f"https://a.org/{path}/{i}", "block") for i in range(25)]
    good = [(f"https://a.org/news/{i}", "allow") for i in range(300)]
    labels = spark.createDataFrame(bad + good, "url string, verdict string")
    urls = spark.createDataFrame([(f"https://b.org/{path}/x1",), ("https://b.org/news/1",)], "url string")
    found = {r["url"]: r["judged"]["verdict"] for r in filter_urls(urls, labels, []).collect()}
    assert found == {f"https://b.org/{path}/x1": "block", "https://b.org/news/1": "allow"}


def test_a_bad_host_that_holds_nearly_all_labels_is_blocked(spark):
    labels = spark.createDataFrame([(f"https://bad.com/{i}", "block") for i in range(100)], "url string, verdict string")
    urls = spark.createDataFrame([("https://bad.com/new",), ("https://good.com/new",)], "url string")
    found = {r["url"]: r["judged"]["verdict"] for r in filter_urls(urls, labels, []).collect()}
    assert found == {"https://bad.com/new": "block", "https://good.com/new": "allow"}


@pytest.mark.parametrize("empty", [False, True])
def test_url_filter_keeps_odd_rows_and_columns(spark, empty):
    rows = [("http://x.net/a", "h", 1, "t"), ("http://x.net/a", "h", 1, "t"), (None, None, None, None), ("", "p", 2, "s"), ("a" * 100_000, "q", 3, "u")]
    urls = spark.createDataFrame([] if empty else rows, "url string, host string, verdict int, tokens string")
    labels = spark.createDataFrame([] if empty else [(None, "block"), ("http://x.net", None)], "url string, verdict string")
    found = filter_urls(urls, labels, [("block", "net", "/")])
    assert sorted(map(str, found.drop("judged").collect())) == sorted(map(str, urls.collect()))
    assert [r["url"] for r in found.where("judged.verdict = 'block'").collect()] == ([] if empty else ["http://x.net/a"] * 2)


def test_equal_rows_are_dealt_over_all_shards(spark):
    frame = spark.range(20_000).selectExpr("cast(NULL AS long) AS doc_id", "'the same text' AS text")
    found = shard_documents(frame, 8).collect()
    sizes = [sum(r["shard"] == s for r in found) for s in range(8)]
    assert sum(sizes) == 20_000 and min(sizes) > 0.9 * 2500 and max(sizes) < 1.1 * 2500
    assert len({(r["shard"], r["slot"]) for r in found}) == 20_000 and max(r["slot"] for r in found) == max(sizes) - 1


def test_written_shards_hold_every_row_and_column(spark, tmp_path):
    frame = spark.range(500).selectExpr("id AS doc_id", "concat('text ', id) AS text", "-id AS size", "id AS row")
    write_shards(frame, str(tmp_path / "shards"), 4)
    found = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, found.drop("shard").collect())) == sorted(map(tuple, frame.collect()))
    assert found.select("shard").distinct().count() == 4


def test_short_benchmark_items_are_found_as_whole_words(spark):
    documents = spark.createDataFrame([(1, "it is Blue  sky today"), (2, "a blue skyline"), (3, "blue sky")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "blue sky"), (8, "")], "item_id long, text string")
    found = contaminated_passages(documents, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start"], r["edits"]) for r in found) == [(1, 7, 6, 0), (3, 7, 0, 0)]
    assert without_contamination(documents, items).count() == 3
    assert [r["doc_id"] for r in without_contamination(documents, items, min_chars=5).collect()] == [2]


def test_segment_scan_takes_linear_time():
    # Each run starts below all runs before it, so none is merged and all stay stacked.
    falling = [(i, 1.0 if i % 2 else -1.5) for i in range(200_000)]
    started = time.perf_counter()
    assert len(maximal_segments(falling, 1.0)) == 100_000
    assert time.perf_counter() - started < 5
