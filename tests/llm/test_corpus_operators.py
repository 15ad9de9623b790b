"""The corpus operators against brute force on small tables made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablecraft.llm import (
    huffman,
    language_model,
    length_buckets,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    sharding,
    token_files,
    warc,
)

SCHEMA = "doc_id long, text string, row string, shard string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: random words, copies, near copies, shared passages, odd ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    found: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(40)]
    found += [found[0], found[0], found[3] + " end", f"x {passage} y", f"{passage} z\n{passage}"]
    found += [None, "", " \n\t", "a", "ab " * 300, "é" * 500, "word " * 20_000]
    return [(i, t, "r", "s") for i, t in enumerate(found)] + [(5, found[5], "r", "s"), (None, "no id at all", "r", "s")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_take_rows_only_into_the_new_one(spark, docs, empty):
    placed = sharding.assign_shards(docs, "doc_id", [1, 2, 0, 1])
    rows = placed.withColumn("grown", sharding.rendezvous_shard(F.col("doc_id"), [1, 2, 0, 1, 1])).collect()
    assert {r["shard"] for r in rows} <= {0, 1, 3} and all(r["grown"] in (r["shard"], 4) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    many = spark.range(20_000).groupBy(sharding.rendezvous_shard(F.col("id"), [1, 3]).alias("s")).count().orderBy("s")
    assert abs([r["count"] for r in many.collect()][1] - 15_000) < 400
    assert sharding.assign_shards(empty, "doc_id", [1, 1]).count() == 0


def test_bucket_ends_cost_least():
    rng = random.Random(1)
    for _ in range(20):
        bars = sorted(Counter(rng.choices(range(1, 9), k=30)).items())
        lengths, counts = zip(*bars)

        def cost(ends):
            return sum(n * min(e for e in ends if e >= length) for length, n in bars)

        best = min(
            cost((a, b, lengths[-1])) for a in lengths for b in lengths
        )
        found = length_buckets.best_bucket_ends(lengths, counts, 3)
        assert cost(found) == best and len(found) <= 3


def test_batches_keep_every_row_within_the_budget(docs, empty):
    sized = docs.withColumn("n", F.length("text"))
    rows = length_buckets.bucket_batches(sized, "n", buckets=4, batch_tokens=3000).collect()
    assert len(rows) == docs.count() and all((r["n"] or 0) <= r["padded_length"] for r in rows)
    batches = defaultdict(list)
    for r in rows:
        batches[r["bucket"], r["batch"]].append(r)
    assert all(len(b) == 1 or len(b) * b[0]["padded_length"] <= 3000 for b in batches.values())
    assert length_buckets.bucket_batches(empty.withColumn("n", F.lit(1)), "n").count() == 0


def test_quality_filter_agrees_in_any_order(docs, empty):
    kept = sorted(r["text"] for r in quality.filter_quality(docs, rules=quality.RULES).collect())
    assert kept == sorted(r["text"] for r in quality.filter_quality(docs, rules=quality.RULES[::-1]).collect())
    assert None not in kept and "word " * 20_000 not in kept and len(kept) > 20
    assert quality.filter_quality(docs).columns == docs.columns
    assert quality.filter_quality(empty).count() == 0


def test_rules_that_never_reject_come_last(docs):
    short = quality.Rule("short", lambda m: m["n_words"] < 10)
    never = quality.Rule("never", lambda m: m["n_words"] < 0)
    assert [r.name for r in quality.order_rules(docs, rules=[never, short])] == ["short", "never"]
    assert sorted(r.name for r in quality.order_rules(docs)) == sorted(r.name for r in quality.RULES)


def test_judged_documents_name_the_first_rule_that_rejects(docs, empty):
    for rules in (quality.RULES, quality.RULES[::-1]):
        kept = Counter(r["text"] for r in quality.filter_quality(docs, rules=rules).collect())
        judged = quality.judge_quality(docs, rules, measures=["n_words", "n_repeat_words"]).collect()
        assert Counter(r["text"] for r in judged if r["reason"] is None) == kept
        first = {r["text"]: r["reason"] for r in judged}
        assert first[None] == "few_words" and first["word " * 20_000] == "repeated_words"
    assert quality.judge_quality(empty).count() == 0


def test_repeated_words_by_brute_force(docs):
    for r in quality.measure_quality(docs).collect():
        found = (r["text"] or "").split()
        windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        inside = {j for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(found), len(inside))


def test_near_duplicate_groups_by_brute_force(docs, empty):
    rows = near_duplicates.group_near_duplicates(docs).collect()
    prints = [r["fingerprint"] & (2**64 - 1) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    least = defaultdict(set)
    for r, at in zip(rows, root):
        least[at].add(r["doc_id"])
    for r, at in zip(rows, root):
        assert r["component_id"] == min(least[at] - {None}, default=None)
    assert near_duplicates.drop_near_duplicates(docs).filter("doc_id is not null").count() == len(
        {min(ids - {None}) for ids in least.values() if ids - {None}}
    )
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_long_lists_link_like_short_ones(monkeypatch):
    rng = np.random.default_rng(0)
    prints = np.unique(np.uint64(1) << rng.integers(0, 32, (3, 400)).astype(np.uint64)[0])
    prints = np.unique(np.concatenate([prints, rng.integers(0, 2**32, 300).astype(np.uint64), prints | np.uint64(3)]))

    def groups():
        a, b = near_duplicates._link_list(prints, (4, 5, 6, 7), 4)
        place = {int(p): i for i, p in enumerate(prints)}
        return near_duplicates._roots(
            len(prints), np.array([place[int(x)] for x in a], int), np.array([place[int(x)] for x in b], int)
        )

    monkeypatch.setattr(near_duplicates, "ALL_PAIRS_UP_TO", 0)
    by_points = groups()
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    assert (by_points == near_duplicates._roots(len(prints), *np.nonzero(close))).all()


def test_repeats_by_brute_force(docs, empty):
    rows = repeats.remove_repeats(docs).collect()
    seen: set[bytes] = set()
    for r in sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"], r["n_removed"])):
        body = (r["text"] or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - 99):
            if body[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(body[i : i + 100])
        left = bytes(b for b, g in zip(body, gone) if not g)
        spans = bytes(gone).replace(b"\0", b" ").split()
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept"]) == (len(body), sum(gone), len(spans), left)
    assert repeats.remove_repeats(empty).count() == 0


def test_mix_reaches_quotas_of_overlapping_sources(spark, empty):
    rows = [(i, 1 + i % 7, [["a"], ["a", "b"], ["b"], [None]][i % 4]) for i in range(2000)]
    table = spark.createDataFrame(rows, "id long, size long, sources array<string>")
    quotas = {"a": 3000.0, "b": 1000.0, None: 3500.0}
    wanted = spark.createDataFrame(list(quotas.items()), "source string, quota double")
    first = mixing.mix_sources(table, "size", "sources", wanted).collect()
    got = Counter()
    for r in first:
        assert len(r["counted_for"]) <= 2 and set(r["counted_for"]) <= set(r["sources"])
        for s in r["counted_for"]:
            got[s] += r["size"]
    assert all(abs(got[s] - quotas[s]) < 20 for s in quotas)
    assert max(len(r["counted_for"]) for r in first if r["sources"] != [None]) == 1
    assert sorted(first) == sorted(mixing.mix_sources(table.repartition(5), "size", "sources", wanted).collect())
    assert mixing.mix_sources(table.limit(0), "size", "sources", wanted).count() == 0


def test_shares_stop_at_their_limit(spark):
    sources = spark.createDataFrame([(10, 3.0), (100, 1.0), (100, 2.0)], "size long, weight double")
    targets = lambda total: [r["target"] for r in mixing.capped_shares(sources, total, 2).collect()]
    assert targets(150) == pytest.approx([20, 130 / 3, 260 / 3])
    assert targets(1000) == pytest.approx([20, 200, 200]) and targets(0) == [0, 0, 0]


def test_sources_without_overlap_are_not_limited(spark):
    table = spark.createDataFrame([(i, 10, [f"s{i // 4}"]) for i in range(400)], "id long, size long, sources array<string>")
    quotas = table.selectExpr("sources[0] AS source", "20.0D AS quota").distinct()
    taken = Counter(s for r in mixing.mix_sources(table, "size", "sources", quotas, max_patterns=5).collect() for s in r["counted_for"])
    assert taken == {f"s{i}": 2 for i in range(100)}
    both = table.withColumn("sources", F.array_append("sources", F.lit("all")))
    with pytest.raises(ValueError):
        mixing.mix_sources(both, "size", "sources", quotas, max_patterns=5)


def test_flow_repeats_no_more_than_it_must():
    """Against all ways to split the tokens of small made-up patterns."""
    rng = random.Random(13)
    for _ in range(40):
        supply = [rng.randint(0, 3) for _ in range(3)]
        member_of = [sorted(rng.sample(range(3), rng.randint(1, 3))) for _ in supply]
        quotas = [rng.randint(0, 4) for _ in range(3)]
        flow = mixing.route(supply, member_of, quotas, 2)
        sent = [sum(f.values()) for f in flow]
        got = [sum(f.get(s, 0) for f in flow) for s in range(3)]
        assert all(g <= q for g, q in zip(got, quotas)) and all(n <= 2 * p for n, p in zip(sent, supply))
        best = (-1, 0)
        options = [
            [c for c in itertools.product(*(range(2 * n + 1) if s in m else (0,) for s in range(3))) if sum(c) <= 2 * n]
            for n, m in zip(supply, member_of)
        ]
        for choice in itertools.product(*options):
            if all(sum(c[s] for c in choice) <= quotas[s] for s in range(3)):
                again = sum(max(0, sum(c) - n) for c, n in zip(choice, supply))
                best = max(best, (sum(map(sum, choice)), -again))
        assert (sum(sent), -sum(max(0, n - p) for n, p in zip(sent, supply))) == best


def test_nearest_neighbours_reach_recall(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (4003, [None] * 16), (None, [1.0] * 16), (4004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=10, block_rows=500).collect()
    hits = 0
    by = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by[r["query_id"]].append(r["vec_id"])
        assert r["score"] == pytest.approx(points[r["query_id"]] @ points[r["vec_id"]])
    for q, got in by.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(got))
    assert len(by) == 150 and hits / 1500 >= 0.9
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_huffman_round_trip():
    rng = np.random.default_rng(2)
    for ids in (rng.zipf(1.3, 50_000) % 3000, np.zeros(5000, int), np.arange(3)):
        counts = np.bincount(ids)
        lengths = huffman.code_lengths(counts, 14)
        assert lengths.max() <= 14 and sum(2.0 ** -int(n) for n in lengths if n) <= 1
        words, starts = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
        assert (huffman.decode(words, starts, len(ids), *huffman.decoding_table(lengths)) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(docs, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = token_files.read_token_files(token_files.write_token_files(docs, path)).collect()
    by_id = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in texts}
    start = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        ids = by_id[r["key"]]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(rows) == len(texts)
    assert token_files.read_token_files(token_files.write_token_files(empty, path)).count() == 0


def test_archives_round_trip_and_seek(spark):
    pages = [(3, "http://a", "same"), (1, "http://b\nc", "same"), (2, None, None), (5, "http://d", ""), (None, "http://e", "é" * 9)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r["page_id"]: r for r in warc.read_archives(index).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), None: ("response", None)
    }
    assert rows[3]["payload_digest"] == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    place = index.filter("page_id = 1").first()
    headers, block = warc.read_record(place["path"], place["frame"], place["offset"])
    assert headers["warc-record-id"] == "<urn:page:1>" and block.endswith(b"\r\n\r\nsame")


def test_language_model_counts_and_held_out_accuracy(docs, empty, texts):
    train = F.col("doc_id") % 3 != 1
    rows = language_model.score_texts(docs, train).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t, *_ in texts if i is not None and i % 3 != 1 for w in tokens(t))
    total, by_id = sum(counts.values()), {i: t for i, t, *_ in texts}
    once, pairs = sum(n == 1 for n in counts.values()), Counter()
    for i, t, *_ in texts:
        if i is not None and i % 3 != 1:
            pairs.update(zip([None, *tokens(t)], tokens(t)))
    unseen = (once + 1) / (total + once + 1)
    for r in rows:
        found = tokens(by_id[r["doc_id"]])
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in found)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(found), sum(w in counts for w in found), total)
        assert r["base_score"] == pytest.approx(base)
        # The same model with exact counts of pairs; the filter knows them to about a tenth.
        previous, score = [None, *found[:-1]], 0.0
        for a, b in zip(previous, found):
            alone = (1 - unseen) * counts[b] / total if counts[b] else unseen / (2 * once + 2)
            pair = min(pairs[a, b] / counts[a], 1) if counts[a] and counts[b] else 0
            score += np.log10(0.3 * pair + 0.7 * alone if counts[a] else alone)
        assert r["score"] == pytest.approx(score, rel=0.03, abs=0.1)
    held_out = [r for r in rows if r["doc_id"] is not None and r["doc_id"] % 3 == 1]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert language_model.score_texts(empty, train).count() == 0


def test_language_model_knows_rare_pairs_of_any_corpus(docs, monkeypatch):
    train = F.col("doc_id") % 3 != 1
    whole = {(r["doc_id"], r["n_tokens"]): r for r in language_model.score_texts(docs, train).collect()}
    monkeypatch.setattr(language_model, "PART_TOKENS", 500)  # many parts with few n-grams each
    for r in language_model.score_texts(docs, train).collect():
        same = whole[r["doc_id"], r["n_tokens"]]
        assert r["n_known"] == same["n_known"] and r["base_score"] == pytest.approx(same["base_score"])
        assert r["score"] == pytest.approx(same["score"], rel=0.05)


def test_random_letters_score_below_unseen_text(spark):
    """Made-up documents of one vocabulary, some of them unseen, and words of random letters."""
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("aeionrst", k=rng.randint(2, 6))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=80))) for i in range(60)]
    rows += [(i, " ".join("".join(rng.choices("bcdfgqxz", k=5)) for _ in range(80))) for i in range(60, 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") < 50).collect()}
    assert max(scores[i] for i in range(60, 70)) < min(scores[i] for i in range(60))


def test_filter_holds_every_count():
    grams = np.random.default_rng(4).integers(0, 2**63, 20_000).astype(np.uint64)
    counts = np.arange(20_000) % 40 + 1
    rated = language_model.CountFilter.build(grams, counts).counts(grams)
    assert (rated >= counts / 1.25).all() and (np.abs(rated / counts - 1) < 0.25).mean() > 0.98


def test_marks_after_letters_that_are_taken_apart():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up words that end in a Turkish, a Bengali, a pointed Hebrew and a plain letter.
    found = [f"{word}{mark} end" for word in ("AL\u0130", "\u0995\u09df", "\u05d0\ufb2a", "caf\u00e9") for mark in (".", ",", "")]
    wanted = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in found]
    assert token_files.encode_texts(path, found) == wanted


def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts of words with endings, special tokens and marks.
    endings = ["", ",", "...", "!!", "$$$", "'", "'s", "'s.", "\u0307.", "\u00a0,", "<|endoftext|>"]
    texts = [None, "", *(f" Quorvix{a} quorvix{b}\n\u00c9t\u00e9{a}" for a in endings for b in endings)]
    tokenizer, asked, encode = Tokenizer.from_file(path), [], token_files._encode_words
    wanted = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    monkeypatch.setattr(token_files, "_known", {})
    monkeypatch.setattr(token_files, "_encode_words", lambda p, words: encode(p, [asked.append(w) or w for w in words]))
    assert token_files.encode_texts(path, texts) == wanted
    assert token_files.encode_texts(path, texts) == wanted
    assert "quorvix" in asked and len(asked) == len(set(asked))
    assert not {"quorvix,", "quorvix...", "quorvix!!", "quorvix$$$"}.intersection(asked)


def test_different_texts_under_one_key_stay(spark):
    rng = random.Random(8)
    found = [" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(6)]
    rows = [(7, t) for t in found[:4]] + [(None, found[4]), (None, found[4]), (None, found[5]), (9, found[5]), (8, found[0])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = [(7, t) for t in found[:4]] + [(None, found[4]), (9, found[5])]
    assert Counter(map(tuple, kept)) == Counter(wanted)


def test_mix_takes_rows_of_one_key_apart(spark):
    rows = [(1 if i % 2 else None, f"word{i} " * 5, "en", f"s{i % 2}", 30) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    taken = Counter(r["text"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert len(taken) > 30 and max(taken.values()) <= 2


def test_common_passages_are_spread(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_RUNS", 2)
    monkeypatch.setattr(repeats, "HELD_STRINGS", 500)
    test_repeats_by_brute_force(docs, empty)
    # Made-up texts that share a passage between different neighbours.
    rng = random.Random(9)
    passage, noise = "".join(rng.choices("abcdefgh", k=150)), lambda: "".join(rng.choices("ijklmnop", k=120))
    table = spark.createDataFrame([(-i, noise() + passage + noise(), "r", "s") for i in range(50)], SCHEMA).repartition(4)
    met, search = spark.sparkContext.accumulator(0), repeats._search_repeats

    def count_texts(batches, length):
        for batch in batches:
            met.add(sum(len(s) >= length for s in batch.column(5).to_pylist()))
            yield from search(iter([batch]), length)

    test_repeats_by_brute_force(table, empty)
    monkeypatch.setattr(repeats, "_search_repeats", count_texts)
    repeats.remove_repeats(table).collect()
    assert met.value == 0  # no surroundings of the passage meet in one task
    monkeypatch.setattr(repeats, "COMMON_RUNS", 1000)
    repeats.remove_repeats(table).collect()
    assert met.value >= 50


def test_repeated_vectors_leave_room_for_others(spark):
    points = np.random.default_rng(6).normal(size=(400, 8)) + 3
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(400, [9.0] * 8)] * 30  # the best answer to every query
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id < 5"), k=10, visit_share=1.0).collect()
    for q in range(5):
        scores = points @ points[q]
        scores[q] = -np.inf
        got = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert got == [400, *np.argsort(-scores)[:9].tolist()]


def test_vectors_of_an_odd_length_are_left_out(spark):
    points = np.random.default_rng(8).normal(size=(9, 8)).tolist()
    rows = [(100 + i, [1.0, 2.0]) for i in range(5)] + list(enumerate(points))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = Counter(r["query_id"] for r in neighbours.nearest(table, table).collect())
    assert found == dict.fromkeys(range(9), 8)


def test_small_tables_give_all_neighbours(spark):
    points = np.random.default_rng(7).normal(size=(10, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = Counter(r["query_id"] for r in neighbours.nearest(table, table).collect())
    assert found == dict.fromkeys(range(10), 9)


def test_files_of_several_frames_are_read_whole(spark):
    """Made-up pages of random letters, so large that a frame holds three of them."""
    rng = random.Random(14)
    pages = [(i, f"http://{i}", "".join(rng.choices("abcdefgh", k=300_000))) for i in range(10)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).cache()
    assert index.select("path", "frame").distinct().count() > index.select("path").distinct().count()
    found = {r["page_id"]: bytes(r["payload"]).decode() for r in warc.read_archives(index).collect()}
    assert found == {i: html for i, _, html in pages}
    place = index.filter("page_id = 9").first()
    assert warc.read_record(place["path"], place["frame"], place["offset"])[1].endswith(pages[9][2].encode())


def test_search_for_repeats_sorts_small_pieces():
    """A task's memory doesn't grow with the strings that it gets: 8 MB of them took over 600 MB at once."""
    rng, n = random.Random(1), 40_000
    numbers = pa.array(np.arange(n))
    columns = [pa.array(np.arange(n) // 2), numbers, numbers, numbers, numbers, pa.array([rng.randbytes(200) for _ in range(n)])]
    batch = pa.RecordBatch.from_arrays(columns, ["gram", "volume", "row", "start", "end", "string"])
    tracemalloc.start()
    try:
        found = sum(b.num_rows for b in repeats._search_repeats(iter([batch]), 100))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 0 and peak < 250e6
