"""The named corpus jobs and the pipeline on small made-up tables, against plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyarrow import parquet

import corpus_pipeline
from tablecraft.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def store(spark, folder, texts, sources=("a", "b", None)) -> str:
    rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    parquet.write_table(spark.createDataFrame(rows, SCHEMA).toArrow(), f"{folder}/documents.parquet")
    return str(folder)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    odd = [None, "", " \n\t", "one", "a b c d e " * 6, "x y\nx y\n\nx y\n", "# $5 <b> | &", "\u00a0 \u00e9t\u00e9\x1f \U0001f600 End.\r\nEnd."]
    some = [sentence(rng, rng.randint(5, 60)).replace(" a", "\n a") for _ in range(30)]
    return odd + some + some[:3] + [some[0] + " " + some[0], "the the The " * 30]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    return store(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_quality_measures(spark, folder, texts):
    found = {r["doc_id"]: r for r in jobs.document_quality(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed,
        ), text
        assert not (failed and r["kept"])


def test_shards_hold_every_row(spark, folder, texts):
    found = jobs.document_shards(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    slots: dict = {}
    for r in found:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        assert 0 <= r["shard"] < 24 and r["grown_shard"] in (r["shard"], 24)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_base_scores_by_plain_counts(spark, folder, texts):
    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*WORD.findall((t or "").translate(capitals)), None] for t in texts]  # None is the end of a text
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(t for found, out in zip(tokens, held_out) if not out for t in found)
    total, kinds = sum(counts.values()), len(counts)
    rows = jobs.language_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        mine = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in mine)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out[r["doc_id"]], len(mine), sum(counts[t] > 0 for t in mine), total,
        )
        assert r["base_score"] == pytest.approx(base) and math.isfinite(r["score"]) and r["score"] <= 0


def test_mix_comes_near_its_targets(spark, folder, texts):
    rows = jobs.source_mix(spark, folder).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        source = ("a", "b", None)[r["doc_id"] % 3]
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) and r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
    assert len(rows) == len(texts) and all(r["source_size"] == sizes[("a", "b", None)[r["doc_id"] % 3]] for r in rows)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= max(r["size"] for r in rows)


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    """Made-up documents: clean ones, copies, a shared passage and ones that the rules reject."""
    rng = random.Random(5)
    clean = [sentence(rng, 80) for _ in range(20)]
    passage = sentence(rng, 60)
    shared = [f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}" for _ in range(3)]
    rejected = [None, "", "too short", "again and again and so on " * 20]
    texts = [*clean, *shared, clean[0], clean[1] + " ", *rejected]
    batches = corpus_pipeline.run(spark, store(spark, tmp_path, texts, sources=("a",))).collect()
    times = Counter(r["doc_id"] for r in batches)
    assert set(times) == set(range(23)) and max(times.values()) <= 2
    words = {r["doc_id"]: r["n_tokens"] - 1 for r in batches}
    assert all(words[i] == 80 for i in range(20))
    # The passage stays in one document. The spaces around it go with it, which joins two words.
    assert [words[i] for i in (20, 21, 22)] == [140, 79, 79]
