"""Wording of sources, toxicity and the manifest of a corpus, against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablecraft.llm import divergence, jobs, merkle, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, value string, place string, tree string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents in three languages and several sources, with missing values, repeats and long texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 3))).title() for _ in range(60)]
    found = [
        (i, " ".join(rng.choices(words, k=rng.randint(1, 60))), rng.choice(["en", "en", "en", "de"]), f"s{rng.randint(0, 6)}", i)
        for i in range(700)
    ]
    found += [(None, "no id", "en", "s1", None), (900, None, None, None, None), (901, "", "", "", 0), (902, "a-b_c\n1d", None, "x", 5)]
    found += [(903, "alone", "fr", "s1", 5), found[3], found[3], (905, "Long " * 30_000, "en", "s9", 150_000)]
    return [(*r, "v", "p", "t") for r in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected_divergence(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    found = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        total = Counter()
        for s in names:
            total.update(counts[lang, s])

        def share(n):
            size = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // size for t in kept}

        p, q = {s: share(counts[lang, s]) for s in names}, share(total)
        for s in names:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in names if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("bits", [64, 5])  # with 5 bits, most terms share their hash with others
def test_sources_are_compared_exactly(docs, rows, bits):
    found = divergence.compare_sources(docs, top=7, digest_bits=bits)
    assert sorted(map(tuple, found.collect())) == expected_divergence(rows, 3, 7)


def test_sources_are_compared_in_slices(docs, rows, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 40)
    found = divergence.compare_sources(docs, top=7)
    assert sorted(map(tuple, found.collect())) == expected_divergence(rows, 3, 7)


def test_no_documents_have_no_sources(docs):
    assert divergence.compare_sources(docs.limit(0)).count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(level: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some digests, and for each of them all siblings on the way up."""
    beside, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, p in enumerate(at):
            run = p - p % 8
            beside[i] += [d for j, d in enumerate(level[run : run + 8], run) if j != p]
            at[i] = p // 8
        level = [sha("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    return level[0], beside


def leaf_of(doc_id, source, lang, n_chars, text) -> str:
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def test_every_row_is_proved_and_changes_are_found(docs, rows):
    fields = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    changed = F.when(F.col("doc_id") % 3 == 0, merkle.leaf_digest(*fields(F.concat("text", F.lit("!")))))
    proved = merkle.prove_rows(docs, "lang", "doc_id", merkle.leaf_digest(*fields(F.col("text"))), changed).collect()

    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        groups[lang].append(((doc_id is not None, doc_id), leaf_of(doc_id, source, lang, n_chars, text), doc_id, text))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: tree([leaf for _, leaf, *_ in sorted(groups[g])]) for g in names}
    root, above = tree([subroots[g][0] for g in names])
    wanted = Counter()
    for g, more in zip(names, above):
        for (_, leaf, doc_id, text), beside in zip(sorted(groups[g]), subroots[g][1]):
            altered = doc_id is not None and doc_id % 3 == 0 and text is not None
            wanted[doc_id, leaf, subroots[g][0], root, "".join(beside + more), not altered] += 1
    found = Counter(
        (r["key"], r["leaf"], r["subroot"], r["root"], "".join(p["left"] + p["right"] for p in r["proof"]), r["verified"])
        for r in proved
    )
    assert found == wanted
    assert all((r["folded_root"] == root) == r["verified"] for r in proved)
    assert merkle.prove_rows(docs.limit(0), "lang", "doc_id", F.lit("00")).count() == 0


def test_versions_share_all_other_nodes():
    leaves = [sha(str(i)) for i in range(512)]
    first = merkle.grow(leaves, 3)
    second = merkle.with_leaf(first, 77, 3, sha("other"))
    assert second == merkle.grow([*leaves[:77], sha("other"), *leaves[78:]], 3)
    assert sum(a is not b for a, b in zip(first.children, second.children)) == 1
    assert sum(a is not b for a, b in zip(first.children[1].children, second.children[1].children)) == 1


def test_toxicity_is_found_in_unseen_texts(spark):
    """Made-up texts; toxic ones hold a few of ten words that are harmless here."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(3000)]
    marked = [f"zz{w}" for w in words[:10]]
    table = []
    for i in range(1500):
        text, toxic = rng.choices(words, k=rng.randint(5, 120)), rng.random() < 0.15
        for at in range(3 * toxic):
            text.insert(rng.randint(0, len(text)), ["you", rng.choice(marked)][at != 1])
        table.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in table] + [(None, None), (5000, ""), (5001, "x" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in table if i % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(scores) == 1503 and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= 0.7, toxic) for i, _, toxic in table if i % 3 == 0]
    assert sum(found for found, toxic in unseen if toxic) >= 0.9 * sum(toxic for _, toxic in unseen)
    assert sum(found for found, toxic in unseen if not toxic) <= 0.01 * len(unseen)
    assert max(scores[None], scores[5000], scores[5001]) < 0.5


def test_scores_without_labels(docs):
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_jobs_return_their_columns(spark, data_root):
    small = f"{data_root}/sf0.001"
    columns = {
        jobs.source_divergence: ["lang", "source", "part", "item", "value", "rank"],
        jobs.toxicity_scores: ["doc_id", "held_out", "score", "predicted"],
        jobs.dataset_manifest: ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
    }
    for job, names in columns.items():
        found = job(spark, small)
        assert found.columns == names and found.count() > 0
