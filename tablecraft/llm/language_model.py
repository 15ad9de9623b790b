"""A bigram language model whose counts live in a Bloom filter that is built and asked in parts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm import files
from tablecraft.sources.tables import materialize

END = np.uint64(0x5E0D)  # stands for the token that ends every text
KEPT_WORDS = 500_000  # words whose hash a worker remembers
PIECE_TOKENS = 3_000_000  # tokens whose n-grams are asked for at a time
PART_TOKENS = 3_000_000  # tokens for each part of the n-grams
ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class _WordHashes(dict):
    """Each word's 64-bit hash, computed when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_hashes = _WordHashes()


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, texts end to end, and how many each text has with its end."""
    parts, sizes = [], []
    for text in texts:
        found = (text or "").encode().lower().split()
        parts += [np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found)), [END]]
        sizes.append(len(found) + 1)
    return (np.concatenate(parts).astype(np.uint64) if parts else np.empty(0, np.uint64)), np.array(sizes, dtype=np.int64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD[0]
    return x ^ (x >> np.uint64(29))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before; a text's first token follows an end."""
    return _mix(np.concatenate([[END], tokens[:-1]]) * ODD[1] + tokens * ODD[2])


class CountFilter:
    """Log-frequency Bloom filter: n-grams with their count on a logarithmic scale.

    An n-gram of level l is a member l times, paired with 1 to l. Its level is found again by
    asking for 1, 2, ... until the answer is no. An n-gram is never underrated; one in a few
    hundred unknown ones seems to have the lowest level.
    """

    PROBES, BITS = 8, 12
    LEAST = np.unique(np.ceil(1.25 ** np.arange(180)))  # the smallest count of each level
    MIDDLE = np.concatenate([[0], np.sqrt(LEAST * np.append(LEAST[1:] - 1, LEAST[-1]))])

    def __init__(self, bits: np.ndarray):
        self.bits, self.size = bits, 8 * len(bits)

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray) -> CountFilter:
        levels = cls.levels(counts)
        made = cls(np.zeros(max(8, -(-int(levels.sum()) * cls.BITS // 8)), dtype=np.uint8))
        bits = np.zeros(made.size, dtype=bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in made._places(grams[levels >= level], level):
                bits[place] = True
        made.bits = np.packbits(bits)
        return made

    @classmethod
    def levels(cls, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(cls.LEAST, counts, side="right")

    def _places(self, grams: np.ndarray, level: int) -> Iterator[np.ndarray]:
        first = _mix(grams + np.uint64(level * int(ODD[1]) % (1 << 64)))
        step = _mix(first * ODD[2]) | np.uint64(1)
        for _ in range(self.PROBES):
            yield (first % np.uint64(self.size)).astype(np.int64)
            first = first + step

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The middle of the counts that an n-gram's level stands for; 0 if it isn't listed."""
        return self.MIDDLE[self.rate(grams)]

    def rate(self, grams: np.ndarray) -> np.ndarray:
        """Each n-gram's level, found by asking for one after the other."""
        levels = np.zeros(len(grams), dtype=np.int64)
        open_, level = np.arange(len(grams)), 1
        while len(open_):
            members = None
            for place in self._places(grams[open_], level):
                held = (self.bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
                members = held if members is None else members & held
            open_ = open_[members]
            levels[open_] = level
            level += 1
        return levels


def _part(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part that each n-gram belongs to; it rises with the n-gram's hash."""
    return ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _write_pieces(texts: DataFrame) -> DataFrame:
    """Split all texts (key, text, train) into tokens, once, and write them in pieces of some million tokens.

    Returns a row for each piece: its file ``path``, its number of ``tokens`` and those ``trained`` on.
    """
    folder = files.new_folder(texts.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(rows: list[pa.RecordBatch], tokens: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
            found, index = np.unique(np.concatenate(tokens), return_inverse=True)
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
            coded = pa.DictionaryArray.from_arrays(pa.array(index.astype(np.int32)), pa.array(found))
            table = pa.Table.from_batches(rows).combine_chunks()
            columns = [*(c.combine_chunks() for c in table.columns), pa.ListArray.from_arrays(pa.array(ends), coded)]
            piece = pa.RecordBatch.from_arrays(columns, ["key", "train", "tokens"])
            out, path = files.create(folder, ".tokens")
            with out, pa.ipc.new_stream(out, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(piece)
            trained = np.diff(ends)[piece.column(1).to_numpy(zero_copy_only=False)].sum()
            return pa.RecordBatch.from_pydict({"path": [path], "tokens": [len(index)], "trained": [int(trained)]})

        rows, tokens, sizes, held = [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, size = _tokens(part.column(2).to_pylist())
                rows.append(part.select([0, 1]))
                tokens.append(found)
                sizes.append(size)
                held += len(found)
                if held >= PIECE_TOKENS:
                    yield written(rows, tokens, sizes)
                    rows, tokens, sizes, held = [], [], [], 0
        if rows:
            yield written(rows, tokens, sizes)

    return materialize(texts.select("key", "train", "text").mapInArrow(write, "path string, tokens long, trained long"), "token-pieces")


def _read_piece(path: str) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """A piece: its rows (key, train), their numbers of tokens, its different tokens in order, and where each token is among them."""
    with files.open_for_reading(path) as source, pa.ipc.open_stream(source) as stream:
        piece = stream.read_next_batch()
    tokens = piece.column(2)
    sizes = np.diff(tokens.offsets.to_numpy())
    return piece.select([0, 1]), sizes, tokens.values.dictionary.to_numpy(), tokens.values.indices.to_numpy()


def _ask(pieces: DataFrame, parts: int) -> DataFrame:
    """For each piece and part, the n-grams that the piece asks for and how often its training texts hold them.

    Columns: ``part``, ``piece``, ``tokens`` and ``pairs`` (hashes, ascending) with their counts.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, path in ((n, p) for b in batches for n, p in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            rows, sizes, tokens, index = _read_piece(path)
            train = np.repeat(rows.column(1).to_numpy(zero_copy_only=False), sizes)
            pairs, where = np.unique(_pairs(tokens[index]), return_inverse=True)
            found = [(tokens, np.bincount(index[train], minlength=len(tokens))), (pairs, np.bincount(where[train], minlength=len(pairs)))]
            bounds = [np.searchsorted(_part(grams, parts), np.arange(parts + 1)) for grams, _ in found]
            for part in range(parts):
                blobs = [c[b[part] : b[part + 1]].tobytes() for (g, n), b in zip(found, bounds) for c in (g, n.astype(np.uint32))]
                if blobs[0] or blobs[2]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([number], pa.int32()), *(pa.array([b], pa.binary()) for b in blobs)],
                        ["part", "piece", "tokens", "n_tokens", "pairs", "n_pairs"],
                    )

    schema = "part int, piece int, tokens binary, n_tokens binary, pairs binary, n_pairs binary"
    return pieces.select("piece", "path").mapInArrow(ask, schema)


def _answer(asked: DataFrame, parts: int) -> DataFrame:
    """The counts in all training texts of what each piece asks for: (part, piece, counts, levels, known, once).

    A task handles one part of the n-grams. Tokens are counted exactly (``counts``). The pairs go
    into a ``CountFilter``, and ``levels`` are what it says. The part's number of different
    training tokens (``known``), and of those seen ``once``, stand in one of its rows.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        if not rows:
            return

        def totals(grams: str, n: str) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
            each = [np.frombuffer(r[grams], np.uint64) for r in rows]
            found, where = np.unique(np.concatenate(each), return_inverse=True)
            counts = np.concatenate([np.frombuffer(r[n], np.uint32) for r in rows])
            return found, np.bincount(where, counts, len(found)).astype(np.int64), np.split(where, np.cumsum([len(e) for e in each])[:-1])

        _, n, tokens_of = totals("tokens", "n_tokens")
        pairs, n_pairs, pairs_of = totals("pairs", "n_pairs")
        levels = CountFilter.build(pairs[n_pairs > 0], n_pairs[n_pairs > 0]).rate(pairs).astype(np.uint8)
        facts = [int((n > 0).sum()), int((n == 1).sum())]
        for row, tokens, asked_pairs in zip(rows, tokens_of, pairs_of):
            values = [row["part"], row["piece"], n[tokens].tobytes(), levels[asked_pairs].tobytes(), *facts]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds.values())], list(kinds))
            facts = [0, 0]

    kinds = {"part": pa.int32(), "piece": pa.int32(), "counts": pa.binary(), "levels": pa.binary(), "known": pa.int64(), "once": pa.int64()}
    answered = asked.repartitionById(parts, "part").mapInArrow(
        answer, "part int, piece int, counts binary, levels binary, known long, once long"
    )
    return materialize(answered, "ngram-counts")


def score_texts(
    df: DataFrame, train: Column, key: str = "doc_id", text: str = "text", pair_weight: float = 0.3
) -> DataFrame:
    """Learn from the rows where ``train`` holds and score every row's whole text.

    Tokens are the words in lower case (A-Z only) and one end per text. Returns per row:
    ``key``, ``n_tokens``, ``n_known`` (those that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 probability by exact single-token counts with one half added to
    each) and ``score`` (log10 probability by the model). Missing texts count as empty, and a
    missing ``train`` as false. Without training texts everything is unknown. Repeated rows each get a score.

    The model mixes the share of a token after the one before it (``pair_weight``) with its
    share of all tokens. Together, unknown tokens get the share of those seen once; each of them
    counts half as much as a token seen once.

    The filter grows with the corpus, so it is split by n-gram into parts of bounded size. Texts
    are split into tokens once and kept in pieces. Each piece sends the n-grams that it holds to
    their parts, with its training counts; a part adds these up, and sends back what its filter
    says. So each n-gram of a piece travels once each way, however large the filter is.
    """
    spark = df.sparkSession
    texts = df.select(
        F.col(f"`{key}`").alias("key"), F.coalesce(train, F.lit(False)).alias("train"), F.col(f"`{text}`").alias("text")
    )
    pieces = _write_pieces(texts)
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("path")) - 1  # one short row for each piece
    pieces = materialize(pieces.withColumn("piece", number), "token-pieces")
    none = F.lit(0)
    size = pieces.agg(
        F.count("*").alias("pieces"), F.coalesce(F.sum("tokens"), none).alias("tokens"), F.coalesce(F.sum("trained"), none).alias("trained")
    ).first()
    tasks, parts, total = max(1, size["pieces"]), 1 + size["tokens"] // PART_TOKENS, size["trained"]
    answers = _answer(_ask(pieces.repartitionById(tasks, "piece"), parts), parts)
    distinct, once = answers.agg(F.coalesce(F.sum("known"), none), F.coalesce(F.sum("once"), none)).first()
    unseen = (once + 1) / (total + once + 1)
    norm = float(np.log10(total + 0.5 * (distinct + 1)))

    def scored(path: str, counts: np.ndarray, levels: np.ndarray) -> pa.RecordBatch:
        rows, sizes, tokens, index = _read_piece(path)
        starts = np.cumsum(sizes) - sizes
        _, where = np.unique(_pairs(tokens[index]), return_inverse=True)
        n, together = counts[index].astype(np.float64), CountFilter.MIDDLE[levels][where]
        alone = np.where(n > 0, (1 - unseen) * n / max(total, 1), unseen / (2 * (once + 1)))
        before = np.concatenate([[n[-1]], n[:-1]])  # the last token is an end, like the one before the first
        together = np.where(n > 0, np.minimum(together / np.maximum(before, 1), 1), 0)
        chance = np.where(before > 0, pair_weight * together + (1 - pair_weight) * alone, alone)
        sums = lambda values: pa.array(np.add.reduceat(values, starts))
        columns = [rows.column(0), pa.array(sizes.astype(np.int64)), sums((n > 0).astype(np.int64)), sums(np.log10(n + 0.5) - norm), sums(np.log10(chance))]
        return pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "n_known", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for at in range(b.num_rows) for r in b.slice(at, 1).to_pylist())
        for path, answered in groupby(rows, lambda r: r["path"]):
            answered = list(answered)
            counts, levels = (b"".join(r[c] for r in answered) for c in ("counts", "levels"))
            found = scored(path, np.frombuffer(counts, np.int64), np.frombuffer(levels, np.uint8))
            for at in range(0, found.num_rows, 10_000):
                yield found.slice(at, 10_000)

    answers = answers.select("piece", "part", "counts", "levels").join(pieces.select("piece", "path"), "piece")
    answers = answers.repartitionById(tasks, "piece").sortWithinPartitions("piece", "part").select("path", "counts", "levels")
    kind = texts.schema["key"].dataType.simpleString()
    scores = answers.mapInArrow(score, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return scores.select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )
