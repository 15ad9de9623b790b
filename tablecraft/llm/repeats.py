"""Removing passages that occur earlier in the corpus, by sorting suffixes into buckets."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm import files
from tablecraft.sources.tables import materialize

GRAM = 40  # bytes of the q-grams that open the initial buckets
CHUNK_BYTES = 1 << 20  # text that is searched for q-grams at a time
PIECE_BYTES = 1 << 20  # suffixes that are sorted at a time, for which a task needs about 100 times the memory
COMMON_RUNS = 1000  # runs above which a q-gram's strings are compared one by one, in many tasks
HELD_STRINGS = 200_000  # of those, the strings that a task holds to find equal ones


def _windows_of_eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, the first byte highest."""
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    out = np.empty(len(data) + 8 - len(data) % 8, dtype=np.uint64)
    for r in range(8):
        out[r::8] = padded[r : r + len(out)].view(">u8")[: len(out) // 8]
    return out[: len(data)]


def q_gram_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut all strings of ``length`` bytes in the texts into runs that share a marked q-gram.

    ``data`` are texts end to end, ``ends`` where each ends. A string's mark is the q-gram in
    it with the lowest hash, the first one of equals, so equal strings have equal marks at the
    same place. Returns each run's q-gram hash, text, first and last start.
    """
    width = length - GRAM + 1
    eight = _windows_of_eight(data)
    n = len(data) - length + 1
    starts = np.concatenate([[0], ends[:-1]])
    if n <= 0:
        empty = np.empty(0, dtype=np.int64)
        return empty.view(np.uint64), empty, empty, empty
    hashes = np.zeros(len(data) - GRAM + 1, dtype=np.uint64)
    for at in range(0, GRAM, 8):
        hashes = (hashes ^ eight[at : at + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    bits = np.uint64(max(1, len(hashes).bit_length()))
    low = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        low = np.minimum(low[: len(low) - span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    mark = (low[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # A start is valid if its string ends within its text.
    text = np.repeat(np.arange(len(ends)), ends - starts)[:n]
    valid = np.flatnonzero(np.arange(length, n + length) <= ends[text])
    if not len(valid):
        return hashes[:0], valid, valid, valid
    new = np.r_[True, (mark[valid[1:]] != mark[valid[:-1]]) | (text[valid[1:]] != text[valid[:-1]])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:] - 1, len(valid) - 1]
    return hashes[mark[valid[first]]], text[valid[first]], valid[first], valid[last]


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start the bucket of its string of ``length`` bytes: equal buckets, equal strings.

    Bucket-pointer refinement. Suffixes begin in buckets by their first eight bytes. Sorting
    the pairs of a suffix's bucket and the bucket at the offset that its own depth reaches
    refines them to twice the depth, and each refinement serves the next one.
    """
    buckets, depth = np.unique(_windows_of_eight(data), return_inverse=True)[1].astype(np.uint64), 8
    while depth < length:
        step = min(depth, length - depth)
        later = np.concatenate([buckets[step:], np.zeros(step, dtype=np.uint64)])
        wanted = starts if depth + step == length else slice(None)
        pairs = (buckets[wanted] << np.uint64(32)) | later[wanted]
        buckets, depth = np.unique(pairs, return_inverse=True)[1].astype(np.uint64), depth + step
    return buckets


def _volumes(paths: list[str], number: int, columns: list[str]) -> Iterator[pa.Table]:
    """A stored file's rows in order, read as a few pieces."""
    with files.open_for_reading(paths[number]) as source:
        for batch in pq.ParquetFile(source).iter_batches(2000, columns=columns):
            yield pa.Table.from_batches([batch])


def _runs_of_file(paths: list[str], number: int, text: str, copies: list[int], length: int):
    """The runs of a file's texts, chunk by chunk, with the row each text is in; not of ``copies``."""
    skipped, row, held, rows, size = set(copies), 0, [], [], 0

    def chunk():
        data = np.frombuffer(b"".join(held), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in held])
        gram, which, first, last = q_gram_runs(data, ends, length)
        begins = (ends - [len(t) for t in held])[which]
        return data, gram, np.array(rows)[which], first, last, begins

    for table in _volumes(paths, number, [text]):
        for value in table.column(0).to_pylist():
            coded = (value or "").encode()
            if len(coded) >= length and row not in skipped:
                held.append(coded)
                rows.append(row)
                size += len(coded)
                if size >= CHUNK_BYTES:
                    yield chunk()
                    held, rows, size = [], [], 0
            row += 1
    if held:
        yield chunk()


def _later_starts(strings: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Where runs have strings that start earlier too: (run, first offset, last offset).

    Runs come by q-gram and then by their place in the corpus, so the first suffix of a
    bucket is the earliest one.
    """
    sizes = np.array([len(s) for s in strings])
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    n = sizes - length + 1
    run = np.repeat(np.arange(len(strings)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    bucket = equal_strings(data, (np.cumsum(sizes) - sizes)[run] + offset, length)
    earliest = np.full(int(bucket.max()) + 1, len(bucket))
    np.minimum.at(earliest, bucket, np.arange(len(bucket)))
    at = np.flatnonzero(earliest[bucket] != np.arange(len(bucket)))
    if not len(at):
        return []
    first = np.flatnonzero(np.r_[True, (run[at[1:]] != run[at[:-1]]) | (offset[at[1:]] != offset[at[:-1]] + 1)])
    last = np.r_[first[1:] - 1, len(at) - 1]
    return list(zip(run[at[first]].tolist(), offset[at[first]].tolist(), offset[at[last]].tolist()))


class _CommonStrings:
    """The strings of very common q-grams in one file, of equal ones only the earliest.

    A partial aggregate: strings wait by their digest, and whichever of two equal ones comes later
    in the corpus is repeated. The earliest ones go on to meet those of other files.
    """

    def __init__(self, keys: pa.ChunkedArray, length: int):
        self.order = np.empty(len(keys), dtype=np.int64)
        self.order[pc.sort_indices(keys).to_numpy()] = np.arange(len(keys))  # a missing key last, ties as stored
        self.length, self.earliest, self.repeated = length, {}, []

    def add(self, row: int, start: int, run: bytes) -> None:
        rank = int(self.order[row])
        for i in range(len(run) - self.length + 1):
            digest, place = blake2b(run[i : i + self.length], digest_size=16).digest(), (rank, start + i, row)
            first = self.earliest.setdefault(digest, place)
            if first is not place:
                self.earliest[digest] = min(first, place)
                self._repeat(*max(first, place)[1:])

    def _repeat(self, start: int, row: int) -> None:
        last = self.repeated[-1] if self.repeated else None
        if last and last[0] == row and last[2] == start + self.length - 1:
            last[2] += 1
        else:
            self.repeated.append([row, start, start + self.length])

    def take(self) -> list[tuple[int, int, int, int, bytes]]:
        """What was found so far: (group, row, start, end, rest of the digest, empty for repeated stretches)."""
        rows = [(row, row, start, end, b"") for row, start, end in self.repeated]
        for digest, (_, start, row) in self.earliest.items():
            rows.append((int.from_bytes(digest[:8], "little", signed=True), row, start, start + self.length, digest[8:]))
        self.earliest, self.repeated = {}, []
        return rows


def _search_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The repeated stretches (volume, row, start, end) of runs that come by q-gram and place.

    A run that equals an earlier one of its q-gram is repeated as a whole and not kept. The
    others wait until several q-grams are complete, and have their suffixes sorted together.
    What ``_CommonStrings`` gives comes among them: repeated stretches, and digests to compare.
    """
    waiting: list[tuple] = []
    seen: set[bytes] = set()
    current, begun, size = None, 0, 0

    def close() -> None:
        """Forget the current q-gram if only one text has it, as nothing can be repeated then."""
        if len(waiting) - begun == 1:
            waiting.pop()

    def sort_waiting() -> list[tuple[int, int, int, int]]:
        found = _later_starts([w[4] for w in waiting], length) if waiting else []
        return [(*waiting[i][1:3], waiting[i][3] + a, waiting[i][3] + b + length) for i, a, b in found]

    def as_batch(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], ["volume", "row", "start", "end"]
        )

    for batch in batches:
        found = []
        for gram, volume, row, start, end, string in zip(*(c.to_pylist() for c in batch.columns)):
            if gram != current:
                close()
                if size >= PIECE_BYTES:
                    found += sort_waiting()
                    waiting.clear()
                    size = 0
                current, begun = gram, len(waiting)
                seen.clear()
            if not string or string in seen:
                found.append((volume, row, start, end))
                continue
            seen.add(string)
            if len(string) >= length:
                waiting.append((gram, volume, row, start, string))
                size += len(string)
        yield as_batch(found)
    close()
    yield as_batch(sort_waiting())


def remove_repeats(
    df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, rewrite: bool = False
) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a text of smaller ``key`` or before in the same text; strings never cross
    texts, and are judged on the texts as given. Adds ``kept`` (binary: the other bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (separate stretches taken out); all other columns
    stay. Missing texts count as empty. Rows that repeat a key follow one another as stored;
    a missing key comes last. An empty table gives an empty result. With ``rewrite`` the text
    column gets what is left, without the odd bytes of characters that were cut apart.

    1. The rows are stored; each stored file is the unit of the later steps, which read it where
       it lies, so texts are not shuffled. Exact copies of an earlier text are set aside.
    2. Every string of ``length`` bytes is put into an initial bucket by one marked q-gram in it.
       Only q-grams that occur several times go on.
    3. Their surroundings meet by q-gram, where the suffixes are sorted until strings of
       ``length`` bytes share a bucket exactly if they are equal. All but the first start earlier too.
       The strings of a very common q-gram meet by their own digests instead, each file's earliest ones
       only, so that no task holds all surroundings of a passage that much of the corpus shares.
    4. Each file gets its stretches back and takes them out.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    spark = df.sparkSession
    stored = materialize(df, "texts")
    paths = sorted(stored.inputFiles())
    added = "kept binary, n_bytes long, n_removed long, n_spans long"
    clash = {"kept", "n_bytes", "n_removed", "n_spans"}
    columns = [c for c in df.columns if c not in clash]
    schema = ", ".join([f"`{c}` {t}" for c, t in df.dtypes if c not in clash] + [added])
    if not paths:
        return spark.createDataFrame([], schema)
    number = {path.rpartition("/")[2]: i for i, path in enumerate(paths)}
    volumes = spark.createDataFrame(list(number.items()), "file string, volume long")

    # Exact copies: all but the first text of each kind, by a digest.
    address = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    placed = stored.select(
        F.col(f"`{key}`").isNull().alias("last"), F.col(f"`{key}`").alias("key"), *address,
        F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256).alias("digest"),
    ).join(F.broadcast(volumes), "file")  # a short row for each file
    place = F.struct("last", "key", "volume", "row")
    firsts = placed.groupBy(F.col("digest").alias("d")).agg(F.min(place).alias("first"), F.count("*").alias("n"))
    copies = placed.join(firsts.filter("n > 1"), F.col("digest") == F.col("d")).filter(
        (F.col("volume") != F.col("first.volume")) | (F.col("row") != F.col("first.row"))
    )
    copies = copies.groupBy("volume").agg(F.collect_list("row").alias("copies"))
    # These lists grow with the files, so they are never broadcast.
    tasks = volumes.select("volume").join(copies.hint("merge"), "volume", "left")
    tasks = materialize(tasks.select("volume", F.coalesce("copies", F.array().cast("array<long>")).alias("copies")), "copies")
    spread = lambda rows: rows.repartition(len(paths), "volume")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for volume, without in zip(*(c.to_pylist() for c in batch.columns)):
                at = 0
                for _, gram, *_ in _runs_of_file(paths, volume, text, without, length):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram.view(np.int64)), pa.array(np.full(len(gram), volume)), pa.array(np.arange(at, at + len(gram)))],
                        ["gram", "volume", "run"],
                    )
                    at += len(gram)

    marked = spread(tasks).mapInArrow(grams, "gram long, volume long, run long")
    # Stored, so that Spark can split the join where a q-gram is very common.
    several = marked.groupBy(F.col("gram").alias("g")).agg(F.count("*").alias("n")).filter("n > 1")
    several = materialize(several, "repeated-grams")
    hits = marked.join(several.hint("merge"), F.col("gram") == F.col("g"))
    common = F.when(F.col("n") > COMMON_RUNS, F.col("run"))
    hits = hits.groupBy("volume").agg(F.collect_list("run").alias("runs"), F.collect_list(common).alias("common"))

    names = ["gram", "key", "volume", "row", "start", "end", "string"]

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for volume, without, runs, common in zip(*(c.to_pylist() for c in batch.columns)):
                wanted, at = np.sort(np.array(runs, dtype=np.int64)), 0
                often = np.isin(wanted, np.array(common, dtype=np.int64))
                keys = pa.chunked_array([t.column(0).combine_chunks() for t in _volumes(paths, volume, [key])])
                strings_of_common = _CommonStrings(keys, length)

                def spread_out() -> pa.RecordBatch:
                    found = strings_of_common.take()
                    group, row, start, end, rest = zip(*found) if found else [()] * 5
                    return pa.RecordBatch.from_arrays(
                        [pa.array(group, pa.int64()), keys.take(pa.array(row, pa.int64())).combine_chunks(),
                         pa.array([volume] * len(row), pa.int64()), pa.array(row, pa.int64()),
                         pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(rest, pa.binary())], names,
                    )

                for data, gram, rows, first, last, begins in _runs_of_file(paths, volume, text, without, length):
                    span = slice(*np.searchsorted(wanted, [at, at + len(gram)]))
                    here, many = wanted[span][~often[span]] - at, wanted[span][often[span]] - at
                    at += len(gram)
                    body = data.tobytes()
                    for row, a, b, begin in zip(*(c[many].tolist() for c in (rows, first, last, begins))):
                        strings_of_common.add(row, a - begin, body[a : b + length])
                        if len(strings_of_common.earliest) >= HELD_STRINGS:
                            yield spread_out()
                    strings = [body[a : b + length] for a, b in zip(first[here].tolist(), last[here].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram[here].view(np.int64)), keys.take(pa.array(rows[here])).combine_chunks(),
                         pa.array(np.full(len(here), volume)), pa.array(rows[here]),
                         pa.array((first - begins)[here]), pa.array((last - begins)[here] + length),
                         pa.array(strings, pa.binary())], names,
                    )
                yield spread_out()

    met = spread(tasks.join(hits.hint("merge"), "volume")).mapInArrow(
        surroundings, f"gram long, key {dict(df.dtypes)[key]}, volume long, row long, start long, end long, string binary"
    )
    met = met.repartition("gram").sortWithinPartitions("gram", F.col("key").asc_nulls_last(), "volume", "row", "start")
    met = met.select("gram", "volume", "row", "start", "end", "string")
    repeated = met.mapInArrow(lambda b: _search_repeats(b, length), "volume long, row long, start long, end long")
    repeated = repeated.groupBy("volume").agg(F.collect_list(F.struct("row", "start", "end")).alias("repeated"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for volume, without, stretches in zip(*(c.to_pylist() for c in batch.columns)):
                by_row: dict[int, list[tuple[int, int]]] = {}
                for s in stretches or []:
                    by_row.setdefault(s["row"], []).append((s["start"], s["end"]))
                whole, row = set(without), 0
                for table in _volumes(paths, volume, columns):
                    out = []
                    for value in table.column(text).to_pylist():
                        body = (value or "").encode()
                        spans = [(0, len(body))] if row in whole and len(body) >= length else by_row.get(row, [])
                        out.append(_take_out(body, spans))
                        row += 1
                    if rewrite:
                        left = pa.array([o[0].decode(errors="ignore") for o in out], pa.string())
                        table = table.set_column(columns.index(text), text, left)
                    results = [pa.array(c, t) for c, t in zip(zip(*out), [pa.binary(), *[pa.int64()] * 3])]
                    for name, column in zip(["kept", "n_bytes", "n_removed", "n_spans"], results):
                        table = table.append_column(name, column)
                    yield from table.to_batches()

    return spread(tasks.join(repeated.hint("merge"), "volume", "left")).mapInArrow(clean, schema)


def _take_out(body: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int, int]:
    """What is left of a text without the spans; its size, the bytes taken out, and in how many stretches."""
    kept, at, stretches = [], 0, 0
    removed = 0
    end = -1
    for a, b in sorted(spans):
        if a > end:
            stretches += 1
            kept.append(body[at:a])
            removed += b - a
            end = b
        elif b > end:
            removed += b - end
            end = b
        at = end
    kept.append(body[at:])
    return b"".join(kept), len(body), removed, stretches
