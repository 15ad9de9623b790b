"""Corpora as files of Huffman-coded token ids, in the order of their documents."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm import files, huffman
from tablecraft.sources.tables import materialize

MAGIC = b"HUFFIDS1"
HEADER = "<8sQQQ"  # magic, documents, bytes of the code table, chunks
CHUNK = "<QQQ"  # ids, words, checkpoints
CHUNK_IDS = 1 << 22  # ids that are coded at a time
MOST_BITS = 18
KEPT_WORDS = 400_000  # words whose ids a worker remembers
_known: dict[str, dict[str, bytes]] = {}
_joining: dict[str, dict[str, bool]] = {}


def encode_texts(tokenizer_file: str, texts: list[str | None] | pa.Array) -> list[bytes]:
    """The token ids of each text as little-endian 32-bit integers, without special tokens.

    For tokenizers that drop white space, ignore the case of A-Z, and part letters from
    punctuation: each different word is encoded once and then remembered, which gives the ids of
    the whole text. Punctuation after letters is encoded apart from them, but not after a letter
    that the tokenizer takes apart into a letter and a mark.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    known = _known.setdefault(tokenizer_file, {})
    column = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
    split = pc.ascii_split_whitespace(column)
    places = split.flatten().dictionary_encode()
    words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
    # Special tokens, which are written in "<|" and "|>", only count in their own spelling.
    words = [w.lower() if w.isascii() and "<|" not in w else w for w in words]
    joining = _joining_letters(tokenizer_file, words)
    stems = [w.rstrip(punctuation) for w in words]
    stems = [s if s.isalpha() and (s.isascii() or joining.isdisjoint(s)) else w for s, w in zip(stems, words)]
    tails = [w[len(s) :] for s, w in zip(stems, words)]
    fresh = dict(_encode_words(tokenizer_file, set(stems).union(tails).difference(known)))
    full = len(known) >= KEPT_WORDS
    known.update(fresh)
    coded = [known[s] + known[t] if t else known[s] for s, t in zip(stems, tails)]
    if full:  # frequent words come early and stay
        for word in fresh:
            del known[word]
    ids = pa.array(coded, pa.large_binary()).take(places.indices)  # those of all words, one after another
    starts = np.frombuffer(ids.buffers()[1], dtype="<i8") if len(ids) else np.zeros(1, dtype="<i8")
    bounds = starts[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
    data = memoryview(ids.buffers()[2] or b"")
    return [bytes(data[a:b]) for a, b in zip(bounds, bounds[1:])]


def _joining_letters(tokenizer_file: str, words: list[str]) -> set[str]:
    """The letters in ``words`` that the tokenizer doesn't part from punctuation behind them."""
    tokenizer, _ = _tokenizer(tokenizer_file)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    joining, letters = _joining.setdefault(tokenizer_file, {}), set("".join(words))
    for c in letters.difference(joining):
        joining[c] = c.isalpha() and ids(c + ",") != ids(c) + ids(",")
    return {c for c in letters if joining[c]}


def _encode_words(tokenizer_file: str, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids.

    Words of letters alone are encoded as lines of 200, which are cut after each id that ends
    a word. Should a line have other ends than its words, these are encoded one by one, like
    all words with other characters.
    """
    tokenizer, ends_word = _tokenizer(tokenizer_file)

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), 50):
            for coded in tokenizer.encode_batch_fast(texts[at : at + 50], add_special_tokens=False):
                yield np.array(coded.ids, dtype="<u4")

    single, plain = [], []
    for w in words:
        (plain if w.isalpha() else single).append(w)
    lines = [plain[at : at + 200] for at in range(0, len(plain), 200)]
    for line, ids in zip(lines, encode([" ".join(line) for line in lines])):
        ends, coded = (4 * (np.flatnonzero(ends_word[ids]) + 1)).tolist(), ids.tobytes()
        if len(ends) == len(line):
            yield from zip(line, (coded[a:b] for a, b in zip([0, *ends], ends)))
        else:
            single += line
    yield from zip(single, (ids.tobytes() for ids in encode(single)))


_tokenizers: dict[str, tuple[object, np.ndarray]] = {}


def _tokenizer(path: str) -> tuple[object, np.ndarray]:
    """The tokenizer in a file, read once per worker, and which of its ids end a word."""
    from tokenizers import Tokenizer

    if path not in _tokenizers:
        tokenizer = Tokenizer.from_file(path)
        vocabulary = tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        _tokenizers[path] = tokenizer, ends_word
    return _tokenizers[path]


def _narrow(ids: bytes) -> bytes:
    """The ids with the lower and the upper halves of their bits apart, which packs better."""
    return np.frombuffer(ids, dtype="<u2").reshape(-1, 2).T.tobytes()


def _ids(packed: bytes) -> np.ndarray:
    halves = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype="<u2").reshape(2, -1)
    return halves[0] | halves[1].astype(np.uint32) << np.uint32(16)


def write_token_files(
    df: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 1
) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``key``.

    Returns a row per file: ``part`` (the order of the files), ``path``, ``n_docs``, ``n_ids``.
    A missing text counts as empty; a missing key (integer) comes first; documents that
    repeat a key all stay, in any order. An empty table gives no files.

    One code table, from the counts of all ids, serves every file. A file holds MAGIC, the
    zlib-packed code lengths, each document's key (with a flag if it is missing) and number of ids, and
    chunks of coded ids with a bit offset every 1,024 ids, so that blocks are decoded alone.
    """
    spark = df.sparkSession
    folder = files.new_folder(spark, "tokens")
    docs = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for at in range(0, batch.num_rows, 3000):
                part = batch.slice(at, 3000)
                packed = [packer.compress(_narrow(t)) for t in encode_texts(tokenizer_file, part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["key", "ids"])

    docs = materialize(docs.mapInArrow(tokenize, "key long, ids binary"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            packed = batch.column(0).to_pylist()
            for at in range(0, len(packed), 500):
                ids = np.concatenate([_ids(p) for p in packed[at : at + 500]])
                found = np.bincount(ids, minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = docs.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = rows.toArrow()  # at most one row for each id of the vocabulary
    ids, n = found["id"].to_numpy(), found["n"].to_numpy()
    counts = np.zeros(max(int(ids.max(initial=0)), end_id) + 1, dtype=np.int64)
    counts[ids] = n
    counts[end_id] += df.count()
    lengths = huffman.code_lengths(counts, max(MOST_BITS, len(counts).bit_length()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = huffman.canonical_codes(lengths)
        keys, sizes, chunks, waiting, n_ids = [], [], [], [], 0

        def pack() -> None:
            part = np.concatenate(waiting)
            waiting.clear()
            for at in range(0, len(part), CHUNK_IDS):
                piece = part[at : at + CHUNK_IDS]
                words, starts = huffman.encode(piece, lengths, codes)
                head = struct.pack(CHUNK, len(piece), len(words), len(starts))
                chunks.append(head + starts.astype("<i8").tobytes() + words.astype("<u8").tobytes())

        end, held = np.array([end_id], dtype=np.uint32), 0
        for batch in batches:
            keys.append(batch.column(0))
            for packed in batch.column(1):
                coded = _ids(packed.as_py())
                waiting += [coded, end]
                sizes.append(len(coded) + 1)
                held += sizes[-1]
                if held >= CHUNK_IDS:
                    pack()
                    n_ids, held = n_ids + held, 0
        if not sizes:
            return
        if waiting:
            pack()
        n_ids += held
        column = pa.chunked_array(keys)
        table = zlib.compress(lengths.tobytes())
        out, path = files.create(folder, ".ids")
        with out:
            out.write(struct.pack(HEADER, MAGIC, len(sizes), len(table), len(chunks)))
            out.write(table)
            out.write(column.is_null().to_numpy().astype(np.uint8).tobytes())
            out.write(column.fill_null(0).to_numpy().astype("<i8").tobytes())
            out.write(np.array(sizes, dtype="<i8").tobytes())
            for chunk in chunks:
                out.write(chunk)
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [len(sizes)], "n_ids": [n_ids]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "key").sortWithinPartitions("key")
    return materialize(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-files")


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's key and ids from a file, in order; one chunk is decoded at a time."""
    with files.open_for_reading(path) as source:
        magic, n_docs, table_size, n_chunks = struct.unpack(HEADER, source.read(struct.calcsize(HEADER)))
        if magic != MAGIC:
            raise ValueError(f"{path} isn't a file of token ids")
        lengths = np.frombuffer(zlib.decompress(source.read(table_size)), dtype=np.uint8)
        table, longest = huffman.decoding_table(lengths)
        missing = np.frombuffer(source.read(n_docs), dtype=np.uint8)
        keys = np.frombuffer(source.read(8 * n_docs), dtype="<i8")
        sizes = np.frombuffer(source.read(8 * n_docs), dtype="<i8")
        ids, doc = np.empty(0, dtype=np.uint32), 0
        for _ in range(n_chunks):
            n, n_words, n_starts = struct.unpack(CHUNK, source.read(struct.calcsize(CHUNK)))
            starts = np.frombuffer(source.read(8 * n_starts), dtype="<i8")
            words = np.frombuffer(source.read(8 * n_words), dtype="<u8")
            ids = np.concatenate([ids, huffman.decode(words, starts, n, table, longest)])
            at = 0
            while doc < n_docs and at + sizes[doc] <= len(ids):
                yield None if missing[doc] else int(keys[doc]), ids[at : at + sizes[doc]]
                at, doc = at + int(sizes[doc]), doc + 1
            ids = ids[at:]


def read_token_files(written: DataFrame) -> DataFrame:
    """What the files of ``write_token_files`` hold, one row per document.

    Columns: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` (its own, the end
    included) and ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit integers).
    """
    spark = written.sparkSession
    listed, start = [], 0
    for row in written.orderBy("part").collect():  # one row per file
        listed.append((row["path"], start))
        start += row["n_ids"]
    schema = "key long, start long, n_tokens long, ids_crc32 long"
    if not listed:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for key, ids in read_file(path):
                    rows.append((key, before, len(ids), zlib.crc32(ids.astype("<u4"))))
                    before += len(ids)
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["key", "start", "n_tokens", "ids_crc32"]
                )

    paths = spark.createDataFrame(listed, "path string, start long").repartition(len(listed), "path")
    return paths.mapInArrow(read, schema)
