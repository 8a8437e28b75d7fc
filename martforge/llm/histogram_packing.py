"""Packing documents by shortest-pack-first over the histogram of their lengths.

Sequences are laid out for all tokens at once.  Lengths are placed longest first, each into the
sequences that are shortest so far, for all equal documents and all equally filled sequences in one
step, so the plan takes as long for billions of documents as for thousands.  A document that no
sequence has room for is cut, and its rest is placed by its own length.  The last tokens, fewer than
a sequence holds, go to sequences of a power of two each, which need no padding.

The plan is a list of runs of equal documents.  Each document finds its own places from its length
and its rank among equally long ones.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martforge.llm.bpe import byte_letters, tokenizer_path
from martforge.llm.documents import pieces, read_table
from martforge.session import stage_table

PLACES = 2048
DOCUMENT_END = 1
LEAST_PART = 8  # shorter gaps stay empty rather than cut a document for them
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteEncoder:
    """Encoder of a byte-level vocabulary file, with the ids that the ``tokenizers`` library gives."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.path = path
        self.id_type = np.dtype("<u2" if self.fast.n_vocab <= 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:  # very long white space is beyond its regular expressions
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def shortest_pack_first(counts: dict[int, int], places: int = PLACES) -> np.ndarray:
    """Runs (part, length, first, start, size, sequence, offset), in order, for ``counts`` of documents by length.

    In a run, documents of one length, numbered from ``first``, have ``size`` tokens from ``start`` on in
    consecutive sequences from ``sequence``, all at one offset.  ``part`` counts the cuts before ``start``.
    """
    waiting = defaultdict(list, {length: [(0, length, 0, 0, n)] for length, n in counts.items() if n})
    lengths = [-length for length in waiting]
    lengths.sort()
    packs: list[tuple[int, int, int, int]] = []  # how many tokens fit (negative), first sequence, how many, tokens there
    runs, sequences = [], 0
    while lengths:
        length = -heappop(lengths)
        todo = waiting.pop(length)
        while todo:
            part, whole, first, start, n = todo.pop()
            while packs and -packs[0][0] < min(length, LEAST_PART) and packs[0][3] - packs[0][0] == places:
                heappop(packs)
            if not packs:
                tokens = length * (n + sum(run[4] for run in todo)) + sum(k * run[4] for k, own in waiting.items() for run in own)
                full, rest = divmod(tokens, places)
                for room, many in [(places, full), *((1 << bit, 1) for bit in range(rest.bit_length()) if rest >> bit & 1)]:
                    if many:
                        heappush(packs, (-room, sequences, many, 0))
                        sequences += many
            room, sequence, many, offset = heappop(packs)
            now, size = min(n, many), min(length, -room)
            runs.append((part, whole, first, start, size, sequence, offset))
            if many > now:
                heappush(packs, (room, sequence + now, many - now, offset))
            if -room > size:
                heappush(packs, (room + size, sequence, now, offset + size))
            if length > size:
                if length - size not in waiting:
                    heappush(lengths, size - length)
                waiting[length - size].append((part + 1, whole, first, start + size, now))
            if n > now:
                todo.append((part, whole, first + now, start, n - now))
    return np.array(sorted(runs), np.int64).reshape(-1, 7)


class Layout:
    """Where the parts of each document lie, found by its length and its rank among equally long ones."""

    def __init__(self, runs: np.ndarray):
        self.parts = [runs[runs[:, 0] == part, 1:] for part in range(runs[:, 0].max(initial=-1) + 1)]

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Rows (document, start, size, sequence, offset) in order; documents are numbered as given."""
        found, left = [], np.arange(len(lengths))
        for runs in self.parts:
            run = np.searchsorted(runs[:, 0] << 40 | runs[:, 1], lengths[left] << 40 | ranks[left], side="right") - 1
            _, first, start, size, sequence, offset = runs[run].T
            found.append(np.stack([left, start, size, sequence + ranks[left] - first, offset], axis=1))
            left = left[start + size < lengths[left]]
        found = np.concatenate(found) if found else np.zeros((0, 5), np.int64)
        return found[np.lexsort((found[:, 1], found[:, 0]))]


def token_rows(docs: DataFrame, path: str, places: int) -> DataFrame:
    """Each document's ids in rows of at most ``places``, numbered among the equally long ones of the same task.

    The ids are bytes, two for each id if the vocabulary allows, since they are written and moved once.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, seen = byte_encoder(path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            at = 0
            for texts in pieces(batch.column(1)) if batch.num_rows else ():
                rows, ids = [], []
                for doc, text in zip(batch.column(0)[at:at + len(texts)].to_pylist(), texts.to_pylist()):
                    own = np.append(bpe.encode(text), DOCUMENT_END)
                    ids.append(own)
                    for start in range(0, len(own), places):
                        length = min(places, len(own) - start)
                        rows.append((doc, len(own), start, length, task, seen[length]))
                        seen[length] += 1
                at += len(texts)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                ends = np.concatenate([[0], np.cumsum([row[3] for row in rows])]) * bpe.id_type.itemsize
                data = np.concatenate(ids).astype(bpe.id_type)
                ids = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*columns, ids], names)

    names = ["doc_id", "doc_tokens", "start", "length", "task", "number", "ids"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, doc_tokens long, start long, length long, task long, number long, ids binary")


def pack_by_histogram(docs: DataFrame, path: str, places: int = PLACES) -> DataFrame:
    """One row for each piece of a document, with its ids and its place in a training sequence.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in the sequence, and
    ``ids_crc32`` is a checksum of the ids as little-endian unsigned 32-bit integers.  A NULL text is an empty document: its end mark alone.  Repeated rows are packed each; an empty table gives no rows.
    """
    rows = stage_table(token_rows(docs, path, places), "token-rows")
    counts = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    layout = Layout(shortest_pack_first(histogram, places))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tokens, start, lengths, ranks = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:5])
            row, at, size, sequence, offset = layout.find(lengths, ranks).T
            # a row's pieces follow each other and together are the row, so all ids stay where they are
            ends, data = np.concatenate([[0], np.cumsum(size)]), b"".join(batch.column(5).to_pylist())
            data = np.frombuffer(data, f"<u{len(data) // ends[-1]}" if data else "<u4").astype("<u4")
            checks = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(data.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, (
                tokens[row], start[row] + at, size, sequence, offset)), pa.array(checks, pa.int64()), ids], names)

    names = ["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset", "ids_crc32", "ids"]
    return (rows.join(before, ["length", "task"])
            .select("doc_id", "doc_tokens", "start", "length", (F.col("before") + F.col("number")).alias("rank"), "ids")
            .mapInArrow(placed, "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids_crc32 long, ids array<int>"))


def packed_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_by_histogram(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
