"""Packing tokenized documents into training sequences of bounded length, with few empty places.

Only longer documents than a sequence are cut.  How pieces share sequences depends on their lengths
alone, so the plan is made for the counts of each length (at most as many as a sequence has places)
and every piece then finds its own place from its length and its number among equally long ones.

The plan is found by bin completion: take the longest piece left, fill the rest of its sequence as
full as the other pieces can, go on with what is left, and go back to the next filling that no other
dominates, or use the same one less often, once more is wasted than an improvement on the best plan so
far allows.  Best fit gives the first plan.  Where that plan meets the lower bound, as it does for most corpora, nothing is searched.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.bpe import encoder, tokenizer_path
from martforge.llm.documents import pieces, read_table
from martforge.session import stage_table

PLACES = 2048
DOCUMENT_END = 0
SEARCHED = 5_000  # fillings that the search for a better plan tries; the plan is whole at any number

Filling = tuple[tuple[int, int], ...]  # (length, how many), longest first


def fewest(counts: dict[int, int], places: int) -> int:
    """No plan needs fewer sequences: total length, or pieces of which no two fit together."""
    return max(-(-sum(k * n for k, n in counts.items()) // places), sum(n for k, n in counts.items() if 2 * k > places))


def best_fit(counts: dict[int, int], places: int) -> Counter[Filling]:
    """Longest first, each piece into the fullest sequence that still has room, for all equal sequences at once."""
    open_: dict[int, Counter[Filling]] = defaultdict(Counter)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length and open_[r]), default=places)
            each = room // length
            filling, bins = next(iter(open_[room].items())) if room in open_ and open_[room] else ((), -(-left // each))
            used, put = (min(bins, left // each), each) if left >= each else (1, left)
            if filling:
                open_[room][filling] -= used
                open_[room] += Counter()
            open_[room - put * length][(*filling, (length, put))] += used
            left -= used * put
    return sum(open_.values(), Counter())


def reachable(pieces_left: list[tuple[int, int]], room: int) -> list[int]:
    """For the pieces from each place of the list on, the sums up to ``room`` that some of them make, as bits."""
    sums, within = [1], (1 << room + 1) - 1
    for length, n in reversed(pieces_left):
        made, n, step = sums[-1], min(n, room // length), 1
        while n > 0:
            made |= made << min(step, n) * length & within
            n, step = n - step, 2 * step
        sums.append(made)
    return sums[::-1]


def next_filling(pieces_left: list[tuple[int, int]], room: int, waste: int, last: Filling | None) -> Filling | None:
    """The filling of ``room`` after ``last``: fullest first, then those with more long pieces first.

    Pieces are only taken if others can fill the rest, so that no partial filling is in vain.
    None if all others leave more than ``waste`` places empty.
    """
    sums = reachable(pieces_left, room)

    def filled(at: int, left: int) -> Filling:
        taken = []
        while left:
            length, most = pieces_left[at]
            at += 1
            n = next(n for n in range(min(most, left // length), -1, -1) if sums[at] >> left - n * length & 1)
            taken += [(length, n)] * (n > 0)
            left -= n * length
        return tuple(taken)

    empty = 0
    if last is not None:
        empty = room - sum(k * n for k, n in last)
        after, left = {length: at + 1 for at, (length, _) in enumerate(pieces_left)}, 0
        for kept in range(len(last) - 1 if empty <= waste else -1, -1, -1):
            length, n = last[kept]
            left += n * length
            for fewer in range(n - 1, -1, -1):
                if sums[after[length]] >> left - fewer * length & 1:
                    return (*last[:kept], *[(length, fewer)] * (fewer > 0), *filled(after[length], left - fewer * length))
        empty += 1
    return next((filled(0, room - e) for e in range(empty, min(waste, room) + 1) if sums[0] >> room - e & 1), None)


def dominated(filling: Filling, pieces_left: list[tuple[int, int]], empty: int) -> bool:
    """Whether a piece could join the filling, or a longer piece could take the place of one of its own."""
    used = dict(filling)
    return empty > 0 and any(k <= empty or any(own < k <= own + empty for own in used) for k, n in pieces_left if n > used.get(k, 0))


def complete(counts: dict[int, int], places: int, searched: float = SEARCHED) -> Counter[Filling]:
    """The plan with the fewest sequences that best fit and ``searched`` fillings of bin completion find.

    With ``searched`` infinite no plan has fewer, but the search may take very long.
    """
    best, least = best_fit(counts, places), fewest(counts, places)
    bins, total = best.total(), sum(k * n for k, n in counts.items())
    left, wasted, last, used_up = dict(counts), 0, None, None
    path: list[tuple[Filling, Filling, int, int, Filling | None]] = []  # filling beside the longest piece, whole one, how often, places empty in each, used up before

    def put(whole: Filling, times: int) -> None:
        for k, n in whole:
            left[k] -= n * times

    while bins > least and searched > 0:
        allowed, filling = (bins - 1) * places - total - wasted, None
        longest = max((k for k, n in left.items() if n), default=0)
        if allowed >= 0 and not longest:
            best = Counter()
            for _, whole, times, _, _ in path:
                best[whole] += times
            bins = best.total()
            continue
        if allowed >= 0:
            searched -= 1
            room = places - longest
            rest = sorted(((k, n - (k == longest)) for k, n in left.items() if n > (k == longest) and k <= room), reverse=True)
            filling = next_filling(rest, room, allowed, last)
        if filling is None:
            if not path:
                break
            last, whole, times, empty, used_up = path.pop()
            put(whole, -1)
            wasted -= empty
            if times > 1:  # once less, and then any other filling
                path.append((last, whole, times - 1, empty, used_up))
                last, used_up = None, whole
            continue
        empty = room - sum(k * n for k, n in filling)
        whole = tuple(sorted((Counter(dict(filling)) + Counter([longest])).items(), reverse=True))
        if whole == used_up or dominated(filling, rest, empty):
            last = filling
            continue
        times = min(left[k] // n for k, n in whole)
        if empty:
            times = min(times, max(1, allowed // empty))
        put(whole, times)
        path.append((filling, whole, times, empty, used_up))
        wasted, last, used_up = wasted + times * empty, None, None
    return best


class Places:
    """Where the n-th piece of each length lies, from runs of equal sequences."""

    def __init__(self, plan: Counter[Filling]):
        runs, sequence, used = [], 0, Counter()
        for filling, bins in sorted(plan.items(), reverse=True):
            offset = 0
            for length, each in filling:
                runs.append((length, used[length], each, offset, sequence))
                used[length] += each * bins
                offset += length * each
            sequence += bins
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 5)

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = self.runs[:, 0] << 48 | self.runs[:, 1]
        length, first, each, offset, sequence = self.runs[np.searchsorted(key, lengths << 48 | numbers, side="right") - 1].T
        return sequence + (numbers - first) // each, offset + (numbers - first) % each * length


def token_pieces(docs: DataFrame, path: str, places: int) -> DataFrame:
    """Pieces of each document's ids, numbered among the equally long ones of the same task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, seen = encoder(path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            at = 0
            for texts in pieces(batch.column(1)) if batch.num_rows else ():
                ids, starts = bpe.encode(texts)
                rows = []
                for doc, start, end in zip(batch.column(0)[at:at + len(texts)].to_pylist(), starts[:-1], starts[1:]):
                    own = np.append(ids[start:end], DOCUMENT_END).astype("<u4")
                    for piece, first in enumerate(range(0, len(own), places)):
                        some = own[first:first + places]
                        rows.append((doc, piece, first, len(some), zlib.crc32(some.tobytes()), part, seen[len(some)]))
                        seen[len(some)] += 1
                at += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long")


def pack(docs: DataFrame, path: str, places: int = PLACES) -> DataFrame:
    """One row for each piece: its document, its ids' place there, and its place in a sequence.

    A NULL text is an empty document: its end mark alone.  Repeated rows are packed each; an empty table gives no rows.
    """
    found = stage_table(token_pieces(docs, path, places), "token-pieces")
    counts = found.groupBy("length", "part").agg(F.count("*").alias("n"))
    by_length = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Places(complete(by_length, places))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        found = plan.find(lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    return (found.join(before, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", place("length", F.col("before") + F.col("number")).alias("at"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.*"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_path())
