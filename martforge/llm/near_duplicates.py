"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Every distinct shingle of five words is an element.  Longer shingles weigh more, since they say more than
a few short words that many texts have.  Elements arrive as Poisson processes at the rate of their
weight, each arrival in a random register; a register keeps its first arrival.  So two texts agree in a
register with their probability Jaccard, which for weights that belong to the shingle is the weight they
have in common, as a share of all they have.  Arrivals after the last register has filled change
nothing, so elements stop early.  Texts that agree in a whole band of registers are compared exactly, and
are linked if they share 0.8 of their distinct shingles, by weight or by number.

Texts with the same shingles count as copies and are compared once.  A bucket of texts that agree in
a band is named by its least text in a random order, its hub.  Copies of one text mostly share their
hub in every band, so they meet under one name instead of once a band.  Texts of one hub are compared
in blocks of bounded size, and the hub joins each of its blocks, which ties a large group of copies
together at a cost in proportion to its size.  Texts of a hub with several blocks that are still in
another component than most are then compared with all of its texts, so that no link is lost.  A block
sends on one row for each text, never its pairs.  Texts without words are copies of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.components import components, least_tied
from martforge.llm.documents import pieces, read_table
from martforge.llm.shingles import mix, sized_shingles
from martforge.session import stage_table

BANDS, ROWS = 25, 5
LIKENESS = 0.8
BLOCK_ROWS, BLOCK_BYTES = 1_000, 16_000_000  # texts that are compared at a time, and their size
CELLS = 8_000_000  # of a table of texts and shingles


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and weight of each text's distinct shingles, text by text."""
    starts, hashes, sizes = sized_shingles(texts)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    _, first = np.unique(mix(hashes ^ mix(owner.astype(np.uint64))), return_index=True)
    first.sort()
    return owner[first], hashes[first], np.sqrt(sizes[first])


def signatures(texts: int, owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The element that arrives first in each register of each text; 0 everywhere for a text without elements."""
    first = np.full(texts * registers, np.inf)
    found = np.zeros(texts * registers, np.uint64)
    rate = np.bincount(owner, weights, minlength=texts)
    arrived, draws = np.zeros(len(hashes)), np.zeros(len(hashes), np.uint64)
    until, unfilled = np.zeros(texts), rate > 0
    while unfilled.any():
        # by this time most texts have filled all registers; the others wait as long again
        until[unfilled] += (np.log(registers) + 2) * registers / rate[unfilled]
        live = np.flatnonzero(unfilled[owner])
        while len(live):
            random = mix(hashes[live] + mix(draws[live]))
            at = arrived[live] - np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights[live]
            early = at <= until[owner[live]]
            live, random, at = live[early], random[early], at[early]
            arrived[live] = at
            draws[live] += np.uint64(1)
            register = owner[live] * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, register, at)
            won = first[register] == at
            found[register[won]] = hashes[live[won]]
        unfilled &= np.isinf(first.reshape(texts, registers)).any(axis=1)
    return found.reshape(texts, registers)


def sketch(text: str) -> "F.Column":
    """Column with a digest of a text's set of shingles and one hash for each band of its signature."""
    @F.arrow_udf("shingles string, bands array<long>")
    def of(texts: pa.Array) -> pa.Array:
        digests, bands = [], []
        for piece in pieces(texts):
            owner, hashes, weights = distinct_shingles(piece)
            halves = []
            for salt in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
                ends = np.searchsorted(owner, np.arange(len(piece) + 1))
                halves.append(total[ends[1:]] - total[ends[:-1]])
            digests += [f"{a:016x}{b:016x}" for a, b in zip(*map(np.ndarray.tolist, halves))]
            seen = signatures(len(piece), owner, hashes, weights, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            joined = np.zeros(seen.shape[:2], np.uint64)
            for row in range(ROWS):
                joined = mix(joined + seen[:, :, row])
            bands += list(joined.view(np.int64))
        return pa.StructArray.from_arrays([pa.array(digests[:len(texts)], pa.string()), pa.array(bands[:len(texts)], pa.list_(pa.int64()))],
                                          ["shingles", "bands"])

    return of(text)


def alike(sizes: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Which of some texts share enough of their distinct shingles by number or by weight, given one text after the other."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    totals = sizes, np.bincount(owner, weights, minlength=len(sizes))
    _, name, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    often = counts[name] > 1
    owner, name, roots = owner[often], number[name[often]], np.sqrt(weights[often])
    both, width = np.zeros((2, len(sizes), len(sizes))), max(1, CELLS // len(sizes))
    for first in range(0, int(name.max(initial=-1)) + 1, width):
        here = (name >= first) & (name < first + width)
        for shared, value in zip(both, (1, roots[here])):
            has = np.zeros((len(sizes), min(width, int(name.max()) + 1 - first)), np.float32)
            has[owner[here], name[here] - first] = value
            shared += has @ has.T
    return np.any([shared >= LIKENESS * (total[:, None] + total - shared) - 1e-9 for shared, total in zip(both, totals)], axis=0)


def compare_blocks(group: pa.Table) -> pa.Table:
    """For each text of each block, the least row that it is tied to, if that is another one."""
    rows, first, text = np.unique(group["row"].to_numpy(), return_index=True, return_inverse=True)
    sizes, hashes, weights = [], [], []
    for piece in pieces(group["text"].take(pa.array(first)).combine_chunks()):
        owner, found, weight = distinct_shingles(piece)
        hashes.append(found)
        weights.append(weight)
        sizes.append(np.bincount(owner, minlength=len(piece)))
    sizes, hashes, weights = map(np.concatenate, (sizes, hashes, weights))
    starts = np.cumsum(sizes) - sizes
    hub, block = group["hub"].to_numpy(), group["block"].to_numpy()
    order = np.lexsort((text, block, hub))
    new = (np.diff(hub[order]) != 0) | (np.diff(block[order]) != 0)
    tied = []
    for members in np.split(text[order], np.flatnonzero(new) + 1):
        own = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in members])
        root = least_tied(alike(sizes[members], hashes[own], weights[own]), rows[members])
        tied.append(np.stack([rows[members], root])[:, root != rows[members]])
    a, b = np.concatenate(tied, axis=1)
    return pa.table({"a": a, "b": b})


def linked(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that tie together the alike texts of each block, from (hub, block, row) without repeats.

    Small blocks share a task's call, as many as make up one full block.
    """
    sized = blocks.join(texts.select("row", "bytes"), "row")
    total = sized.agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes")).first()
    calls = 1 + total["rows"] // BLOCK_ROWS + (total["bytes"] or 0) // BLOCK_BYTES
    return stage_table(blocks.join(texts.select("row", "text"), "row").withColumn("call", F.pmod(F.xxhash64("hub", "block"), F.lit(calls)))
                       .groupBy("call").applyInArrow(compare_blocks, "a long, b long"), "near-links")


def blocks_for(n: "F.Column", size: "F.Column", block_rows: int) -> "F.Column":
    return F.ceil(F.greatest(n / block_rows, size / BLOCK_BYTES, F.lit(1))).cast("long")


def links_of_hubs(members: DataFrame, texts: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links that join all alike texts of each hub, from (hub, row, bytes)."""
    hubs = members.groupBy("hub").agg(blocks_for(F.count("*"), F.sum("bytes"), block_rows).alias("blocks"))
    dealt = members.join(hubs, "hub").withColumn("own", F.pmod(F.xxhash64("row"), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    links = linked(dealt.select("hub", "row", F.explode(F.when(F.col("row") == F.col("hub"), every).otherwise(F.array("own"))).alias("block")), texts)
    wide = stage_table(dealt.where("blocks > 1"), "near-wide")
    known = wide.join(components(links.join(wide.select(F.col("row").alias("a")).distinct(), "a", "left_semi")), F.col("row") == F.col("node"), "left").select(
        *wide.columns, F.coalesce("component", "row").alias("component"))
    main = known.groupBy("hub").agg(F.mode("component", True).alias("main"))
    known = stage_table(known.join(main, "hub").withColumn("apart", F.col("component") != F.col("main")), "near-apart")
    parts = known.where("apart").groupBy("hub").agg(blocks_for(F.count("*"), F.sum("bytes"), block_rows).alias("parts"))
    known = known.join(parts, "hub")
    met = known.select("hub", "row", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                                                           lambda part: F.col("own") * F.col("parts") + part)).alias("block"))
    own_part = F.pmod(F.xxhash64("row", F.lit("part")), "parts")
    met_by = known.where("apart").select("hub", "row", F.explode(F.transform(
        F.filter(every, lambda block: block != F.col("own")), lambda block: block * F.col("parts") + own_part)).alias("block"))
    return links.union(linked(met.union(met_by), texts))


def texts_of(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The members' texts, and few others, written once.

    A bitmap of hashed rows drops the others where they lie, so that only texts in some bucket are moved later.
    It holds at most 2**28 bits, 32 MB, however many members there are.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(1 << 28))
    maps = members.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    marked = texts.withColumn("at", place).withColumn("map", F.bitmap_bucket_number("at")).join(F.broadcast(maps), "map")
    byte = F.conv(F.hex(F.expr("substring(bits, CAST(bitmap_bit_position(at) DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    return stage_table(marked.where(F.getbit(byte, F.expr("CAST(bitmap_bit_position(at) % 8 AS INT)")) == 1).select(texts.columns), "near-texts")


def near_duplicate_groups(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """The documents as (row, doc, shingles), and for each set of shingles its first row and its group's first row.

    ``docs`` may have any columns beside ``text``, with NULLs and repeated rows; they come back in the struct ``doc``.
    """
    rows = stage_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"),
                                   F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
                                   sketch("text").alias("sketch")).select("row", "doc", "bytes", "sketch.*"), "near-sketches")
    texts = rows.select("row", "bytes", F.col("doc.text").alias("text"))
    copies = rows.groupBy("shingles").agg(F.min("row").alias("copy_of"))
    placed = (rows.select("row", "bytes", "bands").join(copies.select(F.col("copy_of").alias("row")), "row", "left_semi")
              .select("row", "bytes", F.posexplode("bands").alias("band", "hash")))
    shared = placed.groupBy("band", "hash").agg(
        F.count("*").alias("n"), F.min(F.struct(F.xxhash64("row"), "row"))["row"].alias("hub")).where("n > 1")
    members = stage_table(placed.join(shared, ["band", "hash"]).select("hub", "row", "bytes").distinct(), "near-hubs")
    groups = components(links_of_hubs(members, texts_of(members, texts), block_rows))
    return rows.select("row", "doc", "shingles"), copies.join(groups, F.col("copy_of") == F.col("node"), "left").select(
        "shingles", "copy_of", F.coalesce("component", "copy_of").alias("first_row"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its class, named by the least doc_id in it, and whether it is the one that stays."""
    rows, first = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    grouped = rows.select("row", "doc.doc_id", "shingles").join(first, "shingles")
    # written first, so that both sides of the join are plain shuffles and a large class can be split
    names = stage_table(grouped.groupBy("first_row").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")), "near-classes")
    return grouped.join(names, "first_row").select("doc_id", "class_id", "class_size", (F.col("row") == F.col("first_row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    rows, first = near_duplicate_groups(docs)
    return rows.join(first.where("copy_of = first_row").select(F.col("copy_of").alias("row")), "row", "left_semi").select("doc.*")
