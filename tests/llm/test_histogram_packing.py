"""Packing by length histogram: every id lies in one piece, sequences have no gaps and little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from martforge.llm.bpe import tokenizer_path
from martforge.llm.histogram_packing import DOCUMENT_END, LEAST_PART, Layout, byte_encoder, pack_by_histogram, shortest_pack_first

BYTES = "byte_bpe_50k.json"


def padding(used, places):
    return sum(places - n for n in used if n & (n - 1))


@pytest.mark.parametrize("seed", range(40))
def test_layout_covers_documents_and_leaves_small_gaps(seed):
    rng = random.Random(seed)
    counts = Counter(rng.randint(1, rng.choice([5, 64])) for _ in range(rng.randint(1, 80)))
    lengths = np.array(list(counts.elements()))
    ranks = np.concatenate([np.arange(n) for n in counts.values()])
    covered, packs = Counter(), defaultdict(list)
    for doc, start, size, sequence, offset in Layout(shortest_pack_first(counts, 64)).find(lengths, ranks).tolist():
        assert covered[doc] == start and size > 0
        covered[doc] += size
        packs[sequence].append((offset, size))
    assert [covered[i] for i in range(len(lengths))] == lengths.tolist()
    for pieces in packs.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= 64
    assert padding([sum(size for _, size in pieces) for pieces in packs.values()], 64) < LEAST_PART * len(packs)


def test_layout_of_a_very_large_corpus_is_small():
    """A third of ten billion documents have one length."""
    counts = {k: 3_000_000 + 1000 * (k % 97) for k in range(2, 2049)} | {777: 3_400_000_000}
    runs = shortest_pack_first(counts)
    assert len(runs) < 300_000
    tokens = sum(k * n for k, n in counts.items())
    assert runs[:, 5].max() < tokens / 2048 * 1.004 + 12


def test_encoder_equals_the_library():
    """Made-up texts with special tokens, marks of other scripts and white space beyond the fast encoder."""
    rng, library, own = random.Random(3), Tokenizer.from_file(tokenizer_path(BYTES)), byte_encoder(tokenizer_path(BYTES))
    letters = "abcXYZ  '.,!?019éßΣ\n\t中<>|/_-　\x85\x1c"
    texts = ["", "we'll <|endoftext|> a", " " * 2_000_000 + "x", *["".join(rng.choice(letters) for _ in range(60)) for _ in range(800)]]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text).tolist() == found.ids


def test_pieces_join_to_the_documents(spark):
    """Odd rows made up for the test: NULL and empty texts, repeated rows, one long text, a clashing column."""
    texts = [None, "", "one", "one", "two words " * 400, "x" * 9000, *[f"text {i} " * (i % 40) for i in range(200)]]
    docs = spark.createDataFrame([(i, text, "l") for i, text in enumerate(texts)], "doc_id long, text string, length string")
    packed = pack_by_histogram(docs.repartition(5), tokenizer_path(BYTES), 256)
    rows = packed.toPandas().sort_values(["doc_id", "start"])
    library = Tokenizer.from_file(tokenizer_path(BYTES))
    for doc, own in rows.groupby("doc_id"):
        wanted = [*library.encode(texts[doc] or "", add_special_tokens=False).ids, DOCUMENT_END]
        assert np.concatenate(own["ids"].tolist()).tolist() == wanted and set(own["doc_tokens"]) == {len(wanted)}
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(ids, "<u4")) for ids in own["ids"]]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    assert rows["doc_id"].nunique() == len(texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 256


def test_no_documents_give_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_by_histogram(docs, tokenizer_path(BYTES)).count() == 0
