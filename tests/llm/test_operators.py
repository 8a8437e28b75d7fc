"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martforge.llm import chat, embedding_duplicates, fingerprints, near_duplicates, packing, personal_data, quality, toxicity
from martforge.llm.bpe import encoder, spans_of, tokenizer_path
from martforge.llm.documents import even_sample
from martforge.llm.shingles import shingle_hashes
from martforge.llm.token_counts import counts_after_edits, counts_with_edits, token_tree
from martforge.llm.token_ids import token_digests
from martforge.llm.trees import isotonic

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int, doc string"


def made_up(words, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice("lorem ipsum dolor sit amet elit sed do magna vitae nunc urna".split()) + str(rng.randrange(90)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows made up for the tests: NULLs, repeats, empty and long texts, columns named like inner ones."""
    texts = [None, "", "   ", "one", "é ß 中文 <|endoftext|>", made_up(300, 1), made_up(300, 1), made_up(300, 2), "x" * 30_000, made_up(9_000, 3)]
    rows = [(i, t, None, "s", None, 7, "d") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, made_up(40, 4), "en", None, 1, None, None)], DOCS)


def test_encoding_equals_the_library_and_decodes():
    rng, library, own = random.Random(5), Tokenizer.from_file(tokenizer_path()), encoder(tokenizer_path())
    letters = "abcdefghijklmnopqrstuvwxyz ABC'.,!?019éßΣσ\n\t中<>|/w_-　\x85"
    texts = ["", " ", "ΟΔΟΣ don't'll", "a<|endoftext|>b", "a" * 900, *["".join(rng.choice(letters) for _ in range(rng.randrange(90))) for _ in range(1500)]]
    ids, starts = own.encode(pa.array(texts, pa.large_string()))
    decoded = [bytes(s).decode() for s in spans_of(own.decode(ids), starts)]
    for i, found in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert ids[starts[i]:starts[i + 1]].tolist() == found.ids
        assert decoded[i] == library.decode(found.ids, skip_special_tokens=False)


def test_a_word_is_searched_on_from_where_its_last_token_ended(monkeypatch):
    own, library, searched = encoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path()), []
    search = own.automaton.iter_long
    monkeypatch.setattr(own, "automaton", SimpleNamespace(iter_long=lambda *where: searched.append(where) or search(*where)))
    rng, once = random.Random(9), 0
    for _ in range(300):  # words made up of common syllables
        word = "".join(rng.choice("an ble wh the tion er ing ou s".split()) for _ in range(5))
        searched.clear()
        ids = np.frombuffer(own.new_word(word), np.int32).tolist()
        assert ids == library.encode(word, add_special_tokens=False).ids
        once += len(searched) == 1 < len(ids)
    assert once


def test_token_digests_of_odd_rows(docs):
    rows = docs.select("doc_id", token_digests("text", tokenizer_path()).alias("t")).select("doc_id", "t.*").collect()
    assert len(rows) == 12 and all(r["n_tokens"] == 0 for r in rows if r["doc_id"] in (0, 1, 2))


def test_fingerprints_estimate_and_merge(spark, docs):
    a, b = made_up(900, 1), made_up(900, 1)[:4000] + made_up(300, 9)
    x, y = fingerprints.sketches(pa.array([a, b]))
    sets = [set(shingle_hashes(pa.array([t], pa.large_string()))[1].tolist()) for t in (a, b)]
    assert abs(fingerprints.resemblance(x, y) - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.15
    assert abs(fingerprints.containment(x, y) - len(sets[0] & sets[1]) / len(sets[0])) < 0.25
    assert abs(fingerprints.distinct_shingles(x) / len(sets[0]) - 1) < 0.3
    parts = docs.select("source", fingerprints.fingerprint("text").alias("fingerprint"))
    merged = {r["source"]: r["fingerprint"] for r in fingerprints.merge_fingerprints(parts, "source").collect()}
    of_s = [fingerprints.unpacked(r["fingerprint"]) for r in parts.where("source = 's'").collect()]
    assert set(merged) == {"s", None} and merged["s"] == fingerprints.packed(fingerprints.merged(of_s))


def test_fingerprints_hold_the_smallest_distinct_hashes():
    top = 2**64 - 1
    for hashes in [], [0], [0, 0], [top, top], [7, 0, top, 7, 0], list(range(300, 0, -1)) * 2:
        found = fingerprints.smallest(np.array(hashes, np.uint64), 128)
        assert found.dtype == np.uint64 and found.tolist() == sorted(set(hashes))[:128]
    texts = [None, "", " ", "one", "One one", made_up(300, 1), "a b c d e f " * 40]
    assert [len(s) for s in fingerprints.sketches(pa.array(texts))] == [0, 0, 0, 1, 1, 128, 6]
    assert list(fingerprints.sketches(pa.array([], pa.string()))) == []


def fewest_bins(items, room):
    """The true least number of bins, by trying every place for every item."""
    best = len(items)

    def put(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= room and bins[k] not in bins[:k]:
                put(i + 1, [*bins[:k], bins[k] + items[i], *bins[k + 1:]])
        put(i + 1, [*bins, items[i]])

    put(0, [])
    return best


def test_bin_completion_finds_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(60):
        items = sorted((rng.randint(2, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        plan = packing.complete(dict(Counter(items)), 20)
        assert Counter(k for f, n in plan.items() for k, each in f for _ in range(n * each)) == Counter(items)
        assert plan.total() == fewest_bins(items, 20)


def test_bin_completion_uses_a_filling_less_often_where_that_saves_a_sequence():
    assert packing.complete({11: 6, 18: 5, 27: 3}, 50).total() == 5
    rng = random.Random(7)
    for _ in range(150):
        counts = {k: rng.randint(1, 4) for k in rng.sample(range(3, 30), 3)}
        assert packing.complete(counts, 50, float("inf")).total() == fewest_bins(sorted(Counter(counts).elements(), reverse=True), 50)


@pytest.mark.parametrize("seed", range(4))
def test_bin_completion_improves_plans_of_hundreds_of_lengths(seed):
    """Best fit needs eight sequences or more beyond the lower bound here, which itself may be out of reach."""
    rng = random.Random(seed)
    counts = Counter(rng.randint(200, 700) for _ in range(2000))
    plan, least = packing.complete(counts, 2048), packing.fewest(counts, 2048)
    assert sum((Counter({k: each * n for k, each in f}) for f, n in plan.items()), Counter()) == counts
    assert all(sum(k * each for k, each in f) <= 2048 for f in plan)
    assert plan.total() <= least + 2 and packing.best_fit(counts, 2048).total() >= least + 8


def test_pieces_fill_sequences_without_gaps(docs):
    rows = packing.pack(docs, tokenizer_path(), 512).toPandas()
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == (group["length"].cumsum() - group["length"]).tolist() and group["length"].sum() <= 512
    assert rows.loc[rows.doc_id == 0, ["length", "ids_crc32"]].values.tolist() == [[1, zlib.crc32(bytes(4))]]
    assert packing.pack(docs.where("false"), tokenizer_path()).count() == 0


def test_near_duplicates_stay_once_each(spark, docs):
    words = made_up(400, 11).split()
    copies = [(100 + i, " ".join([*words[:i * 7], f"new{i}", *words[i * 7 + 1:]]), "en", "s", 1, 1, "d") for i in range(30)]
    kept = near_duplicates.drop_near_duplicates(docs.union(spark.createDataFrame(copies, DOCS)))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sum(i is not None and i >= 100 for i in ids) == 1  # one of thirty near copies
    assert sum(i in (5, 6) for i in ids) == 1 and sum(i in (0, 1, 2) for i in ids) == 1
    assert {3, 4, 7, 8, 9, None} <= set(ids) and len(ids) == 9
    assert near_duplicates.drop_near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_near_duplicate_groups_equal_brute_force(spark, block_rows):
    """Families of edited copies, made up for the test, around the threshold; a hub's texts need one block or many."""
    rng, texts = random.Random(3), []
    for family in range(4):
        words = made_up(120, 50 + family).split()
        for _ in range(40):
            own = list(words)
            for at in rng.sample(range(120), rng.randrange(5)):
                own[at] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    sets = [set(shingle_hashes(pa.array([t], pa.large_string()))[1].tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows, first = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block_rows)
    found = rows.join(first, "shingles").select("doc.doc_id", "first_row").toPandas().set_index("doc_id")["first_row"].sort_index()
    assert len(set(zip(found, group))) == len(set(found)) == len(set(group))


def test_a_passage_repeated_in_one_text_hides_no_link(spark):
    """Made-up pairs that share 0.8 of their distinct shingles; one text has the others thirty times."""
    texts = []
    for pair in range(40):
        words = made_up(104, 200 + pair)
        texts += [(pair, words), (pair, " ".join([words, *[made_up(20, 300 + pair)] * 30]))]
    rows, first = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "pair int, text string"))
    groups = rows.join(first, "shingles").groupBy("doc.pair").agg(F.countDistinct("first_row").alias("n")).collect()
    assert [r["n"] for r in groups] == [1] * 40


def test_linked_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    vectors = [(centres[i % 30] + 0.12 * rng.standard_normal(16)).tolist() for i in range(600)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [None] * 16, 0), (905, [1.0], 1)]
    found = embedding_duplicates.embedding_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).toPandas()
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = (x @ x.T >= 0.93) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2)
    np.fill_diagonal(alike, False)
    found = found.set_index("vec_id").sort_index()
    assert found["n_links"].sum() >= 0.9 * alike.sum() and (found.loc[:599, "n_links"].to_numpy() <= alike.sum(1)).all()
    assert found.loc[900:, "n_links"].sum() == 0 and found.loc[900:, "kept"].all() and len(found) == 606


def test_very_many_equal_embeddings_link_exactly(spark):
    """100,000 copies of one vector, one close to them, one far off and one with another label."""
    vector = F.when(F.col("id") == 100_000, F.array(F.lit(1.0), F.lit(0.1))).when(F.col("id") == 100_001, F.array(F.lit(-1.0), F.lit(0.1))).otherwise(
        F.array(F.lit(1.0), F.lit(0.0)))
    rows = spark.range(100_003).select(F.col("id").alias("vec_id"), vector.alias("embedding"), (F.col("id") == 100_002).cast("int").alias("label"))
    found = embedding_duplicates.embedding_duplicates(rows).groupBy("n_links", "component_id").agg(F.count("*"), F.sum(F.col("kept").cast("int")))
    assert sorted(map(tuple, found.collect())) == [(0, 100_001, 1, 1), (0, 100_002, 1, 1), (100_000, 0, 100_001, 1)]
    assert embedding_duplicates.embedding_duplicates(rows.where("vec_id < 0")).count() == 0


FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, value):
    number = [int(c) for c in value if c.isdigit()]
    total = sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(reversed(number)))
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(number) <= 19 and total % 10 == 0, "phone": 8 <= len(number) <= 15}[kind]


def test_strict_personal_data_equals_plain_matching(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("01239 -.+()@ab.c_%é") for _ in range(rng.choice([20, 60, 200]))) for _ in range(1500)]
    texts += ["4111 1111 1111 1111", "1" * 40_000, "a" * 40_000, "a@b.c_d@e.f"]  # made up: a card number for tests, long runs
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", personal_data.listed(personal_data.strict_spans(F.col("text"))).alias("s"))
    for row in found.collect():
        text = texts[row["i"]]
        assert row["s"] == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in FORMATS.items() for m in re.finditer(p, text) if is_valid(k, m[0]))


def test_redaction_keeps_everything_else(spark, docs):
    assert sorted(map(str, personal_data.redact(docs).collect())) == sorted(map(str, docs.collect()))
    private = spark.createDataFrame([("write to a.b@c.de or +1 (132) 555-1352 now", 1)], "text string, strict int")  # made up
    assert personal_data.redact(private).first()["text"] == "write to [EMAIL] or [PHONE] now"


def test_overlaps_and_redaction_equal_plain_loops(spark):
    """Random spans over a text, more of them than fit one block."""
    rng = random.Random(8)
    text, kinds = "".join(rng.choice("abé中") for _ in range(9_000)), ["code", "date"]
    for count in (0, 1, 7, 1_500):
        own, strict = [sorted({(at := rng.randrange(8_900), at + rng.randrange(1, 12)) for _ in range(n)}) for n in (count, count // 3)]
        row = [(text, [(kinds[i % 2], a, b, "v", "", "") for i, (a, b) in enumerate(own)], [("ip", a, b) for a, b in strict])]
        df = spark.createDataFrame(row, f"text string, own {personal_data.MATCHES}, strict {personal_data.SPAN}")
        kept = F.transform("own", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        found = df.select(personal_data.with_cover(F.col("own"), F.col("strict")).alias("cover"), personal_data.redacted(F.col("text"), kept).alias("clean")).first()
        assert [(c["span"]["start"], c["span"]["end"], c["covered"]) for c in found["cover"]] == [
            (a, b, any(x < b and y > a for x, y in strict)) for a, b in own]
        at, out = 0, ""
        for a, back, kind in sorted((a, -b, kinds[i % 2]) for i, (a, b) in enumerate(own)):
            out += text[at:a] + f"[{kind.upper()}]" if a >= at else ""
            at = max(at, -back)
        assert found["clean"] == out + text[at:]


def test_a_text_with_very_many_addresses(spark):
    """Made-up addresses, 200,000 in one text: time must not grow with their square."""
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(200_000)), lambda i: F.concat(F.lit("to u"), i, F.lit("@mail.example"))), " ")
    clean = personal_data.redact(spark.range(1).select(text.alias("text"))).first()["text"]
    assert clean == " ".join(["to [EMAIL]"] * 200_000)


def test_repeated_proposals_leave_room_for_others(spark):
    """A made-up token and a made-up batch number, each 20,001 times."""
    text = 'token = "Zk3vQ9xLm2Rt8WpY" for batch 0000 1111 222 today'
    texts = spark.range(20_001).select(F.lit(text).alias("text"))
    clean = personal_data.redact(texts).groupBy("text").count().collect()
    assert [tuple(r) for r in clean] == [('token = "[CODE]" for batch 0000 1111 222 today', 20_001)]


@pytest.mark.parametrize("few", [20_000, 0])
def test_a_rare_kind_of_secret_is_learned_from_all_texts(spark, monkeypatch, few):
    """550 made-up tokens among 60,000 made-up batch numbers, added up on the driver or by Spark."""
    monkeypatch.setattr(personal_data, "FEW_PATTERNS", few)
    text = F.when(F.col("id") < 550, 'token = "Zk3vQ9xLm2Rt8WpY" today').otherwise("batch 0000 1111 222 today")
    clean = personal_data.redact(spark.range(60_550).select(text.alias("text"))).groupBy("text").count().collect()
    assert sorted(map(tuple, clean)) == [("batch 0000 1111 222 today", 60_000), ('token = "[CODE]" today', 550)]


def test_classifiers_on_held_out_rows(spark):
    """Made-up labels: shouted repeats are poor, texts with an insult are toxic."""
    rows = []
    for i in range(600):
        text, poor, toxic = made_up(60, i), i % 4 == 0, i % 3 == 0
        text = " ".join(text.upper().split()[:6] * 10) if poor else text
        rows.append((i, text + (" you are a stupid, pathetic loser" if toxic else ""), int(not poor), int(toxic)))
    table = spark.createDataFrame([*rows, (None, None, None, None), (700, "", 1, None)], "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    good = quality.keep_good(docs, labels).join(labels, "doc_id").where(quality.is_held_out()).agg(F.avg("quality"), F.count("*")).first()
    clean = toxicity.drop_toxic(docs, labels).join(labels, "doc_id").where(toxicity.is_held_out()).agg(F.avg("toxic"), F.count("*")).first()
    assert good[0] > 0.95 and good[1] > 60 and clean[0] < 0.05 and clean[1] > 80
    assert toxicity.drop_toxic(docs.where("false"), labels).count() == 0 and quality.keep_good(docs, labels.where("false")).count() == 602


def test_isotonic_curve_rises():
    x, y = isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert np.interp([0.1, 0.2, 0.3, 0.4], x, y).tolist() == [0.0, 0.5, 0.5, 1.0]


def test_every_speaker_is_the_assistant_once(spark):
    """A made-up dialogue of three speakers, with a system turn and NULLs."""
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "x"), (None, 1, "ann", "lost")]
    rows = chat.rotate_views(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert len(rows) == 12 and {r["speaker"] for r in rows} == {"ann", "bob", "unknown"}
    for r in rows:
        learned = r["segment"][r["learned_from"]:r["learned_to"]]
        assert bool(learned) == (r["name"] == r["speaker"]) == (r["role"] == "assistant")
        assert learned in ("", "Hi<|end|>", "<|end|>", "x<|end|>")


def test_counts_after_edits_equal_encoding_again(spark):
    rng, rows, want, own = random.Random(8), [], [], encoder(tokenizer_path())
    for i in range(150):
        text = now = "".join(rng.choice("ab c\n,.é1'") for _ in range(rng.choice([0, 3, 50, 900, 2500])))
        edits = [(rng.randint(0, len(text) + 2), rng.choice([0, 1, 7, 300]), "".join(rng.choice("ab ,") for _ in range(rng.choice([0, 1, 20])))) for _ in range(5)]
        for start, length, new in edits:
            start = min(start, len(now))
            now = now[:start] + new + now[start + length:]
        rows.append((i, text, edits))
        want.append(len(own.encode(pa.array([now], pa.large_string()))[0]))
    path = tokenizer_path()
    docs = spark.createDataFrame([*rows, (150, None, None)], "i int, text string, edits array<struct<start:int,length:int,new:string>>")
    found = docs.withColumn("tree", token_tree("text", path)).select("i", counts_after_edits("text", "tree", "edits", path).alias("n"))
    found = found.orderBy("i").collect()
    assert [r["n"]["n_tokens_after"] for r in found] == [*want, 0]
    assert found == docs.select("i", counts_with_edits("text", "edits", path).alias("n")).orderBy("i").collect()


def test_signatures_estimate_the_probability_jaccard():
    """Made-up texts of short and long words that share a part of their shingles."""
    parts = [" ".join(f"{letter * (1 + i % 9)}{i}" for i in range(n)) for letter, n in (("a", 400), ("b", 150), ("c", 60))]
    texts = pa.array([f"{parts[0]} {parts[1]}", f"{parts[0]} {parts[2]}"], pa.large_string())
    owner, hashes, weights = near_duplicates.distinct_shingles(texts)
    a, b = (dict(zip(hashes[owner == i].tolist(), weights[owner == i].tolist())) for i in (0, 1))
    every = a.keys() | b.keys()

    def ratio(x, y):  # the greater of both texts' weights of y in terms of x
        return max(own.get(y, 0) / own[x] for own in (a, b))

    exact = sum(1 / sum(ratio(x, y) for y in every) for x in a.keys() & b.keys())
    seen = near_duplicates.signatures(2, owner, hashes, weights, 20_000)
    assert len(set(weights.tolist())) > 9 and abs((seen[0] == seen[1]).mean() - exact) < 0.015


def test_only_texts_in_a_bucket_are_kept_for_comparison(spark):
    texts = spark.range(30_000).selectExpr("id AS row", "concat('text ', id) AS text")
    found = near_duplicates.texts_of(texts.where("row % 100 = 0").select("row"), texts).toPandas()["row"]
    assert set(range(0, 30_000, 100)) <= set(found) and len(found) < 310


def test_even_samples_are_bounded_before_they_are_sorted(spark):
    rows = spark.range(100_000).repartition(20)
    sample = even_sample(rows, ["id"], 500, 100_000).toPandas()["id"]
    assert len(sample) == 500 and 35_000 < sample.mean() < 65_000
    assert even_sample(rows, ["id"], 200_000, 100_000).count() == 100_000
    assert even_sample(rows.limit(0), ["id"], 5, 0).count() == 0
