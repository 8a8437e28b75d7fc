"""The filter audit against applying the filters one by one, on small made-up rows."""

import itertools
import re
from collections import Counter

from martforge.llm.filter_audit import COPY, LETTERS, every_order, failed_filters, mask_counts


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text)}.items() if failed}


def plain(rows, labels):
    """(part, order, step) to the figures of that step, by running all orders over all rows."""
    seen, failed = set(), []
    for doc, text, part in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = text or ""
        failed.append((part or "", fails(text) | ({"E"} if text in seen else set()), *labels.get(doc, (0, 0))))
        seen.add(text)
    found, shares = {}, Counter()
    for part in {row[0] for row in failed}:
        own = [row[1:] for row in failed if row[0] == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [row for row in left if letter in row[0]]
                left = [row for row in left if letter not in row[0]]
                failing = sum(letter in row[0] for row in own)
                found[part, order, step] = [len(left), len(gone), failing - len(gone), sum(row[0] == {letter} for row in own),
                                            sum(row[1] for row in gone), sum(row[2] for row in gone)]
                shares[part, letter] += len(gone)
    return {key: tuple([*figures, shares[key[0], key[1][key[2] - 1]]]) for key, figures in found.items()}


def test_every_order_equals_running_the_filters(spark):
    """Odd rows made up for the test: NULLs, copies across parts, texts just inside and outside each limit."""
    words = " ".join(f"w{i}" for i in range(200))
    texts = [None, "", " \t\n", words, words, words + " A", words[:-5], "a b " * 150, "x y z " * 70 + words, words + " 5%",
             "é ß " * 200, words + " " + "B" * 40, words, "Some $ TEXT", "w " * 30_000, "\x85 \x1c " + words]
    rows = [(i, text, (None, "", "de", "en")[i % 4]) for i, text in enumerate(texts)] + [(None, words, "de")]
    labels = {i: (int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 16, 2)}
    docs = spark.createDataFrame([(*row, "m", 1) for row in rows], "doc_id long, text string, lang string, mask string, n int")
    marks = spark.createDataFrame([(i, *of) for i, of in labels.items()] + [(3, None, None)], "doc_id long, quality int, toxic int")
    found = {tuple(row[:3]): tuple(row[3:]) for row in every_order(mask_counts(docs, marks)).collect()}
    assert found == plain(rows, labels) and len(found) == 3 * 120 * 5


def test_masks_of_a_hot_text_count_one_original(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'the same', concat('other ', id)) AS text", "'en' AS lang")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {row["mask"] & COPY: row["n"] for row in mask_counts(docs, marks).where("n <> 0").collect()}
    assert found == {0: 2001, COPY: 999}


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert every_order(mask_counts(docs, marks)).count() == 0
    assert docs.select(failed_filters("text")).count() == 0


def test_fewer_filters_have_fewer_orders(spark):
    counts = spark.createDataFrame([("p", 3, 5, 1, 0), ("p", 1, 2, 0, 2)], "part string, mask int, n long, good long, toxic long")
    rows = {(r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["shapley"])
            for r in every_order(counts, {k: LETTERS[k] for k in "AB"}).collect()}
    assert rows == {("AB", 1): (0, 7, 0, 9), ("AB", 2): (0, 0, 5, 5), ("BA", 1): (2, 5, 0, 5), ("BA", 2): (0, 2, 5, 9)}
