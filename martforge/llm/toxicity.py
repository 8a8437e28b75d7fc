"""Toxicity of documents: boosted trees over densities of abuse, calibrated to probabilities.

Abusive words are found in whole texts, also behind punctuation, capitals and digits written for
letters.  A short written list names common ones; words and word beginnings that occur in labelled
toxic documents and hardly elsewhere are learned, so that other languages' abuse is found too.
NULL texts are scored as empty ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.documents import read_table
from martforge.llm.shingles import word_codes
from martforge.llm.statistics import CAPITAL, DIGIT, SHOUT, SIGN, byte_shares, labelled_features, labelled_sample, per_text, scored
from martforge.llm.trees import BoostedTrees, fit_trees, isotonic, out_of_fold

LABELLED_ROWS = 20_000
REJECTED_FROM = 0.7
NEAR_WORDS = 5
BEGINNINGS = range(3, 8)
LEARNED_TERMS = 5_000  # the most telling ones

# Abusive words in English, German, French and Spanish, by what they do.
ABUSE = {
    "insult": """idiot idiots moron morons stupid dumb fool loser losers clown imbecile jerk dumbass halfwit cretin dunce
        dummkopf trottel idioten blödmann depp vollidiot versager arschloch crétin imbécile abruti connard débile bouffon
        estúpido estúpida idiota imbécil tonto payaso gilipollas cabrón""",
    "contempt": """scum trash garbage filth vermin worthless pathetic disgusting useless subhuman repulsive despicable
        abschaum müll wertlos erbärmlich widerlich ekelhaft ordure déchet minable pathétique dégoûtant répugnant
        basura escoria patético patética asqueroso asquerosa despreciable""",
    "curse": """damn bastard bitch crap shit fuck fucking asshole scheiße verdammt merde putain salaud mierda puta joder""",
}
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros"
WRITTEN_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}


def bare(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), ".,;:!?'\"()[]{}<>*-_|/#%&$+=~`")


def spelled_out(words: pa.Array) -> pa.Array:
    """Words with look-alike signs read as letters and everything else that is no letter dropped."""
    words = pc.utf8_lower(words)
    for sign, letter in WRITTEN_FOR.items():
        words = pc.replace_substring(words, sign, letter)
    return pc.replace_substring_regex(words, r"[^\p{L}]", "")


def learned_abuse(sample: DataFrame) -> list[str]:
    """Words, and beginnings of 3 to 7 letters (written with a *), that toxic documents of the sample stand out by."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))

    def begun(letters: int) -> Column:
        longer = F.filter(words, lambda word: F.length(word) > letters)
        return F.transform(longer, lambda word: F.concat(F.left(word, F.lit(letters)), F.lit("*")))

    terms = sample.select("y", F.explode(F.array_distinct(F.concat(words, *map(begun, BEGINNINGS)))).alias("term"))
    counted = terms.groupBy("term").agg(F.sum("y").alias("toxic"), F.count("*").alias("documents"))
    telling = counted.where((F.col("toxic") >= 4) & (F.col("toxic") >= 0.8 * F.col("documents")) & (F.col("term") != ""))
    return [row["term"] for row in telling.orderBy(F.desc("toxic"), "term").limit(LEARNED_TERMS).collect()]


def among(words: pa.Array, terms: list[str]) -> np.ndarray:
    found = pc.is_in(words, pa.array([t for t in terms if t[-1] != "*"], words.type)).to_numpy(zero_copy_only=False)
    for k in BEGINNINGS:
        begun = pc.is_in(pc.utf8_slice_codeunits(words, 0, k), pa.array([t[:-1] for t in terms if t[-1] == "*" and len(t) == k + 1], words.type))
        found = found | begun.to_numpy(zero_copy_only=False) & (pc.utf8_length(words).to_numpy(zero_copy_only=False) > k)
    return found


def toxicity_features(texts: pa.Array, learned: list[str]) -> np.ndarray:
    """Density of each kind of abuse, how close "you" is to it, capitals, punctuation and disguised words."""
    characters, shares = byte_shares(texts)
    starts, codes, words = word_codes(texts)
    n = np.maximum(np.diff(starts), 1)
    plain, solved = bare(words), spelled_out(words)
    found = [pc.is_in(plain, pa.array(group.split(), plain.type)).to_numpy(zero_copy_only=False) for group in ABUSE.values()]
    found.append(among(plain, learned))
    every = pa.array(" ".join(ABUSE.values()).split(), plain.type)
    disguised = pc.is_in(solved, every).to_numpy(zero_copy_only=False) & ~np.any(found, axis=0)
    you = pc.is_in(plain, pa.array(SECOND_PERSON.split(), plain.type)).to_numpy(zero_copy_only=False)
    abusive = (np.any(found, axis=0) | disguised)[codes]
    seen = np.concatenate([[0], np.cumsum(you[codes])])
    at, owner = np.flatnonzero(abusive), np.repeat(np.arange(len(texts)), np.diff(starts))
    low, high = np.maximum(at - NEAR_WORDS, starts[owner[at]]), np.minimum(at + NEAR_WORDS + 1, starts[owner[at] + 1])
    near = np.bincount(owner[at], seen[high] > seen[low], len(texts))
    counts = [per_text(starts, group[codes]) for group in [*found, disguised]]
    total = sum(counts)
    return np.column_stack([*[c / n for c in counts], np.log1p(total), total / n, near / np.maximum(total, 1),
                            per_text(starts, you[codes]) / n, shares[:, [CAPITAL, DIGIT, SHOUT, SIGN]], np.log1p(characters)])


@dataclass
class ToxicityModel:
    learned: list[str]
    trees: BoostedTrees
    scores: np.ndarray
    chances: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        return toxicity_features(texts, self.learned)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.predict(x), self.scores, self.chances)


def is_held_out() -> Column:
    """A third of the documents, by a checksum of their id, never teaches the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn abusive words from one half of the labels and trees from the other, at most ``rows`` rows of each.

    Chances come from the scores that each row gets by trees that have not seen it.
    """
    half = F.xxhash64(F.lit("half"), "doc_id") % 2 == 0
    learned = learned_abuse(labelled_sample(docs, labels, "toxic", ~is_held_out() & half, rows))
    x, y = labelled_features(docs, labels, "toxic", ~is_held_out() & ~half, rows, partial(toxicity_features, learned=learned))
    trees = fit_trees(x, y)
    if not len(trees.value):  # nothing to tell apart
        return ToxicityModel(learned, trees, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return ToxicityModel(learned, trees, *isotonic(out_of_fold(x, y), y))


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    return F.arrow_udf(lambda texts: pa.array(scored(texts, model.features, model.predict)), "double")(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, and whether it is to be rejected."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", is_held_out().alias("held_out"), toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= REJECTED_FROM).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that the classifier does not reject."""
    return docs.where(toxicity_score("text", fit_toxicity(docs, labels)) < REJECTED_FROM)
