"""Token ids of every document, and the text they decode to, as digests for comparing corpora."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.bpe import encoder, spans_of, tokenizer_path
from martforge.llm.documents import pieces, read_table

DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def token_digests(text: str, path: str) -> "F.Column":
    """Column with a text's token count and the digests of its ids and of its decoded text."""
    @F.arrow_udf(DIGESTS)
    def digests(texts: pa.Array) -> pa.Array:
        bpe, counts, of_ids, of_text = encoder(path), [], [], []
        for piece in pieces(texts):
            ids, starts = bpe.encode(piece)
            counts += (starts[1:] - starts[:-1]).tolist()
            of_ids += [hashlib.sha256(s).hexdigest() for s in spans_of(bpe.decimal.take(pa.array(ids)), starts)]
            of_text += [hashlib.sha256(s).hexdigest() for s in spans_of(bpe.decode(ids), starts)]
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every whole text; a NULL text counts as empty, repeated rows stay repeated."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_digests("text", tokenizer_path()).alias("t")).select("doc_id", "t.*")
