"""Each operator applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_pairs, exact_copies, languages, main_text, mixing, neighbours, passages, personal_data, quality, simhash, vector_codes
from vitrine.session import materialize
from vitrine.sources.tables import read_table


#: Documents at least this likely to be good are kept.
GOOD_ENOUGH = 0.3
#: The vocabulary file within the folder of tokenizers.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_copies.find_exact_copies(read_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return simhash.find_near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a training order that evens out the sources."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs.select("doc_id", "source"))


def encoded_documents(docs: DataFrame, tokenizers: str | None = None, store: bool = False) -> DataFrame:
    """The documents with their ``token_ids``, and in ``decoded`` the bytes that these decode to.

    With ``store``, token ids are written out before they are decoded.  That takes longer but less
    memory, as a task then encodes or decodes, not both at once.  ``tokenizers`` is the folder that holds ``VOCABULARY``; by default the one named by the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabulary = byte_pairs.read_vocabulary(docs.sparkSession, f"{folder}/{VOCABULARY}")
    encoded = byte_pairs.encode_texts(docs, vocabulary)
    return byte_pairs.decode_ids(materialize(encoded, "token-ids") if store else encoded, vocabulary)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has, with digests of their ids and of the text they decode to."""
    encoded = encoded_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data.

    ``base_sha256`` is a digest of the spans that patterns alone define; ``spans`` lists all.
    """
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base, spans = ("email", "ip", "card", "phone"), F.col("personal_data")
    counts = [F.size(F.array_remove(F.transform(spans, lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}")
              for kind in base]
    of_base = F.filter(spans, lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(of_base), 256).alias("base_sha256"),
                        personal_data.span_list(spans).alias("spans"))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with the ``score`` of a quality model fitted to the labels outside the held-out fifth."""
    return quality.score_quality(docs, quality.fit_quality(docs, labels.filter(~quality.held_out("doc_id"))))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    scored = judged_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                              read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector.

    The bound's factor of 3 finds over 99 % of them; see ``neighbours``.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10, factor=3.0)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with triples counted in all documents."""
    model = languages.fit_languages(read_table(spark, tables_dir, "documents"))
    return languages.identify_languages(read_table(spark, tables_dir, "pages"), model)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one, edits included."""
    return passages.shared_passages(read_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as eight codes, with its error and that of all vectors of its label."""
    coded, codebooks = vector_codes.encode_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    coded = materialize(coded, "vector-codes")
    # stored before the join, so that adaptive execution can split a label that very many vectors have
    totals = materialize(coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("code_error").alias("label_error")), "label-errors")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), F.col("code_error").alias("error"), "label_error", F.lit(digest).alias("codebooks_sha256"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = main_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
