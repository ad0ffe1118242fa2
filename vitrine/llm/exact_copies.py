"""Exact duplicates without moving whole documents.

Each text is cut into chunks at places that its own content decides, so a
passage that several documents share gives the same chunks in all of them.  A
chunk is known by a 128-bit identifier, and a document by its *recipe*: the
ordered list of its chunks' identifiers.  Two documents are equal exactly when
their recipes are.  Only recipes, a few percent of the text, take part in the
comparison; the chunks themselves move once, repeats left out, to prove that no
identifier stands for two different chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.kept_rows import first_of_group, keep_rows, text_keys
from vitrine.session import materialize

#: Runs of these characters count as one space when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A chunk runs to the first sentence end after 256 characters, or for 2048 characters.
CHUNK = r"(?s).{256,2048}?[.!?,] |.{1,2048}"


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def chunks_of(text: Column) -> Column:
    """The text cut into chunks; joined together they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, salt: int) -> Column:
    """A 128-bit identifier of a chunk; another salt gives unrelated identifiers."""
    return F.struct(F.xxhash64(F.lit(2 * salt), chunk).alias("high"), F.xxhash64(F.lit(2 * salt + 1), chunk).alias("low"))


def chunk_store(docs: DataFrame, text_col: str = "text", salt: int = 0) -> DataFrame:
    """Each different chunk of the documents once, with its identifier (``id``, ``chunk``)."""
    chunks = docs.select(F.explode(chunks_of(normalised(F.col(text_col)))).alias("chunk"))
    return chunks.select(identifier(F.col("chunk"), salt).alias("id"), "chunk").distinct()


def verified_salt(docs: DataFrame, text_col: str = "text", tries: int = 4) -> int:
    """A salt under which all different chunks of the documents have different identifiers."""
    for salt in range(tries):
        shared = chunk_store(docs, text_col, salt).groupBy("id").count().filter("count > 1")
        if shared.isEmpty():
            return salt
    raise ValueError(f"chunk identifiers collided under {tries} salts")


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the document that stays of its group of equal texts.

    Texts are equal when they are identical after white-space runs are replaced
    by single spaces.  Returns one row per input row: ``id_col``, ``keep_id``
    (smallest id of the group), ``group_size`` (rows in the group), ``kept`` and
    ``text_sha256`` (of the normalised text).

    NULL and empty texts are equal to each other.  A row with a NULL id is counted
    in its group but is never the one that stays.  Rows that repeat both id and text
    are the same document and get the same answer.  Other columns are ignored.
    An empty table gives an empty result.
    """
    salt = verified_salt(docs, text_col)
    text = normalised(F.col(text_col))
    recipes = docs.select(
        F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks_of(text), lambda c: identifier(c, salt)).alias("recipe"))
    groups = recipes.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # stored before the join, so that adaptive execution can split a recipe that very many rows have
    repeated = materialize(groups.filter("group_size > 1"), "repeated-recipes")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return recipes.join(repeated, "recipe", "left").select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("id") == keep_id, F.lit(False)).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts, one row with the smallest id stays.

    A row without an id stays only if no equal text has one.  So every text stays exactly once,
    also where ids are missing or repeated.
    """
    salt, text = verified_salt(docs, text_col), F.col(text_col)
    recipe = F.transform(chunks_of(normalised(text)), lambda c: identifier(c, salt))
    recipes = docs.select(F.col(id_col).alias("id"), recipe.alias("recipe"), *(key.alias(name) for name, key in text_keys(text).items()))
    kept = recipes.groupBy("recipe").agg(first_of_group().alias("first")).select("first.*")
    return keep_rows(docs, kept, id_col, text_col)
