"""Turns a table of raw documents into tokens to train on.

Each stage takes the documents that the one before it kept.  Between stages they
are written to shared storage, so a lost executor costs one stage at most.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import byte_bpe, decontamination, language_cnn, personal_data, similar_documents
from consentlake.llm.staging import stored
from consentlake.sources.tables import table_path

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAIN = 0.5
#: Words in a row of a benchmark item that give a document away; an item of fewer words never does.
PASSAGE = 6


def whole(docs: DataFrame) -> Column:
    """All columns in one, so that those a stage adds can't clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or clear language; fills in the language where none is given.

    If no document has a language there is nothing to learn from, and all with letters stay.
    """
    network = language_cnn.fit_network(language_cnn.training_sample(docs))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(whole(docs), language_cnn.language_of(network, spark).alias("found"))
    clear = found.where((F.col("found.lang") != language_cnn.UNDETERMINED) & (F.col("found.score") >= LEAST_CERTAIN))
    return clear.select(*[
        F.coalesce("row.lang", "found.lang").alias(name) if name == "lang" else F.col(f"row.`{name}`") for name in docs.columns
    ])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; drops documents without id."""
    kept = similar_documents.similar_groups(docs.where("doc_id is not null")).where("doc_id = component_id").select("doc_id")
    return docs.join(stored(kept, "kept"), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item, or a whole shorter item of at least PASSAGE words."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.benchmark_overlap(docs.select(whole(docs), "text"), benchmark, "overlap")
    passage = F.exists("overlap.words", lambda x: x["end"] - x["start"] >= PASSAGE)
    return found.where(~passage).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; NULL texts become empty."""
    found = personal_data.find_personal_data(docs)
    text = personal_data.masked(F.col("text"), F.concat("found.span", "terms.span"))
    clean = found.select("row.*", text.alias("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    both = byte_bpe.encode_and_decode(docs, vocabulary)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the tokens of what is left."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
