"""From raw documents to packed training sequences.

STAGES lists the steps in order.  Each takes (spark, docs, folder) and returns
a DataFrame; `run` stores each result and hands it to the next step.  All but
the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import queries
from deskpulse.llm.contamination import find_contamination
from deskpulse.llm.near_duplicates import near_duplicates
from deskpulse.llm.packing import pack, token_pieces
from deskpulse.llm.pseudonyms import pseudonymise
from deskpulse.llm.quality import apply_rules, measure
from deskpulse.llm.storage import stored
from deskpulse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    measured = stored(measure(docs, "text"), "measured")
    return apply_rules(measured, queries.good_labels(spark, folder), "doc_id", "lang").filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    grouped = near_duplicates(docs, "text", "doc_id", words_per_shingle=3, max_bits=2)
    return grouped.filter("is_first").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = read_table(spark, folder, "benchmark")
    found = find_contamination(docs, "text", benchmark, "text", "item_id", window=queries.PASSAGE_WORDS)
    return found.filter("size(hits) = 0").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data, and bring n_chars in line with the new text."""
    replaced = pseudonymise(docs, "text", queries.pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    pieces = token_pieces(
        docs.select("doc_id", "text"), "text", queries.vocabulary_path(), queries.SEQUENCE_TOKENS, queries.SEPARATOR_ID
    )
    return pack(pieces.drop("text"), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
