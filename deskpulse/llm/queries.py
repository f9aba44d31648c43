"""The training-data jobs over a folder of tables, with production settings.

Each function reads whole tables (`<folder>/<table>.parquet`) and returns its
operator's result, with digests in place of long texts and token lists.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.archives import archive_folder, read_records, write_archives
from deskpulse.llm.contamination import find_contamination
from deskpulse.llm.licenses import find_licenses
from deskpulse.llm.near_duplicates import near_duplicates
from deskpulse.llm.packing import pack, token_pieces
from deskpulse.llm.pseudonyms import KINDS, pseudonymise
from deskpulse.llm.quality import STATISTICS, apply_rules, measure
from deskpulse.llm.repeats import remove_repeats
from deskpulse.llm.resampling import resample
from deskpulse.llm.shards import assign_shards
from deskpulse.llm.storage import stored
from deskpulse.llm.tokens import token_count
from deskpulse.llm.url_rules import judge_urls
from deskpulse.sources.tables import read_table

PSEUDONYM_KEY = "spark.deskpulse.pseudonymKey"
VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
TOKEN_LIMIT = 1024
PASSAGE_WORDS = 10
SHARDS = 16

#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def vocabulary_path(name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """Secret key of the pseudonyms: the session setting spark.deskpulse.pseudonymKey.

    If it isn't set, a random key is drawn for the session, so nobody can undo
    the pseudonyms, and those of two sessions aren't linked.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(PSEUDONYM_KEY, key)
    return key


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, good) from the quality labels; a document labelled more than once must be good each time."""
    labels = read_table(spark, folder, "labels").filter("quality IS NOT NULL")
    return labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, "text", vocabulary_path(), SEQUENCE_TOKENS, SEPARATOR_ID)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(slim, SEQUENCE_TOKENS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1024-token context."""
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(F.col("text"), vocabulary_path()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = near_duplicates(docs, "text", "doc_id", words_per_shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' words that lie in ten-word passages of benchmark items, and which items those are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    benchmark = read_table(spark, folder, "benchmark")
    found = find_contamination(docs, "text", benchmark, "text", "item_id", window=PASSAGE_WORDS)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced, and the number of replaced values of each kind."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    done = pseudonymise(docs, "text", pseudonym_key(spark))
    counts = [F.coalesce(F.try_element_at("pii", F.lit(kind)), F.lit(0)).alias(f"n_{kind}") for kind in KINDS]
    return done.select("doc_id", "text", *counts)


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    measured = stored(measure(docs, "text").select("doc_id", "lang", *STATISTICS), "statistics")
    rated = apply_rules(measured, good_labels(spark, folder), "doc_id", "lang")
    return rated.select("doc_id", *STATISTICS, "base_failed", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read every record back and describe its payload."""
    pages = read_table(spark, folder, "pages")
    archives = archive_folder(pages)
    records = read_records(write_archives(pages, "page_id", "url", "html", archives), archives)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which URL rule decides about each page, and its verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, "url", rules).select("page_id", "host", "path", "rule", "verdict")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"), "text").drop("text")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies of a text side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("_text"),
    )
    placed = assign_shards(docs, "size", SHARDS, "_text")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark, and the five percent drawn by them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    drawn = resample(docs, "text", "doc_id", read_table(spark, folder, "benchmark"), "text")
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 20 words that stand earlier are gone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    shorter = remove_repeats(docs, "text", "doc_id")
    return shorter.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
