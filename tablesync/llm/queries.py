"""Jobs that run the corpus operators on a dataset with production parameters.

The dataset's tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    greatest,
    length,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
    when,
)

from tablesync.llm import mixing, toxicity, urls, warc
from tablesync.llm.embedding_dedup import cluster_embeddings
from tablesync.llm.language_model import score_texts
from tablesync.llm.licenses import scan_licenses
from tablesync.llm.packing import pack_pieces
from tablesync.llm.search import top_inner_products
from tablesync.llm.simhash import cluster_by_simhash
from tablesync.llm.tokens import tokenize_into_pieces
from tablesync.operators.joins import lookup_exact
from tablesync.sources.dataset import AS_OF, read_for_parsing, read_table, read_tables
from tablesync.sources.folders import resolve_output_folder

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)
# Pages whose hostname contains any of these words are labelled as bad training examples.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def held_out(num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the dataset's labels, holding out one third."""
    return toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(3))
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents into sequences, replacing each piece's ids with a checksum."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, including repeats.

    Sources are weighted 1, 2 and 3 round-robin and share a budget equal to the corpus word count.
    Each source is capped at three epochs.
    """
    keyed = mixing.assign_sampling_keys(read_for_parsing(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        keyed, mixing.cyclic_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document by exact phrase match and by similarity to license notices.

    The base columns describe the exact matches. ``score`` is the highest notice containment,
    1 for an exact phrase match, and 0 if nothing matches.
    """

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    exact_match_score = (size("phrases") > 0).cast("double")
    return scan_licenses(read_for_parsing(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(array_max("notices.containment"), exact_match_score).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and label from its text alone."""
    docs = read_for_parsing(spark, data_dir, "documents")
    score = train_toxicity_model(spark, docs, data_dir).score(col("text"))
    scored = docs.select("doc_id", held_out(3).alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    docs = read_for_parsing(spark, data_dir, "documents")
    clusters = cluster_by_simhash(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster vectors at cosine similarity 0.9, flagging each cluster's representative."""
    clusters = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2048-token training sequence.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return pack_documents(read_for_parsing(spark, data_dir, "documents"), tokenizer_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, find the top 10 among all vectors by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its path template.

    A page's path ends with its document id. The page is a bad training example if that document
    is labelled toxic or low quality, or if its hostname contains a spam word.
    """
    pages, labels = read_tables(spark, data_dir, "pages", "labels")
    is_flagged = greatest(col("toxic") == 1, col("quality") == 0)
    doc_flags = labels.groupBy("doc_id").agg(F.max(is_flagged).alias("unfit"))
    doc_id = regexp_extract(urls.url_path("url"), r"/([0-9]++)[^/]*+/?$", 1).try_cast(
        "long"
    )
    labelled_pages = lookup_exact(
        pages.select("url", doc_id.alias("doc_id")), doc_flags, ["doc_id"]
    )
    is_spam_host = urls.url_host("url").rlike(rf"\b({'|'.join(SPAM_WORDS)})\b")
    examples = labelled_pages.select(
        "url", when(is_spam_host, True).otherwise(col("unfit")).alias("bad")
    )
    return urls.classify_urls(pages, URL_RULES, urls.learn_templates(examples))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write all pages to an indexed WARC archive, read each back by URL, and return its metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = resolve_output_folder(spark, "warc", output)
    warc.write_archive(pages, archive_dir, now)
    return warc.fetch_pages(pages, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained on 80% of the corpus."""
    return score_texts(read_for_parsing(spark, data_dir, "documents"), held_out(5))
