"""Pipeline that turns raw documents into a packed training sequence layout.

The stages filter out toxic documents, remove near-duplicates, resample sources by weight, and pack
the result into sequences. Each stage's output is materialized before the next stage reads it.

Texts are never truncated. Null and blank texts are scored like any other and form a single
near-duplicate cluster, and a null source is treated as its own source. Duplicate rows are reduced
to one, and a null id is kept only if its cluster has no other id. The first three stages preserve
all input columns, regardless of name. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.llm import mixing, queries, simhash, toxicity
from tablesync.sources.dataset import read_for_parsing
from tablesync.sources.folders import resolve_output_folder, temporary_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop all documents that it flags."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one zero to three times."""
    weights = mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    return mixing.mix(
        mixing.assign_sampling_keys(docs), weights, max_epochs=queries.MAX_EPOCHS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk a sequence and offset. Each copy of a document is chunked separately."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table and return the final stage's output.

    Each stage is written as Parquet to a subfolder of ``output_dir`` named after the stage, which
    must not already exist. ``output_dir`` defaults to a new folder in the shared workspace.
    """
    folder = resolve_output_folder(spark, "corpus", output_dir)
    docs = read_for_parsing(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps():
            result_df = stage(spark, docs, sf_dir)
            (folder / name).publish(result_df)
        docs = (folder / name).read(result_df.schema)
    return docs
