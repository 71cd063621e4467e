"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last only filter documents, preserving the schema and the remaining rows. Empty input
produces empty output, long texts are not truncated, and column names cannot collide.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import remove_contaminated
from ledgerline.llm.language import filter_identified_languages, train_language_model
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.queries import read_table, with_checksums
from ledgerline.llm.simhash import SimHashRules, remove_near_duplicates
from ledgerline.plans.scratch import materialize, release_materialized


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose text is null, has no letters, or is ambiguous between two languages.

    The model is trained on documents with a `lang` label and applied to all, labelled or not.
    """
    return filter_identified_languages(docs, train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping each group's smallest `doc_id` and all rows without an id."""
    return remove_near_duplicates(docs, SimHashRules(shingle_words=4, max_distance=4))


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents containing a word 10-gram of a `benchmark` item, or a whole shorter item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ids and position in a 2,048-token sequence."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_overlap),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = source = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        if previous_docs is not source:
            release_materialized(previous_docs)
    return docs
