"""Predefined queries that each apply one corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import find_overlap
from ledgerline.llm.language import identify_languages, train_language_model
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.search import quantize, top_k
from ledgerline.llm.sharding import shuffle_into_shards
from ledgerline.llm.simhash import near_duplicate_components
from ledgerline.llm.warc import extract_page_id, read_archives, write_archives
from ledgerline.plans.scratch import create_scratch_folder
from ledgerline.sources import files
from ledgerline.sources.tables import input_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from a data directory."""
    return spark.read.parquet(files.require_path(spark, input_path(data_dir, table)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by quantized inner product, excluding self."""
    quantized = quantize(F.col("embedding"), 256).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matched item ids."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    overlap = find_overlap(documents, read_table(spark, data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    archive_dir = out_dir or create_scratch_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    read_error = F.raise_error(F.concat_ws(" ", "error", "path", "offset"))
    return read_archives(spark, archive_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.when(F.isnull("error"), F.col("record_type"))
        .otherwise(read_error)
        .alias("record_type"),
        extract_page_id("refers_to").alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 8 equal-count shards."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = _utf8("text")
    return shuffle_into_shards(documents, 8).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and smallest connected id (Hamming distance <= 4)."""
    components = near_duplicate_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that readers can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained with a 20% holdout."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~is_held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _utf8(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit("")).cast("binary")
