"""Queries that run each corpus operator with production settings on a full table from a Parquet data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    crc32,
    least,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from crosswave.llm.decontamination import find_contamination
from crosswave.llm.embeddings import cluster_embeddings
from crosswave.llm.extraction.pages import train_content_model, with_main_text
from crosswave.llm.language import train_language_model, with_language
from crosswave.llm.line_templates import drop_recurring_lines
from crosswave.llm.packing import pack_documents
from crosswave.llm.simhash import cluster_by_simhash
from crosswave.llm.substrings import remove_repeated_substrings
from crosswave.llm.token_shards import (
    read_token_shards,
    with_sequence_numbers,
    write_token_shards,
)
from crosswave.llm.warc import read_warc, write_warc
from crosswave.storage import join_path, create_scratch_store

FOLDS, HELD_OUT_FOLD = 4, 2
TRAINING_ORDER = "epoch-0"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the data."""
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.where(~col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark passages, and which items they match."""
    overlap_df = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, read them back, and return each slot with its document ids."""
    output_dir = create_scratch_store(spark).path("tokens")
    layout = write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), output_dir, TRAINING_ORDER
    )
    documents = with_sequence_numbers(
        spark.read.parquet(join_path(output_dir, "documents")), layout
    )
    doc_ids_by_sequence = documents.groupBy("sequence").agg(
        sort_array(collect_list("doc_id")).alias("doc_ids")
    )
    n_tokens = least(
        layout.tokens - col("sequence") * layout.sequence_tokens,
        lit(layout.sequence_tokens),
    )
    slots = read_token_shards(spark, output_dir).withColumns(
        {"n_tokens": n_tokens, "ids_crc32": crc32("ids")}
    )
    joined_df = slots.drop("ids").join(doc_ids_by_sequence.hint("merge"), "sequence")
    return joined_df.select(
        "slot", "sequence", "shard", "byte_offset", "n_tokens", "ids_crc32", "doc_ids"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster, with a ``kept`` flag marking the cluster representative."""
    clusters = cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def texts_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with recurring templates, and return each document's text and the number of lines removed."""
    cleaned_docs = drop_recurring_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_docs.withColumn("n_chars", length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its position in a training sequence and a checksum of its token ids."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = with_main_text(pages, train_content_model(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return each document's removal counts and retained-text digest."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the record metadata."""
    output_dir = create_scratch_store(spark).path("archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
