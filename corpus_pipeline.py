"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input data directory. All but the last preserve
their input columns, regardless of column names or nulls. The first stage drops texts that are null or have no letters.
Later stages drop rows with a null id and deduplicate by id, keeping the text that sorts first. Long texts are never
truncated, ties are broken by the smallest id, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from crosswave.llm.decontamination import drop_contaminated
from crosswave.llm.frames import unique_column_name, store
from crosswave.llm.language import filter_by_language_score, train_language_model
from crosswave.llm.line_templates import drop_recurring_lines
from crosswave.llm.packing import pack_documents
from crosswave.llm.queries import read_corpus_table
from crosswave.llm.simhash import drop_near_duplicates
from crosswave.session import build_session
from crosswave.storage import temporary_store


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents, then filter all documents by language score."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that match recurring templates, and recompute ``n_chars`` for modified texts.

    Near-duplicates are still present at this stage, so their paragraphs also recur. Each template is kept in its
    first document so that a heavily duplicated document isn't removed along with its duplicates.
    """
    dropped_count_col = unique_column_name(docs, "n_dropped")
    cleaned_df = drop_recurring_lines(
        docs, keep_first=True, count_column=dropped_count_col
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars",
            when(col(dropped_count_col) > 0, length).otherwise(col("n_chars")),
        )
    return cleaned_df.drop(dropped_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each chunk with its token ids and position."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_store(spark) as temp_store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), temp_store)
        return store(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
