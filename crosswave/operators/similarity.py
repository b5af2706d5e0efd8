"""Exact similarity joins that avoid all-pairs comparison: edit distance for names, Jaccard similarity for labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    substr,
    unhex,
    when,
)

from crosswave.functions.text import words
from crosswave.operators.components import connected_components
from crosswave.operators.crosswalk import CODE, LINE, unpivot_editions, sheet_editions
from crosswave.operators.skew import with_salted_aggregates
from crosswave.questionnaire import RAW_EDITION
from crosswave.storage import materialise


def build_single_edit_edges(names_df: DataFrame, min_length: int) -> DataFrame:
    """Build edges that connect ``id``s if and only if a chain of single edits connects their ``name``s.

    Two names differ by one substitution if deleting the same position gives the same string, and by one
    insertion if a deletion turns one into the other. Names that share a deletion variant are linked to a
    single hub rather than pairwise, which preserves connectivity with a linear number of edges. Variants are
    shuffled as SHA-256 digests, so shuffle size is linear rather than quadratic in name length.
    """
    name, position = col("name"), col("position")
    eligible_df = names_df.where(length(name) >= min_length)
    deletion_variant = concat(left(name, position - 1), substr(name, position + 1))
    deletions_df = eligible_df.withColumn(
        "position", explode(sequence(lit(1), length(name)))
    ).select("id", position, unhex(sha2(deletion_variant, 256)).alias("text"))
    hubs_df = deletions_df.groupBy("text", "position").agg(
        F.min("id").alias("other"), count("*").alias("names")
    )
    substitutions_df = deletions_df.join(
        hubs_df.where(col("names") > 1), ["text", "position"]
    )
    name_digests_df = eligible_df.select(
        col("id").alias("other"), unhex(sha2(name, 256)).alias("text")
    )
    insertions_df = deletions_df.join(name_digests_df, "text")
    return substitutions_df.select("id", "other").union(
        insertions_df.select("id", "other")
    )


def cluster_spellings(names_df: DataFrame, min_length: int = 5) -> DataFrame:
    """Cluster distinct ``name``s, each with a ``mentions`` count, that are connected by chains of single edits.

    Each cluster is labelled with its most frequent name. Names shorter than ``min_length`` remain singletons,
    since one edit can turn a short name into an unrelated one.
    """
    nodes_df = materialise(names_df.withColumn("id", monotonically_increasing_id()))
    components_df = connected_components(
        build_single_edit_edges(nodes_df, min_length)
    ).withColumnRenamed("node", "id")
    members_df = nodes_df.join(components_df, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    return with_salted_aggregates(
        members_df,
        "component",
        "id",
        group_name=min_by("name", struct(-col("mentions"), "name")),
        group_size=count("*"),
        group_mentions=F.sum("mentions"),
    ).drop("id", "component")


def _explode_prefix_tokens(labels_df: DataFrame, threshold: float) -> DataFrame:
    """Explode each label into its rarest tokens, at least one of which any sufficiently similar label must share.

    Similar labels share at least ``threshold`` of each label's tokens, so the rarest shared token can't be
    among a label's most frequent ones (prefix filtering; Chaudhuri et al., ICDE 2006). Common tokens like "de",
    which would pair nearly all labels, are mostly pruned.
    """
    postings_df = labels_df.withColumn("word", explode("words"))
    frequency_window = Window.partitionBy(RAW_EDITION, "words").orderBy("count", "word")
    ranked_df = postings_df.join(
        postings_df.groupBy("word").count(), "word"
    ).withColumn("rank", row_number().over(frequency_window))
    token_count = size("words")
    return ranked_df.where(
        (token_count - col("rank") + 1) / token_count >= threshold
    ).drop("count", "rank")


def match_similar_labels(sheet_df: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Match each crosswalk label to the line whose previous-year label has the highest Jaccard similarity.

    ``verdict`` indicates whether the best match is the same line, a different line, or none meets ``threshold``.
    Labels with identical token sets are compared only once.
    """
    tokenised_df = unpivot_editions(sheet_df).select(
        LINE, CODE, RAW_EDITION, array_sort(words("label")).alias("words")
    )
    tokenised_df = tokenised_df.where(size("words") > 0)
    labels_df = tokenised_df.groupBy(RAW_EDITION, "words").agg(
        F.min(struct(LINE, CODE)).alias("first")
    )
    prefix_index_df = _explode_prefix_tokens(labels_df, threshold)
    previous_year_df = prefix_index_df.select(
        (col(RAW_EDITION) + 1).alias(RAW_EDITION),
        "word",
        col("words").alias("earlier_words"),
        "first",
    )
    similarity = size(array_intersect("words", "earlier_words")) / size(
        array_union("words", "earlier_words")
    )
    best_matches_df = (
        prefix_index_df.drop("first")
        .join(previous_year_df, [RAW_EDITION, "word"])
        .withColumn("similarity", similarity)
        .where(col("similarity") >= threshold)
        .groupBy(RAW_EDITION, "words")
        .agg(
            min_by("first", struct(-col("similarity"), "first")).alias("match"),
            F.max("similarity").alias("similarity"),
        )
    )
    matched_df = tokenised_df.where(
        col(RAW_EDITION) > sheet_editions(sheet_df)[0]
    ).join(best_matches_df, [RAW_EDITION, "words"], "left")
    match_status = (
        when(isnull("match"), "none")
        .when(col(f"match.{LINE}") == col(LINE), "agrees")
        .otherwise("differs")
    )
    return matched_df.select(
        CODE,
        RAW_EDITION,
        col(f"match.{CODE}").alias("suggested_code"),
        "similarity",
        match_status.alias("verdict"),
    )
