"""Profile raw answers: valid counts, top values, spelling variants, rule coverage gaps and drift between editions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from crosswave.functions.expressions import switch_case
from crosswave.functions.numbers import percent
from crosswave.functions.rules import RuleBook
from crosswave.functions.text import (
    NON_ANSWERS,
    NULL_TOKENS,
    to_comparison_key,
    split_comparison_keys,
    is_non_blank,
    truncate_label,
    normalise_or_empty,
)
from crosswave.operators.counting import (
    ANSWER,
    CATEGORY,
    QUESTION,
    Dimension,
    count_items,
    count_labels,
    sum_counts_where,
    sum_counts_by_labels,
    count_answers,
)
from crosswave.operators.rollups import top_n_shares
from crosswave.operators.shares import (
    totals,
    join_group_values,
    with_percent,
    with_group_total,
)
from crosswave.operators.similarity import cluster_spellings
from crosswave.questionnaire import BASE, COUNT, EDITION, NOT_INFORMED, RULE_SET_ANSWERS
from crosswave.storage import materialise

COLUMN = "column_name"


def _identity_mapping(columns: Sequence[str]) -> dict[str, str]:
    return {column: column for column in columns}


def count_valid_answers(respondents_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count valid answers and total respondents per edition and question, giving the base to report with each share."""
    key_counts_df = sum_counts_by_labels(
        count_answers(respondents_df, _identity_mapping(columns)),
        [EDITION, QUESTION],
        folded=to_comparison_key(ANSWER),
    )
    is_valid = ~col("folded").isin(*NON_ANSWERS)
    return key_counts_df.groupBy(EDITION, QUESTION).agg(
        sum_counts_where(is_valid).alias("valid_answers"),
        F.sum(COUNT).alias("respondents"),
        percent(sum_counts_where(is_valid), F.sum(COUNT)).alias("answer_percent"),
        count_if(is_valid).alias("distinct_answers"),
    )


def top_answers(
    respondents_df: DataFrame,
    columns: Sequence[str],
    limit: int = 10,
    exclude: Sequence[str] = (NOT_INFORMED,),
) -> DataFrame:
    """Return each question's most frequent whitespace-normalised answers across all editions, omitting ``exclude``."""
    counts_df = count_labels(
        respondents_df,
        {column: Dimension(column).as_array() for column in columns},
        by=[],
    )
    return top_n_shares(
        counts_df.where(~col(CATEGORY).isin(*exclude)), [QUESTION], CATEGORY, limit
    )


def spellings(
    respondents_df: DataFrame, columns: Sequence[str], label_length: int = 28
) -> DataFrame:
    """Group answers by comparison key, returning each group's most frequent spelling and a label derived from it."""
    spelling_counts_df = sum_counts_by_labels(
        count_answers(respondents_df, _identity_mapping(columns), by=[]),
        [QUESTION],
        spelling=normalise_or_empty(ANSWER),
    )
    grouped_df = spelling_counts_df.groupBy(
        col(QUESTION).alias(COLUMN), to_comparison_key("spelling").alias("answer_key")
    ).agg(
        F.sum(COUNT).alias(COUNT),
        count("*").alias("spellings"),
        min_by("spelling", struct(-col(COUNT), "spelling")).alias("main_spelling"),
    )
    answered_df = grouped_df.where(~col("answer_key").isin(*NULL_TOKENS))
    return answered_df.withColumn(
        "short_label", truncate_label("main_spelling", label_length)
    )


def find_unrecognised_answers(
    respondents_df: DataFrame, rules: RuleBook, rule_sets: Sequence[str]
) -> DataFrame:
    """Find normalised answers that match no rule or only a catch-all, with their share of the question's answers."""
    answer_counts_df = count_answers(
        respondents_df, {name: RULE_SET_ANSWERS[name] for name in rule_sets}
    )
    matched_category = switch_case(
        QUESTION,
        {name: rules[name].without_catch_alls().match(ANSWER) for name in rule_sets},
    )
    unmatched_keys = when(
        is_non_blank(ANSWER) & isnull(matched_category),
        array(to_comparison_key(ANSWER)),
    )
    unmatched_df = (
        answer_counts_df.select(
            EDITION, QUESTION, COUNT, explode(unmatched_keys).alias(ANSWER)
        )
        .groupBy(QUESTION, ANSWER)
        .agg(
            F.sum(COUNT).alias(COUNT),
            F.min(EDITION).alias("first_edition"),
            F.max(EDITION).alias("last_edition"),
        )
    )
    totals_df = answer_counts_df.groupBy(QUESTION).agg(
        sum_counts_where(is_non_blank(ANSWER)).alias(BASE)
    )
    return with_percent(
        join_group_values(unmatched_df, totals_df, [QUESTION])
    ).withColumnRenamed(QUESTION, "rule_set")


def _distances(item_counts_df: DataFrame) -> DataFrame:
    """Compute the total variation distance between each column of an edition and each column of the previous year.

    The distance is one minus the overlap of the two distributions, so only items present in both are
    joined. The overlap is summed with exact integer arithmetic, so the result doesn't depend on row order.
    """

    def shift_to_next_year(df: DataFrame, *join_keys: str) -> DataFrame:
        prefixed_cols = [
            col(name).alias(f"earlier_{name}")
            for name in df.columns
            if name not in (EDITION, *join_keys)
        ]
        return df.select(
            (col(EDITION).cast("bigint") + 1).alias(EDITION), *join_keys, *prefixed_cols
        )

    def multiply_as_decimal(left: str, right: str):
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    pair_keys = [EDITION, COLUMN, f"earlier_{COLUMN}"]
    with_totals_df = with_group_total(item_counts_df, [EDITION, COLUMN], "items")
    scaled_overlap = least(
        multiply_as_decimal(COUNT, "earlier_items"),
        multiply_as_decimal(f"earlier_{COUNT}", "items"),
    )
    overlaps_df = (
        with_totals_df.join(
            shift_to_next_year(with_totals_df, "item"), [EDITION, "item"]
        )
        .groupBy(pair_keys)
        .agg(F.sum(scaled_overlap).alias("common"))
    )

    totals_df = totals(item_counts_df, [EDITION, COLUMN], "items")
    denominator = multiply_as_decimal("items", "earlier_items")
    distance = (denominator - coalesce("common", lit(0))).cast(
        "double"
    ) / denominator.cast("double")
    pairs_df = totals_df.join(shift_to_next_year(totals_df), EDITION).join(
        overlaps_df, pair_keys, "left"
    )
    return pairs_df.select(*pair_keys, F.round(distance, 6).alias("distance"))


def detect_column_drift(
    respondents_df: DataFrame, columns: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Flag year-over-year distribution drift in each comma-separated column and find its closest prior-year column."""
    answer_counts_df = count_answers(
        respondents_df, _identity_mapping(columns)
    ).withColumnRenamed(QUESTION, COLUMN)
    distances_df = _distances(
        materialise(
            count_items(
                answer_counts_df,
                [EDITION, COLUMN],
                split_comparison_keys(ANSWER),
                "item",
            )
        )
    )
    earlier_column = col(f"earlier_{COLUMN}")
    closest_df = distances_df.groupBy(EDITION, COLUMN).agg(
        F.max(when(earlier_column == col(COLUMN), col("distance"))).alias(
            "own_distance"
        ),
        min_by(earlier_column, struct("distance", earlier_column)).alias(
            "closest_column"
        ),
        F.min("distance").alias("closest_distance"),
    )
    return closest_df.withColumn(
        "drifted", coalesce(col("own_distance") > threshold, lit(True))
    )


def group_similar_names(responses_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster the names in comma-separated columns by spelling similarity."""
    answer_counts_df = count_answers(responses_df, _identity_mapping(columns), by=[])
    name_counts_df = count_items(
        answer_counts_df, [], split_comparison_keys(ANSWER), "name"
    ).withColumnRenamed(COUNT, "mentions")
    return cluster_spellings(name_counts_df).withColumnRenamed("name", "tool_name")
