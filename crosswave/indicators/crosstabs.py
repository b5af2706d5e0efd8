"""Crosstabs beyond the published indicators: heat maps, subtotals, changes between editions and executive KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from crosswave.functions.expressions import switch_case, evaluate_once, text_array
from crosswave.functions.numbers import percent, wilson_interval
from crosswave.functions.rules import CategoryLists, RuleBook
from crosswave.functions.text import is_answer
from crosswave.indicators.dimensions import category, job_function
from crosswave.operators.counting import (
    CATEGORY,
    QUESTION,
    Dimension,
    count_by,
    count_items,
    count_labels,
    count_tags,
    sum_counts_where,
)
from crosswave.operators.ranking import RANK
from crosswave.operators.rollups import (
    DISPLAYED_PERCENT,
    IS_FALLBACK,
    REQUEST,
    VALUE,
    filtered_rollups,
)
from crosswave.operators.shares import composition, with_percent
from crosswave.questionnaire import (
    AI_BARRIERS,
    AI_USES,
    BASE,
    COUNT,
    CURRENT_WORK_MODEL,
    EDITION,
    NOT_INFORMED,
    OPEN_EDITION,
    PERCENT,
    TOOL_FLAGS,
)

ALL_LEVELS = "Todos"

# Below this sample size, a single respondent shifts a share by more than three percentage points.
SMALL_BASE_THRESHOLD = 30


def gender_by_function(
    people: DataFrame, rules: RuleBook, lists: CategoryLists
) -> DataFrame:
    """Return the gender distribution by job function and level, with a subtotal per function."""
    counts = count_by(
        people,
        funcao=job_function(rules),
        nivel=category(rules, "nivel"),
        genero=category(rules, "genero"),
    ).where((col("funcao") != NOT_INFORMED) & (col("genero") != NOT_INFORMED))
    with_subtotals = count_items(
        counts, [EDITION, "funcao", "genero"], array("nivel", lit(ALL_LEVELS)), "nivel"
    )
    return composition(
        with_subtotals, [EDITION, "funcao", "nivel"], {"genero": lists["genero"]}
    )


def tool_adoption(
    people: DataFrame, rules: RuleBook, tools: Sequence[str] = TOOL_FLAGS
) -> DataFrame:
    """Return each tool's adoption rate by job function, among respondents who answered that tool's flag.

    The percentage is null when the base is zero, so a tool that was not surveyed does not appear unused.
    """
    function_dim = job_function(rules)
    tool_aggs = [
        struct(
            lit(tool).alias("tool"),
            count_if(col(tool) == 1).alias(COUNT),
            count_if(col(tool).isin(0, 1)).alias(BASE),
        )
        for tool in tools
    ]
    raw_counts = people.groupBy(EDITION, function_dim.answer).agg(
        array(*tool_aggs).alias("tools")
    )
    counts = (
        raw_counts.withColumn("funcao", function_dim.column())
        .select(EDITION, "funcao", inline("tools"))
        .groupBy(EDITION, "funcao", "tool")
        .agg(F.sum(COUNT).alias(COUNT), F.sum(BASE).alias(BASE))
    )
    return counts.withColumn(PERCENT, percent(COUNT, BASE, empty=None))


def ai_use_by_function(people: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the share of each AI use type by job function, among respondents who answered the question."""
    answer_counts = count_by(people, [EDITION, AI_USES], funcao=job_function(rules))
    counts = count_tags(
        answer_counts, [EDITION, "funcao"], AI_USES, rules["uso"], is_answer(AI_USES)
    )
    return with_percent(counts.where(col(BASE) > 0).withColumnRenamed(CATEGORY, "uso"))


def region_level_work_model(
    people: DataFrame, rules: RuleBook, lists: CategoryLists
) -> DataFrame:
    """Return the distribution of current work models by region and level."""
    counts = count_by(
        people,
        regiao=category(rules, "regiao"),
        nivel=category(rules, "nivel"),
        modelo=category(rules, "modelo", CURRENT_WORK_MODEL),
    )
    return composition(
        counts, [EDITION], {axis: lists[axis] for axis in ("regiao", "nivel", "modelo")}
    )


def executive_kpis(
    people: DataFrame, rules: RuleBook, open_edition: int = OPEN_EDITION
) -> DataFrame:
    """Return five headline KPIs per edition, each as a share of the respondents who answered its question."""

    def has_category(dimension: Dimension, expected: str) -> Dimension:
        return Dimension(
            dimension.answer,
            lambda text: evaluate_once(
                dimension.label(text),
                lambda label: when(label != NOT_INFORMED, label == expected),
            ),
        )

    def has_skills_gap(text):
        return when(
            is_answer(text),
            array_contains(
                rules["motivo"].tags(text), "Falta de expertise ou recursos"
            ),
        )

    predicates = {
        "women": has_category(category(rules, "genero"), "Feminino"),
        "top_pay": has_category(category(rules, "salario"), "Acima de R$ 20 mil"),
        "remote": has_category(
            category(rules, "modelo", CURRENT_WORK_MODEL), "Modelo 100% remoto"
        ),
        "ai_first": has_category(category(rules, "prioridade"), "Principal prioridade"),
        "skills_gap": Dimension(AI_BARRIERS, has_skills_gap),
    }
    counts = count_labels(
        people, {name: predicate.as_array() for name, predicate in predicates.items()}
    )
    kpis = counts.groupBy(EDITION, col(QUESTION).alias("kpi")).agg(
        sum_counts_where(col(CATEGORY)).alias(COUNT),
        sum_counts_where(isnotnull(CATEGORY)).alias(BASE),
    )
    return with_percent(kpis).withColumn("partial", col(EDITION) == open_edition)


def category_shares(
    people: DataFrame,
    rules: RuleBook,
    lists: CategoryLists,
    rule_sets: Sequence[str] = ("nivel", "genero", "regiao", "salario"),
) -> DataFrame:
    """Compute the distribution of each rule set's listed categories per edition, in a single pass."""
    counts = count_labels(
        people, {name: category(rules, name).as_array() for name in rule_sets}
    )
    categories = switch_case(
        QUESTION, {name: text_array(lists[name]) for name in rule_sets}
    )
    return composition(
        counts, [EDITION, QUESTION], {CATEGORY: categories}
    ).withColumnRenamed(QUESTION, "rule_set")


def with_edition_change(shares: DataFrame) -> DataFrame:
    """Add each category's share in the previous edition, the percentage-point change and a small-base flag.

    Unlike counts, shares are comparable between the open edition and closed ones.
    """
    previous_percent = lag(PERCENT).over(
        Window.partitionBy("rule_set", CATEGORY).orderBy(EDITION)
    )
    return shares.withColumn("previous_percent", previous_percent).withColumns(
        {
            "change_points": col(PERCENT) - col("previous_percent"),
            "small_base": col(BASE) < SMALL_BASE_THRESHOLD,
        }
    )


def with_confidence_intervals(shares: DataFrame) -> DataFrame:
    """Add a Wilson confidence interval to each share. It covers sampling error, not self-selection bias."""
    low, high = wilson_interval(COUNT, BASE)
    return shares.withColumns({"low_percent": low, "high_percent": high})


def sectors_by_level(
    people: DataFrame, rules: RuleBook, levels: Sequence[str], limit: int = 8
) -> DataFrame:
    """Return the top (sector, job function) pairs for each of ``levels``, given one edition's respondents.

    A level with no respondents falls back to the pairs across all levels and is flagged ``fell_back``.
    """
    counts = count_by(
        people,
        setor=Dimension("setor"),
        funcao=job_function(rules),
        nivel=category(rules, "nivel"),
    )
    dimensions = [EDITION, "setor", "funcao"]
    ranked = filtered_rollups(
        counts, dimensions, {level: {"nivel": level} for level in levels}, limit
    )
    return ranked.select(
        col(REQUEST).alias("level_filter"),
        RANK,
        *dimensions,
        VALUE,
        DISPLAYED_PERCENT,
        IS_FALLBACK
    )
