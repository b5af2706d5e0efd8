"""The nine published indicators.

Each reports its denominator in ``base``: valid answers to the question, answers in the listed categories, or all
respondents. Rounding percentages is left to the presentation layer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    equal_null,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from crosswave.functions.expressions import switch_case, relabel, text_array
from crosswave.functions.numbers import format_thousands, edition_label, percent
from crosswave.functions.rules import CategoryLists, RuleBook
from crosswave.functions.text import is_answer
from crosswave.indicators.dimensions import LABEL_LENGTHS, category, chart_label
from crosswave.indicators.technologies import (
    TECHNOLOGY,
    TYPE,
    named_technologies,
    tally_technology_answers,
)
from crosswave.operators.counting import (
    ANSWER,
    CATEGORY,
    QUESTION,
    count_by,
    count_items,
    count_tags,
    sum_counts_where,
    sum_counts_by_labels,
    count_combinations,
)
from crosswave.operators.ranking import RANK, top_by_count
from crosswave.operators.rollups import top_n_shares
from crosswave.operators.shares import (
    composition,
    fill_grid,
    grid_total,
    totals,
    with_percent,
)
from crosswave.questionnaire import (
    AI_BARRIERS,
    AI_PRIORITY,
    AI_USES,
    BASE,
    COUNT,
    EDITION,
    NOT_INFORMED,
    OPEN_EDITION,
    PERCENT,
)

NO_ANSWERS = "sem respostas"

# Chart display labels for technology types and LLM project stages.
TYPE_TITLES = {"Linguagem": "Linguagens", "Ferramenta de BI": "Ferramentas de BI"}
STAGE_TITLES = {
    "Parcialmente": "Piloto (impacto parcial)",
    "Sim": "Produção (com impacto)",
    "Não — em investigação": "Investigação / planejamento",
    "Não — não iniciado": "Não iniciado",
}


def respondent_kpis(
    respondent_counts: DataFrame, open_edition: int = OPEN_EDITION
) -> DataFrame:
    """Indicator 1: KPIs from per-edition counts. The open edition is labelled partial and never ranked by volume."""
    edition = col(EDITION)
    closed_sort_key = when(edition != open_edition, struct(col(COUNT), -edition))
    series = respondent_counts.agg(
        collect_list(struct(EDITION, COUNT)).alias("editions"),
        F.sum(COUNT).alias("series_total"),
        F.max(EDITION).alias("newest"),
        max_by(EDITION, closed_sort_key).alias("largest_closed"),
    )
    return series.select("*", inline("editions")).select(
        EDITION,
        edition_label(EDITION, open_edition).alias("edition_label"),
        COUNT,
        format_thousands(COUNT).alias("quantidade_text"),
        "series_total",
        equal_null(EDITION, "newest").alias("is_newest"),
        equal_null(EDITION, "largest_closed").alias("is_largest_closed"),
    )


def _top_answer_shares(
    people: DataFrame, rules: RuleBook, rule_set: str, limit: int
) -> DataFrame:
    counts = count_by(people, **{rule_set: chart_label(rules, rule_set)})
    return top_n_shares(
        counts.where(col(rule_set) != NOT_INFORMED), [EDITION], rule_set, limit
    )


def top_functions(people: DataFrame, rules: RuleBook, limit: int = 5) -> DataFrame:
    """Indicator 2: the most common job functions, among respondents who reported one."""
    return _top_answer_shares(people, rules, "funcao", limit)


def level_composition(
    people: DataFrame, rules: RuleBook, lists: CategoryLists
) -> DataFrame:
    """Indicator 2: the distribution of listed levels per edition."""
    levels = composition(
        count_by(people, nivel=category(rules, "nivel")),
        [EDITION],
        {"nivel": lists["nivel"]},
    )
    order = switch_case(
        "nivel",
        {
            level: lit(position)
            for level, position in lists.display_order("nivel").items()
        },
    )
    return levels.select(
        EDITION, "nivel", order.cast("int").alias("display_order"), COUNT, BASE, PERCENT
    )


def salary_by_level(
    people: DataFrame, rules: RuleBook, lists: CategoryLists
) -> DataFrame:
    """Indicator 3: the distribution of listed salary bands per level.

    Non-zero shares below 1% are flagged so they are not displayed as 0%.
    """
    counts = count_by(
        people, nivel=category(rules, "nivel"), faixa=category(rules, "salario")
    )
    grid = composition(
        counts, [EDITION], {"nivel": lists["nivel"], "faixa": lists["salario"]}
    )
    return grid.withColumn(
        "under_one_percent", (col(COUNT) > 0) & (col(COUNT) * 100 < col(BASE))
    )


def modal_salary_band(
    people: DataFrame, rules: RuleBook, lists: CategoryLists
) -> DataFrame:
    """Indicator 3: the most common salary band per level, with ties broken by display order."""
    display_order = array_position(text_array(lists["salario"]), col("faixa"))
    modal_band = min_by("faixa", struct(-col(COUNT), display_order))
    levels = (
        salary_by_level(people, rules, lists)
        .groupBy(EDITION, "nivel")
        .agg(
            when(F.sum(COUNT) > 0, modal_band).otherwise(NO_ANSWERS).alias("faixa"),
            F.max(COUNT).alias(COUNT),
            F.sum(COUNT).alias(BASE),
        )
    )
    return with_percent(levels)


def region_shares(
    people: DataFrame, rules: RuleBook, lists: CategoryLists
) -> DataFrame:
    """Indicator 4: each listed region's share of respondents who reported a region, including unmatched regions."""
    counts = count_by(people, regiao=category(rules, "regiao"))
    grid = fill_grid(
        counts,
        [EDITION],
        {"regiao": lists["regiao"]},
        base=sum_counts_where(col("regiao") != NOT_INFORMED),
    )
    return with_percent(grid.select(EDITION, "regiao", COUNT, BASE))


def gender_by_level(
    people: DataFrame, rules: RuleBook, lists: CategoryLists
) -> DataFrame:
    """Indicator 5: the gender distribution per level, and each gender's share across all listed levels."""
    counts = count_by(
        people, nivel=category(rules, "nivel"), genero=category(rules, "genero")
    )
    grid = composition(
        counts, [EDITION], {"nivel": lists["nivel"], "genero": lists["genero"]}
    )
    return grid.withColumn(
        "edition_percent", percent(grid_total(EDITION, "genero"), grid_total(EDITION))
    )


def top_technologies(people: DataFrame, rules: RuleBook, limit: int = 3) -> DataFrame:
    """Indicator 6: the most mentioned technologies of each type, with all respondents as the denominator."""
    group_cols = [EDITION, TYPE]
    raw_counts = tally_technology_answers(people)
    items = named_technologies(rules, LABEL_LENGTHS["tecnologia"])(col(ANSWER))
    counts = count_items(raw_counts, group_cols, items, TECHNOLOGY).where(
        col(TECHNOLOGY) != NOT_INFORMED
    )
    ranked = top_n_shares(
        counts, group_cols, TECHNOLOGY, limit, bases=totals(raw_counts, group_cols)
    )
    return ranked.withColumn(TYPE, relabel(TYPE, TYPE_TITLES)).withColumnRenamed(
        TYPE, "tipo"
    )


def ai_adoption(people: DataFrame, rules: RuleBook, lists: CategoryLists) -> DataFrame:
    """Indicator 7: the distribution of declared AI priorities, and each use type's share of all respondents."""
    raw_counts = count_combinations(people, EDITION, AI_PRIORITY, AI_USES)
    counts = sum_counts_by_labels(
        raw_counts, [EDITION], categoria=category(rules, "prioridade").column()
    )
    priorities = composition(counts, [EDITION], {CATEGORY: lists["prioridade"]})
    uses = with_percent(
        count_tags(raw_counts, [EDITION], AI_USES, rules["uso"], lit(True)).where(
            col(COUNT) > 0
        )
    )
    panels = priorities.withColumn("panel", lit("prioridade")).unionByName(
        uses.withColumn("panel", lit("uso"))
    )
    return panels.select(EDITION, "panel", CATEGORY, COUNT, BASE, PERCENT)


def top_ai_barriers(people: DataFrame, rules: RuleBook, limit: int = 5) -> DataFrame:
    """Indicator 8: the most common barriers to AI, among respondents who answered the question."""
    raw_counts = count_combinations(people, EDITION, AI_BARRIERS)
    counts = count_tags(
        raw_counts, [EDITION], AI_BARRIERS, rules["motivo"], is_answer(AI_BARRIERS)
    )
    ranked = top_by_count(counts.where(col(COUNT) > 0), [EDITION], [CATEGORY], limit)
    return with_percent(
        ranked.select(EDITION, col(CATEGORY).alias("motivo"), RANK, COUNT, BASE)
    )


def llm_stages(people: DataFrame, rules: RuleBook, limit: int = 5) -> DataFrame:
    """Indicator 8: the most common LLM project stages. Editions without this question produce no rows."""
    stage = relabel("resultado", STAGE_TITLES).alias("estagio")
    return _top_answer_shares(people, rules, "resultado", limit).select(
        EDITION, RANK, stage, COUNT, BASE, PERCENT
    )


def work_model_by_edition(
    people: DataFrame,
    rules: RuleBook,
    lists: CategoryLists,
    open_edition: int = OPEN_EDITION,
) -> DataFrame:
    """Indicator 9: the ideal work model or, for the open edition, the reaction to a return to the office.

    Both questions share one column, so each edition uses the category list and denominator of the question it asked.
    """
    is_open = col(EDITION) == open_edition
    grid = fill_grid(
        count_by(people, categoria=category(rules, "modelo")),
        [EDITION],
        {
            CATEGORY: when(is_open, text_array(lists["intencao"])).otherwise(
                text_array(lists["modelo"])
            )
        },
        valid_answers=sum_counts_where(col(CATEGORY) != NOT_INFORMED),
    )
    question = when(is_open, "intencao").otherwise("ideal").alias(QUESTION)
    base = (
        when(is_open, col("valid_answers")).otherwise(grid_total(EDITION)).alias(BASE)
    )
    return with_percent(
        grid.select(EDITION, question, CATEGORY, "valid_answers", COUNT, base)
    )
