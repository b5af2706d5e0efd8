"""DuckDB reference queries for standardised answers and free-text answer reports."""

from crosswave.plans.sql_fragments import (
    BARRIERS,
    PEOPLE,
    RESULTS,
    TECHNOLOGY_ITEMS,
    answered,
    category,
    fold,
    items,
    long_form,
    match,
    percent,
    place,
    tidy,
    total,
)

_FREE_TEXT_ANSWERS = ["setor", "cargo_atual", "estado", "nivel_ensino"]
_ANSWERS_BY_RULE_SET = {
    "funcao": "funcao_atuacao",
    "nivel": "nivel",
    "genero": "genero",
    "regiao": "regiao",
    "modelo": "modelo_trabalho_ideal",
    "salario": "faixa_salarial",
    "prioridade": "idade_q3_e",
}
_LIST_ANSWERS = """linguagem_preferida cloud_preferida bi_preferida ferramenta_de_bi_preferida tecnologia_data_lake
    tecnologia_data_warehouse modelo_trabalho_ideal""".split()

STANDARDISE_ANSWERS = f"""
WITH {PEOPLE}
SELECT ano_pesquisa, id_resposta, {category("funcao", "funcao_atuacao", cut=28)} AS funcao,
       {category("nivel")} AS nivel, {category("genero")} AS genero, {category("regiao")} AS regiao,
       {category("modelo", "modelo_trabalho_ideal", cut=32)} AS modelo,
       {category("salario", "faixa_salarial", cut=22)} AS salario, {category("prioridade", "idade_q3_e")} AS prioridade,
       {category("resultado", RESULTS, cut=22)} AS resultado
FROM people
"""

TECHNOLOGY_MENTIONS = f"""
WITH {PEOPLE}, {TECHNOLOGY_ITEMS}
SELECT ano_pesquisa, id_resposta, tipo_tecnologia, tecnologia, count(*)::INT AS mentions, min(nth)::INT AS first_place
FROM technology_items GROUP BY ALL
"""

VALID_TOTALS = f"""
WITH {PEOPLE}
SELECT ano_pesquisa, question, count(*) FILTER ({answered("answer")}) AS valid_answers, count(*) AS respondents,
       100 * valid_answers::DOUBLE / count(*) AS answer_percent,
       count(DISTINCT {fold("answer")}) FILTER ({answered("answer")}) AS distinct_answers
FROM ({long_form([*_ANSWERS_BY_RULE_SET.values(), "setor", "ia_uso_empresa", BARRIERS, RESULTS], "question")}) GROUP BY 1, 2
"""

CATEGORY_TOP_N = f"""
WITH {PEOPLE},
counts AS (
    SELECT question, {tidy("answer")} AS categoria, count(*) AS quantidade
    FROM ({long_form(_FREE_TEXT_ANSWERS, "question")}) WHERE categoria NOT IN ('', 'Não informado') GROUP BY ALL
)
SELECT *, {percent()} AS percentual
FROM (SELECT question, categoria, {place("question", "quantidade DESC, categoria")} AS place, quantidade,
             {total("question")} AS base FROM counts)
WHERE place <= 10
"""

ANSWER_SPELLINGS = f"""
WITH {PEOPLE},
counts AS (
    SELECT column_name, {fold("answer")} AS answer_key, {tidy("answer")} AS spelling, count(*) AS uses
    FROM ({long_form(_FREE_TEXT_ANSWERS, "column_name")}) GROUP BY ALL
)
SELECT *, if(length(main_spelling) <= 28, main_spelling, rtrim(left(main_spelling, 27), ' ') || '…') AS short_label
FROM (SELECT column_name, answer_key, sum(uses)::BIGINT AS quantidade, count(*) AS spellings,
             first(spelling ORDER BY uses DESC, spelling) AS main_spelling
      FROM counts WHERE answer_key NOT IN ('', 'nan', 'none', 'null') GROUP BY ALL)
"""

_RULE_MATCH_RESULTS = " UNION ALL ".join(
    f"""SELECT '{rule_set}' AS rule_set, ano_pesquisa, {fold(column)} AS answer,
               {match(rule_set, column, only="length(r.term) > 0")} IS NULL AS unknown FROM people"""
    for rule_set, column in _ANSWERS_BY_RULE_SET.items()
)

UNMATCHED_ANSWERS = f"""
WITH {PEOPLE},
filled AS (SELECT *, count(*) OVER (PARTITION BY rule_set) AS base FROM ({_RULE_MATCH_RESULTS}) WHERE answer <> '')
SELECT *, {percent()} AS percentual FROM (
    SELECT rule_set, answer, count(*) AS quantidade, min(ano_pesquisa) AS first_edition,
           max(ano_pesquisa) AS last_edition, base
    FROM filled WHERE unknown GROUP BY ALL)
"""

ANSWER_DRIFT = f"""
WITH {PEOPLE},
counts AS (
    SELECT *, count(*) AS uses
    FROM (SELECT ano_pesquisa, column_name, unnest({items(fold("answer"))}) AS item
          FROM ({long_form(_LIST_ANSWERS, "column_name")})) GROUP BY ALL
),
sizes AS (SELECT ano_pesquisa, column_name, sum(uses) AS size FROM counts GROUP BY ALL),
differences AS (
    SELECT a.ano_pesquisa, a.column_name, b.column_name AS earlier, 2 * a.size * b.size AS whole, c.item,
           abs(sum(if(c.ano_pesquisa = a.ano_pesquisa, c.uses * b.size, -c.uses * a.size))) AS difference
    FROM sizes a JOIN sizes b ON b.ano_pesquisa = a.ano_pesquisa - 1
    JOIN counts c ON (c.ano_pesquisa = a.ano_pesquisa AND c.column_name = a.column_name)
                  OR (c.ano_pesquisa = b.ano_pesquisa AND c.column_name = b.column_name)
    GROUP BY ALL
),
distances AS (
    SELECT ano_pesquisa, column_name, earlier, ((2000000 * sum(difference) + whole) // (2 * whole)) / 1e6 AS distance
    FROM differences GROUP BY ano_pesquisa, column_name, earlier, whole
)
SELECT *, coalesce(own_distance > 0.5, true) AS drifted FROM (
    SELECT ano_pesquisa, column_name, max(distance) FILTER (earlier = column_name) AS own_distance,
           first(earlier ORDER BY distance, earlier) AS closest_column, min(distance) AS closest_distance
    FROM distances GROUP BY 1, 2)
"""
