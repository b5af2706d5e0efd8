"""DuckDB definitions of the published indicators."""

from crosswave.plans.sql_fragments import (
    BARRIERS,
    PEOPLE,
    RESULTS,
    TECHNOLOGY_ITEMS,
    answered,
    category,
    listed,
    percent,
    place,
    tags,
    total,
)


def grid(**dimensions: tuple[str, str]) -> str:
    """Build SQL that counts respondents per edition and combination of listed categories, including zero counts.

    Each dimension is a (rule set, answer column) pair.
    """
    label_exprs = ", ".join(
        f"{category(rule_set, column)} AS {name}"
        for name, (rule_set, column) in dimensions.items()
    )
    category_joins = " CROSS JOIN ".join(
        listed(rule_set, name) for name, (rule_set, _) in dimensions.items()
    )
    keys = ["ano_pesquisa", *dimensions]
    return f"""
    SELECT *, {percent()} AS percentual FROM (
        SELECT *, {total(", ".join(keys[:-1]))} AS base FROM (
            SELECT {", ".join(keys)}, count(id_resposta) AS quantidade
            FROM editions CROSS JOIN {category_joins}
            LEFT JOIN (SELECT ano_pesquisa, id_resposta, {label_exprs} FROM people) USING ({", ".join(keys)})
            GROUP BY ALL))"""


def _top_five(label: str) -> str:
    return f"""
    SELECT *, {percent()} AS percentual FROM (
        SELECT ano_pesquisa, label, {place("ano_pesquisa", "quantidade DESC, label")} AS place, quantidade,
               {total("ano_pesquisa")} AS base
        FROM (SELECT ano_pesquisa, label, count(*) AS quantidade
              FROM (SELECT ano_pesquisa, {label} AS label FROM people) WHERE label <> 'Não informado' GROUP BY ALL))
    WHERE place <= 5"""


_LEVEL = ("nivel", "nivel")
_SALARY_GRID = grid(nivel=_LEVEL, faixa=("salario", "faixa_salarial"))

RESPONDENT_KPIS = f"""
WITH {PEOPLE}, counts AS (SELECT ano_pesquisa, count(*) AS quantidade FROM people GROUP BY ALL)
SELECT ano_pesquisa, if(ano_pesquisa = 2025, '2025–2026 (parcial)', ano_pesquisa::TEXT) AS edition_label, quantidade,
       replace(format('{{:,}}', quantidade), ',', '.') AS quantidade_text,
       (SELECT count(*) FROM people) AS series_total,
       ano_pesquisa = (SELECT max(ano_pesquisa) FROM counts) AS is_newest,
       ano_pesquisa IN (SELECT ano_pesquisa FROM counts WHERE ano_pesquisa <> 2025
                        ORDER BY quantidade DESC, ano_pesquisa LIMIT 1) AS is_largest_closed
FROM counts
"""

TOP_FUNCTIONS = f"""
WITH {PEOPLE} SELECT * RENAME (label AS funcao) FROM ({_top_five(category("funcao", "funcao_atuacao", cut=28))})
"""

LEVEL_COMPOSITION = f"""
WITH {PEOPLE}
SELECT ano_pesquisa, nivel, display_order, quantidade, base, percentual
FROM ({grid(nivel=_LEVEL)}) JOIN category_lists ON list_name = 'nivel' AND category = nivel
"""

SALARY_BY_LEVEL = f"""
WITH {PEOPLE} SELECT *, quantidade > 0 AND 100 * quantidade < base AS under_one_percent FROM ({_SALARY_GRID})
"""

MODAL_SALARY_BAND = f"""
WITH {PEOPLE}
SELECT ano_pesquisa, nivel, if(base = 0, 'sem respostas', category) AS faixa, quantidade, base, percentual
FROM ({_SALARY_GRID}) g JOIN category_lists ON list_name = 'salario' AND category = g.faixa
QUALIFY {place("ano_pesquisa, nivel", "quantidade DESC, display_order, category")} = 1
"""

REGION_SHARES = f"""
WITH {PEOPLE},
bases AS (SELECT ano_pesquisa, count(*) FILTER ({category("regiao")} <> 'Não informado') AS base FROM people GROUP BY 1)
SELECT *, {percent()} AS percentual
FROM (SELECT ano_pesquisa, regiao, quantidade FROM ({grid(regiao=("regiao", "regiao"))}))
JOIN bases USING (ano_pesquisa)
"""

GENDER_BY_LEVEL = f"""
WITH {PEOPLE}
SELECT *, {percent(total("ano_pesquisa, genero"), total("ano_pesquisa"))} AS edition_percent
FROM ({grid(nivel=_LEVEL, genero=("genero", "genero"))})
"""

TOP_TECHNOLOGIES = f"""
WITH {PEOPLE}, {TECHNOLOGY_ITEMS},
mentions AS (
    SELECT ano_pesquisa,
           CASE tipo_tecnologia WHEN 'Linguagem' THEN 'Linguagens' WHEN 'Ferramenta de BI' THEN 'Ferramentas de BI'
                ELSE tipo_tecnologia END AS tipo,
           {category("tecnologia", "item", cut=22)} AS tecnologia
    FROM technology_items
),
counts AS (SELECT *, count(*) AS quantidade FROM mentions WHERE tecnologia <> 'Não informado' GROUP BY ALL)
SELECT ano_pesquisa, tipo, tecnologia, {place("ano_pesquisa, tipo", "quantidade DESC, tecnologia")} AS place,
       quantidade, base, {percent()} AS percentual
FROM counts JOIN (SELECT ano_pesquisa, count(*) AS base FROM people GROUP BY ALL) USING (ano_pesquisa)
QUALIFY place <= 3
"""

AI_ADOPTION = f"""
WITH {PEOPLE},
uses AS (
    SELECT *, count(*) AS quantidade
    FROM (SELECT ano_pesquisa, unnest({tags("uso", "ia_uso_empresa")}) AS categoria FROM people) GROUP BY ALL
)
SELECT ano_pesquisa, 'prioridade' AS panel, categoria, quantidade, base, percentual
FROM ({grid(categoria=("prioridade", "idade_q3_e"))})
UNION ALL
SELECT ano_pesquisa, 'uso', categoria, quantidade, base, {percent()}
FROM uses JOIN (SELECT ano_pesquisa, count(*) AS base FROM people GROUP BY ALL) USING (ano_pesquisa)
"""

TOP_AI_BARRIERS = f"""
WITH {PEOPLE},
counts AS (
    SELECT *, count(*) AS quantidade
    FROM (SELECT ano_pesquisa, unnest({tags("motivo", BARRIERS)}) AS motivo FROM people) GROUP BY ALL
),
bases AS (SELECT ano_pesquisa, count(*) FILTER ({answered(BARRIERS)}) AS base FROM people GROUP BY 1)
SELECT ano_pesquisa, motivo, {place("ano_pesquisa", "quantidade DESC, motivo")} AS place, quantidade, base,
       {percent()} AS percentual
FROM counts JOIN bases USING (ano_pesquisa) QUALIFY place <= 5
"""

LLM_STAGES = f"""
WITH {PEOPLE}
SELECT ano_pesquisa, place,
       CASE label WHEN 'Parcialmente' THEN 'Piloto (impacto parcial)' WHEN 'Sim' THEN 'Produção (com impacto)'
            WHEN 'Não — em investigação' THEN 'Investigação / planejamento'
            WHEN 'Não — não iniciado' THEN 'Não iniciado' ELSE label END AS estagio,
       quantidade, base, percentual
FROM ({_top_five(category("resultado", RESULTS, cut=22))})
"""

WORK_MODEL_BY_EDITION = f"""
WITH {PEOPLE},
models AS (SELECT ano_pesquisa, {category("modelo", "modelo_trabalho_ideal")} AS model FROM people),
counts AS (
    SELECT ano_pesquisa, if(ano_pesquisa = 2025, 'intencao', 'ideal') AS question, category AS categoria,
           count(*) FILTER (model <> 'Não informado') AS valid_answers, count(*) FILTER (model = category) AS quantidade
    FROM models JOIN category_lists ON list_name = if(ano_pesquisa = 2025, 'intencao', 'modelo') GROUP BY ALL
)
SELECT *, {percent()} AS percentual
FROM (SELECT *, if(ano_pesquisa = 2025, valid_answers, {total("ano_pesquisa")}) AS base FROM counts)
"""
