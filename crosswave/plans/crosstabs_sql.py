"""DuckDB reference queries for the cross-tabulations that supplement the published indicators."""

from crosswave.plans.published_sql import grid
from crosswave.plans.sql_fragments import (
    BARRIERS,
    FUNCTION,
    PEOPLE,
    TECHNOLOGY_ITEMS,
    answered,
    category,
    listed,
    percent,
    place,
    stated,
    tags,
    total,
)

_IS_LATEST_EDITION = "ano_pesquisa = (SELECT max(ano_pesquisa) FROM people)"

FILTERED_ROLLUP = f"""
WITH {PEOPLE},
labelled AS (
    SELECT ano_pesquisa, {stated("setor")} AS setor, {FUNCTION} AS funcao, {category("nivel")} AS nivel
    FROM people WHERE {_IS_LATEST_EDITION}
),
requests AS (
    SELECT level_filter, level_filter NOT IN (SELECT nivel FROM labelled) AS fell_back
    FROM (VALUES ('Sênior'), ('Diretoria')) t(level_filter)
),
kept AS (
    SELECT *, {place("level_filter", "valor DESC, setor, funcao")} AS place
    FROM (SELECT level_filter, fell_back, ano_pesquisa, setor, funcao, count(*) AS valor
          FROM requests JOIN labelled ON fell_back OR nivel = level_filter GROUP BY ALL)
    QUALIFY place <= 8
)
SELECT level_filter, place, ano_pesquisa, setor, funcao, valor,
       {percent("valor", total("level_filter", "valor"))} AS displayed_percent, fell_back
FROM kept
"""

NESTED_TOP_TECHNOLOGIES = f"""
WITH {PEOPLE}, {TECHNOLOGY_ITEMS},
counts AS (
    SELECT tipo_tecnologia, tecnologia, count(DISTINCT id_resposta) AS quantidade
    FROM technology_items WHERE {_IS_LATEST_EDITION} GROUP BY ALL
)
SELECT tipo_tecnologia, tecnologia, (dense_rank() OVER (ORDER BY type_total DESC, tipo_tecnologia))::INT AS type_place,
       type_total, {place("tipo_tecnologia", "quantidade DESC, tecnologia")} AS place, quantidade
FROM (SELECT *, {total("tipo_tecnologia")} AS type_total FROM counts) QUALIFY place <= 3
"""

GENDER_BY_FUNCTION = f"""
WITH {PEOPLE},
labelled AS (
    SELECT ano_pesquisa, {FUNCTION} AS funcao, unnest([{category("nivel")}, 'Todos']) AS nivel,
           {category("genero")} AS own_gender
    FROM people
),
counts AS (
    SELECT ano_pesquisa, funcao, nivel, genero, count(*) FILTER (own_gender = genero) AS quantidade
    FROM labelled CROSS JOIN {listed("genero", "genero")}
    WHERE 'Não informado' NOT IN (funcao, own_gender) GROUP BY ALL
)
SELECT *, {percent()} AS percentual FROM (SELECT *, {total("ano_pesquisa, funcao, nivel")} AS base FROM counts)
"""

TECHNOLOGY_ADOPTION = f"""
WITH {PEOPLE},
flags AS (
    FROM (SELECT ano_pesquisa, {FUNCTION} AS funcao, COLUMNS('^usa_') FROM people)
    UNPIVOT INCLUDE NULLS (flag FOR tool IN (COLUMNS('^usa_')))
)
SELECT ano_pesquisa, funcao, tool, count(*) FILTER (flag = 1) AS quantidade, count(*) FILTER (flag IN (0, 1)) AS base,
       100 * quantidade::DOUBLE / nullif(base, 0) AS percentual
FROM flags GROUP BY 1, 2, 3
"""

AI_USE_BY_FUNCTION = f"""
WITH {PEOPLE},
labelled AS (
    SELECT ano_pesquisa, {FUNCTION} AS funcao, {tags("uso", "ia_uso_empresa")} AS uses
    FROM people WHERE {answered("ia_uso_empresa")}
)
SELECT *, {percent()} AS percentual FROM (
    SELECT ano_pesquisa, funcao, uso, count(*) FILTER (list_contains(uses, uso)) AS quantidade, count(*) AS base
    FROM labelled CROSS JOIN (SELECT DISTINCT category AS uso FROM category_rules WHERE rule_set = 'uso') GROUP BY ALL)
"""

REGION_LEVEL_WORK_MODEL = f"""
WITH {PEOPLE} {grid(regiao=("regiao", "regiao"), nivel=("nivel", "nivel"), modelo=("modelo", "modelo_trabalho_atual"))}
"""

EXECUTIVE_KPIS = f"""
WITH {PEOPLE},
outcomes AS (
    SELECT ano_pesquisa, unnest(['women', 'top_pay', 'remote', 'ai_first', 'skills_gap']) AS kpi, unnest([
        nullif({category("genero")}, 'Não informado') = 'Feminino',
        nullif({category("salario", "faixa_salarial")}, 'Não informado') = 'Acima de R$ 20 mil',
        nullif({category("modelo", "modelo_trabalho_atual")}, 'Não informado') = 'Modelo 100% remoto',
        nullif({category("prioridade", "idade_q3_e")}, 'Não informado') = 'Principal prioridade',
        CASE WHEN {answered(BARRIERS)}
             THEN list_contains({tags("motivo", BARRIERS)}, 'Falta de expertise ou recursos') END
    ]) AS hit FROM people
)
SELECT *, {percent()} AS percentual, ano_pesquisa = 2025 AS partial
FROM (SELECT ano_pesquisa, kpi, count(*) FILTER (hit) AS quantidade, count(hit) AS base FROM outcomes GROUP BY ALL)
"""

_SHARES = " UNION ALL ".join(
    f"SELECT '{rule_set}' AS rule_set, * FROM ({grid(categoria=(rule_set, answer))})"
    for rule_set, answer in [
        ("nivel",) * 2,
        ("genero",) * 2,
        ("regiao",) * 2,
        ("salario", "faixa_salarial"),
    ]
)

SHARE_CHANGE = f"""
WITH {PEOPLE}
SELECT ano_pesquisa, rule_set, categoria, quantidade, base, percentual,
       lag(percentual) OVER (PARTITION BY rule_set, categoria ORDER BY ano_pesquisa) AS previous_percent,
       percentual - previous_percent AS change_points, base < 30 AS small_base
FROM ({_SHARES})
"""

SHARE_INTERVALS = f"""
WITH {PEOPLE},
terms AS (
    SELECT *, 1.959964::DOUBLE AS z, nullif(base, 0)::DOUBLE AS n, quantidade / n AS p,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS reach
    FROM ({_SHARES})
)
SELECT ano_pesquisa, rule_set, categoria, quantidade, base, percentual,
       greatest(100 * (centre - reach), 0) AS low_percent, least(100 * (centre + reach), 100) AS high_percent
FROM terms
"""

TECHNOLOGY_PAIRS = f"""
WITH {PEOPLE}, {TECHNOLOGY_ITEMS},
named AS (
    SELECT *, count(*) OVER (PARTITION BY ano_pesquisa, tecnologia) AS users,
           count(DISTINCT id_resposta) OVER (PARTITION BY ano_pesquisa) AS base
    FROM (SELECT DISTINCT ano_pesquisa, id_resposta, tecnologia FROM technology_items)
)
SELECT *, together::DOUBLE * base / (count_a::DOUBLE * count_b) AS lift FROM (
    SELECT ano_pesquisa, a.tecnologia AS tecnologia_a, b.tecnologia AS tecnologia_b, count(*) AS together,
           a.users AS count_a, b.users AS count_b, a.base
    FROM named a JOIN named b USING (ano_pesquisa, id_resposta)
    WHERE a.tecnologia < b.tecnologia GROUP BY ALL HAVING together >= 3)
"""
