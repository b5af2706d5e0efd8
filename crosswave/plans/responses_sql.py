"""DuckDB definitions of the deduplication, data quality and release queries."""

from crosswave.plans.sql_fragments import KEYED, PEOPLE, clean, fold

_IS_NON_TEXT_COLUMN = (
    "c IN ('row_no', 'ano_pesquisa', 'data_envio', 'idade') OR starts_with(c, 'usa_')"
)

DEDUP_BY_KEY = f"""
WITH {PEOPLE}
SELECT ano_pesquisa || '::' || id_resposta AS respondent_key, ano_pesquisa, id_resposta, row_no, data_envio, genero,
       nivel, faixa_salarial, rows_seen
FROM people
JOIN (SELECT ano_pesquisa, id_resposta, count(*) AS rows_seen FROM keyed GROUP BY ALL) USING (ano_pesquisa, id_resposta)
"""

DUPLICATE_KEYS = f"""
WITH {KEYED}
SELECT *, CASE WHEN submissions = 1 THEN 'redelivered' WHEN profiles = 1 THEN 'same_profile'
               ELSE 'conflicting' END AS verdict
FROM (SELECT ano_pesquisa, id_resposta, count(*) AS row_count, count(DISTINCT row_no) AS submissions,
             min(row_no) AS first_row, max(row_no) AS last_row, min(data_envio) AS first_sent,
             max(data_envio) AS last_sent,
             count(DISTINCT [{fold("genero")}, {fold("regiao")}, {fold("nivel")}, {fold("faixa_salarial")}]) AS profiles
      FROM keyed GROUP BY ALL HAVING row_count > 1)
"""

SILVER_QUALITY_REPORT = f"""
WITH kept AS (
    SELECT DISTINCT ano_pesquisa, data_envio, idade, COLUMNS('^usa_'),
           {clean(f"COLUMNS(lambda c: NOT ({_IS_NON_TEXT_COLUMN}))")}
    FROM respondents
),
counts AS (SELECT (SELECT count(*) FROM respondents) AS rows_in, (SELECT count(*) FROM kept) AS rows_out),
repeated AS (SELECT ano_pesquisa, id_resposta FROM kept WHERE id_resposta IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS('^(idade|genero|regiao|cargo_atual|nivel|faixa_salarial)$')) FROM kept)
    ON COLUMNS(*) INTO NAME name VALUE empty_rows
)
SELECT 'linhas_bronze_total' AS indicador, rows_in::TEXT AS valor, 'Linhas recebidas de todas as edições' AS descricao
FROM counts
UNION ALL SELECT 'linhas_silver_total', rows_out::TEXT, 'Linhas que restam sem as cópias' FROM counts
UNION ALL SELECT 'linhas_duplicadas_exatas_removidas', (rows_in - rows_out)::TEXT, 'Cópias descartadas' FROM counts
UNION ALL
SELECT 'colunas_silver', (count(*) - 1)::TEXT, 'Colunas da tabela, com as de procedência' FROM (DESCRIBE respondents)
UNION ALL
SELECT 'anos_presentes', coalesce(string_agg(ano_pesquisa::TEXT, ',' ORDER BY ano_pesquisa), ''),
       'Edições com ao menos uma linha'
FROM (SELECT DISTINCT ano_pesquisa FROM kept)
UNION ALL
SELECT 'id_resposta_nulo', count(*)::TEXT, 'Linhas sem id; impedem a publicação' FROM kept WHERE id_resposta IS NULL
UNION ALL
SELECT 'chaves_ano_id_duplicadas', count(*)::TEXT, 'Pares de edição e id com várias linhas; ficam na tabela'
FROM repeated
UNION ALL SELECT 'nulos_' || name, empty_rows::TEXT, 'Linhas sem valor em ' || name FROM nulls
"""

QUALITY_GATES = f"""
WITH {PEOPLE},
rules(rule_name, violations) AS (
    SELECT 'has_columns', (count(*) = 0)::BIGINT FROM (DESCRIBE respondents)
    UNION ALL SELECT 'has_rows', (count(*) = 0)::BIGINT FROM respondents
    UNION ALL
    SELECT 'required_columns', 3 - count(*)
    FROM (DESCRIBE respondents) WHERE column_name IN ('ano_pesquisa', 'arquivo_origem', 'id_resposta')
    UNION ALL SELECT 'edition_filled', count(*) FROM respondents WHERE ano_pesquisa IS NULL
    UNION ALL SELECT 'id_filled', count(*) FROM respondents WHERE {clean("id_resposta")} IS NULL
    UNION ALL SELECT 'key_unique', (SELECT count(*) FROM keyed) - count(*) FROM people
    UNION ALL
    SELECT 'editions_present', 3 - count(DISTINCT ano_pesquisa)
    FROM respondents WHERE ano_pesquisa IN (2023, 2024, 2025)
)
SELECT *, bool_and(passed OR NOT blocking) OVER () AS publishable
FROM (SELECT *, violations = 0 AS passed, rule_name <> 'key_unique' AS blocking FROM rules)
"""

PUBLISH_SELECTION = f"""
SELECT ano_pesquisa, nullif(arquivo_origem, '') AS arquivo_origem, nullif(id_resposta, '') AS id_resposta, idade,
       nullif(COLUMNS(lambda c: NOT ({_IS_NON_TEXT_COLUMN})
                      AND c NOT IN ('arquivo_origem', 'id_resposta', 'modelo_trabalho_atual', 'comentario')), '')
FROM respondents
"""

CATALOG_VALIDATION = f"""
SELECT ano_pesquisa, count(*) AS silver_rows, count(*) - count(valid_id) AS invalid_key_rows,
       count(valid_id) - count(DISTINCT valid_id) AS repeated_key_rows, count(DISTINCT valid_id) AS gold_respondents,
       true AS reconciled
FROM (SELECT ano_pesquisa, CASE WHEN ano_pesquisa IS NOT NULL THEN {clean("id_resposta")} END AS valid_id
      FROM respondents)
GROUP BY 1
"""
