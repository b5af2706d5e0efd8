"""DuckDB reference queries for profiling, cleaning and harmonising the raw editions."""

from crosswave.plans.sql_fragments import (
    BARRIERS,
    CURRENT_MANIFEST,
    DELIVERED,
    IS_ANALYSED,
    RAW,
    RAW_ANSWERS,
    RAW_CELLS,
    RESULTS,
    age,
    clean,
    flag,
    fold,
    half_up,
    is_flag_code,
    items,
    percent,
    place,
    send_time,
    tidy,
    total,
)

_IS_NUMERIC_FLAG = rf"regexp_full_match({clean('cell')}, '[01](\.0+)?')"
_NULL_SAFE_CELLS = "[coalesce(cell, '') FOR cell IN cells]"
_OPTIONS = rf"""options AS (
    SELECT *, regexp_replace(codigo, '\.[^.]*$', '') AS parent, {flag("cell")} AS flag
    FROM raw_answers WHERE {is_flag_code("codigo")}
)"""
_CLEANED = f"""CASE kind WHEN 'flag' THEN ({flag("cell")})::TEXT WHEN 'integer' THEN {age("cell")}::TEXT
                         WHEN 'timestamp' THEN {send_time("cell")}::TEXT ELSE {clean("cell")} END"""

_SILVER = f"""
WITH {RAW_ANSWERS},
cleaned AS (
    SELECT row_id, codigo,
           CASE WHEN codigo = '1.a' THEN 'integer' WHEN codigo = '0.d' THEN 'timestamp'
                WHEN {is_flag_code("codigo")} THEN 'flag' END AS kind, {_CLEANED} AS answer
    FROM raw_answers WHERE {IS_ANALYSED}
),
responses AS (
    SELECT row_id, map_from_entries(list((codigo, answer) ORDER BY codigo)) AS answers,
           count(*) FILTER (kind = 'flag' AND answer = '1') AS flags_set
    FROM cleaned WHERE answer IS NOT NULL GROUP BY 1
),
silver AS (
    SELECT DISTINCT survey_year AS ano_pesquisa, source_file AS arquivo_origem,
           coalesce(answers['0'], answers['0.a']) AS id_resposta, answers, flags_set
    FROM raw LEFT JOIN responses USING (row_id)
)"""

SILVER_CONSOLIDATE = f"""{_SILVER}
SELECT ano_pesquisa, arquivo_origem, id_resposta, answers['0.d']::TIMESTAMP AS data_envio,
       answers['1.a']::INT AS idade, answers['1.b'] AS genero, answers['1.i.2'] AS regiao, answers['2.g'] AS nivel,
       answers['2.h'] AS faixa_salarial, coalesce(cardinality(answers), 0)::INT AS answered,
       coalesce(flags_set, 0)::INT AS flags_set
FROM silver
"""

SILVER_TO_EXPORT = f"""{_SILVER}
SELECT ano_pesquisa, arquivo_origem, id_resposta, answers['1.a']::INT AS idade, answers['1.a.1'] AS idade_q1_a_1,
       answers['1.b'] AS genero, answers['1.c'] AS raca_etnia, answers['1.d'] AS pcd, answers['1.i'] AS estado,
       answers['1.i.1'] AS uf, answers['1.i.2'] AS regiao, answers['1.l'] AS nivel_ensino,
       answers['1.m'] AS q1_m_area_de_formacao, answers['2.a'] AS q2_a_situacao_de_trabalho, answers['2.b'] AS setor,
       answers['2.d'] AS atua_como_gestor, answers['2.f'] AS cargo_atual, answers['2.g'] AS nivel,
       answers['2.h'] AS faixa_salarial, answers['2.i'] AS experiencia_dados, answers['2.j'] AS experiencia_ti,
       answers['2.s'] AS modelo_trabalho_ideal, answers['4.a'] AS funcao_atuacao, answers['4.b'] AS fontes_dados,
       answers['3.e'] AS idade_q3_e, answers['3.f'] AS ia_uso_empresa, answers['3.g'] AS {BARRIERS},
       answers['3.h'] AS {RESULTS},
       answers[if(ano_pesquisa IN (2023, 2024), NULL, '4.c')] AS linguagem_preferida,
       answers[if(ano_pesquisa IN (2023, 2024), '4.c', '4.f')] AS cloud_preferida,
       answers[if(ano_pesquisa IN (2023, 2024), '4.h', NULL)] AS bi_preferida,
       answers[if(ano_pesquisa IN (2023, 2024), '4.f', '4.h')] AS ferramenta_de_bi_preferida,
       answers['6.d'] AS tecnologia_data_lake, answers['6.f'] AS tecnologia_data_warehouse
FROM silver
"""

CONSOLIDATE_ALL_QUESTIONS = f"""
WITH {RAW_ANSWERS},
columns AS (
    SELECT codigo || if(split_off, '__var' || survey_year, '') AS codigo_pergunta, survey_year, ordinal,
           bool_and({_IS_NUMERIC_FLAG}) AS numeric_flag
    FROM asked LEFT JOIN raw_cells USING (survey_year, ordinal) GROUP BY ALL
),
questions AS (
    SELECT codigo_pergunta,
           CASE WHEN codigo_pergunta = '1.a' THEN 'integer' WHEN codigo_pergunta = '0.d' THEN 'timestamp'
                WHEN bool_or(numeric_flag) THEN 'flag' ELSE 'string' END AS kind
    FROM columns GROUP BY 1
),
cleaned AS (
    SELECT row_id, survey_year, codigo_pergunta, {_CLEANED} AS answer
    FROM raw_cells JOIN columns USING (survey_year, ordinal) JOIN questions USING (codigo_pergunta)
),
kept AS (
    SELECT survey_year, min(row_id) AS row_id
    FROM (SELECT row_id, survey_year, list(answer ORDER BY codigo_pergunta) AS answers FROM cleaned GROUP BY ALL)
    GROUP BY survey_year, answers
)
SELECT codigo_pergunta, survey_year AS ano_pesquisa, kind,
       (SELECT count(*) FROM kept WHERE kept.survey_year = years.survey_year) AS responses, count(answer) AS filled,
       CASE WHEN kind = 'flag' THEN count(*) FILTER (answer = '1') END AS ones
FROM questions CROSS JOIN (VALUES (2023), (2024), (2025)) years(survey_year)
LEFT JOIN (FROM cleaned SEMI JOIN kept USING (row_id)) USING (codigo_pergunta, survey_year)
GROUP BY codigo_pergunta, survey_year, kind
"""

MANIFEST_ROW_CHECK = f"""
WITH {RAW}, {CURRENT_MANIFEST}, {DELIVERED}
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY survey_year) AS edition_ok FROM (
    SELECT survey_year, file_name, file_version, expected_rows, coalesce(records, 0) AS actual_rows,
           CASE WHEN file_version IS NULL THEN 'unlisted' WHEN records IS NULL THEN 'missing'
                WHEN records = expected_rows THEN 'ok' ELSE 'mismatch' END AS status
    FROM entries FULL JOIN delivered USING (survey_year, file_name))
"""

_COLUMNS = " UNION ALL ".join(
    f"""SELECT {year} AS survey_year, column_name AS bronze_column, column_name[2:]::INT AS ordinal
        FROM (DESCRIBE edition_{year}) WHERE column_name <> 'source_file'"""
    for year in (2023, 2024, 2025)
)
_NULL_COUNTS = f"""emptiness AS (
    SELECT survey_year, ordinal, count(row_id) AS all_rows, count(row_id) FILTER (coalesce(cell, '') = '') AS null_count
    FROM ({_COLUMNS}) LEFT JOIN raw_cells USING (survey_year, ordinal) GROUP BY ALL
)"""

EDITION_PROFILE = f"""
WITH {RAW_CELLS}, {_NULL_COUNTS},
variety AS (
    SELECT survey_year, count(DISTINCT source_file) AS files, count(*) - count(DISTINCT {_NULL_SAFE_CELLS}) AS repeats
    FROM raw GROUP BY 1
)
SELECT survey_year, max(all_rows) AS row_count, count(*)::INT AS column_count, coalesce(max(files), 0) AS file_count,
       coalesce(max(repeats), 0) AS exact_duplicates, sum(null_count)::BIGINT AS null_cells,
       (count(*) FILTER (null_count = all_rows))::INT AS empty_columns
FROM emptiness LEFT JOIN variety USING (survey_year) GROUP BY 1
"""

NULL_PROFILE = f"""
WITH {RAW_CELLS}, {_NULL_COUNTS}
SELECT *, place <= 10 AS top_ten FROM (
    SELECT survey_year, ordinal, header_text, null_count,
           {half_up("null_count", "greatest(all_rows, 1)", 1)} AS null_percent,
           {place("survey_year", "null_count DESC, ordinal")} AS place
    FROM emptiness LEFT JOIN edition_headers USING (survey_year, ordinal))
"""

INFER_FLAG_COLUMNS = f"""
WITH {RAW_CELLS}
SELECT *, CASE WHEN filled = 0 THEN 'empty' WHEN numeric_cells = filled THEN 'numeric_flag'
               WHEN flag_cells = filled THEN 'spelled_flag' ELSE 'other' END AS verdict
FROM (SELECT survey_year, bronze_column, count({clean("cell")}) AS filled,
             count(*) FILTER ({_IS_NUMERIC_FLAG}) AS numeric_cells, count({flag("cell")}) AS flag_cells
      FROM ({_COLUMNS}) LEFT JOIN raw_cells USING (survey_year, ordinal) GROUP BY ALL)
"""

EXACT_DUPLICATES = f"""
WITH {RAW}
SELECT survey_year, nullif(written[1], '') AS response_id, count(*) AS copies, count(*) - 1 AS removed,
       count(DISTINCT source_file) AS file_count, min(source_file) AS kept_file
FROM (SELECT *, {_NULL_SAFE_CELLS} AS written FROM raw) GROUP BY survey_year, written HAVING copies > 1
"""

CLEAN_FLAG_ANSWERS = f"""
WITH {RAW_ANSWERS}
SELECT survey_year AS ano_pesquisa, codigo, count(*) FILTER ({flag("cell")} = 1) AS ones,
       count(*) FILTER ({flag("cell")} = 0) AS zeros, count(row_id) FILTER ({clean("cell")} IS NULL) AS blanks,
       count(row_id) - ones - zeros - blanks AS unreadable
FROM asked LEFT JOIN raw_cells USING (survey_year, ordinal) WHERE {is_flag_code("codigo")} GROUP BY 1, 2
"""

CLEAN_AGE_AND_TIME = f"""
WITH {RAW_ANSWERS}
SELECT survey_year AS ano_pesquisa, {clean("cells[1]")} AS id_resposta, {age("age_cell")} AS idade,
       {send_time("time_cell")} AS data_envio, idade IS NULL AND {clean("age_cell")} IS NOT NULL AS bad_age,
       data_envio IS NULL AND {clean("time_cell")} IS NOT NULL AS bad_time
FROM raw
LEFT JOIN (SELECT row_id, cell AS age_cell FROM raw_answers WHERE codigo = '1.a') USING (row_id)
LEFT JOIN (SELECT row_id, cell AS time_cell FROM raw_answers WHERE codigo = '0.d') USING (row_id)
"""

ANSWER_FREQUENCIES = f"""
WITH {RAW_ANSWERS}
SELECT *, {total("ano_pesquisa, codigo")} AS base, {place("ano_pesquisa, codigo", "quantidade DESC, answer")} AS place
FROM (SELECT survey_year AS ano_pesquisa, codigo, {tidy("cell")} AS answer, count(*) AS quantidade
      FROM raw_answers WHERE answer <> '' AND split_part(codigo, '.', 1) <> '0' AND NOT {is_flag_code("codigo")}
      GROUP BY ALL)
"""

OPTION_SHARES = rf"""
WITH {RAW_ANSWERS}, {_OPTIONS},
ticked AS (SELECT survey_year, codigo, count(DISTINCT id_resposta) AS people FROM options WHERE flag = 1 GROUP BY ALL),
bases AS (SELECT survey_year, parent, count(DISTINCT id_resposta) AS people FROM options WHERE flag >= 0 GROUP BY ALL)
SELECT survey_year AS ano_pesquisa, codigo, parent, coalesce(ticked.people, 0) AS quantidade,
       coalesce(bases.people, 0) AS base, {percent()} AS percentual,
       {place("survey_year, parent", "coalesce(ticked.people, 0) DESC, line_no")} AS place
FROM (SELECT *, regexp_replace(codigo, '\.[^.]*$', '') AS parent FROM asked WHERE {is_flag_code("codigo")})
LEFT JOIN ticked USING (survey_year, codigo) LEFT JOIN bases USING (survey_year, parent)
"""

MULTISELECT_CONSISTENCY = rf"""
WITH {RAW_ANSWERS}, {_OPTIONS},
readings AS (
    SELECT survey_year, codigo, list_contains(named_items, {fold("label")}) AS named, coalesce(flag, 0) = 1 AS ticked
    FROM options
    JOIN (SELECT row_id, codigo AS parent, {items(fold("cell"))} AS named_items FROM raw_answers) USING (row_id, parent)
)
SELECT o.survey_year AS ano_pesquisa, o.codigo, count(*) FILTER (named AND ticked) AS agreeing,
       count(*) FILTER (named AND NOT ticked) AS only_named, count(*) FILTER (ticked AND NOT named) AS only_ticked
FROM asked o
JOIN asked p ON p.survey_year = o.survey_year AND p.codigo = regexp_replace(o.codigo, '\.[^.]*$', '')
LEFT JOIN readings r ON r.survey_year = o.survey_year AND r.codigo = o.codigo
WHERE {is_flag_code("o.codigo")} GROUP BY 1, 2
"""
