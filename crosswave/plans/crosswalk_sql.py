"""DuckDB reference queries for crosswalk validation and column naming."""

from crosswave.plans.sql_fragments import (
    IS_ANALYSED,
    WHITE_SPACE,
    clean,
    fold,
    is_flag_code,
    match,
    place,
    sheet_entries,
    strip,
    tidy,
)


def _slug(text: str, max_length: int, ampersand_replacement: str = "_e_") -> str:
    slug_expr = f"regexp_replace(replace({fold(text)}, '&', '{ampersand_replacement}'), '[^a-z0-9]+', '_', 'g')"
    return f"nullif(trim(left(trim({slug_expr}, '_'), {max_length}), '_'), '')"


def _normalise_header(header: str) -> str:
    cleaned_expr = tidy(f"replace(replace({header}, chr(65279), ''), chr(34), chr(39))")
    return rf"lower(regexp_replace({cleaned_expr}, ' *([,._]) *', '\1', 'g'))"


def _questions_cte(crosswalk_table: str) -> str:
    return f"""questions AS (
        SELECT line_no, {tidy("codigo")} AS code, split_off,
               {tidy("codigo")} || if(split_off, '__var' || survey_year, '') AS codigo_pergunta,
               list(survey_year ORDER BY survey_year) AS years, last(label ORDER BY survey_year) AS newest_label
        FROM ({sheet_entries(crosswalk_table)}) WHERE {tidy("header")} <> '' GROUP BY 1, 2, 3, 4
    )"""


_QUOTED_ITEM_PATTERN = f"""{WHITE_SPACE}*(''[^'']*''|"[^"]*"){WHITE_SPACE}*"""

QUESTION_DICTIONARY = rf"""
WITH attempts AS (
    SELECT *, {strip("header_text")} AS text,
           regexp_extract(text, '^\({_QUOTED_ITEM_PATTERN},{_QUOTED_ITEM_PATTERN}\)$', ['code', 'label']) AS pair,
           regexp_extract(text, '(?s)^([0-9]+(?:\.[A-Za-z0-9]+)+)[ _](.*)$', ['code', 'label']) AS dotted
    FROM edition_headers
),
parsed AS (
    SELECT *, CASE WHEN pair.code <> '' THEN [pair.code[2:-2], pair.label[2:-2]]
                   WHEN dotted.code <> '' THEN [dotted.code, dotted.label]
                   WHEN contains(text, '_') THEN [split_part(text, '_', 1), substr(text, instr(text, '_') + 1)]
                   ELSE [text, text] END AS parts
    FROM attempts
)
SELECT survey_year, ordinal, printf('c%03d', ordinal) AS bronze_column, header_text AS raw_column_name,
       {strip("parts[1]")} AS raw_question_code, {strip("parts[2]")} AS raw_question_label
FROM parsed
"""

CROSSWALK_COVERAGE = f"""
WITH named AS (
    SELECT survey_year, header AS column_name, count(*) AS uses, min(line_no) AS first_line
    FROM ({sheet_entries("crosswalk_draft")}) WHERE header <> '' GROUP BY ALL
),
headers AS (
    SELECT DISTINCT survey_year, header_text AS column_name FROM edition_headers WHERE survey_year IN (2023, 2024, 2025)
)
SELECT survey_year, column_name, 'extra' AS problem, uses, first_line
FROM named ANTI JOIN headers USING (survey_year, column_name)
UNION ALL SELECT survey_year, column_name, 'duplicated', uses, first_line FROM named WHERE uses > 1
UNION ALL
SELECT survey_year, column_name, 'missing', 0, NULL FROM headers ANTI JOIN named USING (survey_year, column_name)
"""

RESOLVE_COLUMNS = f"""
WITH wanted AS (
    SELECT line_no, survey_year, {strip("header")} AS wanted, {_normalise_header("header")} AS normal
    FROM ({sheet_entries("crosswalk_draft")}) WHERE {tidy("header")} <> ''
),
judged AS (
    SELECT line_no, survey_year, wanted,
           CASE WHEN bool_or(header_text = wanted) THEN 'exact' WHEN count(ordinal) = 1 THEN 'normalised'
                WHEN count(ordinal) > 1 THEN 'ambiguous' ELSE 'unresolved' END AS status,
           coalesce(min(ordinal) FILTER (header_text = wanted), if(count(ordinal) = 1, min(ordinal), NULL)) AS ordinal
    FROM wanted
    LEFT JOIN (SELECT *, {_normalise_header("header_text")} AS normal FROM edition_headers) USING (survey_year, normal)
    GROUP BY 1, 2, 3
)
SELECT judged.*, header_text FROM judged LEFT JOIN edition_headers USING (survey_year, ordinal)
"""

MAPPING_CONFLICTS = f"""
WITH named AS (
    SELECT line_no, survey_year, {fold("coluna_unificada_final")} AS target, {tidy("codigo")} AS code,
           {clean("header")} AS source
    FROM ({sheet_entries("crosswalk_draft")}) WHERE target <> ''
)
SELECT target, 'two_sources' AS problem, survey_year::TEXT AS scope,
       array_to_string(list_sort(list(DISTINCT code)), ',') AS codes, count(*) AS line_count
FROM named WHERE source IS NOT NULL GROUP BY target, survey_year HAVING count(DISTINCT source) > 1
UNION ALL
SELECT target, 'mixed_kinds', 'all', array_to_string(list_sort(list(DISTINCT code)), ','), count(DISTINCT line_no)
FROM named GROUP BY target HAVING count(DISTINCT {is_flag_code("code")}) > 1
"""

SPLIT_QUESTIONS = f"""
WITH {_questions_cte("crosswalk_draft")},
named AS (
    SELECT *, concat_ws('__', 'q' || replace(codigo_pergunta, '.', '_'), {_slug("newest_label", 40, "_")}) AS name
    FROM questions
)
SELECT line_no, codigo_pergunta, array_to_string(years, ',') AS presente_em,
       concat_ws('_', name, nullif({place("name", "line_no")}, 1)) AS coluna_unificada
FROM named
"""

COLUMN_MAPPING = f"""
WITH kept AS (
    SELECT *, coalesce({clean("rotulo_2025")}, {clean("rotulo_2024")}, {clean("rotulo_2023")}, '') AS label,
           replace(label, '_', ' ') AS spaced, concat('q', {_slug("codigo", 58)}) AS q
    FROM crosswalk WHERE {IS_ANALYSED} QUALIFY {place("codigo", "line_no")} = 1
),
named AS (
    SELECT *, coalesce(
        {_slug("coluna_unificada_final", 70)},
        {match("nome", "spaced")},
        CASE WHEN codigo LIKE '%.%.%'
             THEN coalesce({match("prefixo", "spaced")}, {match("prefixo_codigo", "codigo")}, q || '_')
                  || coalesce({_slug("label", 48)}, 'resposta') END,
        q || '_' || coalesce({_slug("label", 58)}, 'resposta')) AS name
    FROM kept
)
SELECT codigo AS codigo_pergunta, label,
       if(line_no > min(line_no) OVER (PARTITION BY name) AND codigo NOT IN ('0', '0.a'), name || '_' || q, name)
           AS coluna_silver,
       CASE WHEN {is_flag_code("codigo")} THEN 'binary' WHEN coluna_silver = 'idade' THEN 'integer'
            WHEN coluna_silver = 'data_envio' THEN 'timestamp' ELSE 'string' END AS kind,
       concat_ws(',', if({tidy("coluna_original_2023")} <> '', 2023, NULL),
                 if({tidy("coluna_original_2024")} <> '', 2024, NULL),
                 if({tidy("coluna_original_2025")} <> '', 2025, NULL)) AS presente_em
FROM named
"""

PRESENCE_SUMMARY = f"""
WITH {_questions_cte("crosswalk")}
SELECT section, count(*) AS questions, count(*) FILTER (len(years) = 3) AS in_three,
       count(*) FILTER (len(years) = 2) AS in_two, count(*) FILTER (len(years) = 1) AS in_one,
       count(*) FILTER (split_off) AS split_off
FROM (SELECT *, unnest([split_part(code, '.', 1), 'all']) AS section FROM questions) GROUP BY 1
"""

SUGGEST_QUESTION_MATCHES = f"""
WITH items AS (
    SELECT line_no, codigo, survey_year, list_distinct(regexp_extract_all({fold("label")}, '[a-z0-9]+')) AS words
    FROM ({sheet_entries("crosswalk")}) WHERE len(words) > 0
),
candidates AS (
    SELECT a.line_no, a.survey_year, b.line_no AS suggested_line, b.codigo AS suggested_code,
           len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
    FROM items a JOIN items b ON b.survey_year = a.survey_year - 1
    WHERE similarity >= 0.3 QUALIFY {place("a.line_no, a.survey_year", "similarity DESC, b.line_no")} = 1
)
SELECT codigo, survey_year, suggested_code, similarity,
       CASE WHEN suggested_line IS NULL THEN 'none' WHEN suggested_line = line_no THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM items LEFT JOIN candidates USING (line_no, survey_year) WHERE survey_year > 2023
"""
