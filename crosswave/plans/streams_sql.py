"""DuckDB definitions of the streaming jobs' output after all available input has been processed."""

from crosswave.plans.gold_sql import GOLD_DIVERSITY
from crosswave.plans.sql_fragments import (
    CURRENT_MANIFEST,
    DELIVERED,
    PEOPLE,
    RAW,
    clean,
)

STREAM_BRONZE_INGEST = f"""
WITH {RAW}, {CURRENT_MANIFEST}, {DELIVERED}
SELECT file_name AS source_file, records AS bronze_rows, filled_cells, expected_rows,
       CASE WHEN expected_rows IS NULL THEN 'unlisted' WHEN records = expected_rows THEN 'complete'
            WHEN records < expected_rows THEN 'short' ELSE 'over' END AS status
FROM delivered LEFT JOIN entries USING (file_name) WHERE delivered.survey_year = 2025
"""

STREAM_RESPONDENT_TABLE = f"""
WITH {PEOPLE} SELECT ano_pesquisa, id_resposta, row_no, data_envio, genero, regiao, nivel, faixa_salarial FROM people
"""

STREAM_OPEN_EDITION_SHARES = (
    f"SELECT * EXCLUDE (ano_pesquisa) FROM ({GOLD_DIVERSITY}) WHERE ano_pesquisa = 2025"
)

STREAM_DAILY_SUBMISSIONS = f"""
SELECT *, (sum(submissions) OVER (PARTITION BY ano_pesquisa ORDER BY send_date))::BIGINT AS running_total
FROM (SELECT ano_pesquisa, make_timestamp(epoch_us(data_envio))::DATE AS send_date,
             count(DISTINCT row_no) AS submissions,
             count(DISTINCT row_no) FILTER ({clean("id_resposta")} IS NULL) AS without_id
      FROM respondents WHERE ano_pesquisa IS NOT NULL AND data_envio IS NOT NULL GROUP BY ALL)
"""
