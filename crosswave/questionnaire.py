"""Questionnaire column names and constants shared by all layers."""

EDITIONS = (2023, 2024, 2025)

# The edition that is still being collected. Its response counts aren't comparable with those of closed editions.
OPEN_EDITION = 2025

NOT_INFORMED = "Não informado"

# Columns of the raw and bronze layers.
RAW_EDITION = "survey_year"
RAW_FILE = "source_file"

# Columns of the response table, from silver onward.
EDITION = "ano_pesquisa"
SOURCE_FILE = "arquivo_origem"
RESPONSE_ID = "id_resposta"
SENT_AT = "data_envio"
ROW_NO = "row_no"
AGE = "idade"
CURRENT_WORK_MODEL = "modelo_trabalho_atual"
IDEAL_WORK_MODEL = "modelo_trabalho_ideal"
AI_PRIORITY = "idade_q3_e"
AI_USES = "ia_uso_empresa"
AI_BARRIERS = "q3_g_motivos_para_nao_usar_ai_generativa_e_llm"
AI_RESULTS = "q3_h_empresa_esta_conseguindo_ter_bons_resultados_com_llms"
DATA_LAKE = "tecnologia_data_lake"
DATA_WAREHOUSE = "tecnologia_data_warehouse"

# Measure columns of the indicator tables.
COUNT = "quantidade"
BASE = "base"
TOTAL = "total_respondentes"
PERCENT = "percentual"

# Rule set -> the answer column it standardises.
RULE_SET_ANSWERS = {
    "funcao": "funcao_atuacao",
    "nivel": "nivel",
    "genero": "genero",
    "regiao": "regiao",
    "modelo": IDEAL_WORK_MODEL,
    "salario": "faixa_salarial",
    "prioridade": AI_PRIORITY,
    "resultado": AI_RESULTS,
}

# Schema drift: exports of these editions store some technology answers under another question's column name.
# Corrected column -> (source column in the drifted editions, source column in all others).
DRIFTED_EDITIONS = (2023, 2024)
DRIFTED_COLUMNS = {
    "linguagem_corrigida": ("cloud_preferida", "linguagem_preferida"),
    "cloud_corrigida": ("ferramenta_de_bi_preferida", "cloud_preferida"),
    "bi_corrigida": ("bi_preferida", "ferramenta_de_bi_preferida"),
}

# Technology type -> the column that holds its comma-separated answers after schema drift is corrected.
TECHNOLOGY_ANSWERS = {
    "Linguagem": "linguagem_corrigida",
    "Cloud": "cloud_corrigida",
    "Ferramenta de BI": "bi_corrigida",
    "Data Lake": DATA_LAKE,
    "Data Warehouse": DATA_WAREHOUSE,
}

# Usage flags for day-to-day tools: 1, 0, or null if the question wasn't answered.
TOOL_FLAGS = (
    "usa_sql",
    "usa_python",
    "usa_r",
    "usa_java",
    "usa_scala",
    "usa_cloud_aws",
    "usa_cloud_gcp",
    "usa_cloud_azure",
    "usa_bi_painel",
    "usa_bi_planilha",
    "usa_etl_orquestrador",
    "usa_etl_scripts",
)
