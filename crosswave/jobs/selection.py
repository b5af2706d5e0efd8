"""Export the 34 analyst-facing columns from silver to the CSV that the report job reads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from crosswave.errors import QualityGateError
from crosswave.functions.expressions import quote_identifier
from crosswave.jobs.release import record_outcome
from crosswave.operators.columns import (
    find_missing_columns,
    ensure_columns,
    require_columns,
)
from crosswave.operators.crosswalk import PRESENT_IN, QUESTION_CODE
from crosswave.operators.naming import SILVER_NAME
from crosswave.operators.quality import evaluate_checks, has_columns
from crosswave.operators.question_columns import ANSWER_CODES, columns_by_code
from crosswave.questionnaire import (
    AGE,
    DRIFTED_COLUMNS,
    DRIFTED_EDITIONS,
    EDITION,
    EDITIONS,
    RESPONSE_ID,
    SOURCE_FILE,
)
from crosswave.runtime import collect_small, create_small_dataframe
from crosswave.sinks.files import write_csv, write_summary_csv
from crosswave.sources.csv_files import read_csv
from crosswave.sources.tables import read_table
from crosswave.storage import Store, require_path_exists

KEY_COLUMNS = [EDITION, SOURCE_FILE, RESPONSE_ID]

# Answer columns that follow the key columns, in published file order.
PUBLISHED_ANSWERS = """
    idade idade_q1_a_1 genero raca_etnia pcd estado uf regiao
    nivel_ensino q1_m_area_de_formacao q2_a_situacao_de_trabalho setor atua_como_gestor cargo_atual nivel
    faixa_salarial experiencia_dados experiencia_ti modelo_trabalho_ideal funcao_atuacao fontes_dados
    idade_q3_e ia_uso_empresa q3_g_motivos_para_nao_usar_ai_generativa_e_llm
    q3_h_empresa_esta_conseguindo_ter_bons_resultados_com_llms linguagem_preferida cloud_preferida
    bi_preferida ferramenta_de_bi_preferida tecnologia_data_lake tecnologia_data_warehouse
""".split()
PUBLISHED_COLUMNS = [*KEY_COLUMNS, *PUBLISHED_ANSWERS]


def _resolve_question_code(name: str, is_drifted: bool) -> str | None:
    """Return a published column's question code for editions with or without schema drift."""
    renames = {
        drifted if is_drifted else default: target
        for target, (drifted, default) in DRIFTED_COLUMNS.items()
    }
    return ANSWER_CODES.get(renames.get(name, name))


def _answers_by_code(
    responses: DataFrame, code_to_column: Mapping[str, str]
) -> DataFrame:
    """Map a harmonised table to the export layout, so readers apply one technology column correction to all exports."""

    def answer_column(code: str | None) -> Column:
        return (
            col(quote_identifier(code_to_column[code]))
            if code in code_to_column
            else lit(None)
        )

    def published_column(name: str) -> Column:
        drifted, default = (
            answer_column(_resolve_question_code(name, is_drifted))
            for is_drifted in (True, False)
        )
        value = when(col(EDITION).isin(*DRIFTED_EDITIONS), drifted).otherwise(default)
        return value.cast("int" if name == AGE else "string").alias(name)

    return require_columns(responses, KEY_COLUMNS, "silver").select(
        *KEY_COLUMNS, *map(published_column, PUBLISHED_ANSWERS)
    )


def _read_dictionary(
    spark: SparkSession, path: str
) -> tuple[dict[str, str], dict[str, Sequence[int]]]:
    """Return two mappings keyed by question code: its silver column name, and the editions that asked it."""
    require_path_exists(spark, path, "data dictionary")
    columns = [QUESTION_CODE, SILVER_NAME, PRESENT_IN]
    rows = collect_small(
        require_columns(read_csv(spark, path), columns, path).select(columns),
        "the dictionary",
    )
    code_to_editions = {
        code: [int(year) for year in years.split(",")]
        for code, _, years in rows
        if years
    }
    return {code: name for code, name, _ in rows}, code_to_editions


def publish_selection(
    spark: SparkSession, table: str, store: Store, dictionary_path: str | None = None
) -> DataFrame:
    """Write the 34 published columns for all rows of a table to CSV and return them as written.

    Silver answer columns are resolved by question code regardless of name, using the data dictionary at
    ``dictionary_path`` if given and column comments otherwise. Other tables are matched by column name. Columns with
    no source are null and are listed per edition in ``checks/unasked``. Questions asked in only some editions can
    be detected only with the dictionary.
    """
    responses = read_table(spark, table)
    code_to_column = columns_by_code(responses)
    code_to_editions = dict.fromkeys(code_to_column, EDITIONS)
    if dictionary_path:
        code_to_column, code_to_editions = _read_dictionary(spark, dictionary_path)
        require_columns(
            responses, code_to_column.values(), f"{table}, by its dictionary,"
        )
    if code_to_column:
        responses = _answers_by_code(responses, code_to_column)
        unasked = [
            (year, name)
            for year in sorted({*EDITIONS}.union(*code_to_editions.values()))
            for name in PUBLISHED_ANSWERS
            if year
            not in code_to_editions.get(
                _resolve_question_code(name, year in DRIFTED_EDITIONS), ()
            )
        ]
    else:
        unasked = [
            (year, name)
            for year in EDITIONS
            for name in find_missing_columns(responses, PUBLISHED_COLUMNS)
        ]

    selected = responses.select(
        *[name for name in PUBLISHED_COLUMNS if name in responses.columns]
    )
    _, passed = record_outcome(
        evaluate_checks(selected.limit(0), [has_columns(selected)]),
        store,
        "selection",
        "publishable",
    )
    if not passed:
        raise QualityGateError(
            "the selection was not published",
            [f"{table} has none of the selected columns"],
        )
    unasked = create_small_dataframe(
        spark, unasked, f"{EDITION} int, column_name string"
    )
    write_summary_csv(unasked, store.path("checks", "unasked"), unasked.columns)
    export_df = ensure_columns(
        ensure_columns(selected, [EDITION, AGE], "int"), PUBLISHED_COLUMNS
    )
    return write_csv(
        export_df.select(PUBLISHED_COLUMNS), store.path("published", "selection")
    )
