"""Small synthetic test tables that consist mostly of edge-case values."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

BLANKS = [None, "", " ", "\t\r\n", "\x0b\x0c"]
EDGE_CASE_TEXTS = [
    *BLANKS,
    *[
        "\xa0",
        "nan",
        "NULL",
        "None",
        "Não informado",
        "NAO  INFORMADO",
        "Se\u0302nior",
        "Todos",
        "a - b",
    ],
    *[
        'say "hi", twice',
        "back\\slash\\",
        "two\r\nlines",
        "x\u2028",
        "😀" * 30,
        "\uffee",
        "#first",
        "word " * 12,
    ],
    *[
        "20000",
        "R$ 0.002.001",
        "9" * 45,
        "1.2345",
        "bi",
        "bim",
        "BI:",
        " centro\toeste ",
    ],
]
TOOLS = [
    "Python",
    "python",
    "SQL",
    "Amazon Web Services",
    "amazon  web services (x)",
    "databriks",
    "Não informado",
]
TOOLS += ["lagoa", "lagos", "lagoas", "lagõa", "alagoas", "lago"]
TOOLS += ["a very long name of a tool 1", "a very long name of a tool 2"]
DUPLICATE_IDS = [*BLANKS, "hot", "hot", " hot", "HOT", "007", "a  b"]
TOOL_COLUMNS = ("preferida", "tecnologia_", "fontes_")

FLAGS = [
    *BLANKS,
    "1",
    "0",
    "1.0",
    "0.00",
    " 1,0 ",
    "sim",
    "NÃO",
    "t",
    "F",
    "2",
    "talvez",
    "1.",
    "01",
    "1\u2028",
]
NUMERIC_FLAGS = [None, "", " ", "1", "0", " 1.0", "0.000\n"]
AGES = [
    *BLANKS,
    "34",
    " 34,9 ",
    "+7.",
    "-0.5",
    "2147483647",
    "2147483648",
    "1e2",
    ".5",
    "3 4",
    "abc",
    "\u0663",
]
TIMES = [
    *BLANKS,
    "02/01/2024 03:04:05",
    "02/01/2024  03:04",
    "2024-01-02 03:04:05",
    "2024-02-29T23:59:59",
]
TIMES += [
    "30/02/2024 00:00",
    "2/1/2024 03:04",
    "2024-01-02 24:00:00",
    "2024-01-02 03:04:60",
    "2024-01-02 03:04",
    "x",
]
LISTS = [*BLANKS, "Água", "agua , Fogo,", "fogo,fogo", ",", "Terra"]

# One tuple per question: (code, label, unified column name, review decision, survey years, possible values).
QUESTIONS = [
    (
        "0",
        "Id",
        "id_resposta",
        "OK",
        [2023],
        ["1", "2", " 2", "3", "4", "5", "hot", "hot", "HOT", " ", None],
    ),
    (
        "0.a",
        "token",
        None,
        "OK",
        [2024, 2025],
        ["a", "b", "b ", "c", "d", "e", "hot", "hot", "hot", "", None],
    ),
    ("0.d", "data/hora_envio", None, None, [2024, 2025], TIMES),
    ("1.a", "Idade", "idade", "OK", [2023, 2024, 2025], AGES),
    ("1.a.1", "Faixa idade", None, "OK", [2023, 2025], ["0", "1"]),
    (
        "1.b",
        "Gênero",
        " ",
        "OK",
        [2023, 2024, 2025],
        ["Feminino", "MASCULINO ", *EDGE_CASE_TEXTS],
    ),
    ("1.g", "Reside no país", None, "OK", [2023, 2024], FLAGS),
    (
        "2.g",
        "Nível",
        "Nível & cargo",
        "AJUSTAR",
        [2023, 2024, 2025],
        ["Júnior", "pleno", "Sênior", *BLANKS],
    ),
    (
        "2.n",
        "Idade do cargo",
        None,
        "ok; separar:2023 ;SEPARAR:2030",
        [2023, 2024, 2025],
        NUMERIC_FLAGS,
    ),
    ("4.d", 'Elementos, "todos"', None, "OK", [2023, 2025], LISTS),
    ("4.d.1", "Água", None, "OK", [2023, 2024, 2025], FLAGS),
    ("4.d.2", "Fogo", None, "OK", [2023, 2025], NUMERIC_FLAGS),
    ("4.d.3", None, None, "OK", [2025], [None]),
    ("5.x.1", "Python & R", None, "SEPARAR:2024", [2024], FLAGS),
    ("9.a", "Observações", None, "OK", [2023, 2024, 2025], EDGE_CASE_TEXTS),
]

SHEET_HEADER = (
    "codigo,presente_em,rotulo_2023,coluna_original_2023,rotulo_2024,coluna_original_2024,"
    "rotulo_2025,coluna_original_2025,coluna_unificada_final,ok_ou_ajustar"
)
UPLOADS = {
    "top_2023-2024.csv": b"a,b\n1,2",
    "in/P_2023-2024.CSV": '\ufeff"a,1",b\r\n\r\n"x\r\ny",""\r\n \r\n"""",\\,3\r\n'.encode(),
    "in/2024-2025.csv": b'a\n""\n\n,\n"a""b"\n',
    "in/2025-2026.csv": b"a,b,c\n",
    "in/2025-2026.csv.bak": b"a\n1\n",
    "2023-2024/empty.csv": b"",
    "2023-2024/lines.csv": b"\n\r\n\n",
    "both/2023-2024_2024-2025.csv": (
        'é,b\n"' + 'long ""cell"",\n' * 5000 + '",😀\n'
    ).encode(),
    "both/2023-2024.csv": b"\n\na,b\n,\n1\n",
    "s/crosswalk.csv": f'\ufeff{SHEET_HEADER}\n"1\n2",é\n\n3\n'.encode(),
    "s/Crosswalk latin.csv": f'extra,{SHEET_HEADER}\r\né,"a\r\nb"\r\n'.replace(
        ",", ";"
    ).encode("latin-1"),
    "s/crosswalk tab.csv": SHEET_HEADER.replace("codigo", '"codigo"')
    .replace(",", "\t")
    .encode(),
    "s/crosswalk pipes.csv": SHEET_HEADER.replace(",", "|").encode(),
    "s/crosswalk padded.csv": SHEET_HEADER.replace(",", ", ").encode(),
    "s/crosswalk book.csv": b"PK\x03\x04\xff",
    "s/crosswalk none.csv": b"",
}


def _generate_responses(sample_rows, rng):
    def generate_answer(name):
        if any(part in name for part in TOOL_COLUMNS):
            return (
                rng.choice([", ", ",", " ,\t"]).join(
                    rng.choices([*TOOLS, "", " "], k=rng.randrange(5))
                )
                or None
            )
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.3
            else rng.choice(sample_rows)[name]
        )

    responses = []
    for row_no in rng.sample(range(-20, 2000), 400):
        submitted_at = datetime(2025, 11, 1, tzinfo=timezone.utc) + timedelta(
            hours=rng.randint(-30, 30)
        )
        response = {name: generate_answer(name) for name in sample_rows[0]}
        response |= {
            name: rng.choice([0, 1, 1, None, 2])
            for name in response
            if name.startswith("usa_")
        }
        response |= {
            "row_no": row_no,
            "ano_pesquisa": rng.choice(
                [2023, 2024, 2024, 2025, 2025, 2025, 2021, None]
            ),
            "arquivo_origem": rng.choice(["a.csv", " a.csv", ""]),
            "id_resposta": rng.choice(
                [rng.choice(DUPLICATE_IDS), str(row_no), str(row_no)]
            ),
            "data_envio": rng.choice(
                [None, submitted_at, submitted_at - timedelta(microseconds=1)]
            ),
            "idade": rng.choice([None, -1, 20, 25, 30, 30, 999]),
        }
        responses += [response] * rng.choice([1, 1, 1, 3])
        if row_no % 9 == 0:
            responses.append({**response, "row_no": row_no + 5000})
    empty_response = {
        "row_no": 9999,
        "arquivo_origem": "z",
        "ano_pesquisa": 2020,
        "id_resposta": "1",
    }
    return [
        *rng.sample(responses, len(responses)),
        dict.fromkeys(sample_rows[0]) | empty_response,
    ]


def _format_header(year, code, label):
    return (
        f"('P{code.replace('.', '_')} ', '{label}')"
        if year == 2023
        else f"{code}_{label}"
    )


def _generate_raw_edition(year, rng):
    question_values = [values for *_, years, values in QUESTIONS if year in years]
    file_names = [f"{year} a+b%20[1].csv", f"{year}_é=2.csv", f"_{year}.csv"]
    records = []
    for _ in range(40):
        cells = [rng.choice(values) for values in question_values]
        variants = [
            cells,
            cells,
            [cell or rng.choice([None, ""]) for cell in cells],
            [*cells[:-1], "other remark"],
        ]
        records += [
            [rng.choice(file_names), *variant]
            for variant in variants[: rng.randint(1, 4)]
        ]
    column_names = [
        "source_file",
        *[f"c{ordinal:03d}" for ordinal in range(len(question_values))],
    ]
    return pa.table(
        {
            name: pa.array(column, pa.string())
            for name, column in zip(column_names, zip(*records))
        }
    )


def _build_manifest(editions):
    entries = []
    for year, edition in editions.items():
        names = edition["source_file"].to_pylist()
        valid_file, corrected_file, bad_file = sorted(set(names))
        files = [(valid_file, year, 1, names.count(valid_file))] * 2 + [
            (f"never_{year}.csv", year, 1, 0)
        ]
        files += [
            (corrected_file, year, 1, 1),
            (corrected_file, year, 2, names.count(corrected_file)),
        ]
        files += {
            2023: [(bad_file, year, 1, 1)],
            2024: [],
            2025: [(bad_file, 2026, 1, names.count(bad_file))],
        }[year]
        entries += [
            (name, file_year, str(year), version, count, "0" * 64)
            for name, file_year, version, count in files
        ]
    return entries


def _build_crosswalk():
    rows = []
    for line_no, (code, label, name, decision, years, _) in enumerate(QUESTIONS, 1):
        columns = []
        for year in (2023, 2024, 2025):
            columns += (
                [label, _format_header(year, code, label)]
                if year in years
                else [None, None]
            )
        rows.append((line_no, code, None, *columns, name, decision))
    return rows


def _build_draft_crosswalk():
    variant = '\ufeff( "P4_d_1 " , "ÁGUA")'
    return [
        *_build_crosswalk()[:-2],
        (
            20,
            " 4.d.1",
            "x",
            "Água",
            variant,
            "Água",
            " 4.d.1_Água\t",
            None,
            "",
            "IDADE ",
            "SEPARAR",
        ),
        (
            21,
            "4.d.1",
            None,
            None,
            " ",
            "Água",
            "4 . d.1 _água",
            "Água",
            "4.d.1_Agua",
            "idade",
            "SEPARAR: 2024",
        ),
        (
            22,
            "7",
            None,
            "P&D?",
            "nowhere",
            "?",
            "nowhere",
            None,
            None,
            "ÍDADE",
            "separar:2024;SEPARAR:2025",
        ),
        (
            23,
            "7",
            None,
            "p d",
            "nowhere",
            None,
            "1.b_Gênero",
            None,
            "1.b_GÊNERO",
            None,
            None,
        ),
    ]


def write_edge_case_tables(sample_dir, output_dir, seed=7):
    """Write all edge-case tables to ``output_dir``, reusing the sample schemas, category rules and category lists."""
    rng = random.Random(seed)
    paths = {path.stem: path for path in sample_dir.glob("*.parquet")}
    editions = {year: _generate_raw_edition(year, rng) for year in (2023, 2024, 2025)}
    headers = [
        (year, ordinal, _format_header(year, code, label))
        for year in editions
        for ordinal, (code, label, *_) in enumerate(
            question for question in QUESTIONS if year in question[4]
        )
    ]
    synthetic_records = {
        "respondents": [
            row.values()
            for row in _generate_responses(
                pq.read_table(paths["respondents"]).to_pylist(), rng
            )
        ],
        "edition_headers": headers,
        "manifest": _build_manifest(editions),
        "crosswalk": _build_crosswalk(),
        "crosswalk_draft": _build_draft_crosswalk(),
        "uploads": [
            (key, datetime(2025, 1, 1, tzinfo=timezone.utc), content)
            for key, content in UPLOADS.items()
        ],
    }
    tables = {f"edition_{year}": edition for year, edition in editions.items()}
    tables |= {
        name: pq.read_table(paths[name])
        for name in ("category_rules", "category_lists")
    }
    for name, records in synthetic_records.items():
        schema = pq.read_table(paths[name]).schema
        tables[name] = pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
