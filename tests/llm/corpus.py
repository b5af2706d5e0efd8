"""Small synthetic DataFrames for the corpus operators, including edge-case rows that every operator must handle."""

from random import Random

from pyspark.sql.functions import lit

from crosswave.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns, plus two that require quoting.
CLASHING_NAMES = """
    place count salt key words start length spans pieces prediction lines all_lines dropped_line_numbers fingerprint
    component_id node pool ids position segments digest payload first_id group_rows a.b `c`
""".split()


def prose(seed, n_words=60):
    """Generate random words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from a ``{doc_id: text}`` dict or ``(doc_id, text)`` pairs."""
    records = texts.items() if isinstance(texts, dict) else texts
    return create_small_dataframe(spark, records, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def with_clashing_columns(df):
    return df.select("*", *[lit("theirs").alias(name) for name in CLASHING_NAMES])


def make_documents_with_bad_ids(spark, texts):
    """Create documents with extra rows that must not affect results: a null ID, a duplicate row and conflicting IDs."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    bad_records = [
        (None, text),
        (doc_id, text),
        (doc_id, f"{text} and more"),
        (doc_id, None),
    ]
    return with_clashing_columns(documents(spark, [*bad_records, *texts.items()]))


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by the DataFrame's first column, which must be unique."""
    records = df.toArrow().to_pylist()
    values_by_id = {
        row[df.columns[0]]: tuple(row[name] for name in columns) for row in records
    }
    assert len(values_by_id) == len(records)
    return (
        values_by_id
        if len(columns) > 1
        else {key: value for key, (value,) in values_by_id.items()}
    )
