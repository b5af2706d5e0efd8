"""Line deduplication with a fixed-depth template tree (based on He et al., ICWS 2017), using only DataFrame functions.

1. Tokens containing a digit, an ``@`` or a URL are masked. The resulting token sequence is the line's *shape*.
2. Each line is assigned to a *leaf* of the tree by its token count and leading tokens.
3. The remaining tokens are the line's *fields*. A field is variable if its support within the leaf is less than half
   the median support of the line's fields, and constant otherwise. The constants form the line's *template*.
   This is based on counts, so it is independent of line order.
4. Lines whose shape or template recurs across documents are removed.
5. The affected leaves are recounted until no more lines are removed, so frequent lines cannot hide rarer templates.

Lines are parsed once, and only their hashes are counted and shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    countDistinct,
    get,
    least,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crosswave.errors import InputError
from crosswave.llm.frames import (
    GROUP_ROWS,
    salted_join,
    document_texts,
    deduplicate_by_id,
    unique_column_name,
    store,
    aggregate_by_key,
)
from crosswave.operators.columns import union_by_name
from crosswave.storage import Store, temporary_store

MIN_DOCUMENTS = 5
LEADING_TOKENS = 2
# Common words in unrelated sentences are frequent individually but rarely co-occur. A template must therefore
# account for at least this fraction of its constants' support among the remaining lines.
MIN_COHESION = 0.1
WILDCARD = "<*>"
VARIABLE_PATTERN = r"[0-9@]|://"


def _mask_variables(line: Column) -> Column:
    """Replace variable tokens with wildcards, unless that would leave no letters (e.g. a row of numbers)."""
    masked = regexp_replace(line, rf"(?<!\S)\S*?(?:{VARIABLE_PATTERN})\S*", WILDCARD)
    return when(
        line.rlike(VARIABLE_PATTERN) & masked.rlike(r"\p{L}"), masked
    ).otherwise(line)


def _tokenise_line(line: Column) -> Column:
    """Mask and tokenise a line. Most lines have no variables or non-space whitespace and skip regex replacement."""
    normalised = when(
        line.rlike(r"[0-9@:\t\x0B\f\r]"),
        regexp_replace(_mask_variables(line), r"[\t\x0B\f\r]", " "),
    )
    return array_remove(split(normalised.otherwise(line), " "), "")


def _parse_lines(texts: DataFrame, leading_tokens: int) -> DataFrame:
    """Return the hashed ``leaf``, ``shape`` and ``fields`` of each non-blank line, and its document's ``content`` hash."""
    lines = texts.withColumn("content", xxhash64("text"))
    lines = lines.select(
        "doc_id", "content", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(col("line").rlike(r"\S")).withColumn(
        "tokens", _tokenise_line(col("line"))
    )
    token_count = size("tokens")
    # If a line has only leading tokens, use the last one as its field so that every line has a template.
    fields = F.slice("tokens", least(lit(leading_tokens + 1), token_count), token_count)
    return lines.select(
        "doc_id",
        "content",
        "line_no",
        xxhash64(token_count, F.slice("tokens", 1, leading_tokens)).alias("leaf"),
        xxhash64("tokens").alias("shape"),
        transform(fields, lambda token: F.hash(token)).alias("fields"),
    )


def _mine_templates(shapes: DataFrame, scratch: Store) -> DataFrame:
    """Compute each shape's ``template`` and the lower median ``support`` of its fields within their leaf."""
    values = shapes.select("shape", "shape_documents", "leaf", posexplode("fields"))
    values = values.select(
        "shape", "shape_documents", xxhash64("leaf", "pos", "col").alias("value")
    )
    support_counts = store(
        aggregate_by_key(values, "value", support=F.sum("shape_documents")), scratch
    )
    ranked = sort_array(collect_list(struct("support", "value")), asc=False)
    fields = (
        salted_join(values, support_counts, "value", "shape")
        .groupBy("shape")
        .agg(ranked.alias("ranked"))
    )
    fields = fields.withColumn(
        "support", get("ranked", (size("ranked") / 2).cast("int"))["support"]
    )
    constants = F.filter("ranked", lambda field: 2 * field["support"] >= col("support"))
    return fields.select(
        "shape", "support", xxhash64(constants["value"]).alias("template")
    )


def _document_frequency_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the number of distinct document texts and the content hash of the lowest ``doc_id``."""
    return countDistinct("content"), min_by("content", "doc_id")


def _with_templates(
    shapes: DataFrame, lines: DataFrame, min_documents: int, scratch: Store
) -> DataFrame:
    """Add each shape's ``template``, the content hash of that template's ``first`` document, and a ``recurs`` flag."""
    doc_count, first_content = _document_frequency_aggregates()
    shapes = store(
        shapes.drop("fields").join(_mine_templates(shapes, scratch), "shape"), scratch
    )
    lines = salted_join(lines, shapes, "shape", "doc_id", "line_no")
    templates = store(
        aggregate_by_key(lines, "template", documents=doc_count, first=first_content),
        scratch,
    )
    template_recurs = (col("documents") >= min_documents) & (
        col("documents") >= MIN_COHESION * col("support")
    )
    return store(
        salted_join(shapes, templates, "template", "shape").withColumn(
            "recurs", template_recurs
        ),
        scratch,
    )


def _recurring_shapes(
    shapes: DataFrame, lines: DataFrame, min_documents: int, scratch: Store
) -> DataFrame:
    """Return the shapes to remove, each with its ``template`` and the content hash of that template's ``first`` document.

    Each iteration removes a leaf's recurring templates. Shapes that recur on their own are removed only once none
    are left, since until then they may contribute to a template. Only the remaining shapes of leaves that changed
    are carried into the next iteration.
    """
    template_recurs = col("recurs")
    shape_recurs = col("shape_documents") >= min_documents
    should_remove = template_recurs | (shape_recurs & ~col("has_template"))
    template = when(template_recurs, col("template")).otherwise(col("shape"))
    first_content = (
        when(template_recurs, col("first")).otherwise(col("shape_first")).alias("first")
    )
    remaining_support = F.sum(when(~template_recurs, col("shape_documents")))
    results = []
    while True:
        flagged_shapes = _with_templates(shapes, lines, min_documents, scratch)
        leaves = aggregate_by_key(
            flagged_shapes,
            "leaf",
            has_template=bool_or(template_recurs),
            repeats=bool_or(shape_recurs),
            others=remaining_support,
        )
        leaves = store(leaves.where(col("has_template") | col("repeats")), scratch)
        flagged_shapes = store(
            salted_join(flagged_shapes, leaves, "leaf", "shape"), scratch
        )
        template_id = xxhash64(template, lit(len(results))).alias("template")
        results.append(
            flagged_shapes.where(should_remove).select(
                "shape", GROUP_ROWS, template_id, first_content
            )
        )
        remaining_shapes = flagged_shapes.where(
            ~should_remove & (col("others") >= min_documents)
        )
        if remaining_shapes.isEmpty():
            return union_by_name(results)
        shapes = store(shapes.join(remaining_shapes, "shape", "left_semi"), scratch)


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
) -> DataFrame:
    """Find the lines whose shape or template appears in at least ``min_documents`` documents.

    Returns ``doc_id``, a zero-based ``line_no``, a ``template`` hash shared by all lines of a template, and
    ``is_first``, which marks the text of the lowest-id document containing that template.

    Documents with identical text count once, so neither duplicate documents nor repeats within a document make a line
    recur. Lines are split on LF, and blank lines are ignored. A template must also account for ``MIN_COHESION`` of
    its constants' support within its leaf, excluding other recurring lines.
    """
    if min_documents < 2 or leading_tokens < 1:
        raise InputError(
            "a template needs a leading token and must recur in at least two documents"
        )
    doc_count, first_content = _document_frequency_aggregates()
    with temporary_store(docs.sparkSession) as scratch:
        lines = store(_parse_lines(document_texts(docs), leading_tokens), scratch)
        # Prune small leaves early: a template cannot occur more often than its leaf.
        leaves = store(
            aggregate_by_key(lines, "leaf").where(col(GROUP_ROWS) >= min_documents),
            scratch,
        )
        lines = store(salted_join(lines, leaves, "leaf", "doc_id", "line_no"), scratch)
        shapes = aggregate_by_key(
            lines,
            "shape",
            "leaf",
            "fields",
            shape_documents=doc_count,
            shape_first=first_content,
        )
        lines = lines.drop("leaf", "fields")
        shapes = _recurring_shapes(
            store(shapes, scratch), lines, min_documents, scratch
        )
        recurring = salted_join(lines, shapes, "shape", "doc_id", "line_no")
        is_first = col("first") == col("content")
        return store(
            recurring.select(
                "doc_id", "line_no", "template", is_first.alias("is_first")
            )
        )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    keep_first: bool = False,
    count_column: str = "n_dropped",
) -> DataFrame:
    """Remove the lines found by ``find_recurring_lines`` and record the number removed in ``count_column``.

    Other lines are preserved byte for byte and in order, and null text stays null. A document that loses every line is
    kept with empty text. With ``keep_first``, each template is kept in its first text, so it remains in the corpus.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the smallest text. Other columns are
    passed through. Empty input produces empty output.
    """
    dropped_column = unique_column_name(docs, "dropped_line_numbers")
    lines_column = unique_column_name(docs, "all_lines")
    recurring = find_recurring_lines(docs, min_documents, leading_tokens)
    recurring = recurring.where(~col("is_first")) if keep_first else recurring
    lines_to_drop = recurring.groupBy("doc_id").agg(
        collect_list("line_no").alias(dropped_column)
    )
    joined_df = deduplicate_by_id(docs).join(
        lines_to_drop.hint("merge"), "doc_id", "left"
    )
    joined_df = joined_df.withColumn(
        lines_column, when(col(dropped_column).isNotNull(), split("text", "\n"))
    )
    retained_indices = array_except(
        sequence(lit(0), size(lines_column) - 1), col(dropped_column)
    )
    text = coalesce(
        array_join(transform(retained_indices, lambda i: get(lines_column, i)), "\n"),
        "text",
    )
    dropped_count = coalesce(array_size(dropped_column), lit(0)).cast("long")
    return joined_df.withColumns({"text": text, count_column: dropped_count}).drop(
        dropped_column, lines_column
    )
