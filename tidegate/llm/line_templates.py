"""Remove boilerplate lines by template, using only built-in DataFrame functions.

Lines are parsed like log messages, with a fixed-depth parse tree (He et al., 2017):

1. Tokens that contain a digit, ``@`` or ``/`` are masked as variables.
2. The token count and the leading tokens select a leaf.
3. The remaining tokens are split into a few fields, whose values are counted within each leaf. A value is constant
   if it is about as frequent as the line's other values, and otherwise becomes a variable.

Frequency counting replaces the usual line-by-line clustering, so the result does not depend on row order and no
leaf has to fit into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidegate.envelope import field
from tidegate.llm.columns import (
    join_skewed_aggregates,
    pack_columns,
    text_of,
    unpack_columns,
)
from tidegate.storage import materialize

WILDCARD = "<*>"

_VARIABLE_CHAR_PATTERN = r"[0-9@/]"
_VARIABLE_TOKEN_PATTERN = rf"(?<![^ ])[^ 0-9@/]*+{_VARIABLE_CHAR_PATTERN}[^ ]*+"
_LITERAL_TOKEN_PATTERN = r"(?<![^ ])[^ 0-9@/]++(?![^ ])"
_DOCUMENT_KEY = ["id", "text_hash"]
_MAX_ID = (1 << 63) - 1
_VALUE_RANGE = 1 << 56


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and detecting recurring templates.

    The first ``depth`` tokens select the leaf. The rest are split evenly into at most ``fields`` fields, so a short
    line has one field per token. Fields become variables only if at least ``min_constant_tokens`` tokens and a
    ``similarity`` fraction of all tokens stay constant; otherwise the masked line is its own template. A line with
    only variables, such as a row of numbers, is left unmasked. A template is recurring if it appears in at least
    ``min_documents`` documents; increase this for larger corpora, where short sentences recur by chance.
    """

    min_documents: int = 5
    depth: int = 2
    fields: int = 8
    similarity: float = 0.6
    min_constant_tokens: int = 4

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.depth < 0
            or self.fields < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "a tree needs at least two documents, one field, and a similarity above 0 and at most 1"
            )

    def tokens_before(self, n_tokens: Column, place: Column | int) -> Column:
        """Return the number of tokens before the field at zero-based index ``place``."""
        return self.depth + (
            greatest(n_tokens - self.depth, lit(0)).cast("long") * place / self.fields
        ).cast("int")

    def field_width(self, n_tokens: Column, place: Column | int) -> Column:
        """Return the number of tokens in the field at zero-based index ``place``."""
        return self.tokens_before(n_tokens, place + 1) - self.tokens_before(
            n_tokens, place
        )


def drop_template_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that match a recurring template from each text, and list their numbers in ``dropped_lines``.

    Lines are split on LF and numbered from 0. With ``keep_first``, each template's lines are kept in the document
    with the smallest id, so a heavily duplicated text is not removed entirely. Blank lines are kept. A null text
    stays null, and a text with all lines removed becomes empty. Rows with the same id and text count as one document
    and each get a result; null ids rank last. Other columns pass through, except an existing ``dropped_lines``.
    """
    rows = _pack_with_document_key(documents, id_column, text_column)
    recurring_lines = _find_recurring_lines(rows, tree)
    lines_to_drop = materialize(
        (recurring_lines.filter("id != first_id") if keep_first else recurring_lines)
        .groupBy(*_DOCUMENT_KEY)
        .agg(array_sort(collect_set("line_no")).alias("dropped_lines"))
    )
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped_lines), number -> lines[number])"
    )
    return unpack_columns(
        rows.join(lines_to_drop, _DOCUMENT_KEY, "left")
        .withColumn("lines", when(isnotnull("dropped_lines"), split("text", "\n")))
        .select(
            "row",
            coalesce(array_join(retained_lines, "\n"), "text").alias(text_column),
            coalesce("dropped_lines", array()).alias("dropped_lines"),
        ),
        text_column,
        "dropped_lines",
    )


def find_recurring_templates(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` would drop (variables as ``<*>``) and ``n_documents``."""
    rows = _pack_with_document_key(documents, id_column, text_column)
    examples = (
        _find_recurring_lines(rows, tree)
        .groupBy("template", "n_documents")
        .agg(
            F.min(struct(*_DOCUMENT_KEY, "line_no", "constant_places")).alias("example")
        )
        .select("n_documents", "example.*")
        .join(rows.drop("row"), _DOCUMENT_KEY)
        .withColumn(
            "tokens",
            _tokenize_line(_normalize_whitespace(get(split("text", "\n"), "line_no"))),
        )
    )

    def render_token(token: Column, token_index: Column) -> Column:
        def contains_token(place: Column) -> Column:
            start, stop = (
                tree.tokens_before(size("tokens"), field_index)
                for field_index in (place, place + 1)
            )
            return token_index.between(start, stop - 1)

        return when(
            (token_index >= tree.depth) & ~exists("constant_places", contains_token),
            WILDCARD,
        ).otherwise(token)

    return examples.select(
        array_join(transform("tokens", render_token), " ").alias("template"),
        "n_documents",
    ).distinct()


def _pack_with_document_key(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    doc_id = coalesce(field(id_column).cast("long"), lit(_MAX_ID))
    text = text_of(text_column)
    working_columns = (
        doc_id.alias("id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    return pack_columns(documents, *working_columns, blank=text_column)


def _find_recurring_lines(rows: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the lines with a recurring template, plus its ``n_documents`` and smallest document id (``first_id``)."""
    line_templates = materialize(
        _assign_templates(materialize(_parse_lines(rows, tree)), tree)
    )
    recurring_templates = (
        line_templates.groupBy("template")
        .agg(
            count_distinct(*_DOCUMENT_KEY).alias("n_documents"),
            F.min("id").alias("first_id"),
        )
        .filter(col("n_documents") >= tree.min_documents)
    )
    return join_skewed_aggregates(line_templates, recurring_templates, "template")


def _parse_lines(rows: DataFrame, tree: TemplateTree) -> DataFrame:
    """Parse each non-blank line into hashes of the masked ``line`` and of its field ``values``, scoped to its leaf.

    A value modulo the number of fields gives its field index. The last field has a value even if it has no tokens.
    ``serial`` is a unique row id that is stable once the result is materialized.
    """
    n_tokens = size("tokens")

    def hash_field(place: int) -> Column:
        width = tree.field_width(n_tokens, place)
        field_tokens = F.slice("tokens", tree.tokens_before(n_tokens, place) + 1, width)
        field_hash = (
            pmod(xxhash64("leaf", field_tokens), _VALUE_RANGE // tree.fields)
            * tree.fields
            + place
        )
        return field_hash if place == tree.fields - 1 else when(width > 0, field_hash)

    return (
        rows.select(
            *_DOCUMENT_KEY,
            posexplode(split(_normalize_whitespace(col("text")), "\n")).alias(
                "line_no", "line"
            ),
        )
        .filter(col("line").rlike("[^ ]"))
        .withColumn("tokens", _tokenize_line(col("line")))
        .withColumn("leaf", xxhash64(n_tokens, F.slice("tokens", 1, tree.depth)))
        .select(
            *_DOCUMENT_KEY,
            "line_no",
            monotonically_increasing_id().alias("serial"),
            xxhash64("leaf", "tokens").alias("line"),
            n_tokens.alias("n_tokens"),
            array(*map(hash_field, range(tree.fields))).alias("values"),
        )
    )


def _assign_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign a ``template`` to each line with a frequent field value. Other lines cannot recur and are omitted."""
    field_values = lines.select("serial", explode("values").alias("value")).dropna()
    frequent_values = (
        field_values.groupBy("value")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= tree.min_documents)
    )
    line_constants = (
        join_skewed_aggregates(field_values, frequent_values, "value")
        .groupBy("serial")
        .agg(array_sort(collect_list(struct("votes", "value"))).alias("fields"))
        .withColumn("median", expr("fields[size(fields) DIV 2].votes"))
        .selectExpr(
            "serial",
            "array_sort(filter(fields, each -> 2 * each.votes > median).value) AS constants",
        )
    )
    n_tokens = col("n_tokens")
    constant_indices = transform("constants", lambda value: value % tree.fields)
    n_constant_tokens = aggregate(
        constant_indices,
        lit(tree.depth),
        lambda acc, place: acc + tree.field_width(n_tokens, place),
    )
    has_variables = n_constant_tokens.between(
        tree.min_constant_tokens, n_tokens - 1
    ) & (n_constant_tokens / n_tokens >= tree.similarity)
    return lines.join(line_constants, "serial").select(
        *_DOCUMENT_KEY,
        "line_no",
        when(has_variables, xxhash64("constants"))
        .otherwise(col("line"))
        .alias("template"),
        when(has_variables, constant_indices).alias("constant_places"),
    )


def _normalize_whitespace(text: Column) -> Column:
    return replace(replace(text, lit("\t"), lit(" ")), lit("\r"), lit(" "))


def _tokenize_line(line: Column) -> Column:
    is_mixed = line.rlike(_VARIABLE_CHAR_PATTERN) & line.rlike(_LITERAL_TOKEN_PATTERN)
    masked = when(
        is_mixed, regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD)
    ).otherwise(line)
    return array_remove(split(masked, " "), "")
