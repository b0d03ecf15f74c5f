"""Format conversations of typed content parts as training text, using only DataFrame functions.

A turn is rendered as ``<|turn|>role<|content|>content<|end|>`` plus a newline. Attachments become the placeholders
``<|image|>``, ``<|audio|>`` or ``<|document|>``. A special token inside a text or role is escaped by replacing its
first character with a character reference such as ``&#60;``; all other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from tidegate.envelope import field
from tidegate.llm.columns import text_of

# Schema of a content part. Only ``type`` is required.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>\n"
TURNS_PER_ROW = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """The roles included in the loss, and the special tokens to escape in addition to the template's own."""

    loss_roles: Sequence[str] = ("assistant",)
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"[^&#;0-9][^&]*", token) for token in self.reserved):
            raise ValueError(
                "a reserved string cannot be empty, hold '&', or start with '#', ';' or a digit"
            )

    def escape(self, text: Column) -> Column:
        """Escape every special token, and any trailing prefix of one that the next part could complete."""
        for first_char, tokens in self._by_opener().items():
            suffixes = [re.escape(token[1:]) for token in tokens]
            partials = [
                re.escape(token[1:stop]) + r"\z"
                for token in tokens
                for stop in range(1, len(token))
            ]
            lookahead = "|".join(dict.fromkeys(suffixes + partials))
            text = regexp_replace(
                text, f"{re.escape(first_char)}(?={lookahead})", f"&#{ord(first_char)};"
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the characters replaced by ``escape``."""
        for first_char in reversed(self._by_opener()):
            text = replace(text, lit(f"&#{ord(first_char)};"), lit(first_char))
        return text

    def read_turns(self, text: Column) -> Column:
        """Parse formatted text into the unescaped ``role`` and ``content`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = substr(substring_index(turn, CONTENT, 1), lit(len(TURN) + 1))
            content = substring_index(turn, CONTENT, -1)
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(content).alias("content"),
            )

        return transform(array_remove(split(text, re.escape(END)), ""), parse_turn)

    def read_loss(self, text: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each span in the loss mask."""

        def extract_spans(content: Column) -> Column:
            def extract_span(span: Column) -> Column:
                start = span["start_byte"].cast("int")
                stop = span["stop_byte"].cast("int")
                return self.unescape(
                    substring(content, start + 1, stop - start).cast("string")
                )

            return transform(loss_spans, extract_span)

        # Bind the bytes to a lambda variable so the text is cast once, not once per span.
        return transform(array(text.cast("binary")), extract_spans)[0]

    def _by_opener(self) -> dict[str, list[str]]:
        tokens_by_first_char: dict[str, list[str]] = {}
        for token in ("&#", "<|", *self.reserved):
            tokens_by_first_char.setdefault(token[0], []).append(token)
        return tokens_by_first_char


@dataclass(frozen=True)
class PartVisitor:
    """Converts a content part to its ``text`` and, for non-text parts, an ``attachment``.

    An attachment's ``tokens`` is the token count its placeholder expands to in the model: one per image patch, or a
    fixed rate per second of audio or per page. A missing or non-positive size falls back to ``unsized_tokens``.
    To support another type, add a ``visit_<type>`` method in a subclass. Unknown types are treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unsized_tokens: int = 256

    def visit(self, part: Column, template: ChatTemplate) -> Column:
        """Dispatch on the part's ``type``."""
        rendered = struct(
            self.visit_text(part, template).alias("text"), lit(None).alias("attachment")
        )
        for kind in sorted(
            {
                name.removeprefix("visit_")
                for name in dir(self)
                if name.startswith("visit_")
            }
            - {"text"}
        ):
            raw_count = getattr(self, f"visit_{kind}")(part)
            token_count = (
                when(raw_count > 0, raw_count)
                .otherwise(self.unsized_tokens)
                .cast("long")
            )
            attachment = struct(
                lit(kind).alias("type"),
                part["uri"].alias("uri"),
                token_count.alias("tokens"),
            )
            placeholder = struct(
                lit(f"<|{kind}|>").alias("text"), attachment.alias("attachment")
            )
            rendered = when(part["type"] == kind, placeholder).otherwise(rendered)
        return rendered

    def visit_text(self, part: Column, template: ChatTemplate) -> Column:
        """Return the part's escaped text."""
        return template.escape(coalesce(part["text"], lit("")))

    def visit_image(self, part: Column) -> Column:
        """Return the token count of an image part."""
        n_cols, n_rows = (
            ceil(when(part[dim] > 0, part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return n_cols * n_rows

    def visit_audio(self, part: Column) -> Column:
        """Return the token count of an audio part."""
        return ceil(part["seconds"] * self.tokens_per_second).try_cast("int")

    def visit_document(self, part: Column) -> Column:
        """Return the token count of a document part."""
        return part["pages"].cast("long") * self.tokens_per_page


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    visitor: PartVisitor = PartVisitor(),
    *,
    turns_per_row: int | None = TURNS_PER_ROW,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    content_column: str = "text",
) -> DataFrame:
    """Aggregate turn rows, whose content is a string or an array of parts, by conversation and ``segment``.

    Each output row has the id, ``segment``, the formatted ``text``, ``n_turns``, ``loss_spans`` (zero-based
    code point and byte offsets of the content to train on), ``attachments`` in placeholder order,
    and their total ``attachment_tokens``. Segment ``n`` starts at turn ``n * turns_per_row``, so a very long
    conversation is spread over many rows and tasks; ``turns_per_row=None`` disables segmentation.

    A null role, content or part is treated as empty. Turns with a null number come last, in a null segment, and
    turns with a null id are grouped as one conversation. Ties are broken by role and content, and duplicate rows
    are kept. Other columns are ignored.
    """
    turn = field(turn_column).cast("long")
    role = coalesce(text_of(role_column), lit(""))
    flattened_turns = turns.select(
        field(id_column).alias("id"),
        (floor(turn / turns_per_row) if turns_per_row else lit(0).cast("long")).alias(
            "segment"
        ),
        turn.alias("turn"),
        template.escape(role).alias("role"),
        role.isin(*template.loss_roles).alias("is_learned"),
        transform(
            _normalize_content_parts(turns, content_column),
            lambda part: visitor.visit(part, template),
        ).alias("parts"),
    ).selectExpr(
        "* EXCEPT (parts)",
        "array_join(parts.text, '') AS content",
        "array_compact(parts.attachment) AS attachments",
    )

    sort_keys = [asc_nulls_last("turn"), "role", "content", "attachments"]
    window = (
        Window.partitionBy("id", "segment")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_span(
        length: Callable[[str], Column], start_name: str, stop_name: str
    ) -> list[Column]:
        end = F.sum(
            length("role") + length("content") + len(TURN + CONTENT + END)
        ).over(window) - len(END)
        return [(end - length("content")).alias(start_name), end.alias(stop_name)]

    span = struct(
        *compute_span(F.length, "start", "stop"),
        *compute_span(octet_length, "start_byte", "stop_byte"),
    )
    formatted_turn = struct(
        span.alias("span"),
        "is_learned",
        concat(lit(TURN), "role", lit(CONTENT), "content", lit(END)).alias("text"),
        transform(
            "attachments", lambda attachment: attachment.withField("turn", col("turn"))
        ).alias("attachments"),
    )
    return (
        flattened_turns.select("id", "segment", formatted_turn.alias("turn"))
        .groupBy("id", "segment")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select(
            col("id").alias(id_column),
            "segment",
            expr("array_join(turns.text, '') AS text"),
            expr("CAST(size(turns) AS BIGINT) AS n_turns"),
            expr("filter(turns, each -> each.is_learned).span AS loss_spans"),
            expr("flatten(turns.attachments) AS attachments"),
            expr(
                "aggregate(flatten(turns.attachments), 0L, (sum, each) -> sum + each.tokens) AS attachment_tokens"
            ),
        )
    )


def _normalize_content_parts(turns: DataFrame, content_column: str) -> Column:
    """Normalize the content to an array of parts with the full ``PART_FIELDS`` schema."""

    def build_part(values: dict[str, Column]) -> Column:
        fields = [
            values.get(name, lit(None)).try_cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
        return struct(*fields)

    content = field(content_column)
    element_type = getattr(
        turns.select(content).schema[0].dataType, "elementType", None
    )
    if element_type is None:
        return array(build_part({"type": lit("text"), "text": content}))
    parts = transform(
        content,
        lambda part: build_part({name: part[name] for name in element_type.names}),
    )
    return coalesce(parts, array())
