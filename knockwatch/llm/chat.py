"""Chat formatting with round-trip validation, using only built-in Spark functions.

Formatted text follows this grammar, where a body never contains a control string:

    text := begin turn*
    turn := open(role) body close(role)  |  open(other) role LF body close(other)

Turns are first rendered unescaped. If parsing the result does not return the original turns,
rendering is retried at the next escape level until they match. Escapes are numeric entities, such
as `&#91;INST]`, so ordinary text is left unchanged.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.functions.columns import evaluate_once

# Cumulative escape levels; level 0 escapes nothing.
_CONTROL_STRINGS, _ENTITIES = 1, 2

_RENDER_ATTEMPT_SCHEMA = (
    "struct<escape_level: int, text: string, "
    "blocks: array<struct<head: string, body: string, tail: string, trained: boolean>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat format: `begin`, plus opening and closing delimiters per role."""

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str]

    def __post_init__(self) -> None:
        if any(inner in outer for inner, outer in permutations(self.controls, 2)):
            raise ValueError("no control string may contain another")

    @property
    def controls(self) -> list[str]:
        """The distinct control strings."""
        return list(
            dict.fromkeys(chain([self.begin], *self.roles.values(), self.other))
        )


DEFAULT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training texts.

    Returns `conv_id`, `part`, `text`, `escape_level`, and the loss mask `loss_spans`: the 0-based
    `start` and the `length`, in code points, of each body of a trained role. To bound row size,
    conversations are split into parts of `turns_per_part` turn numbers, each rendered separately.

    A null role or text is treated as empty. Rows are ordered by turn, role and text, and duplicates
    are preserved. Rows with a null turn form a null part, and null ids form one conversation.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    part = F.call_function("div", F.col("turn"), F.lit(turns_per_part)).alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    parts = turns.groupBy("conv_id", part).agg(
        F.transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias("turns")
    )
    validated = evaluate_once(
        F.col("turns"),
        lambda part_turns: _render_validated(part_turns, template, trained_roles),
    )
    return parts.select("conv_id", "part", F.inline(F.array(validated))).select(
        "conv_id",
        "part",
        "text",
        "escape_level",
        _compute_loss_spans(F.col("blocks")).alias("loss_spans"),
    )


def parse(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the `role` and unescaped `text` of each turn, or null if the input is malformed."""
    control_pattern = "|".join(map(re.escape, template.controls))
    tokens = F.struct(
        F.regexp_extract_all(text, F.lit(control_pattern), 0).alias("controls"),
        F.split(text, control_pattern).alias("gaps"),
    )
    return evaluate_once(
        tokens, lambda t: _parse_turns(t["controls"], t["gaps"], template)
    )


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Unescape the text of each loss span and concatenate the results in order."""
    bodies = F.transform(
        spans, lambda span: text.substr(span["start"] + 1, span["length"])
    )
    return F.array_join(
        F.transform(bodies, lambda body: _unescape_text(body, template)), ""
    )


def _render_validated(
    turns: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render `turns` at the lowest escape level that round-trips through `parse`."""

    def try_render(level: Column) -> Column:
        def validate_round_trip(blocks: Column) -> Column:
            turn_texts = F.transform(
                blocks, lambda b: F.concat(b["head"], b["body"], b["tail"])
            )
            return evaluate_once(
                F.concat(F.lit(template.begin), F.array_join(turn_texts, "")),
                lambda text: F.when(
                    parse(text, template) == turns, F.struct(level, text, blocks)
                ),
            )

        rendered = F.transform(
            turns, lambda turn: _render_turn(turn, level, template, trained_roles)
        )
        return evaluate_once(rendered, validate_round_trip).cast(_RENDER_ATTEMPT_SCHEMA)

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_ENTITIES)),
        F.lit(None).cast(_RENDER_ATTEMPT_SCHEMA),
        lambda acc, level: F.coalesce(acc, try_render(level)),
        lambda acc: F.coalesce(acc, F.raise_error("the chat template is ambiguous")),
    )


def _render_turn(
    turn: Column, level: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    role = turn["role"]
    opening_by_role = _literal_map(
        {name: opening for name, (opening, _) in template.roles.items()}
    )
    closing_by_role = _literal_map(
        {name: closing for name, (_, closing) in template.roles.items()}
    )
    escaped_role = _escape_text(role, level, [*template.controls, "\n"])
    fallback_head = F.concat(F.lit(template.other[0]), escaped_role, F.lit("\n"))
    return F.struct(
        F.coalesce(opening_by_role[role], fallback_head).alias("head"),
        _escape_text(turn["text"], level, template.controls).alias("body"),
        F.coalesce(closing_by_role[role], F.lit(template.other[1])).alias("tail"),
        role.isin(*trained_roles).alias("trained"),
    )


def _parse_turns(controls: Column, gaps: Column, template: ChatTemplate) -> Column:
    """Validate and parse the alternating token sequence gap 0, control 0, gap 1, control 1, etc."""
    closing_by_opening = _literal_map(dict([*template.roles.values(), template.other]))
    role_by_opening = _literal_map(
        {opening: name for name, (opening, _) in template.roles.items()}
    )

    def parse_turn(i: Column) -> Column:
        role = role_by_opening[controls[i]]
        body = gaps[i + 1]
        fields = F.when(role.isNull(), F.split(body, "\n", 2)).otherwise(
            F.array(role, body)
        )
        is_closed = (controls[i + 1] == closing_by_opening[controls[i]]) & (
            gaps[i + 2] == ""
        )
        return F.when(
            is_closed,
            F.transform(fields, lambda field: _unescape_text(field, template)),
        )

    def to_structs_if_valid(turns: Column) -> Column:
        structs = F.transform(
            turns, lambda t: F.struct(t[0].alias("role"), t[1].alias("text"))
        )
        return F.when(F.forall(turns, lambda fields: F.size(fields) == 2), structs)

    opening_indices = F.filter(
        F.transform(controls, lambda _, i: i), lambda i: i % 2 == 1
    )
    has_valid_prefix = (
        (gaps[0] == "")
        & (F.get(controls, 0) == template.begin)
        & (F.get(gaps, 1) == "")
    )
    is_paired = F.size(controls) % 2 == 1
    return F.when(
        has_valid_prefix & is_paired,
        evaluate_once(F.transform(opening_indices, parse_turn), to_structs_if_valid),
    )


def _compute_loss_spans(blocks: Column) -> Column:
    """Compute loss spans backwards from the end of the text, where the last block ends."""

    def prepend_span(acc: Column, block: Column) -> Column:
        length = F.length(block["body"])
        start = acc["start"] - F.length(block["tail"]) - length
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(block["trained"], F.array_prepend(acc["spans"], span))
        return F.struct(
            (start - F.length(block["head"])).alias("start"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(
        F.length("text").alias("start"), empty_spans.alias("spans")
    )
    return F.aggregate(F.reverse(blocks), initial_state, prepend_span)["spans"]


def _to_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _escape_text(text: Column, level: Column, controls: Sequence[str]) -> Column:
    def escape_all(strings: Sequence[str]) -> Column:
        result = text
        for string in strings:
            result = F.replace(
                result, F.lit(string), F.lit(_to_entity(string[0]) + string[1:])
            )
        return result

    return (
        F.when(level >= _ENTITIES, escape_all(["&#", *controls]))
        .when(level >= _CONTROL_STRINGS, escape_all(controls))
        .otherwise(text)
    )


def _unescape_text(text: Column, template: ChatTemplate) -> Column:
    result = text
    for character in [
        *sorted({control[0] for control in template.controls}),
        "\n",
        "&",
    ]:
        result = F.replace(result, F.lit(_to_entity(character)), F.lit(character))
    return F.when(text.contains("&#"), result).otherwise(text)


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain(*entries.items())))
