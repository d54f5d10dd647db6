"""Format conversations as training text, with a loss mask over assistant messages."""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.columns import MAX_DOC_ID, text_or_empty
from txrisk.llm.tasks import map_rows
from txrisk.llm.templates import ListSlice, Template, TemplateError
from txrisk.operators.ordered import preceding_rows_window

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 256

CHATML_TEMPLATE = r"""
{%- for message in messages -%}
  {{ turn_start }}{{ message.role | escape_line }}{{ '\n' }}
  {%- if message.role == 'assistant' -%}
    {% generation %}{{ message.content | escape }}{% endgeneration %}
  {%- else -%}
    {{ message.content | escape }}
  {%- endif -%}
  {{ turn_end ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
"""

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PARTS_SCHEMA = f"conv_id long, first_turn long, is_whole boolean, text string, loss_spans {_SPANS_TYPE}"
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.S
)


def escape(text: str) -> str:
    """Escape backslashes and special-token prefixes. Reversible with ``unescape``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_line(text: str) -> str:
    """Apply ``escape`` and also escape newlines, so the text stays on one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    """Reverse ``escape`` or ``escape_line``."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def compile_chat_template(source: str = CHATML_TEMPLATE, **constants) -> Template:
    """Compile a template over ``messages``, each with a ``role`` and a ``content``."""
    defaults = {
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "add_generation_prompt": False,
    }
    return Template(
        source, defaults | constants, {"escape": escape, "escape_line": escape_line}
    )


def format_conversations(
    turns: DataFrame, template: Template | None = None, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as ``text`` with ``loss_spans``.

    A conversation with turn numbers in ``[0, part_turns)`` produces one row with ``is_whole`` set.
    Others are rendered in parallel, in parts of at most ``part_turns`` turns; concatenating the
    parts by ``first_turn`` gives exactly the full text. Spans are code point offsets within a part.

    Null roles and texts become empty strings. Null turns sort last, ties are broken by role and
    text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation.
    """
    template = template or compile_chat_template()
    if template.free_names() != ["messages"] or not template.renders_in_parts(
        "messages"
    ):
        raise TemplateError(
            "A chat template must loop over messages once, and use nothing else"
        )

    def render_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, start, length), section in itertools.groupby(
            rows, itemgetter(0, 1, 2)
        ):
            for part in itertools.batched(section, part_turns):
                messages = [{"role": role, "content": text} for *_, role, text in part]
                rendered = template.render(messages=ListSlice(messages, start, length))
                yield conv_id, start, len(
                    part
                ) == length, rendered.text, rendered.generated
                start += len(part)

    section_number = F.coalesce(F.expr(f"turn div {part_turns}"), F.lit(MAX_DOC_ID))
    rows = turns.select(
        F.struct("conv_id", section_number.alias("number")).alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    preceding_turns = F.sum("count").over(
        preceding_rows_window(["section.conv_id"], ["section.number"])
    )
    section_offsets = (
        rows.groupBy("section")
        .count()
        .select(
            "section",
            F.coalesce(preceding_turns, F.lit(0)).alias("start"),
            F.sum("count").over(Window.partitionBy("section.conv_id")).alias("length"),
        )
    )
    with_offsets = rows.repartition("section").join(
        section_offsets.hint("merge"), "section"
    )
    sorted_turns = with_offsets.sortWithinPartitions("section", "turn", "role", "text")
    columns = ["section.conv_id", "start", "length", "role", "text"]
    return map_rows(sorted_turns.select(*columns), render_partition, _PARTS_SCHEMA)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``CHATML_TEMPLATE`` into ``(role, content)`` pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Parse ``CHATML_TEMPLATE`` text and compute counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. Single-part conversations are
    audited before the shuffle. Hashing is sequential, so each multipart conversation is streamed
    through one task.
    """

    def audit_single_part(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, first_turn, is_whole, text, spans in rows:
            if is_whole:
                yield conv_id, first_turn, _audit_conversation(
                    [(text, spans)]
                ), None, None
            else:
                yield conv_id, first_turn, None, text, spans

    def finalize_audits(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, audit), group in itertools.groupby(rows, itemgetter(0, 2)):
            yield conv_id, *(
                audit.values()
                if audit
                else _audit_conversation(row[3:] for row in group)
            )

    parts = parts.select("conv_id", "first_turn", "is_whole", "text", "loss_spans")
    partial_schema = f"conv_id long, first_turn long, audit struct<{_AUDIT_SCHEMA}>, text string, spans {_SPANS_TYPE}"
    partial_audits = map_rows(parts, audit_single_part, partial_schema).repartition(
        "conv_id"
    )
    sorted_parts = partial_audits.sortWithinPartitions("conv_id", "first_turn")
    return map_rows(sorted_parts, finalize_audits, f"conv_id long, {_AUDIT_SCHEMA}")


def _audit_conversation(parts: Iterable[tuple[str, list[dict]]]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in parts:
        for role, content in parse_turns(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
