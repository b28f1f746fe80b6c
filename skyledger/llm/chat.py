"""Render conversations into training text with a loss mask, using a compiled chat template."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from skyledger.llm.arrays import batch_slices
from skyledger.llm.frames import MAX_ID, text_or_empty
from skyledger.llm.templates import Template

_RENDERED_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_AUDIT_BATCH_ROWS = 4096


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and its reserved control strings.

    The template receives each message's ``role`` and ``content``. Only the template may emit control strings.
    """

    template: Template
    control_strings: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(
            not re.fullmatch("(##|[^&#0-9;])[^&]*", control)
            for control in self.control_strings
        ):
            raise ValueError(
                "a control string must not be empty or overlap an entity like '&#60;'"
            )

    def escape(self, text: str) -> str:
        """Replace ``&`` and the first character of each control string with a numeric entity."""
        reserved_pattern = "|".join(map(re.escape, ("&", *self.control_strings)))
        return re.sub(
            f"(?s)(?={reserved_pattern}).", lambda match: f"&#{ord(match[0])};", text
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Decode numeric entities. This is the exact inverse of ``escape``."""
        return re.sub("&#([0-9]+);", lambda match: chr(int(match[1])), text)


INSTRUCT = ChatFormat(
    Template(
        """
        {{- begin -}}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                [INST]{{ message.content }}[/INST]
            {%- elif message.role == 'assistant' -%}
                [ANSWER]{% generation %}{{ message.content }}{% endgeneration %}{{ end }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/TEXT]
            {%- endif -%}
        {%- endfor -%}
        """,
        {"begin": "<s>", "end": "</s>"},
    ),
    ("<s>", "</s>", "[INST]", "[/INST]", "[ANSWER]", "[ROLE]", "[TEXT]", "[/TEXT]"),
)
_INSTRUCT_TURN = re.compile(
    r"\[INST](?P<user>.*?)\[/INST]|\[ANSWER](?P<assistant>.*?)</s>|\[ROLE](?P<role>.*?)\[TEXT](?P<other>.*?)\[/TEXT]",
    re.DOTALL,
)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = INSTRUCT, turns_per_part: int = 128
) -> DataFrame:
    """Render conversations from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_parts``, ``formatted`` and ``loss_spans`` (the half-open code point ranges
    of ``formatted`` to train on). Each conversation is split into parts covering ``turns_per_part`` turn numbers,
    which can be rendered in parallel. Concatenating the parts in order gives the full text. If the template
    needs the whole conversation, it is rendered as a single part.

    Roles and texts are escaped, with NULL treated as empty. Duplicate rows are kept as separate turns. Ties are
    broken by role and text, NULL turn numbers sort last, and rows with a NULL ``conv_id`` form one conversation.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")

    def render_part(
        messages: pa.Scalar, n_before: int, n_after: int
    ) -> tuple[str, list[tuple[int, int]]]:
        escaped = [
            {key: chat_format.escape(row[key]) for key in ("role", "content")}
            for row in messages.as_py()
        ]
        return chat_format.template.render(escaped, n_before, n_after)

    def render(parts: pa.Array, n_before: pa.Array, n_after: pa.Array) -> pa.Array:
        return pa.array(
            map(render_part, parts, n_before.to_pylist(), n_after.to_pylist()),
            _RENDERED_TYPE,
            size=len(parts),
        )

    # Wrap the id in a struct to make the join null-safe.
    df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_ID)).alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("content"),
    ).withColumn(
        "range",
        F.expr(
            f"turn div {turns_per_part:d}"
            if chat_format.template.renders_in_parts
            else "0"
        ),
    )
    keys = ["conversation", "range"]
    conv_window = W.partitionBy("conversation")
    running_count = F.sum("count").over(conv_window.orderBy("range"))
    positions = df.groupBy(*keys).count()
    positions = positions.select(
        *keys,
        (F.row_number().over(conv_window.orderBy("range")) - 1).alias("part"),
        F.count("*").over(conv_window).alias("n_parts"),
        (running_count - F.col("count")).alias("before"),
        (F.sum("count").over(conv_window) - running_count).alias("after"),
    )
    parts = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "content"))).alias(
            "messages"
        )
    )
    rendered = F.arrow_udf(render, from_arrow_type(_RENDERED_TYPE))(
        "messages", "before", "after"
    )
    return (
        parts.join(positions, keys)
        .withColumn("out", rendered)
        .select("conversation.*", "part", "n_parts", "out.*")
    )


def read_instruct_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse ``INSTRUCT``-formatted text into unescaped ``(role, text)`` pairs."""
    for match in _INSTRUCT_TURN.finditer(formatted):
        role = match.lastgroup if match["role"] is None else match["role"]
        yield INSTRUCT.unescape(role), INSTRUCT.unescape(match[match.lastgroup])


def audit_instruct(formatted_df: DataFrame) -> DataFrame:
    """Parse ``INSTRUCT``-formatted conversations and compute checksums for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed, and ``loss_sha256`` covers the
    unescaped text in the loss spans. Hashing is sequential, so the parts of a multi-part conversation stream
    through one task in order; single-part conversations are not shuffled.
    """
    parts = formatted_df.withColumn("conv_id", F.col("conv_id").cast("long"))
    multi_part_df = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_df = parts.where("n_parts = 1")
    schema = from_arrow_schema(_AUDIT_SCHEMA)
    return single_part_df.mapInArrow(_audit_batches, schema).union(
        multi_part_df.mapInArrow(_audit_batches, schema)
    )


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batch_slices(batches, "formatted")
        for part in batch.to_pylist()
    )
    audits = (
        _audit_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(audits, _AUDIT_BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_AUDIT_SCHEMA)


def _audit_conversation(
    conv_id: int | None, parts: Iterable[dict]
) -> tuple[int | None, int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in read_instruct_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = INSTRUCT.unescape(formatted[span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
