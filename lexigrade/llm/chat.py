"""Format conversations for supervised training and mark the spans that contribute to the loss.

The input *turns* have ``conv_id``, ``turn``, ``role`` and ``text`` columns. Conversations are grouped in one shuffle
and rendered with a compiled template. A conversation too large for one row is instead indexed with a range sort and
rendered in *pieces* across tasks. Concatenated in order, the pieces exactly match the single-row output.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexigrade.llm.chat_templates import ChatTemplate
from lexigrade.llm.columns import SPANS_TYPE, with_computed_columns
from lexigrade.operators.joins import Lookup
from lexigrade.operators.ordering import with_position
from lexigrade.runtime.partitioning import repartition_by_document
from lexigrade.runtime.storage import materialize

# The default chat template and its control tokens.
INSTRUCTION_TEMPLATE_SOURCE = """<s>
{%- for message in messages -%}
    {%- if message.role == 'user' -%}
        [INST]{{ message.text }}[/INST]
    {%- elif message.role == 'assistant' -%}
        [REPLY]{% generation %}{{ message.text }}{{ '</s>' if learn_end else '' }}{% endgeneration %}
        {{- '' if learn_end else '</s>' }}
    {%- else -%}
        [ROLE]{{ message.role }}[TEXT]{{ message.text }}[/TEXT]
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt %}[REPLY]{% endif %}"""
INSTRUCTION_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
)

_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_TURN_OVERHEAD_BYTES = 64
_TURNS_PER_BATCH = 2_048


def build_instruction_template(
    learn_end: bool = False, add_generation_prompt: bool = False
) -> ChatTemplate:
    """Build the default chat template.

    ``learn_end`` includes each reply's end token in the loss. ``add_generation_prompt`` appends a reply start token.
    """
    template_vars = {
        "learn_end": learn_end,
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(
        INSTRUCTION_TEMPLATE_SOURCE, INSTRUCTION_CONTROL_TOKENS, **template_vars
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, piece_bytes: int = 2**23
) -> DataFrame:
    """Return one row per ``conv_id`` and ``piece``, with the ``formatted`` text and its ``loss_spans`` in code points.

    Turns are sorted by ``turn`` ascending, nulls last, then by role and text. Null roles and texts are treated as
    empty, duplicate rows are kept as separate turns, and null IDs form one conversation. Other columns are dropped.

    Each piece holds as many turns as fit in ``piece_bytes``, assuming all are as long as the conversation's longest,
    and at least one, so a turn is never split. ``whole`` is true when piece 0 is the only piece, the typical case.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    # Wrap the ID in a struct to make the join key null-safe.
    key = F.struct("conv_id").alias("key")
    message = F.struct(F.isnull("turn"), "turn", role, text).alias("message")
    messages = turns.select(key, message)
    max_turn_bytes = (
        F.max(F.octet_length("message.role") + F.octet_length("message.text"))
        + _TURN_OVERHEAD_BYTES
    )
    turns_per_piece = F.greatest(F.floor(piece_bytes / max_turn_bytes), F.lit(1)).alias(
        "per_piece"
    )
    sizes = messages.groupBy("key").agg(F.count("*").alias("n_turns"), turns_per_piece)
    oversized = Lookup(
        materialize(sizes.where(F.col("n_turns") > F.col("per_piece"))),
        "key",
        demand="n_turns",
    )
    if not oversized.total:
        return _format_whole(messages, template)
    joined = oversized.join(messages)
    single_piece = _format_whole(joined.where(F.isnull("n_turns")), template)
    return single_piece.unionByName(
        _format_in_pieces(joined.where(F.isnotnull("n_turns")), template)
    )


def parse_turns(formatted: str, template: ChatTemplate) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each complete turn in a piece rendered with :func:`build_instruction_template`."""
    parts = re.split(f"({'|'.join(map(re.escape, template.controls))})", formatted)
    role = None
    for control_token, content, _ in zip(
        parts[1::2], map(template.escaping.unescape, parts[2::2]), parts[3::2]
    ):
        role_by_token = {"[INST]": "user", "[REPLY]": "assistant", "[TEXT]": role}
        if control_token in role_by_token:
            yield role_by_token[control_token], content
        role = content


def audit_formatting(turns: DataFrame, piece_bytes: int = 2**23) -> DataFrame:
    """Format with the default template, and compute counts and checksums from the formatted output alone.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over every role and text, each followed by a newline;
    ``loss_chars`` and ``loss_sha256`` of the unescaped loss spans; and ``formatted_chars``. Hashing is sequential, so
    the pieces of a large conversation are streamed through one task without all being held in memory.
    """
    template = build_instruction_template()
    pieces = format_conversations(turns, template, piece_bytes)
    schema = StructType([pieces.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (key, *_compute_digests(group, template))
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, _TURNS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*digest_batch)], schema=arrow_schema
            )

    split_df = repartition_by_document(
        pieces.where(~F.col("whole")), "conv_id"
    ).sortWithinPartitions("conv_id", "piece")
    whole_digests, split_digests = (
        df.mapInArrow(hash_pieces, schema) for df in (pieces.where("whole"), split_df)
    )
    return whole_digests.unionByName(split_digests)


def _format_whole(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    zero = F.lit(0).cast("long")
    grouped = (
        repartition_by_document(messages, "key")
        .groupBy("key")
        .agg(F.collect_list("message").alias("messages"))
    )
    pieces = grouped.withColumns(
        {"piece": zero, "first": zero, "n_turns": F.size("messages")}
    )
    return _render_pieces(pieces, template).withColumn("whole", F.lit(True))


def _format_in_pieces(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    # A materialized row ID breaks ties, so the range sort can split long runs of identical turns across partitions.
    with_row_id = materialize(
        messages.withColumn("serial", F.monotonically_increasing_id())
    )
    indexed = with_position(with_row_id, ["message", "serial"], "place", within=["key"])
    repartitioned = repartition_by_document(
        indexed.withColumn("piece", F.expr("place DIV per_piece")), "key", "piece"
    )
    agg_exprs = F.collect_list("message").alias("messages"), F.min("place").alias(
        "first"
    )
    pieces = repartitioned.groupBy("key", "piece", "n_turns").agg(*agg_exprs)
    return _render_pieces(pieces, template).withColumn("whole", F.lit(False))


def _render_pieces(pieces: DataFrame, template: ChatTemplate) -> DataFrame:
    spans_arrow_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

    def render_batch(
        messages: pa.Array, first_turn: pa.Array, n_turns: pa.Array
    ) -> dict:
        turns = (
            [(turn["role"], turn["text"]) for turn in piece_turns]
            for piece_turns in messages.to_pylist()
        )
        results = list(
            map(template.render, turns, first_turn.to_pylist(), n_turns.to_pylist())
        )
        return {
            "formatted": ["".join(result.parts) for result in results],
            "loss_spans": pa.array(
                [result.spans for result in results], spans_arrow_type
            ),
        }

    inputs = F.sort_array("messages"), F.col("first"), F.col("n_turns")
    schema = f"formatted string, loss_spans {SPANS_TYPE}"
    rendered = with_computed_columns(
        pieces, render_batch, schema, *inputs, chunk_size=_TURNS_PER_BATCH
    )
    return rendered.select("key.conv_id", "piece", "formatted", "loss_spans")


def _compute_digests(pieces: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for formatted, spans in map(itemgetter("formatted", "loss_spans"), pieces):
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted, template):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for loss_text in (
            template.escaping.unescape(formatted[span["start"] : span["stop"]])
            for span in spans
        ):
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
