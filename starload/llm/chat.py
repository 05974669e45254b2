"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from starload.functions.numbers import row_count
from starload.llm.batches import Batches, map_batches, distribute_library
from starload.llm.rows import as_text
from starload.llm.templates import Turn, compile_template
from starload.operators.joins import lookup
from starload.operators.ordering import Running, with_running_aggregates
from starload.runtime import materialize

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template in `starload.llm.templates` syntax and its control strings (special tokens).

    Roles and texts are escaped before rendering so that a message cannot inject a turn.
    Backslashes are doubled, and a backslash is inserted after the first character of each control
    string so that tokenizers no longer recognise it. `unescape` reverses both changes.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.control_strings):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )
        compile_template(self.template, self.constants)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        alternation = "|".join(map(re.escape, ["\\", *self.control_strings]))
        return re.compile(f"(?={alternation}).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in `text`."""
        return self._to_escape.sub(r"\g<0>\\", text)


def unescape(text: Column) -> Column:
    """Reverse `ChatFormat.escape` to restore the original text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- begin -}}
        {%- for message in messages -%}
            {%- if message.role == "user" -%}
                [INST]{{ message.text }}[/INST]
            {%- elif message.role == "assistant" -%}
                [REPLY]{% generation %}{{ message.text }}{{ end if learn_end else "" }}
                {%- endgeneration %}{{ "" if learn_end else end }}
            {%- else -%}
                [ROLE]{{ message.role }}[/ROLE]{{ message.text }}{{ end }}
            {%- endif -%}
        {%- endfor -%}
        {%- if prompt_reply %}[REPLY]{% endif -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
    ),
    constants={
        "begin": "<s>",
        "end": "</s>",
        "learn_end": False,
        "prompt_reply": False,
    },
)

# Matches one `INSTRUCTION_FORMAT` turn, capturing its opening marker, optional role and text.
_INSTRUCTION_TURN = (
    r"(?s)(\[INST\]|\[REPLY\]|\[ROLE\](.*?)\[/ROLE\])(.*?)(?:\[/INST\]|</s>)"
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render conversations from rows of `conv_id`, `turn`, `role` and `text`, ordered by `turn`.

    Returns `conv_id`, `part`, `is_whole`, the rendered `text`, and `loss_spans`: the `start` and
    `end` code point offsets of each generation block. Each conversation produces one row (part 0)
    unless it exceeds `turns_per_part` turns. Longer conversations are split into parts rendered by
    multiple tasks; concatenating the parts gives the full text.

    A null role or text is treated as an empty string. Null turns sort first, and ties are broken
    by role and text. Duplicate rows are kept as separate turns. Rows with a null `conv_id` form a
    single conversation. Other columns are ignored.
    """
    messages_df = turns_df.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        *(
            F.coalesce(as_text(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    turn_counts_df = messages_df.groupBy("conv_id").agg(row_count().alias("n_turns"))
    long_conversations_df = materialize(
        turn_counts_df.where(F.col("n_turns") > turns_per_part)
    )

    def join_long_conversations(how: str) -> DataFrame:
        return lookup(
            messages_df, long_conversations_df, ["conv_id"], how, null_safe=True
        )

    sorted_messages = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text"))
    ).alias("messages")
    parts_df = (
        join_long_conversations("anti")
        .groupBy("conv_id")
        .agg(sorted_messages, row_count().alias("n_turns"))
    )
    parts_df = parts_df.withColumn("part", F.lit(0).cast("bigint"))
    if not long_conversations_df.isEmpty():
        preceding_aggs = {"earlier": Running.total(F.lit(1))}
        indexed_df = with_running_aggregates(
            materialize(join_long_conversations("inner")),
            ["conv_id"],
            ["turn", "role", "text"],
            before=preceding_aggs,
        )
        part = F.floor(F.col("earlier") / turns_per_part).alias("part")
        parts_df = parts_df.unionByName(
            indexed_df.groupBy("conv_id", "n_turns", part).agg(sorted_messages)
        )

    distribute_library(turns_df.sparkSession)
    rendered = _build_renderer(chat_format)(
        "messages", F.col("part") * turns_per_part, "n_turns"
    )
    is_whole = F.col("n_turns") <= turns_per_part
    return parts_df.select(
        "conv_id", "part", is_whole.alias("is_whole"), rendered.alias("rendered")
    ).select("conv_id", "part", "is_whole", "rendered.*")


def _build_renderer(chat_format: ChatFormat) -> Callable[..., Column]:
    def iter_turns(
        messages: list[dict], start_index: int, n_turns: int
    ) -> Iterator[Turn]:
        for index, message in enumerate(messages, start_index):
            role = chat_format.escape(message["role"])
            text = chat_format.escape(message["text"])
            yield Turn(role, text, index, index == 0, index == n_turns - 1)

    @F.arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render_parts(
        messages: pa.Array, start_indices: pa.Array, turn_counts: pa.Array
    ) -> pa.Array:
        render = compile_template(chat_format.template, chat_format.constants)
        parts = map(
            iter_turns,
            (part.as_py() for part in messages),
            start_indices.tolist(),
            turn_counts.tolist(),
        )
        return pa.array(
            (("".join(out.pieces), out.spans) for out in map(render, parts)),
            _RENDERED_TYPE,
        )

    return render_parts


def parse_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse `INSTRUCTION_FORMAT` text to verify that rendering neither lost nor injected content.

    Adds `turns`, an array of `role` and `text` structs, and `loss_text`, the concatenated text of
    the loss spans.
    """

    def extract_group(group_index: int) -> Column:
        return F.regexp_extract_all("text", F.lit(_INSTRUCTION_TURN), group_index)

    def parse_turn(match: Column) -> Column:
        marker = match["marker"]
        role = F.when(marker == "[INST]", "user").when(marker == "[REPLY]", "assistant")
        role = role.otherwise(unescape(match["role"]))
        return F.struct(role.alias("role"), unescape(match["content"]).alias("text"))

    def extract_span_text(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return unescape(F.substr("text", start.cast("int"), length.cast("int")))

    groups = (
        extract_group(i).alias(name)
        for i, name in enumerate(["marker", "role", "content"], 1)
    )
    matches = F.arrays_zip(*groups)
    loss_text = F.concat_ws("", F.transform("loss_spans", extract_span_text))
    return formatted_df.withColumns(
        {"turns": F.transform(matches, parse_turn), "loss_text": loss_text}
    )


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Summarize `parse_formatted_conversations` output per conversation for source reconciliation.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each role and text followed by a newline),
    `loss_chars` and `loss_sha256` (over the text in the loss spans), and `formatted_chars`. A
    digest must be computed sequentially, so the parts of a long conversation are streamed through
    a single task in constant memory.
    """
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts_df = parse_formatted_conversations(formatted_df).select(
        "conv_id",
        "part",
        "is_whole",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.concat_ws("", lines).alias("transcript"),
        "loss_text",
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    single_part_df = parts_df.where("is_whole").select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part_df = parts_df.where(~F.col("is_whole")).repartition("conv_id")
    sorted_df = multi_part_df.sortWithinPartitions("conv_id", "part")
    return single_part_df.unionByName(
        map_batches(sorted_df, _digest_parts, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _digest_parts(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        digest_row = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch([[value] for value in digest_row], _DIGEST_SCHEMA)
