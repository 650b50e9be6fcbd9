"""Convert multi-party conversations into chat examples, one per participant's perspective."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tidewharf.operators.skew import with_running_total

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
TURNS_PER_SLICE = 1024
# Approximate number of characters that the special tokens and role line add to each turn.
TURN_OVERHEAD = 40
EXAMPLES_PER_BATCH = 128

EXAMPLE_SCHEMA = (
    "part long, perspective string, n_turns int, text string, "
    "loss_spans array<struct<start: long, end: long>>, "
    "input_ids array<int>, loss_mask array<boolean>"
)


def rotate_perspectives(
    turns: DataFrame,
    tokenizer_path: str,
    speaker_col: str = "role",
    part_chars: int = 65_536,
) -> DataFrame:
    """Build one chat example per conversation and participant.

    ``turns`` needs ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. Every
    speaker except ``system`` is a participant. In each example, the ``perspective`` participant has
    the assistant role and the others are named users. The loss covers the assistant's text and its
    end-of-turn token: ``loss_spans`` gives the character ranges in ``text`` (end exclusive), and
    ``loss_mask`` flags the corresponding ``input_ids``. Special tokens missing from the
    ``tokenizers`` file get the next available ids. A special token that appears literally in a turn
    is encoded as plain text.

    Conversations longer than ``part_chars`` are split into parts, so no task has to hold an
    unbounded conversation. Individual turns are never split. Every part has a row for every
    participant, even one with no turns in that part, so concatenating a perspective's rows in
    ``part`` order gives the full example. Part numbers may have gaps, and ``loss_spans`` offsets
    are relative to their own row. Conversations with only system turns produce no examples.

    Null text is treated as empty and a null speaker as ``unknown``. Null turn numbers sort last,
    and turns with a null ``conv_id`` form one conversation. Duplicate rows are dropped. Distinct
    rows with the same turn number are all kept, ordered by content hash. Other columns are ignored,
    and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = turns.sparkSession.sparkContext.broadcast(tokenizer_json)
    parts = _split_dialogues(turns, speaker_col, part_chars)
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(EXAMPLE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def render_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(tokenizer_broadcast.value)
        examples = (
            {"conv_id": conv_id.as_py(), "part": part.as_py(), **example}
            for batch in batches
            for conv_id, part, participants, speakers, texts in zip(*batch.columns)
            for example in template.examples(
                participants.as_py(), speakers.as_py(), texts.as_py()
            )
        )
        for rows in batched(examples, EXAMPLES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return parts.mapInArrow(render_examples, schema)


def _split_dialogues(turns: DataFrame, speaker_col: str, part_chars: int) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with all participants and the turns starting in it."""
    cleaned = turns.select(
        "conv_id",
        col("turn").cast("long"),
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text"),
    )

    is_turn_null = col("turn").isNull()
    content_hash = xxhash64("speaker", "text")
    bucket = coalesce(
        floor(col("turn") / TURNS_PER_SLICE), shiftright(content_hash, 52)
    )
    turn_size = length("speaker").cast("long") + length("text") + TURN_OVERHEAD
    sort_key = struct(is_turn_null, "turn", content_hash)
    turns_with_offsets = with_running_total(
        cleaned.distinct().withColumns({"place": sort_key, "size": turn_size}),
        "end",
        col("size"),
        keys=["conv_id"],
        order="place",
        slice_by=struct(is_turn_null, bucket),
    )
    part_turns = turns_with_offsets.withColumn(
        "part", floor((col("end") - col("size")) / part_chars)
    )
    # Joining the text on conv_id would send an entire long conversation to a single task. To avoid
    # that skew, join participants to the part keys only and combine them with the text per part.
    part_participants = _with_participants(
        part_turns.select("conv_id", "part").distinct(), cleaned
    )
    return (
        part_turns.select(
            "conv_id", "part", struct("place", "speaker", "text").alias("said")
        )
        .unionByName(part_participants, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            flatten(collect_list("participants")).alias("participants"),
            sort_array(collect_list("said")).alias("turns"),
        )
        .select("conv_id", "part", "participants", "turns.speaker", "turns.text")
    )


def _with_participants(parts: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the conversation's ``participants`` to each part, dropping conversations with none."""
    participants = (
        turns.where(col("speaker") != SYSTEM)
        .groupBy(col("conv_id").alias("dialogue"))
        .agg(collect_set("speaker").alias("participants"))
    )
    return parts.join(participants, col("conv_id").eqNullSafe(col("dialogue"))).drop(
        "dialogue"
    )


class ChatTemplate:
    """Renders each turn as a start token, a role line, the text, an end token and a newline."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.add_special_tokens([TURN_START, TURN_END])
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._start, self._end = map(
            self._tokenizer.token_to_id, (TURN_START, TURN_END)
        )
        self._line_feed = self._encode("\n")

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def examples(
        self, participants: list[str], speakers: list[str], texts: list[str]
    ) -> Iterator[dict]:
        """Yield one example per participant, tokenizing each text only once."""
        bodies = [(text + TURN_END, [*self._encode(text), self._end]) for text in texts]
        for perspective in sorted(participants):
            rendered_turns = []
            offset = 0
            loss_spans = []
            input_ids = []
            loss_mask = []
            for speaker, (body, body_ids) in zip(speakers, bodies):
                role_line = _format_role_line(speaker, perspective)
                header_ids = [self._start, *self._encode(role_line)]
                is_assistant = speaker == perspective
                rendered_turns.append(f"{TURN_START}{role_line}{body}\n")
                offset += len(rendered_turns[-1])
                if is_assistant:
                    loss_spans.append((offset - 1 - len(body), offset - 1))
                input_ids += header_ids + body_ids + self._line_feed
                loss_mask += [False] * len(header_ids) + [is_assistant] * len(body_ids)
                loss_mask += [False] * len(self._line_feed)
            yield {
                "perspective": perspective,
                "n_turns": len(texts),
                "text": "".join(rendered_turns),
                "loss_spans": loss_spans,
                "input_ids": input_ids,
                "loss_mask": loss_mask,
            }


def _format_role_line(speaker: str, perspective: str) -> str:
    if speaker == perspective:
        return "assistant\n"
    if speaker == SYSTEM:
        return "system\n"
    return f"user name={json.dumps(speaker, ensure_ascii=False)}\n"
