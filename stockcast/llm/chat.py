"""Rendering a dialogue once from every participant's point of view, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.common.prefix_sums import with_prefix_sums
from stockcast.llm.common.staging import save


@dataclass(frozen=True)
class ChatTemplate:
    """A message reads ``opening role [naming speaker] newline content closing newline``."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    closing: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int | None = None,
    part_turns: int = 4_000,
) -> DataFrame:
    """One training example per conversation and participant, from rows of ``(conv_id, turn, role, text)``.

    ``role`` names the speaker. In an example the ``perspective`` speaks as the assistant, all others as
    named users, and the system stays the system. ``messages`` lists ``(turn, role, name, content, train)``
    and ``text`` renders them. ``loss_spans`` is the mask: half-open character spans of the assistant's
    contents with their closing marks, ``n_loss_chars`` in all. It is counted, not searched for, so marks
    inside a content cannot shift it.

    An example holds its whole conversation, however long, and its ``part`` is 0. To fit a context window,
    give ``part_chars``: conversations are then cut between turns into parts of that size (``part``, from 0),
    in which a turn fills at least one ``part_turns``-th. Each part is rendered for those who speak in it,
    or once with a null perspective if only the system does. The system messages that open the first part
    head every later one too, on top of its size and outside the mask.

    No turn is lost. Turns sort by number, nulls last, then by speaker and text, and repeated rows are
    rendered repeatedly. A null text is empty, a null role is the unknown speaker, and the rows without
    a ``conv_id`` are one conversation. No turns give no rows, and other columns are ignored.
    """
    spoken = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit(template.unknown_speaker)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    order = ["unnumbered", "turn", "speaker", "content"]
    if part_chars is None:
        placed = spoken.withColumn("part", F.lit(0).cast("bigint"))
    else:
        placed = _assign_parts(
            spoken, order, part_chars, part_turns, template.system_speaker
        )
    participant = F.nullif(F.col("speaker"), F.lit(template.system_speaker))
    dialogues = placed.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("turns"),
        F.collect_set(participant).alias("participants"),
    )
    views = dialogues.select(
        "conv_id", "part", F.explode_outer("participants").alias("perspective"), "turns"
    )
    views = views.withColumn(
        "messages", F.transform("turns", lambda turn: _build_message(turn, template))
    )
    rendered = views.drop("turns").withColumns(
        {
            "text": F.array_join(
                F.transform(
                    "messages", lambda message: _render_message(message, template)
                ),
                "",
            ),
            "loss_spans": _loss_spans(F.col("messages"), template),
        }
    )
    return rendered.withColumn(
        "n_loss_chars",
        F.expr("aggregate(loss_spans, 0L, (n, s) -> n + s.end - s.start)"),
    )


def _assign_parts(
    spoken: DataFrame,
    order: list[str],
    part_chars: int,
    part_turns: int,
    system_speaker: str,
) -> DataFrame:
    """Add ``part`` and the later parts' openings."""
    load = F.greatest(F.length("content"), F.lit(max(1, part_chars // part_turns)))
    numbered = save(spoken.withColumn("row", F.monotonically_increasing_id()))
    placed = with_prefix_sums(numbered, ["conv_id"], [*order, "row"], before=load)
    placed = placed.selectExpr(*spoken.columns, f"before DIV {part_chars} AS part")
    return placed.unionByName(_repeat_system_prompts(placed, order, system_speaker))


def _repeat_system_prompts(
    placed: DataFrame, order: list[str], system_speaker: str
) -> DataFrame:
    """For every later part, a copy of the first part's system turns from before anyone else speaks."""
    turn = F.struct(*order)
    system = F.col("speaker") == system_speaker
    first_parts = (
        placed.filter("part = 0")
        .groupBy(F.col("conv_id").alias("opened_id"))
        .agg(
            F.collect_list(F.when(system, turn)).alias("system_turns"),
            F.min(F.when(~system, turn)).alias("first_spoken"),
        )
    )
    opening = (
        "inline(filter(system_turns, t -> first_spoken IS NULL OR t < first_spoken))"
    )
    openings = save(first_parts.selectExpr("opened_id", opening))
    later_parts = save(placed.filter("part > 0").select("conv_id", "part").distinct())
    return later_parts.join(openings, F.expr("conv_id <=> opened_id")).drop("opened_id")


def _build_message(turn: Column, template: ChatTemplate) -> Column:
    own = turn["speaker"].eqNullSafe(F.col("perspective"))
    system = turn["speaker"] == template.system_speaker
    return F.struct(
        turn["turn"].alias("turn"),
        F.when(own, "assistant").when(system, "system").otherwise("user").alias("role"),
        F.when(~own & ~system, turn["speaker"]).alias("name"),
        turn["content"].alias("content"),
        own.alias("train"),
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    name = F.concat(F.lit(template.naming), message["name"])
    return F.concat_ws("", F.lit(template.opening), message["role"], name, F.lit("\n"))


def _render_message(message: Column, template: ChatTemplate) -> Column:
    return F.concat(
        _render_header(message, template),
        message["content"],
        F.lit(template.closing + "\n"),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def advance(state: Column, message: Column) -> Column:
        start = state["position"] + F.length(_render_header(message, template))
        end = start + F.length(message["content"]) + len(template.closing)
        extended = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["train"], extended).otherwise(state["spans"])
        return F.struct((end + 1).alias("position"), spans.alias("spans"))

    def starting_at(position: Column) -> Column:
        no_spans = F.expr("CAST(array() AS array<struct<start bigint, end bigint>>)")
        return F.struct(position.alias("position"), no_spans.alias("spans"))

    # Appending copies the spans so far. Going block by block keeps that cheap in a long conversation.
    block_size = F.greatest(F.lit(64), F.sqrt(F.size(messages)).cast("int"))

    def advance_block(state: Column, first: Column) -> Column:
        return F.aggregate(
            F.slice(messages, first, block_size),
            starting_at(state["position"]),
            advance,
            lambda block: block.withField(
                "spans", F.concat(state["spans"], block["spans"])
            ),
        )

    firsts = F.sequence(F.lit(1), F.size(messages), block_size)
    return F.aggregate(
        firsts,
        starting_at(F.lit(0).cast("bigint")),
        advance_block,
        lambda state: state["spans"],
    )
