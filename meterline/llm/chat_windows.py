"""Format conversations as training windows within a token budget, using only built-in Spark functions."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from meterline.operators.joins import join_null_safe
from meterline.sources.scratch import materialise

_MAX_TURN_NUMBER = 2**63 - 1
_TURN_SORT_COLUMNS = ("number", "role", "text")
# Very long conversations are split so that no task has to hold one in full. Slices of 2 ** _SLICE_BITS turn numbers
# are assigned to parts of about _TURNS_PER_PART turns, and each part's turns are grouped into segments (the `stretch`
# column) of _BUDGETS_PER_SEGMENT token budgets.
_TURNS_PER_PART = 2048
_SLICE_BITS = 8
_BUDGETS_PER_SEGMENT = 32
# Three markers and the role.
_TURN_OVERHEAD_TOKENS = 4


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as `start`, role, `separator`, text, `end`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker and
    `reserved` string. Escaping is reversible and prevents any text from being parsed as a control token.
    """

    start: str = "<|turn|>"
    separator: str = "<|text|>"
    end: str = "<|end|>"
    # Control strings of common tokenizers and chat formats.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings have two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(
            text, rf"(?s)(?=\\|{'|'.join(map(re.escape, self.controls))}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""
        pattern = lit(
            f"(?s){re.escape(self.start)}(.*?){re.escape(self.separator)}(.*?){re.escape(self.end)}"
        )
        return zip_with(
            regexp_extract_all(formatted, pattern, 1),
            regexp_extract_all(formatted, pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def estimated_tokens(text: Column) -> Column:
    """Estimate the subword token count. A token is up to four letters, up to three digits, or any other symbol."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def format_windows(
    conversations: DataFrame,
    *,
    budget: int = 2048,
    history: int = 512,
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Split conversations, given as rows of `conv_id`, `turn`, `role` and `text`, into windows of complete turns.

    A window starts with the conversation's first turn if that is a system turn. It then repeats the preceding turns
    that fit in `history` tokens, and adds new turns while it stays within `budget`. Every turn is new in exactly one
    window. A turn too long for any window gets its own, untruncated, which is flagged `over_budget`.

    Returns `conv_id`, `part` and `first_token` (the sort keys of a conversation's windows), `n_tokens`, `over_budget`,
    `n_repeated` (turns), `text` and `loss_spans`: the code point ranges [`start`, `end`) of the new assistant turns'
    texts. Repeated assistant turns are masked out of the loss.

    A null role or text is treated as empty. Turns are sorted by number (nulls last), then role and text; duplicate
    rows count as separate turns. Rows with a null `conv_id` form one conversation. Other columns are ignored. The
    texts are shuffled once.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be less than the budget")
    turns = _add_turn_offsets(
        _partition_turns(conversations, history), template, count_tokens
    )
    begin = col("turn.begin")
    segment_tokens = _BUDGETS_PER_SEGMENT * budget
    # Replicate the last turns of each segment into the next one as its history.
    segment_ids = sequence(
        floor(begin / segment_tokens), floor((begin + history) / segment_tokens)
    )
    segments = (
        turns.withColumn("stretch", explode(segment_ids))
        .groupBy("conv_id", "part", "stretch")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            first("system").alias("system"),
        )
    )
    system_tokens = coalesce("system.end", lit(0))
    starts = _compute_window_starts(
        col("turns"), col("stretch") * segment_tokens, system_tokens, budget, history
    )
    next_start = coalesce(
        get("openings", col("number") + 1)["first"], lit(_MAX_TURN_NUMBER)
    )
    body = F.filter(
        "turns",
        lambda turn: (turn["begin"] >= col("opening.since"))
        & (turn["begin"] < next_start),
    )
    windows = (
        segments.withColumn("openings", starts)
        .select("*", posexplode("openings").alias("number", "opening"))
        .select(
            "conv_id",
            "part",
            "system",
            col("opening.first").alias("first_token"),
            body.alias("body"),
        )
    )
    return _render_windows(windows, budget)


def _partition_turns(conversations: DataFrame, history: int) -> DataFrame:
    """Assign each turn to a `part` (flagged `is_own`) and replicate it to later parts that may need it as context.

    Only long conversations have more than one part. Their slices are computed from turn numbers alone and
    materialized, so that Spark can broadcast them when the table is small.
    """
    turns = conversations.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN_NUMBER)).alias("number"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    ).withColumn("slice", shiftright("number", _SLICE_BITS))
    turns_per_part = max(_TURNS_PER_PART, history)
    history_turns = history // _TURN_OVERHEAD_TOKENS
    running_count = F.sum("count").over(Window.partitionBy("conv_id").orderBy("slice"))
    slices = materialise(
        turns.groupBy("conv_id", "slice")
        .count()
        .withColumn("own_part", floor((running_count - col("count")) / turns_per_part))
        .withColumn(
            "last_part", floor((running_count + history_turns) / turns_per_part)
        )
        .filter(col("last_part") > 0)
    )
    # A slice with many duplicate turn numbers can span entire parts, which then own no turns and need no history.
    parts = array_distinct(
        array("own_part", greatest("own_part", col("last_part") - 1), "last_part")
    )
    partitioned_turns = (
        join_null_safe(turns, slices, ["conv_id", "slice"], "left")
        .fillna(0, ["own_part", "last_part"])
        .withColumn("part", explode(parts))
        .select(
            "conv_id",
            *_TURN_SORT_COLUMNS,
            "part",
            (col("part") == col("own_part")).alias("is_own"),
        )
    )
    last_parts = materialise(
        slices.groupBy("conv_id").agg(F.max("last_part").alias("last_part"))
    )
    system_turns = (
        join_null_safe(turns, last_parts, ["conv_id"])
        .groupBy("conv_id", "last_part")
        .agg(F.min(struct(*_TURN_SORT_COLUMNS)).alias("first"))
        .filter(col("first.role") == "system")
        .select(
            "conv_id", "first.*", explode(sequence(lit(1), "last_part")).alias("part")
        )
    )
    return partitioned_turns.unionByName(system_turns.withColumn("is_own", lit(False)))


def _add_turn_offsets(
    turns: DataFrame, template: ChatTemplate, count_tokens: Callable
) -> DataFrame:
    """Format each `turn`, compute its token and code point offsets within its part, and attach the `system` turn."""
    role, text = col("role"), col("escaped")
    header = concat(lit(template.start), template.escape(role), lit(template.separator))
    running = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = (
        turns.repartition("conv_id", "part")
        .withColumns({"head": header, "escaped": template.escape(col("text"))})
        .withColumn("tokens", count_tokens(text) + _TURN_OVERHEAD_TOKENS)
        .withColumn("formatted", concat("head", text, lit(template.end)))
        .withColumns(
            {
                "end": F.sum("tokens").over(running),
                "char_end": F.sum(length("formatted")).over(running),
            }
        )
    )
    char_begin = col("char_end") - length("formatted")
    target = _span(char_begin + length("head"), col("char_end") - len(template.end))
    turn = struct(
        (col("end") - col("tokens")).alias("begin"),
        "end",
        "is_own",
        char_begin.alias("char_begin"),
        when(role == "assistant", target).alias("target"),
        "formatted",
    )
    system = first(
        when(
            role == "system",
            struct(col("tokens").cast("long").alias("end"), "formatted"),
        )
    )
    return with_offsets.select(
        "conv_id", "part", turn.alias("turn"), system.over(running).alias("system")
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _compute_window_starts(
    turns: Column,
    segment_start: Column,
    system_tokens: Column,
    budget: int,
    history: int,
) -> Column:
    """Return the token offsets of the first new turn (`first`) and the history (`since`) of a segment's windows."""
    body_budget = budget - system_tokens

    def add_turn(starts: Column, turn: Column) -> Column:
        earliest = least(
            turn["begin"], greatest(turn["begin"] - history, turn["end"] - body_budget)
        )
        body_start = greatest(
            array_min(F.filter(turns["begin"], lambda begin: begin >= earliest)),
            system_tokens,
        )
        fits = turn["end"] - try_element_at(starts, lit(-1))["since"] <= body_budget
        new_start = struct(turn["begin"].alias("first"), body_start.alias("since"))
        return when(fits, starts).otherwise(concat(starts, array(new_start)))

    empty = array().cast("array<struct<first: long, since: long>>")
    return aggregate(
        F.filter(turns, lambda turn: turn["is_own"] & (turn["begin"] >= segment_start)),
        empty,
        add_turn,
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    body = col("body")
    first_token = col("first_token")
    system_prompt = coalesce("system.formatted", lit(""))
    shift = length(system_prompt) - get(body, 0)["char_begin"]
    targets = array_compact(
        F.filter(body, lambda turn: turn["begin"] >= first_token)["target"]
    )
    body_tokens = array_max(body["end"]) - array_min(body["begin"])
    n_tokens = coalesce("system.end", lit(0)) + coalesce(body_tokens, lit(0))
    repeats_system = (col("system").isNotNull() & (first_token > 0)).cast("int")
    return windows.select(
        "conv_id",
        "part",
        first_token,
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        (
            repeats_system
            + size(F.filter(body, lambda turn: turn["begin"] < first_token))
        ).alias("n_repeated"),
        concat(system_prompt, array_join(body["formatted"], "")).alias("text"),
        transform(
            targets, lambda span: _span(span["start"] + shift, span["end"] + shift)
        ).alias("loss_spans"),
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add `new_turns` and the unescaped `loss_text`, parsed from each window's text and loss mask."""
    text = col("text")
    turns = template.parse(col("text"))
    spans = col("loss_spans").cast("array<struct<start: int, end: int>>")
    targets = transform(
        spans, lambda span: text.substr(span["start"] + 1, span["end"] - span["start"])
    )
    return windows.withColumns(
        {
            "new_turns": F.filter(turns, lambda _, index: index >= col("n_repeated")),
            "loss_text": template.unescape(array_join(targets, "")),
        }
    )


def conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and targets, parsed from its windows.

    Comparing them with the input verifies that formatting dropped and duplicated nothing. A digest cannot be computed
    in parts, so unlike `format_windows` this check collects each conversation's text into a single row.
    """
    lines = transform(
        "new_turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    window = struct(
        "part", "first_token", array_join(lines, "").alias("turns"), "loss_text"
    )
    turns_text, loss_text = (
        array_join(col("windows")[name], "") for name in ("turns", "loss_text")
    )
    return (
        parse_windows(windows, template)
        .groupBy("conv_id")
        .agg(
            F.sum(size("new_turns")).alias("n_turns"),
            sort_array(collect_list(window)).alias("windows"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(turns_text, 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )
