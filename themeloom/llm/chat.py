"""Convert conversations into training examples, one per assistant reply, using only built-in Spark functions."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from themeloom.functions.evaluation import let
from themeloom.llm.frames import text_or_empty
from themeloom.scaling.runtime import spread

_EXAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as `turn_start`, role, `role_end`, text, `turn_end`.

    Within a role or text, these markers and the `reserved` strings are escaped with a backslash after their first
    character, so `</s>` becomes `<\/s>`. Already escaped sequences get another backslash, so escaping is reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        forbidden = {"\\", *(control[:1] for control in self._controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "a control string needs an opening character that occurs inside none, and no backslash"
            )

    def escape(self, text: Column) -> Column:
        """Escape the control strings in `text`."""
        pattern = "|".join(
            rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in self._controls
        )
        may_contain_control = reduce(
            or_, map(text.contains, sorted({control[0] for control in self._controls}))
        )
        return when(
            may_contain_control, regexp_replace(text, pattern, r"$0\\")
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by `escape`."""
        pattern = "|".join(
            rf"(?<=\Q{control[0]}\E\\)(?=\\*+\Q{control[1:]}\E)"
            for control in self._controls
        )
        return when(
            text.contains("\\"), regexp_replace(text, rf"\\(?:{pattern})", "")
        ).otherwise(text)

    def render(self, role: Column, text: Column) -> Column:
        """Format a single turn, escaping its role and text."""
        start, separator, end = map(
            lit, (self.turn_start, self.role_end, self.turn_end)
        )
        return concat(start, self.escape(role), separator, self.escape(text), end)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.role_end, 1), self.turn_start, -1
            )
            text = substring_index(turn, self.role_end, -1)
            return struct(
                let(role, self.unescape).alias("role"),
                let(text, self.unescape).alias("text"),
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
) -> DataFrame:
    """Expand rows of (conv_id, turn, role, text) into one example per assistant turn.

    Each example is (conv_id, n_turns, text, loss_start, loss_end): the first `n_turns` turns, formatted, and the
    half-open code point range of the last reply. Only this span contributes to the loss; `train_turn_end` extends
    it to include the end-of-turn marker. With `keep_unanswered`, a conversation that does not end in a reply also
    produces one example with all of its turns and an empty loss span.

    A null role or text is treated as empty. Null turn numbers sort last, and turns with duplicate numbers are all
    kept, ordered by role and text. Each row with a null conv_id is a separate conversation. A conversation must fit
    in a single row, as must its last example; the examples of a long conversation are built across multiple tasks.
    """
    entry = struct(
        col("turn").isNull(),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    ordered = (
        turns.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(entry)).alias("turns"))
    )
    ordered = ordered.union(
        turns.filter("conv_id IS NULL").select("conv_id", array(entry))
    )
    is_target = (
        f"turns[n - 1].role = 'assistant' OR {keep_unanswered} AND n = size(turns)"
    )
    conversations = ordered.withColumn(
        "lengths", expr(f"filter(sequence(1, size(turns)), n -> {is_target})")
    )

    is_long = size("lengths") > _EXAMPLES_PER_SLICE
    slice_starts = explode(sequence(lit(1), size("lengths"), lit(_EXAMPLES_PER_SLICE)))
    slices = conversations.filter(is_long).withColumn("first", slice_starts)
    slices = slices.withColumn(
        "lengths", F.slice("lengths", "first", _EXAMPLES_PER_SLICE)
    )
    slices = slices.withColumn("turns", F.slice("turns", 1, array_max("lengths")))
    slices = spread(slices, "conv_id", "first").drop("first")

    rendered = transform("turns", lambda turn: template.render(turn.role, turn.text))
    examples = (
        conversations.filter(~is_long).union(slices).withColumn("rendered", rendered)
    )
    examples = examples.withColumn("n_turns", explode("lengths")).selectExpr(
        "conv_id",
        "n_turns",
        "array_join(slice(rendered, 1, n_turns), '') AS text",
        "turns[n_turns - 1] AS last",
    )
    reply_end = length("text") - len(template.turn_end)
    is_reply = col("last.role") == "assistant"
    return examples.withColumns(
        {
            "loss_start": reply_end
            - when(is_reply, length(template.escape(col("last.text")))).otherwise(0),
            "loss_end": when(is_reply & lit(train_turn_end), length("text")).otherwise(
                reply_end
            ),
        }
    ).drop("last")


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums of the turns and loss spans, using only the formatted examples.

    Turns come from the longest example, each serialized as role, newline, text, newline. Loss spans are unescaped
    and concatenated in order, and the result is no longer than that example. Null conv_ids form a single group.
    """
    loss_text = col("text").substr(
        col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parsed = examples.withColumn("turns", template.parse(col("text"))).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        expr(
            r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256) AS turns_sha256"
        ),
        template.unescape(loss_text).alias("loss"),
        length("text").alias("n_chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(struct("n_turns", "turns_sha256")).alias("longest"),
        array_join(
            sort_array(collect_list(struct("n_turns", "loss")))["loss"], ""
        ).alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "longest.*",
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
