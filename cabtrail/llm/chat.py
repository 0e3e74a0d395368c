"""Chat formatting by prefix-target expansion: one training example for every assistant turn.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Special tokens inside roles and texts are escaped as HTML entities, so that no message can
inject a turn or end a sequence, and the turns can be parsed back losslessly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.columns import let, null_to_empty
from cabtrail.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Each rule is (character, entity, lookahead that triggers escaping). Besides this template's
# markers, the rules cover <s>, </s>, <<SYS>> and [INST], which common tokenizers treat as special.
_ESCAPES = (
    ("&", "&amp;", "amp;|lt;|#91;|#10;"),
    ("<", "&lt;", r"\||/?s>|</?SYS>>"),
    ("[", "&#91;", r"/?INST\]"),
)
_ESCAPED_LINE_BREAK = "&#10;"


def escape(text: Column) -> Column:
    """Escape special tokens and the entities used to encode them. Other text is unchanged."""
    for character, entity, lookahead in _ESCAPES:
        text = F.regexp_replace(text, rf"\{character}(?={lookahead})", entity)
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    text = F.replace(text, F.lit(_ESCAPED_LINE_BREAK), F.lit("\n"))
    for character, entity, _ in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of ``struct<role, text>`` turns."""

    def parse_turn(fields: Column) -> Column:
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    bodies = F.regexp_extract_all(
        formatted, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
    )
    return F.transform(bodies, lambda body: let(F.split(body, "\n", 2), parse_turn))


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))


def _written(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_ESCAPED_LINE_BREAK))
    return F.concat(
        F.lit(TURN_START),
        role,
        F.lit("\n"),
        escape(turn["text"]),
        F.lit(f"{TURN_END}\n"),
    )


def _repartition_targets(conversations: DataFrame, chunk_size: int) -> DataFrame:
    """Split the targets of long conversations into chunks and repartition them across tasks.

    This avoids skew, since a long conversation produces many large examples.
    """
    num_targets = F.size("targets")
    chunk_starts = F.explode(F.sequence(F.lit(1), num_targets, F.lit(chunk_size)))
    chunks = (
        conversations.filter(num_targets > chunk_size)
        .withColumn("first", chunk_starts)
        .withColumn("targets", F.slice("targets", F.col("first"), F.lit(chunk_size)))
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "first"
        )
    )
    return conversations.filter(num_targets <= chunk_size).unionByName(
        chunks.drop("first")
    )


def expand_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
    examples_per_task: int = 32,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    An example's ``text`` contains the first ``n_turns`` turns, ending with the reply. The loss mask
    spans ``loss_length`` characters from the zero-based ``loss_start``. It covers the reply and, if
    ``train_end_marker`` is set, its end marker. With ``keep_unanswered``, a conversation that does
    not end in a reply gets a final example with an empty loss mask.

    Null roles and texts are treated as empty strings. Turns are sorted by ``turn`` with nulls last,
    and ties are broken by role and text. Duplicate rows are kept as separate turns. Rows with a
    null ``conv_id`` form one conversation. Nothing is truncated, so each conversation must fit in
    one row, as must its last example. Other columns are ignored. Empty input gives empty output.
    """
    row = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role"),
        null_to_empty("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(row)).alias("turns")
    )

    def is_reply(position: Column) -> Column:
        return F.element_at("turns", position)["role"] == trained_role

    def is_target(position: Column) -> Column:
        return is_reply(position) | (
            F.lit(keep_unanswered) & (position == F.size("turns"))
        )

    targets = F.filter(F.sequence(F.lit(1), F.size("turns")), is_target)
    examples = (
        _repartition_targets(
            conversations.withColumn("targets", targets), examples_per_task
        )
        .withColumn("written", F.transform("turns", _written))
        .withColumn("n_turns", F.explode("targets"))
    )
    last_position = F.col("n_turns")
    reply_chars = F.length(escape(F.element_at("turns", last_position)["text"]))
    loss_chars = reply_chars + (len(TURN_END) if train_end_marker else 0)
    return examples.withColumn(
        "text", F.concat_ws("", F.slice("written", 1, last_position))
    ).select(
        "conv_id",
        "n_turns",
        "text",
        (F.length("text") - len(f"{TURN_END}\n") - reply_chars).alias("loss_start"),
        F.when(is_reply(last_position), loss_chars).otherwise(0).alias("loss_length"),
    )


def digest_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from formatted examples, to validate against the source.

    ``n_turns`` and ``turns_sha256`` describe the longest example, with each turn hashed as its
    role, a newline, its text and a newline. ``loss_chars`` and ``loss_sha256`` cover the trainable
    text of all examples in order, and ``formatted_chars`` is the total length of the examples.
    """

    def hash_turns(turns: Column) -> Column:
        lines = F.transform(
            turns, lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
        )
        transcript_hash = F.sha2(F.concat_ws("", lines), 256)
        return F.struct(
            F.size(turns).cast("long").alias("n_turns"),
            transcript_hash.alias("turns_sha256"),
        )

    per_example = examples.select(
        "conv_id",
        let(parse_turns(F.col("text")), hash_turns).alias("turns"),
        F.struct("n_turns", extract_trained_text().alias("text")).alias("trained"),
        F.length("text").alias("chars"),
    )
    per_conversation = per_example.groupBy("conv_id").agg(
        F.array_max(F.collect_list("turns")).alias("longest"),
        F.concat_ws("", F.sort_array(F.collect_list("trained"))["text"]).alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
    return per_conversation.select(
        "conv_id",
        "longest.*",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
