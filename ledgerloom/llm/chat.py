r"""Chat formatting: records of any known layout to one marked-up text with a loss mask.

The nested field paths of a record are hashed to a fingerprint, which
selects the mapping that turns the record into turns of ``role`` and
``text``.  Mappings are declared by an example of their layout.

A formatted turn reads ``<|start|>role<|message|>text<|end|>``.  Where a text
holds a control string of its own (``<|...``, ``<s>``, ``</s>``, ``[INST]``,
``[/INST]``), a backslash after its first sign takes its meaning away.  One
more backslash is added where some stand there already, so removing one
always restores the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
_MARKS = r"<\|start\|>|<\|message\|>|<\|end\|>"
_CONTROL = r"(?=\||/?s>|/?INST\])"

#: Names that other layouts use for the same roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Mapping:
    """A layout: examples of its records, and an SQL expression for their turns."""

    name: str
    examples: tuple[str, ...]
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', coalesce({text}, ''))"


def _text(path: str) -> str:
    return f"try_variant_get(record, '$.{path}', 'string')"


MAPPINGS = (
    Mapping("messages", ('{"messages":[{"role":"","content":""}]}', '{"messages":[]}'),
            f"transform(variant_get(record, '$.messages', 'array<struct<role string, content string>>'), m -> {_turn('m.role', 'm.content')})"),
    Mapping("conversations", ('{"conversations":[{"from":"","value":""}]}', '{"conversations":[]}'),
            f"transform(variant_get(record, '$.conversations', 'array<struct<`from` string, value string>>'), m -> {_turn('m.`from`', 'm.value')})"),
    Mapping("prompt and response", ('{"prompt":"","response":""}',), f"array({_turn(chr(39) + 'user' + chr(39), _text('prompt'))}, {_turn(chr(39) + 'assistant' + chr(39), _text('response'))})"),
    Mapping("prompt and completion", ('{"prompt":"","completion":""}',), f"array({_turn(chr(39) + 'user' + chr(39), _text('prompt'))}, {_turn(chr(39) + 'assistant' + chr(39), _text('completion'))})"),
    Mapping("instruction", ('{"instruction":"","output":""}', '{"instruction":"","input":"","output":""}'),
            f"array({_turn(chr(39) + 'user' + chr(39), f'concat_ws(chr(10), {_text('instruction')}, nullif({_text('input')}, {chr(39) * 2}))')}, {_turn(chr(39) + 'assistant' + chr(39), _text('output'))})"),
)


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths; types of single values don't count."""
    paths = F.regexp_replace(F.schema_of_variant(record), r"(: |<)(?:STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|VARIANT|DATE|TIMESTAMP(?:_NTZ)?|BINARY|DECIMAL\(\d+,\d+\))(?=[,>])", "$1")
    return F.xxhash64(paths)


def canonical_turns(records: DataFrame, record: str = "record", mappings: tuple[Mapping, ...] = MAPPINGS) -> DataFrame:
    """Add ``layout`` and ``turns`` (role, text) to records given as variants.

    A null text is an empty one, a null role an empty name.  A record of no
    known layout has null in both columns, which replace input columns of
    the same name.
    """
    known, layout, turns = F.col("_fingerprint"), F.lit(None).cast("string"), F.lit(None)
    for mapping in reversed(mappings):
        fits = known.isin(*[fingerprint(F.parse_json(F.lit(e))) for e in mapping.examples])
        layout, turns = F.when(fits, F.lit(mapping.name)).otherwise(layout), F.when(fits, F.expr(mapping.turns)).otherwise(turns)
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    role = lambda t: F.coalesce(names[t["role"]], t["role"], F.lit(""))
    prepared = records.withColumn("record", F.col(record)).withColumn("_fingerprint", fingerprint(F.col("record")))
    found = prepared.withColumns({"layout": layout, "turns": F.transform(turns, lambda t: F.struct(role(t).alias("role"), t["text"].alias("text")))})
    return found.drop("_fingerprint") if record == "record" else found.drop("_fingerprint", "record")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_turns(records: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Add ``segments`` (text, loss) and ``formatted``, all segments in a row.

    Only the texts of ``trained_role`` are under the loss mask.  Without
    turns both are empty; with null turns both are null.
    """
    parts = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return records.withColumn("segments", parts).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(unescape(F.split(t, _MARKS)[1]).alias("role"), unescape(F.split(t, _MARKS)[2]).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def records_of_rows(rows: DataFrame) -> DataFrame:
    """One record for each ``conv_id`` from rows of single turns.

    Turns are ordered by ``turn``; equal ones by role and text.  Rows with a
    null conv_id form one conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    turns = F.transform(F.array_sort(F.collect_list(row)), lambda r: F.struct(r["role"].alias("role"), r["content"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(turns.alias("messages"))).alias("record"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows of turns, and digest what reading them back gives."""
    done = format_turns(canonical_turns(records_of_rows(rows)))
    back, loss = read_turns(F.col("formatted")), trained_text(F.col("segments"))
    told = F.array_join(F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size(back).cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("bigint").alias("formatted_chars"))
