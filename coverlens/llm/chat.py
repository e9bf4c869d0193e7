"""Conversations as training texts: marked turns, escaped contents and a loss mask.

A message is ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.  Neighbouring turns of
one role become one message, with ``<|im_sep|>`` between their texts.  Texts can't forge these
marks: a backslash is doubled and ``<|`` is written ``<\\|``, which reading back undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _merged(turns: str) -> Column:
    """Turns in order as messages (role, texts), neighbours of one role joined."""
    message = "struct<role: string, texts: array<string>>"
    return F.expr(f"""
        aggregate({turns},
            named_struct('done', cast(array() as array<{message}>), 'last', cast(null as {message})),
            (a, t) -> if(a.last.role = t.role,
                named_struct('done', a.done, 'last', named_struct('role', t.role, 'texts', array_append(a.last.texts, t.text))),
                named_struct('done', if(a.last is null, a.done, array_append(a.done, a.last)),
                    'last', named_struct('role', t.role, 'texts', array(t.text)))),
            a -> array_append(a.done, a.last))""")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text for each conversation: conv_id, formatted, and loss, the spans to learn from.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number, then role and text, and
    repeated rows count as turns of their own.  Null roles and texts count as empty; a line break in
    a role becomes a space.  Spans are (start, end) in code points, end exclusive, one for each text
    whose role is ``learn``.  An empty table gives an empty result; other columns are ignored.
    """
    role = F.translate(escape(F.coalesce("role", F.lit(""))), "\n", " ")
    ordered = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))))
    spans = F.expr(f"""
        aggregate(messages, named_struct('at', 0, 'found', cast(array() as array<struct<start: int, end: int>>)),
            (a, m) -> aggregate(m.texts,
                named_struct('at', a.at + {len(START) + 1 - len(BETWEEN)} + length(m.role), 'found', a.found),
                (b, t) -> named_struct('at', b.at + {len(BETWEEN)} + length(t), 'found', if(m.role = '{learn}', array_append(b.found,
                    named_struct('start', b.at + {len(BETWEEN)}, 'end', b.at + {len(BETWEEN)} + length(t))), b.found)),
                b -> named_struct('at', b.at + {len(END)}, 'found', b.found)),
            a -> a.found)""")
    whole = F.transform(
        "messages", lambda m: F.concat(F.lit(START), m["role"], F.lit("\n"), F.array_join(m["texts"], BETWEEN), F.lit(END))
    )
    return (
        turns.groupBy("conv_id").agg(ordered.alias("turns"))
        .select("conv_id", _merged("turns").alias("messages"))
        .select("conv_id", F.array_join(whole, "").alias("formatted"), spans.alias("loss"))
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned text taken out of the training texts: adds ``turns`` (role, text) and ``learned``."""
    quoted = START.replace("|", "[|]")

    def turns_of(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substr(message, F.length(role) + 2, F.length(message) - F.length(role) - 1 - len(END))
        return F.transform(
            F.split(body, BETWEEN.replace("|", "[|]")), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text"))
        )

    messages = F.split("formatted", quoted)
    learned = F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["end"] - s["start"])))
    return formatted.withColumn(
        "turns", F.flatten(F.transform(F.slice(messages, 2, F.size(messages)), turns_of))
    ).withColumn("learned", F.array_join(learned, ""))


def digest(read: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what was read back, for comparison with the source turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
