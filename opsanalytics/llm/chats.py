"""Formatting chats of different layouts for training.

Chat data comes as prompt and completion, as instruction, input and output, or as a
list of messages under various field names.  Each row's filled nested field paths are
hashed into a fingerprint, and a table of layouts says how to turn rows with that
fingerprint into canonical turns.  Turns are then wrapped in control strings; control
strings inside texts are escaped so that the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Control strings of common templates, without their first character, as a pattern.
# Escaping puts a backslash after the first character: </s> becomes <\/s>.
_TAILS = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])"

TURNS = "array<struct<role:string,text:string>>"


def _one(role: str, path: str) -> tuple:
    return ("turn", role, path)


# Layout: (field paths that a row fills, how its turns are built).
LAYOUTS = {
    "messages": (("messages[].content", "messages[].role"), [("list", "messages", "role", "content")]),
    "conversations": (("conversations[].from", "conversations[].value"), [("list", "conversations", "from", "value")]),
    "prompt_completion": (("completion", "prompt"), [_one("user", "prompt"), _one("assistant", "completion")]),
    "prompt_response": (("prompt", "response"), [_one("user", "prompt"), _one("assistant", "response")]),
    "instruction": (("instruction", "output"), [_one("user", "instruction"), _one("assistant", "output")]),
    "instruction_input": (("input", "instruction", "output"),
                          [("join", "user", "instruction", "input"), _one("assistant", "output")]),
}

# Role names that other layouts use for the canonical ones.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """``(path, top-level column)`` of every leaf, with ``[]`` after arrays."""
    if isinstance(schema, T.StructType):
        return [p for f in schema for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    return [(prefix, prefix.split("[")[0].split(".")[0])]


def _known_paths() -> set[str]:
    return {p for paths, _ in LAYOUTS.values() for p in paths}


def fingerprint(schema: T.StructType) -> Column:
    """Hash of the layout fields that a row fills, in order of their paths; other fields don't count."""
    filled = [F.when(F.col(f"`{top}`").isNotNull(), F.lit(path))
              for path, top in sorted(field_paths(schema)) if path in _known_paths()]
    return F.xxhash64(F.concat_ws(",", *filled)) if filled else F.xxhash64(F.lit(""))


def _message_turns(column: str, role: str, text: str) -> Column:
    return F.transform(column, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


def _build(steps: list[tuple]) -> Column:
    turn = lambda role, text: F.array(F.struct(F.lit(role).alias("role"), text.alias("text")))
    parts = []
    for kind, *args in steps:
        if kind == "list":
            parts.append(_message_turns(*args))
        elif kind == "join":
            parts.append(turn(args[0], F.concat_ws("\n\n", *args[1:])))
        else:
            parts.append(turn(args[0], F.col(args[1])))
    return F.concat(*parts).cast(TURNS)


def canonical_turns(df: DataFrame) -> DataFrame:
    """Add ``layout`` and ``turns`` (role and text; NULL becomes empty).

    Rows whose fingerprint no layout has get a NULL layout and no turns.
    """
    available = {path for path, _ in field_paths(df.schema)}
    layout, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for name, (paths, steps) in LAYOUTS.items():
        if set(paths) <= available:
            fits = F.col("__fingerprint") == F.xxhash64(F.lit(",".join(sorted(paths))))
            layout, turns = F.when(fits, name).otherwise(layout), F.when(fits, _build(steps)).otherwise(turns)
    renamed = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    tidy = F.transform(turns, lambda t: F.struct(
        F.coalesce(F.try_element_at(renamed, F.coalesce(t["role"], F.lit(""))), t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))
    return (df.withColumn("__fingerprint", fingerprint(df.schema))
            .withColumns({"layout": layout, "turns": tidy}).drop("__fingerprint"))


def escape(text: Column) -> Column:
    """Break every control string with a backslash; those broken already get one more."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, "$1$2$3")


def format_chats(df: DataFrame, train_on: str = "assistant") -> DataFrame:
    """Add ``segments`` and ``formatted`` to rows with ``turns``.

    A segment holds ``text`` and ``loss``, whether training learns from it: exactly the
    texts of turns by ``train_on``.  ``formatted`` is the segments' texts in a row.
    """
    wrap = lambda t: F.array(
        F.struct(F.concat(F.lit(START), escape(t["role"]), F.lit(BODY)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == train_on).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return (df.withColumn("segments", F.flatten(F.transform("turns", wrap)))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, with their original texts."""
    pieces = F.array_compact(F.transform(F.split(formatted, r"<\|im_end\|>"), lambda p: F.when(p != "", p)))
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 1 << 30), BODY, 1)).alias("role"),
        unescape(F.substring_index(p, BODY, -1)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that training learns from, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def gather_messages(rows: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Chats stored as one row per turn, as one row each with ``messages`` in order of turn.

    Rows without a turn number come first; equal numbers are ordered by role and text.
    Rows with a NULL key form one chat.  A chat is one output value, so it has to fit in memory.
    """
    message = F.struct(F.col(turn).alias("turn"), F.col("role"), F.col("text").alias("content"))
    return (rows.groupBy(key).agg(F.sort_array(F.collect_list(message)).alias("messages"))
            .withColumn("messages", F.transform("messages", lambda m: F.struct(m["role"], m["content"]))))


def digest_chats(rows: DataFrame) -> DataFrame:
    """Format chats stored by turn and read them back: counts and digests per chat."""
    chats = format_chats(canonical_turns(gather_messages(rows)))
    back = chats.select("conv_id", read_turns(F.col("formatted")).alias("back"),
                        learned_text(F.col("segments")).alias("learned"), F.length("formatted").alias("chars"), "layout")
    lines = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"), "layout")
