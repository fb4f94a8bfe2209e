"""Conversations as training text with a loss mask, and back.

The default format marks turns with control strings. Where a turn's own text holds one of them,
it is escaped, so nobody can end a turn from within, and the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.llm.chat_template import compile_template

CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
    "{% else %}<s>{{ turn.role | escape }}[INST]{{ turn.text | escape }}[/INST]{% endif %}"
    "{% endfor %}"
)
_CONTROL = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<s>(?P<role>.*?)\[INST\](?P<text>.*?)\[/INST\]|(?P<answer>.*?)</s>", re.DOTALL)


def escape(text: str | None) -> str:
    """A backslash goes before every backslash and behind a control string's first character."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], (text or "").replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=8)
def _renderer(template: str):
    return compile_template(template, {"escape": escape})


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a text in the default format."""
    return [("assistant", unescape(m["answer"])) if m["role"] is None else (unescape(m["role"]), unescape(m["text"]))
            for m in _TURN.finditer(formatted)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text, and ``generated``, the spans
    (start, end) in characters that loss is taken on.

    Turns are ordered by turn, then role and text; repeated rows are turns of their own. Null
    roles and texts are empty; rows without a conv_id form one conversation. A conversation is
    one training text and is put together in one task.
    """

    def render(conversations: pa.Array) -> pa.Array:
        out = []
        for conversation in conversations:
            text, spans = _renderer(template)(turns=conversation.as_py())
            out.append({"formatted": text, "generated": [{"start": a, "end": b} for a, b in spans]})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("formatted", pa.string()), ("generated", pa.list_(span))]))

    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    rendered = F.arrow_udf(render, "struct<formatted:string,generated:array<struct<start:bigint,end:bigint>>>")
    return grouped.select("conv_id", rendered(F.col("turns")).alias("_r")).select("conv_id", "_r.*")


def _digests(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, generated in zip(texts.to_pylist(), spans.to_pylist()):
        turns = read_turns(text)
        loss = "".join(unescape(text[s["start"]:s["end"]]) for s in generated)
        out.append({
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            "loss_chars": len(loss),
            "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
        })
    return pa.array(out, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read turns and loss text back from the output, and return
    their numbers and digests."""
    formatted = format_conversations(turns)
    read = F.arrow_udf(_digests, "struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string>")
    return (formatted.select("conv_id", read("formatted", "generated").alias("_d"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "_d.*", "formatted_chars"))
