"""Chat turns with typed content parts, formatted for training and read back.

A turn's parts are visited in order: text is escaped, images, audio and
documents become numbered placeholders whose references and token counts are
recorded beside the text.  Turns are formatted one by one, so a conversation of
any length is never held in one place; its text is its turns' in order.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A content part; fields that a kind has no use for are null.
PART = "struct<kind string, text string, ref string, width int, height int, seconds double, pages int>"
#: Tokens that attachments expand to: per image tile of 28 by 28 pixels, second of audio, and page.
TILE, PER_SECOND, PER_PAGE = 28, 25, 600
LEARNED_ROLE = "assistant"

# Control strings of the template; a text's own get a backslash after their first character.
_CONTROL = r"/?INST|/?s>|IMAGE|AUDIO|DOCUMENT"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({_CONTROL})", r"$1$2$3")


def _role_name(role: Column) -> Column:
    """A role without ``]``, which ends it in the template: backslash becomes ``\\s``, the bracket ``\\e``."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("]"), F.lit("\\e"))


def _role(name: Column) -> Column:
    return F.replace(F.replace(name, F.lit("\\e"), F.lit("]")), F.lit("\\s"), F.lit("\\"))


def _tiles(side: Column) -> Column:
    return F.greatest(F.ceil(F.coalesce(side, F.lit(TILE)) / TILE), F.lit(1))


#: How many tokens each kind of attachment expands to.
ATTACHMENTS: dict[str, Callable[[Column], Column]] = {
    "image": lambda p: _tiles(p["width"]) * _tiles(p["height"]),
    "audio": lambda p: F.ceil(F.coalesce(p["seconds"], F.lit(0.0)) * PER_SECOND),
    "document": lambda p: F.coalesce(p["pages"], F.lit(1)).cast("long") * PER_PAGE,
}


def text_part(text: Column) -> Column:
    """The parts of a turn that is only text."""
    given = {"kind": F.lit("text"), "text": text}
    fields = [x.split() for x in PART[len("struct<") : -1].split(", ")]
    return F.array(F.struct(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields]))


def format_turns(turns: DataFrame, role: str = "role", parts: str = "parts") -> DataFrame:
    """Adds ``formatted``, ``loss_start``, ``loss_end``, ``attachments`` and ``attachment_tokens`` to every turn.

    ``[INST role] text [/INST]`` is a turn to read, ``<s>text</s>`` one of the
    assistant to learn; the loss covers characters ``loss_start`` up to
    ``loss_end`` of ``formatted``, none in other turns.  The n-th attachment of a
    turn stands in it as ``[IMAGE n]``, ``[AUDIO n]`` or ``[DOCUMENT n]``.  Null
    role, parts or text count as empty, parts of another kind as text.
    """
    given = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    attached = lambda p: F.coalesce(p["kind"].isin(*ATTACHMENTS), F.lit(False))

    def visit(p: Column, i: Column) -> Column:
        number = F.size(F.filter(F.slice(given, F.lit(1), i + 1), attached))
        return F.when(attached(p), F.concat(F.lit("["), F.upper(p["kind"]), F.lit(" "), number.cast("string"), F.lit("]"))).otherwise(escape(F.coalesce(p["text"], F.lit(""))))

    def tokens(p: Column) -> Column:
        out = F.lit(0).cast("long")
        for kind, count in ATTACHMENTS.items():
            out = F.when(p["kind"] == kind, count(p)).otherwise(out)
        return out.cast("long")

    body = F.array_join(F.transform(given, visit), "")
    name = _role_name(F.coalesce(F.col(role), F.lit("")))
    learned = F.coalesce(F.col(role) == LEARNED_ROLE, F.lit(False))
    references = F.transform(F.filter(given, attached), lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), tokens(p).alias("tokens")))
    own = [c for c in turns.columns if c not in ("formatted", "loss_start", "loss_end", "attachments", "attachment_tokens")]
    shown = turns.select(*own, body.alias("_body"), references.alias("attachments"))
    return shown.select(
        *own,
        F.when(learned, F.concat(F.lit("<s>"), "_body", F.lit("</s>"))).otherwise(F.concat(F.lit("[INST "), name, F.lit("] "), "_body", F.lit(" [/INST]"))).alias("formatted"),
        F.when(learned, 3).otherwise(0).alias("loss_start"),
        F.when(learned, F.length("_body") + 3).otherwise(0).alias("loss_end"),
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_turn(formatted: Column) -> Column:
    """``role`` and ``text`` of a formatted turn, with placeholders for attachments."""
    learned = formatted.startswith("<s>")
    turn = r"(?s)^\[INST ([^\]]*)\] (.*) \[/INST\]$"
    role = F.when(learned, F.lit(LEARNED_ROLE)).otherwise(_role(F.regexp_extract(formatted, turn, 1)))
    text = F.when(learned, F.substr(formatted, F.lit(4), F.length(formatted) - 7)).otherwise(F.regexp_extract(formatted, turn, 2))
    return F.struct(role.alias("role"), unescape(text).alias("text"))


class ConversationReader:
    """Reads a conversation's turns from its formatted text alone, which may come in pieces cut anywhere."""

    _TURN = re.compile(r"<s>(.*?)</s>|\[INST ([^\]]*)\] (.*?) \[/INST\]", re.DOTALL)
    _ESCAPED = re.compile(rf"([\[<])\\(\\*)({_CONTROL})")

    def __init__(self) -> None:
        self.rest = ""

    def feed(self, piece: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn that is complete with ``piece``; the beginning of another waits in ``rest``."""
        self.rest += piece
        at = 0
        while found := self._TURN.match(self.rest, at):
            at = found.end()
            learned, role, text = found.groups()
            name = LEARNED_ROLE if role is None else role.replace("\\e", "]").replace("\\s", "\\")
            yield name, self._ESCAPED.sub(r"\1\2\3", text if learned is None else learned)
        self.rest = self.rest[at:]
