"""Chat template for formatting and parsing conversation turns."""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format: `turn_start`, role, `body_start`, content parts, `turn_end`.

    Roles and text are escaped by doubling backslashes and inserting one after the first character
    of every delimiter and `reserved` string. Escaped text therefore contains no control strings,
    and unescaping restores the original.

    An image expands to `tile_tokens` for its thumbnail and for each tile, audio to `second_tokens`
    per second, and a document to `page_tokens` per page. If the size is unknown, they count as the
    thumbnail only, one second and one page, respectively.
    """

    turn_start: str = "<s>"
    body_start: str = "<|body|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<|", "[INST]", "[/INST]")
    trained_role: str = "assistant"
    tile_pixels: int = 448
    tile_tokens: int = 256
    second_tokens: int = 25
    page_tokens: int = 768

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in the text."""
        text = text.replace(ESCAPE, 2 * ESCAPE)
        for control in (
            self.turn_start,
            self.body_start,
            self.turn_end,
            *self.reserved,
        ):
            while control in text:
                text = text.replace(control, control[0] + ESCAPE + control[1:])
        return text

    def unescape(self, text: str) -> str:
        """Reverse `escape`, leaving placeholders unchanged."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def turns_of(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation and yield (role, text) for each turn."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, body = turn.removeprefix(self.turn_start).partition(
                self.body_start
            )
            yield self.unescape(role), self.unescape(body)

    def __post_init__(self):
        controls = (self.turn_start, self.body_start, self.turn_end, *self.reserved)
        if any(len(control) < 2 or ESCAPE in control for control in controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )


class TurnFormatter:
    """Visitor over typed content parts that builds the formatted text of consecutive turns."""

    def __init__(self, template: ChatTemplate, count_tokens):
        self._template = template
        self._count_tokens = count_tokens
        self._pieces: list[str] = []
        self._loss_spans: list[tuple[int, int]] = []
        self._attachments: list[dict] = []
        self._n_turns = self._n_tokens = 0
        self.n_chars = 0

    def visit_turn(self, role: str, parts: Iterable[dict]) -> None:
        """Append a turn. A part of unknown kind becomes a one-token `file` placeholder."""
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._write(self._template.turn_start, 1)
        self.visit_text(role, trained=False)
        self._write(self._template.body_start, 1)
        for kind, group in groupby(filter(None, parts), lambda part: part["kind"]):
            if kind == "text":
                # Escape adjacent text parts together, since a control string could span them.
                text = "".join(part["text"] or "" for part in group)
                self.visit_text(text, trained=role == self._template.trained_role)
            else:
                for part in group:
                    visitors.get(kind, self.visit_other)(part)
        self._write(self._template.turn_end, 1)
        self._n_turns += 1

    def visit_text(self, text: str, trained: bool) -> None:
        """Escape and append text, recording a loss span if `trained` is true."""
        escaped = self._template.escape(text)
        if trained and escaped:
            self._loss_spans.append((self.n_chars, self.n_chars + len(escaped)))
        self._write(escaped, self._count_tokens(escaped))

    def visit_image(self, part: dict) -> None:
        """Append an image placeholder, with a token count based on `width` and `height`."""
        sides = (max(part[side] or 0, 0) for side in ("width", "height"))
        n_tiles = math.prod(
            math.ceil(side / self._template.tile_pixels) for side in sides
        )
        self._attach("image", part, self._template.tile_tokens * (1 + n_tiles))

    def visit_audio(self, part: dict) -> None:
        """Append an audio placeholder, with a token count based on `seconds`."""
        seconds = part["seconds"] if 0 < (part["seconds"] or 0) < math.inf else 1
        self._attach("audio", part, math.ceil(self._template.second_tokens * seconds))

    def visit_document(self, part: dict) -> None:
        """Append a document placeholder, with a token count based on `pages`."""
        self._attach(
            "document", part, self._template.page_tokens * max(part["pages"] or 1, 1)
        )

    def visit_other(self, part: dict) -> None:
        """Append a generic `file` placeholder for an unsupported part kind."""
        self._attach("file", part, 1)

    def result(self) -> dict:
        """Return the accumulated text, loss spans, attachments and counts."""
        return {
            "text": "".join(self._pieces),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "n_turns": self._n_turns,
            "n_tokens": self._n_tokens,
        }

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        start = self.n_chars
        self._write(f"<|{kind}_{len(self._attachments)}|>", n_tokens)
        self._attachments.append(
            {
                "kind": kind,
                "reference": part["reference"],
                "start": start,
                "end": self.n_chars,
                "n_tokens": n_tokens,
            }
        )

    def _write(self, text: str, n_tokens: int) -> None:
        self._pieces.append(text)
        self.n_chars += len(text)
        self._n_tokens += n_tokens
