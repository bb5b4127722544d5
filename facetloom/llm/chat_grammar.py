"""Chat template grammar, with a renderer and a parser that is its exact inverse.

    chat = { start role "\\n" text end "\\n" }

Roles and texts cannot contain raw control strings, and roles cannot contain raw newlines. A control string is
escaped by inserting the escape character after its first character. A newline is escaped as the escape
character followed by the line feed symbol.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

_LINE_BREAK_SYMBOL = "\N{SYMBOL FOR LINE FEED}"


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn with the start and stop code point offsets of its escaped text in the formatted chat."""

    turn: Turn
    start: int
    stop: int


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the template grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by turn delimiters, additional ``reserved`` control strings and an escape character."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def format(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Render turns, verify that they round-trip, and return the formatted text and parsed turns."""
        formatted = "".join(map(self._round_trip, turns))
        parsed = self.parse(formatted)
        if [parsed_turn.turn for parsed_turn in parsed] != list(turns):
            raise ValueError(
                "This template's markers are ambiguous where two turns meet."
            )
        return formatted, parsed

    def parse(self, formatted: str) -> list[ParsedTurn]:
        """Parse a formatted chat in a single left-to-right pass."""
        parsed, position = [], 0
        control_matches = self._control.finditer(formatted)
        while position < len(formatted):
            opening = next(control_matches, None)
            closing = next(control_matches, None)
            if not opening or opening.start() != position or opening[0] != self.start:
                raise ChatSyntaxError(f"No turn starts at {position}.")
            if (
                not closing
                or closing[0] != self.end
                or not formatted.startswith("\n", closing.end())
            ):
                raise ChatSyntaxError(f"The turn at {position} is not closed.")
            role, line_break, text = formatted[
                opening.end() : closing.start()
            ].partition("\n")
            if not line_break:
                raise ChatSyntaxError(f"The turn at {position} has no role line.")
            turn = Turn(self.unescape(role), self.unescape(text))
            parsed.append(
                ParsedTurn(turn, closing.start() - len(text), closing.start())
            )
            position = closing.end() + 1
        return parsed

    def unescape(self, content: str) -> str:
        return self._escaped.sub(
            lambda match: "\n" if match[1] == _LINE_BREAK_SYMBOL else match[1], content
        )

    def _round_trip(self, turn: Turn) -> str:
        for role, text in zip(
            self._spellings(turn.role, on_one_line=True), self._spellings(turn.text)
        ):
            rendered = f"{self.start}{role}\n{text}{self.end}\n"
            try:
                if [parsed_turn.turn for parsed_turn in self.parse(rendered)] == [turn]:
                    return rendered
            except ChatSyntaxError:
                continue
        raise ValueError(
            "This template's markers cannot be escaped; each needs at least two characters."
        )

    def _spellings(self, content: str, on_one_line: bool = False) -> Iterator[str]:
        """Yield the content unchanged, then with control strings escaped, then with escape characters escaped too."""
        yield content
        for variant in (content, content.replace(self.escape, self.escape * 2)):
            variant = self._control_start.sub(
                lambda match: match[0] + self.escape, variant
            )
            yield (
                variant.replace("\n", self.escape + _LINE_BREAK_SYMBOL)
                if on_one_line
                else variant
            )

    @cached_property
    def _control(self) -> re.Pattern:
        longest_first = sorted(
            {self.start, self.end, *self.reserved}, key=len, reverse=True
        )
        return re.compile("|".join(map(re.escape, longest_first)))

    @cached_property
    def _control_start(self) -> re.Pattern:
        return re.compile(f"(?={self._control.pattern}).", re.DOTALL)

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(f"{re.escape(self.escape)}(.?)", re.DOTALL)
