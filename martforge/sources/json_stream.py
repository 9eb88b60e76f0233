"""Reading a JSON response record by record, however long it is."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

_SPACE = re.compile(r"[ \t\n\r]*")
# An error this close to the end of what was read may only mean that the rest is to come.
_LONGEST_TOKEN = 16


class _Text:
    """The part of a text that was read but not yet used."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces, self.text, self.at, self.ended = iter(pieces), "", 0, False
        self.decode = json.JSONDecoder().raw_decode

    def more(self) -> None:
        """Read at least as much as is waiting, so that long records are tried few times."""
        kept = self.text[self.at:]
        parts, size = [kept], 0
        while size <= len(kept):
            piece = next(self.pieces, None)
            if piece is None:
                self.ended = True
                break
            parts.append(piece)
            size += len(piece)
        self.text, self.at = "".join(parts), 0

    def peek(self) -> str:
        """The next character that is not white space; empty at the end."""
        while True:
            self.at = _SPACE.match(self.text, self.at).end()
            if self.at < len(self.text) or self.ended:
                return self.text[self.at:self.at + 1]
            self.more()

    def record(self) -> dict:
        if self.peek() != "{":
            raise ValueError("expected a JSON object")
        while True:
            try:
                value, self.at = self.decode(self.text, self.at)
                return value
            except json.JSONDecodeError as error:
                unfinished = (error.msg.startswith("Unterminated string")
                              or error.pos >= len(self.text) - _LONGEST_TOKEN)
                if self.ended or not unfinished:
                    raise
            self.more()


def json_records(pieces: Iterable[str]) -> Iterator[dict]:
    """The objects of a JSON array, or a single object, from consecutive ``pieces`` of text.

    Only the current record and about as much text again are held in memory. Text
    that is malformed, cut off or goes on after the end raises ``ValueError``, after
    the records before that place.
    """
    text = _Text(pieces)
    if text.peek() != "[":
        yield text.record()
    else:
        text.at += 1
        if text.peek() != "]":
            yield text.record()
            while text.peek() == ",":
                text.at += 1
                yield text.record()
        if text.peek() != "]":
            raise ValueError("expected , or ] after a record of a JSON array")
        text.at += 1
    if text.peek():
        raise ValueError("unexpected text after the end of the JSON response")
