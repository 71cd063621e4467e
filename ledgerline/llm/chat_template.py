"""Chat templates that round-trip losslessly for any message content."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats a turn as `opener`, role, `separator`, text, `closer` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each opener and closer: `</turn>` becomes `<\/turn>`. This prevents message content from
    being read as a turn delimiter by a parser, or by a tokenizer that uses them as special tokens.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"

    def __post_init__(self):
        delimiters = self.opener + self.separator + self.closer
        if (
            min(len(self.opener), len(self.closer)) < 2
            or not self.separator
            or "\\" in delimiters
        ):
            raise ValueError("the marks must not be so short, or hold a backslash")
        if any(
            self.closer.endswith(self.closer[:size])
            for size in range(1, len(self.closer))
        ):
            raise ValueError("the closer must not end as it begins")

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        if self.opener in text or self.closer in text:
            return self._control_starts.sub(r"\g<0>\\", text)
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text) if "\\" in text else text

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as (prefix, escaped text, suffix)."""
        role = re.sub(rf"\W|{re.escape(self.separator[0])}", r"\\\g<0>", role)
        return (
            self.opener + role + self.separator,
            self.escape(text),
            self.closer + "\n",
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped (role, text) of each turn."""
        offset = 0
        while offset < len(formatted):
            header = self._head.match(formatted, offset)
            end = formatted.find(self.closer + "\n", header.end()) if header else -1
            if end < 0:
                raise ValueError(f"no whole turn starts at character {offset}")
            yield self.unescape(header[1]), self.unescape(formatted[header.end() : end])
            offset = end + len(self.closer) + 1

    @cached_property
    def _control_starts(self) -> re.Pattern:
        return re.compile(
            f"(?={re.escape(self.opener)}|{re.escape(self.closer)}).", re.DOTALL
        )

    @cached_property
    def _head(self) -> re.Pattern:
        opener = re.escape(self.opener)
        separator = re.escape(self.separator)
        return re.compile(rf"{opener}((?:\\.|[^\\])*?){separator}", re.DOTALL)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")
