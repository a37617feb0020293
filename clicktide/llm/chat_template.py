"""Chat template for rendering conversation turns as one string and parsing them back losslessly."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Formats each turn as ``role_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string. This stops a message from ending its turn or injecting another.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    trained_role: str = "assistant"

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the control string {control!r} cannot be escaped reliably"
                )

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.role_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs, returning the formatted text and its half-open loss spans."""
        parts, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = self.role_start + self.escape(role) + self.role_end
            body = self.escape(text)
            if role == self.trained_role:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            parts.append(header + body + self.turn_end)
            offset += len(parts[-1])
        return "".join(parts), loss_spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by ``render`` back into the original (role, text) pairs."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, text = turn.removeprefix(self.role_start).split(self.role_end)
            yield self.unescape(role), self.unescape(text)
