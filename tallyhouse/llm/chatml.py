"""A ChatML template that delimits turns with special tokens and round-trips losslessly."""

import re
from collections.abc import Sequence

Turn = tuple[str, str]

START, END = "<|im_start|>", "<|im_end|>"
TURN_PATTERN = re.compile(
    rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\([\\|n])")


def render(turns: Sequence[Turn]) -> str:
    """Render (role, text) pairs as ChatML."""
    return "".join(
        f"{START}{_escape_role(role)}\n{escape(text)}{END}\n" for role, text in turns
    )


def parse(formatted: str) -> list[Turn]:
    """Parse the output of ``render`` back into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in TURN_PATTERN.findall(formatted)
    ]


def escape(text: str) -> str:
    """Escape backslashes and any sequence that could be mistaken for a special token."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Restore the original value of an escaped text or role."""
    return ESCAPE_SEQUENCE_PATTERN.sub(lambda match: match[1].replace("n", "\n"), text)


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")
