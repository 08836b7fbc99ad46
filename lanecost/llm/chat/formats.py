"""Chat formats: templates and the control strings that must be escaped to prevent delimiter injection."""

import re
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple


class ChatFormat(NamedTuple):
    """A chat template, rendered with ``constants`` and ``messages`` whose ``role`` and ``content`` are pre-escaped."""

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, object]


MARKED_TURNS = ChatFormat(
    template=r"""
        {%- for message in messages %}
            {{- turn_start ~ ' ' ~ message.role ~ ':\n' }}
            {%- if message.role == 'assistant' %}
                {%- generation %}{{ message.content }}{% endgeneration %}
            {%- else %}
                {{- message.content }}
            {%- endif %}
            {{- turn_end ~ '\n' }}
        {%- endfor %}
        {%- if add_generation_prompt %}{{ turn_start ~ ' assistant:\n' }}{% endif -%}
    """,
    control_strings=("###", "</turn>"),
    constants={
        "turn_start": "###",
        "turn_end": "</turn>",
        "add_generation_prompt": False,
    },
)
_MARKED_TURN = re.compile(r"### ([^\n]*):\n(.*?)</turn>\n", re.DOTALL)
_ESCAPE = re.compile(r"\\([0-9]+);")
_ESCAPE_CHARACTERS = "\\0123456789;"


def make_escaper(control_strings: Iterable[str]) -> Callable[[str], str]:
    r"""Return a function that escapes backslashes and the first character of each control string as code points.

    For example, ``###`` becomes ``\35;##``. The escaped text contains no control strings.
    """
    control_strings = list(control_strings)
    if any(
        not control or control[0] in _ESCAPE_CHARACTERS or "\\" in control
        for control in control_strings
    ):
        raise ValueError(
            "A control string cannot be empty, hold a backslash, or start with a digit or a semicolon."
        )
    first_char_patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in ["\\", *control_strings]
    )
    pattern = re.compile("|".join(first_char_patterns))
    return lambda text: pattern.sub(lambda match: f"\\{ord(match[0])};", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by any ``make_escaper`` function."""
    return _ESCAPE.sub(lambda match: chr(int(match[1])), text)


def parse_marked_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``MARKED_TURNS`` into unescaped ``(role, content)`` pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _MARKED_TURN.findall(text)
    ]
