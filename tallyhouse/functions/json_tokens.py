"""Non-recursive parsing for the rare JSON documents that exceed Spark's nesting or length limits."""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

KEPT_DEPTH = 200
KEPT_CHARACTERS = 10_000
KEPT_DIGITS = 400
"""Size limits used by :func:`replace_oversized_parts`, all well below those of Spark's parser."""

_TOKEN = re.compile(
    r"""[ \t\n\r]*+ ( [\[\]{}:,] | true | false | null
        | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?
        | "(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+" )""",
    re.VERBOSE,
)
_NUMBER = re.compile(r"(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?)0*(\d+))?")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_ESCAPED_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")

_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_VALUE_STARTS = '[{"tfn-0123456789'


class ExtractedPart(NamedTuple):
    """A value extracted from a document: its JSON text and, for strings, its ``decoded`` value."""

    json: str
    decoded: str | None


def tokens(text: str) -> Iterator[str]:
    """Yield JSON tokens, raising ``ValueError`` as soon as the input cannot be a single strict JSON value."""
    bracket_stack = []
    allowed_chars = _VALUE_STARTS
    is_key = False
    position = 0
    while allowed_chars:
        match = _TOKEN.match(text, position)
        if not match or (token := match[1])[0] not in allowed_chars:
            raise ValueError(f"not JSON from character {position} on")
        position = match.end()
        if token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
            is_key = token == "{"
            allowed_chars = ('"' if is_key else _VALUE_STARTS) + bracket_stack[-1]
        elif token in (",", ":"):
            is_key = token == "," and bracket_stack[-1] == "}"
            allowed_chars = '"' if is_key else _VALUE_STARTS
        elif is_key and token != "}":
            allowed_chars = ":"
        else:
            if token in ("]", "}"):
                bracket_stack.pop()
            allowed_chars = "," + bracket_stack[-1] if bracket_stack else ""
            is_key = False
        yield token
    if text[position:].strip(" \t\n\r"):
        raise ValueError(f"text after the value, from character {position} on")


def decoded(token: str) -> str:
    """Decode a JSON string token, replacing unpaired surrogates with U+FFFD."""
    return _LONE_SURROGATE.sub("�", json.loads(token))


def read_value(
    text: str, number: Callable[[str], str] = str
) -> dict | list | str | bool | None:
    """Parse strict JSON into Python values, preserving number literals. Duplicate keys keep their last value."""
    stack, key = [[]], None
    for token in tokens(text):
        if token in ("]", "}"):
            stack.pop()
        elif token not in (",", ":"):
            constants = {"[": [], "{": {}, "true": True, "false": False, "null": None}
            value = (
                decoded(token)
                if token[0] == '"'
                else constants.get(token, number(token))
            )
            if isinstance(stack[-1], list):
                stack[-1].append(value)
            elif key is None:
                key = value
            else:
                stack[-1][key], key = value, None
            if token in _CLOSING_BRACKETS:
                stack.append(value)
    return stack[0][0]


def read_json(
    text: str, number: Callable[[str], str] = str
) -> dict | list | str | bool | None:
    """Parse with the faster ``json.loads``, falling back to :func:`read_value` for deep nesting or escaped surrogates."""
    if not _ESCAPED_SURROGATE.search(text):
        with suppress(RecursionError):
            return json.loads(
                text, parse_int=number, parse_float=number, parse_constant=int
            )
    return read_value(text, number)


def _shorten_number(number: str, label: str) -> str:
    """Shorten a number to one of the same type that rounds to the same double, with ``label`` as its last digits."""
    sign, integer_part, fraction, exponent_sign, exponent = _NUMBER.fullmatch(
        number
    ).groups("")
    if not fraction and not exponent:
        return f"{sign}{integer_part[:KEPT_DIGITS]}{label}"
    digits = (integer_part + fraction).lstrip("0")
    scale = (
        int(f"{exponent_sign}0{exponent[:9]}") + len(digits) - len(fraction)
        if digits
        else -(10**6)
    )
    return f"{sign}0.{digits[:KEPT_DIGITS]:0<{KEPT_DIGITS}}{label}e{scale}"


def replace_oversized_parts(
    text: str, sentinel: str
) -> tuple[str, list[ExtractedPart]]:
    """Replace oversized keys and values with placeholders of the same type; return the JSON and the extracted parts.

    ``sentinel`` must be a digit string that does not occur in ``text``. Raises ``ValueError`` for invalid JSON.
    """
    output_tokens = []
    nested_tokens = []
    depth = 0
    part_indices = {}

    def assign_label(part: str) -> str:
        return f"{sentinel}{part_indices.setdefault(part, len(part_indices))}"

    for token in tokens(text):
        depth += (token in _CLOSING_BRACKETS) - (token in ("]", "}"))
        if depth > KEPT_DEPTH:
            nested_tokens.append(token)
        elif nested_tokens:
            label = assign_label("".join([*nested_tokens, token]))
            output_tokens.append(
                f'["A{label}"]' if token == "]" else f'{{"O{label}":0}}'
            )
            nested_tokens.clear()
        elif token[0] == '"':
            output_tokens.append(
                f'"S{assign_label(token)}"' if len(token) > KEPT_CHARACTERS else token
            )
        else:
            output_tokens.append(
                _shorten_number(token, assign_label(token))
                if len(token) > 2 * KEPT_DIGITS
                else token
            )
    return "".join(output_tokens), [
        ExtractedPart(part, decoded(part) if part[0] == '"' else None)
        for part in part_indices
    ]


def placeholder_pattern(sentinel: str) -> str:
    """Return a regex matching :func:`replace_oversized_parts` placeholders. The part index follows the sentinel."""
    label = rf"{sentinel}\d+"
    return rf'\["A{label}"\]|\{{"O{label}":0\}}|"S{label}"|-?(?<![\d.])[\d.]+?{label}(?:e-?\d+)?'
