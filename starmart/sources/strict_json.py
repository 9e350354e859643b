"""A strict JSON object parser that keeps numbers as text and has no depth or length limits."""

import json
import re

# Matches JSON tokens. Any other non-whitespace character becomes a single invalid token.
_TOKEN_PATTERN = re.compile(
    r'(?P<string>"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*")'
    r"|(?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
    r"|[^ \t\r\n]"
)
_VALUE_START_TOKENS = {"string", "scalar", "{", "["}


def parse_json_object(text: str) -> dict[str, str | None] | None:
    """Parse ``text`` into a dict, or return None if it is not exactly one valid JSON object.

    Strings are decoded and null becomes None. Other values keep their source text, without the
    whitespace between tokens.
    """
    members: list[list[str]] = [[]]
    bracket_stack: list[str] = []
    expected, is_key = {"{"}, False
    for match in _TOKEN_PATTERN.finditer(text):
        token = match[0]
        token_type = match.lastgroup or match[0]
        if token_type not in expected:
            return None
        if len(bracket_stack) == 1 and token_type in (",", "}"):
            members.append([])
        elif bracket_stack:
            members[-1].append(token)

        if token_type in ("{", "["):
            bracket_stack.append("}" if token_type == "{" else "]")
        elif token_type in ("}", "]"):
            bracket_stack.pop()
        if token_type in ("{", "[", ","):
            is_key = bracket_stack[-1] == "}"
            expected = ({"string"} if is_key else _VALUE_START_TOKENS) | (
                set() if token_type == "," else {bracket_stack[-1]}
            )
        elif token_type == ":":
            expected = _VALUE_START_TOKENS
        elif is_key and token_type == "string":
            expected, is_key = {":"}, False
        else:
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
    if expected:
        return None
    return {
        _decode_value(tokens[0]): _decode_value("".join(tokens[2:]))
        for tokens in members
        if tokens
    }


def _decode_value(text: str) -> str | None:
    if text.startswith('"'):
        # Unpaired surrogates are valid JSON but can't be encoded. Replace with "?", as Spark does.
        return json.loads(text).encode(errors="replace").decode()
    return None if text == "null" else text
