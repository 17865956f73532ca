"""Extract schema-declared fields from JSON of any size or depth.

Recursion is limited to the declared schema. All other values are validated and skipped iteratively
without being materialized, using a stack with one character per open bracket.
"""

import json
import re
import sys
from collections.abc import Iterator, Mapping

from pyspark import cloudpickle

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

JsonSchema = Mapping[str, "str | Shape"]

# Reserved schema field that lists all members of an object, including undeclared ones.
MEMBERS_FIELD = "_members"
MEMBER_SCHEMA = {"key": "string", "json_type": "string"}
# JSON type by a value's first character. Any other character starts a number.
JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# JSON token patterns. TOKEN also consumes leading whitespace.
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
INTEGER = r"-?(?:0|[1-9][0-9]*+)"
NUMBER = rf"{INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
TOKEN = re.compile(rf"[ \t\n\r]*+({STRING}|{NUMBER}|true|false|null|[\[\]{{}}:,]|\Z)")
CLOSING_BRACKETS = {"[": "]", "{": "}"}
NON_VALUE_TOKENS = {"]", "}", ":", ",", ""}

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Scanner:
    """JSON scanner with one lookahead ``token``, which is empty at the end of the input.

    Raises ``ValueError`` on malformed JSON.
    """

    def __init__(self, text: str):
        self.token, self._text, self._end = "", text, 0
        self._take()

    def _take(self, expected: str | None = None) -> str:
        consumed = self.token
        next_match = TOKEN.match(self._text, self._end)
        if (
            next_match is None
            or expected is not None
            and not consumed.startswith(expected)
        ):
            raise ValueError(f"no JSON at character {self._end}")
        self._passed, self.token = self._end, next_match[1]
        self._start, self._end = next_match.span(1)
        return consumed

    def _next_member(self, closing_bracket: str, is_first: bool) -> str | None:
        """Advance to the container's next value and return its raw key (empty for arrays).

        At the end of the container, consume the closing bracket and return None.
        """
        if self.token == closing_bracket:
            self._take()
            return None
        if not is_first:
            self._take(",")
        if closing_bracket == "]":
            return ""
        key, _ = self._take('"'), self._take(":")
        return key

    def _members(self) -> Iterator[str]:
        closing_bracket = CLOSING_BRACKETS[self._take()]
        is_first = True
        while (key := self._next_member(closing_bracket, is_first)) is not None:
            is_first = False
            yield key

    def _skip(self) -> str:
        """Consume one value and return its raw JSON text."""
        start, bracket_stack = self._start, []
        while (token := self._take()) not in NON_VALUE_TOKENS:
            if is_first := token in CLOSING_BRACKETS:
                bracket_stack.append(CLOSING_BRACKETS[token])
            while (
                bracket_stack and self._next_member(bracket_stack[-1], is_first) is None
            ):
                is_first = False
                bracket_stack.pop()
            if not bracket_stack:
                return self._text[start : self._passed]
        raise ValueError(f"no value at character {self._passed}")

    def _field(self, dtype: "str | Shape") -> bytes | list | None:
        if not isinstance(dtype, str) and self.token == "[":
            return [self.fields(dtype) for _ in self._members()]
        raw_json = self._skip()
        if not isinstance(dtype, str) or raw_json == "null":
            return None
        if dtype in INTEGER_TYPES and not re.fullmatch(INTEGER, raw_json):
            return None
        return (json.loads(raw_json) if raw_json[0] == '"' else raw_json).encode(
            errors="replace"
        )

    def fields(self, schema: JsonSchema) -> dict:
        """Consume one value and return its fields that are declared in ``schema``."""
        record, json_types = {}, {}
        if self.token != "{":
            self._skip()
            return record
        for key in map(json.loads, self._members()):
            if MEMBERS_FIELD in schema:
                json_types[key] = JSON_TYPES.get(self.token[:1], "number")
            if key in schema and key != MEMBERS_FIELD:
                record[key] = self._field(schema[key])
            else:
                self._skip()
        if MEMBERS_FIELD in schema:
            record[MEMBERS_FIELD] = [
                {"key": key.encode(errors="replace"), "json_type": json_type}
                for key, json_type in json_types.items()
            ]
        return record


def scan_object(text: str, schema: JsonSchema) -> dict | None:
    """Return the declared fields as UTF-8 bytes, or None unless text is exactly one JSON object."""
    try:
        scanner = _Scanner(text)
        record = scanner.fields(schema) if scanner.token == "{" else None
    except ValueError:
        return None
    return None if scanner.token else record
