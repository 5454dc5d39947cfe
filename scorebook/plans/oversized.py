"""Fallback parser for files that Spark's JSON parser rejects.

Spark also rejects some valid JSON: values over 128 MiB, very deep nesting, and very long keys,
strings and numbers. This module validates such files element by element and returns each document
separately, in a form that Spark accepts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, VariantVal

# Values nested deeper than this are stored as JSON strings.
MAX_NESTING_DEPTH = 400

# A variant cannot store a number with this many digits without losing precision.
LONG_DIGITS = "[0-9]{39}"

# Maximum key length and string length that Spark's parser accepts.
_LONGEST_KEY, _LONGEST_STRING = 50_000, 20_000_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_STRING_OR_KEY_RE = re.compile(f"({_STRING_PATTERN})([ \t\n\r]*:)?")
_BRACKET_RE = re.compile(_STRING_PATTERN + r"|([\[{])|([\]}])")
_NON_BRACKET_RE = re.compile(rf'(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++')
_NUMBER_RE = re.compile(_STRING_PATTERN + r"|(-?[0-9]++)([-+.eE0-9]*+)")
_WHITESPACE_RE = re.compile("[ \t\n\r]*")


def _reject_duplicate_keys(members: list[tuple[str, object]]) -> None:
    if len(dict(members)) < len(members):
        raise ValueError("a key is repeated")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Validates JSON without building its objects or converting its numbers.
_VALIDATING_DECODER = json.JSONDecoder(
    object_pairs_hook=_reject_duplicate_keys,
    parse_int=len,
    parse_float=len,
    parse_constant=_reject_constant,
)


def _limit_nesting_depth(text: str) -> str:
    """Encode values nested beyond ``MAX_NESTING_DEPTH`` as strings, validating them in chunks of bounded depth."""
    if (
        max(
            accumulate(
                1 if bracket in "[{" else -1
                for bracket in _NON_BRACKET_RE.sub("", text)
            ),
            default=0,
        )
        <= MAX_NESTING_DEPTH
    ):
        return text
    stack, depth, offset = [(0, [])], 0, 0
    for token in _BRACKET_RE.finditer(text):
        depth -= bool(token[2])
        if depth > 0 and depth % MAX_NESTING_DEPTH == 0 and token[1]:
            stack[-1][1].append(text[offset : token.start()])
            stack.append((offset := token.start(), []))
        elif depth > 0 and depth % MAX_NESTING_DEPTH == 0 and token[2]:
            start, parts = stack.pop()
            _VALIDATING_DECODER.decode("".join(parts) + text[offset : token.end()])
            offset = token.end()
            stack[-1][1].append(
                json.dumps(text[start:offset]) if depth == MAX_NESTING_DEPTH else "[]"
            )
        depth += bool(token[1])
    if depth:
        raise ValueError("a bracket is left open")
    return "".join(stack[0][1]) + text[offset:]


def _iter_documents(text: str) -> Iterator[str]:
    """Yield the JSON text of each element of a top-level array, or the whole text if it is not an array."""

    def skip_whitespace(position: int) -> int:
        return _WHITESPACE_RE.match(text, position).end()

    position = skip_whitespace(0)
    if not text.startswith("[", position) or text.startswith(
        "]", skip_whitespace(position + 1)
    ):
        if _VALIDATING_DECODER.decode(text) != []:
            yield text
        return
    separator = "["
    while text.startswith(separator, position):
        start = skip_whitespace(position + 1)
        separator = ","
        _, end = _VALIDATING_DECODER.raw_decode(text, start)
        yield text[start:end]
        position = skip_whitespace(end)
    if not text.startswith("]", position) or skip_whitespace(position + 1) < len(text):
        raise ValueError("the outer array does not end with the text")


def _to_storable_document(document: str, keep_digits: bool) -> dict | None:
    """Convert a document to ``text`` that Spark can parse or to a variant ``value``; return None if neither works."""

    def rewrite_long_number(token: re.Match) -> str:
        if not token[1] or not re.search(LONG_DIGITS, token[0]):
            return token[0]
        return (
            f'"{token[0]}"'
            if keep_digits and not token[2]
            else f"{float(token[0]):.17e}".replace("inf", "1e999")
        )

    if re.search(LONG_DIGITS, document):
        document = _NUMBER_RE.sub(rewrite_long_number, document)
    string_tokens = (
        _STRING_OR_KEY_RE.finditer(document) if len(document) > _LONGEST_KEY else ()
    )
    if not any(
        len(token[1]) > (_LONGEST_KEY if token[2] else _LONGEST_STRING)
        for token in string_tokens
    ):
        return {"text": document}
    try:
        variant = VariantVal.parseJson(document)
    except (PySparkException, ValueError):
        return None
    return {"value": {"value": variant.value, "metadata": variant.metadata}}


def parse_by_document(text: Column, keep_digits: bool) -> Column:
    """Parse a file into an array of variants, one per document, or null if the text is null or invalid JSON.

    An element is null if its document is too large to store. Integers too long to store exactly
    become strings if ``keep_digits`` is set, and doubles otherwise.
    """
    return_type = DataType.fromDDL("array<struct<text: string, value: variant>>")
    arrow_type = to_arrow_type(return_type)

    def split_file(file_text: str | None) -> list | None:
        try:
            return (
                None
                if file_text is None
                else [
                    _to_storable_document(doc, keep_digits)
                    for doc in _iter_documents(_limit_nesting_depth(file_text))
                ]
            )
        except ValueError:
            return None

    documents = F.arrow_udf(
        lambda files: pa.array(
            [split_file(file.as_py()) for file in files], arrow_type
        ),
        return_type,
    )(text)
    return F.transform(
        documents, lambda doc: F.coalesce(doc["value"], F.try_parse_json(doc["text"]))
    )
