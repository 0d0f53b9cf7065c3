"""Strict JSON parsing.

`from_json` stops at the end of the first value, so it accepts `{"a": 1} Hope this helps`.
To reject trailing content, the text is wrapped in an array that ends with a sentinel. The sentinel
is the second element only if the text is exactly one JSON value, and is random so that input
cannot forge it.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskloom.functions.evaluation import evaluate_once
from deskloom.functions.text import null_to_empty, trim_whitespace

_FENCE = "```"
# Captures the text before the next number outside a string, then that number if it is well-formed.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,}\]])"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def without_fences(reply: Column | str) -> Column:
    """Strip surrounding whitespace and code fences from a model reply. Null becomes empty."""
    # Avoid a regex for the closing fence: it would be tried at every character of every reply.
    without_prefix = F.regexp_replace(
        trim_whitespace(null_to_empty(reply)), rf"\A{_FENCE}(?:json)?", ""
    )
    without_suffix = F.left(without_prefix, F.length(without_prefix) - len(_FENCE))
    return trim_whitespace(
        F.when(without_prefix.endswith(_FENCE), without_suffix).otherwise(
            without_prefix
        )
    )


def parse_reply_object(cleaned: Column, keys: Sequence[str]) -> Column:
    """Apply `parse_json_object` to an unfenced reply, checking braces first as failed parses are slow."""
    return parse_json_object(
        F.when(cleaned.startswith("{") & cleaned.endswith("}"), cleaned), keys
    )


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys into a struct, or return null unless the text is exactly one JSON object.

    Strings are decoded, JSON nulls and missing keys become null, and other values become compact
    JSON text with number literals preserved. For duplicate keys, the last value is used.
    """
    sentinel = _JsonSentinel(keys)

    def extract_if_valid(value: Column, parsed_sentinel: Column) -> Column:
        return F.when(
            parsed_sentinel[sentinel.mark] & value.isNotNull(),
            sentinel.values_of(value),
        )

    return sentinel.read(text, sentinel.object_type, sentinel.seal, extract_if_valid)


def parse_json_object_array(text: Column, keys: Sequence[str]) -> Column:
    """Parse exactly one JSON array containing only objects, following `parse_json_object` rules."""
    sentinel = _JsonSentinel(keys)

    def extract_if_valid(objects: Column, parsed_sentinel: Column) -> Column:
        is_valid = F.get(parsed_sentinel, 0)[sentinel.mark] & F.forall(
            objects, lambda item: item.isNotNull()
        )
        return F.when(is_valid, F.transform(objects, sentinel.values_of))

    return sentinel.read(
        text, f"array<{sentinel.object_type}>", f"[{sentinel.seal}]", extract_if_valid
    )


class _JsonSentinel:
    """Random per-expression marker used to detect trailing content and preserve number literals.

    The parser would round-trip numbers through doubles, so they are encoded as marked strings.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = keys
        self.mark = f"m{uuid4().hex}"
        self.seal = f'{{"{self.mark}":true}}'
        fields = ", ".join(f"`{key}`: string" for key in keys)
        self.object_type = f"struct<{fields}, {self.mark}: boolean>"

    def read(
        self,
        text: Column,
        value_type: str,
        sentinel_json: str,
        extract: Callable[[Column, Column], Column],
    ) -> Column:
        marked = F.regexp_replace(
            text, _NEXT_NUMBER_PATTERN, f'$1"<{self.mark}$2{self.mark}>"'
        )
        wrapped = F.concat(
            F.lit(f'{{"{self.mark}":['), marked, F.lit(f",{sentinel_json}]}}")
        )
        envelope = F.from_json(
            wrapped,
            f"{self.mark} array<{value_type}>, corrupt string",
            _STRICT_JSON_OPTIONS,
        )

        def unwrap(parsed: Column) -> Column:
            items = parsed[self.mark]
            is_valid = F.isnull(parsed["corrupt"]) & (F.size(items) == 2)
            return F.when(is_valid, extract(F.get(items, 0), F.get(items, 1)))

        return evaluate_once(envelope, unwrap)

    def values_of(self, parsed: Column) -> Column:
        def strip_markers(value: Column) -> Column:
            stripped = F.regexp_replace(value, f'"?<{self.mark}|{self.mark}>"?', "")
            return F.when(value.contains(self.mark), stripped).otherwise(value)

        return F.struct(*[strip_markers(parsed[key]).alias(key) for key in self.keys])
