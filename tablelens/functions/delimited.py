"""Regex-based parsing of delimited text into records and fields.

Spark's CSV reader supports one dialect per scan, has no strict-quotes mode and silently repairs bad
quoting. This parser supports per-row dialects and detects malformed input.

Inside quotes, separators and line breaks are literal, and the escape character escapes a following
quote or escape character. Outside quotes the escape character is literal.
"""

import codecs
from dataclasses import dataclass

from tablelens.functions.sql import literal
from tablelens.functions.text import matches

# Regex templates for ``format_string``, which substitutes the separator, quote and escape code points.
# All quantifiers are possessive, so matching takes linear time and constant stack space at any field length.
_S, _Q, _E = r"\x{%1$x}", r"\x{%2$x}", r"\x{%3$x}"
_INSIDE_QUOTES = rf"(?:[^{_Q}{_E}]++|{_E}[{_Q}{_E}]|[^{_Q}])*+"
_QUOTED = rf"{_Q}{_INSIDE_QUOTES}{_Q}"
_CLOSED_QUOTES = rf"\A(?:[^{_Q}]++|{_QUOTED})*+\z"
_RECORD = rf"(?:[^{_Q}\r\n]++|{_QUOTED}|\r(?!\n))++"
_FIELD = rf"( *+{_QUOTED}|[^{_S}]*+){_S}"
_STRICT_FIELD = rf"((?:[^{_Q}{_S}]++|{_QUOTED})*+){_S}"
_CLEAN_FIELDS = rf"\A(?:(?:{_QUOTED}|[^{_Q}{_S}]*+){_S})*+\z"
_CLEAN_INDENTED_FIELDS = rf"\A(?: *+(?:{_QUOTED}|[^{_Q}{_S}]*+){_S})*+\z"
_FIELD_SEGMENT = rf"{_Q}({_INSIDE_QUOTES}){_Q}|[^{_Q}]++"
_ESCAPED = rf"{_E}([{_Q}{_E}])"
_PATTERN_TEMPLATES = (
    _CLOSED_QUOTES,
    _RECORD,
    _FIELD,
    _STRICT_FIELD,
    _CLEAN_FIELDS,
    _CLEAN_INDENTED_FIELDS,
    _FIELD_SEGMENT,
    _ESCAPED,
)
_REGEX_SPECIALS = r"\.$|()[{^?*+"

# Patterns matching the valid byte sequences of each non-UTF-8 charset. Each character represents one byte.
_VALID_BYTES = {
    "ISO-8859-1": r"(?s).*+",
    "US-ASCII": r"[\x00-\x7f]*+",
    "UTF-16LE": r"(?s)(?:.[^\xd8-\xdf]|.[\xd8-\xdb].[\xdc-\xdf])*+",
    "UTF-16BE": r"(?s)(?:[^\xd8-\xdf].|[\xd8-\xdb].[\xdc-\xdf].)*+",
}
CHARSETS = ("UTF-8", *_VALID_BYTES)


def try_decode(data: str, charset: str) -> str:
    """Decode bytes using one of ``CHARSETS``, returning null for invalid bytes or an unsupported charset."""
    latin1_text = f"decode({data}, 'ISO-8859-1')"
    branches = " ".join(
        f"WHEN '{name}' THEN IF({matches(latin1_text, pattern)}, decode({data}, '{name}'), NULL)"
        for name, pattern in _VALID_BYTES.items()
    )
    return f"CASE upper({charset}) WHEN 'UTF-8' THEN try_validate_utf8(string({data})) {branches} END"


@dataclass(frozen=True)
class Syntax:
    """Dialect settings as SQL expressions: either literals or columns of a descriptor table.

    When using columns, set ``patterns`` to a column containing ``all_patterns()``. Otherwise the patterns
    are rebuilt for every field.
    """

    separator: str
    quote: str
    escape: str
    strict_quotes: str
    skip_leading_space: str
    patterns: str | None = None

    def all_patterns(self) -> str:
        """Build an array of the dialect's regex patterns."""
        return f"array({', '.join(map(self._filled_in, _PATTERN_TEMPLATES))})"

    def closes_quotes(self, text: str) -> str:
        """Check that the text has no unterminated quotes."""
        return f"({text} RLIKE {self._pattern(_CLOSED_QUOTES)})"

    def records(self, text: str) -> str:
        """Split text with balanced quotes into non-empty records on LF or CRLF."""
        return f"regexp_extract_all({text}, {self._pattern(_RECORD)}, 0)"

    def is_well_formed(self, record: str) -> str:
        """Check that each field is unquoted or fully quoted. Strict-quotes mode only requires balanced quotes."""
        indented = self._pattern(_CLEAN_INDENTED_FIELDS)
        plain = self._pattern(_CLEAN_FIELDS)
        return f"""CASE
            WHEN NOT contains({record}, {self.quote}) THEN true
            WHEN {self.strict_quotes} THEN {self.closes_quotes(record)}
            ELSE concat({record}, {self.separator}) RLIKE IF({self.skip_leading_space}, {indented}, {plain})
        END"""

    def raw_fields(self, record: str) -> str:
        """Split a record into raw fields, preserving quotes."""
        pattern = f"IF({self.strict_quotes}, {self._pattern(_STRICT_FIELD)}, {self._pattern(_FIELD)})"
        extracted_fields = (
            f"regexp_extract_all(concat({record}, {self.separator}), {pattern}, 1)"
        )
        return f"IF(contains({record}, {self.quote}), {extracted_fields}, split({record}, {self._separator_pattern()}))"

    def value(self, raw_field: str) -> str:
        """Parse a raw field. An unquoted field is null if it is empty or strict-quotes mode is enabled."""
        quoted_content = (
            f"regexp_replace({raw_field}, {self._pattern(_FIELD_SEGMENT)}, '$1')"
        )
        field = f"IF({self.skip_leading_space}, ltrim({raw_field}), {raw_field})"
        return f"""CASE
            WHEN {self.strict_quotes}
                THEN IF(contains({raw_field}, {self.quote}), {self._unescape(quoted_content, raw_field)}, NULL)
            WHEN startswith({field}, {self.quote}) AND endswith({field}, {self.quote})
                THEN {self._unescape(f"substring({field}, 2, length({field}) - 2)", raw_field)}
            WHEN {field} != '' THEN {field}
        END"""

    def values(self, record: str) -> str:
        """Parse a well-formed record into an array of field values."""
        return f"transform({self.raw_fields(record)}, raw_field -> {self.value('raw_field')})"

    def _unescape(self, content: str, raw_field: str) -> str:
        unescaped = f"regexp_replace({content}, {self._pattern(_ESCAPED)}, '$1')"
        return f"IF(contains({raw_field}, {self.escape}), {unescaped}, {content})"

    def _separator_pattern(self) -> str:
        """Escape the separator if needed, in a form that uses the non-regex fast path of Java's ``split``."""
        is_special = f"contains({literal(_REGEX_SPECIALS)}, {self.separator})"
        return f"IF({is_special}, concat({literal('\\')}, {self.separator}), {self.separator})"

    def _pattern(self, template: str) -> str:
        return (
            f"{self.patterns}[{_PATTERN_TEMPLATES.index(template)}]"
            if self.patterns
            else self._filled_in(template)
        )

    def _filled_in(self, template: str) -> str:
        code_points = (
            f"ascii({self.separator}), ascii({self.quote}), ascii({self.escape})"
        )
        return f"format_string({literal(template)}, {code_points})"


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file."""

    separator: str = ";"
    quote: str = '"'
    escape: str = "\\"
    charset: str = "UTF-8"
    has_header: bool = True
    strict_quotes: bool = False
    skip_leading_space: bool = True
    skip_ragged: bool = False

    def __post_init__(self) -> None:
        for character in (self.separator, self.quote, self.escape):
            if len(character) != 1 or character in " \r\n":
                raise ValueError(
                    f"{character!r} is not one character other than a space or line break"
                )
        if self.separator in (self.quote, self.escape):
            raise ValueError("the separator must differ from the quote and the escape")
        try:
            codecs.lookup(self.charset)
        except LookupError as exc:
            raise ValueError(f"there is no charset {self.charset!r}") from exc

    def decoded(self, data: str) -> str:
        """Build SQL that decodes bytes to text. For charsets in ``CHARSETS``, invalid bytes yield null.

        Other charsets require ``spark.sql.legacy.javaCharsets`` and fail the job on invalid bytes.
        """
        if self.charset.upper() in CHARSETS:
            return try_decode(data, literal(self.charset))
        return f"decode({data}, {literal(self.charset)})"

    @property
    def syntax(self) -> Syntax:
        """The dialect as SQL literals, so that each pattern is compiled only once."""
        char_literals = map(literal, (self.separator, self.quote, self.escape))
        return Syntax(
            *char_literals, str(self.strict_quotes), str(self.skip_leading_space)
        )
