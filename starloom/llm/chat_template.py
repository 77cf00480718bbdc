"""A chat template that delimits turns and escapes content to prevent special token injection."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.columns import extract_spans

# The control strings of common chat formats, which a tokenizer may treat as special tokens.
COMMON_SPECIAL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker or ``reserved`` string: ``</s>`` becomes ``<\/s>``. Removing the added
    backslashes restores the original text.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = COMMON_SPECIAL_TOKENS

    def __post_init__(self):
        markers = self._markers
        if any(len(token) < 2 or "\\" in token for token in markers + self.reserved):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        suffixes = {
            marker[start:] for marker in markers for start in range(1, len(marker))
        }
        has_nested = sum(
            inner in outer for inner in markers for outer in markers
        ) > len(markers)
        if has_nested or any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        ):
            raise ValueError("markers must not contain or overlap one another")

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        token_pattern = "|".join(map(_quote_regex, self._markers + self.reserved))
        return F.regexp_replace(text, rf"(?s)(?=\\|{token_pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""

        def parse_turn(raw_turn: Column) -> Column:
            content = F.substr(raw_turn, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.substring_index(content, self.text_start, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, _quote_regex(self.turn_end)), ""),
            parse_turn,
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped texts covered by a loss mask."""
        return F.transform(
            extract_spans(formatted, spans), lambda text: self.unescape(text)
        )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
