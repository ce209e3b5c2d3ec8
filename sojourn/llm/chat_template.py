"""Serialize chat turns to training text and parse them back, using only built-in Spark functions.

Control strings in a role or text must be escaped, or a tokenizer would treat them as special tokens. Escaping
inserts a backslash after the first character of each control string and after every existing backslash.
Unescaping removes the inserted backslashes to restore the original.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
)

# Spark locates a code point by scanning from the start of the string, so spans are looked up in pages of this size.
_PAGE_SIZE = 512


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    Attributes:
        reserved: additional control strings to escape, such as a tokenizer's special tokens.
        trained_roles: the roles whose texts contribute to the training loss.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>\n"
    reserved: tuple[str, ...] = ("<s>", "</s>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "A control string needs two characters besides white space, and no backslash."
            )
        markers = self._controls[:3]
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "The first character of a marker may not stand later in any marker."
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("No marker may begin with another.")

    def escaped(self, text: Column | str) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        patterns = [
            f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
            for control in self._controls
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescaped(self, text: Column | str) -> Column:
        """Restore the original text. Inverse of ``escaped``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def head(self, role: Column | str) -> Column:
        """Build the turn prefix: ``opening``, the escaped role and ``separator``."""
        return concat(lit(self.opening), self.escaped(role), lit(self.separator))

    def turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.separator, 1), lit(len(self.opening) + 1)
            )
            text = substring_index(turn, self.separator, -1)
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, _quote_regex(self.closing)), ""), parse_turn
        )

    def trained_texts(
        self, formatted: Column | str, loss_spans: Column | str
    ) -> Column:
        """Extract the original text of each of a formatted conversation's ``loss_spans``, in linear time."""

        def extract_span(span: Column, pages: Column) -> Column:
            offset = span["start"] % _PAGE_SIZE
            length = span["length"]
            first_page, num_pages = (
                (size / _PAGE_SIZE).cast("int") + 1
                for size in (span["start"], offset + length)
            )
            return self.unescaped(
                substring(
                    array_join(F.slice(pages, first_page, num_pages), ""),
                    offset + 1,
                    length,
                )
            )

        # Wrap the pages in a single-element array so that the text is split once instead of once per span.
        wrapped_pages = array(
            regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
        )
        return transform(
            wrapped_pages,
            lambda pages: transform(loss_spans, lambda span: extract_span(span, pages)),
        )[0]

    @property
    def _controls(self) -> list[str]:
        return [
            control.strip()
            for control in (self.opening, self.separator, self.closing, *self.reserved)
        ]


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
