"""The standard library HTML parser with a fast path for the common case of well-formed tags."""

import re
from html import unescape
from html.parser import HTMLParser

# Elements whose content is treated as raw text by at least some versions of the standard parser.
RAW_TEXT_TAGS = (
    "iframe|noembed|noframes|noscript|plaintext|script|style|textarea|title|xmp"
)
_SPACE = r"[ \t\n\r\f]"
_NAME = r"[a-zA-Z][-a-zA-Z0-9_:.]*+"
_VALUE = r""""[^"]*+"|'[^']*+'|[^\s"'=>][^\s>]*+"""
ATTRIBUTE = re.compile(rf"({_NAME})(?:=({_VALUE}))?")
TEXT_AND_TAG = re.compile(
    rf"(?P<text>[^<]*+)<(?:/(?P<end>{_NAME})|(?!(?i:{RAW_TEXT_TAGS}))(?P<start>{_NAME})"
    rf"(?P<attributes>(?:{_SPACE}+{_NAME}(?:=(?:{_VALUE}))?)*){_SPACE}*(?P<empty>/?))>"
)


class PlainTagParser(HTMLParser):
    """Calls the same handlers as ``HTMLParser``, but parses a well-formed tag and its preceding text in one match.

    Comments, raw text and malformed tags fall back to the standard parser. The fast path does not
    update ``getpos`` or ``get_starttag_text``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def parse_starttag(self, start: int) -> int:
        end = self._read_plain_tags(start)
        return end if end > start else super().parse_starttag(start)

    def parse_endtag(self, start: int) -> int:
        end = start if self.cdata_elem else self._read_plain_tags(start)
        return end if end > start else super().parse_endtag(start)

    def _read_plain_tags(self, offset: int) -> int:
        """Parse consecutive well-formed tags and text starting at ``offset``, and return the end offset."""
        while match := TEXT_AND_TAG.match(self.rawdata, offset):
            text, end_tag, start_tag, attributes, is_self_closing = match.groups()
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag.lower())
            else:
                handler = (
                    self.handle_startendtag if is_self_closing else self.handle_starttag
                )
                handler(
                    start_tag.lower(),
                    _parse_attributes(attributes) if attributes else [],
                )
            offset = match.end()
        return offset


def _parse_attributes(attributes: str) -> list[tuple[str, str | None]]:
    return [
        (
            name.lower(),
            unescape(value[1:-1] if value[0] in "\"'" else value) if value else None,
        )
        for name, value in ATTRIBUTE.findall(attributes)
    ]
