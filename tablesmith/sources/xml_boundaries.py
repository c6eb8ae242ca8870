"""Record boundary detection for XML documents that may contain malformed records.

A fragment spans from one record start tag to the next, so any bytes between two records belong to the first one and are
validated with it by the XML parser. A plain fragment has balanced tags and counts as a record regardless of context, so
parse errors never propagate past it. Other fragments are merged if they parse as a single element, for example when a
record nests or quotes its own tag. Otherwise each is treated as a malformed record.

Records can be commented out. XML forbids ``--`` inside a comment, so a comment spans fragments only if it opens between
two records and the very next ``--`` closes it between two records.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, islice, takewhile, tee
from typing import NamedTuple
from xml.parsers import expat

RECORD = "record"
OPENS_COMMENT = "opens comment"
CLOSES_COMMENT = "closes comment"
BREAKS_COMMENT = "breaks comment"

_WHITESPACE = b" \t\r\n"
# Beyond this depth, unclosed records are treated as siblings rather than nested elements.
_MAX_NESTING_DEPTH = 8
_PROBE = "_probe"


class Content(NamedTuple):
    """A record or a comment marker. The last ``open_comment`` bytes of a record may belong to a comment."""

    kind: str
    text: bytes | None = None
    open_comment: int = 0


class RecordFinder:
    """Finds the elements named ``tag`` under a document's root."""

    def __init__(self, tag: str):
        self._tag = tag
        self._start = re.compile(rb"<%b(?:[ />]|\s+[^\s<])" % re.escape(tag.encode()))

    def fragments(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        """Build fragments from chunks split before each ``<tag``, rejoining where it only prefixed a longer name."""
        buffer = []
        for chunk in chunks:
            if buffer and self._start.match(chunk):
                yield b"".join(buffer)
                buffer = []
            buffer.append(chunk)
        if buffer:
            yield b"".join(buffer)

    def is_plain(self, fragment: bytes) -> bool:
        """Return whether the fragment starts a record, is well-formed, and does not end midway through a text line."""
        is_standalone = self._start.match(fragment) and fragment.rstrip(
            b" \t"
        ).endswith((b">", b"\n", b"\r"))
        return bool(is_standalone) and _is_well_formed(b"<_>%b</_>" % fragment)

    def contents(self, fragments: Iterable[bytes]) -> Iterator[Content]:
        """Yield each record without trailing whitespace, followed by its markers for comments that span fragments."""
        last_marker = None
        for text in self._joined(fragments):
            text, is_record = text.rstrip(_WHITESPACE), bool(self._start.match(text))
            markers, open_comment = _find_comment_markers(text, is_record)
            if is_record:
                yield Content(RECORD, text, open_comment)
            for marker in markers:
                if not marker == last_marker == BREAKS_COMMENT:
                    yield Content(last_marker := marker)

    def without_root_end(self, fragment: bytes, prolog: bytes) -> bytes:
        """Strip the root end tag from a document's last fragment. ``prolog``, the first fragment, opens the root."""
        # A comment that quotes a record truncates the prolog; in that case accept any end tag other than the record's.
        root_names = [
            name.encode() for name in _parse_element_names(prolog)[:1]
        ] or re.findall(rb"</([^\s<>]+)\s*>\s*\Z", fragment)
        if not prolog or root_names in ([], [self._tag.encode()]):
            return fragment
        if end_tags := list(
            re.finditer(rb"</%b\s*>" % re.escape(root_names[0]), fragment)
        ):
            return fragment[: end_tags[-1].start()]
        record, _, suffix = fragment.rpartition(b"<")
        is_truncated = (b"/" + root_names[0]).startswith(
            suffix.rstrip(_WHITESPACE)
        ) and _is_well_formed(record)
        return record if is_truncated else fragment

    def _joined(self, fragments: Iterable[bytes]) -> Iterator[bytes]:
        fragments = iter(fragments)
        while (text := next(fragments, None)) is not None:
            if self._start.match(text) and not self.is_plain(text):
                fragments, lookahead = tee(fragments)
                candidates, candidates_copy = tee(
                    takewhile(lambda fragment: not self.is_plain(fragment), lookahead)
                )
                # A self-closing element followed by unbalanced content is part of a malformed record, not a new one.
                self_closing = takewhile(
                    lambda fragment: fragment.startswith(f"<{self._tag}/".encode()),
                    candidates_copy,
                )
                text += b"".join(
                    islice(
                        fragments,
                        self._continuations(text, candidates)
                        or len(list(self_closing)),
                    )
                )
            yield text

    def _continuations(self, first: bytes, following: Iterable[bytes]) -> int:
        """Return how many following fragments complete the element opened by ``first``, or 0 if they do not."""
        parser = _create_parser()
        open_tags = []
        closed_tags = []

        def handle_start_element(name: str, _attributes: dict) -> None:
            follows_unclosed = len(open_tags) == 1 and parser.CurrentColumnNumber == 0
            if name == self._tag and (
                follows_unclosed or open_tags.count(name) >= _MAX_NESTING_DEPTH
            ):
                raise expat.ExpatError("the next record begins")
            open_tags.append(name)

        parser.StartElementHandler, parser.EndElementHandler = (
            handle_start_element,
            lambda _: closed_tags.append(open_tags.pop()),
        )
        count, is_multiline = 0, False
        try:
            for count, fragment in enumerate(chain([first], following)):
                parser.Parse(fragment)
                if closed_tags and not open_tags:
                    return count
                is_multiline |= fragment.endswith(b"\n")
        except expat.ExpatError:
            # Trailing text invalidates the element. A start tag that begins a line is then more likely a new record.
            return count if closed_tags and not open_tags and not is_multiline else 0
        return 0


def _find_comment_markers(text: bytes, is_record: bool) -> tuple[list[str], int]:
    """Return the comment markers of a record or prolog, and how many bytes to trim if its open comment is closed."""
    if b"--" not in text:
        return [], 0
    prefix, delimiter, comment = text.rpartition(b"<!--")
    body = prefix if delimiter and b"--" not in comment else text
    _, _, after_hyphens = body.partition(b"--")
    if after_hyphens.startswith(b">") and _may_precede_record(after_hyphens[1:]):
        return [CLOSES_COMMENT, *([OPENS_COMMENT] if body != text else [])], 0
    if body != text and (not is_record or _is_well_formed(body)):
        return [OPENS_COMMENT], len(text) - len(body.rstrip(_WHITESPACE))
    return [BREAKS_COMMENT], 0


def _may_precede_record(text: bytes) -> bool:
    """Return whether the text is only comments and whitespace, or the remainder of a prolog."""
    probe = f"<{_PROBE}/>".encode()
    return any(
        _parse_element_names(prefix + text + probe)[-1:] == [_PROBE]
        for prefix in (b"", b"<!DOCTYPE _ [")
    )


def _create_parser() -> "expat.XMLParserType":
    parser = expat.ParserCreate("utf-8")
    parser.SetReparseDeferralEnabled(False)
    return parser


def _is_well_formed(text: bytes) -> bool:
    with suppress(expat.ExpatError):
        return bool(_create_parser().Parse(text, True))
    return False


def _parse_element_names(text: bytes) -> list[str]:
    """Return the names of the elements opened in a document prefix, up to the first parse error."""
    parser, names = _create_parser(), []
    parser.StartElementHandler = lambda name, _: names.append(name)
    with suppress(expat.ExpatError):
        parser.Parse(text)
    return names
