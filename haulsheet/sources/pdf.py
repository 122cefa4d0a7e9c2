"""Text extraction from PDF bytes, the only conversion step that Spark cannot express.

This is a minimal parser for text-based PDFs. It traverses the page tree, decompresses content
streams and returns each text span with its position and font. Assembly, layout and all later steps
run in Spark. Scans, form fields and unusual encodings require a library from ``decoders``.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count
from typing import NamedTuple

_STRING_PATTERN = rb"\((?:[^()\\]++|\\.|\((?:[^()\\]|\\.)*+\))*+\)|<[0-9A-Fa-f\s]*+>"
_OBJECT_PATTERN = re.compile(
    rb"(?:(?<!\d)(\d+)\s+\d+\s+obj|trailer)((?:[^(es]++|%s|.)*?)(stream\r?\n|endobj|startxref|\Z)"
    % _STRING_PATTERN,
    re.S,
)
_OPERANDS_PATTERN = (
    rb"(?:[-+.\d\s\[\]]++|%s|/[^\s/()<>\[\]]*+|%%[^\n]*+)*+" % _STRING_PATTERN
)
# The first branch matches by far the most common instruction: showing a string with no escapes.
_INSTRUCTION_PATTERN = re.compile(
    rb"\s*+\(([^()\\]++)\)\s*Tj(?:\s+ET)?|(%s)([A-Za-z*]+|.|\Z)" % _OPERANDS_PATTERN,
    re.S,
)
_TEXT_OPERAND_PATTERN = re.compile(rb"(%s)|(-[\d.]+)" % _STRING_PATTERN, re.S)
_ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", re.S)
_CONTROL_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    None: b"",
}
_REFERENCE_PATTERN = rb"(\d+)\s+\d+\s+R"

# A TJ adjustment at or below this value, in thousandths of the font size, is treated as a space.
_WORD_GAP = -200

# Maps coordinates to page space: (scale_x, scale_y, translate_x, translate_y).
Transform = tuple[float, float, float, float]
_IDENTITY_TRANSFORM = (1.0, 1.0, 0.0, 0.0)


class UnreadablePdf(ValueError):
    """Raised when the input is not a PDF with extractable text."""


class Span(NamedTuple):
    """A text span with its text object ID and the page coordinates of the start of its line."""

    text_object: int
    x: float
    y: float
    size: float
    bold: bool
    text: str


class _PdfObjects:
    """The dictionaries and streams of a PDF's indirect objects, indexed by object number."""

    def __init__(self, content: bytes):
        self.bodies = {}
        self.streams = {}
        self.trailer = b""
        position = 0
        while match := _OBJECT_PATTERN.search(content, position):
            (object_id, body, terminator), position = match.groups(), match.end()
            self.bodies[object_id] = body
            if object_id is None or b"/XRef" in body:
                self.trailer = body + self.trailer
            if terminator.startswith(b"stream"):
                length = re.search(rb"/Length\s+(\d++)(?!\s+\d+\s+R)", body)
                end = position + (int(length[1]) if length else 0)
                if not content[end : end + 12].lstrip().startswith(b"endstream"):
                    end = content.index(b"endstream", position)
                self.streams[object_id], position = content[position:end], end
        if b"/Encrypt" in self.trailer:
            raise UnreadablePdf("the file is encrypted")
        for object_id in [
            object_id
            for object_id in self.streams
            if b"/ObjStm" in self.bodies[object_id]
        ]:
            first_offset = int(re.search(rb"/First\s+(\d+)", self.bodies[object_id])[1])
            object_stream = self.stream(object_id)
            index = object_stream[:first_offset].split()
            starts = [first_offset + int(offset) for offset in index[1::2]]
            for embedded_id, start, end in zip(index[::2], starts, [*starts[1:], None]):
                self.bodies.setdefault(embedded_id, object_stream[start:end])

    def stream(self, object_id: bytes) -> bytes:
        filters = re.findall(rb"/(\w+Decode)\b", self.bodies[object_id])
        if filters not in ([], [b"FlateDecode"]):
            raise UnreadablePdf(
                f"a stream needs the filters {b' '.join(filters).decode()}"
            )
        return (
            zlib.decompress(self.streams[object_id])
            if filters
            else self.streams[object_id]
        )

    def pages(
        self, object_id: bytes, parent_resources: bytes = b""
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield the dictionary and resources of each page under a node, in page order."""
        node = self.bodies[object_id]
        resources = (
            self.follow(node, b"Resources")
            if b"/Resources" in node
            else parent_resources
        )
        if b"/Kids" not in node:
            yield node, resources
        for child_id in _find_references(node, b"Kids"):
            yield from self.pages(child_id, resources)

    def follow(self, body: bytes, key: bytes) -> bytes:
        """Resolve a key's indirect reference, or return ``body`` if the value is inline."""
        return next(
            (self.bodies[object_id] for object_id in _find_references(body, key)), body
        )

    def resource(
        self, resources: bytes, category: bytes, name: bytes
    ) -> tuple[bytes | None, bytes]:
        """Return the object number and dictionary of a named font or XObject, if it exists."""
        entry = re.search(
            re.escape(name) + rb"\s+" + _REFERENCE_PATTERN,
            self.follow(resources, category),
        )
        return (entry[1], self.bodies[entry[1]]) if entry else (None, b"")

    def font(
        self, resources: bytes, name: bytes
    ) -> tuple[bool, Callable[[bytes], str]]:
        """Return whether a font is bold and a decoder for its character codes."""
        _, font = self.resource(resources, b"Font", name)
        cmap_ids = _find_references(font, b"ToUnicode")
        return b"Bold" in font, (
            _build_cmap_decoder(self.stream(cmap_ids[0]))
            if cmap_ids
            else _decode_windows_1252
        )


def _find_references(body: bytes, key: bytes) -> list[bytes]:
    match = re.search(rb"/%s\s*(\[[^\]]*\]|%s)" % (key, _REFERENCE_PATTERN), body)
    return re.findall(_REFERENCE_PATTERN, match[1]) if match else []


def _decode_windows_1252(codes: bytes) -> str:
    return codes.decode() if codes.isascii() else codes.decode("cp1252", "replace")


def _build_cmap_decoder(cmap: bytes) -> Callable[[bytes], str]:
    """Build a decoder from an embedded font's ``ToUnicode`` CMap."""
    char_map, code_width = {}, 1
    for kind, entries in re.findall(
        r"beginbf(char|range)(.*?)endbf", cmap.decode("latin-1"), re.S
    ):
        high_pattern = r"<(\w+)>\s*" if kind == "range" else "()"
        for low, high, target in re.findall(
            rf"<(\w+)>\s*{high_pattern}(<\w+>|\[[^\]]*\])", entries
        ):
            code_width, hex_values = len(low) // 2, re.findall(r"\w+", target)
            for offset, code in enumerate(
                range(int(low, 16), int(high or low, 16) + 1)
            ):
                base, offset = (
                    (hex_values[offset], 0)
                    if target[0] == "["
                    else (hex_values[0], offset)
                )
                utf16_bytes = (int(base, 16) + offset).to_bytes(len(base) // 2)
                char_map[code.to_bytes(code_width)] = utf16_bytes.decode(
                    "utf-16-be", "replace"
                )
    return lambda codes: "".join(
        char_map.get(codes[i : i + code_width], "\N{REPLACEMENT CHARACTER}")
        for i in range(0, len(codes), code_width)
    )


def _unescape(escape: re.Match) -> bytes:
    return (
        bytes([int(escape[1], 8) & 0xFF])
        if escape[1]
        else _CONTROL_ESCAPES.get(escape[2], escape[2])
    )


def _parse_string(token: bytes) -> bytes:
    if token.startswith(b"("):
        return _ESCAPE_PATTERN.sub(_unescape, token[1:-1])
    hex_digits = "".join(token[1:-1].decode().split())
    return bytes.fromhex(hex_digits + "0" * (len(hex_digits) % 2))


def _decode_text_operands(operands: bytes, decode: Callable[[bytes], str]) -> str:
    return "".join(
        (
            decode(_parse_string(token))
            if token
            else " " * (float(adjustment) <= _WORD_GAP)
        )
        for token, adjustment in _TEXT_OPERAND_PATTERN.findall(operands)
    )


def _compose_transform(transform: Transform, matrix: bytes) -> Transform:
    (a, d, e, f), (scale_x, _, _, scale_y, tx, ty) = transform, map(
        float, matrix.split()[-6:]
    )
    return a * scale_x, d * scale_y, a * tx + e, d * ty + f


def _extract_spans(
    objects: _PdfObjects,
    stream_ids: list[bytes],
    resources: bytes,
    transform: Transform,
    text_ids: Iterator[int],
) -> Iterator[Span]:
    """Yield the text spans of a page or form. Applies scaling and translation, but not rotation."""
    get_font = cache(lambda name: objects.font(resources, name))
    bold = False
    decode = _decode_windows_1252
    text_object = 0
    x = y = font_size = leading = 0.0
    scale_x = scale_y = 1.0
    transform_stack = [transform]
    content = b"\n".join(map(objects.stream, stream_ids))
    for plain_string, operands, operator in _INSTRUCTION_PATTERN.findall(content):
        if operator in {b"T*", b"'", b'"'}:
            y -= leading * scale_y
        if plain_string or operator in {b"Tj", b"TJ", b"'", b'"'}:
            text = (
                decode(plain_string)
                if plain_string
                else _decode_text_operands(operands, decode)
            )
            a, d, e, f = transform_stack[-1]
            yield Span(
                text_object,
                a * x + e,
                d * y + f,
                abs(font_size * scale_y * d),
                bold,
                text,
            )
        elif operator == b"Tf":
            name, points = operands.split()[-2:]
            (bold, decode), font_size = get_font(name), float(points)
        elif operator == b"BT":
            text_object = next(text_ids)
            x = 0.0
            y = 0.0
            scale_x = 1.0
            scale_y = 1.0
        elif operator in (b"Td", b"TD"):
            tx, ty = map(float, operands.split()[-2:])
            x = x + tx * scale_x
            y = y + ty * scale_y
            leading = -ty if operator == b"TD" else leading
        elif operator == b"Tm":
            scale_x, _, _, scale_y, x, y = map(float, operands.split()[-6:])
        elif operator == b"TL":
            leading = float(operands.split()[-1])
        elif operator == b"cm":
            transform_stack.append(_compose_transform(transform_stack.pop(), operands))
        elif operator == b"Do":
            form_id, form = objects.resource(
                resources, b"XObject", operands.split()[-1]
            )
            if re.search(rb"/Subtype\s*/Form", form):
                matrix = re.search(rb"/Matrix\s*\[([^\]]*)", form)
                form_transform = (
                    _compose_transform(transform_stack[-1], matrix[1])
                    if matrix
                    else transform_stack[-1]
                )
                form_resources = (
                    objects.follow(form, b"Resources")
                    if b"/Resources" in form
                    else resources
                )
                yield from _extract_spans(
                    objects, [form_id], form_resources, form_transform, text_ids
                )
        elif operator == b"q":
            transform_stack.append(transform_stack[-1])
        elif operator == b"Q" and len(transform_stack) > 1:
            transform_stack.pop()
        elif operator == b"(":
            raise UnreadablePdf("a string on a page is never closed")


def page_spans(content: bytes) -> list[list[Span]]:
    """Return the text spans of each page, in page order. Raises if any page cannot be read."""
    if not content.startswith(b"%PDF-"):
        raise UnreadablePdf("the file does not start with %PDF-")
    if not content.rstrip(b"\0\t\n\f\r ").endswith(b"%%EOF"):
        raise UnreadablePdf("the file is cut short: it does not close with %%EOF")
    objects = _PdfObjects(content)
    try:
        (page_tree_id,) = _find_references(
            objects.follow(objects.trailer, b"Root"), b"Pages"
        )
        return [
            list(
                _extract_spans(
                    objects,
                    _find_references(page, b"Contents"),
                    resources,
                    _IDENTITY_TRANSFORM,
                    count(1),
                )
            )
            for page, resources in objects.pages(page_tree_id)
        ]
    except (LookupError, ValueError, RecursionError, zlib.error) as error:
        raise UnreadablePdf(f"a page cannot be decoded: {error}") from error
