"""Text spans, represented as half-open ``(start, end)`` ranges of code points."""

from collections.abc import Iterable


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8 text, replacing invalid bytes with U+FFFD."""
    return text.decode(errors="replace")


def replace_spans(text: str, spans: Iterable[tuple[int, int]], marker: str) -> str:
    """Replace each span with ``marker``, merging overlapping or adjacent spans."""
    parts, position = [], 0
    for start, end in sorted(spans):
        if start > position or not parts:
            parts.append(text[position:start])
        position = max(position, end)
    return marker.join([*parts, text[position:]])
