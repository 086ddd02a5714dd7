"""Regex patterns for secrets. Their matches are always reported."""

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}


class Span(NamedTuple):
    """A secret's location in its text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's regex matches, ordered by start and then kind. Different kinds may overlap.

    An assignment's span covers only the value, or starts at the key name with `whole_matches`.
    """
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in PATTERNS.items():
        span_group = 0 if whole_matches else group
        # Prefilter with RE2, which rejects most texts much faster but gives no match offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_text[row] += [
                Span(kind, *m.span(span_group))
                for m in matches
                if len(m[group]) >= min_length
            ]
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]
