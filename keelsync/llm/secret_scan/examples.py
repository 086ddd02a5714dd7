"""Synthetic training examples for a corpus with no labelled secrets.

Regex matches provide weak labels. To help the tagger generalize beyond the patterns, random
credentials in other formats are injected into the texts, along with hard negatives.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from keelsync.llm.common.frames import Columns, map_batches, weighted_sample
from keelsync.llm.secret_scan.patterns import Span, find_pattern_spans

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# In the templates below, {x:8-12} expands to 8 to 12 random characters from alphabet x.
_ALPHABETS = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "9": string.digits,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "a9": string.ascii_lowercase + string.digits,
    "A9": string.ascii_uppercase + string.digits,
    "b62": string.ascii_letters + string.digits,
    "b64": string.ascii_letters + string.digits + "+/",
    "url": string.ascii_letters + string.digits + "-_",
    "sign": "!@#$%&*",
}
_FIELD = re.compile(r"\{(\w+):(\d+)-(\d+)\}")

# Secrets that are identifiable by format alone.
_KEY_TEMPLATES = (
    "{b62:20-48}",
    "{b64:40-40}",
    "{b64:22-62}==",
    "{a9:28-40}",
    "{A9:20-32}",
    "{HEX:32-64}",
    "{hex:24-64}",
    "AIza{url:35-35}",
    "eyJ{b62:17-33}.eyJ{b62:30-70}.{url:43-43}",
    "xoxb-{9:11-12}-{9:12-13}-{b62:24-24}",
    *(
        f"{prefix}{{b62:24-48}}"
        for prefix in ("ghp_", "gho_", "glpat-", "sk-", "sk_live_", "hf_")
    ),
)
# Secrets that are only identifiable from context.
_PASSWORD_TEMPLATES = (
    "{b62:6-12}{9:1-2}{a:1-3}",
    "{hex:12-22}",
    "{A:1-1}{a:4-8}{9:2-4}",
    "{a:5-9}{9:1-4}",
    "{A:1-1}{a:2-5}{9:1-2}{a:1-4}{sign:1-1}{b62:2-5}",
)
_CONTEXT_TEMPLATES = (
    "password is §",
    "my passphrase is §.",
    "the key is §,",
    "pwd=§",
    "pass: §",
    "password §",
    'password = "§"',
    "DB_PASS=§",
    "SECRET_KEY = '§'",
    '"private_key": "§",',
    "access_key: §",
    "credentials: §",
    "auth=§;",
    "token §",
    "Authorization: Bearer §",
    "postgres://{a:3-8}:§@{a:2-8}.example.com/{a:3-6}",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
    "commit {hex:7-12}",
    "version {9:1-1}.{9:1-2}.{9:1-2}rc{9:1-1}",
    "20{9:2-2}-{9:2-2}-{9:2-2}T{9:2-2}:{9:2-2}:{9:2-2}Z",
    "order {A:2-3}{9:6-12}",
    "id={9:4-16}",
    "https://www.{a:4-10}.com/{a:3-9}/{9:2-6}?page={9:1-2}",
    "{a:3-8}{9:1-4}@{a:4-8}.org",
    "{a:3-6}{A:1-1}{a:4-9}{A:1-1}{a:4-9}{A:1-1}{a:3-8}({a:1-5})",
    "{a:3-8}_{a:3-8}{9:0-2} = {9:1-5}",
    "{A:3-9}_{A:3-9}={a:4-8}",
    "{a:2-5}{9:1-3} {9:1-4}{a:1-3} {A:1-4}{9:1-3}",
    "{A:1-1}{a:14-30}",
    "the password is {a:3-10} and",
    "the key is {a:3-10}.",
    "a secret {a:4-10}, token {a:2-8}: pass {a:2-6}",
    "key: {a:3-8}",
)
_INJECTION_TEMPLATES = (
    (_HARD_NEGATIVE_TEMPLATES, ("",)),
    (("§", "§", "§,", "§.", '"§"'), _KEY_TEMPLATES),
    (_CONTEXT_TEMPLATES, _KEY_TEMPLATES + _PASSWORD_TEMPLATES * 4),
)
_INJECTIONS_PER_TEXT = 4
_CHARS_PER_EXAMPLE = 10_000


def generate_training_examples(documents: DataFrame, max_examples: int) -> DataFrame:
    """Generate up to `max_examples` rows of `text` and `spans` from a sample of the documents.

    A small corpus is oversampled, with different snippets injected into each copy.
    """

    def generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            rng = Random(row["text"])
            for _ in range(row["copies"]):
                augmented, injected_spans = _inject_snippets(row["text"], rng)
                (pattern_spans,) = find_pattern_spans(pa.array([augmented]))
                yield {"text": [augmented], "spans": [injected_spans + pattern_spans]}

    sample = weighted_sample(documents, "doc_id", "text", max_examples)
    return map_batches(sample, generate_examples, f"text string, spans {SPANS_TYPE}")


def _inject_snippets(text: str, rng: Random) -> tuple[str, list[Span]]:
    """Inject snippets into a random excerpt and return it with the injected secrets' spans."""
    start = rng.randrange(max(len(text) - _CHARS_PER_EXAMPLE, 0) + 1)
    words = text[start : start + _CHARS_PER_EXAMPLE].split(" ")
    augmented, spans, cursor = "", [], 0
    for position in sorted(rng.choices(range(len(words) + 1), k=_INJECTIONS_PER_TEXT)):
        prefix, secret, suffix = _generate_snippet(rng)
        augmented += " ".join([*words[cursor:position], prefix])
        spans += (
            [Span("inserted", len(augmented), len(augmented) + len(secret))]
            if secret
            else []
        )
        augmented = augmented + secret + suffix + rng.choice("    \n")
        cursor = position
    return augmented + " ".join(words[cursor:]), spans


def _generate_snippet(rng: Random) -> tuple[str, str, str]:
    """Return a random (prefix, secret, suffix) tuple. The secret is empty for hard negatives."""

    def expand_field(field: re.Match) -> str:
        length = rng.randint(int(field[2]), int(field[3]))
        return "".join(rng.choices(_ALPHABETS[field[1]], k=length))

    context, secret = map(rng.choice, rng.choice(_INJECTION_TEMPLATES))
    prefix, _, suffix = context.partition("§")
    return (
        _FIELD.sub(expand_field, prefix),
        _FIELD.sub(expand_field, secret),
        _FIELD.sub(expand_field, suffix),
    )
