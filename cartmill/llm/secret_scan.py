"""Detect credentials by regex pattern and sliding-window entropy, using only SQL functions and no shuffle."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    get,
    instr,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from cartmill.llm.expressions import let, null_to_empty, prefix_sums
from cartmill.runtime import evaluate_once

_MATCHES_SCHEMA = "array<struct<value: string, end: int>>"
# Entropy is summed in fixed point, in this fraction of a bit, so rounding errors do not accumulate on long candidates.
_FIXED_POINT_UNIT = 2.0**-32
_WINDOWS_PER_CHUNK = 128


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. ``group`` captures the value, which must end the match and meet ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` if any ``window`` consecutive characters reach ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window over the alphabet.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[-_/+]*+(?:(?:[A-Z]?[a-z]++|[A-Z]*+)[0-9]*+(?:[-_/+]++|$))++$",  # words, numbers, paths and slugs
    r"^[-_/]*+(?:(?:[A-Za-z][a-z]{2,}+|[A-Z]{3,5}(?![a-z])|Id|To|By|Of|In|On|Is|At)[-_/]*+)++[0-9]*+$",  # camel case
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",  # placeholders and sequential characters
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    Offsets are zero-based code point positions and ``end`` is exclusive. An assignment's span includes the key name,
    and ``value_start`` is the offset of its value. Spans are sorted by start, then by detector order. Matches of a
    pattern are leftmost, non-overlapping and always reported. A high-entropy run is reported unless it contains a
    match for ``allow_list`` or an earlier detector found the same value span.

    Null or empty text yields no secrets. Rows are scanned independently, so duplicates, other nulls and other columns
    pass through unchanged, except that an existing ``secrets`` column is replaced.
    """
    return docs.withColumn(
        "secrets",
        evaluate_once(
            _find_secrets(null_to_empty("text"), patterns, classes, allow_list)
        ),
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the values ``scan_secrets`` finds in ``text`` with ``marker``, merging overlapping or adjacent spans.

    ``n_chars``, if present, is recomputed for redacted rows. All other values, including null text, are unchanged.
    """
    text, masked = col("doc.text"), col("masked")
    secrets = _find_secrets(null_to_empty("doc.text"), patterns, classes, allow_list)
    rows = docs.select(struct("*").alias("doc")).withColumn(
        "masked", evaluate_once(_mask_secrets(text, secrets, marker))
    )
    doc = col("doc").withField("text", coalesce(masked, text))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", coalesce(length(masked), "doc.n_chars"))
    return rows.select(doc.alias("doc")).select("doc.*")


def _find_secrets(
    text: Column,
    patterns: Sequence[SecretPattern],
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> Column:
    kinds = [detector.kind for detector in (*patterns, *classes)]
    span_arrays = [
        _to_spans(_find_pattern_secrets(text, pattern), rank)
        for rank, pattern in enumerate(patterns)
    ]
    if classes:
        runs = [
            _to_spans(_find_high_entropy_runs(text, char_class, allow_list), rank)
            for rank, char_class in enumerate(classes, len(patterns))
        ]
        prefilter_regex = _build_run_regex(
            "".join(char_class.alphabet for char_class in classes),
            min(char_class.window for char_class in classes),
        )
        span_arrays.append(
            when(text.rlike(prefilter_regex), concat(*runs)).otherwise(array())
        )

    def deduplicate_spans(spans: Column) -> Column:
        def differs_from_previous(span: Column, i: Column) -> Column:
            return _select_fields(span, "value_start", "end") != _select_fields(
                get(spans, i - 1), "value_start", "end"
            )

        return F.filter(
            spans,
            lambda span, i: (span["rank"] < len(patterns))
            | differs_from_previous(span, i),
        )

    distinct_spans = let(sort_array(concat(*span_arrays)), deduplicate_spans)
    sorted_spans = sort_array(
        transform(
            distinct_spans,
            lambda span: _select_fields(span, "start", "rank", "end", "value_start"),
        )
    )
    labelled_spans = transform(
        sorted_spans, lambda span: span.withField("kind", lit(kinds)[span["rank"]])
    )
    return transform(
        labelled_spans,
        lambda span: _select_fields(span, "kind", "start", "end", "value_start"),
    )


def _mask_secrets(text: Column, secrets: Column, marker: str) -> Column:
    """Return the text with its secrets replaced by ``marker``, or null if it has none."""

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        # UTF-32 is fixed-width, so slicing is O(slice length). Prepend a BOM so decoding keeps any BOM in the text.
        chunk = substring(encoded, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

    def redact_spans(spans: Column, encoded: Column) -> Column:
        # With starts and ends sorted independently, a gap exists exactly where a start exceeds the previous end.
        starts = sort_array(spans["value_start"])
        ends = sort_array(spans["end"])
        gaps = zip_with(
            F.slice(ends, 1, size(spans) - 1),
            F.slice(starts, 2, size(spans) - 1),
            lambda end, start: when(start > end, slice_utf32(encoded, end, start)),
        )
        return concat_ws(
            marker,
            left(text, array_min(starts)),
            gaps,
            substr(text, array_max(ends) + 1),
        )

    def redact_or_null(spans: Column) -> Column:
        redacted = let(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda encoded: redact_spans(spans, encoded),
        )
        return when(size(spans) > 0, redacted)

    return let(secrets, redact_or_null)


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``run``.

    The run must be at least one window long. A window of w characters with counts c has entropy
    log w - sum(c log c) / w. Each step adds one character and removes one, so only two counts and their terms change.
    """
    window = char_class.window
    entropy_terms = lit(
        [
            round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
            for count in range(window + 2)
        ]
    )

    def encode_symbols(chars: Column) -> Column:
        alphabet = array_join(array_distinct(chars), "")
        return let(
            alphabet,
            lambda alphabet: transform(chars, lambda char: instr(alphabet, char) - 1),
        )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            min_total.cast("long").alias("least"),
        )

    def slide_window(acc: Column, i: Column, symbols: Column) -> Column:
        counts = acc["counts"]
        incoming = symbols[i]
        outgoing = coalesce(get(symbols, i - window), lit(-1))
        increase = entropy_terms[counts[incoming] + 1] - entropy_terms[counts[incoming]]
        decrease = when(
            outgoing >= 0,
            entropy_terms[counts[outgoing]] - entropy_terms[counts[outgoing] - 1],
        ).otherwise(0)
        total = acc["total"] + when(
            incoming != outgoing, increase - decrease
        ).otherwise(0)
        new_counts = transform(
            counts,
            lambda count, s: count
            + (s == incoming).cast("int")
            - (s == outgoing).cast("int"),
        )
        return build_state(
            new_counts, total, when(i >= window - 1, least(acc["least"], total))
        )

    def find_min_total(symbols: Column) -> Column:
        initial_state = build_state(
            array_repeat(lit(0), array_max(symbols) + 1), lit(0), lit(None)
        )
        indices = sequence(lit(0), size(symbols) - 1)
        return aggregate(
            indices, initial_state, lambda acc, i: slide_window(acc, i, symbols)
        )["least"]

    return math.log2(window) - let(
        let(split(run, ""), encode_symbols), find_min_total
    ) * (_FIXED_POINT_UNIT / window)


def _has_high_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Scan overlapping chunks that cover every window, stopping at the first chunk that meets the entropy threshold."""
    window = char_class.window
    step = _WINDOWS_PER_CHUNK
    chunks = regexp_extract_all(
        run, lit(f"(?s)(?=(.{{{window},{step + window - 1}}})).{{1,{step}}}"), 1
    )
    return exists(
        chunks,
        lambda chunk: max_window_entropy(chunk, char_class) >= char_class.min_entropy,
    )


def _find_pattern_secrets(text: Column, detector: SecretPattern) -> Column:
    def extract_value(match: Column) -> Column:
        return match.withField(
            "value", regexp_extract(match["value"], detector.pattern, detector.group)
        )

    matches = _find_matches(text, detector.pattern)
    secrets = transform(matches, extract_value) if detector.group else matches
    return F.filter(
        secrets, lambda match: length(match["value"]) >= detector.min_length
    )


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    return F.filter(
        _find_matches(text, _build_run_regex(char_class.alphabet, char_class.window)),
        lambda run: ~run["value"].rlike(allow_regex)
        & _has_high_entropy(run["value"], char_class),
    )


def _build_run_regex(alphabet: str, min_length: int) -> str:
    char_regex = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{char_regex}){char_regex}{{{min_length},}}+"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each regex match.

    Spark does not return match offsets, so they are computed from prefix sums of the gap and match lengths.
    """

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return when(
            size(values) > 0, arrays_zip(values, ends).cast(_MATCHES_SCHEMA)
        ).otherwise(array())

    matches = let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)
    return transform(
        matches,
        lambda match: match.withField("start", match["end"] - length(match["value"])),
    )


def _to_spans(matches: Column, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        span = match.withField("value_start", match["end"] - length(match["value"]))
        return _select_fields(
            span.withField("rank", lit(rank)), "value_start", "end", "rank", "start"
        )

    return transform(matches, to_span)


def _select_fields(span: Column, *names: str) -> Column:
    return struct(*(span[name].alias(name) for name in names))
