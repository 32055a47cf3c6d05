"""Detect PII by format, then bootstrap further values from the contexts of those matches.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. A pattern
is the one or two words before a mention, or the two after it. Patterns and the distinct values they
match form a bipartite graph over which confidence is propagated: patterns are scored by their
trusted values, and reliable patterns pass confidence on to their other values (Agichtein and
Gravano, "Snowball", 2000).
"""

import logging
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickloom.folders import Materializer, materialized, scratch_tables
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.llm.batches import map_texts
from tickloom.llm.corpus import ROW_KEY, doc_join_condition
from tickloom.llm.mentions import (
    CUE_WORD_PATTERN,
    PII_KINDS,
    MARKER_CHAR_PATTERN,
    MIN_CANDIDATE_CHARS,
    extract_mentions,
)
from tickloom.operators.joins import broadcast_if_small, salted_lookup
from tickloom.operators.reshape import (
    add_columns_with_pushdown_barrier,
    explode_records,
)

log = logging.getLogger(__name__)

BOOTSTRAP_STEPS = 3

# Minimum number of distinct trusted values, and minimum confidence, for a pattern to be reliable.
MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.6

# Minimum fraction of a pattern's corpus occurrences that must be adjacent to a mention. This
# excludes generic contexts such as "of the", which say nothing about what follows.
MIN_SPECIFICITY = 0.25

# Weight of an unlabeled value as evidence against a pattern. Below 1 because it may be PII too.
DOUBT = 0.25

# Confidence is multiplied by this factor for each hop from the seeds.
DECAY = 0.9

_MENTION_DDL = (
    "struct<kind: string, start: int, end: int, value: string,"
    " before: array<string>, after: array<string>>"
)
_MENTION = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "value": pa.string()}
    | dict.fromkeys(["before", "after"], pa.list_(pa.string()))
)


def find_personal_data(
    docs: DataFrame,
    max_steps: int = BOOTSTRAP_STEPS,
    min_chars: int = MIN_CANDIDATE_CHARS,
) -> DataFrame:
    """Return doc_id, row_key and PII spans per document, bootstrapping for up to ``max_steps``.

    Each span has a kind, start and exclusive end offsets in code points, is_seed, and a confidence
    (1 for seeds). Spans are sorted by kind in ``PII_KINDS`` order, then by start. Seeds are always
    kept, and seeds of different kinds may overlap. A discovered value takes the dominant kind of
    its patterns and is marked at every occurrence, except inside a seed. It must contain a digit,
    an at sign or an underscore, and be at least ``min_chars`` characters long. A warning is logged
    if the last step still discovers new values.

    Null or empty texts have no spans. Duplicate rows each get their spans, but add no pattern
    support because the graph counts distinct values. Ties between kinds go to the name that sorts
    last. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    with scratch_tables() as stored:
        id_exprs = [
            "monotonically_increasing_id() AS number",
            "doc_id",
            f"{ROW_KEY} AS row_key",
        ]
        extract = partial(_extract_mention_arrays, min_chars=min_chars)
        doc_mentions = stored(
            map_texts(docs, extract, f"mentions array<{_MENTION_DDL}>", id_exprs)
        )
        mentions = with_columns(
            doc_mentions.selectExpr("number", "inline(mentions)"),
            instance="xxhash64(value)",
        )
        seed_mentions = mentions.filter("kind IS NOT NULL")
        seeds = aggregate(seed_mentions, ["instance"], kind="max(kind)")
        edges = stored(_edges(mentions, docs, stored))
        trusted = _bootstrap_labels(
            edges, with_columns(seeds, confidence="1D"), max_steps, stored
        )
        candidates = mentions.filter("kind IS NULL").select(
            "number", "start", "end", "instance"
        )
        discovered = salted_lookup(candidates, trusted, "instance", "number")
        span_cols = ["number", "kind", "start", "end"]
        spans = seed_mentions.selectExpr(
            *span_cols, "true AS is_seed", "1D AS confidence"
        ).union(discovered.selectExpr(*span_cols, "false", "confidence"))
        sortable_spans = with_columns(
            spans,
            order=f"find_in_set(kind, '{','.join(PII_KINDS)}')",
            span="struct(kind, start, end, is_seed, confidence)",
        )
        doc_spans = aggregate(
            sortable_spans,
            ["number"],
            own="sort_array(collect_list(struct(order, span)))",
        )
        joined = with_columns(
            doc_mentions.join(doc_spans, "number", "left"),
            spans="coalesce(own.span, array())",
        )
        return materialized(joined.select("doc_id", "row_key", "spans"))


def redact(
    docs: DataFrame,
    max_steps: int = BOOTSTRAP_STEPS,
    min_chars: int = MIN_CANDIDATE_CHARS,
) -> DataFrame:
    """Replace each PII span in the text column with its kind in angle brackets.

    Overlapping spans are merged and take the kind of the first. Null texts stay null.
    """
    doc_spans = (
        find_personal_data(docs, max_steps, min_chars)
        .filter("size(spans) > 0")
        .distinct()
    )

    @arrow_udf("string")
    def mask_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    redacted_text = mask_spans_udf(docs["text"], doc_spans["spans"]).alias("text")
    columns = (
        redacted_text if name == "text" else docs[f"`{name}`"] for name in docs.columns
    )
    return docs.join(doc_spans, doc_join_condition(docs, doc_spans), "left").select(
        *columns
    )


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _extract_mention_arrays(texts: pa.Array, min_chars: int) -> list[pa.Array]:
    candidate_texts = pc.if_else(
        pc.match_substring_regex(texts, MARKER_CHAR_PATTERN), texts, ""
    ).to_pylist()
    mentions = [
        extract_mentions(text, min_chars) if text else [] for text in candidate_texts
    ]
    return [pa.array(mentions, pa.list_(_MENTION))]


def _edges(mentions: DataFrame, docs: DataFrame, stored: Materializer) -> DataFrame:
    """Return distinct (pattern, instance) pairs for patterns with enough support and specificity."""

    def cue_hash_expr(*words: str) -> str:
        return f"if(isnull({' || '.join(words)}), NULL, xxhash64({', '.join(words)}))"

    last_word, second_last_word = (
        f"lower(try_element_at(before, {index}))" for index in (-1, -2)
    )
    contexts = [
        {"side": "'before'", "cue": cue_hash_expr(last_word)},
        {"side": "'before'", "cue": cue_hash_expr(second_last_word, last_word)},
        {
            "side": "'after'",
            "cue": cue_hash_expr("lower(get(after, 0))", "lower(get(after, 1))"),
        },
    ]
    occurrences = explode_records(mentions, ["instance"], contexts).filter(
        "cue IS NOT NULL"
    )
    edges = stored(aggregate(occurrences, ["side", "cue", "instance"], n="count(*)"))
    patterns = aggregate(
        edges, ["side", "cue"], n_values="count(*)", n_mentions="sum(n)"
    )
    supported_patterns = stored(patterns.filter(f"n_values > {MIN_SUPPORT}"))
    pattern_stats = supported_patterns.join(
        _count_cues(docs, supported_patterns), "cue"
    )
    specific_patterns = pattern_stats.filter(
        f"n_mentions >= {MIN_SPECIFICITY} * n_uses"
    )
    pattern_expr = "xxhash64(side, cue) AS pattern"
    return salted_lookup(
        edges.selectExpr(pattern_expr, "instance"),
        specific_patterns.selectExpr(pattern_expr),
        "pattern",
        "instance",
    )


def _count_cues(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the occurrences of each pattern's cue words across the corpus."""
    words_expr = f"regexp_extract_all(lower(text), r'{CUE_WORD_PATTERN}', 0)"
    tokenized = add_columns_with_pushdown_barrier(docs.select("text"), words=words_expr)
    words = tokenized.selectExpr("words", "posexplode(words) AS (position, word)")
    hashes = words.selectExpr(
        "xxhash64(word) AS single",
        "xxhash64(word, coalesce(get(words, position + 1), '')) AS pair",
    )
    cues = hashes.unpivot([], ["single", "pair"], "length", "cue")
    matched_cues = cues.join(
        broadcast_if_small(patterns.select("cue")), "cue", "left_semi"
    )
    return aggregate(matched_cues, ["cue"], n_uses="count(*)")


def _bootstrap_labels(
    edges: DataFrame, seeds: DataFrame, max_steps: int, stored: Materializer
) -> DataFrame:
    """Return instance, kind and confidence for the seeds and all values discovered from them."""
    trusted = seeds = stored(seeds)
    n_trusted = seeds.count()
    for _ in range(max_steps):
        reliable_edges = salted_lookup(
            edges, _select_reliable_patterns(edges, trusted), "pattern", "instance"
        )
        discovered = aggregate(
            reliable_edges,
            ["instance"],
            kind="max(struct(confidence, kind)).kind",
            confidence=f"round({DECAY}D * (1 - exp(sum(ln(1 - confidence)))), 6)",
        )
        trusted = stored(seeds.union(discovered.join(seeds, "instance", "left_anti")))
        n_previous, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_previous:
            return trusted
    log.warning(
        "stopped after %d steps; further ones might discover more values", max_steps
    )
    return trusted


def _select_reliable_patterns(edges: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return pattern, kind and confidence for patterns with enough support and confidence."""
    trusted_edges = salted_lookup(edges, trusted, "instance", "pattern")
    support_by_kind = aggregate(
        trusted_edges,
        ["pattern", "kind"],
        n="count(*)",
        mass="round(sum(confidence), 6)",
    )
    support = aggregate(
        support_by_kind,
        ["pattern"],
        kind="max(struct(mass, kind)).kind",
        n="sum(n)",
        mass="sum(mass)",
    )
    value_counts = aggregate(edges, ["pattern"], n_values="count(*)")
    scored = with_columns(
        support.join(value_counts, "pattern"),
        confidence=f"mass / (n + {DOUBT}D * (n_values - n) + 1)",
    )
    reliable = scored.filter(f"n >= {MIN_SUPPORT} AND confidence >= {MIN_CONFIDENCE}D")
    return reliable.select("pattern", "kind", "confidence")
