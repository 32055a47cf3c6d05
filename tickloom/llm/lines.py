"""Remove duplicate and near-duplicate lines from a corpus, using only Spark SQL.

Each line is normalised to lowercase alphanumeric words, and identical lines map to a single node.
Two lines are connected if their word-level edit distance is small enough. ``line_links`` finds
those edges, and this module keeps the first line of each connected component.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    getbit,
    lit,
    octet_length,
    replace,
    shiftright,
    split,
    when,
)

from tickloom.folders import (
    Materializer,
    chained_tables,
    release_broadcasts,
    materialized,
)
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.llm.corpus import ROW_KEY, doc_join_condition
from tickloom.llm.line_links import find_similar_line_edges
from tickloom.operators.bloom import bloom_filter
from tickloom.operators.components import connected_components
from tickloom.operators.reshape import add_columns_with_pushdown_barrier

MIN_SIMILARITY = 0.8

_LETTER = r"[\\p{L}\\p{N}\\p{M}]"

# Match words and the spaces between them. Listing characters explicitly avoids a Unicode lookup.
_LATIN = "".join(filter(str.isalnum, map(chr, range(256))))
_PHRASE_PATTERN = f"(?:[{_LATIN}]|{_LETTER})(?:[ {_LATIN}]++|{_LETTER}++)*+"
_PHRASES_EXPR = (
    f"rtrim(array_join(regexp_extract_all(lower(line), '{_PHRASE_PATTERN}', 0), ' '))"
)

# A line's words, joined by single spaces.
_NORMAL_FORM_EXPR = (
    "if(contains(phrases, '  '), regexp_replace(phrases, '  +', ' '), phrases)"
)


def drop_repeated_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep the first line of each duplicate group in ``text``, adding ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Two lines match if their normalised forms are equal, or if
    1 - edits / words in the longer line is at least ``min_similarity``. A group is a connected
    component of matches, within and across documents, ordered by ``doc_id`` and then line number.

    Lines without letters or digits are always kept, as is every row, even if all its lines are
    removed. Null text stays null and has no lines. Null IDs sort first. Rows with the same ID and
    text count as one document and get the same result; other ``doc_id`` ties are broken by a hash
    of the text. Lines of any length are compared in full, and empty input returns no rows. Other
    columns are preserved unless they are named ``n_lines`` or ``n_removed``.
    """
    removals = _find_removals(docs, min_similarity)
    text = docs["text"]
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return _apply_removals(
        docs,
        removals,
        n_lines=coalesce(n_newlines + 1, lit(0)).cast("bigint"),
        n_removed=coalesce(removals["n_removed"], lit(0)),
    )


def deduplicate_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Like ``drop_repeated_lines``, but omit the counts and drop documents that lose all words."""
    return _apply_removals(
        docs, _find_removals(docs, min_similarity), keep_emptied=False
    )


def _find_removals(docs: DataFrame, min_similarity: float) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be in (0, 1]")
    similarity = Fraction(min_similarity).limit_denominator(10_000)
    with chained_tables() as stored:
        occurrences = stored(_normalise_lines(_explode_lines(docs)))
        duplicate_counts = stored(
            aggregate(occurrences, ["node"], n_copies="count(*)").filter("n_copies > 1")
        )
        forms = _deduplicate_forms(occurrences, duplicate_counts, stored)
        roots = connected_components(
            find_similar_line_edges(forms, similarity, stored), sql_only=True
        )
        connected_nodes = roots.selectExpr("explode(array(node, root)) AS node")
        maybe_duplicate = bloom_filter(
            connected_nodes.union(duplicate_counts.select("node")), "node"
        )
        first_occurrences = stored(
            _find_first_occurrences(occurrences.filter(maybe_duplicate), roots)
        )
        return release_broadcasts(
            materialized(
                _build_removal_masks(
                    occurrences.withColumn("may_go", maybe_duplicate), first_occurrences
                )
            )
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.selectExpr("doc_id", f"{ROW_KEY} AS row_key", "text")
    explode_expr = r"posexplode(split(text, '\n')) AS (line_number, line)"
    return keyed_docs.selectExpr("doc_id", "row_key", explode_expr)


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Return lines that contain words, with their normalised ``form`` and its hash as ``node``."""
    normalised = with_columns(
        add_columns_with_pushdown_barrier(lines, phrases=_PHRASES_EXPR).filter(
            "phrases != ''"
        ),
        form=_NORMAL_FORM_EXPR,
    )
    return with_columns(normalised.drop("line", "phrases"), node="xxhash64(form)")


def _deduplicate_forms(
    occurrences: DataFrame, duplicate_counts: DataFrame, stored: Materializer
) -> DataFrame:
    """Return one (node, form, n_copies) row per node, aggregating only possible duplicates.

    A Bloom filter selects them. With many duplicates, a join would shuffle all lines on every reuse.
    """
    maybe_duplicate = bloom_filter(duplicate_counts.filter("n_copies > 1"), "node")
    forms = occurrences.select("node", "form")
    deduplicated = aggregate(
        forms.filter(maybe_duplicate), forms.columns, n_copies="count(*)"
    )
    return with_columns(forms.filter(~maybe_duplicate), n_copies="1L").union(
        stored(deduplicated)
    )


def _find_first_occurrences(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and ``line_number`` for the first occurrence in each group."""
    first_per_node = aggregate(
        occurrences, ["node"], first="min(struct(doc_id, row_key, line_number))"
    )
    grouped = with_columns(
        first_per_node.join(roots, "node", "left"), group="coalesce(root, node)"
    )
    return aggregate(grouped, ["group"], first="min(first)").select("first.*")


def _build_removal_masks(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return each affected document's removed line count and a removal bitmask per 64-line page."""
    doc_keys = ["doc_id", "row_key"]
    page = "int(line_number div 64) AS page"
    bit = "shiftleft(1L, line_number % 64)"
    occurrence_bits = occurrences.selectExpr(
        *doc_keys, page, f"{bit} AS seen", f"if(may_go, 0L, {bit}) AS kept"
    )
    line_bits = occurrence_bits.union(
        first_occurrences.selectExpr(*doc_keys, page, "0L", bit)
    )
    pages = aggregate(
        line_bits, [*doc_keys, "page"], seen="bit_or(seen)", kept="bit_or(kept)"
    )
    return aggregate(
        with_columns(pages, mask="seen & ~kept"),
        doc_keys,
        n_removed="sum(bit_count(mask))",
        is_emptied="bool_and(kept = 0)",
        masks="map_from_entries(collect_list(struct(page, mask)))",
    ).filter("n_removed > 0")


def _apply_removals(
    docs: DataFrame,
    removals: DataFrame,
    keep_emptied: bool = True,
    **extra_columns: Column,
) -> DataFrame:
    text, masks = docs["text"], removals["masks"]
    retained_lines = F.filter(
        split(text, "\n"),
        lambda _, line_number: ~getbit(
            masks[shiftright(line_number, 6)], line_number % 64
        ).eqNullSafe(1),
    )
    updates = {
        "text": when(masks.isNull(), text).otherwise(array_join(retained_lines, "\n")),
        **extra_columns,
    }
    aliased_updates = {name: column.alias(name) for name, column in updates.items()}
    columns = [
        aliased_updates.pop(name.lower(), docs[f"`{name}`"]) for name in docs.columns
    ]
    joined = docs.join(removals, doc_join_condition(docs, removals), "left")
    if not keep_emptied:
        joined = joined.filter(~removals["is_emptied"].eqNullSafe(True))
    return joined.select(*columns, *aliased_updates.values())
