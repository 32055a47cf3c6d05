"""Document fingerprints for paragraph-level diffs, based on invertible Bloom lookup tables.

A paragraph is a trimmed, non-blank line; duplicates count once. Its 64-bit digest is inserted into
one cell in each of three rows. A cell stores a count, the XOR of its digests and the XOR of their
checksums. Subtracting two sketches cancels their shared paragraphs. The rest is decoded by peeling:
a pure cell holds a single digest, and removing that digest from its other cells can make them pure
too (Eppstein et al., "What's the Difference?", 2011).

Each function builds a single row-level SQL expression, so there are no shuffles or Python UDFs.
Ids, duplicate rows and other columns have no effect, and an empty table stays empty. Sketches are
sparse: only non-empty cells are stored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tickloom.functions.clauses import struct

SKETCH_ROWS = 3

# Cells per row. Fingerprints use the first width, which decodes about a dozen differences;
# retries use the rest.
SKETCH_WIDTHS = [8 * 4**retry for retry in range(13)]

# Peeling that is unfinished after this many iterations fails and is retried with a wider sketch.
PEEL_ITERATIONS = 16

_EMPTY_DIGESTS = "cast(array() AS array<bigint>)"


def paragraph_digests(text_col: str) -> Column:
    """Return the distinct paragraph digests of a text column, in order of appearance."""
    return expr(_hash_paragraphs(f"`{text_col}`"))


def fingerprint(text_col: str) -> Column:
    """Serialise the smallest sketch of a text column: at most 24 cells, regardless of text length.

    Texts with the same paragraphs have the same fingerprint. Null, empty or blank text gives ''.
    """
    cells = _build_sketch(_hash_paragraphs(f"`{text_col}`"), str(SKETCH_WIDTHS[0]))
    encoded_cell = "concat_ws(':', c.place, c.n, c.digest, c.checksum)"
    return expr(f"array_join(transform({cells}, c -> {encoded_cell}), ' ')")


def difference(
    old_col: str, new_col: str, text_cols: tuple[str, str] | None = None
) -> Column:
    """Compute the diff between two fingerprint columns, treating null as an empty text.

    Returns a struct with the ``removed`` and ``added`` paragraph digests, whether decoding is
    ``complete``, the sketch ``width`` used, and ``likeness``: the Jaccard similarity of the
    paragraph sets, which is 1 for two empty texts and null if decoding is incomplete.

    Fingerprints alone can only decode small differences. If the source columns are passed as
    ``text_cols``, failed decoding is retried with increasingly wide sketches until it completes.
    """
    inputs = {
        "old": _parse_sketch(f"`{old_col}`"),
        "new": _parse_sketch(f"`{new_col}`"),
    }
    decoded = _decode_sketch_difference("given.old", "given.new", str(SKETCH_WIDTHS[0]))
    n_old, n_new = (
        f"aggregate(given.{side}, 0L, (total, c) -> total + c.n) div {SKETCH_ROWS}"
        for side in inputs
    )
    if text_cols:
        inputs |= {
            f"{side}_digests": _hash_paragraphs(f"`{text_col}`")
            for side, text_col in zip(inputs, text_cols)
        }
        retry_sketches = [
            _build_sketch(f"given.{side}_digests", "width") for side in ("old", "new")
        ]
        # Each cell yields at most one digest, and the count difference is a lower bound on diff size.
        is_too_small = f"{SKETCH_ROWS} * width < abs({n_old} - {n_new})"
        decoded = f"""aggregate(
            array({", ".join(map(str, SKETCH_WIDTHS[1:]))}), {decoded},
            (tried, width) ->
                if(tried.complete OR {is_too_small}, tried, {_decode_sketch_difference(*retry_sketches, "width")}))"""
    similarity = (
        f"try_divide({n_old} - size(found.removed), {n_old} + size(found.added))"
    )
    fields = {
        name: f"found.{name}" for name in ("removed", "added", "complete", "width")
    }
    result = struct(
        fields | {"likeness": f"if(found.complete, coalesce({similarity}, 1D), NULL)"}
    )
    return expr(_let("given", struct(inputs), _let("found", decoded, result)))


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in the SQL expression ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _cell_struct(index: str, count: str, digest: str, checksum: str) -> str:
    return struct({"place": index, "n": count, "digest": digest, "checksum": checksum})


def _hash_paragraphs(text_expr: str) -> str:
    lines = rf"transform(split(coalesce({text_expr}, ''), '\n'), line -> btrim(line, ' \t\r'))"
    return (
        f"array_distinct(transform(array_remove({lines}, ''), line -> xxhash64(line)))"
    )


def _parse_sketch(encoded_sketch: str) -> str:
    cell = _cell_struct("int(f[0])", "int(f[1])", "bigint(f[2])", "bigint(f[3])")
    cells = f"array_remove(split(coalesce({encoded_sketch}, ''), ' '), '')"
    return f"transform(transform({cells}, c -> split(c, ':')), f -> {cell})"


def _digests_to_cells(digests: str, sign: int, width: str) -> str:
    """Map each digest to one cell per row. The hash includes the width, so retries are independent."""
    indices = (
        f"{r} * {width} + pmod(xxhash64(d, {width}, {r}), {width})"
        for r in range(SKETCH_ROWS)
    )
    cells = ", ".join(
        _cell_struct(f"int({index})", str(sign), "d", "xxhash64(d)")
        for index in indices
    )
    return f"flatten(transform({digests}, d -> array({cells})))"


def _merge_sketches(*sketches: str) -> str:
    """Sort and merge cells with the same index, dropping those that cancel to zero."""
    bounds = """filter(
        sequence(0, size(cells)),
        i -> i = 0 OR i = size(cells) OR cells[i].place != cells[i - 1].place)"""
    merged_cell = _cell_struct(
        "a.place",
        "a.n + cells[i].n",
        "a.digest ^ cells[i].digest",
        "a.checksum ^ cells[i].checksum",
    )
    # Iterate over runs by index, because slice() would copy all cells for every run.
    sums = f"""transform(
        slice(bounds, 2, size(bounds)),
        (stop, k) -> if(stop = bounds[k] + 1, cells[stop - 1],
            aggregate(sequence(bounds[k], stop - 2), cells[stop - 1], (a, i) -> {merged_cell})))"""
    non_empty_cells = (
        f"filter({sums}, c -> c.n != 0 OR c.digest != 0 OR c.checksum != 0)"
    )
    sorted_cells = f"sort_array(concat({', '.join(sketches)}))"
    return _let("cells", sorted_cells, _let("bounds", bounds, non_empty_cells))


def _build_sketch(digests: str, width: str) -> str:
    return _merge_sketches(_digests_to_cells(digests, 1, width))


def _decode_sketch_difference(old_sketch: str, new_sketch: str, width: str) -> str:
    """Subtract two sketches and decode the result, peeling all pure cells in each iteration."""

    def find_pure_digests(sign: int) -> str:
        pure_cells = (
            f"filter(state.rest, c -> c.n = {sign} AND c.checksum = xxhash64(c.digest))"
        )
        return f"array_distinct(transform({pure_cells}, c -> c.digest))"

    def build_state(remaining: str, removed: str, added: str, stalled: str) -> str:
        return struct(
            {"rest": remaining, "removed": removed, "added": added, "stuck": stalled}
        )

    negated = f"transform({new_sketch}, c -> {_cell_struct('c.place', '-c.n', 'c.digest', 'c.checksum')})"
    cancelling_cells = [
        _digests_to_cells("pure.removed", -1, width),
        _digests_to_cells("pure.added", 1, width),
    ]
    is_stalled = "size(pure.removed) + size(pure.added) = 0"
    next_state = build_state(
        f"if({is_stalled}, state.rest, {_merge_sketches('state.rest', *cancelling_cells)})",
        "concat(state.removed, pure.removed)",
        "concat(state.added, pure.added)",
        is_stalled,
    )
    peel_step = _let(
        "pure",
        struct({"removed": find_pure_digests(1), "added": find_pure_digests(-1)}),
        next_state,
    )
    result_fields = {
        "removed": "sort_array(state.removed)",
        "added": "sort_array(state.added)",
        "complete": "size(state.rest) = 0",
        "width": width,
    }
    return f"""aggregate(
        sequence(1, {PEEL_ITERATIONS}),
        {build_state(_merge_sketches(old_sketch, negated), _EMPTY_DIGESTS, _EMPTY_DIGESTS, "false")},
        (state, turn) -> if(state.stuck OR size(state.rest) = 0, state, {peel_step}),
        state -> {struct(result_fields)})"""
