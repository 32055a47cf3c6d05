"""A positional inverted index as a table, with phrase and proximity search in pure Spark SQL.

Tokens are runs of ASCII letters, digits and any non-ASCII characters, with only A to Z lowercased.
A search generates candidates from the postings of each query's rarest term. The remaining terms are
then looked up by document and position, so frequent terms only verify existing candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import Materializer, materialized, scratch_tables
from tickloom.functions.clauses import aggregate, with_columns, ordered_window
from tickloom.llm.corpus import ROW_KEY, TEXT
from tickloom.operators.bloom import narrowed
from tickloom.operators.joins import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    salted_lookup,
)

_WORDS = rf"regexp_extract_all({TEXT}, '[a-zA-Z0-9\\x80-\\x{{10FFFF}}]+', 0)"

# lower() is much faster than translate(), but would also lowercase non-ASCII letters.
_TERM = f"""if(octet_length(word) = length(word),
    lower(word), translate(word, '{ascii_uppercase}', '{ascii_lowercase}'))"""

# SQL expression that tokenizes the text column into an ordered array of terms.
TERMS = f"transform({_WORDS}, word -> {_TERM})"


def postings(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Return the term, doc and zero-based position of each token.

    If ``terms`` is given, filter to those terms, possibly with a few false positives.

    ``doc`` is a generated row ID that is stable only once the postings are materialized. Each
    document ends with an empty-term sentinel row that also carries its doc_id and row_key.
    """
    docs_with_ids = docs.selectExpr(
        "monotonically_increasing_id() AS doc",
        "doc_id",
        f"{ROW_KEY} AS row_key",
        "text",
    )
    tokens = with_columns(
        docs_with_ids,
        **{"(position, word)": f"posexplode(concat({_WORDS}, array('')))"},
    )
    sentinel_exprs = (
        f"if(word = '', {name}, NULL) AS {name}" for name in ("doc_id", "row_key")
    )
    postings_df = tokens.selectExpr(
        f"{_TERM} AS term", "doc", "position", *sentinel_exprs
    )
    if terms is None:
        return postings_df
    filter_terms = (
        terms.select("term").union(docs.sparkSession.sql("SELECT ''")).distinct()
    )
    return _filter_postings(postings_df, materialized(filter_terms))


@dataclass(frozen=True)
class PositionalIndex:
    """Searches materialized ``postings``. Each query has a unique query_id and a ``terms`` array."""

    postings: DataFrame

    @classmethod
    def write(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Write a full index to the new directory ``path``, sorted by term for data skipping."""
        postings(docs).sortWithinPartitions("term", "doc", "position").write.parquet(
            path
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return doc, doc_id, row_key and n_words for each indexed document."""
        sentinels = self.postings.filter("term = ''")
        return sentinels.selectExpr(
            "doc", "doc_id", "row_key", "bigint(position) AS n_words"
        )

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Return query_id, doc, start and length for each exact phrase match."""
        with scratch_tables() as stored:
            probes = self._probes(queries, stored)
            anchors = self._anchors(probes, stored)
            candidates = anchors.selectExpr(
                "query_id", "doc", "anchor - offset AS start", "length"
            )
            second_rarest = probes.filter("rarity = 2")
            remaining = probes.filter("rarity > 2")
            # A rare term is a selective filter. For the remaining terms, filter by candidate document.
            postings_df = self._restricted(second_rarest.select("term"), stored)
            candidates = stored(
                _verify_candidates(candidates, second_rarest, postings_df)
            )
            postings_df = self._restricted(candidates.select("doc"), stored)
            return materialized(_verify_candidates(candidates, remaining, postings_df))

    def proximity_matches(self, queries: DataFrame, width: int) -> DataFrame:
        """Return query_id, doc and start for each ``width``-token window containing all query terms.

        Each window starts at a query term. Term order and duplicate terms are ignored.
        """
        deduped_queries = queries.selectExpr(
            "query_id", "array_distinct(terms) AS terms"
        )
        with scratch_tables() as stored:
            probes = self._probes(deduped_queries, stored)
            anchors = self._anchors(probes, stored).select("query_id", "doc", "anchor")
            blocks = (
                f"explode(sequence(anchor div {width} - 1, anchor div {width} + 1))"
            )
            lookups = with_columns(
                anchors.join(broadcast_if_small(probes), "query_id"), block=blocks
            )
            postings_df = self._restricted(anchors.select("doc"), stored)
            nearby = lookups.join(
                with_columns(postings_df, block=f"position div {width}"),
                ["doc", "block", "term"],
            )
            hits = aggregate(
                nearby.filter(f"abs(position - anchor) < {width}"),
                ["query_id", "doc", "anchor", "length"],
                hits="collect_list(struct(position, offset))",
            )
            window_hits = f"filter(hits, h -> h.position - first.position BETWEEN 0 AND {width - 1})"
            starts = f"filter(hits, first -> size(array_distinct({window_hits}.offset)) = length)"
            matches = hits.selectExpr(
                "query_id", "doc", f"explode({starts}.position) AS start"
            )
            return materialized(matches.distinct())

    def _probes(self, queries: DataFrame, stored: Materializer) -> DataFrame:
        """Return one row per query term with its offset and corpus frequency rank (1 is rarest)."""
        terms = queries.selectExpr(
            "query_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        counts = aggregate(
            self._restricted(terms.select("term"), stored), ["term"], n="count(*)"
        )
        terms_with_counts = terms.join(
            broadcast_if_small(stored(counts)), "term", "left"
        )
        rarity = f"row_number() {ordered_window(['query_id'], 'n NULLS FIRST, offset')}"
        return stored(with_columns(terms_with_counts, rarity=rarity).drop("n"))

    def _anchors(self, probes: DataFrame, stored: Materializer) -> DataFrame:
        """Return the postings of each query's rarest term, with position aliased to ``anchor``."""
        rarest = probes.filter("rarity = 1")
        postings_df = self._restricted(rarest.select("term"), stored)
        if rarest.count() <= MAX_BROADCAST_KEYS:
            matches = postings_df.join(rarest.hint("broadcast"), "term")
        else:
            matches = salted_lookup(postings_df, rarest, "term", "doc, position")
        return stored(
            matches.selectExpr(
                "query_id", "doc", "position AS anchor", "offset", "length"
            )
        )

    def _restricted(self, values: DataFrame, stored: Materializer) -> DataFrame:
        """Filter postings to the keys in single-column ``values``, allowing a few false positives."""
        return _filter_postings(self.postings, stored(values.distinct()))


def _filter_postings(postings_df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter postings without a shuffle, which would send every row of a frequent term to one task.

    ``filter_keys`` is a materialized single-column table. If it is too large to broadcast, a Bloom
    filter is used instead, and downstream joins discard the false positives.
    """
    (column,) = filter_keys.columns
    if filter_keys.count() <= MAX_BROADCAST_KEYS:
        return postings_df.join(filter_keys.hint("broadcast"), column, "left_semi")
    return narrowed(postings_df, filter_keys, column)


def _verify_candidates(
    candidates: DataFrame, probes: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Keep candidates where every term in ``probes`` occurs in ``postings_df`` at its offset."""
    join_keys = ["query_id", "doc", "start"]
    expected = candidates.join(broadcast_if_small(probes), "query_id").selectExpr(
        *join_keys, "term", "start + offset AS position"
    )
    missing = expected.join(postings_df, ["doc", "position", "term"], "left_anti")
    return candidates.join(missing, join_keys, "left_anti")
