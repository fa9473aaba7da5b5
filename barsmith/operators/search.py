"""Text search over instruments. Matching is literal and case-insensitive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    struct,
    zeroifnull,
)

from barsmith.functions.text import deletion_hashes, match_rank, substrings
from barsmith.operators.requests import validate_requests
from barsmith.plans.joins import lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.plans.ranking import top_n_per_group
from barsmith.plans.sizing import has_small_input, repartition_for_expansion
from barsmith.sources.scratch import materialize

_MATCH_RANKS = range(4)
# Substrings up to this length are indexed. Longer queries are looked up by their rarest n-gram.
_NGRAM_LENGTH = 8
# Approximate index rows per instrument and n-gram length; only used to size tasks.
_EXPANSION_PER_NGRAM_LENGTH = 60
_ALL_EXCHANGES = ""


def search_symbols(
    instruments: DataFrame, text: str, exchange: str | None = ""
) -> DataFrame:
    """Return all instruments that match ``text``, ranked by ``position`` with the best first.

    An empty exchange searches all exchanges.
    """
    if exchange:
        instruments = instruments.where(col("exchange") == exchange)
    detail_cols = ("ticker", "exchange", "description", "type")
    matches = instruments.select(
        "symbol",
        _instrument_match_rank(lower(lit(text))).alias("match_rank"),
        *detail_cols,
    ).where("match_rank IS NOT NULL")
    if not has_small_input(matches):
        matches = materialize(matches, "matches")

    # A short query matches most instruments, so number rows per rank to avoid a single-task sort.
    counts = dict(matches.groupBy("match_rank").count().collect())
    rank_offsets = lit(
        list(accumulate((counts.get(rank, 0) for rank in _MATCH_RANKS), initial=0))
    )
    position = (get(rank_offsets, "match_rank") + col("place")).cast("int")
    numbered = (
        OrderedGroups.of(matches, ["match_rank"], ["symbol"])
        .with_number("place")
        .rows()
    )
    results = numbered.select(
        "symbol", position.alias("position"), "match_rank", *detail_cols
    )
    return results.orderBy("position")


def search_symbols_batch(
    searches: DataFrame, instruments: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` matches for each row of ``searches`` (search_id, text, exchange).

    To avoid a cross join, each distinct query is equi-joined to an n-gram index of the instruments,
    built only for the required lengths. A short query is its own index key, so its matches are
    ranked and limited in the task that finds them. A long query is looked up by its rarest n-gram,
    and only those candidates are joined to their descriptions.
    """
    query_key = ["needle", "scope"]
    queries = searches.where("text IS NOT NULL").select(
        "search_id",
        lower("text").alias("needle"),
        coalesce("exchange", lit(_ALL_EXCHANGES)).alias("scope"),
    )
    # Materialize to get an accurate size: if it is small, the index need not be shuffled.
    probes = materialize(
        _with_lookup_ngram(queries.select(*query_key).distinct(), instruments)
    )

    def find_candidates(probe_subset: DataFrame) -> DataFrame:
        lengths = [
            length
            for (length,) in probe_subset.select(F.length("gram")).distinct().collect()
        ]
        return lookup_join(
            _build_ngram_index(instruments, lengths), probe_subset, ["gram", "scope"]
        )

    def get_top_matches(df: DataFrame) -> DataFrame:
        ranked = df.select(
            *query_key,
            "symbol",
            _instrument_match_rank(col("needle")).alias("match_rank"),
        )
        matches = ranked.where("match_rank IS NOT NULL")
        return top_n_per_group(
            matches, query_key, ["match_rank", "symbol"], limit, "position"
        )

    # An n-gram that is not in the ticker came from the description, so it can replace it in ranking.
    short_candidates = find_candidates(probes.where("gram = needle")).withColumn(
        "description", col("gram")
    )
    descriptions = instruments.select("symbol", "description")
    long_candidates = find_candidates(probes.where("gram <> needle")).join(
        descriptions, "symbol"
    )
    results = lookup_join(
        queries,
        get_top_matches(short_candidates).unionByName(get_top_matches(long_candidates)),
        query_key,
    )
    return results.select("search_id", "position", "symbol", "match_rank")


def suggest_symbols(
    requests: DataFrame, instruments: DataFrame, limit: int = 3
) -> DataFrame:
    """Suggest listed symbols within edit distance 1 of each unknown symbol, closest first.

    Names one edit apart become equal when at most one code point is deleted from each, so an
    equi-join on those deletion variants finds every candidate.
    """
    requested_names = validate_requests(requests).selectExpr(
        "request_id", "symbol AS name"
    )
    listed_symbols = instruments.selectExpr("symbol AS suggestion")
    unknown_names = (
        requested_names.where("NOT endswith(name, '!')")
        .select("name")
        .distinct()
        .join(instruments.selectExpr("symbol AS name"), "name", "left_anti")
    )

    def with_variants(df: DataFrame, col_name: str) -> DataFrame:
        return df.withColumn("variant", explode(deletion_hashes(lower(col_name))))

    fuzzy_matches = (
        with_variants(unknown_names, "name")
        .join(with_variants(listed_symbols, "suggestion"), "variant")
        .selectExpr(
            "name",
            "suggestion",
            "levenshtein(lower(name), lower(suggestion)) AS distance",
        )
        .where("distance <= 1")
        .distinct()
    )
    top_matches = top_n_per_group(
        fuzzy_matches, ["name"], ["distance", "suggestion"], limit, "position"
    )
    suggestions = lookup_join(requested_names, top_matches, ["name"])
    return suggestions.select(
        "request_id", "position", "name", "suggestion", "distance"
    )


def _instrument_match_rank(query: Column) -> Column:
    return match_rank(query, col("ticker"), col("description"))


def _ngrams(lengths: Iterable[int]) -> Column:
    """Return the distinct n-grams of the given lengths in an instrument's ticker or description."""
    texts = lower("ticker"), lower(coalesce("description", lit("")))
    ngrams = (
        substrings(text, n) if n else lit([""]) for n in lengths for text in texts
    )
    return array_distinct(concat(array().cast("array<string>"), *ngrams))


def _build_ngram_index(instruments: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Build an inverted index (gram, scope, symbol, ticker) of n-grams of the given lengths."""
    scopes = array_distinct(array("exchange", lit(_ALL_EXCHANGES)))
    texts = instruments.select(
        "symbol", "ticker", "description", scopes.alias("scopes")
    )
    return (
        repartition_for_expansion(texts, 1 + _EXPANSION_PER_NGRAM_LENGTH * len(lengths))
        .select("symbol", "ticker", "scopes", explode(_ngrams(lengths)).alias("gram"))
        .select("gram", explode("scopes").alias("scope"), "symbol", "ticker")
    )


def _with_lookup_ngram(queries: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the lookup key ``gram``: the query text if it is short, otherwise its rarest n-gram."""
    query_ngrams = array_distinct(substrings(col("needle"), _NGRAM_LENGTH))
    is_short = F.length("needle") <= _NGRAM_LENGTH
    instrument_ngrams = instruments.select(
        explode(_ngrams([_NGRAM_LENGTH])).alias("gram")
    )
    ngram_counts = instrument_ngrams.groupBy("gram").count()
    rarest_ngrams = (
        queries.where(~is_short)
        .withColumn("gram", explode(query_ngrams))
        .join(ngram_counts, "gram", "left")
        .groupBy(*queries.columns)
        .agg(F.min(struct(zeroifnull("count"), "gram"))["gram"].alias("gram"))
    )
    return (
        queries.where(is_short)
        .withColumn("gram", col("needle"))
        .unionByName(rarest_ngrams)
    )
