"""Finding secrets by linking the parts of a credential, in built-in expressions only.

A credential has up to three parts: who (an identifier), the proof (a secret) and where (an
endpoint). Strong patterns are reported wherever they match. Weak ones, such as a user name, a URL
or a random-looking string, are harmless alone and count only with a complement in their scope.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from barsmith.llm.corpus import deduplicate_by_id, select_texts
from barsmith.sources.scratch import materialize


class Rule(NamedTuple):
    """A kind of part: the leftmost non-overlapping matches of ``pattern`` that hold ``check``.

    A text is searched only if it has one of the ``marks``, which are far cheaper to look for. Every
    identifier and endpoint has one of the usual three, so nothing can be linked without them.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    check: str = ""
    marks: tuple[str, ...] = (":", "=", "AKIA")


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"

RULES = (
    Rule(
        "assign",
        "secret",
        True,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        check=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{8}}",
    ),
    Rule("access", "identifier", True, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", "secret", True, r"[0-9a-f]{32,}", marks=("",)),
    Rule(
        "account",
        "identifier",
        False,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}[A-Za-z0-9@_.-]+",
    ),
    Rule(
        "passphrase",
        "secret",
        False,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|token){_ASSIGNMENT_PATTERN}[^\s"',;]+""",
    ),
    Rule(
        "random",
        "secret",
        False,
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        check=r"^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])(?=[^0-9]*+[0-9])",
    ),
    Rule("userinfo", "secret", False, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
    Rule(
        "endpoint",
        "endpoint",
        False,
        rf"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,15}}+://[^\s"'<>]+"""
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[a-z0-9_.:/-]+)",
    ),
)
STRONG_KINDS = tuple(rule.kind for rule in RULES if rule.strong)

# A scope ends at a blank line, a "[section]" line or a "---" line.
_SCOPE_END = Rule(
    "scope", "scope", False, r"\n[\x20\t\r]*+(?:\[[^\]\n]*+\]|---)?\r?(?=\n)"
)
# Overlaps are searched in cells of this many characters. The size has no effect on the result.
_BIN_CHARS = 256


def find_credential_parts(docs: DataFrame) -> DataFrame:
    """One row per reported part: ``doc_id, kind, role, start, end, strong, linked``.

    Positions count code points, with the end exclusive; the secrets themselves are not returned.
    A secret is ``linked`` with an identifier or endpoint, and they with it, if both lie in one
    scope, however far apart. A weak part that overlaps a strong one is the same finding, and is
    dropped. Null and repeated ids are treated as ``corpus.identified`` says.
    """
    return _find_reported_parts(select_texts(deduplicate_by_id(docs))).drop("rank")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``spans`` of its ``credential_parts``, by start and rule order.

    Every document has a row; clean, empty and null texts have no spans.
    """
    docs = select_texts(deduplicate_by_id(docs))
    span = struct("start", "rank", "end", "kind", "role", "strong", "linked")
    parts = _find_reported_parts(docs)
    found = parts.groupBy("doc_id").agg(sort_array(collect_list(span)).alias("spans"))
    spans = coalesce(transform("spans", lambda one: one.dropFields("rank")), array())
    return (
        docs.select("doc_id").join(found, "doc_id", "left").withColumn("spans", spans)
    )


def _find_reported_parts(docs: DataFrame) -> DataFrame:
    parts = materialize(_find_scoped_parts(docs), "credential-parts")
    own, other = col("own"), col("other")
    complementary = (own.role == "secret") != (other.role == "secret")
    # The path of a URL often looks random, which does not make it that URL's secret.
    in_path = complementary & ((own.kind == "random") | (other.kind == "random"))
    covered = other.strong & (own.role != "endpoint")
    judged = (
        _join_overlapping_parts(parts)
        .groupBy("doc_id", "own")
        .agg(count_if(in_path).alias("in_path"), bool_or(covered).alias("covered"))
        .withColumn("linked", own.complements > col("in_path"))
    )
    reported = judged.where(own.strong | (col("linked") & ~col("covered")))
    return reported.select("doc_id", "own.*", "linked").drop("complements")


def _join_overlapping_parts(parts: DataFrame) -> DataFrame:
    """Each part (``own``) once with each of its scope that overlaps it (``other``), itself too.

    The interval join is an equi-join on cells of characters. A cell holds a bounded number of
    parts, so the work is linear even for a text that is nothing but keys.
    """
    part = struct("rank", "kind", "role", "start", "end", "strong", "complements")

    def cell_of(position: Column) -> Column:
        return floor(position / _BIN_CHARS)

    def in_cells(name: str) -> DataFrame:
        cells = sequence(cell_of(col("start")), cell_of(col("end") - 1))
        return parts.select(
            "doc_id", "scope", explode(cells).alias("cell"), part.alias(name)
        )

    own, other = col("own"), col("other")
    start = greatest(own.start, other.start)
    end = least(own.end, other.end)
    pairs = in_cells("own").join(in_cells("other"), ["doc_id", "scope", "cell"])
    return pairs.where((start < end) & (col("cell") == cell_of(start)))


def _find_scoped_parts(docs: DataFrame) -> DataFrame:
    """The candidates of all rules, with positions, scope and the number of ``complements`` in it.

    SQL gives no positions for repeated matches, so they are summed from the lengths of the
    matches and of the gaps between them. Only those lengths are shuffled, never the text.
    """
    matches = concat(
        *(_match_rule(rule, rank) for rank, rule in enumerate((*RULES, _SCOPE_END)))
    )
    in_order = Window.partitionBy("doc_id", "rank").orderBy("number")
    by_position = Window.partitionBy("doc_id").orderBy("start")
    is_scope_end = col("kind") == _SCOPE_END.kind
    in_scope = Window.partitionBy("doc_id", "scope")
    is_secret = col("role") == "secret"
    secrets = count_if(is_secret).over(in_scope)
    others = count_if(~is_secret).over(in_scope)
    return (
        docs.select("doc_id", inline(matches))
        .repartition("doc_id")
        .withColumn("end", F.sum(col("gap") + col("length")).over(in_order))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_end).over(by_position))
        .where(col("valid") & ~is_scope_end)
        .select("doc_id", "scope", "rank", "kind", "role", "start", "end", "strong")
        .withColumn("complements", when(is_secret, others).otherwise(secrets))
    )


def _match_rule(rule: Rule, rank: int) -> Column:
    text, pattern = col("text"), lit(rule.pattern)

    def describe(pair: Column, number: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule.strong).alias("strong"),
            number.alias("number"),
            length(pair.gap).alias("gap"),
            length(pair.found).alias("length"),
            pair.found.rlike(rule.check).alias("valid"),
        )

    found = regexp_extract_all(text, pattern, 0)
    gaps = split(text, pattern)
    pairs = arrays_zip(found.alias("found"), gaps.alias("gap"))
    described = transform(
        F.filter(pairs, lambda pair: pair.found.isNotNull()), describe
    )
    marked = reduce(or_, map(text.contains, rule.marks))
    return when(marked & text.rlike(rule.pattern), described).otherwise(array())
