"""Match texts against prioritized keyword rules.

Spark has no multi-pattern search: a ``CASE`` over a few hundred ``contains`` conditions scans each text once
per keyword. A rule table within the size limit is therefore compiled into an Aho-Corasick automaton, which
scans each distinct text of an Arrow batch once and needs no shuffle. Larger tables fall back to joins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, expr

from platewatch.functions.columns import (
    array_of,
    with_exprs,
    literal,
    named,
    is_in,
    select_exprs,
)
from platewatch.functions.text import WORD_CHARACTERS
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.storage.scratch import checkpoint

# Up to this many rules, a plain CASE expression finds the top match faster than a Python UDF.
MAX_INLINED_RULES = 20
# Maximum number of rules to compile into an automaton and send to the executors.
MAX_COMPILED_RULES = 50_000
# Prefix length the join fallback uses to look up candidate keyword lengths at each text position.
ANCHOR_LENGTH = 6


class KeywordRules:
    """Rules from a ``(rule_id, rule_set, keyword, label)`` table. Within a set, the lowest id takes precedence."""

    def __init__(
        self, table: DataFrame, max_compiled: int = MAX_COMPILED_RULES
    ) -> None:
        self.table = table.select("rule_id", "rule_set", "label", "keyword")
        self._most_compiled = max_compiled
        self._most_inlined = min(max_compiled, MAX_INLINED_RULES)

    def of(self, *rule_sets: str) -> KeywordRules:
        """Return only the rules in the given rule sets."""
        return KeywordRules(
            self.table.filter(is_in("rule_set", rule_sets)), self._most_compiled
        )

    def without(self, *rule_sets: str) -> KeywordRules:
        """Return all rules except those in the given rule sets."""
        return KeywordRules(
            self.table.filter(f"NOT {is_in('rule_set', rule_sets)}"),
            self._most_compiled,
        )

    def with_winner(self, df: DataFrame, text_expr: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the label of the matching rule with the lowest id, or null if none matches."""
        rules = self.table.limit(self._most_inlined + 1).collect()
        if not 0 < len(rules) <= self._most_inlined:
            return with_exprs(
                self.with_hits(df, text_expr, "_hits"),
                **{output_col: "get(_hits, 0).label"},
            ).drop("_hits")
        cases = [
            f"WHEN contains(_text, {literal(rule.keyword)}) THEN {literal(rule.label)}"
            for rule in sorted(rules)
        ]
        return with_exprs(
            with_exprs(df, _text=f"lower({text_expr})"),
            **{output_col: f"CASE {' '.join(cases)} END"},
        ).drop("_text")

    def with_hits(
        self,
        df: DataFrame,
        text_expr: str,
        output_col: str,
        *,
        whole_words: bool = False,
    ) -> DataFrame:
        """Add ``output_col`` with the ``(rule_id, rule_set, label)`` of every matching rule, sorted by id.

        A rule matches if its keyword is a literal substring of the lowercased ``text_expr``, even inside a word.
        With ``whole_words``, the keyword must not be adjacent to a letter or digit. The array is null or empty if
        no rule matches.
        """
        rules_df = self.table
        search_expr = f"lower({text_expr})"
        if whole_words:
            rules_df = with_exprs(rules_df, keyword=_mark_word_boundaries("keyword"))
            search_expr = _mark_word_boundaries(search_expr)
        rules = rules_df.limit(self._most_compiled + 1).collect()
        if len(rules) <= self._most_compiled:
            return df.withColumn(
                output_col, _build_automaton_matcher(rules)(expr(search_expr))
            )
        hashed_df = with_exprs(with_exprs(df, _text=search_expr), _digest="md5(_text)")
        hits_df = checkpoint(
            _match_with_joins(
                checkpoint(hashed_df.select("_digest", "_text").distinct()),
                rules_df,
                output_col,
            )
        )
        return join_lookups(
            hashed_df.drop("_text"), Lookup(hits_df, ["_digest"]), spread_by=df.columns
        ).drop("_digest")


def winner(hits_col: str, rule_set: str) -> str:
    """Build a SQL expression for the label of the first matching rule in ``rule_set``, or null if none matches."""
    return f"get({hits_col}.label, CAST(array_position({hits_col}.rule_set, {literal(rule_set)}) AS INT) - 1)"


def _mark_word_boundaries(text_expr: str) -> str:
    """Wrap the text and each separator in a sentinel, so that a substring search matches only whole words.

    The sentinel is an uppercase letter, which cannot occur in lowercased text.
    """
    return f"concat('X', regexp_replace({text_expr}, r'[^{WORD_CHARACTERS}]', 'X$0X'), 'X')"


def _build_automaton_matcher(rules: list[Row]) -> Callable[[Column], Column]:
    rules = sorted(rules)
    hit_type = pa.struct(
        [("rule_id", pa.int64()), ("rule_set", pa.string()), ("label", pa.string())]
    )
    hits = pa.array(
        [(rule.rule_id, rule.rule_set, rule.label) for rule in rules], hit_type
    )
    indices_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        indices_by_keyword[rule.keyword].append(index)
    always_matching = frozenset(indices_by_keyword.pop("", ()))
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in indices_by_keyword.items():
        automaton.add_word(keyword, rule_indices)
    automaton.make_automaton()

    def find_rule_indices(text: str) -> list[int]:
        matches = automaton.iter(text) if len(automaton) else ()
        return sorted(
            always_matching.union(*[rule_indices for _, rule_indices in matches])
        )

    @arrow_udf("array<struct<rule_id: bigint, rule_set: string, label: string>>")
    def keyword_hits(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        distinct_texts = encoded.dictionary.to_numpy(zero_copy_only=False)
        hit_indices = pa.array(
            [find_rule_indices(text) for text in distinct_texts], pa.list_(pa.int32())
        )
        return pa.ListArray.from_arrays(
            hit_indices.offsets, hits.take(hit_indices.values)
        ).take(encoded.indices)

    return keyword_hits


def _match_with_joins(
    texts_df: DataFrame, rules_df: DataFrame, output_col: str
) -> DataFrame:
    """Match keywords with two many-to-one lookups, avoiding join fan-out across rules that only share a prefix."""
    anchored_df = with_exprs(rules_df, _anchor=f"left(keyword, {ANCHOR_LENGTH})")
    anchor_lengths, max_length = anchored_df.selectExpr(
        "collect_set(length(_anchor))", "max(length(keyword))"
    ).first()
    lengths_df = checkpoint(
        anchored_df.groupBy("_anchor").agg(
            *named(_lengths="collect_set(length(keyword))")
        )
    )
    keyword_rules_df = checkpoint(
        rules_df.groupBy("keyword").agg(
            *named(_rules="collect_list(struct(rule_id, rule_set, label))")
        )
    )

    substrings_expr = f"transform(sequence(0, length(_text)), at -> substring(_text, at + 1, {max_length}))"
    substrings_df = select_exprs(
        texts_df, "_digest", _onwards=f"explode({substrings_expr})"
    )
    prefixes_df = with_exprs(
        substrings_df,
        _anchor=f"explode(transform({array_of(anchor_lengths)}, width -> left(_onwards, width)))",
    )
    with_lengths_df = join_lookups(
        prefixes_df, Lookup(lengths_df, ["_anchor"]), spread_by=["_digest"]
    )
    candidates_df = checkpoint(
        select_exprs(
            with_lengths_df,
            "_digest",
            keyword="explode(transform(_lengths, n -> left(_onwards, n)))",
        ).distinct()
    )
    matched_df = join_lookups(
        candidates_df, Lookup(keyword_rules_df, ["keyword"]), spread_by=["_digest"]
    ).filter("_rules IS NOT NULL")
    return matched_df.groupBy("_digest").agg(
        *named(**{output_col: "sort_array(flatten(collect_list(_rules)))"})
    )
