"""Group unclassified recall reasons into themes, as starting points for new rules.

A candidate keyword is a short phrase that occurs mostly in unclassified reasons, so a rule on it would
have little effect on existing classes. Each reason is assigned the theme of its top-ranked candidate.
Misspellings of a known keyword rank first and share one theme. Phrases used by several agencies rank next,
because they describe a problem rather than one agency's wording of it.

Assignment runs in two passes. Phrases spread across many first-pass themes, such as 'the firm acted', are
boilerplate and are removed before the second pass. Reason texts are not truncated.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import (
    array_of,
    with_pushdown_barrier,
    with_exprs,
    named,
    is_in,
    select_exprs,
)
from platewatch.functions.numbers import sum_or_zero
from platewatch.functions.text import word_ngrams
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.operators.picking import weighted_mode
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import SOURCES, stage_recalls
from platewatch.staging.widths import UNLIMITED_WIDTHS
from platewatch.storage.scratch import checkpoint, materialize
from platewatch.taxonomy.reasons import HAZARD_SETS, UNCLASSIFIED, classify_reasons

MAX_PHRASE_WORDS = 3
MIN_PHRASE_LENGTH = 4
# Minimum fraction of the recalls matching a candidate keyword that must be unclassified.
MIN_PRECISION = 0.6
# Minimum number of distinct reasons for a multi-word phrase to count as a collocation.
MIN_REASONS_PER_PHRASE = 3
# Shorter keywords are within one edit of too many ordinary words for reliable misspelling detection.
MIN_MISSPELLING_LENGTH = 6
KEYWORDS_PER_THEME = 5
# A phrase is boilerplate if its effective number of themes (inverse Simpson index) exceeds this.
MAX_SPREAD = 2.5
# A multi-word phrase counts as one term if it occurs in at least this fraction of the reasons with one of its words.
MIN_COHESION = 0.8

NO_THEME = "(no distinctive phrase)"
# The keywords of this theme are candidates for the cue rules, since the allergen itself has a rule already.
UNCUED_ALLERGEN = "(allergen named without a labelling cue)"
RARE_WORDINGS = "(one-off wordings)"
RARE_MISSPELLINGS = "(one-off misspellings)"

# Tokenize into runs of letters and separators other than a single space. Phrases must not span those separators.
_TOKENS = r"regexp_extract_all(lower(ReasonForRecall), r'\p{L}+|(?! \p{L})\P{L}+', 0)"
_IS_ALPHABETIC_PHRASE = r"Phrase RLIKE r'^(\p{L}++ ?)++\z'"


def _explode_phrases(reasons: DataFrame) -> DataFrame:
    """Explode ``Phrases`` into one row per reason and phrase."""
    return with_exprs(reasons, Phrase="explode(Phrases)").drop("Phrases")


def _score_candidate_phrases(reasons: DataFrame) -> DataFrame:
    agg_exprs = named(
        Unclassified=sum_or_zero("Recalls", "IsUnclassified"),
        Precision=f"{sum_or_zero('Recalls', 'IsUnclassified')} / sum(Recalls)",
        Reasons="count_if(IsUnclassified)",
        Agencies="bit_count(bit_or(if(IsUnclassified, SourceBits, 0)))",
    )
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    has_edge_stop_word = " OR ".join(
        is_in(f"substring_index(Phrase, ' ', {side})", stop_words) for side in (1, -1)
    )
    is_usable = f"length(Phrase) >= {MIN_PHRASE_LENGTH} AND NOT ({has_edge_stop_word}) AND {_IS_ALPHABETIC_PHRASE}"
    phrase_stats = _explode_phrases(reasons).groupBy("Phrase").agg(*agg_exprs)
    words_covered = f"Unclassified * if(Reasons >= {MIN_REASONS_PER_PHRASE}, size(split(Phrase, ' ')), 1)"
    candidates = phrase_stats.filter(
        f"if(Precision >= {MIN_PRECISION}, {is_usable}, false)"
    )
    return with_exprs(candidates, Strength=f"{words_covered} * Precision * Precision")


def _with_themes(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each candidate's ``Theme``: the keyword it misspells (edit distance 1), or else the phrase itself.

    Strings one edit apart match after deleting at most one character from each, so an equi-join on their
    deletion variants finds all such pairs.
    """

    def explode_deletion_variants(column: str) -> str:
        delete_char = f"at -> overlay({column} PLACING '' FROM at FOR 1)"
        return f"explode(array_distinct(transform(sequence(1, length({column}) + 1), {delete_char})))"

    keywords = rules.filter(f"length(keyword) >= {MIN_MISSPELLING_LENGTH}")
    (max_length,) = keywords.selectExpr("coalesce(max(length(keyword)), 0)").first()
    misspellings = (
        select_exprs(
            candidates.filter(f"length(Phrase) <= {max_length + 1}"),
            "Phrase",
            Variant=explode_deletion_variants("Phrase"),
        )
        .join(
            select_exprs(
                keywords,
                "rule_id",
                "keyword",
                Variant=explode_deletion_variants("keyword"),
            ),
            "Variant",
        )
        .filter("levenshtein(Phrase, keyword) = 1 AND NOT contains(Phrase, keyword)")
        .groupBy("Phrase")
        .agg(*named(Meant="min_by(keyword, rule_id)"))
    )
    return with_exprs(
        candidates.join(misspellings, "Phrase", "left"),
        Theme="coalesce(Meant || ' (misspelt)', Phrase)",
    )


def _get_distinct_reasons(feeds: Feeds) -> DataFrame:
    """Return the distinct reasons, each with a hash key ``Reason``, its ``Phrases`` and its classification."""
    source_bit = f"shiftleft(1, int(array_position({array_of(SOURCES)}, Source)))"
    recalls = with_pushdown_barrier(stage_recalls(feeds), "ReasonForRecall").filter(
        "ReasonForRecall IS NOT NULL"
    )
    reason_stats = recalls.groupBy("ReasonForRecall").agg(
        *named(Recalls="count(*)", SourceBits=f"bit_or({source_bit})")
    )
    classified = classify_reasons(
        feeds.spread(reason_stats, "ReasonForRecall"), feeds.keyword_rules
    )
    with_allergen = feeds.keyword_rules.of("allergen").with_winner(
        classified, "ReasonForRecall", "Allergen"
    )
    reasons = select_exprs(
        with_exprs(with_allergen, Tokens=_TOKENS),
        *reason_stats.columns,
        "RecallSubgroup",
        "Allergen",
        Reason="md5(ReasonForRecall)",
        IsUnclassified=f"RecallCategory = '{UNCLASSIFIED}'",
        Phrases=word_ngrams("Tokens", MAX_PHRASE_WORDS),
    )
    return materialize(reasons, "reasons")


def _select_best_themes(matches: DataFrame) -> DataFrame:
    """Return the top-ranked theme and all ``Candidates`` for each unclassified reason that matches a candidate."""
    sort_key = "struct(Meant IS NULL, -Agencies, -Strength, length(Phrase), Phrase)"
    agg_exprs = named(
        Choice=f"min_by(Theme, {sort_key})",
        Candidates="collect_list(struct(Phrase, Theme AS Names, Unclassified))",
    )
    return matches.filter("IsUnclassified").groupBy("Reason").agg(*agg_exprs)


def _filter_boilerplate(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the phrases that meet the topic spread and cohesion thresholds. Misspellings are always kept."""
    topics = with_exprs(
        matches.join(_select_best_themes(matches), "Reason", "left"),
        Topic="coalesce(Choice, RecallSubgroup)",
    )
    topic_counts = topics.groupBy("Phrase", "Topic").count().groupBy("Phrase")
    scored = candidates.join(
        topic_counts.agg(*named(Spread="pow(sum(count), 2) / sum(pow(count, 2))")),
        "Phrase",
    )
    topic_specific = checkpoint(
        scored.filter(f"Spread <= {MAX_SPREAD} OR Meant IS NOT NULL")
    )
    word_lookup = Lookup(
        select_exprs(topic_specific, Word="Phrase", WordReasons="Reasons"), ["Word"]
    )
    per_word = join_lookups(
        with_exprs(topic_specific, Word="explode(split(Phrase, ' '))"),
        word_lookup,
        spread_by=["Phrase"],
    )
    return (
        per_word.filter(f"Reasons >= {MIN_COHESION} * WordReasons OR Meant IS NOT NULL")
        .select("Phrase")
        .distinct()
    )


def _assign_themes(feeds: Feeds) -> DataFrame:
    """Return each unclassified reason with its ``Candidates``, ``Choice`` and ``Theme`` (one-off choices are merged)."""
    reasons = _get_distinct_reasons(feeds)
    candidates = checkpoint(
        _with_themes(
            checkpoint(_score_candidate_phrases(reasons)),
            feeds.keyword_rules.of(*HAZARD_SETS).table,
        )
    )
    reason_phrases = _explode_phrases(
        reasons.select("Reason", "IsUnclassified", "RecallSubgroup", "Phrases")
    )
    matches = checkpoint(
        join_lookups(
            reason_phrases, Lookup(candidates, ["Phrase"]), spread_by=["Reason"]
        ).filter("Theme IS NOT NULL")
    )
    content_lookup = Lookup(
        checkpoint(
            with_exprs(_filter_boilerplate(candidates, matches), IsContent="true")
        ),
        ["Phrase"],
    )
    best_themes = _select_best_themes(
        join_lookups(matches, content_lookup, spread_by=["Reason"]).filter("IsContent")
    )

    unclassified = reasons.filter("IsUnclassified").join(best_themes, "Reason", "left")
    choice_expr = f"""CASE
        WHEN Allergen IS NOT NULL AND NOT endswith(Choice, '(misspelt)') THEN '{UNCUED_ALLERGEN}'
        ELSE coalesce(Choice, '{NO_THEME}') END"""
    assigned = checkpoint(
        select_exprs(
            unclassified, "ReasonForRecall", "Recalls", "Candidates", Choice=choice_expr
        )
    )
    size_lookup = Lookup(
        checkpoint(assigned.groupBy("Choice").agg(*named(Reasons="count(*)"))),
        ["Choice"],
    )
    theme_expr = f"""CASE
        WHEN Reasons > 1 OR startswith(Choice, '(') THEN Choice
        WHEN endswith(Choice, '(misspelt)') THEN '{RARE_MISSPELLINGS}'
        ELSE '{RARE_WORDINGS}' END"""
    return with_exprs(
        join_lookups(assigned, size_lookup, spread_by=["ReasonForRecall"]),
        Theme=theme_expr,
    ).drop("Reasons")


def _get_theme_keywords(assigned: DataFrame) -> DataFrame:
    """Return the top candidate keywords for each theme.

    Phrases that name the theme come first, then others that recur mainly in it, each ranked by recall count.
    """
    candidates = assigned.selectExpr("Theme", "Choice", "Recalls", "inline(Candidates)")
    agg_exprs = named(
        Recalls=sum_or_zero("Recalls"),
        Reasons="count(*)",
        IsName="bool_or(Names = Choice)",
    )
    phrase_stats = candidates.groupBy("Theme", "Phrase", "Unclassified").agg(*agg_exprs)
    representative = phrase_stats.filter(
        f"IsName OR 2 * Recalls > Unclassified AND Reasons >= {MIN_REASONS_PER_PHRASE}"
    )
    rank_expr = "row_number() OVER (PARTITION BY Theme ORDER BY IsName DESC, Recalls DESC, length(Phrase), Phrase)"
    top_phrases = with_exprs(representative, Place=rank_expr).filter(
        f"Place <= {KEYWORDS_PER_THEME}"
    )
    keyword_list_expr = (
        "array_join(sort_array(collect_list(struct(Place, Phrase))).Phrase, ', ')"
    )
    return top_phrases.groupBy("Theme").agg(*named(CandidateKeywords=keyword_list_expr))


def unclassified_reason_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per theme, largest first, with its candidate keywords, counts and most common reason."""
    assigned = checkpoint(_assign_themes(Feeds(spark, data_dir, UNLIMITED_WIDTHS)))
    agg_exprs = named(
        Reasons="count(*)",
        Recalls=sum_or_zero("Recalls"),
        ExampleReason=weighted_mode("ReasonForRecall", "Recalls"),
    )
    themes = _get_theme_keywords(assigned).join(
        assigned.groupBy("Theme").agg(*agg_exprs), "Theme", "right"
    )
    return themes.orderBy(["Recalls", "Theme"], ascending=[False, True])


def unclassified_reasons_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unclassified reason with its theme, to show what a new rule would need to match."""
    return _assign_themes(Feeds(spark, data_dir, UNLIMITED_WIDTHS)).select(
        "Theme", "ReasonForRecall", "Recalls"
    )
