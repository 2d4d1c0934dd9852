"""Record linkage between outbreaks and the US recalls they probably triggered.

The feeds share no identifier, so matching is heuristic. A recall is a candidate if it matches the outbreak's
pathogen, mentions one of its foods, starts in or shortly after the onset month, and is not known to have
been distributed only elsewhere. Candidates are ranked by location match, then by earliest date. Each outbreak
links to at most one recall to avoid double-counting illnesses. Text fields are read without truncation.

To avoid joining each outbreak to all its candidates, recalls are first reduced to the earliest per
pathogen, food, month and area. Each outbreak then looks up only the few keys that apply to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import (
    array_of,
    with_pushdown_barrier,
    collection_literal,
    with_exprs,
    named,
    select_exprs,
)
from platewatch.functions.numbers import sum_or_zero
from platewatch.functions.text import strip_whitespace, words
from platewatch.insights.us_states import STATE_CODES
from platewatch.operators.keywords import KeywordRules
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.operators.numbering import number_by_position
from platewatch.operators.picking import first_rows
from platewatch.reports.outbreaks import HEALTH_MEASURES
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import FEED_ORDER, IS_US_SOURCE, stage_recalls
from platewatch.staging.widths import UNLIMITED_WIDTHS
from platewatch.storage.scratch import checkpoint
from platewatch.taxonomy.reasons import with_pathogen
from platewatch.warehouse.model import DerivedWarehouse

MAX_LAG_MONTHS = 3
# Ordered from strongest to weakest location match.
LOCATION_MATCH_LEVELS = ("same state", "nationwide", "not stated")

_BLOCKING_KEYS = ["Agent", "Food", "MonthNumber"]
_RECALL_COLUMNS = ("RecallKey", "RecallID", "Source", "RecallDate")
_STATE_CODE_LOOKUP = {
    spelling.upper(): code
    for name, code in STATE_CODES.items()
    for spelling in (name, code)
}
_STATE_PATTERN = rf"\b(?:[A-Z]{{2}}|(?i:{'|'.join(STATE_CODES)}))\b"


def _normalize_text(text: str) -> str:
    return f"array_join({words(text)}, ' ')"


def _with_state_codes(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "StateCodes", collection_literal(_STATE_CODE_LOOKUP, "map<string,string>")
    )


def _build_outbreak_search_keys(
    outbreak_facts: DataFrame, rules: KeywordRules
) -> DataFrame:
    """Return one row per outbreak, food and candidate recall month."""
    outbreaks = first_rows(outbreak_facts, ["OutbreakID"], ["HealthImpactKey"])
    valid_outbreaks = outbreaks.filter(
        "Year IS NOT NULL AND Month BETWEEN 1 AND 12 AND FoodVehicle IS NOT NULL"
    )
    # Foods are semicolon-delimited. Text after a comma is only a qualifier, so it is dropped.
    foods = (
        "transform(split(FoodVehicle, ';'), item -> "
        + _normalize_text("substring_index(item, ',', 1)")
        + ")"
    )
    outbreak_foods = select_exprs(
        _with_state_codes(with_pathogen(valid_outbreaks, rules, "Pathogen", "Agent")),
        "HealthImpactKey",
        "OutbreakID",
        "Agent",
        *HEALTH_MEASURES,
        Onset="Year * 12 + Month",
        StateCode=f"try_element_at(StateCodes, upper({strip_whitespace('State')}))",
        Food=f"explode(nvl2(Agent, array_distinct(array_remove({foods}, '')), NULL))",
    )
    return with_exprs(
        outbreak_foods,
        MonthNumber=f"explode(sequence(Onset, Onset + {MAX_LAG_MONTHS}))",
    )


def _get_pathogen_recalls(recalls: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return pathogen-related recalls with their product tokens (``Words``) and distribution ``Areas``."""
    tagged_recalls = with_pushdown_barrier(
        with_pathogen(recalls, rules, "ReasonForRecall", "Agent"), "Agent"
    )
    state_matches = f"regexp_extract_all(DistributionScope, r'{_STATE_PATTERN}', 0)"
    states = f"array_compact(transform({state_matches}, spelling -> try_element_at(StateCodes, upper(spelling))))"
    areas = """CASE
        WHEN DistributionScope ILIKE '%nationwide%' THEN array_append(States, 'nationwide')
        WHEN size(States) > 0 THEN States
        ELSE array('not stated') END"""
    return select_exprs(
        with_exprs(
            _with_state_codes(tagged_recalls.filter("Agent IS NOT NULL")),
            States=f"array_distinct({states})",
        ),
        *_RECALL_COLUMNS,
        "Agent",
        MonthNumber="year(RecallDate) * 12 + month(RecallDate)",
        Words=words("coalesce(Description, ProductText)"),
        Areas=f"array_append({areas}, 'anywhere')",
    )


def _get_candidate_recalls(
    pathogen_recalls: DataFrame, search_keys: DataFrame
) -> DataFrame:
    """Return the earliest recall per outbreak blocking key (pathogen, food, month) and distribution area.

    Product n-grams with the same word count as an outbreak food are equi-joined, so each matches at most one row.
    """
    distinct_keys = checkpoint(
        select_exprs(search_keys, *_BLOCKING_KEYS, IsSought="true").distinct()
    )
    (ngram_sizes,) = distinct_keys.selectExpr(
        "collect_set(size(split(Food, ' ')))"
    ).first()
    ngram_exprs = [
        f"transform(Words, (word, at) -> array_join(slice(Words, at + 1, {n}), ' '))"
        for n in ngram_sizes or [1]
    ]
    ngrams_df = with_exprs(
        pathogen_recalls,
        Food=f"explode(array_distinct(concat({', '.join(ngram_exprs)})))",
    ).drop("Words")
    matched_df = join_lookups(
        ngrams_df, Lookup(distinct_keys, _BLOCKING_KEYS), spread_by=["RecallKey"]
    ).filter("IsSought")
    recall_areas = select_exprs(
        matched_df, *_BLOCKING_KEYS, *_RECALL_COLUMNS, Area="explode(Areas)"
    )
    return first_rows(
        recall_areas, [*_BLOCKING_KEYS, "Area"], ["RecallDate", "RecallKey"]
    )


def link_outbreaks(
    outbreak_facts: DataFrame, recalls: DataFrame, rules: KeywordRules
) -> DataFrame:
    """Match each outbreak to its best candidate in the staged, keyed ``recalls``, dropping unmatched outbreaks."""
    search_keys = checkpoint(_build_outbreak_search_keys(outbreak_facts, rules))
    candidates = Lookup(
        checkpoint(
            _get_candidate_recalls(
                checkpoint(_get_pathogen_recalls(recalls, rules)), search_keys
            )
        ),
        [*_BLOCKING_KEYS, "Area"],
    )
    areas = "array(StateCode, 'nationwide', nvl2(StateCode, 'not stated', 'anywhere'))"
    probe_df = search_keys.selectExpr("*", f"posexplode({areas}) AS (Weakness, Area)")
    matched_df = join_lookups(
        probe_df, candidates, spread_by=["HealthImpactKey"]
    ).filter("RecallKey IS NOT NULL")
    return select_exprs(
        first_rows(
            matched_df,
            ["HealthImpactKey"],
            ["Weakness", "RecallDate", "RecallKey", "Food"],
        ),
        "HealthImpactKey",
        "OutbreakID",
        *_RECALL_COLUMNS,
        Pathogen="Agent",
        Food="Food",
        MonthsAfterOnset="MonthNumber - Onset",
        PlaceEvidence=f"{array_of(LOCATION_MATCH_LEVELS)}[Weakness]",
        **{measure: measure for measure in HEALTH_MEASURES},
    )


def outbreak_recall_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food-borne outbreak that probably triggered a US recall, with the recall and match evidence."""
    feeds = Feeds(spark, data_dir, UNLIMITED_WIDTHS)
    # US feeds sort first in feed order, so numbering them alone yields the same surrogate keys as in the star schema.
    actions = {
        "outbreaks": lambda: DerivedWarehouse(feeds).table("fact_health_impact"),
        "recalls": lambda: number_by_position(
            stage_recalls(feeds).filter(IS_US_SOURCE), "RecallKey", FEED_ORDER
        ),
    }
    results = run_concurrently(spark, actions)
    return link_outbreaks(results["outbreaks"], results["recalls"], feeds.keyword_rules)


def recall_health_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate illnesses, hospitalisations and deaths per linked recall, using the same keys as ``fact_recalls``."""
    per_recall = outbreak_recall_links(spark, data_dir).groupBy(
        "RecallKey", "RecallID", "Source"
    )
    return per_recall.agg(
        *named(
            Outbreaks="count(*)",
            **{measure: sum_or_zero(measure) for measure in HEALTH_MEASURES},
        )
    )
