"""Entity resolution for name variants and affiliated firms, so repeat offenders are not split across names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, named, select_exprs, union_all
from platewatch.functions.text import WORD_CHARACTERS
from platewatch.operators.components import connected_components
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.reports.firms import firm_recalls
from platewatch.storage.scratch import checkpoint

_NORMALIZED_NAME = (
    f"nullif(regexp_replace(lower(Firm), r'[^{WORD_CHARACTERS}]+', ''), '')"
)


def _links(match_keys: DataFrame) -> DataFrame:
    """Link each firm to the minimum firm sharing its match key (``Tie``), forming a star graph to avoid all pairs."""
    firm_bounds = match_keys.groupBy("Tie").agg(
        *named(Lowest="min(Firm)", Highest="max(Firm)")
    )
    shared_keys = checkpoint(firm_bounds.filter("Lowest <> Highest").drop("Highest"))
    return select_exprs(
        join_lookups(match_keys, Lookup(shared_keys, ["Tie"]), spread_by=["Firm"]),
        a="Firm",
        b="Lowest",
    )


def group_firms(recalls: DataFrame) -> DataFrame:
    """Assign each ``Firm`` to a family: the connected component of firms sharing an event or normalized name."""
    events = checkpoint(
        recalls.groupBy("Firm", "EventID").agg(*named(Recalls="count(*)"))
    )
    firms = events.groupBy("Firm").agg(*named(Recalls="sum(Recalls)"))
    match_keys = union_all(
        [
            select_exprs(events, "Firm", Tie="'event ' || EventID"),
            select_exprs(firms, "Firm", Tie=f"'name ' || {_NORMALIZED_NAME}"),
        ]
    )
    components = connected_components(
        _links(match_keys.filter("Tie IS NOT NULL"))
    ).toDF("Firm", "Family")
    joined_df = join_lookups(firms, Lookup(components, ["Firm"]), spread_by=["Firm"])
    members = checkpoint(with_exprs(joined_df, Family="coalesce(Family, Firm)"))
    agg_exprs = named(
        GroupName="min(Firm)", GroupFirms="count(*)", GroupRecalls="sum(Recalls)"
    )
    families = checkpoint(members.groupBy("Family").agg(*agg_exprs))
    return join_lookups(
        members.drop("Recalls"), Lookup(families, ["Family"]), spread_by=["Firm"]
    ).drop("Family")


def firm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recalling firm with the name, size and recall count of its family."""
    return group_firms(firm_recalls(spark, data_dir))
