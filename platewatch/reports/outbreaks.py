"""Reports on the health impact of food-borne outbreaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from platewatch.functions.columns import named, select_exprs, union_all
from platewatch.functions.numbers import safe_divide, sum_or_zero
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.operators.numbering import with_exclusive_running_total
from platewatch.operators.picking import rank_top_n
from platewatch.operators.totals import with_total_group
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import IS_US_SOURCE
from platewatch.storage.scratch import checkpoint
from platewatch.taxonomy.reasons import with_pathogen
from platewatch.warehouse.calendar import YEARS
from platewatch.warehouse.model import DerivedWarehouse, open_warehouse

HEALTH_MEASURES = ("Illnesses", "Hospitalizations", "Deaths")
HEALTH_TOTALS = {f"Total{measure}": sum_or_zero(measure) for measure in HEALTH_MEASURES}


def health_measures_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbreak, illness, hospitalisation and death counts with their rates, per year and overall."""
    outbreaks = open_warehouse(spark, data_dir).table(
        "fact_health_impact", "Year", *HEALTH_MEASURES
    )
    measures = named(
        OutbreakCount=sum_or_zero("Rows"),
        **HEALTH_TOTALS,
        HospitalizationRate=safe_divide(
            sum_or_zero("Hospitalizations"), sum_or_zero("Illnesses")
        ),
        MortalityRate=safe_divide(sum_or_zero("Deaths"), sum_or_zero("Illnesses")),
        AvgIllnesses=safe_divide(sum_or_zero("Illnesses"), sum_or_zero("Rows")),
    )
    return (
        with_total_group(outbreaks, "Year", "Period").groupBy("Period").agg(*measures)
    )


def pathogen_top15(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the top pathogens by total illnesses."""
    outbreaks = open_warehouse(spark, data_dir).table(
        "fact_health_impact", "Pathogen", *HEALTH_MEASURES
    )
    per_pathogen = outbreaks.filter("Pathogen IS NOT NULL").groupBy("Pathogen")
    pathogen_totals = per_pathogen.agg(
        *named(OutbreakCount="count(*)", **HEALTH_TOTALS)
    )
    return rank_top_n(pathogen_totals, limit, by="TotalIllnesses", ties="Pathogen")


def vehicle_illness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all food vehicles by total illnesses; ties share a rank."""
    outbreaks = open_warehouse(spark, data_dir).table(
        "fact_health_impact", "FoodVehicle", "Illnesses"
    )
    per_vehicle = outbreaks.filter("FoodVehicle IS NOT NULL").groupBy("FoodVehicle")
    vehicles = checkpoint(
        per_vehicle.agg(
            *named(OutbreakCount="count(*)", TotalIllnesses=sum_or_zero("Illnesses"))
        )
    )
    offsets = with_exclusive_running_total(
        vehicles.groupBy("TotalIllnesses").count(),
        "Ahead",
        "count",
        [desc("TotalIllnesses")],
    )
    rank_lookup = Lookup(
        select_exprs(offsets, "TotalIllnesses", Position="Ahead + 1"),
        ["TotalIllnesses"],
    )
    return join_lookups(vehicles, rank_lookup, spread_by=["FoodVehicle"]).select(
        "Position", *vehicles.columns
    )


def recent_outbreaks_10(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the latest food-borne outbreaks."""
    view = open_warehouse(spark, data_dir).health_view()
    return view.orderBy(
        desc_nulls_last("Year"), desc("Month"), "HealthImpactKey"
    ).limit(limit)


def pathogen_recalls_vs_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare US recalls with outbreaks by pathogen and year. Reads the raw feeds."""
    feeds = Feeds(spark, data_dir)
    warehouse = DerivedWarehouse(feeds)
    recalls = warehouse.table(
        "fact_recalls", "Source", "RecallDate", "ReasonForRecall"
    ).filter(IS_US_SOURCE)
    outbreaks = warehouse.table(
        "fact_health_impact", "Year", "Pathogen", "Illnesses", "Deaths"
    )
    combined = union_all(
        [
            select_exprs(
                recalls,
                Year="year(RecallDate)",
                Text="ReasonForRecall",
                IsRecall="true",
            ),
            select_exprs(
                outbreaks,
                "Year",
                "Illnesses",
                "Deaths",
                Text="Pathogen",
                IsRecall="false",
            ),
        ]
    )
    measures = named(
        RecallCount="count_if(IsRecall)",
        OutbreakCount="count_if(NOT IsRecall)",
        TotalIllnesses=sum_or_zero("Illnesses"),
        TotalDeaths=sum_or_zero("Deaths"),
    )
    per_year = with_pathogen(combined, feeds.keyword_rules, "Text", "Pathogen").groupBy(
        "Year", "Pathogen"
    )
    return checkpoint(per_year.agg(*measures)).filter(
        f"Pathogen IS NOT NULL AND Year BETWEEN {YEARS[0]} AND {YEARS[-1]}"
    )
