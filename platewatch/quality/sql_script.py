"""SQL data quality script that analysts run against the registered gold tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.numbers import percentage
from platewatch.storage import files
from platewatch.storage.tables import write_table
from platewatch.warehouse.catalog import register_tables
from platewatch.warehouse.schemas import STAR_TABLES


def _preaggregate_sql(keys: str) -> str:
    """Build a subquery that pre-aggregates the facts by ``keys`` so that hot keys do not skew joins."""
    return f"(SELECT {keys}, count(*) AS Recalls FROM fact_recalls GROUP BY ALL)"


_CLASS_I = "sum(if(USAClassLevel = 'Class I', Recalls, 0))"
_OUTBREAK_TOTALS = """count(*) AS OutbreakCount, sum(Illnesses) AS TotalIllnesses,
    sum(Hospitalizations) AS TotalHospitalizations, sum(Deaths) AS TotalDeaths"""

STATEMENTS = {
    "counts_by_source": """
        SELECT Source, count(*) AS RecordCount FROM fact_recalls GROUP BY Source""",
    "date_ranges": """
        SELECT Source, min(RecallDate) AS EarliestDate, max(RecallDate) AS LatestDate,
            year(max(RecallDate)) - year(min(RecallDate)) AS YearSpan
        FROM fact_recalls GROUP BY Source HAVING count(RecallDate) > 0""",
    "classes": f"""
        SELECT *, {percentage("RecallCount", "sum(RecallCount) OVER (PARTITION BY Source)")} AS Percentage
        FROM (
            SELECT counted.Source, USAClassLevel, SeverityLevel, sum(Recalls) AS RecallCount
            FROM {_preaggregate_sql("Source, ClassificationKey")} counted JOIN dim_classification USING (ClassificationKey)
            GROUP BY ALL)""",
    "top_states": f"""
        SELECT State, Country, sum(Recalls) AS RecallCount, {_CLASS_I} AS ClassI_Count
        FROM {_preaggregate_sql("GeographyKey, ClassificationKey")}
            JOIN dim_geography USING (GeographyKey) JOIN dim_classification USING (ClassificationKey)
        WHERE State IS NOT NULL GROUP BY ALL ORDER BY RecallCount DESC, State LIMIT 20""",
    "years": f"""
        SELECT Year, Source, sum(Recalls) AS RecallCount
        FROM {_preaggregate_sql("Source, DateKey")} JOIN dim_date USING (DateKey) GROUP BY ALL""",
    "top_categories": f"""
        SELECT ProductCategory, RecallCount, {percentage("RecallCount", "AllRecalls")} AS Percentage
        FROM (
            SELECT ProductCategory, sum(Recalls) AS RecallCount, (SELECT count(*) FROM fact_recalls) AS AllRecalls
            FROM {_preaggregate_sql("ProductKey")} JOIN dim_product USING (ProductKey)
            WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory)
        ORDER BY RecallCount DESC, ProductCategory LIMIT 15""",
    "top_companies": f"""
        SELECT CompanyName, State, sum(Recalls) AS RecallCount, {_CLASS_I} AS ClassI_Count
        FROM {_preaggregate_sql("CompanyKey, ClassificationKey")}
            JOIN dim_company USING (CompanyKey) JOIN dim_classification USING (ClassificationKey)
        WHERE CompanyName IS NOT NULL GROUP BY ALL ORDER BY RecallCount DESC, CompanyName LIMIT 15""",
    "outbreaks_by_year": f"""
        SELECT Year, {_OUTBREAK_TOTALS} FROM fact_health_impact WHERE Year IS NOT NULL GROUP BY Year""",
    "top_pathogens": f"""
        SELECT Pathogen, {_OUTBREAK_TOTALS} FROM fact_health_impact WHERE Pathogen IS NOT NULL
        GROUP BY Pathogen ORDER BY TotalIllnesses DESC, Pathogen LIMIT 15""",
    "null_counts": """
        SELECT count(*) AS TotalRows, count(*) - count(nullif(RecallID, 'None')) AS MissingRecallID,
            count(*) - count(RecallDate) AS MissingRecallDate, count(*) - count(nullif(Source, 'None')) AS MissingSource
        FROM fact_recalls""",
    "orphan_counts": " UNION ALL ".join(
        f"""SELECT '{key}' AS KeyColumn, coalesce(sum(Recalls), 0) AS OrphanRows
        FROM {_preaggregate_sql(key)} ANTI JOIN {dimension} USING ({key})"""
        for key, dimension in {
            "GeographyKey": "dim_geography",
            "ClassificationKey": "dim_classification",
        }.items()
    ),
    "latest_months": f"""
        SELECT Year, Month, MonthName, sum(Recalls) AS RecallCount
        FROM {_preaggregate_sql("DateKey")} JOIN dim_date USING (DateKey)
        GROUP BY ALL ORDER BY Year DESC, Month DESC LIMIT 24""",
    "summary": """
        SELECT * FROM (
            SELECT 'TotalRecalls' AS Figure, count(*) AS Value FROM fact_recalls
            UNION ALL SELECT 'TotalOutbreaks', count(*) FROM fact_health_impact
            UNION ALL SELECT 'UniqueStates', count(DISTINCT State) FROM dim_geography
            UNION ALL SELECT 'UniqueCompanies', count(*) FROM dim_company
            UNION ALL SELECT 'UniqueProducts', count(*) FROM dim_product
            UNION ALL SELECT 'ClassificationLevels', count(DISTINCT USAClassLevel) FROM dim_classification)
        PIVOT (max(Value) FOR Figure IN (
            'TotalRecalls', 'TotalOutbreaks', 'UniqueStates', 'UniqueCompanies', 'UniqueProducts',
            'ClassificationLevels'))""",
}


def run_quality_script(
    spark: SparkSession, gold_dir: str, output_dir: str
) -> DataFrame:
    """Register the star schema tables, write each statement's result under its name and return the summary."""
    register_tables(spark, gold_dir, STAR_TABLES)

    def write_result(name: str) -> DataFrame:
        return write_table(
            spark.sql(STATEMENTS[name]), files.join_path(output_dir, name)
        )

    return run_concurrently(
        spark, {name: partial(write_result, name) for name in STATEMENTS}
    )["summary"]
