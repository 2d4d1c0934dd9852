"""Staging for published FSIS spreadsheets, which have no header row and are parsed by cell position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewatch.functions.columns import (
    with_exprs,
    create_parameter_df,
    select_exprs,
    map_codes,
)
from platewatch.functions.numbers import (
    is_positive_decimal,
    is_plain_decimal,
    truncate_to_bigint,
)
from platewatch.operators.picking import first_rows

# Species sheet layout: recall counts on these lines, pounds at a fixed offset below, one column per year.
SPECIES_SHEET = "species_by_year.csv"
SPECIES_LINES = {
    3: "Beef",
    4: "Mixed",
    5: "Pork/Swine",
    6: "Poultry/Chicken/Egg Products",
    7: "Lamb/Sheep/Ovine/Goat",
    8: "Siluriformes (Fish)",
    9: "Turkey",
}
POUNDS_LINE_OFFSET = 10
SPECIES_YEARS = range(2012, 2025)

_MAX_DIGITS = 18


def species_by_year(sheets_df: DataFrame) -> DataFrame:
    """Unpivot the species sheet to one row per species and year, including species missing from the sheet."""
    year_cols = ", ".join(f"c{index}" for index in range(1, len(SPECIES_YEARS) + 1))
    species_df = sheets_df.filter(f"file_name = '{SPECIES_SHEET}'")
    layout = [
        (line_no, ordinal, species)
        for ordinal, (line_no, species) in enumerate(SPECIES_LINES.items(), start=1)
    ]
    wide_df = (
        create_parameter_df(
            sheets_df.sparkSession, ["line_no", "place", "Species"], layout
        )
        .join(
            select_exprs(species_df, "line_no", counts=f"array({year_cols})"),
            "line_no",
            "left",
        )
        .join(
            select_exprs(
                species_df,
                line_no=f"line_no - {POUNDS_LINE_OFFSET}L",
                pounds=f"array({year_cols})",
            ),
            "line_no",
            "left",
        )
    )
    return select_exprs(
        with_exprs(wide_df, cell=f"explode(sequence(0, {len(SPECIES_YEARS) - 1}))"),
        FsisSpeciesKey=f"cell * {len(SPECIES_LINES)} + place",
        Year=f"{SPECIES_YEARS[0]} + cell",
        Species="Species",
        RecallCount=f"coalesce({truncate_to_bigint('counts[cell]', _MAX_DIGITS)}, 0)",
        PoundsRecalled=f"CASE WHEN {is_positive_decimal('pounds[cell]')} THEN {truncate_to_bigint('pounds[cell]', _MAX_DIGITS)} END",
    )


def extract_published_totals(sheets_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Extract each year's recall count and pounds recalled from the first summary line with a positive count."""
    with_year_df = with_exprs(
        sheets_df,
        Year=map_codes("file_name", {f"summary_{year}.csv": year for year in years}),
    )
    positive_counts_df = with_year_df.filter(
        f"Year IS NOT NULL AND {is_plain_decimal('c1', _MAX_DIGITS)} AND {is_positive_decimal('c1')}"
    )
    totals_df = select_exprs(
        positive_counts_df,
        "Year",
        "line_no",
        RecallCount=truncate_to_bigint("c1", _MAX_DIGITS),
        PoundsRecalled=truncate_to_bigint("c2", _MAX_DIGITS),
    )
    return first_rows(totals_df, ["Year"], ["line_no"]).drop("line_no")
