"""Resolve dimension attributes for a small subset of recalls without building full dimensions.

A dimension member takes its attributes from the first recall that references it. A star schema built from the subset,
plus the first occurrences of its members and of each default member (key 1), gives the subset the same attributes as
the full star schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from platewatch.functions.columns import with_exprs, named, is_in, select_exprs
from platewatch.operators.code_maps import CodeMaps
from platewatch.staging.recalls import FEED_ORDER, with_countries
from platewatch.storage.scratch import checkpoint
from platewatch.warehouse.dimensions import CLASS

# Natural key expressions for a staged recall's classification, product and company.
_MEMBER_EXPRS = (CLASS, "concat(Source, '|', ProductText)", "Firm")
MEMBER_NAMES_EXPR = f"array({', '.join(_MEMBER_EXPRS)}) AS Members"

# The first recall matching each condition defines a default member or determines whether the UK has a country code.
_FIRST_OCCURRENCE_CONDITIONS = (
    *(f"{expr} IS NOT NULL" for expr in ("State", *_MEMBER_EXPRS)),
    "Source = 'UK_FSA'",
    "Source = 'RASFF' AND 'United Kingdom' IN (Country, OriginCountry)",
)


def founding_recalls(
    recalls: DataFrame, few: Sequence[Row], maps: CodeMaps
) -> DataFrame:
    """Return the recalls in ``few`` (feed order and ``MEMBER_NAMES_EXPR``) and the first occurrences they depend on."""
    group_keys = [
        f"struct({i}, IF({condition}, '', NULL))"
        for i, condition in enumerate(_FIRST_OCCURRENCE_CONDITIONS)
    ]
    for i, member_expr in enumerate(_MEMBER_EXPRS):
        in_subset = is_in(member_expr, [None, *(row.Members[i] for row in few)])
        group_keys.append(
            f"struct({len(group_keys)}, IF({in_subset}, {member_expr}, NULL))"
        )
    exploded_df = select_exprs(
        with_countries(recalls, maps),
        *FEED_ORDER,
        Role=f"explode(array({', '.join(group_keys)}))",
    )
    positions_df = with_exprs(
        exploded_df.filter("Role.col2 IS NOT NULL"),
        Place=f"struct({', '.join(FEED_ORDER)})",
    )
    required_rows = [
        *few,
        *(
            row.Place
            for row in positions_df.groupBy("Role")
            .agg(*named(Place="min(Place)"))
            .collect()
        ),
    ]
    # This also matches other feeds' recalls with the same RowId. They are harmless, and the filter is pushed down.
    return checkpoint(
        recalls.filter(col("RowId").isin([row.RowId for row in required_rows]))
    )
