"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable, Sequence

from flowsift.schema import (
    ADDRESS_COLUMNS,
    EXPORT_COLUMNS,
    NUMERIC_EXPORT_COLUMNS,
    MEASURES,
    SITE,
    TARGET,
)

TEXT_COLUMNS = (*ADDRESS_COLUMNS, TARGET, SITE)
BOTH_SPLITS = "(SELECT 'train' AS split, * FROM flows UNION ALL SELECT 'test', * FROM holdout_flows)"
LABELLED_FLOWS = "(SELECT * FROM flows WHERE attack IS NOT NULL)"


def render_per_column(
    template: str, columns: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Render ``template`` per column: ``{c}`` is its name, ``{no}`` its index, ``{x}`` its finite value or null."""
    return separator.join(
        template.format(
            c=name, no=index, x=f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)"
        )
        for index, name in enumerate(columns)
    )


def unpivot_sql(table: str = "flows", columns: Sequence[str] = MEASURES) -> str:
    """Build a subquery unpivoting ``columns`` to (attack, feature, feature_no, x); non-finite values become null."""
    structs = render_per_column("{{feature: '{c}', feature_no: {no}, x: {x}}}", columns)
    return f"(SELECT attack, unnest([{structs}], recursive := true) FROM {table})"


def unpivot_finite_sql(table: str = "flows", columns: Sequence[str] = MEASURES) -> str:
    """Build the :func:`unpivot_sql` subquery, filtered to finite values."""
    return f"(SELECT * FROM {unpivot_sql(table, columns)} WHERE x IS NOT NULL)"


def column_stats_sql(
    template: str, table: str = "flows", columns: Sequence[str] = MEASURES
) -> str:
    """Build a single-row aggregate subquery over ``table``, expanding ``template`` with :func:`render_per_column`."""
    return f"(SELECT {render_per_column(template, columns)} FROM {table})"


NAN_AS_NULL = f"(SELECT * REPLACE ({render_per_column('if(isnan({c}::DOUBLE), NULL, {c}) AS {c}', NUMERIC_EXPORT_COLUMNS)}) FROM flows)"
DISTINCT_FLOWS = f"""(
    SELECT min(flow_id) AS flow_id, count(*) AS copies, {render_per_column('{c}', EXPORT_COLUMNS)} FROM {NAN_AS_NULL} GROUP BY ALL
)"""
