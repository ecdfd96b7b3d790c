"""Find the target column and count, index and filter its classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsift.errors import MissingTargetError
from flowsift.functions.numeric import percentage
from flowsift.functions.sql import name_at, quoted, text, string_array
from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.operators.ordering import with_running_totals
from flowsift.runtime import checkpoint, collect_bounded
from flowsift.schema import FLOW_ID, TARGET, TARGET_CANDIDATES

# Training limits the class count because models have one output per class. Other jobs keep classes in a DataFrame.
MAX_CLASSES = 1000
RARE_CLASS_THRESHOLD = 10
# Majority-to-minority class ratios above which the imbalance is reported as severe or moderate.
SEVERE_IMBALANCE = 100
MODERATE_IMBALANCE = 10


def find_target(df: DataFrame, candidates: Sequence[str] = TARGET_CANDIDATES) -> str:
    """Return the first name in ``candidates`` that is a column of ``df``."""
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingTargetError(
        f"No target column: expected one of {list(candidates)} among {df.columns}"
    )


def with_target(df: DataFrame, target_col: str) -> DataFrame:
    """Cast ``target_col`` to string and rename it to the standard target name, replacing any existing target."""
    other_cols = [
        quoted(column)
        for column in df.columns
        if column != target_col and column.lower() != TARGET
    ]
    return df.selectExpr(*other_cols, f"string({quoted(target_col)}) AS {TARGET}")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null target."""
    return df.filter(f"{find_target(df, [TARGET])} IS NOT NULL")


def class_counts(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` per target value, including null."""
    return df.groupBy(TARGET).agg(expr("count(*) AS n"))


def class_sizes(df: DataFrame) -> dict[str, int]:
    """Collect the row count per class, sorted by class name in code point order."""
    return dict(
        sorted(
            collect_bounded(class_counts(filter_labelled(df)), "classes", MAX_CLASSES)
        )
    )


def index_classes(counts_df: DataFrame) -> DataFrame:
    """Add a zero-based ``class_no`` and the row offset ``rows_before`` to :func:`class_counts`, in class name order."""
    totals_df = with_running_totals(
        checkpoint(counts_df.selectExpr("*", "1L AS one")), [], TARGET, ["one", "n"]
    )
    return totals_df.selectExpr(
        TARGET, "n", "one_upto - 1 AS class_no", "n_upto - n AS rows_before"
    )


def with_class_index(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``class_index`` from the sorted training classes, with no class limit. Unseen classes get the next index."""
    index_lookup = Lookup.of(
        index_classes(class_counts(filter_labelled(train_df))).select(
            TARGET, "class_no"
        ),
        TARGET,
    )
    index_sql = f"if({TARGET} IS NULL, NULL, int(coalesce(class_no, {index_lookup.table.count()}))) AS class_index"
    return join_lookups(df, index_lookup, salt_by=FLOW_ID).selectExpr(
        "* EXCEPT (class_no)", index_sql
    )


def filter_classes(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the rows whose target is in ``classes``."""
    return df.filter(
        f"{TARGET} IN ({', '.join(map(text, classes))})" if classes else "false"
    )


def drop_rare_classes(df: DataFrame, min_rows: int) -> DataFrame:
    """Keep only classes with at least ``min_rows`` rows, adding each class's row count as ``class_size``."""
    labelled_df = filter_labelled(df)
    size_lookup = Lookup.of(
        class_counts(labelled_df).withColumnRenamed("n", "class_size"), TARGET
    )
    return join_lookups(labelled_df, size_lookup, salt_by=FLOW_ID).filter(
        f"class_size >= {min_rows}"
    )


def class_index(classes: Sequence[str]) -> str:
    """Build SQL for the target's index in ``classes``: ``len(classes)`` if unseen, or null if the target is null."""
    position_sql = f"array_position({string_array(classes)}, {TARGET})"
    return f"int(pmod({position_sql} - 1, {len(classes) + 1}))"


def class_name(classes: Sequence[str], index_sql: str) -> str:
    """Build SQL that maps a class index to its name, falling back to ``Class-<index>``."""
    return f"coalesce({name_at(classes, index_sql)}, concat('Class-', {index_sql}))"


def summarise_class_balance(df: DataFrame) -> DataFrame:
    """Return each class's row count, percentage, index by name, size rank, balanced weight and rare-class flag."""
    counts_df = filter_labelled(
        class_counts(df).selectExpr("*", "sum(n) OVER () AS all_rows")
    )
    return counts_df.selectExpr(
        TARGET,
        "n",
        f"{percentage('n', 'all_rows')} AS pct",
        f"row_number() OVER (ORDER BY {TARGET}) - 1 AS class_index",
        f"row_number() OVER (ORDER BY n DESC, {TARGET}) AS size_rank",
        "sum(n) OVER () / (count(*) OVER () * n) AS class_weight",
        f"n < {RARE_CLASS_THRESHOLD} AS is_rare",
    )


def summarise_imbalance(counts_df: DataFrame) -> DataFrame:
    """Return a one-row summary comparing the majority and minority classes in :func:`class_counts`."""
    summary_df = filter_labelled(counts_df).selectExpr(
        "count(*) AS n_classes",
        f"min(struct(-n, {TARGET})).{TARGET} AS majority_class",
        f"min(struct(n, {TARGET})).{TARGET} AS minority_class",
        "max(n) / min(n) AS imbalance_ratio",
    )
    severity = f"""CASE WHEN imbalance_ratio > {SEVERE_IMBALANCE} THEN 'severe'
                        WHEN imbalance_ratio > {MODERATE_IMBALANCE} THEN 'moderate'
                        WHEN imbalance_ratio IS NOT NULL THEN 'balanced' END"""
    return summary_df.selectExpr("*", f"{severity} AS severity")
