"""Exact-size samples, splits and folds that are deterministic for a seed, regardless of row order or partitioning.

Each flow gets a random value derived from its key. Only the keys are ranked, to find the cutoff value for a sample
or split; the full rows are then filtered or labelled against that cutoff without being shuffled.
"""

from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flowsift.functions.randomness import random_long
from flowsift.functions.sql import array, quoted, text
from flowsift.operators.classes import class_counts, filter_labelled, index_classes
from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.operators.ordering import with_random_ranks, ranks
from flowsift.schema import FLOW_ID, SEED, TARGET

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
TEST_SHARE = 0.2
MIN_ROWS_TO_SPLIT = 2
# A target with this many classes or more is split without stratification.
STRATA_LIMIT = 100


def union_splits(**splits: DataFrame) -> DataFrame:
    """Union the DataFrames, recording each row's split name in a leading ``split`` column."""
    union_df, *remaining_dfs = [
        df.selectExpr(f"{text(name)} AS split", "*") for name, df in splits.items()
    ]
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def uniform_sample(flows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows without replacement (all rows if there are fewer), with a random rank in ``draw_no``."""
    sampled_df = with_random_ranks(flows, [], seed, "sample", spans=[("1", str(size))])
    return sampled_df.selectExpr("rank AS draw_no", *map(quoted, flows.columns))


def head_sample(flows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Return the ``size`` rows with the lowest flow IDs, with a random rank in ``draw_no``."""
    cutoff_row = ranks(
        flows.select(FLOW_ID), [], FLOW_ID, spans=[(str(size), str(size))]
    ).first()
    return uniform_sample(
        flows.filter(col(FLOW_ID) <= cutoff_row[FLOW_ID]) if cutoff_row else flows,
        size,
        seed,
    )


def _to_fraction(share: float) -> Fraction:
    """Validate a share and convert it to an exact fraction, so floating-point error does not affect rounding."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1; got {share}")
    return Fraction(share).limit_denominator(10_000)


def random_split(
    flows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: 'test' for ``test_share`` of the rows (rounded up) and 'train' for the rest."""
    num, denom = _to_fraction(test_share).as_integer_ratio()
    n_test = f"((n_total * {num} + {denom - 1}) div {denom})"
    cutoff_row = with_random_ranks(
        flows.select(FLOW_ID), [], seed, "split", spans=[(n_test, n_test)]
    ).first()
    is_test = (
        f"{random_long(seed, 'split', FLOW_ID)} <= {cutoff_row.draw}L"
        if cutoff_row
        else "false"
    )
    return flows.selectExpr("*", f"if({is_test}, 'test', 'train') AS split")


def stratified_split(
    flows: DataFrame, holdout_shares: Mapping[str, float], seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, giving each split in ``holdout_shares`` its share of every class and 'train' the rest.

    Split sizes are rounded half up. Unlabelled rows and classes too small to split are dropped.
    """
    labelled_df = filter_labelled(flows)
    _to_fraction(sum(holdout_shares.values()))
    ratios = [
        _to_fraction(share).as_integer_ratio() for share in holdout_shares.values()
    ]
    sizes = [
        f"((n_total * {2 * num} + {denom}) div {2 * denom})" for num, denom in ratios
    ]
    cutoff_ranks = [
        f"least({end}, n_total)" for end in accumulate(sizes, "{} + {}".format)
    ]
    # Also request rank 2 so that every splittable class appears, even if it has no holdout rows.
    rank_spans = [(rank, rank) for rank in (*cutoff_ranks, str(MIN_ROWS_TO_SPLIT))]
    ranked_df = with_random_ranks(
        labelled_df.select(FLOW_ID, TARGET), [TARGET], seed, "split", spans=rank_spans
    )
    cutoffs = array(f"max(if(rank = {rank}, draw, NULL))" for rank in cutoff_ranks)
    cutoffs_df = (
        ranked_df.filter(f"n_total >= {MIN_ROWS_TO_SPLIT}")
        .groupBy(TARGET)
        .agg(expr(f"{cutoffs} AS _last"))
    )
    random_expr = random_long(seed, "split", FLOW_ID)
    cases = " ".join(
        f"WHEN {random_expr} <= _last[{i}] THEN {text(name)}"
        for i, name in enumerate(holdout_shares)
    )
    eligible_df = join_lookups(
        labelled_df, Lookup.of(cutoffs_df, TARGET), salt_by=FLOW_ID
    ).filter("_last IS NOT NULL")
    return eligible_df.selectExpr(
        "* EXCEPT (_last)", f"CASE {cases} ELSE 'train' END AS split"
    )


def split_train_test(
    flows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Split the splittable classes, stratifying unless there are too many; ``stratified`` records the choice."""
    strata = Lookup.of(
        class_counts(filter_labelled(flows)).filter(f"n >= {MIN_ROWS_TO_SPLIT}"), TARGET
    )
    if strata.table.count() < STRATA_LIMIT:
        return stratified_split(flows, {"test": test_share}, seed).selectExpr(
            "*", "true AS stratified"
        )
    eligible_df = (
        join_lookups(filter_labelled(flows), strata, salt_by=FLOW_ID)
        .filter("n IS NOT NULL")
        .drop("n")
    )
    return random_split(eligible_df, test_share, seed).selectExpr(
        "*", "false AS stratified"
    )


def with_stratified_order(flows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a zero-based index ``deal_no`` to the labelled rows, ordered by class and randomly within each class.

    Round-robin assignment in this order keeps any number of folds balanced, per class and overall.
    """
    labelled_df = filter_labelled(flows)
    class_offsets = Lookup.of(
        index_classes(class_counts(labelled_df)).select(TARGET, "rows_before"), TARGET
    )
    ranked_df = join_lookups(
        with_random_ranks(labelled_df, [TARGET], seed, "fold"),
        class_offsets,
        salt_by=FLOW_ID,
    )
    return ranked_df.selectExpr(
        *map(quoted, flows.columns), "rows_before + rank - 1 AS deal_no"
    )


def validate_fold_count(folds: int) -> None:
    """Raise ValueError for fewer than 2 folds, which would leave no training data."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds; got {folds}")


def assign_folds(flows: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add a ``fold`` column to the labelled rows. Fold sizes differ by at most 1, within each class and overall."""
    validate_fold_count(folds)
    return with_stratified_order(flows, seed).selectExpr(
        "* EXCEPT (deal_no)", f"int(deal_no % {folds}) AS fold"
    )
