"""Test that per-process size limits follow the session configuration."""

import pytest

from flowsift.errors import SizeLimitExceededError
from flowsift.models.serving import SERVED_NODES_SETTING, require_servable
from flowsift.runtime import COLLECTED_ROWS_SETTING, collect_bounded


def collect_rows(spark, n_rows):
    collect_bounded(spark.range(n_rows), "rows")


@pytest.mark.parametrize(
    "setting, hold",
    [(COLLECTED_ROWS_SETTING, collect_rows), (SERVED_NODES_SETTING, require_servable)],
)
def test_limit_is_configurable_and_error_includes_config_key(
    spark, request, setting, hold
):
    hold(spark, 4)
    spark.conf.set(setting, "3")
    request.addfinalizer(lambda: spark.conf.unset(setting))
    hold(spark, 3)
    with pytest.raises(SizeLimitExceededError, match=setting):
        hold(spark, 4)
