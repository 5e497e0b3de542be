"""Tests for ranking and running totals over groups that span multiple partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.operators.ranking import select_top_n, with_index, with_running_totals


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(1)
    groups = rng.choice(np.array(["huge", "small", None]), 2000, p=[0.9, 0.02, 0.08])
    return pd.DataFrame(
        {
            "group": groups,
            "place": rng.permutation(2000),
            "weight": rng.integers(0, 9, 2000),
        }
    )


@pytest.fixture(scope="module")
def frame(spark, values):
    """Create a Spark DataFrame with AQE coalescing disabled to preserve all eight range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.createDataFrame(values)


def test_running_totals_accumulate_across_partitions(frame, values):
    totals_df = (
        with_running_totals(frame, ["place"], ["weight"], ["group"])
        .toPandas()
        .sort_values("place")
    )
    sorted_df = values.sort_values("place")
    weights = sorted_df.groupby("group", dropna=False).weight
    assert list(totals_df.weight_before) == list(weights.cumsum() - sorted_df.weight)
    assert list(totals_df.weight_total) == list(weights.transform("sum"))


def test_index_is_contiguous(frame):
    indexed_df = with_index(frame, [F.desc("place")]).toPandas()
    assert (indexed_df["index"] == 1999 - indexed_df.place).all()


def test_grouped_top_n_applies_limit_before_shuffle(frame, values):
    top_df = select_top_n(frame, ["place"], 2, ["group"])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    expected = values.sort_values("place").groupby("group", dropna=False).head(2)
    assert collect_sorted_rows(top_df.select("place")) == [
        (place,) for place in expected.place
    ]


def test_global_top_n_avoids_full_sort(frame):
    top_df = select_top_n(frame.select("place"), [F.desc("place")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df) == [(1, 1999), (2, 1998)]
