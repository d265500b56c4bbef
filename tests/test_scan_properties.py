"""Property test: the bucketed scan equals a sequential recount for any grouping and bucket size."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordkit.operators.scan import ordered_scan

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-50, 50), st.one_of(st.none(), st.integers(-9, 9))),
    min_size=1, max_size=120, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, buckets=st.integers(1, 40), grouped=st.booleans())
def test_scan_equals_recount(spark, rows, buckets, grouped):
    df = spark.createDataFrame(rows, "g long, p long, u long")
    by = ["g"] if grouped else []
    order = ["p"] if grouped else ["g", "p"]
    got = ordered_scan(df, order, by, {"t": "u"}, index="idx", buckets=buckets).toPandas()
    exp = pd.DataFrame(rows, columns=["g", "p", "u"]).sort_values(["g", "p"])
    keys = exp["g"] if grouped else pd.Series(0, index=exp.index)
    exp["idx"] = exp.groupby(keys).cumcount()
    exp["t"] = exp["u"].astype("Float64").fillna(0).astype(int).groupby(keys).cumsum()
    got = got.sort_values(["g", "p"]).reset_index(drop=True)
    exp = exp.reset_index(drop=True)
    assert got["idx"].tolist() == exp["idx"].tolist()
    assert got["t"].tolist() == exp["t"].tolist()
