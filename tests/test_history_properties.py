"""Random extract sequences: Spark's type-2 history equals a plain Python model of the rules.

All extracts are generated for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkeep.constants import END
from starkeep.operators.extract import cleanse_products, one_row_per_key
from starkeep.specs import PRODUCT
from tests.test_history import PRODUCT_SOURCE, refresh

START = dt.datetime(2019, 1, 1)
SELL_END = dt.datetime(2019, 6, 30)
LOAD_TIMES = [dt.datetime(2020, m, 1, 12) for m in range(1, 7)]
NAMES = [None, "a", "A", "a ", "b"]

member = st.tuples(st.sampled_from(NAMES), st.booleans())
extract = st.dictionaries(st.integers(1, 6), member, max_size=6)


def model(extracts):
    """The refresh rules applied row by row in Python."""
    versions = []  # [key, product_id, name, valid_from, valid_to]
    for k, rows in enumerate(extracts):
        as_of = LOAD_TIMES[k]
        latest = {}
        for v in versions:
            if v[1] not in latest or (v[3], v[0]) > (latest[v[1]][3], latest[v[1]][0]):
                latest[v[1]] = v
        new, again, closes = [], [], []
        for pid, (name, ended) in rows.items():
            name = "N/A" if name is None else name
            last = latest.get(pid)
            if last is None:
                new.append((pid, name, START, SELL_END if ended else END))
            elif name != last[2]:
                if last[4] == END:
                    closes.append(last)
                again.append((pid, name, as_of, END))
            elif last[4] != END and not ended:
                again.append((pid, name, as_of, END))
        for pid, last in latest.items():
            if pid not in rows and last[4] == END:
                closes.append(last)
        for v in closes:
            v[4] = as_of - dt.timedelta(days=1)
        key = max((v[0] for v in versions), default=0)
        for row in sorted(new) + sorted(again):
            key += 1
            versions.append([key, *row])
    return sorted(tuple(v) for v in versions)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(extract, min_size=1, max_size=4))
def test_spark_history_equals_the_python_model(spark, scratch, extracts):
    from starkeep.sources.storage import empty_frame, new_work_folder

    work = new_work_folder(spark, "prop")
    dim = empty_frame(spark, PRODUCT.schema)
    for k, rows in enumerate(extracts):
        data = [(pid, name, START, SELL_END if ended else None) for pid, (name, ended) in rows.items()]
        source = cleanse_products(one_row_per_key(spark.createDataFrame(data, PRODUCT_SOURCE), "product_id", "t"))
        dim, _ = refresh(spark, dim, source, PRODUCT, LOAD_TIMES[k], f"{work}/{k}")
    got = sorted(tuple(r) for r in dim.select(*PRODUCT.columns).collect())
    assert got == model(extracts)
    opened = dim.filter(F.col("valid_to") == F.lit(END)).groupBy("product_id").count()
    assert opened.filter("count > 1").count() == 0
    assert dim.select("dimension_product_id").distinct().count() == dim.count()
