import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.operators.approx import approx_distinct_guarantors
from backstop.operators.joins import salted_join
from backstop.schemas import REPORT
from backstop.sources.files import read_report, write_report
from backstop.sources.tables import bind_schema


def test_a_date_without_rows_loses_its_earlier_ones(spark, scratch):
    row = lambda name, date: tuple({"guarantor_name": name, "country": "ES", "partition_date": date}.get(f.name, 1.0) for f in REPORT)
    path = f"{scratch}/report"
    both = spark.createDataFrame([row("G", "2025-01-31"), row("G", "2025-02-28")], REPORT)
    write_report(both, path, "replace_dates", ["2025-01-31", "2025-02-28"])
    write_report(both.where("false"), path, "replace_dates", ["2025-02-28"])
    assert [r.partition_date for r in read_report(spark, path).collect()] == ["2025-01-31"]
    write_report(both.where("partition_date > '2025-02'"), path, "replace_dates", ["2025-02-28"])
    assert read_report(spark, path).count() == 2


@pytest.mark.parametrize("value, source, target, fits", [
    (Decimal("1.23456789"), "decimal(18,8)", T.DecimalType(17, 4), False),
    (Decimal("1.23450000"), "decimal(18,8)", T.DecimalType(17, 4), True),
    ("1.5", "string", T.DecimalType(17, 4), True),
    ("1.23456", "string", T.DecimalType(17, 4), False),
    (dt.datetime(2025, 1, 1, 12), "timestamp", T.DateType(), False),
    (dt.datetime(2025, 1, 1), "timestamp", T.DateType(), True),
])
def test_binding_never_changes_a_value(spark, value, source, target, fits):
    df = bind_schema(spark.createDataFrame([(value,)], f"v {source}"), T.StructType([T.StructField("v", target)]))
    if fits:
        assert df.first().v is not None
    else:
        with pytest.raises(PySparkException):
            df.collect()


def test_empty_name_counts_as_a_guarantor(spark):
    names = spark.createDataFrame([("ES", n) for n in ("", "a", "b", "a")], "country string, guarantor_name string")
    assert approx_distinct_guarantors(names).first().approx_guarantors == 3


def test_salted_join_keeps_every_row(spark):
    fact = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, "hub").otherwise(F.col("id").cast("string")).alias("k"))
    dim = spark.createDataFrame([("hub", 1), ("3", 2)], "dk string, v int")
    found = salted_join(fact, dim, ["k"], ["dk"], "left", [("hub",)])
    assert sorted(r.id for r in found.collect()) == list(range(1000))
    assert found.where("v = 1").count() == 666


def test_text_with_a_time_is_no_date(spark):
    schema = T.StructType([T.StructField("d", T.DateType())])
    bound = lambda text: bind_schema(spark.createDataFrame([(text,)], "d string"), schema).collect()
    assert str(bound("2025-01-01")[0].d) == "2025-01-01" and bound(None)[0].d is None
    for text in ("2025-01-01 10:00:00", "2025-01-01T99", "2025-02-30"):
        with pytest.raises(Exception, match="cannot take type date"):
            bound(text)
