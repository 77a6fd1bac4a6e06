"""The strict and lenient guarantor readers on odd texts."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from backstop.functions.guarantors import lenient_guarantors, strict_guarantors

CASES = [
    # text, strict result, lenient result
    ('[{"NAME":"a","PERCENTAGE":0.335}]', [("a", "0.335")], [("a", "0.34")]),
    ("[]", [], []),
    ("oops", None, None),
    ('{"NAME":"a","PERCENTAGE":0.5}', None, None),
    ('[{"PERCENTAGE":0.5,"NAME":"a"}]', None, [("a", "0.50")]),
    ('[{"NAME":"a","PERCENTAGE":0.5,"X":1}]', None, [("a", "0.50")]),
    ('[{"NAME":"a","PERCENTAGE":"0.5"}]', None, [("a", "0.50")]),
    ('[{"NAME":"a","PERCENTAGE":5e-1}]', None, [("a", "0.50")]),
    ('[{"NAME":"a","PERCENTAGE":00.5}]', [("a", "0.5")], None),
    ('[{"NAME":"a"}]', None, [("a", None)]),
    ('[{"NAME":"a","PERCENTAGE":"x"}]', None, [("a", None)]),
    ('[{"name":"a","percentage":0.5}]', None, [(None, None)]),
    ("[null]", None, [(None, None)]),
    ('[{"NAME":"a","PERCENTAGE":1},{"OTHER":"x"}]', None, [("a", "1.00"), (None, None)]),
    ("[{'NAME':'a','PERCENTAGE':1}]", None, [("a", "1.00")]),
    ('[{"NAME":"a","PERCENTAGE":1}] trailing', None, [("a", "1.00")]),
    ('[{"NAME":"a\\"b","PERCENTAGE":1}]', None, [('a"b', "1.00")]),
    ('[{"NAME":"  a ","PERCENTAGE":1}]', [("a ", "1")], [("  a ", "1.00")]),
    ('\n[ {\n "NAME" : "a" ,\t"PERCENTAGE" : -1.25 }\n,{"NAME":"b","PERCENTAGE":0}]\n', [("a", "-1.25"), ("b", "0")],
     [("a", "-1.25"), ("b", "0.00")]),
    ('[{"NAME":"a","PERCENTAGE":1.}]', None, None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, g string")
    out = df.select("i", strict_guarantors("g").alias("s"), lenient_guarantors("g").alias("l")).collect()
    return {r.i: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_readers(parsed, i):
    text, strict, lenient = CASES[i]
    row = parsed[i]
    s = None if row.s is None else [(e.name, e.percentage) for e in row.s]
    l = None if row.l is None else [(e.name, e.share) for e in row.l]
    assert s == (None if strict is None else [(n, Decimal(p)) for n, p in strict])
    assert l == (None if lenient is None else [(n, None if p is None else Decimal(p)) for n, p in lenient])


def test_long_list_is_parsed(spark):
    # 400 entries spread over lines, as the largest lists in the ledger.
    text = "[\n" + ",\n".join(f'{{"NAME": "G{i}", "PERCENTAGE": 0.0025}}' for i in range(400)) + "\n]"
    row = spark.createDataFrame([(text,)], "g string").select(F.size(strict_guarantors("g")).alias("n")).first()
    assert row.n == 400
