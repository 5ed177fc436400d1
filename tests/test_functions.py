"""Value rules of the cleaning and flattening functions, on hand-worked values."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import names as P
from tallyhouse.functions import text as X
from tallyhouse.functions import times as TM
from tallyhouse.functions import variant as V
from tallyhouse.plans import verifications as VE


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_camel_case_labels(spark):
    labels = ["BI Per Person Limit", "Duplicate/Exclusion Comments", "Claim SetUp StartDate", "#", "Request ID", "  Date  of Loss "]
    assert one_column(spark, labels, X.camel_case) == [
        "biPerPersonLimit",
        "duplicateexclusionComments",
        "claimSetupStartdate",
        "",
        "requestId",
        "dateOfLoss",
    ]


def test_money_cleaning(spark):
    values = ['"$25,000.50"', '""', '"25/50"', '"(5)"', '"5f"', '"-3"', "1200", "null", '" 7 "']
    got = one_column(spark, values, lambda c: VE.clean_money(V.parse(c)))
    assert got == [25000.5, None, None, None, None, -3.0, 1200.0, None, 7.0]


def test_timestamp_cleaning(spark):
    values = ['"2025-02-27T23:00:00.9-05:00"', '"NaT"', '""', '"2025-02-27 10:11"', '"02/27/2025"', '"2025-02-30T01:00:00Z"', "null"]
    got = [None if v is None else str(v) for v in one_column(spark, values, lambda c: TM.clean_timestamp(V.parse(c)))]
    assert got == ["2025-02-27 23:00:00", None, None, "2025-02-27 10:11:00", None, None, None]


def test_date_cleaning(spark):
    values = ['"2025-02-27T13:00:00Z"', '"2025-02-30"', '"NaN"', '"2024-01-05"']
    got = [None if v is None else str(v) for v in one_column(spark, values, lambda c: TM.clean_date(V.parse(c)))]
    assert got == ["2025-02-27", None, None, "2024-01-05"]


def test_unwrap_s(spark):
    values = ['"x"', '{"S":"x"}', '{"N":"1"}', "null", "5"]
    assert one_column(spark, values, lambda c: V.unwrap_s(V.parse(c))) == ["x", "x", None, None, "5"]


def test_names_from_list(spark):
    # Made-up people for the test: a plain entry, a non-object, an M-wrapped repeat, an empty object.
    firm = '{"caseManagers": [{"firstName":"Ann","lastName":"Lee"}, 7, {"M":{"firstName":{"S":"Ann"},"lastName":"Lee"}}, {}]}'
    as_text = '{"caseManagers": "[{\\"firstName\\":\\"Bo\\",\\"lastName\\":null}]"}'
    wrapped = '{"caseManagers": {"L": [{"firstName":"Cy"}]}}'
    missing = "{}"
    got = one_column(spark, [firm, as_text, wrapped, missing], lambda c: F.coalesce(P.names_from_list(V.parse(c)), F.array()))
    assert got == [["Ann Lee", ""], ["Bo"], ["Cy"], []]


def test_last_status_time(spark):
    history = '[{"documentStatus":"DocumentArchived","timestamp":30},{"documentStatus":"DocumentArchived","timestamp":"20.9"},{"documentStatus":"DocumentArchived","timestamp":null}]'
    got = one_column(spark, [history], lambda c: TM.last_status_time(V.as_array(V.parse(c)), "DocumentArchived"))
    assert got == [20]


def test_trailing_whitespace_only(spark):
    assert one_column(spark, ["Acme \t", " Acme", "Acme　"], X.rstrip) == ["Acme", " Acme", "Acme"]


@pytest.mark.parametrize("text,expected", [('{"a": "x, y:z", "b": [1, 2]}', '{"a": "x, y:z", "b": [1, 2]}')])
def test_json_text_layout(spark, text, expected):
    from tallyhouse.functions.json_text import spaced

    compact = spark.createDataFrame([(text,)], "t string").select(F.get_json_object("t", "$").alias("c"))
    assert compact.select(spaced(F.col("c"))).collect()[0][0] == expected
