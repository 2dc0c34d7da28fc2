"""Register word decoding and command encoding on fixed cases."""

from pyspark.sql import functions as F

from regfleet.functions import codec
from regfleet.operators import settings as S


def _decode(spark, dtype, raw, scale=1.0, signed=False):
    df = spark.createDataFrame([(dtype, raw, scale, signed)], "dtype string, raw array<int>, scale double, signed boolean")
    row = df.select(
        codec.decode_number(F.col("dtype"), F.col("raw"), F.col("scale"), F.col("signed")).alias("n"),
        codec.decode_text(F.col("dtype"), F.col("raw")).alias("t"),
        codec.raw_hex(F.col("raw")).alias("h"),
    ).first()
    return row["n"], row["t"], row["h"]


def test_decode_short_and_long(spark):
    assert _decode(spark, "short", [1303], 0.01)[0] == 13.03
    assert _decode(spark, "short", [62036], 0.01)[0] == 620.36
    assert _decode(spark, "short", [62036], 0.01, signed=True)[0] == -35.0
    assert _decode(spark, "short", [1420], 0.01)[0] == 14.2
    assert _decode(spark, "long", [34464, 1], 0.01)[0] == 1000.0
    assert _decode(spark, "long", [65436, 65535], 0.01)[0] == -1.0


def test_decode_text_layouts(spark):
    assert _decode(spark, "delay_hm", [542])[1] == "02:30"
    assert _decode(spark, "delay_hm", [65535])[1] == "255:255"
    assert _decode(spark, "delay_smh", [45, 23, 1])[1] == "01:23:45"
    assert _decode(spark, "date_sm_hd_MY", [3842, 1809, 6147])[1] == "2024-03-07T17:15:02"
    assert _decode(spark, "date_sm_hd_MY", [0, 0, 0])[1] == "2000-00-00T00:00:00"


def test_raw_hex_is_space_padded(spark):
    assert _decode(spark, "long", [1332, 0], 0.01)[2] == " 534    0"
    assert _decode(spark, "short", [65535])[2] == "ffff"


def _encode(spark, dtype, value, scale=1.0, request_ms=0):
    register = ("m", "r", "holding", 5, codec.LAYOUT_WIDTH[dtype], dtype, scale)
    registers = spark.createDataFrame([register], "model string, name string, kind string, address int, width int, dtype string, scale double")
    command = spark.createDataFrame([("m", "r", value, request_ms)], "model string, name string, value string, request_ms bigint")
    row = S.encode_commands(command, registers).first()
    assert row["error_msg"] == (None if row["raw"] else "bad value")
    return row["raw"]


def test_encode_numbers(spark):
    assert _encode(spark, "short", "13.8", 0.01) == [1380]
    assert _encode(spark, "short", "2.5") == [2]
    assert _encode(spark, "short", "3.5") == [4]
    assert _encode(spark, "short", "400", 0.01) == [32767]
    assert _encode(spark, "short", "-35", 0.01) == [62036]
    assert _encode(spark, "short", " 14.1 ", 0.01) == [1410]
    assert _encode(spark, "short", "abc") is None
    assert _encode(spark, "short", "nan") is None
    assert _encode(spark, "short", "١٣.8") is None
    assert _encode(spark, "long", "0.29", 0.01) == [28, 0]
    assert _encode(spark, "long", "-1", 0.01) == [65436, 65535]
    assert _encode(spark, "long", "1e12", 1.0) is None


def test_encode_times(spark):
    assert _encode(spark, "delay_hm", "24:00") is None
    assert _encode(spark, "delay_hm", "7:5") == [7 * 256 + 5]
    assert _encode(spark, "delay_smh", "19:00:00") == [0, 0, 19]
    assert _encode(spark, "delay_smh", "12:60:00") is None
    assert _encode(spark, "date_sm_hd_MY", "1709831702") == [3842, 1809, 6147]
    assert _encode(spark, "date_sm_hd_MY", "2024-3-7T17:15:2") == [3842, 1809, 6147]
    assert _encode(spark, "date_sm_hd_MY", "now", request_ms=1709831702999) == [3842, 1809, 6147]
    assert _encode(spark, "date_sm_hd_MY", "yesterday") is None


def test_plain_number_text(spark):
    from regfleet.functions.text import plain_number
    df = spark.createDataFrame([(14.2,), (16.0,), (0.05,), (-3.5,)], "x double")
    assert [r[0] for r in df.select(plain_number(F.col("x"))).collect()] == ["14.2", "16", "0.05", "-3.5"]
