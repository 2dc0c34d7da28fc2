"""Column expressions for register words: address parsing, decoding, hex text and status codes.

Every function here returns a Column built from built-in Spark functions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of 16-bit words each layout occupies.
LAYOUT_WIDTH = {"short": 1, "delay_hm": 1, "long": 2, "delay_smh": 3, "date_sm_hd_MY": 3}
TEXT_LAYOUTS = ("delay_hm", "delay_smh", "date_sm_hd_MY")
NUMERIC_LAYOUTS = ("short", "long")


def parse_number_text(text: Column) -> Column:
    """Address or mask text: hexadecimal when it ends in 'h' or 'H', else decimal."""
    t = F.trim(text)
    is_hex = t.rlike("^[0-9A-Fa-f]+[hH]$")
    hex_val = F.conv(F.substring_index(F.lower(t), "h", 1), 16, 10)
    return (
        F.when(is_hex, hex_val.try_cast("int"))
        .otherwise(t.try_cast("int"))
    )


def layout_width(dtype: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, width in LAYOUT_WIDTH.items():
        expr = F.when(dtype == name, F.lit(width)).otherwise(expr)
    return expr


def trailing_zeros(mask: Column) -> Column:
    """Number of trailing zero bits of a positive mask."""
    return F.bit_count((mask.bitwiseAND(-mask)) - F.lit(1)).cast("int")


def status_code(word: Column, mask: Column, shift: Column) -> Column:
    """Field code of a status word: (word & mask) >> shift."""
    return F.call_function("shiftright", word.cast("int").bitwiseAND(mask), shift).cast("int")


def lo(w: Column) -> Column:
    return w.bitwiseAND(F.lit(255))


def hi(w: Column) -> Column:
    return F.shiftright(w, 8)


def raw_hex(raw: Column) -> Column:
    """Words in lower-case hex, each left-padded with spaces to width 4, joined by a space."""
    return F.array_join(F.transform(raw, lambda w: F.lpad(F.lower(F.hex(w)), 4, " ")), " ")


def scaled(value: Column, scale: Column) -> Column:
    """value * scale computed as exact decimals, then rounded once to a double."""
    return (
        value.cast("decimal(20,0)") * scale.cast("decimal(20,10)")
    ).cast("double")


def decode_number(dtype: Column, raw: Column, scale: Column, signed: Column) -> Column:
    """Numeric layouts: unsigned (or opt-in signed) short, and signed 32-bit long, low word first."""
    w0 = F.get(raw, 0)
    w1 = F.get(raw, 1)
    short_val = F.when(signed & (w0 >= 32768), w0 - 65536).otherwise(w0)
    long_val = F.shiftleft(w1.cast("int"), 16).bitwiseOR(w0.cast("int"))
    return (
        F.when(dtype == "short", scaled(short_val, scale))
        .when(dtype == "long", scaled(long_val, scale))
    )


def decode_text(dtype: Column, raw: Column) -> Column:
    """Clock and timer layouts as text, zero-padded and never validated."""
    w0, w1, w2 = F.get(raw, 0), F.get(raw, 1), F.get(raw, 2)
    return F.when(raw.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(dtype == "delay_hm", F.format_string("%02d:%02d", hi(w0), lo(w0)))
        .when(dtype == "delay_smh", F.format_string("%02d:%02d:%02d", w2, w1, w0))
        .when(
            dtype == "date_sm_hd_MY",
            F.format_string(
                "%04d-%02d-%02dT%02d:%02d:%02d",
                F.lit(2000) + hi(w2), lo(w2), hi(w1), lo(w1), hi(w0), lo(w0),
            ),
        )
    )


def never_read_num(dtype: Column) -> Column:
    """Value a never-read register shows: 0 for numeric layouts."""
    return F.when(dtype.isin(*NUMERIC_LAYOUTS), F.lit(0.0))


def never_read_text(dtype: Column) -> Column:
    """Value a never-read register shows: '0' for text layouts."""
    return F.when(dtype.isin(*TEXT_LAYOUTS), F.lit("0"))
