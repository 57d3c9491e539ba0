"""Temperatures are written with the fewest digits that read back as the same double."""

import random
import struct

from driftline.functions.parse import double_text


def shortest(value):
    """Python writes the fewest digits; only the notation differs."""
    mantissa, _, exponent = f"{value!r}".partition("e")
    digits = mantissa.lstrip("-").replace(".", "").strip("0") or "0"
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        if exponent:
            mantissa = f"{value:.25f}".rstrip("0")
        return mantissa
    power = int(f"{value:.17e}".partition("e")[2])
    if float(f"{digits[0]}.{digits[1:] or 0}e{power}") != abs(value):  # rounding up to the next power of ten
        power += 1
    return f"{'-' if value < 0 else ''}{digits[0]}.{digits[1:] or '0'}E{power}"


def test_fewest_digits(spark):
    rng = random.Random(6)
    values = [0.0, 30.0, 21.4375, -5.5, 2e23, -2e23, 1e7, 9999999.0, 1e300, -2.5e-4, 0.001, 2.0e-3, 1.1e-5, 9007199254740993.0]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(20_000)]
    values += [rng.uniform(-60, 60) for _ in range(10_000)] + [round(rng.uniform(-1e9, 1e9), rng.randrange(9)) for _ in range(10_000)]
    values += [rng.randrange(1, 1000) * 10.0 ** rng.randrange(-300, 300) for _ in range(20_000)]
    values = [v for v in values if v == v and abs(v) != float("inf") and not 0 < abs(v) < 1e-300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, text in df.select("v", double_text("v")).collect():
        # at 17 digits several texts can be equally short
        assert text == shortest(v) or float(text) == v and len(text) == len(shortest(v)) > 18, (v, text)
