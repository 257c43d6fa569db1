"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as trimmed from channel codes: the ASCII controls
# tab to carriage return, space, next line, no-break space and the other
# Unicode space separators, line and paragraph separators.
_UNICODE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(col, rf"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$", "")


def round_half_even(col: Column, digits: int) -> Column:
    """Round the binary value half to even, as NumPy does (``rint(x * 10^d) / 10^d``)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def uniform_hash(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A repeatable pseudo-uniform number in [0, 1) per row.

    It depends only on the seed, the purpose tag and the given columns, so the
    same rows get the same numbers whatever the partitioning or row order, and
    different purposes give independent draws.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    # Keep 53 bits so that the quotient is exact in a double.
    bits = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def hash_key(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A repeatable 64-bit integer per row (see :func:`uniform_hash`)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null on a zero or null denominator (ANSI-safe)."""
    return F.try_divide(num, den)


def as_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


# Coefficients of Hart's (1968) double-precision approximation of the standard
# normal tail, as published by West (2005): numerator and denominator of the
# rational function used below |x| < 7.07106781186547, highest order first.
_HART_NUMERATOR = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
                   112.079291497871, 221.213596169931, 220.206867912376]
_HART_DENOMINATOR = [8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
                     296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]


def _horner(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_cdf(x: Column) -> Column:
    """Standard normal CDF as a built-in expression (absolute error below 1e-15)."""
    ax = F.abs(x)
    e = F.exp(-ax * ax / 2.0)
    central = e * _horner(_HART_NUMERATOR, ax) / _horner(_HART_DENOMINATOR, ax)
    frac = ax + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = ax + F.lit(k) / frac
    far = e / frac / F.lit(2.506628274631)
    tail = F.when(ax > 37, F.lit(0.0)).when(ax < 7.07106781186547, central).otherwise(far)
    return F.when(x.isNull(), F.lit(None)).when(x > 0, F.lit(1.0) - tail).otherwise(tail)
