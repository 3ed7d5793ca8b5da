"""Numeric Column helpers that stay inside Spark's generated code.

Spark SQL has no normal distribution, log-gamma or chi-square tail, so these
are written from published approximations as plain Column arithmetic:

* normal CDF: Hart (1968) double-precision rational form, as given by
  West, "Better approximations to cumulative normal functions" (2005);
* normal quantile: Wichura, Algorithm AS 241 (1988), PPND16;
* log-gamma: Lanczos (1964), g = 7, nine coefficients;
* chi-square upper tail for integer degrees of freedom: the finite series of
  Abramowitz and Stegun 26.4.4 and 26.4.5;
* Kolmogorov tail: the alternating series and its Jacobi-theta dual.

Every helper propagates NULL: a NULL input gives a NULL output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)


def lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def double_text(column: str) -> str:
    """SQL text of a column as doubles.

    Expressions over dozens of columns are written as text: built operator by
    operator from Python, they take longer than Spark needs for the rows of a small table.
    """
    return f"CAST(`{column.replace('`', '``')}` AS DOUBLE)"


def number_text(x: float | None) -> str:
    """SQL text of a double; all its digits are kept, and NaN and infinity are possible."""
    return "CAST(NULL AS DOUBLE)" if x is None else f"CAST('{float(x)!r}' AS DOUBLE)"


def weighted_sum(start: float, weights: dict[str, float]) -> Column:
    """``start`` and the weighted columns, added in their order."""
    return F.expr(" + ".join([number_text(start), *[f"{number_text(w)} * {double_text(c)}" for c, w in weights.items()]]))


def clip(x: Column, lo, hi) -> Column:
    """min(max(x, lo), hi) that keeps NULL (``greatest`` would skip it)."""
    x = lit(x)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x, lit(lo)), lit(hi))
    )


def round_half_even(x: Column, places: int) -> Column:
    """Round the binary double half to even, as NumPy and DuckDB do.

    ``F.round`` and ``F.bround`` round the decimal text of the value, which
    differs on values such as 1.005.
    """
    scale = 10.0 ** places
    return F.rint(lit(x) * F.lit(scale)) / F.lit(scale)


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-lit(z)))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero denominator (ANSI-safe)."""
    return F.try_divide(lit(num), lit(den))


def _horner(x: Column, coeffs) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


# Hart (1968) coefficients for the normal tail, highest power first.
_HART_NUM = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165,
             33.912866078383, 112.079291497871, 221.213596169931,
             220.206867912376]
_HART_DEN = [8.83883476483184e-02, 1.75566716318264, 16.064177579207,
             86.7807322029461, 296.564248779674, 637.333633378831,
             793.826512519948, 440.413735824752]


def norm_cdf(x: Column) -> Column:
    """Standard normal distribution function, absolute error about 1e-15."""
    x = lit(x)
    a = F.abs(x)
    e = F.exp(-a * a / F.lit(2.0))
    near = e * _horner(a, _HART_NUM) / _horner(a, _HART_DEN)
    cf = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    far = e / cf / F.lit(SQRT_2PI)
    tail = (F.when(a > F.lit(37.0), F.lit(0.0))
            .when(a < F.lit(7.07106781186547), near)
            .otherwise(far))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        x > F.lit(0.0), F.lit(1.0) - tail).otherwise(tail)


def norm_pdf(x: Column) -> Column:
    x = lit(x)
    return F.exp(-x * x / F.lit(2.0)) / F.lit(SQRT_2PI)


# Wichura AS 241 (PPND16) coefficients, highest power first.
_AS241_A = [2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
            45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
            133.14166789178437745, 3.387132872796366608]
_AS241_B = [5226.495278852545925, 28729.085735721942674, 39307.89580009271061,
            21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
            42.313330701600911252, 1.0]
_AS241_C = [7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
            1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
            4.6303378461565452959, 1.42343711074968357734]
_AS241_D = [1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
            0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
            2.05319162663775882187, 1.0]
_AS241_E = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
            0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
            5.4637849111641143699, 6.6579046435011037772]
_AS241_F = [2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
            7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
            0.59983220655588793769, 1.0]


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile for p in (0, 1); p <= 0 or p >= 1 gives NULL."""
    p = lit(p)
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _horner(r_c, _AS241_A) / _horner(r_c, _AS241_B)
    tail_p = F.when(q < F.lit(0.0), p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(F.greatest(tail_p, F.lit(1e-300))))
    r1 = r - F.lit(1.6)
    r2 = r - F.lit(5.0)
    mid = _horner(r1, _AS241_C) / _horner(r1, _AS241_D)
    far = _horner(r2, _AS241_E) / _horner(r2, _AS241_F)
    tail = F.when(r <= F.lit(5.0), mid).otherwise(far)
    signed_tail = F.when(q < F.lit(0.0), -tail).otherwise(tail)
    return (F.when(p.isNull() | (p <= F.lit(0.0)) | (p >= F.lit(1.0)),
                   F.lit(None).cast("double"))
            .when(F.abs(q) <= F.lit(0.425), central)
            .otherwise(signed_tail))


# Lanczos coefficients, g = 7, n = 9.
_LANCZOS = [0.99999999999980993, 676.5203681218851, -1259.1392167224028,
            771.32342877765313, -176.61502916214059, 12.507343278686905,
            -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7]


def log_gamma(x: Column) -> Column:
    """ln Γ(x) for x >= 0.5 (relative error about 1e-15)."""
    x = lit(x)
    xm = x - F.lit(1.0)
    a = F.lit(_LANCZOS[0])
    for i, c in enumerate(_LANCZOS[1:], start=1):
        a = a + F.lit(c) / (xm + F.lit(float(i)))
    t = xm + F.lit(7.5)
    return (F.lit(0.5 * math.log(2 * math.pi)) + (xm + F.lit(0.5)) * F.log(t)
            - t + F.log(a))


def chi2_sf(x: Column, dof: Column) -> Column:
    """Upper tail P(χ²_dof > x) for integer dof >= 1, by finite series.

    Even dof: e^(−x/2) Σ_{k<dof/2} (x/2)^k / k!.
    Odd dof: 2(1 − Φ(√x)) + 2φ(√x) Σ_{r=1}^{(dof−1)/2} x^(r−1/2) / (1·3···(2r−1)).
    The terms are built by running products inside ``aggregate`` so large
    powers never overflow on their own.
    """
    x = lit(x)
    dof = lit(dof).cast("int")
    half = x / F.lit(2.0)
    # Even: running term t_k = t_{k-1} * (x/2) / k, starting at t_0 = 1.
    n_even = (dof / F.lit(2)).cast("int")
    even_sum = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n_even - F.lit(1), F.lit(1))),
        F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s")),
        lambda acc, k: F.struct(
            (acc["t"] * half / k.cast("double")).alias("t"),
            (acc["s"] + acc["t"] * half / k.cast("double")).alias("s")),
    )["s"]
    even_sum = F.when(n_even <= F.lit(1), F.lit(1.0)).otherwise(even_sum)
    even = F.exp(-half) * even_sum
    # Odd: running term u_r = u_{r-1} * x / (2r − 1), u_1 = √x.
    n_odd = ((dof - F.lit(1)) / F.lit(2)).cast("int")
    sx = F.sqrt(x)
    odd_sum = F.aggregate(
        F.sequence(F.lit(2), F.greatest(n_odd, F.lit(2))),
        F.struct(sx.alias("u"), sx.alias("s")),
        lambda acc, r: F.struct(
            (acc["u"] * x / (F.lit(2.0) * r.cast("double") - F.lit(1.0))).alias("u"),
            (acc["s"] + acc["u"] * x / (F.lit(2.0) * r.cast("double") - F.lit(1.0))).alias("s")),
    )["s"]
    odd_sum = (F.when(n_odd <= F.lit(0), F.lit(0.0))
               .when(n_odd == F.lit(1), sx).otherwise(odd_sum))
    odd = F.lit(2.0) * (F.lit(1.0) - norm_cdf(sx)) + F.lit(2.0) * norm_pdf(sx) * odd_sum
    value = F.when(dof % F.lit(2) == F.lit(0), even).otherwise(odd)
    return (F.when(x.isNull() | dof.isNull() | (dof < F.lit(1)), F.lit(None).cast("double"))
            .when(x <= F.lit(0.0), F.lit(1.0))
            .otherwise(clip(value, 0.0, 1.0)))


def kolmogorov_sf(lam: Column) -> Column:
    """Asymptotic Kolmogorov tail Q(λ) = 2 Σ_{k>=1} (−1)^(k−1) e^(−2k²λ²), in [0, 1].

    For λ < 1.18 the equivalent theta form
    1 − (√(2π)/λ) Σ_{k>=1} e^(−(2k−1)²π²/(8λ²)) converges in a few terms.
    """
    lam = lit(lam)
    alt = F.lit(0.0)
    for k in range(1, 8):
        sign = 1.0 if k % 2 == 1 else -1.0
        alt = alt + F.lit(2.0 * sign) * F.exp(F.lit(-2.0 * k * k) * lam * lam)
    theta = F.lit(0.0)
    for k in range(1, 8):
        theta = theta + F.exp(F.lit(-((2 * k - 1) ** 2) * math.pi ** 2 / 8.0) / (lam * lam))
    small = F.lit(1.0) - F.lit(SQRT_2PI) / lam * theta
    value = F.when(lam < F.lit(1.18), small).otherwise(alt)
    return (F.when(lam.isNull(), F.lit(None).cast("double"))
            .when(lam <= F.lit(0.0), F.lit(1.0))
            .otherwise(clip(value, 0.0, 1.0)))


def finite_or_null(x: Column) -> Column:
    """NaN becomes NULL; ±inf is kept."""
    x = lit(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
