"""The model feature table: ratios, interactions, transforms, bands, macro stress and codes.

Everything here is a projection except the fitted lookups: category codes
(the sorted distinct values of a few columns) and imputation medians and
scaling moments, which are learned in one aggregate and then applied as
literals. Holdout splits and samples are hash-based, so membership depends
only on the key and the seed, never on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.functions import ladders
from riskbook.functions.numeric import double_text, number_text, round_half_even, safe_div
from riskbook.operators.derivations import null_double, _c, with_ccf_exposure, with_loan_derivations
from riskbook.operators.fitting import gathered
from riskbook.operators.ordered import row_positions

#: Ranks of a median's sketch are off by at most one in so many values; its bracket is so many such steps wide on each side.
SKETCH_ACCURACY, SKETCH_MARGIN = 2_000, 4
RATIO_FEATURES = ["income_per_credit_line", "loan_to_income", "monthly_burden", "total_debt_burden",
                  "available_credit", "available_credit_pct", "credit_depth", "delinquency_rate",
                  "equity_ratio", "property_to_income"]
# Interaction name → (left, right) factor columns.
INTERACTIONS = {
    "score_x_utilization": ("credit_score", "credit_utilization"),
    "dti_x_utilization": ("dti_ratio", "credit_utilization"),
    "score_x_dti": ("credit_score", "dti_ratio"),
    "income_x_term": ("annual_income", "loan_term_months"),
    "rate_x_amount": ("interest_rate", "loan_amount"),
    "age_x_employment": ("age", "employment_years"),
    "delinq_x_utilization": ("num_delinquencies_2y", "credit_utilization"),
    "ltv_x_hpi": ("ltv_ratio", "hpi_change"),
    "unemployment_x_dti": ("unemployment_rate", "dti_ratio"),
    "gdp_x_score": ("gdp_growth", "credit_score"),
    "fed_rate_x_amount": ("fed_funds_rate", "loan_amount"),
}
SQUARES = {"credit_score_sq": "credit_score", "dti_ratio_sq": "dti_ratio",
           "utilization_sq": "credit_utilization", "interest_rate_sq": "interest_rate"}
LOGS = {"annual_income_log": "annual_income", "loan_amount_log": "loan_amount",
        "credit_history_months_log": "credit_history_months",
        "total_credit_limit_log": "total_credit_limit", "revolving_balance_log": "revolving_balance"}
ROOTS = {"employment_sqrt": "employment_years", "delinq_sqrt": "num_delinquencies_2y"}
BANDS = [ladders.SCORE_BAND, ladders.DTI_BAND, ladders.LTV_BAND, ladders.AGE_BAND]
BAND_SOURCES = {"score_bin": "credit_score", "dti_bin": "dti_ratio", "ltv_bin": "ltv_ratio",
                "age_bin": "age"}
CODED_COLUMNS = ["purpose", "home_ownership", "region", "score_bin", "dti_bin", "ltv_bin", "age_bin"]
MACRO_FEATURES = ["macro_stress_index", "recession_indicator", "housing_stress"]
MACRO_COLUMNS = ["unemployment_rate", "gdp_growth", "fed_funds_rate", "hpi_change"]
#: All inputs that depend on the economy at origination.
ECONOMY_INPUTS = [*MACRO_COLUMNS, *MACRO_FEATURES, *(
    name for name, factors in INTERACTIONS.items() if set(factors) & set(MACRO_COLUMNS))]

# Columns that are keys, dates, text or outcomes: never model inputs.
ID_COLUMNS = ["loan_id", "customer_id", "branch_id"]
OUTCOME_COLUMNS = ["default_flag", "months_to_default", "lgd", "ead"]
IMPUTE_COLUMNS = ["age", "employment_years", "annual_income", "credit_score", "num_delinquencies_2y",
                  "other_debt", "credit_utilization", "property_value"]
#: Columns with at most this many distinct values are coded by literals, others by a join with their dictionary.
LITERAL_VALUES = 1_000


def ratio_columns() -> dict:
    inc1 = _c("annual_income") + F.lit(1.0)
    lines1 = _c("num_credit_lines") + F.lit(1.0)
    prop = _c("property_value")
    avail = F.when(_c("total_credit_limit").isNull() | F.col("revolving_balance").isNull(), null_double()) \
        .otherwise(F.greatest(_c("total_credit_limit") - F.col("revolving_balance"), F.lit(0.0)))
    return {
        "income_per_credit_line": safe_div(_c("annual_income"), lines1),
        "loan_to_income": safe_div(_c("loan_amount"), inc1),
        "monthly_burden": safe_div(F.col("monthly_payment"), F.col("monthly_income") + F.lit(1.0)),
        "total_debt_burden": safe_div(_c("loan_amount") + F.col("revolving_balance"), inc1),
        "available_credit": avail,
        "available_credit_pct": safe_div(avail, _c("total_credit_limit") + F.lit(1.0)),
        "credit_depth": safe_div(_c("credit_history_months"), lines1),
        "delinquency_rate": safe_div(_c("num_delinquencies_2y"),
                                     _c("credit_history_months") / F.lit(12.0) + F.lit(1.0)),
        "equity_ratio": F.when(prop.isNull(), null_double()).when(prop > 0, F.lit(1.0) - F.col("ltv_ratio"))
        .otherwise(F.lit(0.0)),
        "property_to_income": F.when(prop.isNull(), null_double()).when(prop > 0, safe_div(prop, inc1))
        .otherwise(F.lit(0.0)),
    }


def interaction_columns() -> dict:
    return {name: _c(a) * _c(b) for name, (a, b) in INTERACTIONS.items()}


def polynomial_columns() -> dict:
    out = {name: F.pow(_c(src), 2) for name, src in SQUARES.items()}
    out.update({name: F.when(_c(src) <= -1.0, null_double()).otherwise(F.log1p(_c(src)))
                for name, src in LOGS.items()})
    out.update({name: F.when(_c(src) < 0, null_double()).otherwise(F.sqrt(_c(src)))
                for name, src in ROOTS.items()})
    return out


def band_columns() -> dict:
    return {name: ladders.right_closed_band(F.col(BAND_SOURCES[name]), edges, labels)
            for name, edges, labels in BANDS}


def macro_stress_columns() -> dict:
    def clip01(x: Column) -> Column:
        return F.when(x.isNull(), null_double()).otherwise(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))
    index = (F.lit(0.4) * _c("unemployment_rate") / F.lit(10.0)
             + F.lit(0.3) * clip01(-_c("gdp_growth") / F.lit(5.0))
             + F.lit(0.2) * clip01(-_c("hpi_change") / F.lit(20.0))
             + F.lit(0.1) * _c("fed_funds_rate") / F.lit(8.0))
    recession = F.coalesce((_c("gdp_growth") < 0) & (_c("unemployment_rate") > 6), F.lit(False))
    housing = F.coalesce((_c("hpi_change") < -5) & (F.col("ltv_ratio") > 0.8), F.lit(False))
    return {"macro_stress_index": round_half_even(index, 4),
            "recession_indicator": recession.cast("int"), "housing_stress": housing.cast("int")}


def with_base_features(book: DataFrame) -> DataFrame:
    """Loan derivations, exposure factors, ratios, interactions, transforms, bands, macro stress."""
    df = with_ccf_exposure(with_loan_derivations(book))
    df = df.withColumns(ratio_columns())
    df = df.withColumns(interaction_columns())
    df = df.withColumns(polynomial_columns())
    df = df.withColumns(band_columns())
    return df.withColumns(macro_stress_columns())


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("nan"))


def with_category_codes(df: DataFrame, columns: list[str] = CODED_COLUMNS) -> DataFrame:
    """Add <col>_encoded: the 0-based position of the row's value among the column's sorted distinct values.

    NULL counts as 'nan'. The few values of an ordinary category become literals.
    A column with many gets a dictionary whose positions are distributed running
    counts, and meets it in a join.
    """
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _text(c).alias("value")) for c in columns]))
    values = df.select(items.alias("__v")).select("__v.*").distinct().persist()
    try:
        sizes = {r["column"]: r["count"] for r in values.groupBy("column").count().collect()}
        few = [c for c in columns if sizes.get(c, 0) <= LITERAL_VALUES]
        known: dict[str, list[str]] = {c: [] for c in few}
        for r in values.where(F.col("column").isin(few)).collect():
            known[r["column"]].append(r["value"])
        codes = {}
        for c, found in known.items():
            sorted_values = F.array(*map(F.lit, sorted(found, key=lambda v: v.encode()))).cast("array<string>")
            codes[f"{c}_encoded"] = (F.array_position(sorted_values, _text(c)) - F.lit(1)).cast("int")
        out = df.withColumns(codes)
        many = [c for c in columns if c not in known]
        if many:
            ranked = row_positions(values.where(F.col("column").isin(many)), ["column"], [("value", True)])
            for c in many:
                dictionary = ranked.where(F.col("column") == c).select(
                    F.col("value").alias("__value"), (F.col("position") - 1).cast("int").alias(f"{c}_encoded"))
                out = out.join(dictionary, _text(c) == F.col("__value"), "left").drop("__value")
        return out
    finally:
        values.unpersist()


def feature_table(book: DataFrame) -> DataFrame:
    """The full feature table, with category codes over the whole book."""
    return with_category_codes(with_base_features(book))


def numeric_feature_names(df: DataFrame, include_outcomes: bool = False) -> list[str]:
    """Numeric columns except keys and dates (and outcomes unless asked for)."""
    excluded = set(ID_COLUMNS) | ({"default_flag"} if include_outcomes else set(OUTCOME_COLUMNS))
    excluded |= {"rule_ead"}
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType,
                                       T.ShortType))
            and f.name not in excluded and not f.name.startswith("__")]


def model_input_names(df: DataFrame) -> list[str]:
    return numeric_feature_names(df, include_outcomes=False)


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Median of the finite non-NULL values of each column (mean of the middle two when even).

    A sketch of each column brackets its median. Each task then counts the values
    beside the bracket, column by column, so only the few inside it are shuffled and sorted.
    """
    values = df.selectExpr(*[f"CASE WHEN abs({x}) < {number_text(np.inf)} THEN {x} END AS c{i}"
                             for i, x in enumerate(map(double_text, columns))])
    margin = SKETCH_MARGIN / SKETCH_ACCURACY
    brackets = values.approxQuantile(values.columns, [0.5 - margin, 0.5 + margin], 1 / SKETCH_ACCURACY) if columns else []
    medians: dict[str, float | None] = dict.fromkeys(columns)
    known = [i for i, ends in enumerate(brackets) if ends]
    if not known:
        return medians

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, column in zip(known, batch.columns):
                v = column.drop_null().to_numpy()
                low, high = brackets[i]
                found, n = np.unique(np.where(v < low, -np.inf, np.where(v > high, np.inf, v)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), i, dtype=np.int32)), pa.array(found), pa.array(n)],
                                                 names=["i", "x", "n"])

    counts = values.select(*[f"c{i}" for i in known]).mapInArrow(run, "i int, x double, n long").groupBy("i", "x").agg(
        F.sum("n").alias("n"))
    column = Window.partitionBy("i")
    ranked = counts.withColumn("all", F.sum("n").over(column)).withColumn(
        "up_to", F.sum("n").over(column.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)))
    # The middle two values have the same rank if the number of values is odd.
    middle = {"low": F.floor((F.col("all") + 1) / 2), "high": F.floor(F.col("all") / 2) + 1}
    found = ranked.groupBy("i").agg(*[
        F.max(F.when((F.col("up_to") - F.col("n") < rank) & (rank <= F.col("up_to")), F.col("x"))).alias(name)
        for name, rank in middle.items()]).collect()
    for r in found:
        if not np.isfinite([r["low"], r["high"]]).all():
            raise ValueError(f"the median of {columns[r['i']]} lies outside its bracket")
        medians[columns[r["i"]]] = r["low"] + 0.5 * (r["high"] - r["low"])
    return medians


def impute_columns(medians: dict[str, float | None]) -> dict:
    """NULL or NaN → median, then ±inf → 0."""
    out = {}
    for c, m in medians.items():
        filled = f"coalesce(nanvl({double_text(c)}, {number_text(None)}), {number_text(m)})"
        out[c] = F.expr(f"IF(abs({filled}) = {number_text(np.inf)}, {number_text(0)}, {filled})")
    return out


def impute_clean(df: DataFrame, columns=IMPUTE_COLUMNS, medians=None) -> DataFrame:
    medians = medians or fit_medians(df, list(columns))
    return df.withColumns(impute_columns(medians))


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number, mean and sum of squared deviations of each column over two sets of rows."""
    n, apart = a[0] + b[0], b[1] - a[1]
    share = b[0] / np.maximum(n, 1)
    return np.array([n, a[1] + apart * share, a[2] + b[2] + apart ** 2 * a[0] * share])


def fit_moments(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population sd over the training rows; sd 0 (or undefined) scales by 1.

    Each task sums up its own rows; only three numbers a column and task reach the driver.
    """
    none = np.zeros((3, len(columns)))

    def of(batch: pa.RecordBatch) -> np.ndarray:
        out = none.copy()
        for i, column in enumerate(batch.columns):
            v = column.drop_null().to_numpy()
            if len(v):
                # Measured from the first value, equal values have no deviation at all.
                apart = v - v[0]
                out[:, i] = len(v), v[0] + apart.mean(), ((apart - apart.mean()) ** 2).sum()
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(invalid="ignore"):
            sums = reduce(_merged, map(of, batches), none)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    values = train.selectExpr(*[f"{double_text(c)} AS c{i}" for i, c in enumerate(columns)])
    parts = [np.frombuffer(r[0]).reshape(none.shape) for r in gathered(values).mapInArrow(run, "sums binary").collect()]
    with np.errstate(invalid="ignore"):
        n, mean, squares = reduce(_merged, parts, none)
        sd = np.sqrt(squares / np.maximum(n, 1))
    return {c: (float(m), float(s) if s > 0 else 1.0) for c, m, s in zip(columns, mean, sd)}


def standardize_columns(moments: dict[str, tuple[float, float]]) -> dict:
    return {c: F.expr(f"({double_text(c)} - {number_text(m)}) / {number_text(s)}") for c, (m, s) in moments.items()}


def split_hash(seed: int) -> Column:
    """A repeatable pseudo-random order key made from the loan key and the seed."""
    return F.xxhash64(F.col("loan_id"), F.lit(int(seed)))


def holdout_split(book: DataFrame, seed: int = 42, test_share: float = 0.2,
                  stratify: bool = True) -> DataFrame:
    """(loan_id, split): exactly round(test_share·c) test loans in each default class of c loans.

    Loans are ranked by a hash of (loan_id, seed) within their class, with a
    distributed rank, and the first round(share·c) go to test.
    """
    cls = F.col("default_flag") if stratify else F.lit(0)
    x = book.select("loan_id", cls.alias("__cls"), split_hash(seed).alias("__h"))
    # Boosted trees draw their rows by position, so the slices, and with them the rows' order, don't depend on the cores.
    slices = int(book.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = row_positions(x, ["__cls"], [("__h", True), ("loan_id", True)], out="__pos", num_slices=slices)
    counts = x.groupBy("__cls").agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.select(F.col("__cls").alias("__ccls"), "__n")
    joined = ranked.join(F.broadcast(counts), F.col("__cls").eqNullSafe(F.col("__ccls")), "inner")
    n_test = F.floor(F.col("__n") * F.lit(test_share) + F.lit(0.5))
    return joined.select("loan_id", F.when(F.col("__pos") <= n_test, F.lit("test"))
                         .otherwise(F.lit("train")).alias("split"))


def portfolio_sample(book: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """min(n, count) loans, the n smallest by hash of (loan_id, seed), picked by a distributed rank."""
    ranked = row_positions(book.select("loan_id", split_hash(seed).alias("__h")), [],
                           [("__h", True), ("loan_id", True)], out="__pos")
    return book.join(ranked.filter(F.col("__pos") <= n).select("loan_id"), "loan_id", "left_semi")
