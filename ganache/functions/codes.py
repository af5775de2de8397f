"""Column expressions shared by the reports, rankers and the request service.

The code vocabularies are the ones the rankers were designed with; a value
matches only by exact text ('cadbury' or 'Lindt ' fall to the catch-all
code), and the catch-all code is the vocabulary length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes: Male 0, Female 1; anything else (blank, other case, null) 2.
GENDERS = ("Male", "Female")
# Brand codes: Ferrero 0, Cadbury 1, Lindt 2, Mars 3, Godiva 4, Hershey 5; else 6.
BRANDS = ("Ferrero", "Cadbury", "Lindt", "Mars", "Godiva", "Hershey")
# Category codes: Praline 0, White 1, Dark 2, Truffle 3, Milk 4; else 5.
CATEGORIES = ("Praline", "White", "Dark", "Truffle", "Milk")
# Store-type codes: Airport 0, Mall 1, Online 2, Retail 3; else 4.
STORE_TYPES = ("Airport", "Mall", "Online", "Retail")

# Recommenders a request may name, and the one used when it names none.
MODEL_NAMES = ("itemcf", "mba", "xgboost", "lightgbm", "neural", "hybrid")
DEFAULT_MODEL = "lightgbm"

# Defaults of the ranker features for missing values.
DEFAULT_AGE = 35
# Defaults of the neural side features for missing cocoa and weight.
NEURAL_DEFAULT_COCOA = 50.0
NEURAL_DEFAULT_WEIGHT = 100.0

# Cocoa bands of the sales report: half-open [lo, hi), the last one closed.
COCOA_BANDS = (
    ("40-50%", 40, 50),
    ("50-60%", 50, 60),
    ("60-70%", 60, 70),
    ("70-80%", 70, 80),
    ("80-90%", 80, 90),
    ("90-100%", 90, 100),
)


def code_of(col: Column | str, vocab: tuple[str, ...]) -> Column:
    """Integer code of ``col`` in ``vocab``; ``len(vocab)`` for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, value in enumerate(vocab):
        expr = (F.when(c == F.lit(value), F.lit(i)) if expr is None
                else expr.when(c == F.lit(value), F.lit(i)))
    return expr.otherwise(F.lit(len(vocab)))


def one_hot(code: Column, size: int) -> list[Column]:
    """``size`` 0.0/1.0 columns, the ``code``-th one set."""
    return [F.when(code == F.lit(i), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(size)]


def cocoa_band(cocoa: Column | str) -> Column:
    """Band label of a cocoa percentage; null below 40 or above 100."""
    c = F.col(cocoa) if isinstance(cocoa, str) else cocoa
    expr = None
    for label, lo, hi in COCOA_BANDS:
        upper_ok = (c <= F.lit(hi)) if hi == 100 else (c < F.lit(hi))
        cond = (c >= F.lit(lo)) & upper_ok
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def segment_key(gender: Column, loyalty: Column) -> Column:
    """``<gender>_Loyalty`` for loyalty members, ``<gender>_Regular`` otherwise."""
    return F.concat(gender, F.lit("_"),
                    F.when(loyalty == F.lit(1), F.lit("Loyalty")).otherwise(F.lit("Regular")))


def non_blank(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def money_sum(col: str) -> Column:
    """Exact sum of a two-decimal money column, returned as double.

    Summing doubles depends on the order of addition, which differs between
    runs and partitionings; a decimal sum does not.
    """
    return F.sum(F.col(col).cast("decimal(20,2)")).cast("double")


def exact_mean(col: str, scale: int = 4) -> Column:
    """Mean of the non-null values of ``col`` (at most ``scale`` decimals), order independent."""
    total = F.sum(F.col(col).cast(f"decimal(24,{scale})")).cast("double")
    return total / F.count(F.col(col))
