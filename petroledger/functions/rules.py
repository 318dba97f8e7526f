"""Business rules as Spark column expressions.

Everything here builds ``Column`` objects from built-in functions, so the rules
run inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that classify a line description, in priority order: the first
# keyword contained in the upper-cased, trimmed description decides.
PRODUCT_KEYWORDS = [
    ("MAGNA", "Regular"),
    ("REGULAR", "Regular"),
    ("87", "Regular"),
    ("PREMIUM", "Premium"),
    ("92", "Premium"),
    ("93", "Premium"),
    ("DIESEL", "Diesel"),
    ("GASOIL", "Diesel"),
]

# Tax-authority product codes for fuels, usable as an opt-in first rule.
PRODUCT_CODES = [
    ("15101514", "Regular"),
    ("15101515", "Premium"),
    ("15101516", "Diesel"),
]

# Shift labels by hour of the issue time: [6, 14) morning, [14, 22) evening,
# otherwise night.
SHIFT_MORNING = "Matutino"
SHIFT_EVENING = "Vespertino"
SHIFT_NIGHT = "Nocturno"

# Ledger status labels and the low-stock threshold.
STATUS_CRITICAL = "Critico"
STATUS_ALERT = "Alerta"
STATUS_NORMAL = "Normal"
LOW_STOCK_DIVISOR = 10  # low stock: closing below capacity / 10

# Plain decimal number: optional sign, digits with an optional fraction, optional
# exponent; no spaces, separators or letters.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A complete date and time, with an optional fraction of a second.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# Leading and trailing white space, Unicode-aware (no-break space included).
_OUTER_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"

DEC = "decimal(18,4)"
SUM_DEC = "decimal(28,4)"


def strip_unicode(col: Column) -> Column:
    """Remove any Unicode white space at both ends of a string."""
    return F.regexp_replace(col, "(?U)" + _OUTER_SPACE, "")


def classify_product(description: Column, product_code: Column | None = None) -> Column:
    """Free-text description to ``Regular``, ``Premium``, ``Diesel`` or NULL.

    The description is upper-cased and trimmed of outer white space; accents are
    kept, so ``DIÉSEL`` stays unmatched.  With ``product_code`` the fuel product
    code decides first when it is one of ``PRODUCT_CODES``.
    """
    text = F.upper(strip_unicode(description))
    expr = None
    for keyword, product in PRODUCT_KEYWORDS:
        cond = text.contains(keyword)
        expr = F.when(cond, F.lit(product)) if expr is None else expr.when(cond, F.lit(product))
    result = expr.otherwise(F.lit(None).cast("string"))
    if product_code is not None:
        code_expr = None
        for code, product in PRODUCT_CODES:
            cond = F.trim(product_code) == code
            code_expr = F.when(cond, F.lit(product)) if code_expr is None else code_expr.when(cond, F.lit(product))
        result = code_expr.otherwise(result)
    return result


def shift_of(ts: Column) -> Column:
    """Shift label from the hour of a timestamp."""
    h = F.hour(ts)
    return (
        F.when((h >= 6) & (h < 14), F.lit(SHIFT_MORNING))
        .when((h >= 14) & (h < 22), F.lit(SHIFT_EVENING))
        .otherwise(F.lit(SHIFT_NIGHT))
    )


def is_plain_number(col: Column) -> Column:
    return col.rlike(PLAIN_NUMBER)


def parse_amount(col: Column) -> Column:
    """Parse a numeric attribute: absent is 0, a non-plain value is NULL.

    Values are rounded half-up to four places.
    """
    return F.when(col.isNull(), F.lit(0).cast(DEC)).when(is_plain_number(col), col.try_cast(DEC))


def parse_iso_datetime(col: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.fff]`` to TIMESTAMP_NTZ, NULL when invalid."""
    return F.when(col.rlike(ISO_DATETIME), col.try_cast("timestamp_ntz"))


def div_half_up(num: Column, den: Column, scale: int, precision: int = 18) -> Column:
    """``num / den`` rounded half-up to ``scale`` places, exactly, for den > 0.

    Plain decimal division rounds at an intermediate scale first, which can
    round twice.  Here the half-up quotient is an integral division of the
    doubled numerator, corrected by one step with exact products.
    """
    factor = F.lit(10**scale).cast("decimal(38,0)")
    num_d = num.cast("decimal(38,6)")
    den_d = den.cast("decimal(38,6)")
    a = F.abs(num_d) * factor * 2 + den_d
    b = den_d * 2
    q0 = F.floor(a / b)
    q = F.when((q0 + 1) * b <= a, q0 + 1).when(q0 * b > a, q0 - 1).otherwise(q0)
    signed = F.when(num_d < 0, -q).otherwise(q).cast("decimal(38,0)")
    return (signed / factor).cast(f"decimal({precision},{scale})")


def mean_half_up(total: Column, count: Column, scale: int = 4) -> Column:
    """Exact decimal mean rounded half-up to ``scale`` places."""
    return div_half_up(total, count, scale)


def ledger_status(closing: Column, capacity: Column) -> Column:
    return (
        F.when(closing < 0, F.lit(STATUS_CRITICAL))
        .when((capacity > 0) & (closing * LOW_STOCK_DIVISOR < capacity), F.lit(STATUS_ALERT))
        .otherwise(F.lit(STATUS_NORMAL))
    )


def fill_pct(closing: Column, capacity: Column) -> Column:
    """Fill level in percent, rounded half-up to 2; NULL unless capacity > 0."""
    return F.when(capacity > 0, div_half_up(closing * 100, capacity, 2))

