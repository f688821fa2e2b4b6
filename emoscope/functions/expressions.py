"""Scalar Column expressions of the study.

Every function here builds a native Spark ``Column``: nothing runs in Python per
row, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine facial-expression measures of a frame, in sheet order.
MEASURES = [
    "neutral", "happy", "sad", "angry", "surprised", "scared", "disgusted",
    "valence", "arousal",
]
# The six expressive emotions: the seven emotion scores without neutral.
EXPRESSIVE = ["happy", "sad", "angry", "surprised", "scared", "disgusted"]

# Marker the face-analysis software writes when it could not fit a face.
FIT_FAILED = "FIT_FAILED"

# Long quadrant labels of the valence-arousal plane.
QUADRANT_LABELS = {
    "Q1": "Q1 (positivo-alto)",
    "Q2": "Q2 (negativo-alto)",
    "Q3": "Q3 (negativo-baixo)",
    "Q4": "Q4 (positivo-baixo)",
}

# Regulation profiles by index: above 0.4, above 0.2, otherwise.
PROFILE_HIGH = "High Suppression (Stoic)"
PROFILE_MODERATE = "Moderate Regulation"
PROFILE_LOW = "Low Suppression (Expressive)"

# White space stripped from keys and cells: ASCII white space plus the Unicode
# spaces (next line, no-break, ogham, en quad to hair space, line and paragraph
# separators, narrow no-break, medium mathematical, ideographic).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# H:M:S.F with one or two digits per field and at least one fraction digit.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]+)\z"
# The same shape with hours 0-23 and minutes and seconds 0-59.
VALID_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]+\z"

# A plain decimal number: optional sign, digits, optional point and digits,
# optional exponent. No decimal comma, no NaN or infinity words.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# The same number with any surrounding white space, matched in one pass.
_WS_CLASS = "[" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE_CHARS) + "]*"
PADDED_NUMBER_PATTERN = f"^{_WS_CLASS}{NUMBER_PATTERN[1:-1]}{_WS_CLASS}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.trim(_c(col), F.lit(WHITESPACE_CHARS))


def contains_fit_failed(cols=MEASURES, marker: str = FIT_FAILED) -> Column:
    """True when any of the columns contains the failed-fit marker (case-sensitive).

    A NULL cell never counts, so rows with blanks are kept.
    """
    terms = [F.coalesce(_c(c).contains(marker), F.lit(False)) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def is_valid_video_time(col) -> Column:
    """True when the text is H:M:S.F with hours 0-23 and minutes, seconds 0-59."""
    return F.coalesce(_c(col).rlike(VALID_TIME_PATTERN), F.lit(False))


def video_time_us(col) -> Column:
    """Offset into the video in microseconds from ``H:M:S.F`` text.

    The fraction is read as six digits: shorter ones are padded on the right,
    digits beyond the sixth are cut, not rounded. Text that does not match the
    pattern gives NULL; validity is decided by :func:`is_valid_video_time`.
    """
    c = _c(col)
    ok = c.rlike(TIME_PATTERN)
    # Fields are cut with plain string search (no regex) once the shape is known.
    h = F.substring_index(c, ":", 1).try_cast("long")
    m = F.substring_index(F.substring_index(c, ":", 2), ":", -1).try_cast("long")
    s = F.substring_index(F.substring_index(c, ".", 1), ":", -1).try_cast("long")
    frac = F.rpad(F.substring(F.substring_index(c, ".", -1), 1, 6), 6, "0").try_cast("long")
    us = h * 3_600_000_000 + m * 60_000_000 + s * 1_000_000 + frac
    return F.when(ok, us)


def is_plain_number(col) -> Column:
    """True when the text, without surrounding white space, is a plain decimal number.

    Few cells are padded, so white space is looked for only where the bare number doesn't match.
    """
    c = _c(col)
    return F.coalesce(c.rlike(NUMBER_PATTERN) | c.rlike(PADDED_NUMBER_PATTERN), F.lit(False))


def measure_value(col) -> Column:
    """A measure's text read as a double; NULL stays NULL.

    The plain cast is tried first; only text it cannot read (for example with
    no-break spaces around the number) is stripped and read again.
    """
    c = _c(col)
    return F.coalesce(c.try_cast("double"), strip_ws(c).try_cast("double"))


def quadrant(v, a) -> Column:
    """Quadrant of the point (v, a); a missing coordinate falls into Q4."""
    v, a = _c(v), _c(a)
    return (
        F.when((v >= 0) & (a >= 0.5), F.lit("Q1"))
        .when((v < 0) & (a >= 0.5), F.lit("Q2"))
        .when((v < 0) & (a < 0.5), F.lit("Q3"))
        .otherwise(F.lit("Q4"))
    )


def quadrant_label(v, a) -> Column:
    """Quadrant of (v, a) with its long label."""
    q = quadrant(v, a)
    out = F.lit(QUADRANT_LABELS["Q4"])
    for key in ("Q3", "Q2", "Q1"):
        out = F.when(q == key, F.lit(QUADRANT_LABELS[key])).otherwise(out)
    return out


def regulation_profile(index) -> Column:
    """Regulation class of an index; a missing index is the lowest class."""
    x = _c(index)
    return (
        F.when(x > 0.4, F.lit(PROFILE_HIGH))
        .when(x > 0.2, F.lit(PROFILE_MODERATE))
        .otherwise(F.lit(PROFILE_LOW))
    )


def first_number(col, default: int = 0) -> Column:
    """First run of ASCII digits in the text as an integer, or ``default``."""
    digits = F.regexp_extract(_c(col), r"([0-9]+)", 1)
    return F.coalesce(
        F.when(digits != "", digits.try_cast("long")), F.lit(default).cast("long")
    )


def image_label(stimulus) -> Column:
    """Display label ``Image n``."""
    return F.concat(F.lit("Image "), _c(stimulus).cast("string"))


def short_image_label(stimulus) -> Column:
    """Display label ``Img n``."""
    return F.concat(F.lit("Img "), _c(stimulus).cast("string"))


def euclid(x1, y1, x2, y2) -> Column:
    """Euclidean distance between (x1, y1) and (x2, y2); NULL if any input is NULL."""
    dx = _c(x1) - _c(x2)
    dy = _c(y1) - _c(y2)
    return F.sqrt(dx * dx + dy * dy)


def safe_corr(x, y) -> Column:
    """Pearson correlation over the rows where both values are present.

    NULL when fewer than two such rows exist or either side is constant. The
    constancy test uses exact minima and maxima, so rounding noise from merging
    partial sums across partitions cannot produce a spurious correlation.
    """
    x, y = _c(x), _c(y)
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when((F.count(xs) >= 2) & varies, r)


def mean_abs_diff(x, y) -> Column:
    """Mean of |x - y| over rows where both are present; NULL when none."""
    return F.avg(F.abs(_c(x) - _c(y)))
