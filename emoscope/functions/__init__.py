"""Column expressions: parsing, quadrants, labels, distances and safe statistics."""

from emoscope.functions.expressions import (
    EXPRESSIVE,
    FIT_FAILED,
    MEASURES,
    QUADRANT_LABELS,
    contains_fit_failed,
    euclid,
    first_number,
    image_label,
    is_plain_number,
    is_valid_video_time,
    mean_abs_diff,
    measure_value,
    quadrant,
    quadrant_label,
    regulation_profile,
    safe_corr,
    short_image_label,
    strip_ws,
    video_time_us,
)

__all__ = [
    "EXPRESSIVE",
    "FIT_FAILED",
    "MEASURES",
    "QUADRANT_LABELS",
    "contains_fit_failed",
    "euclid",
    "first_number",
    "image_label",
    "is_plain_number",
    "is_valid_video_time",
    "mean_abs_diff",
    "measure_value",
    "quadrant",
    "quadrant_label",
    "regulation_profile",
    "safe_corr",
    "short_image_label",
    "strip_ws",
    "video_time_us",
]
