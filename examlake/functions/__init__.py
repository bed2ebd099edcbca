"""Column expressions: text-to-number parsing and code normalisation."""

from examlake.functions.parsing import (
    PARAM_PATTERN,
    SCORE_PATTERN,
    age_band,
    canonical_code,
    int_text,
    is_param_number,
    is_score_number,
    param_number,
    score_number,
)

__all__ = [
    "PARAM_PATTERN",
    "SCORE_PATTERN",
    "age_band",
    "canonical_code",
    "int_text",
    "is_param_number",
    "is_score_number",
    "param_number",
    "score_number",
]
