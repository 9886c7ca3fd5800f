"""Column expressions: tokens, reports, weights and text decoding."""

from keyflow.functions.reports import (COUNT_WINDOW_SENTINEL, count_report, format_utc,
                                       pair_text, time_report)
from keyflow.functions.tokens import SPACE, WHITESPACE, split_tokens, tokens, word_counts

__all__ = ["COUNT_WINDOW_SENTINEL", "SPACE", "WHITESPACE", "count_report",
           "format_utc", "pair_text", "split_tokens", "time_report", "tokens",
           "word_counts"]
