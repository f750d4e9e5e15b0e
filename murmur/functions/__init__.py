"""Column -> Column functions: text cleaning, tokens, labels and JSON typing."""

from murmur.functions.text import (
    capitalize_first,
    clean_text,
    label_from_polarity,
    sentiment_label,
    tokenize,
)

__all__ = ["capitalize_first", "clean_text", "label_from_polarity", "sentiment_label", "tokenize"]
