"""Column-level helpers: text cleaning, keys, dates, labels and probabilities."""

from stancegrid.functions import columns, text

__all__ = ["columns", "text"]
