"""An n-gram language model with Katz backoff (Katz, 1987), trained and evaluated on Spark.

Observed n-grams get their probabilities from Good-Turing discounted counts. In each context, the
leftover probability mass is distributed over unseen words in proportion to their next lower-order
probability. The context's backoff weight normalises the distribution to sum to exactly 1.

- ``corpus`` tokenizes documents into blocks of word ids.
- ``estimates`` defines the smoothing formulas and the model metadata that every task needs.
- ``parcels`` serializes n-grams that are shuffled together into one row, at a few bytes each.
- ``model`` looks up n-grams in the partitioned tables and scores texts.
- ``training`` counts n-grams and writes those tables.
"""

from decantry.llm.katz.model import KatzModel
from decantry.llm.katz.training import train_and_score, train_katz

__all__ = ["KatzModel", "train_and_score", "train_katz"]
