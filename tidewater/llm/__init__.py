"""Preparing text for language-model training.

Every operator takes DataFrames and returns a DataFrame:

* ``token_counts``        greedy word-piece counts over a vocabulary automaton
* ``quality_rules``       text measures and an n-gram likelihood-ratio verdict
* ``secrets``             credentials by pattern and by sliding-window entropy
* ``personal_data``       e-mail, network, card and phone spans, ranked by boosted trees
* ``near_duplicates``     SimHash fingerprints linked through vantage-point shards
* ``neighbours``          nearest vectors through an inverted multi-index
* ``packing``             token sequences filled by first-fit decreasing
* ``chat``                one training example per assistant turn
* ``quality_classifier``  weak labels, reconciled and distilled into a hashed scorer
* ``mixing``              repeating documents so that sources reach target weights
* ``main_text``           the article of a web page, by scoring its element tree
* ``prefix_trie``         shared beginnings of conversations, counted in a trie
* ``token_alignment``     where two tokenizers agree, and which of their tokens match

``jobs`` wires them to a folder of stored tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to Python workers whole, so a cluster's
# workers need not have the package installed.
register_pickle_by_value(sys.modules[__name__])
