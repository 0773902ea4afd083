"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator, which works on any DataFrame with the columns it names;
``jobs`` applies them to a folder of tables. Nothing else in the library imports this
subpackage.

- ``quality``: document rules with host-level verdicts.
- ``near_dedup``: near-duplicate groups by circulant MinHash with exact confirmation.
- ``pii``: personal data by weakly supervised spans.
- ``mixing``: sources mixed to target weights by Poisson replication.
- ``packing``: documents packed into near-equal token windows.
- ``warc``: web archives written, read back and assembled into captures.
- ``main_text``: the article of a web page by boosted trees over its elements.
- ``url_rules``: URL verdicts from host and path rules.
- ``token_count``: token counts by simultaneous merges over arrays.
- ``vector_search``: nearest neighbours by vantage-point trees.
- ``phrases``: phrases whose words belong together, by Toivonen's sampling.
- ``toxicity``: toxic documents and sentences by multiple-instance learning.
- ``lexical_search``: ranked keyword search by bit-sliced Bloom signatures.
"""
