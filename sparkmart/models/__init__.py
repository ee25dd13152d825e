"""The five models of the breed catalog and their data tests.

``staging`` selects and cleans the latest raw row for each breed, and ``scores`` rates it. The ``marts``
are a dimension, a fact table and a trait bridge table. All are derived from the staged row
alone, so building the whole star schema takes one shuffle and no joins.
"""
