"""Operators that prepare text corpora for language-model training.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Row-wise operators
keep all input columns and add their own, overwriting any with the same name. Cross-row operators
return only the id and their own columns. In both cases every input row gets a result, even if its
id is null or duplicated, and empty input produces empty output.

Texts are always processed in full, so each one must fit in a single task's memory.
"""
