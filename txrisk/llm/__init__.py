"""Text corpus preprocessing for language-model training.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents
otherwise, null text is treated as empty, every input row produces one output row even if it is a
duplicate or has a null id, and an empty table produces an empty result. Operators that add columns
overwrite input columns of the same names; those that filter or rewrite documents pass all other
columns through unchanged, regardless of their names.

Nothing else in the library depends on this package.
"""

from txrisk.session import pickle_module_by_value

pickle_module_by_value(__name__)
