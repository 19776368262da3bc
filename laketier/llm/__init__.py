"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators handle edge cases alike:

- Null text is treated as empty, and invalid UTF-8 bytes decode as U+FFFD. Texts are not split, so
  each must fit in a task's memory, but a group of texts never has to.
- Duplicate rows get identical results. Rows that share an id each keep their own result.
- Empty input gives an empty result with the usual schema.
- Other columns pass through regardless of name, unless the name matches an output column, in which
  case they are overwritten.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
