"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Documents have an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as empty, and each text is always processed in full;
- rows with a null id are dropped, and rows are deduplicated by id, keeping the one whose text sorts last;
- other columns never affect a result. If passed through, they are overwritten by output columns of the same name;
- an empty input produces an empty result with the usual schema.
"""

from gridledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
