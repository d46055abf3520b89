"""Text corpus preprocessing for language model training.

The operators take a table of documents with an integer ``doc_id`` and a ``text`` column. They read
only the columns they reference, so other columns can have any name. Nothing outside this
package depends on it.
"""

from askline.session import register_pickle_by_value

register_pickle_by_value(__name__)
