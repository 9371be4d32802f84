"""Operations for preparing language-model training text.

Each module holds one operator over a table of documents; ``queries`` applies
them to a folder of tables.  Functions that run inside tasks travel with the
task, so executors need not have this package installed.
"""

from tagatlas.session import ship_with_tasks

ship_with_tasks(__name__)
