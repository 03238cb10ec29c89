"""Jobs that prepare a text corpus for language-model training.

Each module holds one operator that takes and returns DataFrames; `queries` applies them to a
folder of stored tables. Python tasks import this package, so ship it to the executors
(`--py-files` or an installed package).
"""
