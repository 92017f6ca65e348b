"""Top-k searches that never materialize all candidate pairs as rows.

Spark partitions the search into blocks of bounded size and shuffles vectors to them. Within a task,
NumPy scores a block and returns only the top targets for each query.

``dense`` handles low-dimensional vectors such as ALS factors, and ``families`` extends it to inputs with
many duplicates. ``sparse`` handles high-dimensional vectors such as rating rows, and ``matching`` covers
the case where some features are very frequent. ``minhash`` is an approximate search.
"""
