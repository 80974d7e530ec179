"""Operations for preparing text and vectors as training data.

Each module holds one operator with a general interface and one thin query
``(spark, source_dir) -> DataFrame`` over the ``documents``, ``pages`` or
``embeddings`` table of a folder.
"""
