"""Small tables for the tests of this folder."""

import os


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def documents(spark, texts, parts=3):
    """A table of ``doc_id`` and ``text`` with one row for each text."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}
