"""The jobs, one package per subject.

In each package, ``queries`` holds the entry points that take a session and a dataset folder, the
other modules work on DataFrames, and ``sql`` states the expected results for the tests.
"""
