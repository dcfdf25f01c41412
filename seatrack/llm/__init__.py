"""Steps that turn a crawled text corpus into training data: filters, de-duplication,
decontamination, classifiers, scoring and packing.

Each module is one operator on DataFrames; :mod:`seatrack.llm.queries` applies them to the
tables of a folder. Nothing else in the library imports this subpackage.
"""
