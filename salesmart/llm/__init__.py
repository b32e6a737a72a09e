"""Operators that prepare text corpora for language-model training, and the jobs that run them.

Each module holds one operator; ``jobs`` applies them to whole tables. The rest of the library
does not depend on this package.
"""
