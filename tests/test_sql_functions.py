"""Operators called from SQL give the rows of their DataFrame form."""

import pytest
from wordloom.functions.sql import register_sql
from wordloom.operators.token_pattern import PatternError

GIVING = "{lemma:give}=verb >/nsubj/ {}=subject >/dobj/ {}=object"


def test_pattern_without_the_three_names_is_refused(spark):
    with pytest.raises(PatternError):
        register_sql(spark, "unnamed", "relations_by_pattern", "{}=verb >nsubj {}=subject")
