"""Dictionary files and dictionary matching; the XML files are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from wordloom.functions.xmldict import parse_dictionary_xml
from wordloom.sources import dictionary as D

XML = """<?xml version="1.0"?>
<dictionary>
  <!-- a comment -->
  <entity id="person"><entry>AT&amp;T</entry><entry>  Ann Lee
  </entry><entry>007</entry><entry/></entity>
  <entity id="DEGREE"><entry>PhD</entry></entity>
  <entity><entry>orphan</entry></entity>
  <entity id="PERSON"><item>x</item><entry>Bo</entry></entity>
</dictionary>"""


def files(spark, *xmls):
    rows = [(i, f"d{i}.xml", x, None) for i, x in enumerate(xmls)]
    return spark.createDataFrame(rows, "file_id bigint, path string, xml string, uploaded_at timestamp")


def test_parse_keeps_full_text_and_drops_empty():
    p = parse_dictionary_xml(XML)
    assert not p["malformed"]
    assert p["blocks"][0]["entries"] == ["AT&T", "Ann Lee", "007"]
    assert parse_dictionary_xml("<dictionary><entity id='PERSON'><entry>A</ent")["malformed"]


def test_read_dictionary_merges_blocks_and_skips_unknown(spark):
    out = D.read_dictionary(files(spark, XML))
    assert sorted((r.entity_type, r.entry_idx, r.entry) for r in out.collect()) == [
        ("PERSON", 0, "AT&T"), ("PERSON", 1, "Ann Lee"), ("PERSON", 2, "007"), ("PERSON", 3, "Bo"),
    ]


def test_validate_dictionary_reports_each_breach(spark):
    out = D.validate_dictionary(files(spark, XML, "<dictionary>\n</dictionary>", "<dictionary><entity"))
    got = sorted(((r.file_id, -1 if r.entity_idx is None else r.entity_idx, r.problem) for r in out.collect()))
    assert got == [
        (0, 0, "unknown_id"), (0, 1, "unknown_id"), (0, 2, "missing_id"), (0, 3, "bad_child"),
        (1, -1, "no_entity"), (2, -1, "malformed"),
    ]


def test_missing_or_malformed_dictionary_is_an_error(spark):
    with pytest.raises(D.DictionaryError):
        D.load_dictionary(files(spark, XML), "nope.xml", "PERSON")
    with pytest.raises(D.DictionaryError):
        D.load_dictionary(files(spark, "<dictionary><entity"), "d0.xml", "PERSON")


def _texts(spark):
    return spark.createDataFrame(
        [(1, "to Oslo"), (2, "to Lima"), (3, "Anna, Anna"), (4, None), (5, "Oslo abc"), (6, "preOslo7")], "id bigint, text string"
    )
